"""An extendible-hash index of texts on shared storage (Fagin, Nievergelt, Pippenger and Strong, 1979).

Each bucket is a folder of Parquet files holding the entries with a given hash prefix. The directory maps
hash prefixes to buckets. An overflowing bucket splits on the next bit, and the directory doubles when the
split would exceed its global depth. An insert rewrites only the affected buckets.
"""

import json
import math
import uuid
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.folders import Folder
from resettle.llm.corpus import (
    freeing_shuffle_files,
    partition_groups_round_robin,
    settle,
    materialize_and_count,
)
from resettle.operators.joins import lookup_join
from resettle.runtime import create_local_df, scratch_path

# The directory is broadcast, so it is capped at 2**MAX_DEPTH slots. At that depth, buckets grow instead of splitting.
MAX_DEPTH = 20
# Maximum number of hot hashes to broadcast, ranked by duplicate bytes.
_MAX_HOT_KEYS = 100_000
_ENTRY_SCHEMA = "hash long, digest string, size long, keep_id long, group_size long, since int, content string, bucket long"


@dataclass
class Directory:
    """Maps each slot to a bucket, and each non-empty bucket to its write id and text size in bytes.

    A bucket id is a 1 bit followed by the bucket's hash prefix, so bucket b splits into 2b and 2b + 1.
    """

    slots: list[int] = field(default_factory=lambda: [1])
    stored: dict[int, tuple[str, int]] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading hash bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def split(self, bucket: int) -> None:
        """Divide a bucket's slots between its two children, doubling the directory if it has only one slot."""
        local_depth = bucket.bit_length() - 1
        if local_depth == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
        half = 1 << (self.depth - local_depth - 1)
        start = (bucket - (1 << local_depth)) * 2 * half
        self.slots[start : start + 2 * half] = [2 * bucket] * half + [
            2 * bucket + 1
        ] * half

    def make_room(
        self, buckets: Collection[int], prefix_sizes: list[int], capacity: int
    ) -> dict[int, int]:
        """Split ``buckets`` until each fits ``capacity``, and return the size of each resulting non-empty bucket.

        ``prefix_sizes`` holds the byte count of every hash prefix of a fixed length, which limits the split depth.
        """
        cumulative_sizes = [0, *accumulate(prefix_sizes)]
        bucket_sizes = {}
        pending = list(buckets)
        while pending:
            bucket = pending.pop()
            width = len(prefix_sizes) >> (bucket.bit_length() - 1)
            start = bucket * width - len(prefix_sizes)
            size = cumulative_sizes[start + width] - cumulative_sizes[start]
            if size > capacity and width > 1:
                self.split(bucket)
                pending += 2 * bucket, 2 * bucket + 1
            elif size:
                bucket_sizes[bucket] = size
        return bucket_sizes


class HashIndex:
    """An index of distinct texts that tracks the row count and maximum document id of each.

    An insert commits only when its directory is published, so a failed job leaves the index unchanged.
    Files are never overwritten or deleted. Concurrent writers are not supported.

    Args:
        spark: The Spark session.
        root: Path to a new or existing index. Defaults to a temporary path that lasts until Spark exits.
        bucket_bytes: Text size in bytes above which a bucket is split.
        hash_bits: Number of hash bits to use. Must match the stored value when reopening an index. Fewer
            bits lengthen the collision chains but do not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        bucket_bytes: int = 16 << 20,
        hash_bits: int = 63,
    ):
        self._spark = spark
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        self._root = (
            str(root).rstrip("/") if root else scratch_path(spark, "hash-index")
        )
        self._versions = Folder(spark, f"{self._root}/directory")
        version_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        self._n_versions = len(version_files)
        self.directory = Directory()
        self._batches: dict[str, tuple[int, str]] = {}
        if version_files:
            metadata = json.loads(self._versions.read_text(version_files[-1]))
            if metadata["hash_bits"] != hash_bits:
                raise ValueError(
                    f"the index in {root} uses {metadata['hash_bits']} bits of each hash"
                )
            self.directory = Directory(
                metadata["slots"],
                {
                    int(bucket): tuple(info)
                    for bucket, info in metadata["stored"].items()
                },
            )
            self._batches = metadata.get("batches", {})

    def entries(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the entries of ``buckets`` (default: all): ``content``, ``digest``, ``keep_id`` and ``group_size``."""
        buckets_by_write: dict[str, list[int]] = {}
        for bucket, (write_id, _) in self.directory.stored.items():
            if buckets is None or bucket in buckets:
                buckets_by_write.setdefault(write_id, []).append(bucket)
        dfs = [
            self._read(write_id).filter(f"bucket IN ({', '.join(map(str, ids))})")
            for write_id, ids in buckets_by_write.items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_local_df(self._spark, [], _ENTRY_SCHEMA)
        )

    def insert(self, df: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert keyed rows with non-null ``content``, and return each row's key with its updated index entry.

        The entry columns are ``digest``, ``keep_id``, ``group_size`` and ``seen_before``, which is true if an
        earlier insert contained the text. Inserts are idempotent per ``batch_id``: replaying a committed
        batch adds nothing and returns the original result.
        """
        content_hash = F.shiftleft(
            F.shiftrightunsigned(F.xxhash64("content"), 64 - self._hash_bits),
            63 - self._hash_bits,
        )
        metadata_cols = {
            "digest": F.sha2("content", 256),
            "size": (F.octet_length("content") + 1).cast("long"),
        }
        hashed = df.withColumn("hash", content_hash)
        keys = settle(hashed.withColumns(metadata_cols).drop("content"), "index-keys")
        if batch_id in self._batches:
            return self._answer(keys, *self._batches[batch_id])
        text_counts = settle(
            keys.groupBy("hash", "digest", "size").count(), "index-texts"
        )

        version, (directory, affected_buckets, bucket_sizes) = (
            self._n_versions + 1,
            self._plan(text_counts),
        )
        existing = self.entries(affected_buckets).select(
            "hash", "content", "keep_id", "group_size", "since"
        )
        incoming = hashed.selectExpr(
            "hash",
            "content",
            "doc_id AS keep_id",
            "1L AS group_size",
            f"{version} AS since",
        )
        bucketed = self._with_bucket(
            self._thin_out(incoming, text_counts).unionByName(existing), directory
        )
        # Co-locate each bucket's rows and merge identical content. Hash collisions remain separate, chained entries.
        partitioned = partition_groups_round_robin(
            bucketed, "owner", len(set(directory.slots))
        )
        entries = (
            _merge_entries(partitioned, "owner", "bucket", "hash", "content")
            .drop("owner")
            .withColumns(metadata_cols)
        )
        write_id = uuid.uuid4().hex[:16]
        with freeing_shuffle_files(self._spark):
            sorted_entries = entries.sortWithinPartitions("bucket", "hash")
            sorted_entries.write.partitionBy("bucket").parquet(
                f"{self._root}/buckets/{write_id}"
            )
        directory.stored |= {
            bucket: (write_id, size) for bucket, size in bucket_sizes.items()
        }
        self._publish(
            directory,
            self._batches
            | ({} if batch_id is None else {batch_id: (version, write_id)}),
        )
        return self._answer(keys, version, write_id)

    def _answer(self, keys: DataFrame, version: int, write_id: str) -> DataFrame:
        entries = self._read(write_id).selectExpr(
            "digest", "keep_id", "group_size", f"since < {version} AS seen_before"
        )
        return lookup_join(keys.drop("hash", "size"), entries, "digest")

    def _read(self, write_id: str) -> DataFrame:
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(
            f"{self._root}/buckets/{write_id}"
        )

    def _plan(
        self, text_counts: DataFrame
    ) -> tuple[Directory, set[int], dict[int, int]]:
        """Plan bucket splits. Return the new directory, the affected old buckets and the new buckets' sizes."""
        incoming_sizes = dict(
            self._with_bucket(text_counts, self.directory)
            .groupBy("bucket")
            .sum("size")
            .collect()
        )
        total_bytes = sum(incoming_sizes.values()) + sum(
            size for _, size in self.directory.stored.values()
        )
        # Allow two more bits than a uniform distribution needs. Beyond that, only a few huge texts can overflow a bucket.
        target_depth = (
            math.ceil(math.log2(max(1, total_bytes / self._bucket_bytes))) + 2
        )
        depth = max(self.directory.depth, min(target_depth, self._hash_bits, MAX_DEPTH))

        columns = ["hash", "digest", "size"]
        merged = text_counts.select(*columns)
        if self.directory.stored:
            merged = merged.union(
                self.entries(incoming_sizes).select(*columns)
            ).distinct()
        prefix_sizes = [0] * (1 << depth)
        for prefix, size in merged.groupBy(_hash_prefix(depth)).sum("size").collect():
            prefix_sizes[prefix] = size
        unaffected = {
            bucket: info
            for bucket, info in self.directory.stored.items()
            if bucket not in incoming_sizes
        }
        directory = Directory(list(self.directory.slots), unaffected)
        return (
            directory,
            set(incoming_sizes),
            directory.make_room(incoming_sizes, prefix_sizes, self._bucket_bytes),
        )

    def _thin_out(self, df: DataFrame, text_counts: DataFrame) -> DataFrame:
        """Pre-aggregate heavily duplicated texts to avoid skew when shuffling by bucket."""
        duplicate_bytes = (F.col("count") - 1) * (F.col("size") + 64)
        skewed_texts = text_counts.filter(
            duplicate_bytes > self._bucket_bytes / 4
        ).orderBy(duplicate_bytes.desc())
        hot_keys, n_hot_keys = materialize_and_count(
            skewed_texts.limit(_MAX_HOT_KEYS).select("hash").distinct(), "hot-hashes"
        )
        if not n_hot_keys:
            return df
        flagged = df.join(
            F.broadcast(hot_keys.withColumn("hot", F.lit(True))), "hash", "left"
        )
        merged = _merge_entries(flagged.filter("hot"), "hash", "content")
        return flagged.filter("hot IS NULL").drop("hot").unionByName(merged)

    def _with_bucket(self, df: DataFrame, directory: Directory) -> DataFrame:
        """Add each row's ``bucket`` id and ``owner``, the bucket's zero-based index used for partitioning."""
        bucket_indices = {
            bucket: index for index, bucket in enumerate(dict.fromkeys(directory.slots))
        }
        slot_rows = [
            (slot, bucket, bucket_indices[bucket])
            for slot, bucket in enumerate(directory.slots)
        ]
        slots = create_local_df(
            self._spark, slot_rows, "slot long, bucket long, owner int"
        )
        return (
            df.withColumn("slot", _hash_prefix(directory.depth))
            .join(F.broadcast(slots), "slot", "left")
            .drop("slot")
        )

    def _publish(
        self, directory: Directory, batches: dict[str, tuple[int, str]]
    ) -> None:
        metadata = {
            "hash_bits": self._hash_bits,
            "slots": directory.slots,
            "stored": directory.stored,
            "batches": batches,
        }
        self._versions.publish_text(
            f"{self._n_versions + 1:08d}.json", json.dumps(metadata)
        )
        self._n_versions += 1
        self.directory, self._batches = directory, batches


def _hash_prefix(n_bits: int) -> Column:
    return F.shiftright("hash", 63 - n_bits)


def _merge_entries(df: DataFrame, *group_cols: str) -> DataFrame:
    agg_exprs = (
        "max(keep_id) AS keep_id",
        "sum(group_size) AS group_size",
        "min(coalesce(since, 0)) AS since",
    )
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))
