"""A file store bucketed by file name, so that a content lookup shuffles only the requesting rows.

A bucketed join sends all rows with the same file name to one task, which must output the content for each
of them. To avoid this skew, a file shared by many attachments is replicated across buckets under salted
join keys (slots), and its rows are distributed among them. This adds at most a few replicas per bucket.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join, row_salt
from resettle.runtime import materialize, task_count
from resettle.store import TableStore

SHARED_FILES_TABLE = "copies_of_shared_files"
_FILES_TABLE = "files"
_STEP_NAME = "pack_files"

# Target workload per bucket in bytes, counting each file once per referencing attachment (at least once).
_BUCKET_BYTES = 256 << 20

# Estimated per-row overhead, excluding content.
_ROW_BYTES = 256

# Maximum fraction of a bucket's workload assigned to one slot.
_SLOT_FRACTION = 1 / 16

# Up to this many rows, slot keys are pushed down to the scan to prune buckets and row groups.
_SMALL_ROW_COUNT = 1000


def pack(
    store: TableStore, files: DataFrame, sizes: DataFrame, uses: DataFrame
) -> None:
    """Write files to a bucketed table, sorted by name. This is the only step that shuffles their content.

    Args:
        store: The destination table store.
        files: ``store_fname`` and ``content`` of each file.
        sizes: ``store_fname`` and ``n_bytes`` of each file.
        uses: One ``store_fname`` per row that references a file. Only affects load balancing.
    """
    spark = store.spark
    # Hashes are much smaller than names, and a collision only causes unnecessary replication.
    name_hash = F.xxhash64("store_fname").alias("name_hash")
    uses = uses.filter("store_fname IS NOT NULL").select("store_fname", name_hash)
    file_stats = sizes.select(name_hash, "n_bytes").join(
        uses.groupBy("name_hash").count(), "name_hash", "full"
    )
    workload_expr = (
        f"double(coalesce(count, 1)) * (coalesce(n_bytes, 0) + {_ROW_BYTES}) AS work"
    )
    workloads = materialize(
        file_stats.selectExpr("name_hash", "count", workload_expr), "file-loads"
    )
    total_bytes = workloads.agg(F.sum("work")).first()[0] or 1
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    n_buckets = min(
        max(task_count(spark), math.ceil(total_bytes / _BUCKET_BYTES)), max_buckets
    )

    n_copies = F.least(
        "count", F.ceil(F.col("work") / (_SLOT_FRACTION * total_bytes / n_buckets))
    ).alias("n_copies")
    with store.step(_STEP_NAME) as step:
        hot_keys = (
            workloads.filter("count > 1")
            .select("name_hash", n_copies)
            .filter("n_copies > 1")
        )
        hot_key_refs = lookup_join(
            uses, materialize(hot_keys, "shared-files"), "name_hash", "inner"
        )
        hot_keys = step.replace(
            SHARED_FILES_TABLE,
            hot_key_refs.groupBy("store_fname").agg(
                F.max("n_copies").alias("n_copies")
            ),
        )
        salts = F.explode(F.expr("sequence(0, coalesce(n_copies, 1) - 1)"))
        replicas = files.join(hot_keys, "store_fname", "left").withColumn("copy", salts)
        n_bytes = F.length("content").cast("bigint").alias("n_bytes")
        slots = replicas.select(
            _slot_key("copy"), "store_fname", "copy", n_bytes, "content"
        )
        step.replace_bucketed(_FILES_TABLE, slots, n_buckets)
        step.facts["n_buckets"] = n_buckets


class BucketLayout:
    """Reader for the bucketed file store written by :func:`pack`."""

    def __init__(self, store: TableStore):
        self._slots = store.read(_FILES_TABLE)
        self._shared = store.read(SHARED_FILES_TABLE)
        self._n_buckets = store.facts(_STEP_NAME)["n_buckets"]

    def files(self) -> DataFrame:
        """Return ``store_fname``, ``n_bytes`` and ``content`` for each file, excluding extra replicas."""
        return self._slots.filter("copy = 0").select(
            "store_fname", "n_bytes", "content"
        )

    def with_content(self, rows: DataFrame) -> DataFrame:
        """Add ``content``, null for missing files. Each bucket's hash join builds on ``rows`` and streams the files."""
        # Null file names never match, so they can be salted across all buckets.
        n_copies = F.expr(
            f"if(store_fname IS NULL, {round(self._n_buckets / _SLOT_FRACTION)}, coalesce(n_copies, 1))"
        )
        salted = lookup_join(rows, self._shared, "store_fname").withColumn(
            "slot", _slot_key(F.pmod(row_salt(rows), n_copies))
        )
        slots = self._slots.select("slot", "content")
        if (
            len(
                first_rows := salted.select("store_fname", "n_copies").take(
                    _SMALL_ROW_COUNT + 1
                )
            )
            <= _SMALL_ROW_COUNT
        ):
            slot_keys = {
                f"{salt}:{name}"
                for name, n in set(first_rows)
                for salt in range(n or 1)
            }
            slots = (
                slots.filter(F.col("slot").isin(*slot_keys, ""))
                if len(slot_keys) <= _SMALL_ROW_COUNT
                else slots
            )
        partitioned = salted.repartition(self._n_buckets, "slot").hint("shuffle_hash")
        other_columns = (name for name in rows.columns if name != "store_fname")
        return partitioned.join(slots, "slot", "left").select(
            "store_fname", *other_columns, "content"
        )


def _slot_key(salt: Column | str) -> Column:
    return F.concat_ws(":", salt, "store_fname").alias("slot")
