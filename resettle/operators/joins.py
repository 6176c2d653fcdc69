"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from resettle.runtime import broadcast_bytes, fits_broadcast, task_count

# Hot keys are detected from a sample. Sampling only affects partitioning; every row is still joined.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 10

# Inputs within this fraction of the broadcast threshold fit in one task, regardless of skew.
_TINY_TABLE_FRACTION = 0.1

# A wide row's size is unknown until it is read, so assume it is _WIDE_ROW_FACTOR times the mean,
# but also that a task can always produce _WIDE_ROW_COUNT copies of it.
_WIDE_ROW_FACTOR = 32
_WIDE_ROW_COUNT = 128

# Size of one Bloom filter block as a broadcast table row. This many keys per block gives a 4% false positive rate.
_BYTES_PER_BLOCK = 32
_KEYS_PER_BLOCK = 8


class SkewProfile:
    """Hot values for several join keys of one DataFrame, computed lazily in a single pass."""

    def __init__(self, rows: DataFrame, *keys: Sequence[str], heavy: bool = False):
        self._rows = rows
        self._keys = [list(columns) for columns in keys]
        self._heavy = heavy

    def hot(self, columns: list[str]) -> dict[int, float]:
        """Map the hash of each key value that would fill over half a task to its estimated load, in tasks.

        Key frequencies sum to one, so there are fewer than two per task, or ``_WIDE_ROW_FACTOR`` times that if heavy.
        """
        return {
            key_hash: task_load
            for key_index, key_hash, task_load in self._loads
            if self._keys[key_index] == columns
        }

    @cached_property
    def _loads(self) -> list[Row]:
        if not self._heavy and fits_broadcast(self._rows, _TINY_TABLE_FRACTION):
            return []
        hashes = self._rows.select(
            F.array(*(F.xxhash64(*columns) for columns in self._keys)).alias("hashes")
        )
        sample = hashes if self._heavy else hashes.sample(_SAMPLE_FRACTION, seed=0)
        counts = (
            sample.select(F.posexplode("hashes").alias("key", "value"))
            .groupBy("key", "value")
            .count()
        )
        n_rows = counts.select(F.sum("count") / len(self._keys)).scalar()
        task_load = F.col("count") * task_count(self._rows.sparkSession) / n_rows
        if self._heavy:
            wide_row_load = F.least(
                task_load * _WIDE_ROW_FACTOR,
                F.col("count") / _WIDE_ROW_COUNT,
                F.lit(task_count(self._rows.sparkSession)),
            )
            task_load = F.greatest(task_load, wide_row_load)
        loads = counts.filter(F.col("count") >= _MIN_SAMPLE_HITS).select(
            "key", "value", task_load.alias("tasks")
        )
        return loads.filter("tasks > 0.5").collect()


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | SkewProfile | None = None,
    heavy: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key, salting hot keys.

    A table within the broadcast threshold is joined directly, since Spark then does not shuffle ``rows``.
    Otherwise each hot key, including null, is salted in proportion to its frequency, and only that key's
    ``table`` rows are replicated. AQE skew join handling is not enough here: it skips joins against an
    aggregate, such as a crosswalk, and it only considers a join's input size, whereas a file shared by
    many attachments inflates the output.

    Args:
        rows: The many side of the join.
        table: The lookup side of the join.
        on: Join key columns, with the same names and types on both sides.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_like: A DataFrame with the key distribution of ``rows`` that is cheaper to scan, such as
            ``rows`` before earlier joins; or its ``SkewProfile``, which several lookups can share.
        heavy: Whether lookup rows are so wide that a few hundred matches are expensive. If so, keys are
            counted exactly, even for small inputs, and moderately frequent keys are salted too.
    """
    keys = [on] if isinstance(on, str) else list(on)
    profile = rows if keys_like is None else keys_like
    if not isinstance(profile, SkewProfile):
        profile = SkewProfile(profile, keys, heavy=heavy)
    hot_keys = {} if fits_broadcast(table) else profile.hot(keys)
    if not hot_keys:
        return rows.join(table, keys, how)

    n_salts = _salt_count(keys, hot_keys)
    salted = rows.withColumn("_salt", F.pmod(row_salt(rows), n_salts))
    replicated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def row_salt(rows: DataFrame) -> Column:
    """Return a salt expression that distributes rows with the same key across partitions.

    Id columns spread distinct rows, and the input partition id spreads exact duplicates. Neither depends
    on row order, so a retried task sends each row to the same partition.
    """
    return F.hash(
        F.spark_partition_id(),
        *(name for name, dtype in rows.dtypes if dtype == "bigint"),
    )


def prefilter_capacity(spark: SparkSession) -> int:
    """Return the maximum key count at which :func:`prefilter` still drops nearly all non-matching rows."""
    return broadcast_bytes(spark) // _BYTES_PER_BLOCK * _KEYS_PER_BLOCK


def prefilter(table: DataFrame, included: DataFrame, key: str) -> DataFrame:
    """Drop rows of ``table`` whose key is not in ``included``, without shuffling them. False positives may remain.

    If there are too many keys to broadcast, a Bloom filter of 64-bit blocks is used instead. Its size is
    capped by the broadcast threshold, so the false positive rate grows with the number of keys.
    """
    keys = included.select(key)
    if fits_broadcast(keys):
        return table.join(keys, key, "left_semi")
    return (
        _bloom_join(table, keys, key, "left_semi")
        if prefilter_capacity(table.sparkSession) > 0
        else table
    )


def anti_join(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded``, using an exact anti-join that avoids shuffling most rows.

    Above the broadcast threshold, ``rows`` is scanned twice, and only rows that match the Bloom filter of
    :func:`prefilter` are shuffled. If the keys exceed the filter's capacity, all rows are shuffled.
    """
    keys = excluded.select(key)
    if fits_broadcast(keys) or keys.count() > prefilter_capacity(rows.sparkSession):
        return lookup_join(rows, keys, key, "left_anti").select(*_quoted_columns(rows))
    unmatched, candidates = (
        _bloom_join(rows, keys, key, how) for how in ("left_anti", "left_semi")
    )
    return unmatched.union(
        lookup_join(candidates, keys, key, "left_anti").select(*_quoted_columns(rows))
    )


def _quoted_columns(rows: DataFrame) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in rows.columns]


def _bloom_join(table: DataFrame, keys: DataFrame, key: str, how: str) -> DataFrame:
    block_index = F.pmod(
        F.xxhash64(key), F.lit(broadcast_bytes(table.sparkSession) // _BYTES_PER_BLOCK)
    )
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    blocks = keys.groupBy(block_index.alias("_block")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return table.join(
        F.broadcast(blocks),
        (block_index == F.col("_block")) & F.expr(f"({mask}) & ~_bits = 0"),
        how,
    )


def _salt_count(keys: list[str], hot_keys: dict[int, float]) -> Column:
    """Return the number of salt buckets for a row's key, so that each hot key bucket is at most 1/16 of a task."""
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, task_load in hot_keys.items():
        hashes_by_salt_count[2 ** math.ceil(math.log2(16 * task_load))].append(hot_hash)
    key_hash = F.xxhash64(*keys)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
