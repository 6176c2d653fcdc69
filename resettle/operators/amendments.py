"""Merge-on-read patches and deletions, stored separately from the base table.

Each row has ``_written``, the number of the step that wrote it. Each amendment has ``as_of``, the number
of the preceding step, and applies to rows written at or before that step. A key can therefore be deleted
and reinserted, and the latest patch to a field takes precedence regardless of read order.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITTEN_COLUMN = "_written"


def as_patches(rows: DataFrame, as_of: int) -> DataFrame:
    """Wrap each column after the key in an ``(as_of, value)`` struct. A null struct leaves its field unchanged."""
    key, *fields = rows.columns
    version = F.lit(as_of).alias("as_of")
    return rows.select(
        key,
        *(F.struct(version, F.col(name).alias("value")).alias(name) for name in fields),
    )


def as_deletions(keys: DataFrame, as_of: int) -> DataFrame:
    """Convert single-column or composite keys to tombstones versioned by ``as_of``."""
    return keys.withColumn("as_of", F.lit(as_of))


def latest_patches(patches: DataFrame) -> DataFrame:
    """Return one row per key with the latest patch for each field."""
    key, *fields = patches.columns
    return patches.groupBy(key).agg(*(F.max(name).alias(name) for name in fields))


def latest_deletions(deletions: DataFrame) -> DataFrame:
    """Return the latest deletion for each key."""
    return deletions.groupBy(*deletions.columns[:-1]).agg(F.max("as_of").alias("as_of"))


def apply_patches(rows: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the latest patches to ``rows``. Spark eliminates the join if no patched column is read."""
    key, *fields = patches.columns
    latest = latest_patches(patches).toDF(key, *(f"_patch_{name}" for name in fields))
    patched_cols = {
        name: F.expr(
            f"if(_patch_{name}.as_of >= {WRITTEN_COLUMN}, _patch_{name}.value, `{name}`)"
        )
        for name in fields
    }
    return (
        rows.join(latest, key, "left").withColumns(patched_cols).select(*rows.columns)
    )


def apply_deletions(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """Filter out rows that were deleted after they were written. Key comparison is null-safe."""
    keys = deletions.columns[:-1]
    tombstones = deletions.toDF(*(f"_deleted_{name}" for name in deletions.columns))
    keys_match = reduce(
        and_, (F.col(name).eqNullSafe(F.col(f"_deleted_{name}")) for name in keys)
    )
    return rows.join(
        tombstones,
        keys_match & (F.col("_deleted_as_of") >= F.col(WRITTEN_COLUMN)),
        "left_anti",
    )
