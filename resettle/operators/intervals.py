"""Count overlapping date ranges without a pairwise self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join

_OPEN_END_DAY = 2**31 - 1


def count_overlaps(
    rows: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``n_overlaps``, the number of other ranges with the same key that overlap the row's range.

    Both bounds are inclusive, and a null end date is open-ended. The overlap count is the number of other
    ranges started by a range's last day, minus those ended before its first. Both are running totals over
    one row per key and day, so a window partition is bounded by distinct dates rather than by row count.
    """
    ranges = rows.withColumns(
        {
            "_from": F.unix_date(start_col),
            "_to": F.coalesce(F.unix_date(end_col), F.lit(_OPEN_END_DAY)),
        }
    )
    events = ranges.selectExpr(
        key, "stack(2, _from, 1, 0, _to, 0, 1) AS (day, begins, ends)"
    )
    daily_counts = events.groupBy(key, "day").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    window = Window.partitionBy(key).orderBy("day")
    started = daily_counts.select(
        key, F.col("day").alias("_to"), F.sum("begins").over(window).alias("_begun")
    )
    ended = daily_counts.select(
        key,
        F.col("day").alias("_from"),
        (F.sum("ends").over(window) - F.col("ends")).alias("_ended"),
    )
    with_counts = lookup_join(
        lookup_join(ranges, started, [key, "_to"]),
        ended,
        [key, "_from"],
        keys_like=ranges,
    )
    return with_counts.select(
        *rows.columns, F.expr("_begun - _ended - 1 AS n_overlaps")
    )
