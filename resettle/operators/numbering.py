"""Compute global row numbers and running totals without shuffling all rows to a single partition.

Rows are range-partitioned, sorted and materialized once, which pins the otherwise nondeterministic range
bounds. Each partition is then processed independently and offset by the totals of the preceding ones,
so only per-partition aggregates are collected to the driver.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.runtime import materialize

OrderBy = Sequence[str | Column]


def number_rows(
    rows: DataFrame, order_by: OrderBy, name: str = "position", start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers in ascending order, nulls first.

    Apart from ties, the numbering is independent of the order and partitioning of the input.
    """
    indexed_df = _sorted_ranges(rows, order_by).withColumn(
        "_count", F.monotonically_increasing_id()
    )
    sorted_df = materialize(indexed_df, "numbered")
    offsets, position = {}, start
    for partition, min_id, n_rows in sorted(
        sorted_df.groupBy("_range").agg(F.min("_count"), F.count("*")).collect()
    ):
        offsets[partition] = position - min_id
        position += n_rows
    return sorted_df.withColumn(name, F.col("_count") + _lookup_by_range(offsets)).drop(
        "_range", "_count"
    )


def number_rows_by_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: OrderBy,
    name: str = "position",
    start: int = 1,
) -> DataFrame:
    """Assign row numbers within each group. Large groups are split across multiple tasks."""
    numbered_df = number_rows(rows, [*group_by, *order_by], "_overall").withColumn(
        "_group", F.struct(*group_by)
    )
    group_offsets_df = numbered_df.groupBy("_group").agg(
        F.min("_overall").alias("_first")
    )
    return (
        lookup_join(numbered_df, group_offsets_df, "_group")
        .withColumn(name, F.col("_overall") - F.col("_first") + start)
        .drop("_group", "_overall", "_first")
    )


def add_exclusive_prefix_sum(
    rows: DataFrame, order_by: OrderBy, sum_col: str, name: str
) -> DataFrame:
    """Add the sum of the non-null integer column ``sum_col`` over all preceding rows (0 for the first row)."""
    df = materialize(_sorted_ranges(rows, order_by), "totalled")
    offsets, total = {}, 0
    for partition, subtotal in sorted(df.groupBy("_range").sum(sum_col).collect()):
        offsets[partition] = total
        total += subtotal
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(
        name, F.sum(sum_col).over(window) - F.col(sum_col) + _lookup_by_range(offsets)
    ).drop("_range")


def _sorted_ranges(rows: DataFrame, order_by: OrderBy) -> DataFrame:
    # Use the input partition id as the last range key so that a skewed sort key can span several partitions.
    return (
        rows.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )


def _lookup_by_range(values: dict[int, int]) -> Column:
    lookup_array = [
        values.get(partition, 0) for partition in range(max(values, default=0) + 1)
    ]
    return F.from_json(F.lit(json.dumps(lookup_array)), "array<bigint>")[
        F.col("_range")
    ]
