"""Nest child rows into arrays per parent, and explode them back into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.operators.numbering import number_rows_by_group


def nest_children(
    df: DataFrame, key: str, fields: Sequence[str], name: str
) -> DataFrame:
    """Collect each parent's children into one array, sorted by ``fields`` and keeping duplicates.

    An array is a single value and must fit in a task's memory. If the data may be heavily skewed
    towards one parent, use :func:`nest_in_pages`.
    """
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name)
    )


def nest_in_pages(
    df: DataFrame,
    key: str,
    fields: Sequence[str],
    name: str,
    page_size: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per parent and 1-based ``page``, with an array of up to ``page_size`` children.

    Children are sorted by ``order_by``, which defaults to ``fields``. A task never holds more than one page
    of a parent's children in memory, however many there are.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered_df = number_rows_by_group(df, [key], order_by or fields, "_index", start=0)
    children = F.sort_array(F.collect_list(F.struct("_index", *fields)))
    page = F.expr(f"_index div {page_size} + 1 AS page")
    return numbered_df.groupBy(key, page).agg(
        reshape_children(children, fields).alias(name)
    )


def reshape_children(
    children: Column,
    fields: Sequence[str],
    extra_cols: Mapping[str, Column] | None = None,
) -> Column:
    """Select ``fields`` from each struct in an array and append ``extra_cols`` from the parent row."""
    parent_cols = [column.alias(name) for name, column in (extra_cols or {}).items()]
    return F.transform(
        children,
        lambda child: F.struct(
            *(child[name].alias(name) for name in fields), *parent_cols
        ),
    )


def unnest_children(parent_df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array into rows with the parent's other columns, a 1-based ``position`` and the element's fields."""
    parent_cols = [name for name in parent_df.columns if name != array_col]
    exploded_df = parent_df.select(
        *parent_cols, F.posexplode(array_col).alias("_index", "_child")
    )
    return exploded_df.select(
        *parent_cols, F.expr("_index + 1L AS position"), "_child.*"
    )
