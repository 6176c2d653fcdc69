"""Select and reshape rows and columns to match a target schema."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.errors import MissingRecordError


def map_fields(
    rows: DataFrame, keep: Iterable[str] = (), /, **renamed: str
) -> DataFrame:
    """Select the ``renamed`` columns, given as ``new_name="old_name"``, and then those in ``keep``."""
    return rows.selectExpr(
        *(f"`{old}` AS `{new}`" for new, old in renamed.items()),
        *(f"`{c}`" for c in keep),
    )


def set_constants(rows: DataFrame, **values: bool | int | str) -> DataFrame:
    """Set columns to literal values. Integers are treated as ids and cast to ``bigint``."""
    return rows.withColumns(
        {
            name: F.lit(value).cast("bigint") if type(value) is int else F.lit(value)
            for name, value in values.items()
        }
    )


def clear_fields(rows: DataFrame, *columns: str) -> DataFrame:
    """Set columns to null, preserving their data types."""
    return rows.withColumns(
        {name: F.lit(None).cast(rows.schema[name].dataType) for name in columns}
    )


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, a name-to-type mapping. Missing columns become null."""
    exprs = {name.lower(): f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) `{name}`"
            for name, dtype in schema.items()
        )
    )


def stack_values(row_exprs: Sequence[Sequence[str]], *names: str) -> Column:
    """Unpivot each row into one row per tuple of SQL expressions in ``row_exprs``, with columns ``names``."""
    return F.expr(f"stack({len(row_exprs)}, {', '.join(chain(*row_exprs))})").alias(
        *names
    )


def fetch_required_row(rows: DataFrame, record_id: int, entity_name: str) -> DataFrame:
    """Return the row with the given id, or raise ``MissingRecordError`` with ``entity_name`` in the message."""
    matched_df = rows.filter(F.col("id") == record_id)
    if matched_df.isEmpty():
        raise MissingRecordError(f"there is no {entity_name} with id {record_id}")
    return matched_df


def first_per_key(rows: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``order_by``. Pre-aggregates before the shuffle."""
    value_struct = F.struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key)
        .agg(F.min_by(value_struct, order_by).alias("_first"))
        .select(key, "_first.*")
    )
