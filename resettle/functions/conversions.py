"""Conversions from legacy column types to target column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def to_text(value: Column) -> Column:
    """Cast a value to a string without additional formatting."""
    return value.cast("string")


def date_to_text(value: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``YYYY-MM-DD``."""
    return to_text(value.cast("date"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift times that fall in a daylight saving gap.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def round_to_int(amount: Column, source_type: DataType) -> Column:
    """Round to the nearest 32-bit integer, returning null for NaN, infinite, out-of-range or unparseable values.

    Ties are rounded as in a database cast: away from zero for decimals, to even for floats.
    Booleans are cast to 1 (true) or 0 (false).
    """
    if isinstance(source_type, DecimalType):
        rounded = F.round(amount)
    elif isinstance(source_type, FractionalType):
        rounded = F.rint(amount)
    else:
        rounded = amount.try_cast("bigint")
    return F.when(rounded.between(INT_MIN, INT_MAX), rounded.cast("int"))


def to_json_text(value: Column) -> Column:
    """Serialize a struct or an array of structs to JSON, preserving null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
