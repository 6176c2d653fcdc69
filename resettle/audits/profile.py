"""Profile legacy text columns to determine what the target fields must support."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.runtime import create_local_df
from resettle.sources.tables import SourceLike, open_source

_PROFILE_CONDITIONS = {
    "n_null": "value IS NULL",
    "n_empty": "value = ''",
    "n_padded": "startswith(value, ' ') OR endswith(value, ' ')",
    "n_control": r"value RLIKE r'[\x00-\x1F]'",
    "n_non_ascii": "octet_length(value) > length(value)",
}


def profile_employee_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Run :func:`profile_text_columns` on the legacy employees of all companies."""
    return profile_text_columns(open_source(spark, source).table("hr_employee"))


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, empty, padded, control-character, non-ASCII and distinct counts and max length per string column.

    The table is scanned once, and each distinct value is evaluated once.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    values = df.unpivot([], string_cols, "column_name", "value").selectExpr(
        "*", "1L AS n"
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholder_rows = create_local_df(
        df.sparkSession, [(name, None, 0) for name in string_cols], values.schema
    )
    value_counts = (
        values.union(placeholder_rows)
        .groupBy("column_name", "value")
        .agg(F.expr("sum(n) AS n"))
    )
    return value_counts.groupBy("column_name").agg(
        *(
            F.expr(f"sum(if({condition}, n, 0)) AS {metric}")
            for metric, condition in _PROFILE_CONDITIONS.items()
        ),
        F.expr("count(value) AS n_distinct"),
        F.expr("max(length(value)) AS max_length"),
    )
