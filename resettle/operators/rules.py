"""Row-level validation. Rows that cannot be loaded stay in the DataFrame, flagged with a reject ``reason``."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each reason to its condition, as a Column or SQL expression. Earlier entries take precedence.
Rules = Mapping[str, Column | str]

NOT_TRIED = "not_tried"


def first_match(rules: Rules, default: str | None = None) -> Column:
    """Return the name of the first matching rule, or ``default``. A null condition counts as false."""
    cases = (
        F.when(F.expr(cond) if isinstance(cond, str) else cond, name)
        for name, cond in rules.items()
    )
    return F.coalesce(*cases, F.lit(default).cast("string"))


def ensure_reason_column(df: DataFrame) -> DataFrame:
    """Add a null ``reason`` column if there is none."""
    return (
        df if "reason" in df.columns else df.selectExpr("*", "string(NULL) AS reason")
    )


def apply_reject_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Set ``reason`` on rows that match a reject rule, preserving any existing reason."""
    return ensure_reason_column(df).withColumn(
        "reason", F.coalesce("reason", first_match(rules))
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return df.filter("reason IS NULL")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return df.filter("reason IS NOT NULL")


def build_reject_log(df: DataFrame, flow: str, *extra_cols: str) -> DataFrame:
    """Return the rejected rows as ``(flow, source_key, reason)`` plus any ``extra_cols``."""
    return filter_rejected(df).select(
        F.lit(flow).alias("flow"), "source_key", "reason", *extra_cols
    )


def skip_after_first_failure(
    df: DataFrame, fatal_reasons: Collection[str], order_col: str = "position"
) -> DataFrame:
    """Mark every row after the first fatal failure as ``not_tried``, whether or not it is valid."""
    failed_position = (
        df.filter(F.col("reason").isin(*fatal_reasons)).agg(F.min(order_col)).first()[0]
    )
    if failed_position is None:
        return df
    return df.withColumn(
        "reason",
        F.when(F.col(order_col) > failed_position, NOT_TRIED).otherwise(
            F.col("reason")
        ),
    )


def skip_all_on_failure(df: DataFrame, fatal_reasons: Collection[str]) -> DataFrame:
    """Mark all valid rows as ``not_tried`` if any row has one of the ``fatal_reasons``."""
    if not fatal_reasons or df.filter(F.col("reason").isin(*fatal_reasons)).isEmpty():
        return df
    return df.fillna(NOT_TRIED, ["reason"])
