"""Audit the amounts and date ranges of legacy contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.contracts import rounded_amounts
from resettle.operators.intervals import count_overlaps
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import AMOUNT_FIELDS


def audit_amount_rounding(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute control totals per company and amount column, before and after rounding to integers.

    Values that cannot be cast to an integer are counted in ``n_unfit`` and excluded from both sums.
    Each amount is summed in its original data type, so decimal totals are exact.
    """
    contracts = open_source(spark, source).table("hr_contract")
    rounded = contracts.withColumns(
        {f"{name}_int": value for name, value in rounded_amounts(contracts).items()}
    )
    total_exprs = [f"""struct(
            '{name}' AS amount,
            count_if({name} IS NULL) AS n_null,
            count({name}) - count({name}_int) AS n_unfit,
            count({name}_int) AS n_fit,
            count_if({name} <> {name}_int) AS n_changed,
            double(coalesce(sum(if({name}_int IS NULL, NULL, {name})), 0)) AS sum_before,
            coalesce(sum({name}_int), 0) AS sum_after
        )""" for name in AMOUNT_FIELDS]
    company_totals = rounded.groupBy("company_id").agg(
        F.expr(f"array({', '.join(total_exprs)}) AS totals")
    )
    return company_totals.select("company_id", F.inline("totals"))


def audit_contract_overlaps(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find open or closed contracts with overlapping dates for the same employee, which the target may reject."""
    intervals = (
        read_in_scope(open_source(spark, source), "hr_contract", settings)
        .filter(
            "state IN ('open', 'close') AND employee_id IS NOT NULL AND date_start IS NOT NULL"
        )
        .filter("date_end IS NULL OR date_end >= date_start")
        .select("id", "employee_id", "date_start", "date_end")
    )
    overlap_counts = count_overlaps(intervals, "employee_id", "date_start", "date_end")
    return overlap_counts.filter("n_overlaps > 0").select(
        "id", "employee_id", "n_overlaps"
    )
