"""Validate legacy rows and quarantine those that cannot be loaded, without failing the job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.contracts import has_invalid_amount
from resettle.flows.reasons import NAME_REQUIRED
from resettle.operators.joins import lookup_join
from resettle.operators.rules import Rules, apply_reject_rules, build_reject_log
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.store import TableStore

EMPLOYEE_RULES: Rules = {
    **NAME_REQUIRED,
    "born_after_joining": "birthday > join_date",
    "badge_taken": "badge_holder_id < id",
}


def quarantine_employees(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    rules: Rules = EMPLOYEE_RULES,
) -> DataFrame:
    """Validate in-scope employees against ``rules``, write accepted and rejected rows, and return each row's result.

    Rules can reference the legacy columns and ``badge_holder_id``, the lowest id with the same badge number.
    """
    employees = read_in_scope(open_source(spark, source), "hr_employee", settings)
    badge_holders = (
        employees.filter("idc_no <> ''")
        .groupBy("idc_no")
        .agg(F.expr("min(id) AS badge_holder_id"))
    )
    validated = apply_reject_rules(
        lookup_join(employees, badge_holders, "idc_no"), rules
    )
    accepted, rejects = quarantine_rows(
        TableStore(spark, output_dir), "quarantine_employees", employees, validated
    )
    return accepted.selectExpr(
        "id AS source_key", "true AS accepted", "string(NULL) AS reason"
    ).union(rejects.selectExpr("source_key", "false", "reason"))


def quarantine_contracts(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the contracts that a load would drop or fail on, across all companies."""
    legacy = open_source(spark, source)
    contracts = legacy.table("hr_contract")
    employees = legacy.table("hr_employee").selectExpr(
        "id AS employee_id", "true AS employee_known"
    )
    rules = {
        "amount_unfit": has_invalid_amount(contracts),
        "employee_unknown": "employee_known IS NULL",
        "start_missing": "date_start IS NULL",
        "ends_before_start": "date_end < date_start",
    }
    validated = apply_reject_rules(
        lookup_join(contracts, employees, "employee_id"), rules
    )
    _, rejects = quarantine_rows(
        TableStore(spark, output_dir),
        "quarantine_contracts",
        contracts,
        validated,
        "company_id",
    )
    return rejects.select("source_key", "company_id", "reason")


def quarantine_rows(
    store: TableStore, flow: str, df: DataFrame, validated: DataFrame, *extra_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return the accepted rows of ``df`` and the reject log.

    ``validated`` holds the same rows with a reject reason. The rules are evaluated once, on only the columns
    they need. The rejected ids are then removed from the full-width rows with an anti join, so each row
    ends up in exactly one of the two tables.
    """
    reject_log = build_reject_log(
        validated.withColumnRenamed("id", "source_key"), flow, *extra_cols
    )
    with store.step(flow) as step:
        rejects = step.replace(f"rejects/{flow}", reject_log)
        accepted = df.join(rejects.selectExpr("source_key AS id"), "id", "left_anti")
        return step.replace(f"accepted/{flow}", accepted), rejects
