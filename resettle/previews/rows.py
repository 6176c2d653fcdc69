"""Previews of scope filters and load order."""

from pyspark.sql import DataFrame, SparkSession

from resettle.flows.workforce import ROOTS_FIRST_ORDER, map_department_fields
from resettle.functions.predicates import is_non_seed, is_active
from resettle.operators.numbering import number_rows
from resettle.operators.rules import (
    accepted,
    apply_reject_rules,
    skip_after_first_failure,
)
from resettle.operators.shaping import fetch_required_row
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import EMPLOYEE, JOB


def legacy_contracts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Read the legacy contract table with its declared schema."""
    return open_source(spark, source).table("hr_contract")


def company_address(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the single partner record to migrate. Raises if it is missing."""
    return fetch_required_row(
        open_source(spark, source).table("res_partner"),
        settings.partner_id,
        "legacy partner",
    )


def target_employees(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return the employees visible to target lookups: all of them, including archived ones."""
    employees = Migration.under_way(spark, source, target_dir).target.read(EMPLOYEE)
    return employees.select(
        "id", "old_id", "name", "work_email", "work_phone", "active"
    )


def active_target_jobs(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return the jobs visible to target lookups, which exclude archived ones."""
    jobs = Migration.under_way(spark, source, target_dir).target.read(JOB)
    return jobs.filter(is_active()).select("id", "old_id", "name")


def contracts_in_scope(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the company's contracts. Contracts with a null ``company_id`` are excluded."""
    return read_in_scope(open_source(spark, source), "hr_contract", settings).select(
        "id", "name", "employee_id", "company_id"
    )


def jobs_in_scope(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the company's job positions and the shared ones."""
    return read_in_scope(open_source(spark, source), "hr_job", settings)


def departments_in_scope(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the company's non-seed departments and all shared departments, seed or not."""
    return read_in_scope(open_source(spark, source), "hr_department", settings)


def added_employees(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the employees of all companies, excluding seed records that already exist in the target."""
    employees = open_source(spark, source).table("hr_employee")
    return employees.filter(is_non_seed(settings.built_in_employees)).select(
        "id", "name", "company_id"
    )


def named_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the emergency contacts with a non-null name, including empty strings."""
    return read_in_scope(
        open_source(spark, source), "emergency_contacts", DEFAULT_SETTINGS
    )


def department_load_order(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number departments in id assignment order, with root departments first."""
    departments = map_department_fields(
        read_in_scope(open_source(spark, source), "hr_department", settings)
    )
    return number_rows(
        departments.select("old_id", "source_parent_id"), ROOTS_FIRST_ORDER
    )


def contract_load_order(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Number contracts in load order, which is by legacy id."""
    contracts = read_in_scope(open_source(spark, source), "hr_contract", settings)
    return number_rows(
        contracts.selectExpr("id AS old_id", "date_start", "date_end"), ["old_id"]
    )


def contracts_before_first_bad_term(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the contracts that a fail-fast load would accept before the first with ``date_end < date_start``."""
    rules = {"ends_before_start": "date_end < date_start"}
    validated = apply_reject_rules(contract_load_order(spark, source, settings), rules)
    return accepted(skip_after_first_failure(validated, rules)).select(
        "old_id", "position"
    )
