"""Previews of the field mappings and type conversions applied to legacy values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.children import REFEREE_FIELDS
from resettle.flows.contracts import rounded_amounts
from resettle.flows.workforce import EMPLOYEE_DATES, map_employee_fields
from resettle.functions.conversions import date_to_text, to_json_text
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import RENAMED_EMPLOYEE_FIELDS


def renamed_employee_fields(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each employee's values for the fields that are renamed in the target."""
    return _read_all_employees(spark, source).select(
        "old_id", *RENAMED_EMPLOYEE_FIELDS.values()
    )


def employee_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each employee's dates as the strings sent to the target."""
    return _read_all_employees(spark, source).select("old_id", *EMPLOYEE_DATES)


def birthplaces(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each employee's place of birth as the string sent to the target."""
    return _read_all_employees(spark, source).select("old_id", "place_of_birth")


def jobs_to_create(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the job records to insert, including their constant columns."""
    jobs = (
        Migration.under_way(spark, source, settings=settings)
        .change("migrate_jobs")
        .rows
    )
    return jobs.select("old_id", "name", "company_id", "active")


def departments_to_create(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the department records to insert, with foreign keys left null until the second pass."""
    departments = (
        Migration.under_way(spark, source, settings=settings)
        .change("migrate_departments")
        .rows
    )
    return departments.select(
        "old_id", "name", "source_parent_id", "parent_id", "manager_id"
    )


def work_entry_days(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each contract's work entry range, with timestamps truncated to date strings."""
    date_columns = (
        date_to_text(F.col(name)).alias(name)
        for name in ("date_generated_from", "date_generated_to")
    )
    return open_source(spark, source).table("hr_contract").select("id", *date_columns)


def whole_amounts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each contract's amounts rounded to integers, or null where an amount cannot be cast."""
    contracts = open_source(spark, source).table("hr_contract")
    return contracts.select(
        "id", *(value.alias(name) for name, value in rounded_amounts(contracts).items())
    )


def referees_as_json(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each referee serialized as a JSON object, including null fields."""
    referees = open_source(spark, source).table("employee_references")
    return referees.select(
        "empl_id", to_json_text(F.struct(*REFEREE_FIELDS)).alias("referee_json")
    )


def _read_all_employees(spark: SparkSession, source: SourceLike) -> DataFrame:
    return map_employee_fields(
        open_source(spark, source).table("hr_employee"), DEFAULT_SETTINGS
    )
