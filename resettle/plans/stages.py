"""Standalone jobs that each run one migration stage against an existing target.

Each job writes its target table and rejects, and returns the result. Jobs that create records are not
idempotent and will duplicate existing ones; use the ``catch_up`` jobs to insert only missing records.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.tables import SourceLike
from resettle.targets import models
from resettle.targets.changes import ChangeResult


def migrate_company(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Copy the legacy company's name, email and phone onto the target's. Returns all target companies."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_company"
    )
    return _select_update_result(result, models.FIELDS[models.COMPANY], "updated")


def migrate_company_partner(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Copy the company's address record onto the target's. Returns all target partners."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_company_partner"
    )
    return _select_update_result(result, models.FIELDS[models.PARTNER], "updated")


def migrate_jobs(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create company-specific and shared job positions. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_jobs"
    )
    return result.records.select("id", "old_id", "name", "company_id")


def migrate_departments(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create company-specific and shared departments, with parent and manager unset. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_departments"
    )
    return result.records.select(
        "id", "old_id", "name", "active", "company_id", "parent_id", "manager_id"
    )


def migrate_employees(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create the company's employees, mapping department and job to target ids. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_employees"
    )
    return result.records.selectExpr(
        "id",
        *(
            name
            for name in models.FIELDS[models.EMPLOYEE]
            if name != models.PHOTO_FIELD
        ),
    )


def relink_departments(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set the parent and manager of loaded departments. Returns these foreign keys for all target departments."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "relink_departments"
    )
    return _select_update_result(
        result, ["old_id", "parent_id", "manager_id"], "relinked"
    )


def relink_employees(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set the manager and coach of loaded employees. Returns these foreign keys for all target employees."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "relink_employees"
    )
    return _select_update_result(
        result, ["old_id", "parent_id", "coach_id"], "relinked"
    )


def migrate_emergency_contacts(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create emergency contacts for loaded employees, skipping unnamed contacts. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_emergency_contacts"
    )
    return result.records.select("id", *models.FIELDS[models.EMERGENCY_CONTACT])


def migrate_employee_references(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create referees for loaded employees, skipping unnamed referees. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_employee_references"
    )
    return result.records.select("id", *models.FIELDS[models.REFEREE])


def migrate_employee_photos(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Set employees' photos from the file store.

    Returns every target employee with its ``outcome``: ``set``, ``no_photo``, ``file_missing`` or
    ``empty_file``. Only ``set`` means the record was updated.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    attempted_df = migration.apply("migrate_employee_photos").records
    no_photo_df = migration.target.read(models.EMPLOYEE).join(
        attempted_df, "id", "left_anti"
    )
    outcomes_df = attempted_df.selectExpr(
        "id",
        "source_key AS attachment_id",
        "coalesce(reason, 'set') AS outcome",
        models.PHOTO_FIELD,
    )
    return outcomes_df.union(no_photo_df.selectExpr("id", "NULL", "'no_photo'", "NULL"))


def migrate_employee_documents(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create loaded employees' documents with their content. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_employee_documents"
    )
    return result.records.select("id", "attachment_id", *models.FIELDS[models.DOCUMENT])


def migrate_contracts(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create contracts for loaded employees, with integer amounts. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_contracts"
    )
    return result.records.selectExpr("id", *models.FIELDS[models.CONTRACT])


def migrate_contract_attachments(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create file attachments for loaded contracts. Returns the new records."""
    result = Migration.under_way(spark, source, target_dir, settings).apply(
        "migrate_contract_attachments"
    )
    return result.records.select(
        "id", "attachment_id", *models.FIELDS[models.ATTACHMENT]
    )


def _select_update_result(
    result: ChangeResult, fields: Iterable[str], flag_column: str
) -> DataFrame:
    return result.records.selectExpr(
        "id",
        *fields,
        f"last_patch IS NOT NULL AND last_patch.reason IS NULL AS {flag_column}",
    )
