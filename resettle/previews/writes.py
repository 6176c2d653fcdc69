"""Previews of target tables after a write. All writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from resettle.flows.reasons import NAME_REQUIRED
from resettle.operators.keys import fetch_source_fields
from resettle.operators.rules import Rules, apply_reject_rules
from resettle.operators.updates import update_by_key
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.tables import SourceLike
from resettle.targets.models import DEPARTMENT, JOB, LEGACY_TABLES


def jobs_after_load(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the full job table after inserting the legacy jobs with new ids."""
    migration = Migration.under_way(spark, source, settings=settings)
    migration.apply("migrate_jobs")
    return migration.target.read(JOB).select("id", "old_id", "name", "active")


def jobs_with_legacy_names(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return the job table with each loaded job's legacy name restored, even if it is null."""
    return _restore_legacy_names(
        Migration.under_way(spark, source, target_dir), JOB, {}
    ).drop("reason")


def departments_with_legacy_names(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return the department table with each loaded department's legacy name restored. Blank names are rejected."""
    return _restore_legacy_names(
        Migration.under_way(spark, source, target_dir), DEPARTMENT, NAME_REQUIRED
    )


def _restore_legacy_names(migration: Migration, model: str, rules: Rules) -> DataFrame:
    records = migration.target.read(model).select("id", "old_id", "name", "active")
    legacy = migration.source.table(LEGACY_TABLES[model])
    patch = fetch_source_fields(
        records.select("id", "old_id"), legacy, ["name"], "inner"
    )
    return update_by_key(records, apply_reject_rules(patch, rules), ["name"]).select(
        *records.columns, "last_patch.reason"
    )
