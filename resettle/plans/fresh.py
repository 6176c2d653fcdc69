"""Initial load jobs that run part of the migration into a fresh target and report the results."""

from contextlib import suppress
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import LoadStoppedError
from resettle.flows.reasons import NAME_REQUIRED
from resettle.operators.rules import NOT_TRIED, first_match
from resettle.operators.shaping import conform_to_schema, set_constants
from resettle.plans.migration import STAGES, Migration
from resettle.runtime import create_local_df
from resettle.settings import DEFAULT_SETTINGS, LENIENT_SETTINGS, Settings
from resettle.sources.tables import SourceLike
from resettle.targets.models import (
    ATTACHMENT,
    CONTRACT,
    DEPARTMENT,
    EMPLOYEE,
    LEGACY_TABLES,
)
from resettle.targets.tables import Target

SETUP_STAGES = (
    "migrate_company",
    "migrate_company_partner",
    "migrate_jobs",
    "migrate_departments",
)
WORKFORCE_STAGES = ("migrate_jobs", "migrate_departments", "migrate_employees")


def migrate_workforce_fresh(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load jobs, departments and employees and remap their foreign keys. Returns the org chart with new ids."""
    migration = Migration.fresh(spark, source, target_dir, settings)
    migration.run([*WORKFORCE_STAGES, "relink_departments", "relink_employees"])
    fk_cols = ["parent_id", "manager_id", "coach_id", "department_id", "job_id"]
    return _get_migrated_records(
        migration.target, [DEPARTMENT, EMPLOYEE], dict.fromkeys(fk_cols, "bigint")
    )


def migrate_contracts_fresh(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = LENIENT_SETTINGS,
) -> DataFrame:
    """Load contracts and their attachments, after the records they reference.

    Returns each contract's remapped foreign keys and the count and total size of its loaded attachments.
    """
    migration = Migration.fresh(spark, source, target_dir, settings)
    migration.run(
        [*WORKFORCE_STAGES, "migrate_contracts", "migrate_contract_attachments"]
    )
    files_by_contract = migration.target.read(ATTACHMENT).groupBy(
        F.col("res_id").alias("id")
    )
    file_stats_df = files_by_contract.agg(
        F.expr("count(*) AS n_files"), F.expr("sum(file_size) AS n_bytes")
    )
    contracts_df = (
        migration.target.read(CONTRACT)
        .join(file_stats_df, "id", "left")
        .fillna(0, ["n_files", "n_bytes"])
    )
    return contracts_df.select(
        "old_id", "id", "employee_id", "department_id", "job_id", "n_files", "n_bytes"
    )


def restart_migration(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = LENIENT_SETTINGS,
) -> DataFrame:
    """Resume the load of jobs, departments, employees and contracts from where a previous run stopped.

    Completed stages are skipped. Returns the legacy and new id of every record from both runs.
    """
    migration = Migration.fresh(spark, source, target_dir, settings)
    migration.run([*WORKFORCE_STAGES, "migrate_contracts"])
    return _get_migrated_records(migration.target, list(LEGACY_TABLES), {})


def migrate_employees_until_failure(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load employees in order, stopping at the first validation failure (by default, a missing name).

    Returns each employee's position in the load order and its status: ``loaded``, ``failed`` or ``not_tried``.
    The failed row is logged as a reject and the journal marks the stage as incomplete, so a later run of
    the migration resumes from that row. Department and job ids are remapped only if those records were
    already loaded into ``target_dir``.
    """
    strict_settings = replace(
        settings,
        rules={"migrate_employees": NAME_REQUIRED, **settings.rules},
        on_error="stop",
    )
    ledger_df = (
        Migration.fresh(spark, source, target_dir, strict_settings)
        .apply("migrate_employees")
        .ledger
    )
    status = first_match(
        {"loaded": "reason IS NULL", NOT_TRIED: F.col("reason") == NOT_TRIED}, "failed"
    )
    return ledger_df.select("old_id", "position", status.alias("status"), "id")


def stop_on_refused_setup(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the migration, aborting before any employee is loaded if the partner, a job or a department is rejected.

    Unless ``settings`` overrides the rules, these records and the company require a name. A stage with a
    rejected row writes nothing. Returns each stage's ``status``: ``done``, ``failed``, ``not_tried``, or
    ``passed_over`` for a rejected company, which is non-fatal. The report also includes the written and
    rejected row counts and the lowest rejected legacy id.
    """
    rules = dict.fromkeys(SETUP_STAGES, NAME_REQUIRED) | dict(settings.rules)
    migration = Migration.fresh(
        spark, source, target_dir, replace(settings, rules=rules, on_error="stop")
    )
    with suppress(LoadStoppedError):
        migration.run_and_report()

    target, rows = migration.target, []
    for stage in STAGES:
        if not (counts := target.tally(stage)):
            rows.append((stage, NOT_TRIED, 0, 0, None))
            continue
        n_rejected, min_rejected_id = 0, None
        if failed_rules := counts.left_out.keys() & rules.get(stage, {}):
            rejected_df = target.store.read(f"rejects/{stage}").filter(
                F.col("reason").isin(*failed_rules)
            )
            n_rejected, min_rejected_id = rejected_df.agg(
                F.count("*"), F.min("source_key")
            ).first()
        status = "passed_over" if n_rejected and not counts.written else "done"
        n_written = counts.written + counts.already_loaded
        rows.append(
            (
                stage,
                status if target.is_complete(stage) else "failed",
                n_written,
                n_rejected,
                min_rejected_id,
            )
        )
    return create_local_df(
        spark,
        rows,
        "flow string, status string, n_written long, n_refused long, first_refused_id long",
    )


def load_retyped_source(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the workforce and its contracts, and return the fields whose type differs between legacy databases.

    These are the place of birth, converted to a string, and the four amounts, converted to integers.
    """
    migration = Migration.fresh(spark, source, target_dir, settings)
    migration.run([*WORKFORCE_STAGES, "migrate_contracts"])
    amount_types = dict.fromkeys(
        ["transportation", "second_shift", "site_lunch_allowance", "wage"], "int"
    )
    return _get_migrated_records(
        migration.target,
        [EMPLOYEE, CONTRACT],
        {"place_of_birth": "string", **amount_types},
    ).drop("id")


def _get_migrated_records(
    target: Target, models: list[str], field_types: dict[str, str]
) -> DataFrame:
    schema = {"model": "string", "old_id": "bigint", "id": "bigint", **field_types}
    model_dfs = (
        conform_to_schema(set_constants(target.read(model), model=model), schema)
        for model in models
    )
    return reduce(DataFrame.union, model_dfs).filter("old_id IS NOT NULL")
