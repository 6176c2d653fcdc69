"""Previews of foreign key remapping from legacy to target ids, under each missing-key policy."""

from pyspark.sql import DataFrame, SparkSession

from resettle.flows.files import is_contract_file
from resettle.operators.keys import (
    ForeignKey,
    MissingKeyPolicy,
    fetch_source_fields,
    build_foreign_key_patch,
    remap_foreign_keys,
)
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike
from resettle.targets.models import CONTRACT, DEPARTMENT, EMPLOYEE, JOB


def employee_placements(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Remap each employee's department and job to target ids. Unmapped keys keep their legacy id."""
    return _remap_department_and_job(
        Migration.under_way(spark, source, target_dir, settings),
        "hr_employee",
        MissingKeyPolicy.KEEP,
    )


def contract_placements(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Remap each contract's department and job to target ids. Unmapped keys are set to null."""
    return _remap_department_and_job(
        Migration.under_way(spark, source, target_dir, settings),
        "hr_contract",
        MissingKeyPolicy.CLEAR,
    )


def document_holders(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Remap each document's employee to its target id. Unmatched documents are dropped."""
    migration = Migration.under_way(spark, source, target_dir)
    documents = migration.source.table("employee_document").withColumnRenamed(
        "emp_id", "employee_id"
    )
    return remap_foreign_keys(
        documents,
        ForeignKey(
            "employee_id", migration.target.crosswalk(EMPLOYEE), MissingKeyPolicy.DROP
        ),
    ).drop("n_unmapped")


def contract_file_owners(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Remap contract attachments to target contract ids. Unmatched attachments get a reject ``reason``."""
    migration = Migration.under_way(spark, source, target_dir)
    attachments = (
        migration.source.table("ir_attachment")
        .filter(is_contract_file())
        .select("id", "res_id")
    )
    return remap_foreign_keys(
        attachments,
        ForeignKey(
            "res_id", migration.target.crosswalk(CONTRACT), MissingKeyPolicy.REJECT
        ),
    ).drop("n_unmapped")


def employees_to_relink(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the target employees that match an in-scope legacy row and so qualify for the second pass."""
    migration = Migration.under_way(spark, source, target_dir, settings)
    legacy = read_in_scope(migration.source, "hr_employee", settings)
    return fetch_source_fields(
        migration.target.read(EMPLOYEE), legacy, [], "left_semi"
    ).select("id", "old_id")


def legacy_department_links(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return each target department with the parent and manager ids from its legacy row, if any."""
    migration = Migration.under_way(spark, source, target_dir)
    departments = migration.target.read(DEPARTMENT).select("old_id", "id")
    return fetch_source_fields(
        departments,
        migration.source.table("hr_department"),
        ["parent_id", "manager_id"],
    )


def new_department_parents(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``parent_id`` that the second pass would assign to each loaded department."""
    return _remap_department_link(
        Migration.under_way(spark, source, target_dir, settings),
        "parent_id",
        DEPARTMENT,
    )


def new_department_managers(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the ``manager_id`` that the second pass would assign to each loaded department."""
    return _remap_department_link(
        Migration.under_way(spark, source, target_dir, settings), "manager_id", EMPLOYEE
    )


def _remap_department_and_job(
    migration: Migration, table: str, policy: MissingKeyPolicy
) -> DataFrame:
    rows = read_in_scope(migration.source, table, migration.settings).selectExpr(
        "id AS old_id", "department_id", "job_id"
    )
    crosswalk = migration.target.crosswalk
    return remap_foreign_keys(
        rows,
        ForeignKey("department_id", crosswalk(DEPARTMENT), policy),
        ForeignKey("job_id", crosswalk(JOB), policy),
    )


def _remap_department_link(migration: Migration, column: str, model: str) -> DataFrame:
    legacy = read_in_scope(migration.source, "hr_department", migration.settings)
    patch = build_foreign_key_patch(
        migration.target.read(DEPARTMENT),
        legacy,
        ForeignKey(column, migration.target.crosswalk(model)),
    )
    return patch.select("id", "old_id", column)
