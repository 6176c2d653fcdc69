"""Migration flows for jobs, departments and employees.

Departments and employees have circular and self-referencing foreign keys, so those keys are left null
on insert and backfilled in a second pass, once every record has its new id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.conversions import date_to_text, to_text
from resettle.operators.keys import (
    ForeignKey,
    MissingKeyPolicy,
    build_foreign_key_patch,
    remap_foreign_keys,
)
from resettle.operators.shaping import clear_fields, map_fields, set_constants
from resettle.settings import Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import Source
from resettle.targets.changes import Create, Update
from resettle.targets.models import DEPARTMENT, EMPLOYEE, JOB, RENAMED_EMPLOYEE_FIELDS
from resettle.targets.tables import Target

# Assign ids to records without a parent first, then to the rest in order of their parent's legacy id.
ROOTS_FIRST_ORDER = ("source_parent_id", "old_id")

EMPLOYEE_DATES = ("join_date", "passport_expiry_date", "birthday")


def jobs(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate company-owned and shared job positions as active jobs of the target company."""
    df = map_fields(
        read_in_scope(source, "hr_job", settings),
        ["name"],
        old_id="id",
        source_key="id",
    )
    return Create(
        JOB,
        set_constants(df, company_id=settings.target_company_id, active=True),
        ["old_id"],
    )


def departments(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate company-owned and shared departments to the target company, leaving parent and manager null."""
    df = map_department_fields(read_in_scope(source, "hr_department", settings))
    df = set_constants(
        clear_fields(df, "parent_id", "manager_id"),
        company_id=settings.target_company_id,
    )
    return Create(DEPARTMENT, df, ROOTS_FIRST_ORDER)


def employees(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate the company's employees, remapping department and job ids and leaving manager and coach null."""
    df = map_employee_fields(read_in_scope(source, "hr_employee", settings), settings)
    df = set_constants(
        clear_fields(df, "parent_id", "coach_id"), company_id=settings.target_company_id
    )
    policy = unmapped_id_policy(settings)
    foreign_keys = ForeignKey(
        "department_id", target.crosswalk(DEPARTMENT), policy
    ), ForeignKey("job_id", target.crosswalk(JOB), policy)
    details_df = df.drop("source_key", "source_parent_id", "department_id", "job_id")
    return Create(
        EMPLOYEE,
        remap_foreign_keys(df, *foreign_keys),
        ROOTS_FIRST_ORDER,
        details=details_df,
    )


def department_links(source: Source, target: Target, settings: Settings) -> Update:
    """Backfill the parent and manager of each loaded department. Unmapped foreign keys are set to null."""
    foreign_keys = ForeignKey("parent_id", target.crosswalk(DEPARTMENT)), ForeignKey(
        "manager_id", target.crosswalk(EMPLOYEE)
    )
    return _build_relink_update(
        target,
        DEPARTMENT,
        read_in_scope(source, "hr_department", settings),
        *foreign_keys
    )


def employee_links(source: Source, target: Target, settings: Settings) -> Update:
    """Backfill the manager and coach of each loaded employee. Unmapped foreign keys are set to null."""
    crosswalk_df = target.crosswalk(EMPLOYEE)
    foreign_keys = ForeignKey("parent_id", crosswalk_df), ForeignKey(
        "coach_id", crosswalk_df
    )
    return _build_relink_update(
        target, EMPLOYEE, read_in_scope(source, "hr_employee", settings), *foreign_keys
    )


def map_department_fields(legacy_df: DataFrame) -> DataFrame:
    """Map legacy departments to the target's field names. Foreign keys keep their legacy ids."""
    return _with_legacy_keys(legacy_df)


def map_employee_fields(legacy_df: DataFrame, settings: Settings) -> DataFrame:
    """Map legacy employees to the target's field names and types. Foreign keys keep their legacy ids.

    The work address is set to null because partners are not migrated.
    """
    df = _with_legacy_keys(legacy_df.drop("write_date")).withColumnsRenamed(
        RENAMED_EMPLOYEE_FIELDS
    )
    date_cols = {name: date_to_text(F.col(name)) for name in EMPLOYEE_DATES}
    df = df.withColumns(
        {**date_cols, "place_of_birth": to_text(F.col("place_of_birth"))}
    )
    return set_constants(
        clear_fields(df, "address_id"), resource_calendar_id=settings.calendar_id
    )


def unmapped_id_policy(settings: Settings) -> MissingKeyPolicy:
    """Return the policy for handling an employee's unmapped department or job id."""
    return (
        MissingKeyPolicy.KEEP if settings.keep_unmapped_ids else MissingKeyPolicy.CLEAR
    )


def _with_legacy_keys(legacy_df: DataFrame) -> DataFrame:
    fields = [name for name in legacy_df.columns if name != "id"]
    return map_fields(
        legacy_df, fields, old_id="id", source_key="id", source_parent_id="parent_id"
    )


def _build_relink_update(
    target: Target, model: str, legacy_df: DataFrame, *foreign_keys: ForeignKey
) -> Update:
    patch_df = build_foreign_key_patch(
        target.read(model), legacy_df, *foreign_keys
    ).withColumnRenamed("old_id", "source_key")
    return Update(model, patch_df, [fk.column for fk in foreign_keys])
