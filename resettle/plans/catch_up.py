"""Incremental jobs that bring a partially loaded target up to date. All of them are safe to rerun."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.reasons import EMPLOYEE_UNMAPPED, NAME_REQUIRED
from resettle.operators.joins import lookup_join
from resettle.operators.keys import fetch_source_fields
from resettle.operators.numbering import number_rows
from resettle.operators.rules import Rules, accepted, first_match, apply_reject_rules
from resettle.operators.shaping import set_constants, stack_values
from resettle.plans.migration import Migration, stages_affected_by
from resettle.settings import (
    DEFAULT_SETTINGS,
    LENIENT_SETTINGS,
    QUARANTINE_SETTINGS,
    Settings,
)
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike
from resettle.targets.changes import Create, Update
from resettle.targets.gaps import restrict_to_empty_fields
from resettle.targets.ledger import record_ledger
from resettle.targets.live import LiveTarget
from resettle.targets.models import DEPARTMENT, EMPLOYEE
from resettle.targets.sender import DeliveryConfig

# Employee fields that the upsert keeps in sync with the source.
MERGED_FIELDS = ("name", "work_email", "work_phone", "active")

# Report expressions for the records each stage creates: item type, legacy id, employee or contract id, and name.
_ADDITION_EXPRS = {
    "migrate_employees": ("'employee'", "old_id", "id", "name"),
    "migrate_emergency_contacts": ("'contact'", "NULL", "contact_id", "name"),
    "migrate_employee_references": ("'referee'", "NULL", "employee_id", "name"),
    "migrate_employee_documents": (
        "'document'",
        "attachment_id",
        "employee_id",
        "name",
    ),
    "migrate_contracts": ("'contract'", "old_id", "employee_id", "name"),
    "migrate_contract_attachments": (
        "'contract_file'",
        "attachment_id",
        "res_id",
        "name",
    ),
}


def catch_up_late_employees(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = QUARANTINE_SETTINGS,
    delivery: DeliveryConfig | None = None,
) -> DataFrame:
    """Backfill employees missing from a completed migration, with their dependent records and references to them.

    Run this after fixing rejected employees in the source. Existing records keep their ids and values,
    except that null foreign keys are backfilled. If ``delivery`` is set, the target is a live application.

    Returns one row per addition: its type as ``item``, its legacy id as ``source_id``, its employee's new id
    as ``target_id`` (the contract's id for a contract file), and its ``name``. A backfilled foreign key is
    reported with its column name, the legacy id of the referencing record and the id it now references.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    if delivery:
        migration = replace(
            migration,
            target=LiveTarget(
                migration.target.store, migration.target.export, delivery
            ),
        )
    target = migration.target
    departments_before_df = target.read(DEPARTMENT)
    employees_before_df = target.read(EMPLOYEE)

    def get_pending_change(stage: str) -> Create | Update:
        change = migration.remaining_change(stage)
        return (
            restrict_to_empty_fields(change, target)
            if isinstance(change, Update)
            else change
        )

    results = migration.apply_in_order(
        stages_affected_by([EMPLOYEE]), get_pending_change
    )
    addition_dfs = [
        *(
            results[stage].records.selectExpr(*exprs)
            for stage, exprs in _ADDITION_EXPRS.items()
        ),
        accepted(results["migrate_employee_photos"].ledger).selectExpr(
            "'photo'", "source_key", "id", "NULL"
        ),
        _get_backfilled_links(
            departments_before_df, target.read(DEPARTMENT), "parent_id", "manager_id"
        ),
        _get_backfilled_links(
            employees_before_df, target.read(EMPLOYEE), "parent_id", "coach_id"
        ),
    ]
    return reduce(DataFrame.union, addition_dfs).toDF(
        "item", "source_id", "target_id", "name"
    )


def _get_backfilled_links(
    before_df: DataFrame, after_df: DataFrame, *fk_cols: str
) -> DataFrame:
    joined_df = after_df.join(
        before_df.select("id", F.struct(*fk_cols).alias("was")), "id", "left"
    )
    row_exprs = [(f"'{fk}'", fk, f"was.{fk}") for fk in fk_cols]
    unpivoted_df = joined_df.select(
        "old_id", stack_values(row_exprs, "item", "new", "old")
    )
    return unpivoted_df.filter("old IS NULL AND new IS NOT NULL").selectExpr(
        "item", "old_id", "new", "NULL"
    )


def resume_employee_load(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Create and return only the employees missing from the target.

    Employees that fail validation are quarantined. Unless overridden in ``settings``, the rule requires a name.
    """
    lenient = replace(
        settings,
        rules={"migrate_employees": NAME_REQUIRED, **settings.rules},
        on_error="quarantine",
    )
    result = Migration.under_way(spark, source, target_dir, lenient).resume(
        "migrate_employees"
    )
    return result.records.select("id", "old_id", "name", "department_id", "job_id")


def resume_contract_load(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = LENIENT_SETTINGS,
) -> DataFrame:
    """Create only the contracts missing from the target.

    Returns each of the company's contracts with its target id and ``status``: ``created``,
    ``already_loaded``, or ``no_employee`` if its employee must be loaded first.
    """
    result = Migration.under_way(spark, source, target_dir, settings).resume(
        "migrate_contracts"
    )
    return result.ledger.selectExpr(
        "old_id",
        f"if(reason = '{EMPLOYEE_UNMAPPED}', 'no_employee', coalesce(reason, 'created')) AS status",
        "coalesce(loaded_id, id) AS id",
        "employee_id",
    )


def update_employees_best_effort(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    rules: Rules = NAME_REQUIRED,
) -> DataFrame:
    """Update the name and phone of employees whose legacy row changed after they were loaded.

    Updates that fail validation are rejected and leave the record unchanged. Returns every target
    employee with its ``outcome``: ``updated``, ``refused`` or ``untouched``.
    """
    migration = Migration.under_way(spark, source, target_dir)
    fields = ["name", "work_phone"]
    loaded_df = migration.target.read(EMPLOYEE).selectExpr(
        "id", "old_id", "old_id AS source_key", "create_date"
    )
    joined_df = fetch_source_fields(
        loaded_df,
        migration.source.table("hr_employee"),
        [*fields, "write_date"],
        "inner",
    )
    patch_df = apply_reject_rules(joined_df.filter("write_date > create_date"), rules)
    return migration.target.apply(
        "update_employees", Update(EMPLOYEE, patch_df, fields)
    ).records.selectExpr(
        "id",
        "name",
        "work_email AS email",
        "work_phone AS phone",
        "CASE WHEN last_patch IS NULL THEN 'untouched' WHEN last_patch.reason IS NULL THEN 'updated' "
        "ELSE 'refused' END AS outcome",
    )


def upsert_employees(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the company's employees into the target in a single step.

    New employees are ``inserted`` with all their fields, existing ones are ``updated`` if any of
    ``MERGED_FIELDS`` differs, and those no longer in scope are ``archived``. Manually created records stay
    ``unchanged``, and new employees that fail a rule in ``settings`` are rejected. Returns every
    target employee with its ``action``.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    target = migration.target
    merge_struct = F.struct(*MERGED_FIELDS)

    employees_df = read_in_scope(migration.source, "hr_employee", settings)
    source_df = employees_df.select(
        F.col("id").alias("old_id"), merge_struct.alias("legacy")
    )
    action_rules = {
        "archived": "legacy IS NULL AND old_id IS NOT NULL",
        "updated": F.isnotnull("legacy") & ~F.col("legacy").eqNullSafe(merge_struct),
    }
    update_exprs = {
        name: F.expr(f"if(legacy IS NULL, {name}, legacy.{name})")
        for name in MERGED_FIELDS
    }
    target.adopt(EMPLOYEE)
    existing_df = (
        lookup_join(
            target.read(EMPLOYEE).select("id", "old_id", *MERGED_FIELDS),
            source_df,
            "old_id",
        )
        .withColumns(
            {
                "action": first_match(action_rules, "unchanged"),
                "was": merge_struct,
                **update_exprs,
            }
        )
        .withColumn("active", F.expr("if(action = 'archived', false, active)"))
    )

    inserts = migration.remaining_change("migrate_employees")
    numbered_df = number_rows(
        accepted(inserts.narrow_rows()),
        ["old_id"],
        "id",
        start=target.last_id(EMPLOYEE) + 1,
    )
    with target.step("upsert_employees") as step:
        step.patch(
            EMPLOYEE,
            existing_df.filter(merge_struct != F.col("was")).select(
                "id", *MERGED_FIELDS
            ),
        )
        inserted_df = set_constants(
            target.insert(step, EMPLOYEE, inserts.completed(numbered_df)),
            action="inserted",
        )
        if settings.rules.get("migrate_employees"):
            record_ledger(step, inserts.narrow_rows())
    output_exprs = (
        "id",
        "old_id",
        "name",
        "work_email AS email",
        "work_phone AS phone",
        "active",
        "action",
    )
    return existing_df.selectExpr(*output_exprs).union(
        inserted_df.selectExpr(*output_exprs)
    )
