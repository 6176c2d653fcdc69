"""Migrate all companies in one job, each into its own target partition."""

from pyspark.sql import DataFrame, SparkSession

from resettle.flows.workforce import (
    ROOTS_FIRST_ORDER,
    map_department_fields,
    map_employee_fields,
    unmapped_id_policy,
)
from resettle.functions.predicates import is_non_seed, is_shared
from resettle.operators.joins import lookup_join
from resettle.operators.keys import ForeignKey, remap_foreign_keys
from resettle.operators.numbering import number_rows_by_group
from resettle.operators.shaping import conform_to_schema
from resettle.runtime import materialize, task_count
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.tables import SourceLike, open_source
from resettle.store import TableStore
from resettle.targets.models import DEPARTMENT, EMPLOYEE, FIELDS

_EMPLOYEE_LINKS = ("department_id", "parent_id", "coach_id")


def migrate_every_company(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load all companies' departments and employees in one pass. Returns the employees' remapped foreign keys.

    Each company has its own id sequence and copy of the shared departments, and foreign keys never cross
    companies. Both tables are partitioned by company on disk but not during processing, since the data may
    be skewed towards one company. Jobs are not loaded, so ``job_id`` keeps its legacy value.
    """
    legacy = open_source(spark, source)
    companies_df = legacy.table("res_company").selectExpr("id AS company_id")

    def read_company_rows(table: str, max_seed_id: int) -> DataFrame:
        return lookup_join(
            legacy.table(table).filter(is_non_seed(max_seed_id)),
            companies_df,
            "company_id",
            "left_semi",
        )

    owned_df = read_company_rows("hr_department", settings.built_in_departments)
    shared_df = _replicate_per_company(
        legacy.table("hr_department").filter(is_shared()).drop("company_id"),
        companies_df,
    )
    departments_df = _assign_new_ids(
        map_department_fields(owned_df.unionByName(shared_df)),
        settings.built_in_departments,
    )
    source_employees_df = read_company_rows("hr_employee", settings.built_in_employees)
    mapped_df = map_employee_fields(source_employees_df, settings)
    employees_df = _assign_new_ids(
        mapped_df.select("company_id", *ROOTS_FIRST_ORDER, *_EMPLOYEE_LINKS),
        settings.built_in_employees,
    )

    department_ids_df, employee_ids_df = (
        df.selectExpr("company_id", "old_id", "id AS new_id")
        for df in (departments_df, employees_df)
    )
    departments_df = remap_foreign_keys(
        departments_df,
        ForeignKey("parent_id", department_ids_df),
        ForeignKey("manager_id", employee_ids_df),
        within=["company_id"],
    )
    employees_df = remap_foreign_keys(
        employees_df,
        ForeignKey("department_id", department_ids_df, unmapped_id_policy(settings)),
        ForeignKey("parent_id", employee_ids_df),
        ForeignKey("coach_id", employee_ids_df),
        within=["company_id"],
    )
    attributes_df = mapped_df.drop("company_id", "source_parent_id", *_EMPLOYEE_LINKS)

    store = TableStore(spark, target_dir)
    with store.step("migrate_every_company") as step:
        for model, df in (DEPARTMENT, departments_df), (
            EMPLOYEE,
            attributes_df.join(employees_df, "old_id"),
        ):
            step.replace(
                model,
                conform_to_schema(df, {"id": "bigint", **FIELDS[model]}),
                partitionBy="company_id",
            )
    return store.read(EMPLOYEE).select("company_id", "old_id", "id", *_EMPLOYEE_LINKS)


def _replicate_per_company(shared_df: DataFrame, companies_df: DataFrame) -> DataFrame:
    """Replicate the shared rows for every company, salting the join to spread the work across tasks."""
    n_salts = task_count(shared_df.sparkSession)
    salted_df = companies_df.selectExpr(
        "*", f"explode(sequence(0L, {n_salts - 1})) AS slice"
    )
    return (
        shared_df.selectExpr("*", f"pmod(xxhash64(id), {n_salts}) AS slice")
        .join(salted_df, "slice")
        .drop("slice")
    )


def _assign_new_ids(df: DataFrame, max_seed_id: int) -> DataFrame:
    """Assign sequential ids per company. Materialized because the result is both remapped and reused as a crosswalk."""
    return materialize(
        number_rows_by_group(
            df, ["company_id"], ROOTS_FIRST_ORDER, "id", start=max_seed_id + 1
        ),
        "company-ids",
    )
