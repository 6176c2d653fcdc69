"""Export one denormalized record (dossier) per employee, for handover or archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.operators.nesting import nest_children
from resettle.operators.shaping import map_fields
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.store import TableStore

# Output column -> (employee foreign key, lookup table).
_NAME_LOOKUPS = {
    "department_name": ("department_id", "hr_department"),
    "job_name": ("job_id", "hr_job"),
    "manager_name": ("parent_id", "hr_employee"),
}


def export_employee_dossiers(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each employee with their department, job, manager, contracts and documents as JSON Lines.

    Each child table is aggregated to one row per employee before the join to avoid fan-out.
    Returns the written records.
    """
    legacy = open_source(spark, source)
    employees_df = map_fields(
        read_in_scope(legacy, "hr_employee", settings),
        ["name", "department_id", "job_id", "parent_id"],
        old_id="id",
    )

    def nest_by_employee(
        df: DataFrame, foreign_key: str, fields: list[str], output_col: str
    ) -> DataFrame:
        # Drop rows without an in-scope employee first, so they are never collected into an array.
        in_scope_df = lookup_join(
            map_fields(df, fields, old_id=foreign_key),
            employees_df.select("old_id"),
            "old_id",
            "left_semi",
        )
        return nest_children(in_scope_df, "old_id", fields, output_col)

    def count_by_employee(table: str, foreign_key: str, output_col: str) -> DataFrame:
        return (
            read_in_scope(legacy, table, settings)
            .groupBy(F.col(foreign_key).alias("old_id"))
            .agg(F.count("*").alias(output_col))
        )

    dossiers_df = employees_df
    for output_col, (join_key, table) in _NAME_LOOKUPS.items():
        lookup_df = legacy.table(table).selectExpr(
            f"id AS {join_key}", f"name AS {output_col}"
        )
        dossiers_df = lookup_join(
            dossiers_df, lookup_df, join_key, keys_like=employees_df
        )
    contracts_df = read_in_scope(legacy, "hr_contract", settings)
    for child_df in (
        nest_by_employee(
            contracts_df,
            "employee_id",
            ["id", "date_start", "date_end", "wage"],
            "contracts",
        ),
        nest_by_employee(
            legacy.table("employee_document"),
            "emp_id",
            ["id", "file_name"],
            "documents",
        ),
        count_by_employee("emergency_contacts", "contacts", "n_contacts"),
        count_by_employee("employee_references", "empl_id", "n_references"),
    ):
        dossiers_df = dossiers_df.join(child_df, "old_id", "left")

    result_df = dossiers_df.selectExpr(
        "old_id",
        "name",
        *_NAME_LOOKUPS,
        *(
            f"coalesce({output_col}, array()) AS {output_col}"
            for output_col in ("contracts", "documents")
        ),
        *(
            f"coalesce({output_col}, 0) AS {output_col}"
            for output_col in ("n_contacts", "n_references")
        ),
    )
    with TableStore(spark, output_dir).step("export_employee_dossiers") as step:
        return step.replace("dossiers", result_df, "json", ignoreNullFields="false")
