"""Pre-load referential integrity checks on the legacy data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.files import is_document_file
from resettle.functions.predicates import is_active, is_shared, belongs_to_tenant
from resettle.operators.joins import lookup_join
from resettle.operators.rules import first_match
from resettle.operators.shaping import stack_values
from resettle.plans.migration import Migration
from resettle.runtime import create_local_df
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import in_scope, read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import DEPARTMENT, JOB, LEGACY_TABLES

# Legacy table -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "hr_department": {"parent_id": "hr_department", "manager_id": "hr_employee"},
    "hr_employee": {
        "department_id": "hr_department",
        "job_id": "hr_job",
        "parent_id": "hr_employee",
        "coach_id": "hr_employee",
    },
    "hr_contract": {
        "employee_id": "hr_employee",
        "department_id": "hr_department",
        "job_id": "hr_job",
    },
    "emergency_contacts": {"contacts": "hr_employee"},
    "employee_references": {"empl_id": "hr_employee"},
    "employee_document": {"emp_id": "hr_employee"},
}


def audit_foreign_keys(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the null, dangling, out-of-scope, archived and valid values in each foreign key column.

    All twelve columns are checked in a single join, on distinct values rather than individual rows.
    """
    legacy = open_source(spark, source)

    def unpivot_foreign_keys(table: str) -> DataFrame:
        link_exprs = [
            (f"'{table}.{column}'", f"'{parent}'", column, "1L")
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return legacy.table(table).select(
            stack_values(link_exprs, "link", "parent", "id", "n")
        )

    def classify_parent_keys(table: str) -> DataFrame:
        rules = {"out_of_scope": ~in_scope(table, settings).eqNullSafe(True)}
        if table != "hr_job":
            rules["archived"] = ~is_active()
        return legacy.table(table).select(
            F.lit(table).alias("parent"), "id", first_match(rules, "ok").alias("state")
        )

    # Seed each foreign key with a zero-count row so that empty tables still appear in the report.
    seed_rows = [
        (f"{table}.{column}", None, None, 0)
        for table, columns in FOREIGN_KEYS.items()
        for column in columns
    ]
    seed_df = create_local_df(
        spark, seed_rows, "link string, parent string, id bigint, n bigint"
    )
    foreign_keys_df = reduce(
        DataFrame.union, map(unpivot_foreign_keys, FOREIGN_KEYS), seed_df
    )
    key_counts_df = foreign_keys_df.groupBy("link", "parent", "id").agg(
        F.expr("sum(n) AS n")
    )
    parent_keys_df = reduce(
        DataFrame.union,
        map(classify_parent_keys, ["hr_job", "hr_department", "hr_employee"]),
    )
    classified_df = key_counts_df.join(
        parent_keys_df, ["parent", "id"], "left"
    ).selectExpr(
        "link", "n", "if(id IS NULL, 'null', coalesce(state, 'dangling')) AS state"
    )
    states = ("null", "dangling", "out_of_scope", "archived", "ok")
    return classified_df.groupBy("link").agg(
        F.expr("sum(n) AS n_rows"),
        *(F.expr(f"sum(if(state = '{state}', n, 0)) AS n_{state}") for state in states),
    )


def audit_kept_ids(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find employees with an unmapped department or job id, and what that id would reference if retained.

    ``effect`` is ``dangling`` if no target record has that id, ``native_record`` if it matches a record
    created directly in the target, and ``migrated_record`` if it matches another legacy record's new id.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    employees_df = read_in_scope(migration.source, "hr_employee", settings)

    def find_unmapped_references(link: str, model: str) -> DataFrame:
        refs_df = employees_df.filter(F.isnotnull(link)).selectExpr(
            "id AS old_id", f"'{link}' AS link", f"{link} AS kept_id"
        )
        crosswalk_df = migration.target.crosswalk(model).withColumnRenamed(
            "old_id", "kept_id"
        )
        unmapped_df = (
            refs_df.select("kept_id")
            .distinct()
            .join(crosswalk_df, "kept_id", "left_anti")
        )
        legacy_df = migration.source.table(LEGACY_TABLES[model]).selectExpr(
            "id AS kept_id", "name AS meant_name"
        )
        target_df = migration.target.read(model).selectExpr(
            "id AS kept_id",
            "name AS hit_name",
            "if(old_id IS NULL, 'native_record', 'migrated_record') AS effect",
        )
        return lookup_join(
            refs_df,
            unmapped_df.join(legacy_df, "kept_id", "left").join(
                target_df, "kept_id", "left"
            ),
            "kept_id",
            "inner",
        )

    return (
        find_unmapped_references("department_id", DEPARTMENT)
        .union(find_unmapped_references("job_id", JOB))
        .selectExpr(
            "old_id",
            "link",
            "kept_id",
            "meant_name",
            "hit_name",
            "coalesce(effect, 'dangling') AS effect",
        )
    )


def list_rows_not_loaded(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the jobs, departments, employees, contracts and documents that a fresh load would skip, with reasons."""
    legacy = open_source(spark, source)
    tenant_rules = {"other_company": ~belongs_to_tenant(settings.company_id)}
    company_required_rules = {**tenant_rules, "no_company": is_shared()}
    employee_required_rules = {
        "employee_unknown": "employee_loaded IS NULL",
        "employee_not_loaded": "NOT employee_loaded",
    }

    def join_employee_status(table: str, join_key: str) -> DataFrame:
        is_loaded = (
            in_scope("hr_employee", settings).eqNullSafe(True).alias("employee_loaded")
        )
        employees_df = legacy.table("hr_employee").select(
            F.col("id").alias(join_key), is_loaded
        )
        return lookup_join(legacy.table(table), employees_df, join_key)

    attachments_df = (
        legacy.table("ir_attachment")
        .filter(is_document_file())
        .selectExpr("res_id AS id", "store_fname")
    )
    file_status_df = (
        legacy.files()
        .with_presence(attachments_df)
        .groupBy("id")
        .agg(F.expr("bool_or(file_found) AS any_file"))
    )
    checks = {
        "hr_job": (legacy.table("hr_job"), tenant_rules),
        "hr_department": (
            legacy.table("hr_department"),
            {**tenant_rules, "built_in": ~in_scope("hr_department", settings)},
        ),
        "hr_employee": (
            legacy.table("hr_employee"),
            {**company_required_rules, "built_in": ~in_scope("hr_employee", settings)},
        ),
        "hr_contract": (
            join_employee_status("hr_contract", "employee_id"),
            {**company_required_rules, **employee_required_rules},
        ),
        "employee_document": (
            join_employee_status("employee_document", "emp_id").join(
                file_status_df, "id", "left"
            ),
            {
                **employee_required_rules,
                "no_attachment": "any_file IS NULL",
                "file_missing": "NOT any_file",
            },
        ),
    }
    classified_dfs = (
        df.select(F.lit(table), "id", first_match(rules))
        for table, (df, rules) in checks.items()
    )
    return (
        reduce(DataFrame.union, classified_dfs)
        .toDF("source_table", "source_id", "reason")
        .filter("reason IS NOT NULL")
    )
