"""Analyze department and management hierarchies of arbitrary depth."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.components import connected_components
from resettle.operators.hierarchy import find_cycles, find_roots, sum_subtrees
from resettle.operators.joins import lookup_join
from resettle.operators.numbering import number_rows
from resettle.plans.migration import Migration
from resettle.runtime import materialize
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import EMPLOYEE

_SELF_REFERENCES = (
    ("hr_department", "parent_id"),
    ("hr_employee", "parent_id"),
    ("hr_employee", "coach_id"),
)


def department_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each department's root, depth and full name path. All are null for departments in or below a cycle."""
    departments = open_source(spark, source).table("hr_department")
    paths = find_roots(departments.fillna({"name": ""}), "name")
    return (
        departments.select("id")
        .join(paths, "id", "left")
        .selectExpr("id", "root_id", "int(depth) AS depth", "path AS full_name")
    )


def employee_load_levels(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a topological load order in which each employee comes after their manager.

    ``load_level`` is the depth in the management hierarchy. It is null for employees in or below a cycle,
    who are ordered last and can only be linked in a second pass.
    """
    employees = read_in_scope(
        open_source(spark, source), "hr_employee", settings
    ).select("id", "parent_id")
    levels = employees.join(find_roots(employees), "id", "left").selectExpr(
        "id AS old_id", "int(depth) AS load_level"
    )
    return number_rows(levels, [F.isnull("load_level"), "load_level", "old_id"])


def find_link_cycles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Find rows in a cycle of department, manager or coach references. Relinking would preserve these cycles."""
    legacy = open_source(spark, source)
    edge_dfs = (
        legacy.table(table).selectExpr(
            f"'{table}.{column}' AS link", "id", f"{column} AS parent_id"
        )
        for table, column in _SELF_REFERENCES
    )
    cycles = find_cycles(reduce(DataFrame.union, edge_dfs), within=["link"])
    cycle_lengths = cycles.groupBy("link", "ring_id").agg(
        F.expr("count(*) AS ring_length")
    )
    return lookup_join(cycles, cycle_lengths, ["link", "ring_id"]).select(
        "link", "id", "ring_id", "ring_length"
    )


def relink_nearest_loaded_manager(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each employee's nearest manager that exists in the target, along with the distance in ``hops``.

    This provides a fallback where relinking would null the reference because the direct manager was not loaded.
    The management chain may pass through other companies. Employees are never proposed as their own manager.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    crosswalk = migration.target.crosswalk(EMPLOYEE)
    # Null out the parent of every loaded employee so that each becomes a root.
    all_employees = migration.source.table("hr_employee").join(
        crosswalk.withColumnRenamed("old_id", "id"), "id", "left"
    )
    edges = all_employees.selectExpr(
        "id", "if(new_id IS NULL, parent_id, NULL) AS parent_id"
    )
    roots = find_roots(materialize(edges, "lines"))
    nearest_managers = lookup_join(
        roots, crosswalk.withColumnRenamed("old_id", "root_id"), "root_id", "inner"
    ).selectExpr(
        "id AS parent_id",
        "struct(root_id AS manager_old_id, new_id AS parent_id, int(depth + 1) AS hops) AS found",
    )
    employees = read_in_scope(migration.source, "hr_employee", settings).select(
        "id", "parent_id"
    )
    return (
        lookup_join(employees, nearest_managers, "parent_id")
        .selectExpr(
            "id AS old_id", "if(found.manager_old_id <> id, found, NULL) AS found"
        )
        .select("old_id", "found.*")
    )


def plan_migration_waves(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group employees into the smallest waves that can be migrated without breaking a manager or coach reference."""
    employees = read_in_scope(open_source(spark, source), "hr_employee", settings)
    edges = employees.selectExpr(
        "id AS a", "explode(array(parent_id, coach_id)) AS b"
    ).filter("b IS NOT NULL")
    waves = connected_components(
        lookup_join(edges, employees.selectExpr("id AS b"), "b", "left_semi")
    )
    return (
        employees.select("id")
        .join(waves, "id", "left")
        .selectExpr(
            "id AS old_id",
            "coalesce(component, id) AS wave_id",
            "coalesce(size, 1) AS wave_size",
        )
    )


def department_control_totals(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up department counts and in-scope employees, contracts and wages per department subtree, for sign-off."""
    legacy = open_source(spark, source)
    group_key = F.col("department_id").alias("id")
    headcounts = (
        read_in_scope(legacy, "hr_employee", settings)
        .groupBy(group_key)
        .agg(F.expr("count(*) AS n_employees"))
    )
    grouped_contracts = read_in_scope(legacy, "hr_contract", settings).groupBy(
        group_key
    )
    contract_totals = grouped_contracts.agg(
        F.expr("count(*) AS n_contracts"), F.expr("sum(wage) AS wages")
    )
    direct_totals = (
        legacy.table("hr_department")
        .join(headcounts, "id", "left")
        .join(contract_totals, "id", "left")
        .selectExpr(
            "id",
            "parent_id",
            "1L AS n_departments",
            "coalesce(n_employees, 0) AS n_employees",
            "coalesce(n_contracts, 0) AS n_contracts",
            "CAST(coalesce(wages, 0) AS decimal(28,2)) AS wage_total",
        )
    )
    return sum_subtrees(
        materialize(direct_totals, "departments"),
        ["n_departments", "n_employees", "n_contracts", "wage_total"],
    )
