"""Post-load reconciliation of keys, fields and hierarchy links between the legacy source and the target."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.operators.keys import ForeignKey, remap_foreign_keys
from resettle.operators.rules import first_match
from resettle.operators.shaping import map_fields, stack_values
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import in_scope
from resettle.sources.tables import SourceLike
from resettle.targets.models import DEPARTMENT, EMPLOYEE, LEGACY_TABLES

# Employee fields to compare: report label -> column name.
_COMPARED_FIELDS = {
    "name": "name",
    "email": "work_email",
    "phone": "work_phone",
    "active": "active",
}

# Model -> {hierarchy link column: referenced model}.
_HIERARCHY_LINKS = {
    EMPLOYEE: {"parent_id": EMPLOYEE, "coach_id": EMPLOYEE},
    DEPARTMENT: {"parent_id": DEPARTMENT, "manager_id": EMPLOYEE},
}


def reconcile_record_keys(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the legacy ids whose record count in the target differs from the expected count.

    ``finding`` is ``missing``, ``duplicated``, ``out_of_scope`` or ``not_in_source``.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    legacy_key_dfs = (
        migration.source.table(table).select(
            F.lit(model), "id", F.lit(0), in_scope(table, settings).eqNullSafe(True)
        )
        for model, table in LEGACY_TABLES.items()
    )
    target_keys_df = (
        migration.target.records()
        .filter(F.col("model").isin(*LEGACY_TABLES) & F.isnotnull("old_id"))
        .selectExpr("model", "old_id", "1 AS n", "boolean(NULL) AS wanted")
    )
    grouped_keys = reduce(DataFrame.union, legacy_key_dfs, target_keys_df).groupBy(
        "model", "old_id"
    )
    finding_rules = {
        "missing": "wanted AND n_copies = 0",
        "duplicated": "wanted AND n_copies > 1",
        "out_of_scope": "NOT wanted AND n_copies > 0",
        "not_in_source": "wanted IS NULL",
    }
    return (
        grouped_keys.agg(
            F.expr("sum(n) AS n_copies"), F.expr("bool_or(wanted) AS wanted")
        )
        .select(
            "model", "old_id", "n_copies", first_match(finding_rules).alias("finding")
        )
        .filter("finding IS NOT NULL")
    )


def reconcile_employee_fields(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return one row per field mismatch between a loaded employee and its legacy row.

    ``kind`` is ``one_null``, ``format`` (only ASCII spaces or ASCII letter case differ) or ``value``.
    """
    migration = Migration.under_way(spark, source, target_dir)
    joined_df = _with_legacy_values(
        migration, EMPLOYEE, list(_COMPARED_FIELDS.values())
    )
    field_exprs = [
        (f"'{field}'", f"string(legacy_{name})", f"string({name})")
        for field, name in _COMPARED_FIELDS.items()
    ]
    unpivoted_df = joined_df.select(
        "id",
        "old_id",
        stack_values(field_exprs, "field", "source_value", "target_value"),
    )
    mismatch_rules = {
        "one_null": "source_value IS NULL OR target_value IS NULL",
        "format": _normalize_text("source_value") == _normalize_text("target_value"),
    }
    return unpivoted_df.filter("NOT source_value <=> target_value").withColumn(
        "kind", first_match(mismatch_rules, "value")
    )


def reconcile_links(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Map the target's parent, coach and manager links back to legacy ids and compare them with the source.

    ``status`` is ``agrees``, ``differs``, ``missing`` (source only) or ``extra`` (target only).
    """
    migration = Migration.under_way(spark, source, target_dir)

    def build_link_comparison(model: str) -> DataFrame:
        links = _HIERARCHY_LINKS[model]
        joined_df = _with_legacy_values(migration, model, list(links))
        reverse_keys = (
            ForeignKey(
                f"back_{link}",
                map_fields(
                    migration.target.read(referenced_model),
                    old_id="id",
                    new_id="old_id",
                ),
            )
            for link, referenced_model in links.items()
        )
        remapped_df = remap_foreign_keys(
            joined_df.withColumns({f"back_{link}": F.col(link) for link in links}),
            *reverse_keys,
        )
        link_exprs = [
            (f"'{model}'", f"'{link}'", f"legacy_{link}", link, f"back_{link}")
            for link in links
        ]
        return remapped_df.select(
            "id",
            stack_values(
                link_exprs, "model", "link", "source_link", "target_link", "mapped_back"
            ),
        )

    status_rules = {
        "missing": "target_link IS NULL",
        "extra": "source_link IS NULL",
        "agrees": "mapped_back = source_link",
    }
    return (
        reduce(DataFrame.union, map(build_link_comparison, _HIERARCHY_LINKS))
        .filter("source_link IS NOT NULL OR target_link IS NOT NULL")
        .select(
            "model",
            "id",
            "link",
            "source_link",
            "mapped_back",
            first_match(status_rules, "differs").alias("status"),
        )
    )


def _normalize_text(column: str) -> Column:
    return F.translate(column, string.ascii_uppercase + " ", string.ascii_lowercase)


def _with_legacy_values(
    migration: Migration, model: str, fields: list[str]
) -> DataFrame:
    """Inner join target records to their legacy rows, adding the legacy ``fields`` as ``legacy_<field>``."""
    legacy_df = migration.source.table(LEGACY_TABLES[model])
    lookup_df = map_fields(
        legacy_df, old_id="id", **{f"legacy_{name}": name for name in fields}
    )
    return lookup_join(
        migration.target.read(model).select("id", "old_id", *fields),
        lookup_df,
        "old_id",
        "inner",
    )
