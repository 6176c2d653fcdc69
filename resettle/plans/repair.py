"""Repair jobs: rebuild the id crosswalk, deduplicate records and roll back bad loads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import MigrationError
from resettle.functions.predicates import is_active
from resettle.operators.joins import lookup_join
from resettle.plans.migration import Migration, stages_affected_by
from resettle.runtime import materialize
from resettle.sources.tables import SourceLike
from resettle.store import Step
from resettle.targets.models import (
    EMPLOYEE,
    REFERENCED_MODELS,
    OWNER_FOREIGN_KEYS,
    PHOTOS_TABLE,
)
from resettle.targets.tables import Target

# Start time of the duplicate load, used as the default rollback cutoff in a dry run.
SECOND_LOAD_START = "2024-03-18 00:00:00"

_HIERARCHY_LINKS = ("parent_id", "coach_id", "manager_id")


def build_key_table(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Write and return a crosswalk with the target id and record count for each model and legacy id.

    ``new_id`` is the lowest id among all matching records and ``active_id`` the lowest unarchived one.
    """
    target = Migration.under_way(spark, source, target_dir).target
    crosswalk_df = (
        target.records()
        .filter("old_id IS NOT NULL")
        .groupBy("model", "old_id")
        .agg(
            F.min("id").alias("new_id"),
            F.min(F.when(is_active(), F.col("id"))).alias("active_id"),
            F.count("*").alias("n_copies"),
        )
    )
    with target.store.step("build_key_table") as step:
        return step.replace("crosswalk", crosswalk_df)


def merge_rerun_duplicates(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Deduplicate by model and legacy id after a stage has been rerun, and return the remaining records.

    The record with the lowest id survives. Its null foreign keys are filled from its duplicates, and
    references to them are redirected to it. ``merged_records`` maps each removed id to its survivor.
    """
    target = Migration.under_way(spark, source, target_dir).target
    records_df = target.records()
    fk_columns = _get_foreign_key_columns(records_df)
    duplicates_df = (
        records_df.filter("old_id IS NOT NULL")
        .groupBy("model", "old_id")
        .agg(
            F.expr("min(id) AS survivor_id"),
            F.expr("count(*) - 1 AS n_copies"),
            *(
                F.expr(f"min_by({fk}, if({fk} IS NULL, NULL, id)) AS first_{fk}")
                for fk in fk_columns
            ),
        )
        .filter("n_copies > 0")
    )
    flagged_df = lookup_join(
        records_df, materialize(duplicates_df, "copies"), ["model", "old_id"]
    )
    survivors_df = flagged_df.filter(
        "survivor_id IS NULL OR survivor_id = id"
    ).selectExpr(
        *(
            f"coalesce({name}, first_{name}) AS {name}" if name in fk_columns else name
            for name in records_df.columns
        ),
        "coalesce(n_copies, 0) AS n_removed",
    )
    with target.step("merge_rerun_duplicates") as step:
        removed_df = step.append(
            "merged_records",
            flagged_df.filter("survivor_id <> id").select("model", "id", "survivor_id"),
        )
        _forget(target, step, removed_df, "merged")
        deduplicated_df = target.replace_records(
            step, _redirect_foreign_keys(survivors_df, removed_df)
        )
    return deduplicated_df.select(
        "model", "id", "old_id", "n_removed", *_HIERARCHY_LINKS
    )


def roll_back_load(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    since: str = "",
) -> DataFrame:
    """Delete the migrated records created at or after ``since``, and return the remaining records.

    The delete cascades to their contacts, referees, photos and files, and also removes any other child
    records created since the cutoff. Foreign keys to deleted records are set to null; ``n_cleared``
    counts the cleared parent, coach and manager references. Manually entered records are always kept.
    Deleted records are archived in full in ``rolled_back_records`` and under ``rolled_back/``, and their
    ids are never reused. The affected stages are marked incomplete so that the next run reloads them.
    """
    if target_dir and not since:
        raise MigrationError(
            "to change a target, give the time to roll back to as 'since'"
        )
    cutoff = F.to_timestamp_ntz(F.lit(since or SECOND_LOAD_START))
    target = Migration.under_way(spark, source, target_dir).target
    records_df = target.records()
    should_roll_back = F.isnotnull("old_id") & (
        F.col("create_date") >= cutoff
    ).eqNullSafe(True)
    with target.step("roll_back_load") as step:
        removed_df = step.append(
            "rolled_back_records", records_df.filter(should_roll_back)
        )
        redirects_df = removed_df.selectExpr(
            "model", "id", "bigint(NULL) AS survivor_id"
        )
        remaining_df = target.replace_records(
            step,
            _redirect_foreign_keys(records_df.filter(~should_roll_back), redirects_df),
        )
        changed_models = _forget(
            target, step, removed_df, "rolled_back"
        ) | _roll_back_dependents(target, step, removed_df, cutoff)
        step.undone += [
            stage
            for stage in stages_affected_by(changed_models)
            if target.store.finished(stage)
        ]
        if step.undone:
            step.retire("report")
    return remaining_df.selectExpr(
        "model", "id", "old_id", *_HIERARCHY_LINKS, "n_redirected AS n_cleared"
    )


def _forget(
    target: Target, step: Step, removed_df: DataFrame, archive_prefix: str
) -> set[str]:
    """Reserve the removed records' ids to prevent reuse, archive their photos, and return their models."""
    max_ids = dict(removed_df.groupBy("model").max("id").collect())
    for model, max_id in max_ids.items():
        target.reserve_ids(step, model, max_id)
    if PHOTOS_TABLE in target.store.tables():
        target.remove(
            step,
            PHOTOS_TABLE,
            removed_df.filter(F.col("model") == EMPLOYEE).select("id"),
            archive_prefix,
        )
    return set(max_ids)


def _roll_back_dependents(
    target: Target, step: Step, removed_df: DataFrame, cutoff: Column
) -> set[str]:
    """Delete child records whose owner was removed or that were created since ``cutoff``, and return their models."""
    changed_models = set()
    for model in OWNER_FOREIGN_KEYS.keys() & target.store.tables():
        fk, owner_model = OWNER_FOREIGN_KEYS[model]
        owners_df = removed_df.filter(F.col("model") == owner_model).selectExpr(
            f"id AS {fk}", "true AS orphaned"
        )
        flagged_df = lookup_join(
            target.read(model).select("id", fk, "create_date"), owners_df, fk
        )
        rollback_ids_df = flagged_df.filter(
            F.col("orphaned") | (F.col("create_date") >= cutoff)
        ).select("id")
        if not target.remove(step, model, rollback_ids_df, "rolled_back").isEmpty():
            changed_models.add(model)
    return changed_models


def _get_foreign_key_columns(records_df: DataFrame) -> list[str]:
    return [fk for fk in REFERENCED_MODELS if fk in records_df.columns]


def _redirect_foreign_keys(records_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Remap foreign keys from removed ids to their ``survivor_id``, counting hierarchy changes in ``n_redirected``."""
    fk_columns = _get_foreign_key_columns(records_df)
    joined_df = records_df
    for fk in fk_columns:
        redirects_df = removed_df.selectExpr(
            "model", f"id AS {fk}", f"struct(survivor_id) AS moved_{fk}"
        )
        if model := REFERENCED_MODELS[fk]:
            joined_df = lookup_join(
                joined_df,
                redirects_df.filter(F.col("model") == model).drop("model"),
                fk,
                keys_like=records_df,
            )
        else:
            joined_df = lookup_join(
                joined_df, redirects_df, ["model", fk], keys_like=records_df
            )
    return joined_df.selectExpr(
        *(
            (
                f"if(moved_{name} IS NULL, {name}, moved_{name}.survivor_id) AS {name}"
                if name in fk_columns
                else name
            )
            for name in records_df.columns
        ),
        " + ".join(f"int(moved_{fk} IS NOT NULL)" for fk in _HIERARCHY_LINKS)
        + " AS n_redirected",
    )
