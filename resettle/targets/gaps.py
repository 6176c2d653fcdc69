"""Restrict a change to the data missing from the target, so that a stage can be rerun safely."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.functions.conversions import to_json_text
from resettle.operators.joins import anti_join, lookup_join, prefilter
from resettle.operators.numbering import number_rows_by_group
from resettle.operators.rules import ensure_reason_column
from resettle.runtime import materialize
from resettle.targets import models
from resettle.targets.changes import Create, Update
from resettle.targets.ledger import ALREADY_LOADED
from resettle.targets.tables import Target


def mark_already_loaded(change: Create, target: Target) -> Create:
    """Mark rows that already exist in the target.

    Rows are matched on legacy id or attachment id, and ``loaded_id`` is set to the matching target id.
    Rows with neither key are matched on content, marking as many duplicates as the target contains.
    """
    if change.model not in (*models.EXPORTED_MODELS, *target.store.tables()):
        return change
    target_df = target.read(change.model)
    change = replace(change, partly_loaded=True)
    for join_key in ("old_id", "attachment_id"):
        if join_key in target_df.columns:
            loaded_df = (
                target_df.filter(F.isnotnull(join_key))
                .groupBy(join_key)
                .agg(F.min("id").alias("loaded_id"))
            )
            return replace(
                change,
                rows=_set_loaded_reason(
                    change.rows.join(loaded_df, join_key, "left"),
                    F.isnotnull("loaded_id"),
                ),
            )

    null_defaults = {} if target.keeps_nulls else {"string": "''", "boolean": "false"}
    fields = models.FIELDS[change.model].items()
    values = (
        F.expr(f"coalesce({name}, {null_defaults.get(dtype, 'NULL')}) AS {name}")
        for name, dtype in fields
    )
    foreign_key, _ = models.OWNER_FOREIGN_KEYS[change.model]
    match_cols = {
        "_digest": F.unhex(F.sha2(to_json_text(F.struct(*values)), 256)),
        "_owned": F.isnotnull(foreign_key),
    }
    source_df = materialize(change.rows, "keyless").withColumns(match_cols)
    return replace(
        change,
        rows=_mark_loaded_duplicates(source_df, target_df.withColumns(match_cols)).drop(
            *match_cols
        ),
    )


def restrict_to_empty_fields(change: Update, target: Target) -> Update:
    """Restrict an update to null fields and mark the resulting no-op rows as already loaded."""
    if list(change.fields) == [models.PHOTO_FIELD]:
        joined_df = change.rows.join(
            target.photos().selectExpr("id", "true AS _pictured"), "id", "left"
        )
        return replace(
            change,
            rows=_set_loaded_reason(joined_df, F.col("_pictured")).drop("_pictured"),
        )
    target_df = target.read(change.model).select(
        "id", F.struct(*change.fields).alias("_was")
    )
    coalesced_cols = {name: F.coalesce(f"_was.{name}", name) for name in change.fields}
    joined_df = change.rows.join(target_df, "id").withColumns(coalesced_cols)
    return replace(
        change,
        rows=_set_loaded_reason(
            joined_df, F.struct(*change.fields) == F.col("_was")
        ).drop("_was"),
    )


def _mark_loaded_duplicates(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """For each ``_digest``, mark as many source rows as the target contains.

    Typically, exactly the ``_owned`` rows are already loaded. Row counts identify the digests where this
    may not hold, and only their rows are shuffled and numbered.
    """
    union_df = source_df.selectExpr("_digest", "_owned", "0 AS _held").union(
        target_df.selectExpr("_digest", "_owned", "1")
    )
    counts_df = union_df.groupBy("_digest", "_owned").agg(
        F.expr("sum(_held) AS _held"), F.expr("sum(1 - _held) AS _wanted")
    )
    mismatches_df = materialize(
        counts_df.filter("if(_owned, _held < _wanted, _held > 0)").select(
            "_digest", "_held"
        ),
        "uneven",
    )
    consistent_df = _set_loaded_reason(
        anti_join(source_df, mismatches_df, "_digest"), F.col("_owned")
    )
    candidates_df = lookup_join(
        prefilter(source_df, mismatches_df, "_digest"),
        mismatches_df,
        "_digest",
        "inner",
    )
    numbered_df = _set_loaded_reason(
        number_rows_by_group(candidates_df, ["_digest"], [], "_copy"),
        F.expr("_copy <= _held"),
    )
    return consistent_df.unionByName(numbered_df.drop("_copy", "_held"))


def _set_loaded_reason(df: DataFrame, is_loaded: Column) -> DataFrame:
    return ensure_reason_column(df).withColumn(
        "reason", F.when(is_loaded, ALREADY_LOADED).otherwise(F.col("reason"))
    )
