"""A target backed by a live application, which assigns ids and may reject any record."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.functions.conversions import to_json_text
from resettle.operators.joins import anti_join, lookup_join, prefilter
from resettle.operators.numbering import number_rows_by_group
from resettle.operators.rules import accepted, apply_reject_rules
from resettle.runtime import materialize
from resettle.store import Step, TableStore
from resettle.targets import models
from resettle.targets.changes import Create, ChangeResult, Update
from resettle.targets.delivery import deliver
from resettle.targets.sender import DeliveryConfig, FailureMode
from resettle.targets.tables import Target

REFUSED = "refused"


class LiveTarget(Target):
    """Sends each change to the application and mirrors the accepted records, without file content.

    Downstream flows join against the mirror instead of querying the application row by row. Its
    responses, including error messages, are stored under ``receipts/``.
    """

    refusals = (REFUSED,)
    defers_changes = False
    keeps_nulls = False

    def __init__(
        self, store: TableStore, export_df: DataFrame, delivery: DeliveryConfig
    ):
        super().__init__(store, export_df)
        self.destination = delivery.destination
        self._delivery = delivery

    def _create(self, step: Step, change: Create) -> ChangeResult:
        available_cols = [
            *change.rows.columns,
            *(models.PAYLOAD_FIELDS if change.add_payload else ()),
        ]
        fields = [
            name for name in models.FIELDS[change.model] if name in available_cols
        ]
        failure_mode = FailureMode.EACH_ALONE
        details_df = None
        if change.fatal and change.whole:
            failure_mode = FailureMode.ALL_OR_NONE
        elif change.fatal:
            # Sort only narrow rows, but keep ``name`` in them so that each receipt identifies its record.
            details_df = None if change.details is None else change.details.drop("name")
            failure_mode = FailureMode.IN_ORDER
        change = replace(change, details=details_df)
        df = (
            self._line_up(change.narrow_rows(), change)
            if failure_mode is FailureMode.IN_ORDER
            else change.rows
        )
        keyed_df = _add_idempotency_keys(df, change)
        receipts_df = deliver(
            step,
            keyed_df,
            change.model,
            "create",
            fields,
            self._delivery,
            failure_mode,
            change.completed,
        )
        ledger_df = _reject_failed_receipts(receipts_df).withColumnRenamed(
            "remote_id", "id"
        )
        # For an existing record, the application returns an id that is already in the mirror.
        created_df = accepted(ledger_df).join(
            self.read(change.model), "id", "left_anti"
        )
        return ChangeResult(
            self.insert(step, change.model, change.with_details(created_df)), ledger_df
        )

    def _update(self, step: Step, change: Update) -> ChangeResult:
        df = change.rows.withColumn("key", F.concat_ws("/", F.lit(change.model), "id"))
        fields = ["id", *change.fields]
        receipts_df = deliver(
            step,
            df,
            change.model,
            "update",
            fields,
            self._delivery,
            add_payload=change.add_payload,
        )
        return super()._update(
            step,
            replace(
                change, rows=_reject_failed_receipts(receipts_df), add_payload=None
            ),
        )


def _reject_failed_receipts(receipts_df: DataFrame) -> DataFrame:
    return apply_reject_rules(receipts_df, {REFUSED: "error IS NOT NULL"})


def _add_idempotency_keys(df: DataFrame, change: Create) -> DataFrame:
    """Add a ``key`` that is stable across attempts: the legacy id, or else a content hash and occurrence number."""
    model = F.lit(change.model)
    for legacy_id_col in ("old_id", "attachment_id"):
        if legacy_id_col in df.columns:
            return df.withColumn("key", F.concat_ws("/", model, legacy_id_col))
    content = to_json_text(F.struct(*change.order_by))
    hashed_df = materialize(df, "keyless").withColumn("_hash", F.xxhash64(content))
    # A row with a unique 64-bit hash has no duplicates, so only the remaining rows need sorting.
    dup_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
        "repeated",
    )
    unique_df = anti_join(hashed_df, dup_hashes_df, "_hash").withColumns(
        {"key": F.sha2(content, 256), "_copy": F.lit(1)}
    )
    candidates_df = lookup_join(
        prefilter(hashed_df, dup_hashes_df, "_hash"),
        dup_hashes_df,
        "_hash",
        "left_semi",
    )
    # Sort duplicates loaded by an earlier attempt first, so they keep their original keys.
    numbered_df = number_rows_by_group(
        candidates_df.withColumn("key", F.sha2(content, 256)),
        ["key"],
        [F.isnull("reason")],
        "_copy",
    )
    return (
        unique_df.unionByName(numbered_df)
        .withColumn("key", F.concat_ws("/", model, "key", "_copy"))
        .drop("_hash", "_copy")
    )
