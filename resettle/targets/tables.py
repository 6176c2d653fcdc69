"""A target that stores one table per model and assigns its own ids."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.functions.predicates import is_active
from resettle.operators.joins import lookup_join
from resettle.operators.keys import build_crosswalk
from resettle.operators.numbering import number_rows
from resettle.operators.rules import (
    accepted,
    skip_all_on_failure,
    skip_after_first_failure,
    ensure_reason_column,
)
from resettle.operators.shaping import conform_to_schema, set_constants
from resettle.operators.updates import update_by_key
from resettle.runtime import (
    create_local_df,
    materialize,
    materialize_with_counts,
    run_concurrently,
)
from resettle.settings import Settings
from resettle.sources.schemas import TABLE_SCHEMAS, to_ddl
from resettle.store import Step, TableStore
from resettle.targets import models
from resettle.targets.changes import Create, ChangeResult, Update
from resettle.targets.ledger import AUDIT_COLUMNS, ChangeCounts, record_ledger

log = logging.getLogger(__name__)

# One row per attempted photo, with its attachment key. Rows with a reject reason have no image.
_PHOTO_COLUMNS = {
    "id": "bigint",
    "source_key": "bigint",
    "reason": "string",
    models.PHOTO_FIELD: "string",
}


class Target:
    """The target's records: an export of its initial state, plus the tables written since."""

    destination = "tables"

    # Reject reasons that the target itself may assign to a row.
    refusals: tuple[str, ...] = ()

    # Whether a change only takes effect when its step commits, which makes it safe to start early.
    defers_changes = True

    # Whether the target distinguishes null from false and from the empty string.
    keeps_nulls = True

    def __init__(self, store: TableStore, export: DataFrame):
        self.store = store
        self.export = export
        self._crosswalks: dict[str, DataFrame] = {}

    def read(self, model: str, within: Sequence[int] | None = None) -> DataFrame:
        """Read a model's records, including archived ones, optionally ``within`` inclusive (min, max) id bounds.

        Employee records exclude their :meth:`photos`.
        """
        columns = models.stored_columns(model)
        if model in self.store.tables():
            return conform_to_schema(self.store.read(model, within=within), columns)
        export_df = self._exported().filter(F.col("model") == model)
        if model == models.EMPLOYEE:
            export_df = export_df.withColumnsRenamed(models.EXPORTED_EMPLOYEE_FIELDS)
        return conform_to_schema(
            export_df.filter(F.col("id").between(*within)) if within else export_df,
            columns,
        )

    def photos(self, within: Sequence[int] | None = None) -> DataFrame:
        """Return the employee ``id``, attachment ``source_key`` and image of each accepted photo."""
        return accepted(
            self.store.read(models.PHOTOS_TABLE, to_ddl(_PHOTO_COLUMNS), within)
        )

    def crosswalk(self, model: str) -> DataFrame:
        """Return a model's ``(old_id, new_id)`` mapping. Archived records are included, except for jobs."""
        if model in self._crosswalks:
            return self._crosswalks[model]
        records_df = self.read(model)
        return build_crosswalk(
            records_df.filter(is_active()) if model == models.JOB else records_df
        )

    @contextmanager
    def sharing_crosswalk(self, model: str) -> Iterator[None]:
        """Cache a model's crosswalk for the duration of a block, which must not create records of that model."""
        self._crosswalks[model] = materialize(self.crosswalk(model), "crosswalk")
        try:
            yield
        finally:
            del self._crosswalks[model]

    def last_id(self, model: str) -> int:
        """Return the highest id ever assigned for a model, including deleted records, or 0 if there is none."""
        has_records = model in models.EXPORTED_MODELS or model in self.store.tables()
        current_max_id = (
            self.read(model).agg(F.max("id")).first()[0] if has_records else None
        )
        return max(
            {current_max_id, self.store.last_fact(f"highest_id/{model}")} - {None},
            default=0,
        )

    def records(self) -> DataFrame:
        """Return the current records of all exported models as one DataFrame with a ``model`` column."""
        written_models = [
            model for model in models.EXPORTED_MODELS if model in self.store.tables()
        ]
        export_names = {
            field: name for name, field in models.EXPORTED_EMPLOYEE_FIELDS.items()
        }
        records_df = self._exported().filter(~F.col("model").isin(written_models))
        for model in written_models:
            model_df = set_constants(
                self.read(model).withColumnsRenamed(export_names), model=model
            )
            records_df = records_df.unionByName(model_df, allowMissingColumns=True)
        return records_df

    def rejects(self) -> DataFrame:
        """Return ``(flow, source_key, reason)`` for the rows rejected by each flow's latest run."""
        empty_df = create_local_df(
            self.store.spark, [], "flow string, source_key bigint, reason string"
        )
        tables = (
            table for table in self.store.tables() if table.startswith("rejects/")
        )
        return reduce(
            DataFrame.union,
            (self.store.read(table).select(empty_df.columns) for table in tables),
            empty_df,
        )

    def tally(self, flow: str) -> ChangeCounts | None:
        """Return the counts from a flow's latest run, or None if it has not run."""
        counts = self.store.facts(flow).get("tally")
        return ChangeCounts(**counts) if counts else None

    def is_complete(self, flow: str) -> bool:
        """Return whether a flow has run without being stopped by a rejected row."""
        return self.store.facts(flow).get("complete", False)

    def apply(self, flow: str, change: Create | Update) -> ChangeResult:
        """Apply a change in a single step, committing its table, rejects and counts together."""
        return self._commit(*self._prepare(flow, lambda: change))

    def apply_together(
        self, changes: Mapping[str, Callable[[], Create | Update]]
    ) -> dict[str, ChangeResult]:
        """Build and write independent changes concurrently. Commit them in order, stopping at the first failure."""
        futures = run_concurrently(
            self.store.spark,
            (partial(self._prepare, *item) for item in changes.items()),
        )
        return {
            flow: self._commit(*future.result())
            for flow, future in zip(changes, futures)
        }

    def check_destination(self) -> None:
        """Raise if the store directory was used for a different destination."""
        self.store.check_destination(self.destination)

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Open a store step for modifying records, and commit it if the block succeeds."""
        step = self._begin(name)
        yield step
        step.commit()

    def replace_records(self, step: Step, records_df: DataFrame) -> DataFrame:
        """Write a new version of :meth:`records`, replacing the per-model tables it covers."""
        for model in models.EXPORTED_MODELS:
            step.retire(model)
        return step.replace(models.EXPORT_TABLE, records_df)

    def insert(self, step: Step, model: str, df: DataFrame) -> DataFrame:
        """Append rows that have an ``id`` and return them as stored. The first write also copies exported records."""
        dfs = [as_new_records(df, model, current_utc_timestamp())]
        if model in models.EXPORTED_MODELS and model not in self.store.tables():
            dfs.append(self.read(model))
        futures = run_concurrently(
            self.store.spark, (partial(step.append, model, part_df) for part_df in dfs)
        )
        return [future.result() for future in futures][0]

    def add_photos(self, step: Step, df: DataFrame) -> DataFrame:
        """Append attempted photos and return them. The caller must delete the photos they replace."""
        image = F.when(F.isnull("reason"), F.col(models.PHOTO_FIELD))
        return step.append(
            models.PHOTOS_TABLE,
            conform_to_schema(df, _PHOTO_COLUMNS).withColumn(models.PHOTO_FIELD, image),
        )

    def adopt(self, *model_names: str) -> None:
        """Copy any of the given models that exist only in the export into their own updatable tables."""
        if missing := [
            model for model in model_names if model not in self.store.tables()
        ]:
            with self.step("adopt") as step:
                for model in missing:
                    step.replace(model, self.read(model))

    def remove(
        self, step: Step, table: str, keys_df: DataFrame, archive: str
    ) -> DataFrame:
        """Move records or photos matching ``keys_df``, a single column of distinct keys, to ``<archive>/<table>``.

        The table must not exist only in the export. It is not rewritten; the ids are just marked as deleted.
        Returns the rows as stored in the archive.
        """
        read = (
            self.photos if table == models.PHOTOS_TABLE else partial(self.read, table)
        )
        deletion = step.delete(
            table,
            lookup_join(read(), keys_df, keys_df.columns, "left_semi").select("id"),
        )
        if not deletion.n_rows:
            return read().limit(0)
        self.reserve_ids(step, table, deletion.keys[1])
        deleted_df = read(deletion.keys).join(
            self.store.read_parts([deletion]), "id", "left_semi"
        )
        return step.append(f"{archive}/{table}", deleted_df)

    def reserve_ids(self, step: Step, model: str, max_id: int) -> None:
        """Advance the id high-water mark to at least ``max_id`` so that deleted ids are never reused."""
        fact_key = f"highest_id/{model}"
        step.facts[fact_key] = max({max_id, self.store.last_fact(fact_key)} - {None})

    def _begin(self, name: str) -> Step:
        self.check_destination()
        step = Step(self.store, name)
        step.facts["destination"] = self.destination
        return step

    def _prepare(
        self, flow: str, build_change: Callable[[], Create | Update]
    ) -> tuple[Step, ChangeResult]:
        step, change = self._begin(flow), build_change()
        if change.whole:
            change = replace(
                change,
                rows=skip_all_on_failure(
                    change.rows, set(change.fatal) - set(self.refusals)
                ),
            )
        result = (
            self._create(step, change)
            if isinstance(change, Create)
            else self._update(step, change)
        )
        counts = record_ledger(step, result.ledger)
        step.facts.update(
            tally=asdict(counts),
            complete=counts.left_out.keys().isdisjoint(change.fatal),
        )
        return step, result

    def _commit(self, step: Step, result: ChangeResult) -> ChangeResult:
        step.commit()
        counts = self.tally(step.name)
        complete = self.is_complete(step.name)
        level = logging.INFO if complete and not counts.warnings else logging.WARNING
        log.log(
            level,
            "%s is %s: %s",
            step.name,
            "complete" if complete else "incomplete",
            counts.measures(),
        )
        return result

    def _create(self, step: Step, change: Create) -> ChangeResult:
        new_id = F.expr(
            f"if(reason IS NULL, position + {self.last_id(change.model)}, NULL)"
        )
        ledger_df = self._line_up(change.narrow_rows(), change).withColumn("id", new_id)
        return ChangeResult(
            self.insert(step, change.model, change.completed(accepted(ledger_df))),
            ledger_df,
        )

    def _update(self, step: Step, change: Update) -> ChangeResult:
        if list(change.fields) == [models.PHOTO_FIELD]:
            return self._set_photos(step, change)
        audit_cols = [name for name in AUDIT_COLUMNS if name in change.rows.columns]
        stored_df = self.read(change.model)
        patch_df = ensure_reason_column(change.rows).select(
            "id", *change.fields, "reason", *audit_cols
        )
        should_rewrite = change.model not in self.store.tables()
        if not should_rewrite:
            patch_df, counts = materialize_with_counts(
                patch_df, "patch", accepted="reason IS NULL"
            )
            should_rewrite = self.store.is_worth_rewriting(
                change.model, counts["accepted"]
            )

        records_df = update_by_key(stored_df, patch_df, change.fields, audit_cols)
        if should_rewrite:
            records_df = step.replace(change.model, records_df)
        else:
            step.patch(change.model, accepted(patch_df).select("id", *change.fields))
        ledger_df = records_df.filter("last_patch IS NOT NULL").select("last_patch.*")
        if change.unmatched is not None:
            ledger_df = ledger_df.unionByName(
                change.unmatched, allowMissingColumns=True
            )
        return ChangeResult(records_df, ledger_df)

    def _set_photos(self, step: Step, change: Update) -> ChangeResult:
        df = ensure_reason_column(change.rows)
        # Materialize first, because fetching the files scans the input rows several times.
        attempted_df = self.add_photos(
            step,
            change.add_payload(materialize(df, "photos")) if change.add_payload else df,
        )
        if models.PHOTOS_TABLE in self.store.tables():
            step.delete(
                models.PHOTOS_TABLE,
                self.photos()
                .join(accepted(attempted_df), "id", "left_semi")
                .select("id"),
            )
        return ChangeResult(attempted_df, attempted_df.drop(models.PHOTO_FIELD))

    def _line_up(self, df: DataFrame, change: Create) -> DataFrame:
        """Assign each row its ``position`` in the load order. Rows with a non-fatal reject reason come last."""
        is_skipped = F.isnotnull("reason") & ~F.col("reason").isin(*change.fatal)
        if change.partly_loaded:
            # Most rows are skipped, so give them all the last position instead of sorting them.
            df, counts = materialize_with_counts(
                ensure_reason_column(df), "judged", n="true"
            )
            skipped_df = set_constants(df.filter(is_skipped), position=counts["n"])
            numbered_df = number_rows(
                df.filter(~is_skipped), change.order_by
            ).unionByName(skipped_df)
        else:
            numbered_df = number_rows(
                ensure_reason_column(df), [is_skipped, *change.order_by]
            )
        return (
            skip_after_first_failure(numbered_df, change.fatal)
            if change.fatal and not change.whole
            else numbered_df
        )

    def _exported(self) -> DataFrame:
        if models.EXPORT_TABLE not in self.store.tables():
            return self.export
        # Drop the metadata columns that repair jobs add; they are not part of the record schema.
        stored_df = self.store.read(models.EXPORT_TABLE)
        known_cols = {"model"}.union(
            *map(models.stored_columns, models.EXPORTED_MODELS)
        )
        return stored_df.drop(
            *(name for name in stored_df.columns if name not in known_cols)
        )


def built_in_records(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the records of a freshly installed target, in the export schema."""
    ids = {
        models.COMPANY: [settings.target_company_id],
        models.PARTNER: [settings.target_partner_id],
        models.DEPARTMENT: range(1, settings.built_in_departments + 1),
        models.EMPLOYEE: range(1, settings.built_in_employees + 1),
    }
    rows = [(model, key, True) for model, keys in ids.items() for key in keys]
    return conform_to_schema(
        create_local_df(spark, rows, "model string, id bigint, active boolean"),
        TABLE_SCHEMAS[models.EXPORT_TABLE],
    )


def current_utc_timestamp() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, matching how the target stores timestamps."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def as_new_records(df: DataFrame, model: str, created_at: Column) -> DataFrame:
    """Set ``create_date`` on rows that already have an ``id`` and conform them to the model's table schema."""
    return conform_to_schema(
        df.withColumn("create_date", created_at), models.stored_columns(model)
    )
