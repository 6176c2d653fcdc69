"""Incremental sync of changes made in the legacy system after a completed migration.

Change detection needs no change log or timestamps: the flows produce the expected target state, which
is diffed against the current state. Keys are resolved first for each model with a legacy id, to
determine which records to keep or delete and to assign ids to new ones. The flows then run against
these planned keys, so all ten tables can be compared concurrently using target ids.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import MigrationError
from resettle.flows.reasons import FILE_UNREADABLE
from resettle.functions.conversions import to_json_text
from resettle.operators.bags import diff_multisets
from resettle.operators.joins import anti_join, lookup_join, prefilter
from resettle.operators.keys import cut_links
from resettle.operators.numbering import number_rows
from resettle.operators.rules import accepted, build_reject_log, ensure_reason_column
from resettle.operators.shaping import conform_to_schema, set_constants
from resettle.plans.migration import STAGES, Migration
from resettle.runtime import (
    create_local_df,
    materialize,
    materialize_with_counts,
    run_concurrently,
)
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.schemas import to_ddl
from resettle.sources.tables import SourceLike
from resettle.store import Step
from resettle.targets import models
from resettle.targets.changes import Create
from resettle.targets.tables import Target

_JOB_NAME = "sync_legacy_changes"
_ARCHIVE_PREFIX = "dropped"
_CHANGE_COLUMNS = {
    "model": "string",
    "old_id": "bigint",
    "name": "string",
    "action": "string",
    "field": "string",
}

_SINGLETON_STAGES = ("migrate_company", "migrate_company_partner")
_PHOTO_STAGE = "migrate_employee_photos"
_CHILD_STAGES = [
    name for name, stage in STAGES.items() if stage.model in models.OWNER_FOREIGN_KEYS
]

# Maps each stage that creates records with a legacy id to the stage, if any, that sets their remaining foreign keys.
_KEYED_STAGES = {
    "migrate_jobs": None,
    "migrate_departments": "relink_departments",
    "migrate_employees": "relink_employees",
    "migrate_contracts": None,
}


def sync_legacy_changes(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update a completed migration's target to match a fresh migration of the current source, except for ids.

    Records are matched by legacy id; contacts, referees and files are matched by owner and all field values.
    Matched records keep their ids and are written only if they changed. Deleted records are archived under
    ``dropped/``. Records are retained if they were entered manually, their legacy row now violates a rule, or
    their file is unreadable; only their foreign keys to deleted records are cleared. All changes commit in one step.

    Returns one row per ``created`` or ``removed`` record and per ``updated`` ``field``, with the legacy id of
    the record, or of its owner if it has none. Each run appends these rows to the ``changes`` table.
    """
    migration = Migration.under_way(spark, source, target_dir, settings)
    if incomplete_stages := [
        stage for stage in STAGES if not migration.target.is_complete(stage)
    ]:
        raise MigrationError(
            f"finish the migration before syncing it; {incomplete_stages[0]} is not complete"
        )
    migration.source.check()
    migration.target.adopt(*models.EXPORTED_MODELS)

    with migration.target.step(_JOB_NAME) as step:
        sync = _Sync(migration, step)
        for stage in _KEYED_STAGES:
            sync.settle_keys(stage)
        tasks = [
            *(partial(sync.owned_records, stage) for stage in _CHILD_STAGES),
            *(partial(sync.keyed_records, stage) for stage in _KEYED_STAGES),
            sync.photos,
            *(partial(sync.single_record, stage) for stage in _SINGLETON_STAGES),
        ]
        for future in run_concurrently(spark, tasks):
            future.result()
        step.replace(f"rejects/{_JOB_NAME}", reduce(DataFrame.union, sync.rejects))
        return step.append("changes", reduce(DataFrame.union, sync.changes))


class _PlannedTarget(Target):
    """A view of the target with its post-sync keys. Flows look up only keys, so no other columns are needed."""

    def __init__(self, target: Target):
        super().__init__(target.store, target.export)
        self.keys: dict[str, DataFrame] = {}

    def read(self, model: str, within: Sequence[int] | None = None) -> DataFrame:
        return (
            self.keys[model].select("id", "old_id")
            if model in self.keys
            else super().read(model, within)
        )

    def crosswalk(self, model: str) -> DataFrame:
        return self.keys[model].selectExpr("old_id", "id AS new_id")


class _Sync:
    """Sync tasks that write to a shared step and append to ``changes`` and ``rejects``."""

    def __init__(self, migration: Migration, step: Step):
        self._target = migration.target
        self._step = step
        self._planned = _PlannedTarget(migration.target)
        self._migration = replace(migration, target=self._planned)
        self._creations: dict[str, Create] = {}
        self._removed: dict[str, DataFrame] = {}
        self._growing: set[str] = set()
        self.changes = [create_local_df(step.store.spark, [], to_ddl(_CHANGE_COLUMNS))]
        self.rejects: list[DataFrame] = []

    def settle_keys(self, stage: str) -> None:
        """Determine which of a model's records to keep, and assign ids to new records in load order."""
        change = self._creations[stage] = self._migration.change(stage)
        model = change.model
        sort_columns = [name for name in change.order_by if name != "old_id"]
        existing_df = (
            self._target.read(model).filter("old_id IS NOT NULL").select("id", "old_id")
        )
        source_df = ensure_reason_column(change.rows).select(
            "old_id", "source_key", "reason", *sort_columns
        )
        matched_df = source_df.join(
            existing_df.groupBy("old_id").agg(F.min("id").alias("id")), "old_id", "left"
        )
        matched_df, counts = materialize_with_counts(
            matched_df, "matched", new="id IS NULL AND reason IS NULL"
        )
        self._reject(stage, matched_df)

        retained_df = matched_df.filter(
            F.isnotnull("id") & (F.isnull("reason") | self._is_spared(stage))
        )
        keys_df = retained_df.selectExpr("id", "old_id", "false AS is_new")
        if counts["new"]:
            first_id = self._target.last_id(model) + 1
            new_df = number_rows(
                accepted(matched_df).filter("id IS NULL"),
                change.order_by,
                "id",
                first_id,
            )
            keys_df = keys_df.union(new_df.selectExpr("id", "old_id", "true"))
            self._growing.add(model)
        self._planned.keys[model] = keys_df

        removed_df, counts = materialize_with_counts(
            existing_df.select("id").join(retained_df, "id", "left_anti"),
            "removed",
            n="true",
        )
        if counts["n"]:
            self._removed[model] = removed_df

    def single_record(self, stage: str) -> None:
        """Update the company or its partner."""
        change = self._migration.change(stage)
        self._reject(stage, source_df := ensure_reason_column(change.rows))
        self._update(change.model, accepted(source_df).select("id", *change.fields))

    def keyed_records(self, stage: str) -> None:
        """Insert, update and delete jobs, departments, employees or contracts."""
        change = self._creations[stage]
        model = change.model
        existing_df = self._target.read(change.model)
        fields = [name for name in models.FIELDS[model] if name != models.PHOTO_FIELD]
        expected_df = accepted(ensure_reason_column(change.narrow_rows())).join(
            self._planned.keys[model], "old_id"
        )
        if relink_stage := _KEYED_STAGES[stage]:
            relink = self._migration.change(relink_stage)
            foreign_keys_df = accepted(ensure_reason_column(relink.rows)).select(
                "id", *relink.fields
            )
            expected_df = expected_df.drop(*relink.fields).join(
                foreign_keys_df, "id", "left"
            )
            if change.details is not None:
                change = replace(change, details=change.details.drop(*relink.fields))
        expected_df = expected_df.select(
            "id", "is_new", *(name for name in fields if name in expected_df.columns)
        )
        if change.details is None:
            expected_df = candidates_df = materialize(expected_df, "wanted")
        else:
            expected_df = materialize(
                _flag_possible_changes(expected_df, change.details, existing_df),
                "wanted",
            )
            candidates_df = replace(change, partly_loaded=True).completed(
                expected_df.filter("may_differ")
            )
            candidates_df = materialize(
                candidates_df.select("id", "is_new", *fields), "suspects"
            )

        if model in self._growing:
            self._report(
                model,
                "created",
                self._target.insert(self._step, model, candidates_df.filter("is_new")),
            )
        if model in self._removed:
            self._report(
                model,
                "removed",
                self._target.remove(
                    self._step, model, self._removed[model], _ARCHIVE_PREFIX
                ),
            )
            existing_df = existing_df.join(self._removed[model], "id", "left_anti")

        patch_df = candidates_df.filter("NOT is_new").drop("is_new")
        if removed_by_fk := {
            fk: self._removed[ref]
            for fk, ref in models.get_foreign_keys(model).items()
            if ref in self._removed
        }:
            unmatched_df = materialize(
                existing_df.select("id", *removed_by_fk).join(
                    expected_df, "id", "left_anti"
                ),
                "others",
            )
            cleared_df = materialize(cut_links(unmatched_df, removed_by_fk), "cut")
            patch_df = patch_df.union(
                self._among(model, cleared_df)
                .drop(*removed_by_fk)
                .join(cleared_df, "id")
                .select(*patch_df.columns)
            )
        self._update(model, patch_df)

    def photos(self) -> None:
        """Add, replace and clear photos. Photos of new or deleted employees are not reported as separate changes."""
        change = self._migration.change(_PHOTO_STAGE)
        employees_df = self._planned.keys[models.EMPLOYEE]
        source_df = materialize(ensure_reason_column(change.rows), "photos")
        digest = F.unhex(F.sha2(models.PHOTO_FIELD, 256))
        digests_df = change.add_payload(source_df).select(
            "id", "source_key", "reason", digest.alias("digest")
        )
        self._reject(
            _PHOTO_STAGE, digests_df := materialize(digests_df, "photo-digests")
        )

        expected_df = employees_df.join(digests_df, "id", "left").filter(
            F.isnull("reason") | ~self._is_spared(_PHOTO_STAGE)
        )
        joined_df = expected_df.join(
            self._target.photos().select("id", digest.alias("held")), "id", "left"
        )
        changed_df = joined_df.filter("NOT held <=> if(reason IS NULL, digest, NULL)")
        changed_df, counts = materialize_with_counts(
            changed_df, "changed-photos", n="true"
        )

        stale_df = changed_df.filter("held IS NOT NULL").select("id")
        if models.EMPLOYEE in self._removed:
            stale_df = stale_df.union(self._removed[models.EMPLOYEE])
        self._target.remove(self._step, models.PHOTOS_TABLE, stale_df, _ARCHIVE_PREFIX)
        if counts["n"]:
            new_df = materialize(
                source_df.join(accepted(changed_df), "id", "left_semi"), "new-photos"
            )
            self._target.add_photos(self._step, change.add_payload(new_df))
            names_df = self._creations["migrate_employees"].details.select(
                "old_id", "name"
            )
            updated_df = set_constants(
                changed_df.filter("NOT is_new").join(names_df, "old_id"),
                field=models.PHOTO_FIELD,
            )
            self._report(models.EMPLOYEE, "updated", updated_df)

    def owned_records(self, stage: str) -> None:
        """Insert and delete the child records (contacts, referees, documents or contract files) of migrated owners."""
        change = self._migration.change(stage)
        model, (fk, owner_model) = change.model, models.OWNER_FOREIGN_KEYS[change.model]
        existing_owners_df, planned_owners_df = (
            target.read(owner_model)
            .filter("old_id IS NOT NULL")
            .selectExpr(f"id AS {fk}", "old_id")
            for target in (self._target, self._planned)
        )
        origin = F.expr(
            f"bigint({'attachment_id' if change.add_payload else 'NULL'}) AS origin"
        )

        self._reject(
            stage, source_df := materialize(ensure_reason_column(change.rows), "owned")
        )
        expected_df = change.completed(accepted(source_df)).select(
            *source_df.columns, _digest(model), origin
        )
        existing_df = self._target.read(model).select("id", fk, _digest(model), origin)
        retained_df = lookup_join(
            existing_df, existing_owners_df, fk, "left_anti"
        ).select("id")
        if change.add_payload:
            # Materialize the digests so that each file is read only once and is not shuffled before hashing.
            expected_df = materialize(expected_df, "digests")
            existing_df = materialize(existing_df.drop(fk), "held-digests")
            exempt_df = source_df.filter(self._is_spared(stage)).select(origin)
            retained_df = retained_df.union(
                existing_df.join(exempt_df, "origin", "left_semi").select("id")
            )
        existing_df = anti_join(
            existing_df.select("id", "digest", "origin"),
            materialize(retained_df, "staying"),
            "id",
        )
        if (diff_df := diff_multisets(existing_df, expected_df)) is None:
            return

        predicates = {
            "new": "held IS NULL",
            "gone": "wanted IS NULL",
            "moved": "held IS NOT NULL AND wanted IS NOT NULL",
        }
        diff_df, counts = materialize_with_counts(diff_df, "pairs", **predicates)
        if counts["new"]:
            first_id = self._target.last_id(model) + 1
            new_df = number_rows(
                diff_df.filter(predicates["new"]).select("wanted.*"),
                change.order_by,
                "id",
                first_id,
            )
            created_df = self._target.insert(
                self._step, model, change.completed(new_df)
            )
            self._report(
                model,
                "created",
                lookup_join(created_df.select(fk, "name"), planned_owners_df, fk),
            )
        if counts["gone"]:
            removed_df = self._target.remove(
                self._step,
                model,
                diff_df.filter(predicates["gone"]).select("held.id"),
                _ARCHIVE_PREFIX,
            )
            self._report(
                model,
                "removed",
                lookup_join(removed_df.select(fk, "name"), existing_owners_df, fk),
            )
        if counts["moved"]:
            # The same file now belongs to a different attachment. Update the id, as later jobs identify the file by it.
            moved_df = diff_df.filter(predicates["moved"]).selectExpr(
                "held.id", "wanted.origin AS attachment_id"
            )
            self._step.patch(model, moved_df)

    def _update(self, model: str, wanted: DataFrame) -> None:
        """Patch the records whose field values differ from those in ``wanted``."""
        _, *fields = wanted.columns
        joined_df = wanted.join(
            self._among(model, wanted).select("id", F.struct(*fields).alias("was")),
            "id",
        )
        diff_sql = ", ".join(
            f"if({name} <=> was.{name}, NULL, '{name}')" for name in fields
        )
        diff_df = joined_df.withColumn(
            "differing", F.expr(f"array_compact(array({diff_sql}))")
        ).drop("was")
        changed_df = materialize(diff_df.filter("size(differing) > 0"), "changed")
        field_changes_df = changed_df.withColumn("field", F.explode("differing"))
        if changed_fields := sorted(
            name for (name,) in field_changes_df.select("field").distinct().collect()
        ):
            self._step.patch(model, changed_df.select("id", *changed_fields))
            self._report(model, "updated", field_changes_df)

    def _among(self, model: str, rows: DataFrame) -> DataFrame:
        """Prefilter target records by the ids in ``rows`` without a shuffle. May include false positives."""
        return prefilter(
            self._target.read(model), rows.selectExpr("bigint(id) AS id"), "id"
        )

    def _is_spared(self, stage: str) -> Column:
        """Return a predicate for rejects whose target record must be kept: unreadable files and rule violations."""
        return F.col("reason").isin(
            FILE_UNREADABLE, *self._migration.settings.rules.get(stage, {})
        )

    def _report(self, model: str, action: str, rows: DataFrame) -> None:
        self.changes.append(
            conform_to_schema(
                set_constants(rows, model=model, action=action), _CHANGE_COLUMNS
            )
        )

    def _reject(self, stage: str, rows: DataFrame) -> None:
        self.rejects.append(build_reject_log(rows, f"sync/{stage}"))


def _flag_possible_changes(
    narrow_df: DataFrame, details: DataFrame, held: DataFrame
) -> DataFrame:
    """Add ``may_differ``, which is false if the existing record is up to date. Details are hashed before the shuffle."""
    fk_columns = [
        name for name in narrow_df.columns if name not in ("id", "old_id", "is_new")
    ]
    fields = [name for name in details.columns if name in held.columns]

    def hash_details(rows: DataFrame) -> Column:
        # Cast strings to binary, as JSON encoding would map all malformed characters to the same value.
        string_columns = {name for name, dtype in rows.dtypes if dtype == "string"}
        values = (
            F.col(name).cast("binary").alias(name) if name in string_columns else name
            for name in fields
        )
        return F.unhex(F.sha2(to_json_text(F.struct(*values)), 256)).alias("digest")

    # Deduplicate by legacy id, keeping the record with the lowest id.
    existing_df = held.filter("old_id IS NOT NULL").select(
        "old_id", F.struct("id", *fk_columns, hash_details(held)).alias("was")
    )
    deduplicated_df = existing_df.groupBy("old_id").agg(F.min("was").alias("was"))
    joined_df = narrow_df.join(
        details.select("old_id", hash_details(details)), "old_id"
    ).join(deduplicated_df, "old_id", "left")
    is_unchanged = F.col("was").eqNullSafe(F.struct("id", *fk_columns, "digest"))
    return joined_df.select(*narrow_df.columns, (~is_unchanged).alias("may_differ"))


def _digest(model: str) -> Column:
    values = (
        F.sha2(name, 256).alias(name) if name in models.PAYLOAD_FIELDS else name
        for name in models.FIELDS[model]
    )
    return F.unhex(F.sha2(to_json_text(F.struct(*values)), 256)).alias("digest")
