"""Migration orchestration: stage ordering, restart handling and reporting."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import LoadStoppedError, MigrationError
from resettle.flows import children, company, contracts, files, workforce
from resettle.flows.reasons import FILE_MISSING
from resettle.operators.rules import apply_reject_rules
from resettle.operators.shaping import conform_to_schema
from resettle.runtime import create_local_df
from resettle.settings import DEFAULT_SETTINGS, QUARANTINE_SETTINGS, Settings
from resettle.sources.database import DatabaseSource, snapshot
from resettle.sources.refresh import refresh
from resettle.sources.tables import Source, SourceLike, open_source
from resettle.store import TableStore
from resettle.targets import models
from resettle.targets.changes import Create, ChangeResult, Update
from resettle.targets.clients import DRY_RUN_DELIVERY
from resettle.targets.gaps import mark_already_loaded
from resettle.targets.ledger import ChangeCounts
from resettle.targets.live import LiveTarget
from resettle.targets.models import EXPORT_TABLE
from resettle.targets.sender import DeliveryConfig
from resettle.targets.tables import Target, built_in_records

log = logging.getLogger(__name__)


class RejectPolicy(Enum):
    """How a stage handles a rejected row, unless the settings quarantine all rejects."""

    SET_ASIDE = auto()
    STOP_AT_ROW = auto()
    STOP_STAGE = auto()


@dataclass(frozen=True)
class Stage:
    """A flow, its target model, and the upstream stages whose records it looks up."""

    flow: Callable[[Source, Target, Settings], Create | Update]
    model: str
    needs: Sequence[str] = ()
    on_refusal: RejectPolicy = RejectPolicy.SET_ASIDE


_EMPLOYEE_STAGES = ("migrate_employees",)

STAGES = {
    "migrate_company": Stage(company.company, models.COMPANY),
    "migrate_company_partner": Stage(
        company.company_partner, models.PARTNER, on_refusal=RejectPolicy.STOP_STAGE
    ),
    "migrate_jobs": Stage(
        workforce.jobs, models.JOB, on_refusal=RejectPolicy.STOP_STAGE
    ),
    "migrate_departments": Stage(
        workforce.departments, models.DEPARTMENT, on_refusal=RejectPolicy.STOP_STAGE
    ),
    "migrate_employees": Stage(
        workforce.employees,
        models.EMPLOYEE,
        ("migrate_jobs", "migrate_departments"),
        RejectPolicy.STOP_AT_ROW,
    ),
    "relink_departments": Stage(
        workforce.department_links, models.DEPARTMENT, _EMPLOYEE_STAGES
    ),
    "relink_employees": Stage(
        workforce.employee_links, models.EMPLOYEE, _EMPLOYEE_STAGES
    ),
    "migrate_emergency_contacts": Stage(
        children.emergency_contacts, models.EMERGENCY_CONTACT, _EMPLOYEE_STAGES
    ),
    "migrate_employee_references": Stage(
        children.referees, models.REFEREE, _EMPLOYEE_STAGES
    ),
    "migrate_employee_photos": Stage(files.photos, models.EMPLOYEE, _EMPLOYEE_STAGES),
    "migrate_employee_documents": Stage(
        files.documents, models.DOCUMENT, _EMPLOYEE_STAGES
    ),
    "migrate_contracts": Stage(
        contracts.contracts, models.CONTRACT, _EMPLOYEE_STAGES, RejectPolicy.STOP_AT_ROW
    ),
    "migrate_contract_attachments": Stage(
        files.contract_files, models.ATTACHMENT, ("migrate_contracts",)
    ),
}

_STARTED_FRESH = "started_fresh"


@dataclass(frozen=True)
class Migration:
    """Runs migration stages from a source to a target with the given settings."""

    source: Source
    target: Target
    settings: Settings = DEFAULT_SETTINGS

    def __post_init__(self) -> None:
        _known(self.settings.rules)

    @classmethod
    def fresh(
        cls,
        spark: SparkSession,
        source: SourceLike,
        target_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> "Migration":
        """Open a migration whose target has only its built-in records, unless ``target_dir`` was used before."""
        store = TableStore(spark, target_dir)
        if not store.tables() and not store.finished(_STARTED_FRESH):
            store.note(_STARTED_FRESH)
        return cls._open(open_source(spark, source), store, settings)

    @classmethod
    def under_way(
        cls,
        spark: SparkSession,
        source: SourceLike,
        target_dir: str | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> "Migration":
        """Open a migration into an existing target, reading its export from the source table ``target_records``.

        That table is not required if ``target_dir`` was started fresh or contains its own export.
        """
        return cls._open(
            open_source(spark, source), TableStore(spark, target_dir), settings
        )

    @classmethod
    def _open(
        cls, source: Source, store: TableStore, settings: Settings
    ) -> "Migration":
        if EXPORT_TABLE in store.tables():
            export_df = store.read(EXPORT_TABLE)
        elif store.finished(_STARTED_FRESH):
            export_df = built_in_records(source.spark, settings)
        else:
            export_df = source.table(EXPORT_TABLE)
        return cls(source, Target(store, export_df), settings)

    def change(self, stage: str) -> Create | Update:
        """Build a stage's change from the current state and apply its configured reject rules."""
        change = STAGES[stage].flow(self.source, self.target, self.settings)
        rules = self.settings.rules.get(stage, {})
        if rules:
            change = replace(change, rows=apply_reject_rules(change.rows, rules))
        return replace(
            change,
            fatal=self._fatal(stage),
            whole=STAGES[stage].on_refusal is RejectPolicy.STOP_STAGE,
        )

    def remaining_change(self, stage: str) -> Create | Update:
        """Build a stage's change, skipping the creation of records already in the target."""
        change = self.change(stage)
        return (
            mark_already_loaded(change, self.target)
            if isinstance(change, Create)
            else change
        )

    def apply(self, stage: str) -> ChangeResult:
        """Run one stage in full. Rerunning a stage that creates records produces duplicates."""
        return self.target.apply(stage, self.change(stage))

    def resume(self, stage: str) -> ChangeResult:
        """Run one stage without duplicating records that are already loaded."""
        return self.target.apply(stage, self.remaining_change(stage))

    def run(self, stages: Iterable[str] = tuple(STAGES)) -> None:
        """Run the given ``stages`` in migration order, skipping completed ones.

        Rerunning after any interruption produces the same records and ids as an uninterrupted run. A
        crashed stage commits nothing, and a stage that stopped at a rejected row resumes from that row.
        """
        target, requested = self.target, _known(stages)
        target.check_destination()
        is_fresh = (
            target.store.finished(_STARTED_FRESH)
            and EXPORT_TABLE not in target.store.tables()
        )

        def build_change(name: str) -> Create | Update:
            # A stage run before its dependencies would reject every row and still be marked complete.
            if is_fresh and (
                missing := [
                    upstream
                    for upstream in STAGES[name].needs
                    if not target.is_complete(upstream)
                ]
            ):
                raise MigrationError(
                    f"{name} cannot run before {' and '.join(missing)}"
                )
            return (
                self.change(name)
                if is_fresh and not target.store.finished(name)
                else self.remaining_change(name)
            )

        self.apply_in_order(
            [
                name
                for name in STAGES
                if name in requested and not target.is_complete(name)
            ],
            build_change,
        )

    def apply_in_order(
        self, stages: Sequence[str], build_change: Callable[[str], Create | Update]
    ) -> dict[str, ChangeResult]:
        """Build and apply each stage's change, raising ``LoadStoppedError`` if a stage stops.

        Independent stages are written concurrently, with the same result as a sequential run.
        """
        target, results = self.target, {}
        for batch in self._waves(stages):
            share_crosswalk = (
                sum(STAGES[name].needs == _EMPLOYEE_STAGES for name in batch) > 1
            )
            with (
                target.sharing_crosswalk(models.EMPLOYEE)
                if share_crosswalk
                else nullcontext()
            ):
                results |= target.apply_together(
                    {name: partial(build_change, name) for name in batch}
                )
            if not target.is_complete(last_stage := batch[-1]):
                raise self._stop(last_stage, results[last_stage].ledger)
        return results

    def measures(self) -> DataFrame:
        """Return ``(flow, measure, n)`` counts of written and skipped rows, by executed stage and reason."""
        rows = [
            (stage, *measure)
            for stage, counts in self._tallies()
            for measure in counts.measures().items()
        ]
        return create_local_df(
            self.source.spark, rows, "flow string, measure string, n bigint"
        )

    def report(self) -> DataFrame:
        """Return one row of totals for each stage that has run."""
        rows = []
        for stage, counts in self._tallies():
            n_missing = counts.left_out.get(FILE_MISSING, 0)
            n_skipped = sum(counts.left_out.values()) - n_missing
            rows.append(
                (
                    stage,
                    counts.written + counts.already_loaded,
                    n_missing,
                    n_skipped,
                    counts.unmapped_links,
                )
            )
        schema = "flow string, n_written bigint, n_file_missing bigint, n_skipped bigint, n_unmapped_links bigint"
        return create_local_df(self.source.spark, rows, schema)

    def run_and_report(self, stages: Iterable[str] | None = None) -> DataFrame:
        """Call :meth:`run` and store the :meth:`report`, even if the load stops. A full run validates the source first."""
        if stages is None:
            self.source.check()
        try:
            self.run(STAGES if stages is None else stages)
        except LoadStoppedError:
            self._store_report()
            raise
        return self._store_report()

    def _fatal(self, stage: str) -> tuple[str, ...]:
        """Return the reject reasons that stop the migration in this stage."""
        if (
            STAGES[stage].on_refusal is RejectPolicy.SET_ASIDE
            or self.settings.on_error != "stop"
        ):
            return ()
        return (*self.settings.rules.get(stage, {}), *self.target.refusals)

    def _stop(self, stage: str, ledger_df: DataFrame) -> LoadStoppedError:
        df = conform_to_schema(
            ledger_df,
            {
                "position": "bigint",
                "source_key": "bigint",
                "reason": "string",
                "error": "string",
            },
        )
        first_reject = (
            df.filter(F.col("reason").isin(*self._fatal(stage)))
            .orderBy("position", "source_key")
            .first()
        )
        source_key = (
            first_reject.source_key
            if STAGES[stage].on_refusal is RejectPolicy.STOP_AT_ROW
            else None
        )
        return LoadStoppedError(
            stage,
            first_reject.error or first_reject.reason,
            source_key,
            self.target.store.root,
        )

    def _waves(self, stages: Sequence[str]) -> Iterator[list[str]]:
        """Yield batches of consecutive, independent stages in which only the last can stop the migration."""
        batch: list[str] = []
        for name in stages:
            must_wait = not self.target.defers_changes or set(batch) & set(
                STAGES[name].needs
            )
            if batch and (must_wait or self._fatal(batch[-1])):
                yield batch
                batch = []
            batch.append(name)
        if batch:
            yield batch

    def _store_report(self) -> DataFrame:
        with self.target.store.step("report") as step:
            return step.replace("report", self.report().coalesce(1))

    def _tallies(self) -> list[tuple[str, ChangeCounts]]:
        return [
            (stage, counts) for stage in STAGES if (counts := self.target.tally(stage))
        ]


def stages_affected_by(changed_models: Iterable[str]) -> list[str]:
    """Return the stages that write any of the given models, plus all their downstream stages."""
    changed_models, affected = set(changed_models), []
    for name, stage in STAGES.items():
        if stage.model in changed_models or set(affected) & set(stage.needs):
            affected.append(name)
    return affected


def _known(stages: Iterable[str]) -> set[str]:
    names = set(stages)
    if unknown := names - STAGES.keys():
        raise MigrationError(f"unknown stages: {', '.join(sorted(unknown))}")
    return names


def migrate_all(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stages: Iterable[str] | None = None,
    files_root: str | None = None,
) -> DataFrame:
    """Run all thirteen stages, or the named ones, against a fresh target and return the report.

    The target's ten tables, the rejects and the report are written under ``target_dir``. Files are
    read from the ``files_root`` directory if given, otherwise from the source's ``filestore`` table.
    """
    legacy_source = open_source(spark, source, files_root)
    return Migration.fresh(spark, legacy_source, target_dir, settings).run_and_report(
        stages
    )


def migration_report(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return row counts by stage and reason for all stages that have run in ``target_dir``."""
    return Migration.under_way(spark, source, target_dir).measures()


def migrate_to_live_target(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = QUARANTINE_SETTINGS,
    stages: Iterable[str] | None = None,
    delivery: DeliveryConfig = DRY_RUN_DELIVERY,
) -> DataFrame:
    """Run the migration against a live application, which assigns the ids and may reject records.

    A live source database is snapshotted first so that all stages see the same rows. If it supports
    row hashing, later runs refresh the snapshot and pick up corrections made between runs.
    ``target_dir`` stores the snapshot, the application's responses, the rejects and the returned report.
    If the application is already in use, ``read_back`` its records into that directory first so that
    existing records are not duplicated.
    Without ``delivery``, this is a dry run that sends nothing over the network.
    """
    if delivery is DRY_RUN_DELIVERY:
        log.warning(
            "this is a rehearsal: the report counts records that are not sent anywhere"
        )
    migration = Migration.fresh(spark, source, target_dir, settings)
    legacy_source = migration.source
    mirror = migration.target
    if isinstance(legacy_source, DatabaseSource):
        snapshot_fn = snapshot if legacy_source.database.row_hash is None else refresh
        legacy_source = snapshot_fn(
            legacy_source, TableStore(spark, f"{mirror.store.root}/legacy")
        )
    return Migration(
        legacy_source, LiveTarget(mirror.store, mirror.export, delivery), settings
    ).run_and_report(stages)
