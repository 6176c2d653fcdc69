"""Error recovery for live loads: stop when the application rejects a record, repair the source and resume."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.errors import LoadStoppedError
from resettle.operators.numbering import number_rows
from resettle.operators.rules import accepted
from resettle.operators.shaping import conform_to_schema, set_constants
from resettle.plans.fresh import WORKFORCE_STAGES
from resettle.plans.migration import STAGES, Migration, RejectPolicy
from resettle.runtime import create_local_df
from resettle.settings import LENIENT_SETTINGS, Settings
from resettle.sources.schemas import to_ddl
from resettle.sources.tables import Source, SourceLike
from resettle.store import Step
from resettle.targets.changes import Create, ChangeResult
from resettle.targets.clients import DRY_RUN_DELIVERY
from resettle.targets.live import LiveTarget
from resettle.targets.sender import DeliveryConfig

log = logging.getLogger(__name__)

_STAGES = (*WORKFORCE_STAGES, "migrate_contracts")
_ARRIVAL_COLUMNS = {
    "old_id": "bigint",
    "name": "string",
    "id": "bigint",
    "run": "int",
    "position": "bigint",
}
_FAILURE_SCHEMA = "run int, flow string, error string, source_key bigint"


def mend_and_finish_live_load(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    settings: Settings = LENIENT_SETTINGS,
    delivery: DeliveryConfig = DRY_RUN_DELIVERY,
    mend: Callable[[Source, LoadStoppedError], Source] | None = None,
) -> DataFrame:
    """Send jobs, departments, employees and contracts to an application, stopping at each rejected record.

    The job and department stages are each all-or-nothing. Employees and contracts are created in load order,
    up to the first rejection. Each failure is appended to the ``stops`` table with its flow, the application's
    error and the rejected record's key. The ``mend`` callback then supplies a corrected source, and the next
    run creates the remaining records. If ``mend`` is not given or the same failure repeats, the
    ``LoadStoppedError`` is re-raised; fix the source and call again.

    Returns the records from all runs with the application's ``id``, the ``run`` that created them and, for
    employees and contracts, their ``position`` in creation order. Without a ``delivery``, the load
    is a dry run that sends nothing over the network.
    """
    migration = Migration.fresh(
        spark, source, target_dir, replace(settings, on_error="stop")
    )
    store = migration.target.store
    previous_failure = None
    migration = replace(
        migration, target=_RecordingTarget(store, migration.target.export, delivery)
    )
    while not all(map(migration.target.is_complete, _STAGES)):
        run_id = (store.last_fact("run") or 0) + 1
        store.note("start_run", run=run_id)
        try:
            migration.run(_STAGES)
        except LoadStoppedError as exc:
            log.warning("run %d: %s", run_id, exc)
            failure = exc.flow, exc.error, exc.source_key
            with store.step("note_stop") as step:
                step.append(
                    "stops",
                    create_local_df(spark, [(run_id, *failure)], _FAILURE_SCHEMA),
                )
            if mend is None or failure == previous_failure:
                raise
            migration, previous_failure = (
                replace(migration, source=mend(migration.source, exc)),
                failure,
            )

    def read_created_records(stage: str) -> DataFrame:
        df = store.read(f"arrivals/{stage}", to_ddl(_ARRIVAL_COLUMNS))
        if STAGES[stage].on_refusal is RejectPolicy.STOP_AT_ROW:
            df = number_rows(df, ["run", "position"])
        return set_constants(df, model=STAGES[stage].model).select(
            "model", *_ARRIVAL_COLUMNS
        )

    return reduce(DataFrame.union, map(read_created_records, _STAGES))


class _RecordingTarget(LiveTarget):
    """A live target that logs each record's run id under ``arrivals/``, in the same step that creates the record."""

    def _create(self, step: Step, change: Create) -> ChangeResult:
        result = super()._create(step, change)
        created_df = accepted(result.ledger).withColumn(
            "run", F.lit(self.store.last_fact("run"))
        )
        step.append(
            f"arrivals/{step.name}", conform_to_schema(created_df, _ARRIVAL_COLUMNS)
        )
        return result
