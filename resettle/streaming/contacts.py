"""Stream emergency contacts, buffering those that arrive before their employee record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.children import CONTACT_FIELDS
from resettle.operators.joins import lookup_join
from resettle.operators.rules import first_match
from resettle.operators.shaping import map_fields, set_constants
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.store import Step, TableStore
from resettle.streaming.runner import AVAILABLE_NOW, TriggerConfig, cached, run_stream

RELEASED = "released"
OUT_OF_SCOPE = "out_of_scope"
WAITING = "waiting"
_HELD, _SEEN = "contacts/held", "employees_seen"

# Maximum number of IDs per batch to push down to state table scans as an IN filter.
_LISTED_IDS = 2000


def stream_waiting_contacts(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Buffer each named contact until its employee arrives. Return all contacts so far with their ``status``.

    Matched contacts are written to ``contacts/released`` or ``contacts/out_of_scope``. Unmatched contacts are
    appended to ``contacts/held`` and removed during compaction once matched, so a batch writes only new or
    newly matched rows. Buffered contacts and seen employees are hash-partitioned by employee ID, and a batch
    reads only the relevant shards. A stream-stream join without a watermark would keep every contact in state
    indefinitely and send all of an employee's contacts to a single task.
    """
    legacy = open_source(spark, source)
    store = TableStore(spark, output_dir)
    scoped = legacy.stream("emergency_contacts", pace.files_per_batch).filter(
        in_scope("emergency_contacts", settings)
    )
    contacts = map_fields(
        scoped.filter("contacts IS NOT NULL"), CONTACT_FIELDS, old_emp_id="contacts"
    )
    status_expr = first_match(
        {RELEASED: in_scope("hr_employee", settings)}, OUT_OF_SCOPE
    )
    employees = legacy.stream("hr_employee", pace.files_per_batch).select(
        F.col("id").alias("old_emp_id"), status_expr.alias("status")
    )

    def filter_unmatched(
        buffered: DataFrame, *new_employee_dfs: DataFrame
    ) -> DataFrame:
        seen_employees = reduce(
            DataFrame.union, new_employee_dfs, store.read(_SEEN, employees.schema)
        )
        return lookup_join(
            buffered, seen_employees.select("old_emp_id"), "old_emp_id", "left_anti"
        )

    def write_batch(batch: DataFrame, step: Step) -> None:
        with cached(batch):
            ids = batch.select("old_emp_id").distinct()
            id_bounds, id_filter = _get_id_bounds_and_filter(ids)
            n_employees = batch.filter("status IS NOT NULL").count()
            seen_employees = store.read_shards(
                _SEEN, ids, employees.schema, id_bounds
            ).filter(id_filter)
            existing = seen_employees.join(ids, "old_emp_id", "left_semi")
            # Keep only each employee's first occurrence so that redelivery does not duplicate their contacts.
            incoming = (
                batch.filter("status IS NOT NULL")
                .groupBy("old_emp_id")
                .agg(F.max("status").alias("status"))
            )
            added = step.append_to_hashed_log(
                _SEEN, incoming.join(existing, "old_emp_id", "left_anti"), n_employees
            )

            buffered = store.read_shards(
                _HELD, added.select("old_emp_id"), contacts.schema, id_bounds
            ).filter(id_filter)
            matched = lookup_join(buffered, added, "old_emp_id", "inner")
            new_contacts = lookup_join(
                batch.filter("status IS NULL").drop("status"),
                existing.union(added),
                "old_emp_id",
            )
            with cached(classified := matched.unionByName(new_contacts)):
                for status in (RELEASED, OUT_OF_SCOPE):
                    resolved = classified.filter(F.col("status") == status).drop(
                        "status"
                    )
                    step.append_to_log(f"contacts/{status}", resolved, lambda df: df)
                waiting = classified.filter("status IS NULL").drop("status")
                step.append_to_hashed_log(
                    _HELD,
                    waiting,
                    waiting.count(),
                    lambda df: filter_unmatched(df, added),
                )

    run_stream(
        contacts.unionByName(employees, allowMissingColumns=True),
        store,
        "stream_waiting_contacts",
        write_batch,
        pace,
    )
    released, out_of_scope = (
        set_constants(store.read(f"contacts/{status}", contacts.schema), status=status)
        for status in (RELEASED, OUT_OF_SCOPE)
    )
    waiting = set_constants(
        filter_unmatched(store.read(_HELD, contacts.schema)), status=WAITING
    )
    return released.union(out_of_scope).union(waiting)


def _get_id_bounds_and_filter(ids: DataFrame) -> tuple[Sequence[int], Column]:
    """Return a batch's min and max ID for pruning state table parts, and a predicate for filtering their rows.

    Each shard is sorted by employee ID, so Parquet can skip pages that contain none of the predicate's IDs.
    """
    id_values = [key for (key,) in ids.take(_LISTED_IDS + 1)] or [0]
    if len(id_values) > _LISTED_IDS:
        return ids.agg(F.min("old_emp_id"), F.max("old_emp_id")).first(), F.lit(True)
    return (min(id_values), max(id_values)), F.expr(
        f"old_emp_id IN ({', '.join(f'{key}L' for key in id_values)})"
    )
