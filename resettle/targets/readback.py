"""Read a live application's records into tables that jobs can join against.

The first read is a full load and records a watermark per model, up to which all changes have been seen.
Later reads are incremental: they fetch only records written after the watermark and upsert them.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from operator import methodcaller

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from resettle.operators.shaping import conform_to_schema, set_constants
from resettle.runtime import create_local_df, materialize, materialize_with_counts
from resettle.sources.schemas import TABLE_SCHEMAS, to_ddl
from resettle.store import Step, TableStore
from resettle.targets import models
from resettle.targets.delivery import connection_budget
from resettle.targets.models import EXPORT_TABLE, OWNER_FOREIGN_KEYS
from resettle.targets.sender import DeliveryConfig, Line, Record

# The maximum pages a task reads from an id range, and the number of subranges it splits the remainder into.
_PAGES_PER_RANGE = 4
_SPLITS_PER_RANGE = 16

_STEP_NAME = "read_back"
_KEY_COLUMNS = ["id", "model"]

# Columns to fetch for contacts, referees and files, excluding file content.
_CHILD_COLUMNS = {
    model: {
        name: dtype
        for name, dtype in models.FIELDS[model].items()
        if name not in models.PAYLOAD_FIELDS
    }
    | {"create_date": "string", "key": "string"}
    for model in OWNER_FOREIGN_KEYS
}

# Each row is a record of any model or, if ``last`` is set, a pending range from ``id`` to ``last`` inclusive.
_RESPONSE_COLUMNS = reduce(
    dict.__or__,
    _CHILD_COLUMNS.values(),
    {**TABLE_SCHEMAS[EXPORT_TABLE], "last": "bigint"},
)


@dataclass(frozen=True)
class _ReadRequest:
    """A model's column-to-field mapping and the keyword arguments that filter a read to changed records."""

    fields: Mapping[str, str]
    narrowing: Mapping[str, str]


def read_back(
    store: TableStore,
    delivery: DeliveryConfig,
    whole: bool = False,
    overlap: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Store and return the application's export: keys, names and foreign keys of all records, archived or not.

    Contacts, referees, documents and contract files go to their own tables, without file content. ``store``
    is not modified until every page has been fetched. Deletes cannot be queried directly, so a model's ids
    are refetched if the application reports fewer records than expected.

    Args:
        store: The target's table store.
        delivery: Connection settings for the application.
        whole: Force a full refresh, ignoring watermarks. Models without ``write_date`` are always read in full.
        overlap: Lookback window covering write visibility latency plus clock skew. Records written
            within this window before a read are fetched again by the next read.
    """
    spark = store.spark
    store.check_destination(delivery.destination)
    since = {} if whole else store.facts(_STEP_NAME).get("marks", {})
    with connection_budget(spark, delivery):
        model_fields, watermarks = _fetch_fields_and_watermarks(delivery, overlap)
        since = {
            model: watermark
            for model, watermark in since.items()
            if model in watermarks
        }
        requests = {
            model: _ReadRequest(
                _get_fields_to_fetch(model, fields),
                {"since": since[model]} if model in since else {},
            )
            for model, fields in model_fields.items()
        }
        child_models = [
            model
            for model, fields in model_fields.items()
            if _is_child_model(model, fields)
        ]
        fetched_df, n_fetched = _fetch_records(spark, delivery, requests)
        stale_keys_df = (
            _find_stale_keys(store, delivery, fetched_df, since, child_models)
            if since
            else None
        )

    with store.step(_STEP_NAME) as step:
        step.facts.update(
            destination=delivery.destination, marks=watermarks, n_fetched=n_fetched
        )
        for model in models.EXPORTED_MODELS:
            step.retire(model)
        in_export = ~F.col("model").isin(child_models)
        keys_df = stale_keys_df.where(in_export) if since else None
        _replace_stale_rows(
            step,
            EXPORT_TABLE,
            conform_to_schema(fetched_df.where(in_export), TABLE_SCHEMAS[EXPORT_TABLE]),
            keys_df,
        )
        for model in child_models:
            model_filter = F.col("model") == model
            ids_df = (
                stale_keys_df.where(model_filter).select("id")
                if model in since
                else None
            )
            _replace_stale_rows(
                step,
                model,
                _to_child_records(store, model, fetched_df.where(model_filter)),
                ids_df,
            )
    return store.read(EXPORT_TABLE)


def _fetch_fields_and_watermarks(
    delivery: DeliveryConfig, overlap: timedelta
) -> tuple[Mapping[str, Collection[str]], dict[str, str]]:
    """Return the application's fields by model, and the watermarks to save for a read starting now."""
    cutoff = (datetime.now(UTC).replace(tzinfo=None) - overlap).isoformat(
        " ", "seconds"
    )
    with Line(delivery) as conn:
        model_fields = conn.ask(methodcaller("models"))
        timestamped_models = (
            model for model, fields in model_fields.items() if "write_date" in fields
        )
        last_modified = {
            model: conn.ask(methodcaller("last_change", model))
            for model in timestamped_models
        }
    return model_fields, {
        model: min(timestamp, cutoff)
        for model, timestamp in last_modified.items()
        if timestamp
    }


def _is_child_model(model: str, available_fields: Collection[str]) -> bool:
    return (
        model in OWNER_FOREIGN_KEYS and OWNER_FOREIGN_KEYS[model][0] in available_fields
    )


def _get_fields_to_fetch(
    model: str, available_fields: Collection[str]
) -> dict[str, str]:
    columns = (
        _CHILD_COLUMNS[model]
        if _is_child_model(model, available_fields)
        else TABLE_SCHEMAS[EXPORT_TABLE]
    )
    fields = {
        column: column
        for column in columns
        if column in available_fields and column not in _KEY_COLUMNS
    }
    renames = models.EXPORTED_EMPLOYEE_FIELDS if model == models.EMPLOYEE else {}
    return fields | {
        column: field for column, field in renames.items() if field in available_fields
    }


def _find_stale_keys(
    store: TableStore,
    delivery: DeliveryConfig,
    fetched_df: DataFrame,
    incremental_models: Collection[str],
    child_models: Collection[str],
) -> DataFrame:
    """Return the keys of stored records that were refetched or have been deleted from the application."""
    child_dfs = (
        set_constants(store.read(model), model=model)
        for model in child_models
        if model in incremental_models
    )
    stored_df = reduce(
        DataFrame.union,
        (df.select(*_KEY_COLUMNS) for df in (store.read(EXPORT_TABLE), *child_dfs)),
    )
    expected_df = (
        stored_df.where(F.col("model").isin(*incremental_models))
        .union(fetched_df.select(*_KEY_COLUMNS))
        .distinct()
    )
    expected_counts = dict(expected_df.groupBy("model").count().collect())
    with Line(delivery) as conn:
        reconciled_models = [
            model
            for model in incremental_models
            if conn.ask(methodcaller("count", model)) == expected_counts.get(model, 0)
        ]

    mismatched_models = [
        model for model in incremental_models if model not in reconciled_models
    ]
    remote_df, _ = _fetch_records(
        store.spark, delivery, dict.fromkeys(mismatched_models, _ReadRequest({}, {}))
    )
    deleted_df = stored_df.where(~F.col("model").isin(reconciled_models)).join(
        remote_df, _KEY_COLUMNS, "left_anti"
    )
    return materialize(
        deleted_df.union(
            stored_df.join(fetched_df, _KEY_COLUMNS, "left_semi")
        ).distinct(),
        "outdated",
    )


def _replace_stale_rows(
    step: Step, table: str, df: DataFrame, stale_keys_df: DataFrame | None
) -> None:
    """Delete the stale rows and append ``df``, or overwrite the table if ``stale_keys_df`` is None."""
    if stale_keys_df is None:
        step.replace(table, df)
        return
    step.delete(table, stale_keys_df)
    if not df.isEmpty():
        step.append(table, df)


def _to_child_records(
    store: TableStore, model: str, fetched_df: DataFrame
) -> DataFrame:
    """Conform records to their table's schema, taking ``attachment_id`` from the stored row or the idempotency key."""
    columns = models.stored_columns(model)
    if "attachment_id" in columns:
        stored_df = store.read(model, to_ddl(columns)).select(
            "id", "attachment_id", "file_size"
        )
        id_from_key = F.expr("try_cast(substring_index(key, '/', -1) AS bigint)")
        fetched_df = fetched_df.join(stored_df, "id", "left").withColumn(
            "attachment_id", F.coalesce("attachment_id", id_from_key)
        )
    return conform_to_schema(fetched_df, columns)


def _fetch_records(
    spark: SparkSession, delivery: DeliveryConfig, requests: Mapping[str, _ReadRequest]
) -> tuple[DataFrame, int]:
    """Fetch the requested records and return them with their count.

    Tasks paginate through id ranges in parallel. Each range is first narrowed to the ids that exist, then
    split for the next pass if it is too large. The number of requests therefore scales with the record
    count, regardless of how the ids are distributed.
    """
    response_schema = StructType.fromDDL(to_ddl(_RESPONSE_COLUMNS))
    if not requests:
        return create_local_df(spark, [], response_schema), 0
    fetch_partition = partial(
        _fetch_ranges, delivery, requests, to_arrow_schema(response_schema)
    )
    ranges_df = create_local_df(
        spark,
        [(model, None, None) for model in requests],
        "model string, id long, last long",
    )
    record_dfs, n_records = [], 0
    while True:
        fetched_df = ranges_df.repartition(delivery.connections).mapInArrow(
            fetch_partition, response_schema
        )
        fetched_df, counts = materialize_with_counts(
            fetched_df, "pages", ranges="last IS NOT NULL", records="last IS NULL"
        )
        record_dfs.append(fetched_df.where("last IS NULL"))
        n_records += counts["records"]
        if not counts["ranges"]:
            return reduce(DataFrame.union, record_dfs), n_records
        ranges_df = fetched_df.where("last IS NOT NULL").select("model", "id", "last")


def _fetch_ranges(
    delivery: DeliveryConfig,
    requests: Mapping[str, _ReadRequest],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with Line(delivery) as conn:
        for range_row in (row for batch in batches for row in batch.to_pylist()):
            model, request = range_row["model"], requests[range_row["model"]]
            bounds = (
                None
                if range_row["last"] is None
                else range(range_row["id"], range_row["last"] + 1)
            )
            ids = conn.ask(methodcaller("id_span", model, bounds, **request.narrowing))
            for rows in _fetch_range(conn, model, request, ids, delivery.max_records):
                yield pa.RecordBatch.from_pylist(
                    [row | {"model": model} for row in rows], schema
                )


def _fetch_range(
    conn: Line, model: str, request: _ReadRequest, ids: range, limit: int
) -> Iterator[list[Record]]:
    """Yield up to ``_PAGES_PER_RANGE`` pages, then the remaining subranges. A partial page may not be the last."""
    fields = {"id": "id", **request.fields}
    for _ in range(_PAGES_PER_RANGE):
        page = ids and conn.ask(
            methodcaller(
                "read", model, list(fields.values()), ids, limit, **request.narrowing
            )
        )
        if not page:
            return
        yield [
            {column: record[field] for column, field in fields.items()}
            for record in page
        ]
        ids = range(page[-1]["id"] + 1, ids.stop)
    if ids:
        stride = -((ids.start - ids.stop) // _SPLITS_PER_RANGE)
        yield [
            {"id": start, "last": min(start + stride, ids.stop) - 1}
            for start in range(ids.start, ids.stop, stride)
        ]
