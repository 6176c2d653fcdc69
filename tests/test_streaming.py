"""Tests that streaming results match batch results regardless of micro-batch boundaries, crashes and restarts."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from resettle.catalog import sql_for
from resettle.errors import SchemaError
from resettle.store import FOLD_EVERY, TableStore
from resettle.streaming import contacts
from resettle.streaming.contacts import stream_waiting_contacts
from resettle.streaming.contracts import stream_contract_attachments, stream_contracts
from resettle.streaming.progress import stream_crosswalk, stream_load_progress
from resettle.streaming.runner import TriggerConfig
from tests.odd_rows import OUT_OF_RANGE_AMOUNTS, generate_edge_case_tables
from tests.support import (
    arrow_table,
    assert_matches_sql,
    physical_plan,
    collect_sorted_tuples,
)

TABLES_BY_STREAM = {
    stream_contracts: ["hr_contract"],
    stream_contract_attachments: ["ir_attachment"],
    stream_crosswalk: ["target_records"],
    stream_load_progress: ["target_records"],
    stream_waiting_contacts: ["emergency_contacts", "hr_employee"],
}


def append_source_file(source_dir, table, rows):
    """Append a Parquet file to a source table, first replacing a single-file table with a directory if needed."""
    table_dir = Path(source_dir, f"{table}.parquet")
    if table_dir.is_file():
        table_dir.unlink()
    table_dir.mkdir(exist_ok=True)
    if rows:
        name = f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(table, rows), table_dir / f"_{name}")
        (table_dir / f"_{name}").rename(table_dir / name)


def remove_last_checkpoint_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before Spark commits it."""
    [commits_dir] = output_dir.glob("checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", TABLES_BY_STREAM)
def test_rows_are_processed_exactly_once_across_failures(
    spark, tables, tmp_path, monkeypatch, job
):
    rows_by_table = generate_edge_case_tables(seed=4)
    for contract in rows_by_table["hr_contract"][::3]:
        contract["wage"] = random.Random(contract["id"]).choice(
            OUT_OF_RANGE_AMOUNTS["decimal(14,2)"]
        )
    source_dir = tables(**rows_by_table)

    def append_parts(*parts):
        for table in TABLES_BY_STREAM[job]:
            for part in parts:
                append_source_file(source_dir, table, rows_by_table[table][part::4])

    def fail_commit(store, step):
        raise InterruptedError

    append_parts(0, 1)
    job(spark, source_dir, tmp_path, pace=TriggerConfig(files_per_batch=1))
    remove_last_checkpoint_commit(tmp_path)
    append_parts(2)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(TableStore, "_commit", fail_commit)
        job(spark, source_dir, tmp_path)
        job(spark, source_dir, tmp_path)
    append_parts(3)
    assert_matches_sql(job(spark, source_dir, tmp_path), source_dir, sql_for(job))


@pytest.mark.parametrize("job", TABLES_BY_STREAM)
def test_empty_source_returns_empty_result(spark, tables, job):
    source_dir = tables()
    for table in TABLES_BY_STREAM[job]:
        append_source_file(source_dir, table, [])
    assert job(spark, source_dir).isEmpty()


def test_missing_declared_column_raises_instead_of_streaming_nulls(spark, tables):
    source_dir = tables()
    pq.write_table(
        arrow_table("target_records", []).drop_columns("old_id"),
        f"{source_dir}/target_records.parquet",
    )
    with pytest.raises(SchemaError, match="old_id is absent"):
        stream_crosswalk(spark, source_dir)


def test_late_file_with_old_modification_time_is_processed(spark, tables, tmp_path):
    source_dir = tables()
    append_source_file(
        source_dir, "target_records", [{"model": "hr.job", "id": 1, "old_id": 1}]
    )
    stream_crosswalk(spark, source_dir, tmp_path)
    append_source_file(
        source_dir, "target_records", [{"model": "hr.job", "id": 2, "old_id": 2}]
    )
    os.utime(Path(source_dir, "target_records.parquet", "1.parquet"), (1, 1))
    assert stream_crosswalk(spark, source_dir, tmp_path).count() == 2


def test_processing_time_trigger_ingests_new_files_until_stopped(
    spark, tables, tmp_path
):
    source_dir = tables()
    append_source_file(source_dir, "target_records", [])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_crosswalk,
            spark,
            source_dir,
            tmp_path,
            TriggerConfig(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for record_id in 1, 2:
                append_source_file(
                    source_dir,
                    "target_records",
                    [{"model": "hr.job", "id": record_id, "old_id": 7}],
                )
                while query.isActive and not TableStore(spark, tmp_path).finished(
                    f"stream_crosswalk/{record_id - 1}"
                ):
                    time.sleep(0.05)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_tuples(future.result(), "new_id", "n_copies") == [(1, 2)]


@pytest.mark.parametrize("job", [stream_crosswalk, stream_waiting_contacts])
def test_batch_writes_are_incremental_except_during_compaction(
    spark, tables, tmp_path, job
):
    source_dir = tables()
    for n in range(20):
        # Each batch repeats one old_id with a lower id, and has contacts for next-batch or unknown employees.
        keys = range(10 * n, 10 * n + 10)
        append_source_file(
            source_dir,
            "target_records",
            [{"model": "hr.job", "id": -k, "old_id": k % 10 and k} for k in keys],
        )
        append_source_file(
            source_dir, "hr_employee", [{"id": k, "company_id": 1} for k in keys]
        )
        append_source_file(
            source_dir,
            "emergency_contacts",
            [{"contacts": k + (10 if k % 2 else 1000), "name": "Kin"} for k in keys],
        )
    assert_matches_sql(
        job(spark, source_dir, tmp_path, pace=TriggerConfig(files_per_batch=1)),
        source_dir,
        sql_for(job),
    )

    parts_per_batch = [
        json.loads(entry.read_text())["added"]
        for entry in sorted(tmp_path.glob("journal/0*.json"))
    ]
    row_counts = [
        sum(
            len(pq.read_table(tmp_path / part["table"] / part["version"]))
            for part in parts
        )
        for parts in parts_per_batch
    ]
    steady_state_counts = {
        n_rows for n, n_rows in enumerate(row_counts[1:], 2) if n % FOLD_EVERY
    }
    assert len(row_counts) == 20 and steady_state_counts == {
        10 if job is stream_crosswalk else 25
    }
    store = TableStore(spark, tmp_path)
    assert all(len(store.parts(table)) < FOLD_EVERY for table in store.tables())


def test_sparse_id_filter_is_pushed_down_to_state_scan(spark, tmp_path, monkeypatch):
    spark.range(1000).toDF("old_emp_id").write.parquet(str(tmp_path / "state"))
    state_df = spark.read.parquet(str(tmp_path / "state"))
    ids_df = spark.range(-400, 1000, 450).toDF("old_emp_id")
    bounds, id_filter = contacts._get_id_bounds_and_filter(ids_df)
    assert bounds == (-400, 950) and "In(old_emp_id" in physical_plan(
        state_df.filter(id_filter)
    )
    assert collect_sorted_tuples(state_df.filter(id_filter)) == [(50,), (500,), (950,)]

    monkeypatch.setattr(contacts, "_LISTED_IDS", 2)
    bounds, id_filter = contacts._get_id_bounds_and_filter(ids_df)
    assert tuple(bounds) == (-400, 950) and state_df.filter(id_filter).count() == 1000


def test_pending_contact_persists_across_restarts_and_is_released_once(
    spark, tables, tmp_path
):
    source_dir = tables()
    append_source_file(source_dir, "hr_employee", [])
    append_source_file(
        source_dir, "emergency_contacts", [{"contacts": 5, "name": "Early"}] * 2
    )
    assert (
        collect_sorted_tuples(
            stream_waiting_contacts(spark, source_dir, tmp_path), "status"
        )
        == [("waiting",)] * 2
    )

    append_source_file(source_dir, "hr_employee", [{"id": 5, "company_id": 1}])
    assert (
        collect_sorted_tuples(
            stream_waiting_contacts(spark, source_dir, tmp_path), "status"
        )
        == [("released",)] * 2
    )

    append_source_file(source_dir, "hr_employee", [{"id": 5, "company_id": 1}])
    append_source_file(
        source_dir, "emergency_contacts", [{"contacts": 5, "name": "Late"}]
    )
    stream_waiting_contacts(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(
        TableStore(spark, tmp_path).read("contacts/released"), "name"
    ) == [("Early",), ("Early",), ("Late",)]
