"""Hashed log lookups return all rows for the requested keys and read only the shards containing those keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from resettle import store as stores
from resettle.catalog import sql_for
from resettle.runtime import create_local_df
from resettle.store import TableStore
from resettle.streaming.contacts import stream_waiting_contacts
from tests.support import assert_matches_sql, session_settings, collect_sorted_tuples
from tests.test_streaming import append_source_file

SCHEMA = "key long, value long"


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(stores, "ROWS_PER_SHARD", 50)
    monkeypatch.setattr(stores, "FOLD_EVERY", 3)


def append(store, df):
    with store.step(f"write/{store.n_steps}") as step:
        step.append_to_hashed_log("log", df, df.count())


def read_shards_for_keys(store, *keys):
    return store.read_shards(
        "log",
        create_local_df(store.spark, [(key,) for key in keys], "key long"),
        SCHEMA,
    )


def test_compaction_preserves_shard_size(spark, tmp_path):
    for start, end in (0, 200), (200, 600), (600, 800), (800, 1000), (1000, 1010):
        append(
            TableStore(spark, tmp_path),
            spark.range(start, end).selectExpr("id % 900 AS key", "id AS value"),
        )
    store = TableStore(spark, tmp_path)
    lookup_keys = [3, 105, 899, -1]
    assert [(part.n_rows, part.n_shards) for part in store.parts("log")] == [
        (800, 16),
        (200, 4),
        (10, None),
    ]
    assert collect_sorted_tuples(store.read("log")) == sorted(
        (n % 900, n) for n in range(1010)
    )
    matched_df = read_shards_for_keys(store, *lookup_keys).filter(
        F.col("key").isin(lookup_keys)
    )
    assert collect_sorted_tuples(matched_df) == [
        (3, 3),
        (3, 903),
        (105, 105),
        (105, 1005),
        (899, 899),
    ]
    assert read_shards_for_keys(store, 3).count() < 3 * stores.ROWS_PER_SHARD


def test_empty_shards_and_logs_return_no_rows(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert read_shards_for_keys(store, 1).isEmpty()
    with store.step("overestimated") as step:
        assert step.append_to_hashed_log(
            "log", create_local_df(spark, [], SCHEMA), 400
        ).isEmpty()
    append(store, spark.range(400).selectExpr("7L AS key", "id AS value"))
    assert len(store.parts("log")[-1].empty_shards) == 7
    assert (
        read_shards_for_keys(store, *range(100)).count() == 400
        and read_shards_for_keys(store).isEmpty()
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    key_expr = "if(id % 3 = 0, 7, id)"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        append(
            store,
            spark.range(0, 900, 1, 12).selectExpr(
                f"{key_expr} AS key", f"{key_expr} AS value"
            ),
        )
    rows_per_file = Counter(
        collect_sorted_tuples(
            read_shards_for_keys(store, 7)
            .filter("key = 7")
            .select(F.input_file_name().alias("file"))
        )
    )
    assert rows_per_file.total() == 301 and max(rows_per_file.values()) <= 160


def test_batch_with_sparse_keys_reads_small_fraction_of_state(
    spark, tables, tmp_path, monkeypatch
):
    source_dir = tables()
    read_counts = {}
    original_read_shards = TableStore.read_shards

    def spy_read_shards(store, table, *args):
        df = original_read_shards(store, table, *args)
        read_counts[table] = df.count()
        return df

    def ingest_and_verify(employee_ids, contact_keys):
        append_source_file(
            source_dir,
            "hr_employee",
            [{"id": key, "company_id": 1 + (key % 5 == 0)} for key in employee_ids],
        )
        append_source_file(
            source_dir,
            "emergency_contacts",
            [{"contacts": key, "name": "Kin"} for key in contact_keys],
        )
        assert_matches_sql(
            stream_waiting_contacts(spark, source_dir, tmp_path),
            source_dir,
            sql_for(stream_waiting_contacts),
        )

    monkeypatch.setattr(TableStore, "read_shards", spy_read_shards)
    ingest_and_verify(range(0, 1600, 2), range(1600))
    ingest_and_verify([3, 1599], [800, 5])
    assert len(read_counts) == 2 and all(
        0 < n_rows < 800 / 3 for n_rows in read_counts.values()
    )
    ingest_and_verify(range(5, 900, 2), [3, 1597])
    [pending_part] = TableStore(spark, tmp_path).parts("contacts/held")
    assert (
        pending_part.level == 1 and pending_part.n_shards and pending_part.n_rows == 351
    )
