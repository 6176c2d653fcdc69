"""Tests for merge-on-read patches and deletes, and for expiring unreferenced table parts."""

import random
import shutil
from pathlib import Path

import pytest

from resettle.errors import MigrationError
from resettle.expiry import dead_parts, expire
from resettle.plans.migration import Migration, migrate_all
from resettle.plans.repair import roll_back_load
from resettle.plans.withdrawal import withdraw_employees
from resettle.runtime import create_local_df
from resettle.store import FOLD_EVERY, TableStore
from resettle.targets import models
from resettle.targets.changes import Update
from tests.support import physical_plan, make_rows, collect_sorted_tuples, write_tables

COLUMNS = {"name": "string", "boss": "long"}
SCHEMA = "id long, name string, boss long"


def total_parquet_bytes(directory):
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def people(spark, ids):
    return create_local_df(
        spark, [(key, f"name {key}", key) for key in ids], SCHEMA
    ).coalesce(1)


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, tmp_path / "store")
    for ids in range(300), range(1000, 1300):
        with store.step("load") as step:
            step.append("people", people(spark, ids))
    return store


def test_merge_on_read_matches_full_rewrite_for_random_changes(spark, store):
    rng, expected = random.Random(0), {
        row[0]: dict(zip(COLUMNS, row[1:]))
        for row in collect_sorted_tuples(store.read("people"))
    }
    candidate_ids = [0, 1, 2, 3, 299, 1000, 1001, 5000]
    original_paths = store.paths("people")
    for iteration in range(FOLD_EVERY + 2):
        fields = rng.choice([["name"], ["boss"], ["boss", "name"]])
        values = {
            "name": rng.choice([None, f"turn {iteration}"]),
            "boss": rng.choice([None, -iteration]),
        }
        patched_ids, deleted_ids = rng.sample(candidate_ids, 4), rng.sample(
            candidate_ids, 2
        )
        added_ids = [
            key
            for key in rng.sample(candidate_ids, 5)
            if key in deleted_ids or key not in expected
        ]
        with store.step("change") as step:
            schema = ", ".join(
                ["id long", *(f"{name} {COLUMNS[name]}" for name in fields)]
            )
            step.patch(
                "people",
                create_local_df(
                    spark,
                    [(key, *map(values.get, fields)) for key in patched_ids],
                    schema,
                ),
            )
            step.delete(
                "people",
                create_local_df(spark, [(key,) for key in deleted_ids], "id long"),
            )
            step.append("people", people(spark, added_ids))
        for key in expected.keys() & patched_ids:
            expected[key] |= {name: values[name] for name in fields}
        expected = {key: row for key, row in expected.items() if key not in deleted_ids}
        expected |= {key: {"name": f"name {key}", "boss": key} for key in added_ids}
        expected_rows = sorted((key, *row.values()) for key, row in expected.items())
        assert (
            collect_sorted_tuples(TableStore(spark, store.root).read("people"))
            == expected_rows
        )

    assert (
        store.paths("people")[:2] == original_paths
        and len(store.amendments("people")) == 6
    )
    store.compact("people")
    assert (
        store.tables() == ["people"]
        and collect_sorted_tuples(spark.read.parquet(*store.paths("people")))
        == expected_rows
    )


def test_only_patched_parts_and_columns_are_joined_or_rewritten(spark, store):
    with store.step("change") as step:
        step.patch(
            "people", create_local_df(spark, [(1001, "Eve")], "id long, name string")
        )
    unpatched_df = store.read("people", within=(5, 6))
    patched_df = store.read("people", within=(1001, 1002))
    assert (
        "Join" not in physical_plan(unpatched_df)
        and len(unpatched_df.inputFiles()) == 1
    )
    assert collect_sorted_tuples(patched_df, "id", "name") == [
        (1001, "Eve"),
        (1002, "name 1002"),
    ]
    assert "Join" not in physical_plan(store.read("people").select("id", "boss"))

    (unpatched_path, patched_path), expected_rows = store.paths(
        "people"
    ), collect_sorted_tuples(store.read("people"))
    store.compact("people")
    assert unpatched_path in store.paths("people") and patched_path not in store.paths(
        "people"
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(*store.paths("people")))
        == expected_rows
    )


def test_table_is_compacted_when_amended_fraction_exceeds_threshold(spark, store):
    for ids_df, expect_compaction in (spark.range(100), False), (
        spark.range(100, 200),
        True,
    ):
        with store.step("change") as step:
            step.delete("people", ids_df)
        assert (store.tables() == ["people"]) == expect_compaction
    assert store.read("people").count() == 400


def test_replacing_table_discards_its_amendments(spark, store):
    with store.step("change") as step:
        step.delete("people", spark.range(1))
        with pytest.raises(ValueError, match="already"):
            step.delete("people", spark.range(2))
    with store.step("reload") as step:
        step.replace("people", people(spark, [0]))
    assert store.tables() == ["people"] and store.read("people").count() == 1


def test_amendment_raises_on_concurrent_write_conflict(spark, store):
    with pytest.raises(
        MigrationError, match="another step wrote to people"
    ), store.step("slow") as slow_step:
        slow_step.delete("people", spark.range(1))
        with store.step("quick") as quick_step:
            quick_step.replace("people", people(spark, [0]))


@pytest.fixture(scope="module")
def loaded_firm(spark, tmp_path_factory):
    """Migrate 60 employees, each with a photo, document and contract file of random bytes. Return the source and target paths."""
    employee_ids, rng = range(2, 62), random.Random(0)
    attachment_kinds = [
        ("hr.employee", "image_1920"),
        ("employee.document", "name"),
        ("hr.contract", None),
    ]
    attachments = [
        (100 * n + key, *kind, key, f"aa/{n}-{key}")
        for n, kind in enumerate(attachment_kinds)
        for key in employee_ids
    ]
    rows_by_table = {
        "res_company": [{"id": 1}],
        "res_partner": [{"id": 1}],
        "hr_employee": [
            {"id": key, "company_id": 1, "name": "Ann", "coach_id": key - 1}
            for key in employee_ids
        ],
        "employee_document": [{"id": key, "emp_id": key} for key in employee_ids],
        "hr_contract": [
            {"id": key, "employee_id": key, "company_id": 1} for key in employee_ids
        ],
        "ir_attachment": make_rows(
            "id res_model res_field res_id store_fname", *attachments
        ),
        "filestore": [
            {"store_fname": name, "content": rng.randbytes(50_000)}
            for *_, name in attachments
        ],
    }
    source_dir = write_tables(tmp_path_factory.mktemp("legacy"), rows_by_table)
    target_dir = tmp_path_factory.mktemp("target")
    migrate_all(spark, source_dir, target_dir)
    return source_dir, target_dir


def test_patching_or_withdrawing_one_employee_has_low_write_amplification(
    spark, loaded_firm, tmp_path
):
    source_dir = loaded_firm[0]
    target_dir = shutil.copytree(loaded_firm[1], tmp_path / "target")
    target, initial_bytes = Migration.under_way(
        spark, source_dir, target_dir
    ).target, total_parquet_bytes(target_dir)
    paths_by_table = {
        table: target.store.paths(table)
        for table in (*models.FIELDS, models.PHOTOS_TABLE)
    }

    target.apply(
        "rename",
        Update(
            models.EMPLOYEE,
            create_local_df(spark, [(9, "Bob")], "id long, name string"),
            ["name"],
        ),
    )
    assert total_parquet_bytes(target_dir) - initial_bytes < 5000
    assert collect_sorted_tuples(
        withdraw_employees(spark, source_dir, target_dir, "name = 'Bob'")
    ) == [(9, 9, 0, 0, 1, 1, 1, 1)]
    assert total_parquet_bytes(target_dir) - initial_bytes < 2 * initial_bytes / 60

    target = Migration.under_way(spark, source_dir, target_dir).target
    assert all(
        target.store.paths(table) == paths for table, paths in paths_by_table.items()
    )
    assert collect_sorted_tuples(
        target.read(models.EMPLOYEE, (8, 10)), "id", "coach_id"
    ) == [(8, 7), (10, None)]
    file_dfs = (
        target.photos(),
        target.read(models.DOCUMENT),
        target.read(models.ATTACHMENT),
    )
    assert [df.count() for df in file_dfs] == [59] * 3


def test_expire_removes_only_unreferenced_parts(spark, store):
    original_paths = store.paths("people")
    with store.step("reload") as step:
        step.replace("people", people(spark, [7]))
    with pytest.raises(InterruptedError), store.step("dies") as step:
        step.append("rejects/people", people(spark, [8]))
        raise InterruptedError
    orphan_path = store.path(step.added[0])
    with TableStore(spark, f"{store.root}/legacy").step("another job") as step:
        nested_store_df = step.append("people", people(spark, [9]))

    assert [part.path for part in dead_parts(store, n_earlier=1)] == [orphan_path]
    assert {part.path for part in dead_parts(store) if part.n_bytes} == {
        *original_paths,
        orphan_path,
    }
    assert expire(store) == dead_parts(store) == []
    assert not any(Path(path).exists() for path in (*original_paths, orphan_path))
    assert (
        collect_sorted_tuples(store.read("people"), "id") == [(7,)]
        and nested_store_df.count() == 1
    )


def test_expire_reports_but_does_not_delete_parts_from_another_run(
    spark, store, tmp_path
):
    with store.step("reload") as step:
        step.replace("people", people(spark, [7]))
    copied_store = TableStore(spark, shutil.copytree(store.root, tmp_path / "copy"))
    skipped_parts = expire(copied_store)
    assert len(skipped_parts) == len(dead_parts(store)) == 2 and all(
        Path(part.path).exists() for part in skipped_parts
    )
    with pytest.raises(MigrationError, match="no journal"):
        expire(TableStore(spark, tmp_path))


def test_rollback_and_restart_work_after_expiry(spark, loaded_firm):
    source_dir, target_dir = loaded_firm
    initial_bytes = total_parquet_bytes(target_dir)
    assert (
        expire(TableStore(spark, target_dir)) == []
        and total_parquet_bytes(target_dir) < initial_bytes
    )
    roll_back_load(spark, source_dir, target_dir, since="2000-01-01")
    expire(TableStore(spark, target_dir))
    written_counts = dict(
        collect_sorted_tuples(
            migrate_all(spark, source_dir, target_dir), "flow", "n_written"
        )
    )
    assert (
        written_counts["migrate_employee_photos"]
        == written_counts["migrate_contract_attachments"]
        == 60
    )
    assert (
        TableStore(spark, target_dir).read(f"rolled_back/{models.DOCUMENT}").count()
        == 60
    )
