"""Tests for syncing a completed migration, compared with a fresh migration of the updated source."""

import random
from collections import Counter

import pytest

from resettle.errors import MigrationError
from resettle.flows.reasons import NAME_REQUIRED
from resettle.operators.bags import diff_multisets
from resettle.plans.catch_up import catch_up_late_employees
from resettle.plans.migration import Migration, migrate_all
from resettle.plans.sync import sync_legacy_changes
from resettle.runtime import create_local_df
from resettle.settings import Settings
from resettle.targets import models
from tests.odd_rows import generate_edge_case_tables
from tests.support import make_rows, collect_sorted_tuples

# Clear unmapped legacy ids, which would otherwise be indistinguishable from target ids.
CLEAR_UNMAPPED_IDS_SETTINGS = Settings(keep_unmapped_ids=False)


def read_target_records(spark, source_dir, target_dir):
    """Return each model's records by id, with foreign keys mapped to legacy ids. Raise on a dangling foreign key."""
    target = Migration.under_way(spark, source_dir, target_dir).target
    records = {
        model: {row["id"]: row for row in target.read(model).toArrow().to_pylist()}
        for model in models.FIELDS
    }
    for employee_id, image in collect_sorted_tuples(
        target.photos(), "id", models.PHOTO_FIELD
    ):
        assert models.PHOTO_FIELD not in records[models.EMPLOYEE][employee_id]
        records[models.EMPLOYEE][employee_id][models.PHOTO_FIELD] = image

    def normalize_record(model, row):
        foreign_keys = (
            dict([models.OWNER_FOREIGN_KEYS[model]])
            if model in models.OWNER_FOREIGN_KEYS
            else models.get_foreign_keys(model)
        )
        legacy_ids = {
            fk: records[ref_model][row[fk]]["old_id"]
            for fk, ref_model in foreign_keys.items()
            if row[fk] is not None
        }
        return {field: row.get(field) for field in models.FIELDS[model]} | legacy_ids

    return {
        model: {
            record_id: normalize_record(model, row) for record_id, row in rows.items()
        }
        for model, rows in records.items()
    }


def count_records_ignoring_ids(records):
    return {
        model: Counter(tuple(row.items()) for row in rows.values())
        for model, rows in records.items()
    }


def differences(before, after):
    """Count the creations, removals and field updates between two target snapshots, matching records by id."""
    changes = Counter()
    for model in models.FIELDS:
        legacy_id_field = (
            models.OWNER_FOREIGN_KEYS[model][0]
            if model in models.OWNER_FOREIGN_KEYS
            else "old_id"
        )
        for record_id in before[model].keys() | after[model].keys():
            old_row, new_row = before[model].get(record_id), after[model].get(record_id)
            record_key = (
                model,
                (new_row or old_row).get(legacy_id_field),
                (new_row or old_row)["name"],
            )
            if old_row and new_row:
                changes.update(
                    (*record_key, "updated", field)
                    for field in new_row
                    if new_row[field] != old_row[field]
                )
            else:
                changes[*record_key, "created" if new_row else "removed", None] += 1
    return changes


def test_sync_matches_fresh_migration_with_minimal_changes(spark, tables, tmp_path):
    initial_tables = generate_edge_case_tables(seed=1)
    alternate_tables = generate_edge_case_tables(seed=2)
    rng = random.Random(0)
    updated_tables = {}
    for name, rows in initial_tables.items():
        sampled_rows = [row for row in rows if rng.random() < 0.85] + [
            row for row in alternate_tables[name] if rng.random() < 0.3
        ]
        updated_tables[name] = (
            list({row["id"]: row for row in sampled_rows}.values())
            if "id" in rows[0]
            else sampled_rows
        )
    updated_tables |= {
        name: alternate_tables[name] for name in ("res_company", "res_partner")
    }
    updated_tables["filestore"] = [
        row if i % 4 else row | {"content": b"new"}
        for i, row in enumerate(initial_tables["filestore"][1:])
    ]
    source_dir = tables(**updated_tables)
    synced_dir = tmp_path / "synced"
    fresh_dir = tmp_path / "fresh"

    migrate_all(
        spark, tables(**initial_tables), synced_dir, CLEAR_UNMAPPED_IDS_SETTINGS
    )
    before = read_target_records(spark, source_dir, synced_dir)
    changes = Counter(
        collect_sorted_tuples(
            sync_legacy_changes(
                spark, source_dir, synced_dir, CLEAR_UNMAPPED_IDS_SETTINGS
            )
        )
    )
    after = read_target_records(spark, source_dir, synced_dir)
    migrate_all(spark, source_dir, fresh_dir, CLEAR_UNMAPPED_IDS_SETTINGS)

    assert count_records_ignoring_ids(after) == count_records_ignoring_ids(
        read_target_records(spark, source_dir, fresh_dir)
    )
    assert changes == differences(before, after) and {
        model for model, *_ in changes
    } == set(models.FIELDS)
    for model in models.OWNER_FOREIGN_KEYS:
        unchanged = (
            count_records_ignoring_ids(before)[model]
            & count_records_ignoring_ids(after)[model]
        )
        assert len(before[model].keys() & after[model].keys()) == unchanged.total()
    for model in models.LEGACY_TABLES:
        id_map = {
            row["old_id"]: record_id
            for record_id, row in before[model].items()
            if row["old_id"] is not None
        }
        assert all(
            id_map.get(row["old_id"], record_id) == record_id
            for record_id, row in after[model].items()
        )

    def get_missing_file_keys(target_dir, flow_pattern):
        rejects_df = Migration.under_way(spark, source_dir, target_dir).target.rejects()
        return collect_sorted_tuples(
            rejects_df.filter(
                f"reason = 'file_missing' AND flow LIKE '{flow_pattern}'"
            ),
            "source_key",
        )

    assert (
        get_missing_file_keys(synced_dir, "sync/%")
        == get_missing_file_keys(fresh_dir, "%")
        != []
    )
    store = Migration.under_way(spark, source_dir, synced_dir).target.store
    assert sync_legacy_changes(
        spark, source_dir, synced_dir, CLEAR_UNMAPPED_IDS_SETTINGS
    ).isEmpty()
    resynced_store = Migration.under_way(spark, source_dir, synced_dir).target.store
    assert {
        t for t in resynced_store.tables() if resynced_store.paths(t) != store.paths(t)
    } == {"changes", "rejects/sync_legacy_changes"}


def test_sync_preserves_manual_and_rejected_records_but_clears_dangling_foreign_keys(
    spark, tables, tmp_path
):
    def create_source(employees, attachment_id):
        return tables(
            res_company=[{"id": 1}],
            res_partner=[{"id": 1}],
            hr_employee=make_rows("id name coach_id", *employees, company_id=1),
            hr_contract=[{"id": 7, "employee_id": 3, "company_id": 1}],
            ir_attachment=[
                {
                    "id": attachment_id,
                    "res_model": "hr.contract",
                    "res_id": 7,
                    "store_fname": "aa/file",
                }
            ],
            filestore=[{"store_fname": "aa/file", "content": b"hello"}],
        )

    source_dir = create_source([(2, "Leaves", None), (3, "Stays", 2)], attachment_id=1)
    with pytest.raises(MigrationError, match="finish the migration"):
        sync_legacy_changes(spark, source_dir, tmp_path)
    migrate_all(spark, source_dir, tmp_path)
    target = Migration.under_way(spark, source_dir, tmp_path).target
    with target.step("by hand") as step:
        manual_employee_df = create_local_df(
            spark, [(50, "Typed", 2)], "id long, name string, coach_id long"
        )
        target.insert(step, models.EMPLOYEE, manual_employee_df)
        target.insert(
            step,
            models.EMERGENCY_CONTACT,
            create_local_df(spark, [(1, 50)], "id long, contact_id long"),
        )

    source_dir = create_source([(3, " ", 2), (4, "New", 3)], attachment_id=2)
    settings = Settings(
        rules={"migrate_employees": NAME_REQUIRED}, on_error="quarantine"
    )
    assert [
        change[1:]
        for change in collect_sorted_tuples(
            sync_legacy_changes(spark, source_dir, tmp_path, settings)
        )
    ] == [
        (None, "Typed", "updated", "coach_id"),
        (2, "Leaves", "removed", None),
        (3, "Stays", "updated", "coach_id"),
        (4, "New", "created", None),
    ]
    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_sorted_tuples(target.read(models.EMPLOYEE), "id", "coach_id") == [
        (1, None),
        (3, None),
        (50, None),
        (51, 3),
    ]
    assert collect_sorted_tuples(
        target.read(models.EMERGENCY_CONTACT), "contact_id"
    ) == [(50,)]
    assert collect_sorted_tuples(
        target.read(models.ATTACHMENT), "id", "attachment_id"
    ) == [(1, 2)]
    assert collect_sorted_tuples(target.rejects()) == [
        ("sync/migrate_employees", 3, "name_missing")
    ]
    assert catch_up_late_employees(spark, source_dir, tmp_path, settings).isEmpty()


def test_diff_multisets_matches_rows_with_same_origin_first(spark):
    def create_multiset_df(*rows):
        return create_local_df(spark, rows, "id long, digest string, origin long")

    existing_df = create_multiset_df(
        (1, "a", 10), (2, "a", 11), (3, "b", None), (4, "b", None), (5, "c", 12)
    )
    diff_df = diff_multisets(
        existing_df,
        create_multiset_df((6, "a", 11), (7, "b", None), (8, "c", 13), (9, "d", 12)),
    )
    assert collect_sorted_tuples(diff_df, "held.id", "wanted.id") == [
        (None, 9),
        (1, None),
        (4, None),
        (5, 8),
    ]
    assert diff_multisets(existing_df, existing_df) is None
