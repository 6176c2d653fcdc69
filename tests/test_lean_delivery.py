"""A live load minimizes shuffling of record fields and delivers every value unchanged."""

from hashlib import sha256

import pytest

from resettle.plans.fresh import WORKFORCE_STAGES
from resettle.plans.mending import mend_and_finish_live_load
from resettle.plans.migration import migrate_to_live_target
from resettle.runtime import create_local_df
from resettle.store import TableStore
from resettle.targets import delivery
from resettle.targets.clients import DryRunClient
from resettle.targets.models import EMPLOYEE, JOB
from resettle.targets.sender import DeliveryConfig
from tests.application import FakeApplication
from tests.support import (
    physical_plan,
    make_rows,
    session_settings,
    collect_sorted_tuples,
)


def test_receipts_omit_detail_columns_and_chunks_are_not_reshuffled(
    spark, tables, tmp_path, monkeypatch
):
    application = FakeApplication(tmp_path / "application.sqlite")
    original_answers = delivery._answers
    plans = []

    def spy_answers(*args):
        plans.append(physical_plan(df := original_answers(*args)))
        return df

    monkeypatch.setattr(delivery, "_answers", spy_answers)
    employees = [(n, "Ann", f"Street {n}") for n in range(2, 9)]
    source_dir = tables(
        hr_employee=make_rows("id name current_address", *employees, company_id=1)
    )
    mend_and_finish_live_load(
        spark,
        source_dir,
        tmp_path / "target",
        delivery=application.delivery(chunk_records=4),
    )

    store = TableStore(spark, tmp_path / "target")
    assert [
        (r["old_id"], r["name"], r["current_address"])
        for r in application.records(EMPLOYEE)[1:]
    ] == employees
    assert (
        collect_sorted_tuples(
            store.read(EMPLOYEE).filter("old_id IS NOT NULL"),
            "old_id",
            "name",
            "current_address",
        )
        == employees
    )
    assert "current_address" not in store.read("receipts/migrate_employees").columns
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_delivery_preserves_large_integers_booleans_and_strings_in_columns_with_nulls(
    spark, tmp_path
):
    application = FakeApplication(tmp_path / "application.sqlite")
    fields = ["old_id", "company_id", "active", "name"]
    values = [(1, 2**62 + 1, True, "Zoë"), (2, None, None, None), (3, 0, False, "")]
    df = create_local_df(
        spark, values, "old_id long, company_id long, active boolean, name string"
    )
    with TableStore(spark).step("jobs") as step:
        keyed_df = df.selectExpr("*", "string(old_id) AS key")
        delivery.deliver(
            step, keyed_df, JOB, "create", fields, application.delivery(connections=1)
        )
    assert repr(
        [tuple(record[name] for name in fields) for record in application.records(JOB)]
    ) == repr(values)


@pytest.mark.parametrize("threshold", ["10m", "128"])
def test_key_generation_sorts_only_duplicate_contacts(
    spark, tables, tmp_path, sort_sizes, threshold
):
    contacts = [
        ("Twin", 1),
        ("Twin", 2),
        ("Twin", 3),
        *((f"Friend {n}", 1) for n in range(40)),
    ]
    source_dir = tables(
        hr_employee=[{"id": 2, "name": "Ann", "company_id": 1}],
        emergency_contacts=[{"contacts": 2, "name": name} for name, _ in contacts],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        migrate_to_live_target(
            spark,
            source_dir,
            tmp_path,
            stages=[*WORKFORCE_STAGES, "migrate_emergency_contacts"],
        )

    def build_key(name, occurrence):
        content = (
            f'{{"source_key":2,"name":"{name}","relationship":null,"number":null}}'
        )
        return f"emergency.contact/{sha256(content.encode()).hexdigest()}/{occurrence}"

    delivered_df = (
        TableStore(spark, tmp_path)
        .read("receipts/migrate_emergency_contacts")
        .filter("remote_id IS NOT NULL")
    )
    assert collect_sorted_tuples(delivered_df, "key") == sorted(
        (build_key(*contact),) for contact in contacts
    )
    assert sort_sizes == [3]


def test_large_unordered_input_is_chunked_without_shuffle(spark, monkeypatch):
    original_answers = delivery._answers
    chunk_sizes = []

    def spy_answers(chunk_df, *args):
        chunk_sizes.append(chunk_df.count())
        return original_answers(chunk_df, *args)

    df = spark.range(1, 12_001, 1, 3).selectExpr("string(id) AS key", "id AS old_id")
    monkeypatch.setattr(delivery, "_answers", spy_answers)
    monkeypatch.setattr(
        type(df), "repartition", lambda *args: pytest.fail("the records were shuffled")
    )
    dry_run_config = DeliveryConfig(DryRunClient, connections=2, chunk_records=7000)
    with TableStore(spark).step("jobs") as step:
        receipts_df = delivery.deliver(
            step, df, JOB, "create", ["old_id"], dry_run_config
        )
    assert collect_sorted_tuples(
        receipts_df.selectExpr("count(*)", "count(DISTINCT remote_id)")
    ) == [(12_000, 12_000)]
    assert sum(chunk_sizes) == 12_000 and max(chunk_sizes) <= 7000
