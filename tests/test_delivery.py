"""Test delivering records to a running application and reading them back."""

import uuid
from dataclasses import replace
from http.client import HTTPConnection, HTTPSConnection

import pytest

from resettle.audits.reconcile import reconcile_employee_fields, reconcile_links
from resettle.catalog import sql_for
from resettle.errors import LoadStoppedError, MigrationError
from resettle.exports.batches import deliver_batches
from resettle.plans.catch_up import upsert_employees
from resettle.plans.fresh import WORKFORCE_STAGES
from resettle.plans.migration import migrate_all, migrate_to_live_target
from resettle.settings import DEFAULT_SETTINGS
from resettle.store import TableStore
from resettle.targets.clients import XmlRpcClient
from resettle.targets.delivery import deliver
from resettle.targets.models import (
    ATTACHMENT,
    COMPANY,
    CONTRACT,
    DEPARTMENT,
    DOCUMENT,
    EMERGENCY_CONTACT,
    EMPLOYEE,
    FIELDS,
    JOB,
)
from resettle.targets.readback import read_back
from resettle.targets.sender import DeliveryConfig
from tests.application import LOGIN, FakeApplication
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, make_rows, collect_sorted_tuples

BAD_NAMES = {10: None, 11: "", 700: "   "}


@pytest.fixture
def application(tmp_path):
    return FakeApplication(tmp_path / "application.sqlite")


@pytest.fixture
def staff(tables):
    return tables(
        hr_employee=[
            {"id": n, "company_id": 1, "name": BAD_NAMES.get(n, "\t")}
            for n in range(2, 1502)
        ]
    )


def test_dry_run_assigns_unique_positive_deterministic_ids(spark, staff):
    receipts = collect_sorted_tuples(deliver_batches(spark, staff))
    assert receipts == collect_sorted_tuples(deliver_batches(spark, staff))
    assert [old_id for old_id, delivered, _, _ in receipts if not delivered] == list(
        BAD_NAMES
    )
    assert all(
        (remote_id is not None) == delivered != bool(error)
        for _, delivered, remote_id, error in receipts
    )
    ids = {remote_id for _, delivered, remote_id, _ in receipts if delivered}
    assert len(ids) == 1497
    assert min(ids) > 0


def test_valid_records_in_rejected_batch_are_delivered_exactly_once(
    spark, staff, application
):
    receipts_df = deliver_batches(spark, staff, delivery=application.delivery())
    batch_sizes = application.call_sizes()
    assert sum(batch_sizes) == 1497
    assert 100 < max(batch_sizes) <= 500
    rejects_df = receipts_df.filter("NOT delivered")
    assert collect_sorted_tuples(rejects_df, "old_id", "error") == [
        (n, "The name is required") for n in BAD_NAMES
    ]
    stored_ids = sorted(
        (record["old_id"], record["id"]) for record in application.records(EMPLOYEE)[1:]
    )
    assert (
        collect_sorted_tuples(receipts_df.filter("delivered"), "old_id", "remote_id")
        == stored_ids
    )

    assert collect_sorted_tuples(
        deliver_batches(spark, staff, delivery=application.delivery(connections=3))
    ) == collect_sorted_tuples(receipts_df)
    assert application.call_sizes() == batch_sizes


def test_batches_are_split_by_payload_size(spark, tables, application):
    source_dir = tables(
        hr_employee=[{"id": n, "company_id": 1, "name": "x" * 100} for n in range(2, 9)]
    )
    deliver_batches(
        spark,
        source_dir,
        delivery=application.delivery(connections=1, max_characters=300),
    )
    assert application.call_sizes() == [3, 3, 1]


def test_outage_fails_job_instead_of_rejecting_records(spark, staff, tmp_path):
    def raise_connection_error():
        raise ConnectionError("no route to the application")

    with pytest.raises(Exception, match="no route"):
        deliver_batches(
            spark,
            staff,
            tmp_path,
            delivery=DeliveryConfig(raise_connection_error, first_wait=0.001),
        )
    assert TableStore(spark, tmp_path).tables() == []


def test_wrong_password_raises_error_and_is_omitted_from_repr(application):
    # The password is a dummy test value.
    login = replace(LOGIN, password="mistyped")
    assert "mistyped" not in repr(login)
    with pytest.raises(PermissionError):
        XmlRpcClient(login, application)


def test_dry_run_report_matches_table_migration_report(spark, tables):
    rows_by_table = generate_edge_case_tables(seed=3)
    rows_by_table["hr_employee"] = [
        employee | {"name": "Ann"} for employee in rows_by_table["hr_employee"]
    ]
    source_dir = tables(**rows_by_table)
    assert_matches_sql(
        migrate_to_live_target(spark, source_dir), source_dir, sql_for(migrate_all)
    )


def test_rejected_record_stops_migration_until_fixed(
    spark, tables, application, tmp_path
):
    def run_migration(second_name):
        source_dir = tables(
            hr_employee=make_rows(
                "id name coach_id", (2, "Ann", 3), (3, second_name, None), company_id=1
            )
        )
        stages = [*WORKFORCE_STAGES, "relink_employees"]
        migrate_to_live_target(
            spark,
            source_dir,
            tmp_path / "target",
            DEFAULT_SETTINGS,
            stages,
            application.delivery(),
        )

    with pytest.raises(LoadStoppedError):
        run_migration("")
    run_migration("Bob")
    _, ann, bob = application.records(EMPLOYEE)
    assert ann["coach_id"] == bob["id"]


def test_rejected_department_blocks_employee_delivery(
    spark, tables, application, tmp_path
):
    source_dir = tables(
        hr_department=make_rows("id name", (5, "Bad"), (6, "Good")),
        hr_employee=[{"id": 2, "name": "Ann", "company_id": 1, "department_id": 5}],
    )
    with pytest.raises(LoadStoppedError, match="migrate_departments"):
        migrate_to_live_target(
            spark,
            source_dir,
            tmp_path / "target",
            DEFAULT_SETTINGS,
            WORKFORCE_STAGES,
            application.delivery(),
        )
    assert (
        len(application.records(EMPLOYEE)) == 1
        and len(application.records(DEPARTMENT)) == 2
    )


def test_rejected_update_does_not_cause_duplicate_writes(spark, application):
    ids = (
        application.delivery()
        .connect()
        .create(JOB, {f"job {n}": {"name": "Old"} for n in range(6)})
    )
    rows = [
        (str(job_id), job_id, "Bad" if job_id == ids[3] else "New") for job_id in ids
    ]
    updates_df = spark.createDataFrame(rows, "key string, id long, name string")
    with TableStore(spark).step("rename") as step:
        receipts_df = deliver(
            step,
            updates_df,
            JOB,
            "update",
            ["id", "name"],
            application.delivery(connections=1),
        )
    assert [
        job_id
        for job_id, error in collect_sorted_tuples(receipts_df, "id", "error")
        if error
    ] == [ids[3]]
    assert application.writes() == [(JOB, job_id) for job_id in ids if job_id != ids[3]]


def test_connection_limit_does_not_reduce_payload_encoding_parallelism(
    spark, application
):
    def add_partition_id_payload(df):
        return df.repartition(8).selectExpr(
            "*", "string(spark_partition_id()) AS datas"
        )

    keys_df = spark.range(80).selectExpr("string(id) AS key")
    with TableStore(spark).step("files") as step:
        receipts_df = deliver(
            step,
            keys_df,
            ATTACHMENT,
            "create",
            ["datas"],
            application.delivery(),
            add_payload=add_partition_id_payload,
        )
    assert len({record["datas"] for record in application.records(ATTACHMENT)}) == 8
    assert "datas" not in receipts_df.columns


def test_paginated_read_back_returns_each_record_once(spark, application, tmp_path):
    records = {
        f"job {n}": {"old_id": n, "name": "" if n else None, "active": n % 2 == 0}
        for n in range(150)
    }
    ids = application.delivery().connect().create(JOB, records)
    export_df = read_back(
        TableStore(spark, tmp_path / "target"), application.delivery(max_records=2)
    )
    actual = collect_sorted_tuples(
        export_df.filter(f"model = '{JOB}'"), "id", "old_id", "name", "active"
    )
    assert actual == [
        (job_id, *record.values()) for job_id, record in zip(ids, records.values())
    ]


@pytest.mark.parametrize(
    ("scheme", "kind"), [("http", HTTPConnection), ("HTTPS", HTTPSConnection)]
)
def test_connection_uses_configured_timeout_and_url_scheme(scheme, kind):
    login = replace(LOGIN, url=f"{scheme}://application.invalid", timeout=5)
    connection = login.transport().make_connection("application.invalid")
    assert (type(connection), connection.timeout) == (kind, 5)


def test_real_run_rejects_target_dir_from_dry_run(spark, tables, application, tmp_path):
    source_dir = tables(hr_job=[{"id": 1}])
    target_dir = tmp_path / "target"
    migrate_to_live_target(spark, source_dir, target_dir, stages=["migrate_jobs"])
    with pytest.raises(MigrationError, match="holds a migration to a rehearsal"):
        migrate_to_live_target(
            spark,
            source_dir,
            target_dir,
            stages=["migrate_jobs"],
            delivery=application.delivery(),
        )
    with pytest.raises(MigrationError, match="holds a migration to a rehearsal"):
        upsert_employees(spark, source_dir, target_dir)
