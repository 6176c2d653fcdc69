"""Tests for delivery recovery after crashes, transient errors and rejected records, and for incremental read-back."""

import time
import xmlrpc.client
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from resettle.errors import LoadStoppedError, MigrationError
from resettle.plans.mending import mend_and_finish_live_load
from resettle.plans.migration import Migration, migrate_to_live_target
from resettle.runtime import create_local_df
from resettle.store import TableStore
from resettle.targets import models
from resettle.targets.clients import DRY_RUN_DELIVERY, XmlRpcClient
from resettle.targets.delivery import deliver
from resettle.targets.models import EMERGENCY_CONTACT, EMPLOYEE, JOB
from resettle.targets.readback import read_back
from resettle.targets.sender import DeliveryConfig, Line, FailureMode
from tests.application import LOGIN, FakeApplication
from tests.support import make_rows, collect_sorted_tuples
from tests.test_after_the_load import make_company_source


@pytest.fixture
def application(tmp_path):
    return FakeApplication(tmp_path / "application.sqlite")


class RecordingClient(XmlRpcClient):
    """Client that logs every key it sends and simulates a crash after a call containing the ``fatal`` key completes."""

    def __init__(self, application, fatal=None, pause=0):
        super().__init__(LOGIN, application)
        self._notes = f"{application.path}.sent"
        self._fatal = fatal
        self._pause = pause

    def create(self, model, records):
        return self._noted(records, super().create(model, records))

    def update(self, model, records):
        return self._noted(records, super().update(model, records))

    def remove(self, model, records):
        return self._noted(["removal"], super().remove(model, records))

    def _noted(self, keys, responses):
        with open(self._notes, "a") as log_file:
            log_file.write("".join(f"{key}\n" for key in keys))
        time.sleep(self._pause)
        if self._fatal in keys:
            raise InterruptedError("killed")
        return responses


def create_recording_delivery(application, fatal=None, pause=0, **overrides):
    return DeliveryConfig(
        partial(RecordingClient, application, fatal, pause),
        **{"connections": 1, "max_records": 7, **overrides},
    )


def count_sends_by_key(application):
    return Counter(Path(f"{application.path}.sent").read_text().split())


def send_jobs(spark, store_dir, names, delivery, failure_mode=FailureMode.EACH_ALONE):
    rows = [(str(n), n, n, name) for n, name in enumerate(names)]
    jobs_df = create_local_df(
        spark, rows[::-1], "key string, position long, old_id long, name string"
    )
    with TableStore(spark, store_dir).step("jobs") as step:
        return deliver(
            step, jobs_df, JOB, "create", ["old_id", "name"], delivery, failure_mode
        )


def held(application, model=JOB):
    return [record.get("old_id") for record in application.records(model)]


@pytest.mark.parametrize("manner", FailureMode)
def test_interrupted_delivery_resends_at_most_one_chunk(
    spark, application, tmp_path, manner
):
    with pytest.raises(Exception, match="killed"):
        send_jobs(
            spark,
            tmp_path,
            ["Clerk"] * 200,
            create_recording_delivery(application, "101", chunk_records=40),
            manner,
        )
    committed_keys = {
        ticket
        for (ticket,) in collect_sorted_tuples(
            TableStore(spark, tmp_path).read("sending/jobs"), "ticket"
        )
    }
    with pytest.raises(MigrationError, match="not to a rehearsal"):
        send_jobs(spark, tmp_path, ["Clerk"] * 200, DRY_RUN_DELIVERY)

    receipts_df = send_jobs(
        spark,
        tmp_path,
        ["Clerk"] * 200,
        create_recording_delivery(application, chunk_records=40),
        manner,
    )
    resent_keys = {key for key, n in count_sends_by_key(application).items() if n > 1}
    assert (
        committed_keys
        and not resent_keys & committed_keys
        and 0 < len(resent_keys) <= 50
    )
    assert collect_sorted_tuples(receipts_df, "old_id", "remote_id") == sorted(
        (r["old_id"], r["id"]) for r in application.records(JOB)
    )
    assert sorted(held(application)) == list(range(200)) and TableStore(
        spark, tmp_path
    ).tables() == ["receipts/jobs"]


def test_logged_update_is_resent_only_if_values_changed(spark, application, tmp_path):
    ids = (
        application.delivery()
        .connect()
        .create(JOB, {str(n): {"name": "Old"} for n in range(4)})
    )

    def rename_jobs(names, fatal=None):
        rows = [
            (str(n), n, job_id, name)
            for n, (job_id, name) in enumerate(zip(ids, names))
        ]
        updates_df = create_local_df(
            spark, rows, "key string, position long, id long, name string"
        )
        delivery = create_recording_delivery(application, fatal, chunk_records=2)
        with TableStore(spark, tmp_path).step("rename") as step:
            deliver(
                step,
                updates_df,
                JOB,
                "update",
                ["id", "name"],
                delivery,
                FailureMode.IN_ORDER,
            )

    with pytest.raises(Exception, match="killed"):
        rename_jobs("abcd", fatal="3")
    rename_jobs("aXcd")
    assert count_sends_by_key(application) == {"0": 1, "1": 2, "2": 2, "3": 2}
    assert [record["name"] for record in application.records(JOB)] == list("aXcd")


def test_concurrent_deliveries_share_connection_limit(spark, application):
    delivery = create_recording_delivery(
        application, pause=0.1, connections=2, chunk_records=40
    )
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda _: send_jobs(spark, None, ["Clerk"] * 60, delivery), range(3)
            )
        )
    n_open, peak_open = application.connections()
    assert n_open == 0 and peak_open <= 2 and len(held(application)) == 60


def test_transient_errors_are_retried_with_exponential_backoff(
    application, monkeypatch
):
    delays, original_request = [], application.request
    errors = [
        xmlrpc.client.ProtocolError("", code, "Busy", {}) for code in (429, 503)
    ] + [TimeoutError()] * 2

    def fail_after_request(host, handler, body):
        response = original_request(host, handler, body)
        if b"execute_kw" in body and held(application) and errors:
            raise errors.pop()
        return response

    monkeypatch.setattr(application, "request", fail_after_request)
    monkeypatch.setattr(time, "sleep", delays.append)
    with Line(application.delivery(first_wait=2, longest_wait=10)) as connection:
        assert connection.ask(
            lambda client: client.create(JOB, {"a": {"old_id": 1}})
        ) == [3]
    assert all(
        max_delay / 2 <= delay <= max_delay
        for delay, max_delay in zip(delays, [2, 4, 8, 10], strict=True)
    )
    assert held(application) == [1] and application.connections() == (0, 1)

    errors += [TimeoutError(), xmlrpc.client.ProtocolError("", 404, "Not Found", {})]
    with Line(application.delivery(retries=0)) as connection:
        for expected_error in xmlrpc.client.ProtocolError, TimeoutError:
            with pytest.raises(expected_error):
                connection.ask(lambda client: client.count(JOB))
    assert len(delays) == 4


@pytest.mark.parametrize("chunk_records", [1000, 20])
def test_in_order_mode_stops_at_first_rejected_record(
    spark, application, chunk_records
):
    names = ["Bad" if n in (31, 33, 45) else "Clerk" for n in range(70)]
    delivery = create_recording_delivery(
        application, connections=4, chunk_records=chunk_records
    )
    receipts = collect_sorted_tuples(
        send_jobs(spark, None, names, delivery, FailureMode.IN_ORDER),
        "old_id",
        "error",
        "reason",
    )
    assert held(application) == list(range(31))
    assert receipts[31:] == [
        (31, "The name is not allowed", None),
        *((n, None, "not_tried") for n in range(32, 70)),
    ]


def test_all_or_none_mode_uses_single_call(spark, application):
    rejected_df = send_jobs(
        spark,
        None,
        ["Clerk"] * 30 + ["Bad"],
        create_recording_delivery(application),
        FailureMode.ALL_OR_NONE,
    )
    assert (
        rejected_df.filter("error IS NULL").isEmpty() and application.call_sizes() == []
    )
    send_jobs(
        spark,
        None,
        ["Clerk"] * 31,
        create_recording_delivery(application),
        FailureMode.ALL_OR_NONE,
    )
    assert application.call_sizes() == [31]


def test_all_or_none_mode_rolls_back_created_records_across_chunks(
    spark, application, tmp_path
):
    def send(last_job_name, fatal=None):
        delivery = create_recording_delivery(application, fatal, chunk_records=25)
        return send_jobs(
            spark,
            tmp_path,
            ["Clerk"] * 69 + [last_job_name],
            delivery,
            FailureMode.ALL_OR_NONE,
        )

    with pytest.raises(Exception, match="killed"):
        send("Bad", fatal="removal")
    assert held(application)
    assert (
        send("Bad").filter("remote_id IS NOT NULL").isEmpty()
        and held(application) == []
    )
    assert send("Mended").filter("remote_id IS NULL").isEmpty() and sorted(
        held(application)
    ) == list(range(70))


def test_rollback_preserves_preexisting_records(spark, application):
    application.delivery().connect().create(
        JOB, {str(n): {"old_id": n} for n in range(0, 69, 3)}
    )
    send_jobs(
        spark,
        None,
        ["Clerk"] * 69 + ["Bad"],
        create_recording_delivery(application, chunk_records=25),
        FailureMode.ALL_OR_NONE,
    )
    assert count_sends_by_key(application)["removal"] and held(application) == list(
        range(0, 69, 3)
    )


def test_referee_read_back_with_false_for_null_is_not_duplicated(
    spark, tables, tmp_path
):
    application = FakeApplication(tmp_path / "application.sqlite", keyed=())
    target_dir = tmp_path / "target"
    client = application.delivery().connect()
    stage_names = ["migrate_employee_references"]
    [employee_id] = client.create(EMPLOYEE, {"ann": {"old_id": 2, "name": "Ann"}})
    client.create(
        models.REFEREE,
        {"first": {"employee_id": employee_id, "name": "Known", "checked": None}},
    )
    read_back(TableStore(spark, target_dir), application.delivery())

    source_dir = tables(
        employee_references=make_rows("empl_id name", (2, "Known"), (2, "New"))
    )
    migrate_to_live_target(
        spark,
        source_dir,
        target_dir,
        stages=stage_names,
        delivery=application.delivery(),
    )
    assert [record["name"] for record in application.records(models.REFEREE)] == [
        "Known",
        "New",
    ]


def test_load_stops_at_each_rejection_and_resumes_without_key_field(
    spark, tables, tmp_path
):
    application = FakeApplication(
        tmp_path / "application.sqlite", keyed=(), ids_above=2**40
    )

    def run_load(job_name, employee_name, **options):
        employees = make_rows(
            "id name parent_id",
            (2, "Last", 2**41),
            (3, employee_name, 2),
            (2**41, "First\r\n", None),
        )
        source_dir = tables(
            hr_job=make_rows("id name", (1, "Clerk"), (2, job_name)),
            hr_employee=[row | {"company_id": 1, "job_id": 2} for row in employees],
            hr_contract=[{"id": 5, "employee_id": 3, "company_id": 1}],
        )
        return mend_and_finish_live_load(
            spark,
            source_dir,
            tmp_path / "target",
            delivery=application.delivery(),
            **options,
        )

    with pytest.raises(LoadStoppedError, match="migrate_jobs was refused as a whole"):
        run_load("Bad", " ", mend=lambda source, stop: source)
    assert held(application) == []
    with pytest.raises(LoadStoppedError, match="at row 3"):
        run_load("Cook", " ")
    loaded_df = run_load("Cook", "Second")

    assert collect_sorted_tuples(
        TableStore(spark, tmp_path / "target").read("stops")
    ) == [
        *((n, "migrate_jobs", "The name is not allowed", None) for n in (1, 2)),
        (3, "migrate_employees", "The name is required", 3),
    ]
    employees = application.records(EMPLOYEE)[1:]
    expected_rows = zip(
        [1, 2, 3],
        [3, 4, 4],
        ["First\r\n", "Second", "Last"],
        (record["id"] for record in employees),
    )
    assert collect_sorted_tuples(
        loaded_df.filter(f"model = '{EMPLOYEE}'"), "position", "run", "name", "id"
    ) == list(expected_rows)
    assert {record["job_id"] for record in employees} == {
        application.records(JOB)[1]["id"]
    }
    assert application.records(models.CONTRACT)[0]["employee_id"] == employees[1]["id"]
    export_df = read_back(TableStore(spark), application.delivery())
    assert collect_sorted_tuples(
        export_df.filter(f"old_id = {2**41}"), "id", "name"
    ) == [(2**40 + 3, "First\r\n")]


def test_incremental_read_fetches_only_changes_and_matches_full_read(
    spark, tables, application, tmp_path
):
    source_dir = make_company_source(tables)
    delivery = application.delivery()
    migrate_to_live_target(spark, source_dir, tmp_path / "target", delivery=delivery)
    assert application.connections()[1] <= delivery.connections
    client = delivery.connect()
    job_ids = client.create(
        JOB, {str(n): {"old_id": n, "name": "Clerk"} for n in range(40)}
    )

    def read_target(target_dir, **options):
        read_back(
            store := TableStore(spark, tmp_path / target_dir), delivery, **options
        )
        target = Migration.under_way(spark, source_dir, store.root).target
        records = {
            model: collect_sorted_tuples(target.read(model).drop("file_size"))
            for model in models.FIELDS
        }
        return store.facts("read_back")["n_fetched"], records

    n_fetched, initial_records = read_target("target")
    assert (
        n_fetched
        == sum(map(len, initial_records.values()))
        == sum(len(application.records(model)) for model in models.FIELDS)
    )
    assert read_target("target") == (0, initial_records)

    contact, duplicate_contact, _ = application.records(EMERGENCY_CONTACT)
    client.update(JOB, {"renamed": {"id": job_ids[0], "name": "Cook"}})
    client.update(
        EMERGENCY_CONTACT, {"renamed": {"id": contact["id"], "number": "555"}}
    )
    client.create(JOB, {"new": {"old_id": 99}})
    client.create(
        models.ATTACHMENT,
        {"of another model": {"res_model": "res.partner", "res_id": 1}},
    )
    client.remove(JOB, {"gone": {"id": job_ids[1]}})
    client.remove(EMERGENCY_CONTACT, {"gone": duplicate_contact})
    [snapshot_path] = TableStore(spark, tmp_path / "target").paths(models.EXPORT_TABLE)
    assert read_target("target") == (3, read_target("from nothing")[1])
    assert snapshot_path in TableStore(spark, tmp_path / "target").paths(
        models.EXPORT_TABLE
    )


def test_records_in_overlap_window_are_refetched(spark, application):
    store = TableStore(spark)
    delivery = replace(application.delivery(), connections=1)
    delivery.connect().create(JOB, {"recent": {"old_id": 1}})
    read_back(store, delivery, overlap=timedelta(days=36_500))
    assert (
        read_back(store, delivery).count() == store.facts("read_back")["n_fetched"] == 6
    )
