"""An incremental load after a completed migration sorts and fetches only the missing records."""

import pytest

from resettle.plans.fresh import WORKFORCE_STAGES
from resettle.plans.migration import Migration
from resettle.runtime import create_local_df
from resettle.sources.tables import open_source
from resettle.targets.models import EMERGENCY_CONTACT, EMPLOYEE
from tests.support import (
    physical_plan,
    make_rows,
    session_settings,
    collect_sorted_tuples,
)

CONTACTS_STAGE = "migrate_emergency_contacts"


@pytest.mark.parametrize("threshold", ["10m", "128"])
def test_resume_sorts_only_missing_rows(spark, tables, tmp_path, sort_sizes, threshold):
    employees = [
        {"id": n, "name": "Ann", "company_id": 1, "current_address": f"Street {n}"}
        for n in range(2, 42)
    ]
    contacts = make_rows(
        "contacts name",
        *((n, "Friend") for n in range(2, 42)),
        (3, "Twin"),
        (99, "Nobody's"),
    )
    initial_source = tables(hr_employee=employees[1:], emergency_contacts=contacts)
    Migration.fresh(spark, initial_source, tmp_path).run(
        [*WORKFORCE_STAGES, CONTACTS_STAGE]
    )

    sort_sizes.clear()
    updated_source = tables(
        hr_employee=employees,
        emergency_contacts=[*contacts, {"contacts": 3, "name": "Twin"}],
    )
    migration = Migration.under_way(spark, updated_source, tmp_path)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        migration.resume("migrate_employees")
        migration.resume(CONTACTS_STAGE)

    target = migration.target
    assert collect_sorted_tuples(
        target.read(EMPLOYEE).filter("id > 40"), "id", "old_id", "current_address"
    ) == [(41, 2, "Street 2")]
    new_contacts_df = target.read(EMERGENCY_CONTACT).filter("id > 40")
    assert collect_sorted_tuples(new_contacts_df, "id", "contact_id", "name") == [
        (41, 41, "Friend"),
        (42, 2, "Twin"),
    ]
    assert target.tally(CONTACTS_STAGE).measures() == {
        "written": 2,
        "already_loaded": 40,
        "employee_unmapped": 1,
    }
    assert max(sort_sizes) == 3


@pytest.mark.parametrize(("n_wanted", "is_packed"), [(5, False), (100, True)])
def test_large_store_is_bucketed_only_when_many_files_are_requested(
    spark, tables, n_wanted, is_packed
):
    stored_files = [(f"aa/{n:03}", bytes([n])) for n in range(200)]
    source = open_source(
        spark, tables(filestore=make_rows("store_fname content", *stored_files))
    )
    requested_df = create_local_df(
        spark, [(name,) for name, _ in stored_files[:n_wanted]], "store_fname string"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128"}):
        fetched_df = source.files().with_content(requested_df)
        assert (
            collect_sorted_tuples(fetched_df, "store_fname", "content")
            == stored_files[:n_wanted]
        )
        assert ("resettle_buckets" in physical_plan(fetched_df)) == is_packed
