"""Test the stored output and idempotency of jobs that run against a partially loaded target."""

from datetime import datetime
from functools import partial

import pytest

from resettle.errors import MigrationError
from resettle.plans import catch_up, repair, stages
from resettle.plans.migration import Migration
from resettle.settings import Settings
from resettle.store import TableStore
from resettle.targets.models import EMPLOYEE
from tests.odd_rows import generate_edge_case_tables
from tests.support import to_multiset, make_rows, collect_sorted_tuples


def records(spark, source_dir, target_dir):
    return Migration.under_way(spark, source_dir, target_dir).target.records()


@pytest.mark.parametrize(
    "job",
    [
        stages.migrate_company,
        stages.migrate_company_partner,
        stages.relink_departments,
        stages.relink_employees,
        stages.migrate_employee_photos,
        catch_up.resume_employee_load,
        catch_up.resume_contract_load,
        catch_up.update_employees_best_effort,
        catch_up.upsert_employees,
        repair.merge_rerun_duplicates,
        partial(repair.roll_back_load, since=repair.SECOND_LOAD_START),
    ],
)
def test_job_is_idempotent(spark, tables, tmp_path, job):
    source_dir = tables(**generate_edge_case_tables(seed=2))
    job(spark, source_dir, tmp_path)
    first_run_records = to_multiset(records(spark, source_dir, tmp_path).toArrow())
    job(spark, source_dir, tmp_path)
    assert (
        to_multiset(records(spark, source_dir, tmp_path).toArrow()) == first_run_records
    )


@pytest.mark.parametrize(
    "job", [catch_up.resume_employee_load, catch_up.resume_contract_load]
)
def test_resuming_leaves_existing_records_untouched(spark, tables, tmp_path, job):
    source_dir = tables(**generate_edge_case_tables(seed=2))
    before_df = records(spark, source_dir, tmp_path)
    job(spark, source_dir, tmp_path)
    assert to_multiset(before_df.toArrow()) < to_multiset(
        records(spark, source_dir, tmp_path).select(before_df.columns).toArrow()
    )


def test_rejected_rows_are_stored_with_reason(spark, tables, tmp_path):
    source_dir = tables(
        hr_employee=make_rows(
            "id name",
            (2, " "),
            (3, None),
            company_id=1,
            write_date=datetime(2024, 4, 1),
        ),
        target_records=make_rows(
            "id old_id name",
            (9, 2, "Kept"),
            model=EMPLOYEE,
            create_date=datetime(2024, 3, 1),
        ),
    )
    catch_up.resume_employee_load(spark, source_dir, tmp_path)
    catch_up.update_employees_best_effort(spark, source_dir, tmp_path)
    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_sorted_tuples(target.rejects()) == [
        ("migrate_employees", 3, "name_missing"),
        ("update_employees", 2, "name_missing"),
    ]
    assert collect_sorted_tuples(target.read(EMPLOYEE), "id", "name") == [(9, "Kept")]


def test_upsert_inserts_complete_employee_records(spark, tables, tmp_path):
    source_dir = tables(
        hr_employee=[{"id": 2, "company_id": 1, "job_id": 4, "blood_group_type": "AB"}],
        target_records=[{"model": "hr.job", "id": 40, "old_id": 4, "active": True}],
    )
    catch_up.upsert_employees(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(
        TableStore(spark, tmp_path).read(EMPLOYEE), "id", "job_id", "blood_group"
    ) == [(1, 40, "AB")]


def test_upsert_rejects_new_employees_that_fail_validation(spark, tables, tmp_path):
    source_dir = tables(
        hr_employee=make_rows("id name", (2, None), (3, "Bob"), company_id=1)
    )
    settings = Settings(rules={"migrate_employees": {"nameless": "name IS NULL"}})
    assert collect_sorted_tuples(
        catch_up.upsert_employees(spark, source_dir, tmp_path, settings), "id", "old_id"
    ) == [(1, 3)]
    rejects_df = TableStore(spark, tmp_path).read("rejects/upsert_employees")
    assert collect_sorted_tuples(rejects_df) == [("upsert_employees", 2, "nameless")]


def test_merge_deduplicates_records_after_stage_rerun(spark, tables, tmp_path):
    source_dir = tables(
        hr_employee=make_rows(
            "id work_email gender", (2, "a", "other"), (3, "b", None), company_id=1
        )
    )
    first_run_df = stages.migrate_employees(spark, source_dir, tmp_path)
    stages.migrate_employees(spark, source_dir, tmp_path)
    repair.merge_rerun_duplicates(spark, source_dir, tmp_path)
    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_sorted_tuples(
        target.read(EMPLOYEE).select(first_run_df.columns)
    ) == collect_sorted_tuples(first_run_df)
    assert collect_sorted_tuples(target.store.read("merged_records")) == [
        (EMPLOYEE, 3, 1),
        (EMPLOYEE, 4, 2),
    ]


def test_rollback_of_real_target_requires_explicit_since(spark, tables, tmp_path):
    with pytest.raises(MigrationError, match="since"):
        repair.roll_back_load(spark, tables(), tmp_path)


def test_rollback_backs_up_deleted_records_and_clears_all_foreign_keys_to_them(
    spark, tables, tmp_path
):
    future_date = datetime(9000, 1, 1)
    future_job = {
        "model": "hr.job",
        "id": 40,
        "old_id": 4,
        "name": "Clerk",
        "active": True,
        "create_date": future_date,
    }
    source_dir = tables(
        hr_employee=[{"id": 2, "company_id": 1, "job_id": 4}],
        target_records=[future_job],
    )
    assert stages.migrate_employees(spark, source_dir, tmp_path).first().job_id == 40
    remaining_df = repair.roll_back_load(
        spark, source_dir, tmp_path, since="9000-01-01"
    )
    assert collect_sorted_tuples(remaining_df, "model", "n_cleared") == [(EMPLOYEE, 0)]
    assert records(spark, source_dir, tmp_path).first().job_id is None
    assert collect_sorted_tuples(
        TableStore(spark, tmp_path).read("rolled_back_records"), *future_job
    ) == [tuple(future_job.values())]
