"""Tests for individual migration stages on small datasets, covering output, rejects and failure conditions."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from resettle.audits.files import verify_migrated_files
from resettle.errors import MissingRecordError, UnfitAmountError
from resettle.plans import stages
from resettle.plans.migration import Migration
from resettle.settings import LENIENT_SETTINGS, Settings
from resettle.sources.tables import open_source
from resettle.targets.models import ATTACHMENT, COMPANY, EMPLOYEE, JOB
from tests.support import arrow_table, make_rows, collect_sorted_tuples

FILES = make_rows("store_fname content", ("aa/full", b"hello"), ("aa/empty", b""))


def stored(spark, source_dir, target_dir):
    return Migration.under_way(spark, source_dir, target_dir).target


def test_company_update_writes_nulls_and_preserves_other_companies(
    spark, tables, tmp_path
):
    source_dir = tables(
        res_company=[{"id": 1, "name": "New"}],
        target_records=make_rows(
            "id name phone", (1, "Old", "1"), (2, "Other", "2"), model="res.company"
        ),
    )
    stages.migrate_company(spark, source_dir, tmp_path)
    companies_df = stored(spark, source_dir, tmp_path).read(COMPANY)
    assert collect_sorted_tuples(companies_df, "id", "name", "phone") == [
        (1, "New", None),
        (2, "Other", "2"),
    ]


def test_company_missing_from_target_is_rejected(spark, tables, tmp_path):
    source_dir = tables(
        res_company=[{"id": 1}], target_records=[{"model": "res.company", "id": 2}]
    )
    assert collect_sorted_tuples(
        stages.migrate_company(spark, source_dir, tmp_path), "id", "updated"
    ) == [(2, False)]
    assert collect_sorted_tuples(stored(spark, source_dir, tmp_path).rejects()) == [
        ("migrate_company", 1, "target_missing")
    ]


@pytest.mark.parametrize(
    ("job", "rows", "absent"),
    [
        (stages.migrate_company, {"res_company": [{"id": 2}]}, "legacy company"),
        (
            stages.migrate_company_partner,
            {"target_records": [{"model": "res.partner", "id": 1}]},
            "legacy partner",
        ),
        (
            stages.migrate_company_partner,
            {"res_partner": [{"id": 1}]},
            "target partner",
        ),
    ],
)
def test_missing_required_record_raises_and_writes_nothing(
    spark, tables, tmp_path, job, rows, absent
):
    with pytest.raises(MissingRecordError, match=absent):
        job(spark, tables(**rows), tmp_path)
    assert not any(tmp_path.iterdir())


def test_new_jobs_are_appended_as_active(spark, tables, tmp_path):
    source_dir = tables(
        hr_job=make_rows("id company_id", (9, None), (4, 1), (5, 2)),
        target_records=[{"model": "hr.job", "id": 20, "old_id": 4, "active": False}],
    )
    assert collect_sorted_tuples(
        stages.migrate_jobs(spark, source_dir, tmp_path), "id"
    ) == [(21,), (22,)]
    assert collect_sorted_tuples(
        stages.migrate_jobs(spark, source_dir, tmp_path), "id"
    ) == [(23,), (24,)]
    jobs_df = stored(spark, source_dir, tmp_path).read(JOB)
    assert collect_sorted_tuples(jobs_df, "id", "old_id", "active")[:3] == [
        (20, 4, False),
        (21, 4, True),
        (22, 9, True),
    ]


@pytest.mark.parametrize(("keep", "job_id"), [(True, 6), (False, None)])
def test_lookups_find_archived_departments_but_not_archived_jobs(
    spark, tables, keep, job_id
):
    source_dir = tables(
        hr_employee=[{"id": 2, "company_id": 1, "department_id": 5, "job_id": 6}],
        target_records=make_rows(
            "model id old_id", ("hr.department", 50, 5), ("hr.job", 60, 6), active=False
        ),
    )
    employees_df = stages.migrate_employees(
        spark, source_dir, settings=Settings(keep_unmapped_ids=keep)
    )
    assert collect_sorted_tuples(employees_df, "department_id", "job_id") == [
        (50, job_id)
    ]


def test_migrates_non_default_company(spark, tables):
    source_dir = tables(hr_employee=make_rows("id company_id", (2, 1), (3, 4)))
    settings = Settings(company_id=4, target_company_id=9, calendar_id=3)
    employees_df = stages.migrate_employees(spark, source_dir, settings=settings)
    assert collect_sorted_tuples(
        employees_df, "old_id", "company_id", "resource_calendar_id"
    ) == [(3, 9, 3)]


def test_photo_migration_tries_only_first_photo_and_preserves_other_fields(
    spark, tables, tmp_path
):
    photos = [
        (1, 2, "aa/gone"),
        (2, 2, "aa/full"),
        (3, 3, "aa/empty"),
        (4, 4, "aa/full"),
        (5, None, "aa/full"),
    ]
    source_dir = tables(
        ir_attachment=make_rows(
            "id res_id store_fname",
            *photos,
            res_model="hr.employee",
            res_field="image_1920",
        ),
        filestore=FILES,
        target_records=make_rows(
            "id old_id",
            (12, 2),
            (13, 3),
            (14, 4),
            (15, None),
            model="hr.employee",
            email="kept",
        ),
    )
    outcomes = collect_sorted_tuples(
        stages.migrate_employee_photos(spark, source_dir, tmp_path), "id", "outcome"
    )
    assert outcomes == [
        (12, "file_missing"),
        (13, "empty_file"),
        (14, "set"),
        (15, "no_photo"),
    ]
    target = stored(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(target.read(EMPLOYEE), "work_email") == [("kept",)] * 4
    assert collect_sorted_tuples(target.photos(), "id", "image_1920") == [
        (14, "aGVsbG8=")
    ]
    assert collect_sorted_tuples(target.rejects(), "source_key", "reason") == [
        (1, "file_missing"),
        (3, "empty_file"),
    ]
    stages.migrate_employee_photos(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(
        stored(spark, source_dir, tmp_path).photos(), "id", "image_1920"
    ) == [(14, "aGVsbG8=")]


@pytest.fixture
def contract_files(tables):
    attachments = [
        (1, 7, "aa/full"),
        (2, 7, "aa/empty"),
        (3, 7, None),
        (4, 8, "aa/gone"),
        (5, 8, "aa/full"),
    ]
    return tables(
        hr_contract=make_rows("id company_id", (7, 1), (8, 1)),
        ir_attachment=make_rows(
            "id res_id store_fname", *attachments, res_model="hr.contract"
        ),
        filestore=FILES,
        target_records=[{"model": "hr.contract", "id": 70, "old_id": 7}],
    )


def test_empty_files_load_and_missing_file_takes_precedence_over_unmapped_contract(
    spark, contract_files, tmp_path
):
    stages.migrate_contract_attachments(spark, contract_files, tmp_path)
    target = stored(spark, contract_files, tmp_path)
    assert collect_sorted_tuples(
        target.read(ATTACHMENT), "attachment_id", "res_id", "datas"
    ) == [(1, 70, "aGVsbG8=\n"), (2, 70, "")]
    reasons = collect_sorted_tuples(target.rejects(), "source_key", "reason")
    assert reasons == [(3, "file_missing"), (4, "file_missing"), (5, "owner_unmapped")]


def test_verification_detects_files_modified_or_deleted_after_load(
    spark, contract_files, tmp_path
):
    stages.migrate_contract_attachments(spark, contract_files, tmp_path)
    assert (
        collect_sorted_tuples(
            verify_migrated_files(spark, contract_files, tmp_path), "status"
        )
        == [("identical",)] * 2
    )
    modified_filestore = arrow_table(
        "filestore", [{"store_fname": "aa/full", "content": b"hullo"}]
    )
    pq.write_table(modified_filestore, f"{contract_files}/filestore.parquet")
    statuses = collect_sorted_tuples(
        verify_migrated_files(spark, contract_files, tmp_path),
        "attachment_id",
        "status",
    )
    assert statuses == [(1, "different"), (2, "source_gone")]


def test_file_deleted_during_load_fails_stage(spark, contract_files, tmp_path):
    file_path = tmp_path / "files" / "aa" / "full"
    file_path.parent.mkdir(parents=True)
    file_path.write_bytes(b"hello")
    migration = Migration.under_way(
        spark, open_source(spark, contract_files, str(tmp_path / "files"))
    )
    change = migration.change("migrate_contract_attachments")
    file_path.unlink()
    with pytest.raises(Exception, match="vanished during the load: aa/full"):
        migration.target.apply("migrate_contract_attachments", change)
    assert migration.target.store.tables() == []


def test_out_of_range_amount_fails_before_writing_or_is_nulled_with_warning(
    spark, tables, tmp_path
):
    source_dir = tables(
        hr_contract=make_rows(
            "id wage",
            (1, Decimal("2.5")),
            (2, Decimal("3000000000.2")),
            company_id=1,
            employee_id=2,
        ),
        target_records=[{"model": "hr.employee", "id": 5, "old_id": 2}],
    )
    with pytest.raises(UnfitAmountError, match="contract 2"):
        stages.migrate_contracts(spark, source_dir, tmp_path)
    assert not any(tmp_path.iterdir())

    assert collect_sorted_tuples(
        stages.migrate_contracts(spark, source_dir, tmp_path, LENIENT_SETTINGS),
        "old_id",
        "wage",
    ) == [(1, 3), (2, None)]
    assert collect_sorted_tuples(
        stored(spark, source_dir, tmp_path).store.read("warnings/migrate_contracts")
    ) == [(2, "amount_cleared")]


def test_null_employee_id_does_not_match_manually_created_record(
    spark, tables, tmp_path
):
    source_dir = tables(
        hr_contract=[{"id": 1, "company_id": 1}],
        target_records=[{"model": "hr.employee", "id": 1}],
    )
    assert stages.migrate_contracts(spark, source_dir, tmp_path).isEmpty()
    assert collect_sorted_tuples(stored(spark, source_dir, tmp_path).rejects()) == [
        ("migrate_contracts", 1, "employee_unmapped")
    ]
