"""Check reports against small, hand-computed results, covering rule precedence and null handling."""

from decimal import Decimal

from resettle.analysis.duplicates import group_duplicate_employees
from resettle.analysis.hierarchies import relink_nearest_loaded_manager
from resettle.audits.contracts import audit_amount_rounding
from resettle.audits.files import audit_attachment_coverage
from resettle.audits.profile import profile_employee_columns
from resettle.audits.reconcile import reconcile_record_keys
from resettle.audits.references import audit_foreign_keys, audit_kept_ids
from resettle.plans.fresh import migrate_contracts_fresh
from resettle.plans.repair import build_key_table
from resettle.targets.models import (
    CONTRACT,
    DEPARTMENT,
    DOCUMENT,
    EMPLOYEE,
    JOB,
    PHOTO_FIELD,
)
from tests.support import make_rows, collect_sorted_tuples


def test_foreign_key_audit_classifies_references_in_precedence_order(spark, tables):
    source_dir = tables(
        hr_job=make_rows("id company_id", (1, None), (2, 2)),
        hr_employee=make_rows(
            "id company_id active job_id",
            (1, 1, True, 1),
            (2, 1, True, 2),
            (3, 1, None, 9),
            (4, 2, False, None),
        ),
        emergency_contacts=[{"contacts": key} for key in (None, 9, 1, 4, 3, 2, 2)],
    )
    counts_by_fk = {
        fk: tuple(counts)
        for fk, *counts in collect_sorted_tuples(audit_foreign_keys(spark, source_dir))
    }
    assert len(counts_by_fk) == 12
    assert counts_by_fk["emergency_contacts.contacts"] == (7, 1, 1, 2, 1, 2)
    assert counts_by_fk["hr_employee.job_id"] == (4, 1, 1, 1, 0, 1)
    assert counts_by_fk["hr_contract.job_id"] == (0, 0, 0, 0, 0, 0)


def test_kept_ids_are_classified_as_dangling_native_or_migrated(spark, tables):
    records = [
        (DEPARTMENT, 5, None, "Native", None),
        (DEPARTMENT, 9, 6, "Archived", False),
        (JOB, 7, 7, "Hit", False),
    ]
    source_dir = tables(
        hr_department=[{"id": 5, "name": "Meant"}],
        hr_employee=make_rows(
            "id department_id job_id",
            (1, 5, 7),
            (2, 5, 7),
            (3, 6, 8),
            (4, None, None),
            company_id=1,
        ),
        target_records=make_rows("model id old_id name active", *records),
    )
    assert collect_sorted_tuples(audit_kept_ids(spark, source_dir)) == [
        (2, "department_id", 5, "Meant", "Native", "native_record"),
        (2, "job_id", 7, None, "Hit", "migrated_record"),
        (3, "job_id", 8, None, None, "dangling"),
    ]


def test_rounding_totals_exclude_null_nan_and_out_of_range_amounts(spark, tables):
    wages = [Decimal("2.5"), Decimal(4), Decimal("2147483647.5"), None]
    allowances = [2.5, 3.5, float("nan"), 1e10]
    source_dir = tables(
        hr_contract=make_rows(
            "id wage transportation", *zip(range(4), wages, allowances)
        )
    )
    assert collect_sorted_tuples(audit_amount_rounding(spark, source_dir)) == [
        (None, "second_shift", 4, 0, 0, 0, 0.0, 0),
        (None, "site_lunch_allowance", 4, 0, 0, 0, 0.0, 0),
        (None, "transportation", 0, 2, 2, 2, 6.0, 6),
        (None, "wage", 1, 1, 2, 1, 6.5, 7),
    ]


def test_attachment_coverage_uses_first_matching_rule(spark, tables):
    photos = [
        (1, None, "empty", 1),
        (2, 1, None, 2),
        (3, 2, None, 4),
        (4, 2, "empty", 8),
    ]
    other_attachments = [
        (5, CONTRACT, "any", 1, 16),
        (6, CONTRACT, "any", 2, None),
        (7, DOCUMENT, "name", 1, 32),
    ]
    other_attachments += [(8, "HR.Contract", None, 1, 64), (9, None, None, 1, 128)]
    source_dir = tables(
        hr_employee=make_rows("id", (1,), (2,), company_id=1),
        hr_contract=make_rows("id company_id", (1, 1), (2, 2), employee_id=2),
        employee_document=[{"id": 1}],
        ir_attachment=make_rows(
            "id res_id store_fname file_size",
            *photos,
            res_model=EMPLOYEE,
            res_field=PHOTO_FIELD
        )
        + make_rows(
            "id res_model res_field res_id file_size",
            *other_attachments,
            store_fname="empty"
        ),
        filestore=[{"store_fname": "empty", "content": b""}],
    )
    assert collect_sorted_tuples(audit_attachment_coverage(spark, source_dir)) == [
        (None, None, "no_flow", 1, 128),
        ("HR.Contract", None, "no_flow", 1, 64),
        (DOCUMENT, "name", "owner_not_loaded", 1, 32),
        (CONTRACT, "any", "covered", 1, 16),
        (CONTRACT, "any", "owner_not_loaded", 1, 0),
        (EMPLOYEE, PHOTO_FIELD, "extra_photo", 1, 8),
        (EMPLOYEE, PHOTO_FIELD, "file_missing", 1, 4),
        (EMPLOYEE, PHOTO_FIELD, "owner_not_loaded", 1, 2),
        (EMPLOYEE, PHOTO_FIELD, "owner_unknown", 1, 1),
    ]


def test_reconciliation_reports_missing_duplicated_out_of_scope_and_orphaned_keys(
    spark, tables
):
    source_dir = tables(
        hr_job=make_rows("id company_id", (1, 1), (2, None), (3, 1), (4, 2), (5, 2)),
        target_records=make_rows(
            "id old_id", *enumerate([2, 2, 3, 4, 4, 9, None]), model=JOB
        ),
    )
    assert collect_sorted_tuples(reconcile_record_keys(spark, source_dir)) == [
        (JOB, 1, 0, "missing"),
        (JOB, 2, 2, "duplicated"),
        (JOB, 4, 2, "out_of_scope"),
        (JOB, 9, 1, "not_in_source"),
    ]


def test_column_profile_distinguishes_string_anomalies(spark, tables):
    names = [None, "", " ", "a", "a", "A ", "\ta", "\xa0a", "😀😀😀"]
    source_dir = tables(hr_employee=make_rows("id name", *enumerate(names)))
    profile = {
        column: tuple(stats)
        for column, *stats in collect_sorted_tuples(
            profile_employee_columns(spark, source_dir)
        )
    }
    assert len(profile) == 20
    assert profile["name"] == (1, 1, 2, 1, 2, 7, 3)
    assert profile["gender"] == (9, 0, 0, 0, 0, 0, None)


def test_manager_traversal_crosses_companies_and_stops_at_missing_parents_and_cycles(
    spark, tables
):
    employees = [(2, 1, 3), (3, 2, 4), (4, 1, None), (5, 1, 99), (6, 1, 7), (7, 1, 6)]
    source_dir = tables(
        hr_employee=make_rows("id company_id parent_id", *employees),
        target_records=make_rows(
            "id old_id", (41, 4), (40, 4), (60, 6), (90, 99), model=EMPLOYEE
        ),
    )
    no_manager = (None, None, None)
    expected = [
        (2, 4, 40, 2),
        (4, *no_manager),
        (5, *no_manager),
        (6, *no_manager),
        (7, 6, 60, 1),
    ]
    assert (
        collect_sorted_tuples(relink_nearest_loaded_manager(spark, source_dir))
        == expected
    )


def test_duplicate_grouping_is_transitive_and_ignores_short_ids_and_cross_column_matches(
    spark, tables
):
    identifiers = [
        (1, "ab-1234", None),
        (2, "AB 1234", "p99999"),
        (3, None, "P.99999"),
        (4, None, "AB1234"),
    ]
    identifiers += [(5, "12-345", None), (6, "12-345", None)]
    source_dir = tables(
        hr_employee=make_rows("id identification_id passport_id", *identifiers)
    )
    assert collect_sorted_tuples(group_duplicate_employees(spark, source_dir)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]


def test_key_table_distinguishes_first_record_from_first_active_record(spark, tables):
    records = [
        (JOB, 1, 0, None),
        (JOB, 2, 0, False),
        (JOB, 3, 0, True),
        (JOB, 4, None, True),
        (EMPLOYEE, 1, 0, False),
    ]
    source_dir = tables(target_records=make_rows("model id old_id active", *records))
    assert collect_sorted_tuples(build_key_table(spark, source_dir)) == [
        (EMPLOYEE, 0, 1, None, 1),
        (JOB, 0, 1, 3, 3),
    ]


def test_fresh_contracts_get_consecutive_ids_remapped_foreign_keys_and_attachments(
    spark, tables
):
    contracts = [
        (10, 1, 5, 8, 7),
        (11, 1, 99, 8, 7),
        (12, 2, 5, 8, 7),
        (13, 1, 6, 2, 99),
    ]
    attachments = [
        (1, 10, "full"),
        (2, 10, "full"),
        (3, 10, "empty"),
        (4, 10, "gone"),
        (5, 11, "full"),
    ]
    source_dir = tables(
        hr_job=[{"id": 7}],
        hr_department=make_rows("id company_id", (2, 1), (8, 1)),
        hr_employee=make_rows("id parent_id", (5, 6), (6, None), company_id=1),
        hr_contract=make_rows(
            "id company_id employee_id department_id job_id", *contracts
        ),
        ir_attachment=make_rows(
            "id res_id store_fname", *attachments, res_model=CONTRACT
        ),
        filestore=make_rows("store_fname content", ("full", b"abc"), ("empty", b"")),
    )
    assert collect_sorted_tuples(migrate_contracts_fresh(spark, source_dir)) == [
        (10, 1, 3, 3, 1, 3, 6),
        (13, 2, 2, None, None, 0, 0),
    ]
