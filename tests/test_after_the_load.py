"""Tests for post-migration operations: catch-up loads of late-arriving employees, rollback and withdrawal."""

from datetime import UTC, datetime

from resettle.flows.reasons import NAME_REQUIRED
from resettle.plans.catch_up import catch_up_late_employees, resume_employee_load
from resettle.plans.migration import Migration, migrate_all, migrate_to_live_target
from resettle.plans.repair import roll_back_load
from resettle.plans.withdrawal import withdraw_employees
from resettle.settings import Settings
from resettle.targets import models
from tests.application import FakeApplication
from tests.support import make_rows, collect_sorted_tuples

NAMES_REQUIRED = Settings(
    rules={"migrate_employees": NAME_REQUIRED}, on_error="quarantine"
)
ATTACHMENT_KINDS = [
    ("hr.employee", "image_1920"),
    ("employee.document", "name"),
    ("hr.contract", None),
]


def make_company_source(tables, second_name="Bob"):
    """Write source tables for employees 2 and 3, who reference each other. Child records are named after the owner's legacy id."""
    children = [(2, "of 2"), (3, "of 3")]
    attachments = [
        (10 * n + key, *kind, key, name)
        for n, kind in enumerate(ATTACHMENT_KINDS, 1)
        for key, name in children
    ]
    return tables(
        res_company=[{"id": 1}],
        res_partner=[{"id": 1}],
        hr_department=[{"id": 9, "manager_id": 3}],
        hr_employee=make_rows(
            "id name coach_id parent_id",
            (2, "Ann", 3, None),
            (3, second_name, None, 2),
            company_id=1,
        ),
        emergency_contacts=make_rows("contacts name", *children, children[1]),
        employee_references=make_rows("empl_id name", *children),
        employee_document=[
            {"id": key, "emp_id": key, "file_name": name} for key, name in children
        ],
        hr_contract=[
            {"id": key, "employee_id": key, "name": name, "company_id": 1}
            for key, name in children
        ],
        ir_attachment=make_rows(
            "id res_model res_field res_id name", *attachments, store_fname="aa/file"
        ),
        filestore=[{"store_fname": "aa/file", "content": b"hello"}],
    )


def expected_additions(ann, bob, contract):
    return [
        ("coach_id", 2, bob, None),
        *[("contact", None, bob, "of 3")] * 2,
        ("contract", 3, bob, "of 3"),
        ("contract_file", 33, contract, "of 3"),
        ("document", 23, bob, "of 3"),
        ("employee", 3, bob, "Bob"),
        ("manager_id", 9, bob, None),
        ("parent_id", 3, ann, None),
        ("photo", 13, bob, None),
        ("referee", None, bob, "of 3"),
    ]


def collect_dependent_records(target):
    """Return the (record name, owner's legacy id) pairs for each dependent model."""
    records_by_model = {}
    for model, (foreign_key, owner_model) in models.OWNER_FOREIGN_KEYS.items():
        legacy_ids = dict(
            collect_sorted_tuples(target.read(owner_model), "id", "old_id")
        )
        records_by_model[model] = [
            (name, legacy_ids.get(key))
            for name, key in collect_sorted_tuples(
                target.read(model), "name", foreign_key
            )
        ]
    return records_by_model


def test_late_employee_catch_up_rollback_and_reload(spark, tables, tmp_path):
    migrate_all(spark, make_company_source(tables, " "), tmp_path, NAMES_REQUIRED)
    source_dir = make_company_source(tables)
    rollback_cutoff = datetime.now(UTC).replace(tzinfo=None).isoformat()
    assert collect_sorted_tuples(
        catch_up_late_employees(spark, source_dir, tmp_path)
    ) == expected_additions(ann=2, bob=3, contract=2)
    assert catch_up_late_employees(spark, source_dir, tmp_path).isEmpty()

    roll_back_load(spark, source_dir, tmp_path, since=rollback_cutoff)
    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_dependent_records(target) == dict.fromkeys(
        models.OWNER_FOREIGN_KEYS, [("of 2", 2)]
    )
    assert collect_sorted_tuples(target.photos(), "id") == [(2,)]

    written_counts = dict(
        collect_sorted_tuples(
            migrate_all(spark, source_dir, tmp_path), "flow", "n_written"
        )
    )
    target = Migration.under_way(spark, source_dir, tmp_path).target
    expected = [("of 2", 2), ("of 3", 3)]
    assert collect_dependent_records(target) == dict.fromkeys(
        models.OWNER_FOREIGN_KEYS, expected
    ) | {models.EMERGENCY_CONTACT: [*expected, expected[1]]}
    employees = collect_sorted_tuples(
        target.read(models.EMPLOYEE), "id", "old_id", "coach_id"
    )
    assert employees == [(1, None, None), (2, 2, 4), (4, 3, None)]
    assert (
        collect_sorted_tuples(target.read(models.DOCUMENT), "id")
        == collect_sorted_tuples(target.read(models.CONTRACT), "id")
        == [(1,), (3,)]
    )
    entities = [
        "employees",
        "emergency_contacts",
        "employee_documents",
        "contracts",
        "contract_attachments",
    ]
    assert [written_counts[f"migrate_{name}"] for name in entities] == [2, 3, 2, 2, 2]


def test_late_employee_catch_up_on_live_target(spark, tables, tmp_path):
    application = FakeApplication(tmp_path / "application.sqlite")
    target_dir = tmp_path / "target"

    def run_catch_up():
        added = collect_sorted_tuples(
            catch_up_late_employees(
                spark,
                make_company_source(tables),
                target_dir,
                delivery=application.delivery(),
            )
        )
        return added, application.call_sizes(), application.writes()

    migrate_to_live_target(
        spark,
        make_company_source(tables, ""),
        target_dir,
        delivery=application.delivery(),
    )
    added, *calls = run_catch_up()
    (_, ann, bob), (_, contract) = application.records(
        models.EMPLOYEE
    ), application.records(models.CONTRACT)
    assert added == expected_additions(ann["id"], bob["id"], contract["id"])
    assert (ann["coach_id"], bob["parent_id"], bob["image_1920"]) == (
        bob["id"],
        ann["id"],
        "aGVsbG8=",
    )
    assert [len(application.records(model)) for model in models.OWNER_FOREIGN_KEYS] == [
        3,
        2,
        2,
        2,
    ]
    assert run_catch_up() == ([], *calls)


def test_withdrawal_cascades_and_employee_id_is_not_reused(spark, tables, tmp_path):
    source_dir = make_company_source(tables)
    migrate_all(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(
        withdraw_employees(spark, source_dir, tmp_path, "name = 'Bob'")
    ) == [(3, 3, 2, 1, 1, 1, 1, 2)]
    assert withdraw_employees(spark, source_dir, tmp_path, "name = 'Bob'").isEmpty()

    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_dependent_records(target) == dict.fromkeys(
        models.OWNER_FOREIGN_KEYS, [("of 2", 2)]
    )
    assert set(
        collect_sorted_tuples(target.records(), "parent_id", "coach_id", "manager_id")
    ) == {(None, None, None)}
    assert collect_sorted_tuples(
        target.store.read(f"withdrawn/{models.PHOTOS_TABLE}"), "id", models.PHOTO_FIELD
    ) == [(3, "aGVsbG8=")]
    assert collect_sorted_tuples(
        resume_employee_load(spark, source_dir, tmp_path), "old_id", "id"
    ) == [(3, 4)]
