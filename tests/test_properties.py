"""Property-based tests: every row is accounted for, IDs are contiguous, and foreign key relationships are preserved."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from resettle.plans.migration import Migration
from resettle.targets.models import EMERGENCY_CONTACT, EMPLOYEE
from tests.support import nulls_first, collect_sorted_tuples

KEYS = st.none() | st.integers(0, 9)
EMPLOYEES = st.lists(
    st.fixed_dictionaries(
        {
            "id": st.integers(0, 9),
            "company_id": st.sampled_from([1, 1, 1, 2]),
            "parent_id": KEYS,
        }
    ),
    min_size=4,
    unique_by=lambda row: row["id"],
)
CONTACTS = st.lists(
    st.fixed_dictionaries({"contacts": KEYS, "name": st.none() | st.text(max_size=3)}),
    min_size=4,
)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(EMPLOYEES, CONTACTS)
def test_load_has_no_missing_or_extra_rows(spark, tables, employees, contacts):
    migration = Migration.fresh(
        spark, tables(hr_employee=employees, emergency_contacts=contacts)
    )
    for stage in "migrate_employees", "relink_employees", "migrate_emergency_contacts":
        migration.apply(stage)
    target = migration.target
    manager_by_employee = {
        row["id"]: row["parent_id"]
        for row in employees
        if row["company_id"] == 1 and row["id"] > 1
    }
    records = collect_sorted_tuples(
        target.read(EMPLOYEE).filter("old_id IS NOT NULL"), "id", "old_id", "parent_id"
    )
    new_to_old_id = {new_id: old_id for new_id, old_id, _ in records}

    assert [new_id for new_id, _, _ in records] == list(
        range(2, len(manager_by_employee) + 2)
    )
    assert {
        old_id: new_to_old_id.get(parent_id) for _, old_id, parent_id in records
    } == {
        old_id: manager_id if manager_id in manager_by_employee else None
        for old_id, manager_id in manager_by_employee.items()
    }

    named_contacts = sorted(
        ((row["contacts"], row["name"]) for row in contacts if row["name"] is not None),
        key=nulls_first,
    )
    loaded_contacts = [
        (new_to_old_id[new_id], name)
        for new_id, name in collect_sorted_tuples(
            target.read(EMERGENCY_CONTACT), "contact_id", "name"
        )
    ]
    assert sorted(loaded_contacts) == [
        (old_id, name)
        for old_id, name in named_contacts
        if old_id in manager_by_employee
    ]
    assert collect_sorted_tuples(target.rejects(), "source_key") == [
        (old_id,) for old_id, _ in named_contacts if old_id not in manager_by_employee
    ]
