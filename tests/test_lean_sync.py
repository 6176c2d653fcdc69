"""A sync materializes full rows only for records that have changed."""

from resettle.plans import sync
from resettle.plans.migration import migrate_all
from resettle.targets.models import EMPLOYEE
from tests.support import session_settings, collect_sorted_tuples


def test_only_changed_records_are_compared_field_by_field(
    spark, tables, tmp_path, monkeypatch
):
    def create_source(overrides):
        employees = [
            {"id": n, "name": "Ann", "company_id": 1} | overrides.get(n, {})
            for n in range(2, 42)
        ]
        return tables(
            res_company=[{"id": 1}], res_partner=[{"id": 1}], hr_employee=employees
        )

    migrate_all(spark, create_source({5: {"work_phone": "555"}}), tmp_path)
    original_materialize = sync.materialize
    wide_row_counts = []

    def spy_materialize(df, label):
        materialized_df = original_materialize(df, label)
        if "current_address" in materialized_df.columns:
            wide_row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(sync, "materialize", spy_materialize)
    updated_source = create_source(
        {3: {"current_address": ""}, 4: {"coach_id": 2}, 5: {"work_email": "555"}}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "128"}):
        changes_df = sync.sync_legacy_changes(spark, updated_source, tmp_path)

    expected_updates = [
        (3, "current_address"),
        (4, "coach_id"),
        (5, "work_email"),
        (5, "work_phone"),
    ]
    assert collect_sorted_tuples(changes_df) == [
        (EMPLOYEE, old_id, "Ann", "updated", field)
        for old_id, field in expected_updates
    ]
    assert max(wide_row_counts) == 3
