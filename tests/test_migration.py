"""End-to-end migration tests: reconciliation, stopping on failure and restarting."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from resettle.audits.reconcile import reconcile_employee_fields, reconcile_links
from resettle.errors import LoadStoppedError, MigrationError, SchemaError
from resettle.flows.reasons import NAME_REQUIRED
from resettle.plans.companies import migrate_every_company
from resettle.plans.fresh import (
    WORKFORCE_STAGES,
    migrate_employees_until_failure,
    restart_migration,
    stop_on_refused_setup,
)
from resettle.plans.migration import Migration, migrate_all, migration_report
from resettle.settings import Settings
from resettle.store import TableStore
from resettle.targets.models import DEPARTMENT, EMPLOYEE, FIELDS, JOB
from tests.support import to_multiset, make_rows, collect_sorted_tuples, unpack_files


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def finished(spark, sample, tmp_path_factory):
    target_dir = str(tmp_path_factory.mktemp("finished"))
    migrate_all(spark, sample, target_dir)
    return target_dir


def read_target_records(spark, source, target_dir):
    target = Migration.under_way(spark, source, target_dir).target
    return {
        model: to_multiset(target.read(model).drop("create_date").toArrow())
        for model in FIELDS
    }


def test_writes_all_target_tables_and_report(spark, finished):
    assert {*FIELDS, "report"} <= set(TableStore(spark, finished).tables())


def test_counts_by_reason_match_report_and_stored_rejects(spark, sample, finished):
    metrics = {
        (flow, metric): n
        for flow, metric, n in migration_report(spark, sample, finished).collect()
    }
    target = Migration.under_way(spark, sample, finished).target
    for row in target.store.read("report").collect():
        assert metrics.pop((row.flow, "written")) == row.n_written
        assert metrics.pop((row.flow, "unmapped_links"), 0) == row.n_unmapped_links
    assert metrics == Counter(collect_sorted_tuples(target.rejects(), "flow", "reason"))


def test_migrated_target_reconciles_with_source(spark, sample, finished):
    assert reconcile_employee_fields(spark, sample, finished).isEmpty()
    assert {
        row.status for row in reconcile_links(spark, sample, finished).collect()
    } == {"agrees", "missing"}


def test_staged_run_with_directory_file_store_matches_full_run(
    spark, sample, finished, tmp_path
):
    files_root = unpack_files(sample, tmp_path / "files")
    target_dir = str(tmp_path / "target")
    assert collect_sorted_tuples(
        migrate_all(spark, sample, target_dir, stages=["migrate_jobs"]), "flow"
    ) == [("migrate_jobs",)]
    migrate_all(spark, sample, target_dir, files_root=files_root)
    assert read_target_records(spark, sample, target_dir) == read_target_records(
        spark, sample, finished
    )


def test_validates_all_schemas_before_first_stage(spark, tables, tmp_path):
    source_dir = tables(res_company=[{"id": 1}], res_partner=[{"id": 1}])
    pq.write_table(pa.table({"id": [1]}), f"{source_dir}/ir_attachment.parquet")
    with pytest.raises(SchemaError, match="ir_attachment"):
        migrate_all(spark, source_dir, tmp_path)
    assert TableStore(spark, tmp_path).tables() == []


def test_unknown_stage_raises(spark, sample):
    with pytest.raises(MigrationError, match="migrate_pets"):
        migrate_all(spark, sample, stages=["migrate_pets"])
    with pytest.raises(MigrationError, match="migrate_pets"):
        migrate_all(
            spark, sample, settings=Settings(rules={"migrate_pets": NAME_REQUIRED})
        )


def test_stage_cannot_run_before_its_dependencies(spark, sample, tmp_path):
    with pytest.raises(
        MigrationError, match="migrate_contracts cannot run before migrate_employees"
    ):
        migrate_all(spark, sample, tmp_path, stages=["migrate_contracts"])
    assert TableStore(spark, tmp_path).tables() == []


class TestRefusedEmployees:
    def staff(self, tables, third_name):
        return tables(
            hr_employee=make_rows(
                "id name", (2, "A"), (3, "B"), (4, third_name), (5, "D"), company_id=1
            )
        )

    def loaded(self, spark, target_dir):
        return collect_sorted_tuples(
            TableStore(spark, target_dir).read(EMPLOYEE).filter("old_id IS NOT NULL"),
            "id",
            "name",
        )

    def test_loads_only_rows_before_first_failure(self, spark, tables, tmp_path):
        statuses = collect_sorted_tuples(
            migrate_employees_until_failure(spark, self.staff(tables, " "), tmp_path),
            "old_id",
            "status",
        )
        assert statuses == [
            (2, "loaded"),
            (3, "loaded"),
            (4, "failed"),
            (5, "not_tried"),
        ]
        assert self.loaded(spark, tmp_path) == [(2, "A"), (3, "B")]
        store = TableStore(spark, tmp_path)
        assert collect_sorted_tuples(store.read("rejects/migrate_employees")) == [
            ("migrate_employees", 4, "name_missing")
        ]
        assert store.facts("migrate_employees")["complete"] is False

    def test_migration_stops_at_invalid_row_and_resumes_after_fix(
        self, spark, tables, tmp_path
    ):
        settings = Settings(rules={"migrate_employees": NAME_REQUIRED})
        stages = [*WORKFORCE_STAGES, "relink_employees"]
        empty_stage_rows = {
            ("migrate_jobs", 0, 0, 0, 0),
            ("migrate_departments", 0, 0, 0, 0),
        }
        with pytest.raises(LoadStoppedError):
            migrate_all(spark, self.staff(tables, None), tmp_path, settings, stages)
        assert set(
            collect_sorted_tuples(TableStore(spark, tmp_path).read("report"))
        ) == {*empty_stage_rows, ("migrate_employees", 2, 0, 2, 0)}

        report_df = migrate_all(
            spark, self.staff(tables, "C"), tmp_path, settings, stages
        )
        assert set(collect_sorted_tuples(report_df)) == {
            *empty_stage_rows,
            ("migrate_employees", 4, 0, 0, 0),
            ("relink_employees", 4, 0, 0, 0),
        }
        assert self.loaded(spark, tmp_path) == [(2, "A"), (3, "B"), (4, "C"), (5, "D")]
        assert "rejects/migrate_employees" not in TableStore(spark, tmp_path).tables()

    def test_quarantine_mode_loads_valid_rows_with_contiguous_ids(
        self, spark, tables, tmp_path
    ):
        settings = Settings(
            rules={"migrate_employees": NAME_REQUIRED}, on_error="quarantine"
        )
        migrate_all(spark, self.staff(tables, ""), tmp_path, settings, WORKFORCE_STAGES)
        assert self.loaded(spark, tmp_path) == [(2, "A"), (3, "B"), (4, "D")]


def test_rejected_department_aborts_stage_and_stops_run(spark, tables, tmp_path):
    source_dir = tables(
        res_company=[{"id": 1, "name": " "}],
        res_partner=[{"id": 1, "name": "Firm"}],
        hr_job=make_rows("id name company_id", (1, "Clerk", 1), (2, None, 2)),
        hr_department=make_rows("id name", (5, "Sales"), (7, ""), (6, None)),
        hr_employee=[{"id": 2, "company_id": 1}],
    )
    stage_results = list(
        map(tuple, stop_on_refused_setup(spark, source_dir, tmp_path).collect())
    )
    assert stage_results[:4] == [
        ("migrate_company", "passed_over", 0, 1, 1),
        ("migrate_company_partner", "done", 1, 0, None),
        ("migrate_jobs", "done", 1, 0, None),
        ("migrate_departments", "failed", 0, 2, 6),
    ]
    assert [row[1:] for row in stage_results[4:]] == [("not_tried", 0, 0, None)] * 9
    target = Migration.under_way(spark, source_dir, tmp_path).target
    assert collect_sorted_tuples(
        target.records().filter("old_id IS NOT NULL"), "model", "old_id"
    ) == [(JOB, 1)]
    assert (
        not target.is_complete("migrate_departments")
        and not (tmp_path / EMPLOYEE).exists()
    )


def test_migrates_no_employees_without_companies(spark, tables):
    source_dir = tables(
        hr_department=[{"id": 5}], hr_employee=[{"id": 8, "company_id": 1}]
    )
    assert migrate_every_company(spark, source_dir).isEmpty()


def test_each_company_partition_has_own_copy_of_shared_departments(
    spark, tables, tmp_path
):
    source_dir = tables(
        res_company=[{"id": 1}, {"id": 2}],
        hr_department=make_rows(
            "id company_id parent_id manager_id",
            (5, 1, None, 8),
            (6, None, None, 8),
            (7, 2, 6, 9),
        ),
        hr_employee=make_rows("id company_id department_id", (8, 1, 6), (9, 2, 6)),
    )
    employees_df = migrate_every_company(spark, source_dir, tmp_path)
    assert collect_sorted_tuples(employees_df, "company_id", "id", "department_id") == [
        (1, 2, 4),
        (2, 2, 3),
    ]
    [path] = TableStore(spark, tmp_path).paths(DEPARTMENT)
    partition_df = spark.read.parquet(f"{path}/company_id=2")
    assert collect_sorted_tuples(
        partition_df, "id", "old_id", "parent_id", "manager_id"
    ) == [(3, 6, None, None), (4, 7, 3, 2)]
