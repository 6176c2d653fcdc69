"""Compare sketches with exact results and evaluate trained models on held-out rows."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from math import isfinite, log
from statistics import median

import pyarrow.parquet as pq
import pytest

from resettle.analysis import matching
from resettle.analysis.matching import match_hand_entered_employees
from resettle.analysis.wages import flag_wage_outliers
from resettle.audits.sizing import (
    approx_file_size_quantiles,
    approx_hot_owners,
    approx_key_counts,
)
from tests.odd_rows import generate_edge_case_tables
from tests.support import make_rows, run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample", "odd", "empty"])
def any_folder(request, data_dir, tables):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    request.getfixturevalue("as_if_large")
    return (
        tables(**generate_edge_case_tables(seed=6))
        if request.param == "odd"
        else tables()
    )


def read(source_dir, table):
    return pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()


class TestSketches:
    def test_approx_distinct_counts_are_within_tolerance(self, spark, any_folder):
        exact_counts = run_sql(
            any_folder,
            """SELECT res_model, count(*) AS n, count(DISTINCT res_id) AS n_owners,
                      count(DISTINCT store_fname) AS n_files
               FROM ir_attachment GROUP BY res_model""",
        ).to_pylist()
        estimates = {
            row.res_model: row for row in approx_key_counts(spark, any_folder).collect()
        }
        assert len(estimates) == len(exact_counts)
        for expected in exact_counts:
            estimate = estimates[expected["res_model"]]
            assert estimate.n_attachments == expected["n"]
            for column in "n_owners", "n_files":
                assert estimate[column] == pytest.approx(expected[column], rel=0.03)

    def test_distinct_counts_include_empty_strings_and_exclude_nulls(
        self, spark, tables
    ):
        source_dir = tables(ir_attachment=[{"id": 1, "store_fname": ""}])
        assert collect_sorted_tuples(approx_key_counts(spark, source_dir)) == [
            (None, 1, 0, 1)
        ]

    def test_quantiles_are_observed_sizes_within_rank_tolerance(
        self, spark, any_folder
    ):
        sizes_by_model = defaultdict(list)
        for attachment in read(any_folder, "ir_attachment"):
            if attachment["file_size"] is not None:
                sizes_by_model[attachment["res_model"]].append(attachment["file_size"])
        for row in approx_file_size_quantiles(spark, any_folder).collect():
            sizes = sorted(sizes_by_model.pop(row.res_model))
            assert (row.n_sizes, row.max_size) == (len(sizes), sizes[-1])
            tolerance = 0.002 * len(sizes) + 1
            for quantile, size in (0.5, row.p50), (0.9, row.p90), (0.99, row.p99):
                assert size in sizes
                assert (
                    bisect_left(sizes, size) + 1 - tolerance
                    <= quantile * len(sizes)
                    <= bisect_right(sizes, size) + tolerance
                )
        assert not sizes_by_model

    def test_detects_hot_owner_at_exact_one_percent_threshold(self, spark, tables):
        owners = [-7] * 100 + [-8] * 99 + list(range(9801))
        random.Random(0).shuffle(owners)
        source_dir = tables(
            ir_attachment=make_rows(
                "id res_id", *enumerate(owners), res_model="hr.leave"
            )
        )
        assert collect_sorted_tuples(approx_hot_owners(spark, source_dir)) == [
            ("hr.leave", -7, 100)
        ]


class TestWages:
    def contracts(self, held_out_factor=1):
        """Yield contracts with wages based on job level, structure and 3% annual growth. IDs 1 and 2 are off by 100x."""
        rng = random.Random(0)
        for n in range(1, 1001):
            job = rng.randrange(20)
            structure = rng.choice([1, 2, None])
            year = rng.randrange(2010, 2024)
            wage = (
                1000
                * 1.15**job
                * {1: 1, 2: 2.5, None: 0.6}[structure]
                * 1.03 ** (year - 2010)
            )
            wage *= {1: 100, 2: 0.01}.get(n, 1) * (held_out_factor if n % 5 == 0 else 1)
            features = {
                "job_id": job,
                "structure_type_id": structure,
                "date_start": date(year, 1, 1),
            }
            yield {"id": n, "wage": Decimal(f"{wage:.2f}"), **features}

    def held_out_errors(self, spark, source_dir):
        """Return the held-out median absolute log errors of the per-job median baseline and the model."""
        contracts = {
            row["id"]: row
            for row in read(source_dir, "hr_contract")
            if (row["wage"] or 0) > 0
        }
        wages_by_job = defaultdict(list)
        for row in contracts.values():
            for job in {row["job_id"], None} if row["id"] % 5 else ():
                wages_by_job[job].append(float(row["wage"]))
        held_out = flag_wage_outliers(spark, source_dir).filter("held_out").collect()
        baselines = [
            median(wages_by_job.get(contracts[row.id]["job_id"], wages_by_job[None]))
            for row in held_out
        ]
        baseline_error = median(
            abs(log(float(row.wage) / baseline))
            for row, baseline in zip(held_out, baselines)
        )
        return baseline_error, median(
            abs(log(float(row.wage) / row.expected_wage)) for row in held_out
        )

    def test_model_outperforms_job_median_on_held_out_wages(self, spark, data_dir):
        baseline_error, model_error = self.held_out_errors(
            spark, str(data_dir / "sf0.01")
        )
        assert model_error < min(baseline_error / 2, 0.14)

    @pytest.mark.parametrize(("n_jobs", "noise"), [(600, 0), (600, 0.02), (2000, 0.02)])
    def test_model_is_no_worse_than_job_median_when_wage_depends_only_on_job(
        self, spark, tables, n_jobs, noise
    ):
        rng = random.Random(1)
        base_wages = [3000 * rng.lognormvariate(0, 0.8) for _ in range(n_jobs)]
        jobs = enumerate(rng.choices(range(n_jobs), k=3000))
        wages = [
            (n, job, Decimal(f"{base_wages[job] * rng.lognormvariate(0, noise):.2f}"))
            for n, job in jobs
        ]
        source_dir = tables(
            hr_contract=make_rows("id job_id wage", *wages, structure_type_id=1)
        )
        baseline_error, model_error = self.held_out_errors(spark, source_dir)
        assert model_error <= baseline_error

    def test_unit_errors_are_flagged_without_biasing_model(self, spark, tables):
        flagged_df = flag_wage_outliers(
            spark, tables(hr_contract=list(self.contracts()))
        )
        assert collect_sorted_tuples(flagged_df.filter("suspect"), "id") == [(1,), (2,)]
        assert (
            median(
                abs(log(float(row.wage) / row.expected_wage))
                for row in flagged_df.collect()
            )
            < 0.03
        )

    def test_held_out_wages_do_not_leak_into_training(self, spark, tables):
        source_dirs = (
            tables(hr_contract=list(self.contracts(factor))) for factor in (1, 1000)
        )
        original, inflated = (
            dict(
                collect_sorted_tuples(
                    flag_wage_outliers(spark, source_dir), "id", "expected_wage"
                )
            )
            for source_dir in source_dirs
        )
        assert inflated == pytest.approx(original)

    def test_expected_wage_defaults_to_one_without_training_rows(self, spark, tables):
        source_dir = tables(
            hr_contract=make_rows(
                "id wage", (5, Decimal(10)), (10, Decimal(11)), (1, Decimal(0))
            )
        )
        flagged_df = flag_wage_outliers(spark, source_dir)
        assert collect_sorted_tuples(flagged_df, "id", "expected_wage", "suspect") == [
            (5, 1, False),
            (10, 1, True),
        ]

    def test_every_positive_wage_gets_positive_finite_prediction(
        self, spark, any_folder
    ):
        predictions = dict(
            collect_sorted_tuples(
                flag_wage_outliers(spark, any_folder), "id", "expected_wage"
            )
        )
        assert predictions.keys() == {
            row["id"]
            for row in read(any_folder, "hr_contract")
            if (row["wage"] or 0) > 0
        }
        assert all(wage > 0 and isfinite(wage) for wage in predictions.values())


class TestMatching:
    def test_held_out_records_are_matched_correctly(self, spark, data_dir):
        source_dir = str(data_dir / "sf0.1")
        source_ids = {employee["id"] for employee in read(source_dir, "hr_employee")}
        old_ids = {
            row["id"]: row["old_id"]
            for row in read(source_dir, "target_records")
            if row["model"] == "hr.employee"
        }
        matches = collect_sorted_tuples(
            match_hand_entered_employees(spark, source_dir).filter("held_out"),
            "id",
            "matched_id",
        )
        mismatches = [
            key
            for key, matched_id in matches
            if matched_id != (old_ids[key] if old_ids[key] in source_ids else None)
        ]
        assert len(matches) > 1000
        assert len(mismatches) < 0.005 * len(matches)

    def test_returns_one_row_per_unlinked_or_held_out_record(self, spark, any_folder):
        employees = (
            row
            for row in read(any_folder, "target_records")
            if row["model"] == "hr.employee"
        )
        is_linked_by_id = {row["id"]: row["old_id"] is not None for row in employees}
        expected = [
            (key, is_linked)
            for key, is_linked in is_linked_by_id.items()
            if not is_linked or key % 5 == 0
        ]
        matches = collect_sorted_tuples(match_hand_entered_employees(spark, any_folder))
        assert [match[:2] for match in matches] == sorted(expected)
        assert all(
            score is None if matched_id is None else 0 <= score <= 1
            for _, _, matched_id, score in matches
        )

    def test_handles_typos_word_order_duplicate_names_and_shared_phone_numbers(
        self, spark, tables
    ):
        # These names and contact details are synthetic test data.
        source_rows = [
            (1, "Mira Dol", "mira@a.example", "111222"),
            (2, "Mira Dol", "dol@a.example", "333444"),
        ]
        source_rows += [
            (3, "Зоя Кер", None, None),
            *((n, f"Clerk {n * 7919}", None, "100 100") for n in range(10, 600)),
        ]
        target_rows = [
            (1, None, "DOL  mira", "dol@a.exmaple", None),
            (2, None, "Mirra Dol", None, "(111) 222"),
            (3, None, "Зоя Керр", "N/A", ""),
            (4, None, "Someone Else", "else@b.example", "100-100"),
            (5, 3, "Mira Dol", "mira@a.example", None),
        ]
        source_dir = tables(
            hr_employee=make_rows("id name work_email work_phone", *source_rows),
            target_records=make_rows(
                "id old_id name email phone", *target_rows, model="hr.employee"
            ),
        )
        matches = collect_sorted_tuples(
            match_hand_entered_employees(spark, source_dir), "id", "matched_id"
        )
        assert matches == [(1, 2), (2, 1), (3, 3), (4, None), (5, 1)]

    def test_handles_short_values_and_typos_that_collide_with_other_employees(
        self, spark, tables
    ):
        # These names and phone numbers are synthetic test data.
        source_rows = [
            (1, "Lee", "700"),
            (2, "Omar", None),
            (3, "Lee", "555001"),
            (4, "Kim", "555002"),
        ]
        target_rows = [(1, "Omer", None), (2, "Lee", "555002")]
        source_dir = tables(
            hr_employee=make_rows("id name work_phone", *source_rows),
            target_records=make_rows(
                "id name phone", *target_rows, model="hr.employee"
            ),
        )
        assert collect_sorted_tuples(
            match_hand_entered_employees(spark, source_dir), "id", "matched_id"
        ) == [(1, 2), (2, 3)]

    def test_matches_very_long_names(self, spark, tables):
        long_name = "".join(random.Random(0).choices("abcdefgh", k=10_000))
        source_dir = tables(
            hr_employee=make_rows("id name", (1, long_name[::-1]), (2, long_name)),
            target_records=[
                {
                    "id": 1,
                    "name": long_name[:4000] + long_name[4001:],
                    "model": "hr.employee",
                }
            ],
        )
        assert collect_sorted_tuples(
            match_hand_entered_employees(spark, source_dir), "matched_id"
        ) == [(2,)]

    def test_consecutive_phone_numbers_give_at_most_one_candidate_per_digit(
        self, spark
    ):
        employees_df = (
            spark.range(10_000)
            .selectExpr("id", "''", "''", "lpad(id, 4, '0')")
            .toDF("id", *matching.FIELDS)
        )
        candidates_df = matching._candidates(
            *[matching._normalize_fields(employees_df)] * 2
        )
        assert candidates_df.filter("id = matched_id").count() == 10_000
        assert candidates_df.groupBy("id").count().filter("count > 5").isEmpty()
