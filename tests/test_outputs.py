"""Tests for the output written by export and quarantine jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from resettle.audits.quarantine import quarantine_contracts, quarantine_employees
from resettle.exports.dossiers import export_employee_dossiers
from resettle.exports.lists import nest_contract_files, unnest_document_lists
from resettle.store import TableStore
from tests.odd_rows import TEXTS, generate_edge_case_tables
from tests.support import make_rows, collect_sorted_tuples


def test_each_contract_is_stored_as_accepted_or_rejected(spark, tables, tmp_path):
    source_tables = generate_edge_case_tables(seed=5)
    quarantine_contracts(spark, tables(**source_tables), tmp_path)
    store = TableStore(spark, tmp_path)
    accepted = collect_sorted_tuples(store.read("accepted/quarantine_contracts"), "id")
    rejected = collect_sorted_tuples(
        store.read("rejects/quarantine_contracts"), "source_key"
    )
    assert accepted and rejected
    assert sorted(accepted + rejected) == sorted(
        (contract["id"],) for contract in source_tables["hr_contract"]
    )


def test_first_matching_custom_rule_sets_reject_reason(spark, tables, tmp_path):
    employees = make_rows(
        "id children gender",
        (2, -1, None),
        (3, 0, None),
        (4, None, "other"),
        company_id=1,
    )
    rules = {"negative": F.col("children") < 0, "no_gender": "gender IS NULL"}
    quarantine_employees(spark, tables(hr_employee=employees), tmp_path, rules=rules)
    store = TableStore(spark, tmp_path)
    assert collect_sorted_tuples(
        store.read("accepted/quarantine_employees"), "id", "gender"
    ) == [(4, "other")]
    assert collect_sorted_tuples(store.read("rejects/quarantine_employees")) == [
        ("quarantine_employees", 2, "negative"),
        ("quarantine_employees", 3, "no_gender"),
    ]


def test_dossier_is_written_as_one_json_line_including_null_fields(
    spark, tables, tmp_path
):
    employees = [{"id": 2, "company_id": 1, "name": "A\nB"}]
    source_dir = tables(
        hr_employee=employees, employee_document=[{"id": 7, "emp_id": 2}]
    )
    export_employee_dossiers(spark, source_dir, tmp_path)
    [path] = TableStore(spark, tmp_path).paths("dossiers")
    [line] = [
        line
        for file in Path(path).glob("part-*.json")
        for line in file.read_text().splitlines()
    ]
    assert json.loads(line) == {
        "old_id": 2,
        "name": "A\nB",
        "department_name": None,
        "job_name": None,
        "manager_name": None,
        "contracts": [],
        "documents": [{"id": 7, "file_name": None}],
        "n_contacts": 0,
        "n_references": 0,
    }


def test_contract_with_many_files_is_paginated(spark, as_if_large, tables):
    files = [(n, 7 if n else 9, str(n)) for n in range(2002)]
    source_dir = tables(
        hr_contract=make_rows("id company_id", (7, 1), (8, 1), (9, 1)),
        ir_attachment=make_rows("id res_id name", *files, res_model="hr.contract"),
    )
    nested_df = nest_contract_files(spark, source_dir)
    pages_df = nested_df.selectExpr(
        "res_id", "page", "contract_position", "size(files)", "files[0].name"
    )
    assert collect_sorted_tuples(pages_df) == [
        (7, 1, 1, 1000, "1"),
        (7, 2, 1, 1000, "1001"),
        (7, 3, 1, 1, "2001"),
        (9, 1, 2, 1, "0"),
    ]


class TestDocumentLists:
    def flatten(self, spark, document_lists):
        employees_df = spark.createDataFrame(
            [(1, 10), (2, 20)], "old_id bigint, new_id bigint"
        )
        return collect_sorted_tuples(
            unnest_document_lists(
                spark.createDataFrame(
                    document_lists, "emp_id bigint, documents string"
                ),
                employees_df,
            )
        )

    def test_preserves_element_order_and_text(self, spark):
        names = [*TEXTS, None, None]
        documents_json = json.dumps([{"name": name, "file": None} for name in names])
        rows = self.flatten(
            spark,
            [
                (1, documents_json),
                (2, "[]"),
                (3, documents_json),
                (None, documents_json),
            ],
        )
        assert rows == [
            (1, position, 10, name, None) for position, name in enumerate(names, 1)
        ]

    def test_malformed_json_raises_instead_of_parsing_as_empty_list(self, spark):
        # The JSON is intentionally truncated.
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            self.flatten(spark, [(1, '[{"name": "a"')])
