import random
import uuid
from contextlib import nullcontext
from datetime import date, datetime
from itertools import count, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import fs

from resettle.audits.files import audit_filestore
from resettle.errors import MigrationError, SchemaError, UnfitAmountError
from resettle.exports.payloads import export_payloads
from resettle.plans import stages
from resettle.previews.fields import birthplaces
from resettle.sources.dump import load_dump
from resettle.sources.filestore import (
    DirectoryFileStore,
    PackedFileStore,
    scan_filestore,
)
from resettle.sources.tables import open_source
from resettle.store import TableStore
from tests.odd_rows import TEXTS
from tests.support import (
    LARGE_DATA_CONF,
    arrow_table,
    to_multiset,
    largest_partition_fraction,
    make_rows,
    session_settings,
    collect_sorted_tuples,
    unpack_files,
)


class TestDeclaredSchemas:
    def test_reports_missing_and_mistyped_columns(self, spark, tmp_path):
        pq.write_table(
            pa.table({"id": ["1"], "name": ["Clerk"]}), tmp_path / "hr_job.parquet"
        )
        with pytest.raises(
            SchemaError, match="hr_job: id is string, not bigint; company_id is absent"
        ):
            open_source(spark, tmp_path).table("hr_job")

    def test_resolves_columns_by_name_and_widens_types(self, spark, tmp_path):
        columns = {
            "extra": [0],
            "company_id": pa.array([3], pa.int32()),
            "name": ["Clerk"],
            "id": [7],
        }
        pq.write_table(pa.table(columns), tmp_path / "hr_job.parquet")
        jobs_df = open_source(spark, tmp_path).table("hr_job")
        assert jobs_df.dtypes == [
            ("id", "bigint"),
            ("name", "string"),
            ("company_id", "bigint"),
        ]
        assert collect_sorted_tuples(jobs_df) == [(7, "Clerk", 3)]

    def test_float_wage_rounds_half_to_even(self, spark, tables):
        source_dir = tables(
            target_records=[{"model": "hr.employee", "id": 5, "old_id": 2}]
        )
        contracts = arrow_table(
            "hr_contract", [{"id": 1, "company_id": 1, "employee_id": 2}]
        )
        pq.write_table(
            contracts.drop_columns("wage").append_column("wage", [[2.5]]),
            f"{source_dir}/hr_contract.parquet",
        )
        assert stages.migrate_contracts(spark, source_dir).first().wage == 2

    @pytest.mark.parametrize("allowance", ["-12", "2147483648", "plenty"])
    def test_booleans_and_integer_strings_are_cast_to_amounts(
        self, spark, tables, allowance
    ):
        source_dir = tables(
            target_records=[{"model": "hr.employee", "id": 5, "old_id": 2}]
        )
        contracts = arrow_table(
            "hr_contract", [{"id": 1, "company_id": 1, "employee_id": 2}]
        )
        amounts = {
            "transportation": True,
            "second_shift": False,
            "site_lunch_allowance": allowance,
        }
        for name, value in amounts.items():
            contracts = contracts.drop_columns(name).append_column(name, [[value]])
        pq.write_table(contracts, f"{source_dir}/hr_contract.parquet")
        with nullcontext() if allowance == "-12" else pytest.raises(UnfitAmountError):
            assert collect_sorted_tuples(
                stages.migrate_contracts(spark, source_dir), *amounts
            ) == [(1, 0, -12)]

    def test_non_string_place_of_birth_is_cast_to_string(self, spark, tables):
        source_dir = tables()
        employees = arrow_table("hr_employee", [{"id": 2}]).drop_columns(
            "place_of_birth"
        )
        pq.write_table(
            employees.append_column("place_of_birth", [[date(1990, 2, 3)]]),
            f"{source_dir}/hr_employee.parquet",
        )
        assert collect_sorted_tuples(birthplaces(spark, source_dir)) == [
            (2, "1990-02-03")
        ]


class TestDump:
    def write(self, tmp_path, text):
        path = tmp_path / "dump.csv"
        path.write_bytes(text.encode())
        return str(path)

    def test_arbitrary_strings_round_trip(self, spark, tmp_path):
        special_strings = [
            "".join(chars)
            for size in (1, 2, 3, 4)
            for chars in product('",\\\r\n a\0', repeat=size)
        ]
        texts = [None, *TEXTS, *special_strings, "#comment", "\\N"]
        rows = list(zip(count(), texts, random.Random(0).sample(texts, len(texts))))

        def quote_field(text):
            return "" if text is None else '"' + text.replace('"', '""') + '"'

        lines = [
            "id,name,current_address",
            *(
                f"{n},{quote_field(name)},{quote_field(address)}"
                for n, name, address in rows
            ),
        ]
        path = self.write(tmp_path, "\n".join(lines) + "\n")
        loaded_df = load_dump(
            TableStore(spark), path, "hr_employee", lines[0].split(",")
        )
        assert collect_sorted_tuples(loaded_df) == [(*row, False) for row in rows]

    def test_malformed_records_are_quarantined(self, spark, tmp_path):
        # Records with id >= 3 are intentionally malformed.
        dump = (
            "id,children,active,write_date\n1,2,t,2024-01-02 03:04:05.000006\n2,,,\n"
            "3,unknown,t,\n4,1.5,f,\n5,1\n6,1,t,,extra\n7,1,t,2024-13-01\n"
        )
        store = TableStore(spark, tmp_path / "store")
        result_df = load_dump(
            store,
            self.write(tmp_path, dump),
            "hr_employee",
            ["id", "children", "active", "write_date"],
        )
        assert collect_sorted_tuples(result_df.filter("malformed")) == [
            (n, None, None, None, True) for n in range(3, 8)
        ]
        write_date = datetime(2024, 1, 2, 3, 4, 5, 6)
        assert collect_sorted_tuples(store.read("hr_employee")) == [
            (1, 2, True, write_date),
            (2, None, None, None),
        ]
        quarantine = dict(collect_sorted_tuples(store.read("quarantine/hr_employee")))
        assert list(quarantine) == [3, 4, 5, 6, 7]
        assert "unknown" in quarantine[3]
        assert "extra" in quarantine[6]

    def test_reordered_header_raises(self, spark, tmp_path):
        with pytest.raises(Exception, match="header"):
            load_dump(
                TableStore(spark),
                self.write(tmp_path, "company_id,name,id\n1,Clerk,7\n"),
                "hr_job",
            )

    def test_loaded_dump_can_be_opened_as_source(self, spark, tmp_path):
        path = self.write(tmp_path, "id,name,company_id\n7,Clerk,1\n")
        load_dump(TableStore(spark, tmp_path / "store"), path, "hr_job")
        assert collect_sorted_tuples(
            open_source(spark, tmp_path / "store").table("hr_job")
        ) == [(7, "Clerk", 1)]


class TestFileStore:
    def test_scan_classifies_empty_hidden_missing_and_unsafe_files(
        self, spark, tmp_path
    ):
        root = tmp_path / "the store"
        (root / "ab" / "folder").mkdir(parents=True)
        (tmp_path / "outside").write_bytes(b"not to be read")
        (root / "ab" / "link").symlink_to(tmp_path / "outside")
        files = {
            "ab/.dot": b"d",
            "ab/_hidden": b"h",
            "ab/empty": b"",
            "ab/plain.gz": b"\x00\xff",
        }
        for name, content in files.items():
            (root / name).write_bytes(content)
        names = [
            *files,
            *files,
            None,
            "ab/gone",
            "ab/folder",
            "ab/link",
            "../outside",
            str(tmp_path / "outside"),
        ]
        attachments_df = spark.createDataFrame(
            [(name,) for name in names], "store_fname string"
        )
        assert collect_sorted_tuples(
            scan_filestore(attachments_df, DirectoryFileStore(spark, str(root)))
        ) == [
            ("../outside", "unsafe", None, None),
            (str(tmp_path / "outside"), "unsafe", None, None),
            ("ab/.dot", "read", 1, b"d"),
            ("ab/_hidden", "read", 1, b"h"),
            ("ab/empty", "empty", 0, b""),
            ("ab/folder", "missing", None, None),
            ("ab/gone", "missing", None, None),
            ("ab/link", "missing", None, None),
            ("ab/plain.gz", "read", 2, b"\x00\xff"),
        ]

    @pytest.mark.parametrize("remote", [False, True])
    def test_directory_and_packed_stores_return_same_results(
        self, spark, data_dir, tmp_path, monkeypatch, remote
    ):
        monkeypatch.setattr("resettle.sources.filestore._CHUNK_BYTES", 1000)
        source = open_source(spark, data_dir / "sf0.001")
        directory_store = DirectoryFileStore(
            spark, unpack_files(source.folder, tmp_path)
        )
        if remote:
            monkeypatch.setattr(
                directory_store,
                "_filesystem",
                fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem()),
            )
            monkeypatch.setattr(directory_store, "_root", tmp_path.name)
        packed_store = PackedFileStore(source.table("filestore"))
        df = source.table("ir_attachment").select("store_fname", "id", "create_date")
        for method in "with_content", "with_size", "with_presence":
            assert to_multiset(
                getattr(directory_store, method)(df).toArrow()
            ) == to_multiset(getattr(packed_store, method)(df).toArrow())
        assert to_multiset(directory_store.read_all().toArrow()) == to_multiset(
            packed_store.read_all().toArrow()
        )

    @pytest.mark.parametrize(
        "job",
        [
            stages.migrate_employee_photos,
            stages.migrate_employee_documents,
            stages.migrate_contract_attachments,
            export_payloads,
            audit_filestore,
        ],
    )
    def test_directory_and_packed_stores_match_for_unusual_filenames(
        self, spark, tables, tmp_path, job
    ):
        names = dict(
            enumerate(["ab/ok", "ab/cd/deep", "top", "ab/with space", "é/ü"], 2)
        )
        kinds = [
            ("hr.employee", "image_1920"),
            ("employee.document", "name"),
            ("hr.contract", None),
        ]
        attachments = [
            (n, *kind, *id_and_name)
            for n, (kind, id_and_name) in enumerate(product(kinds, names.items()))
        ]
        source_dir = tables(
            hr_employee=[{"id": n, "company_id": 1} for n in names],
            hr_contract=[{"id": n, "company_id": 1} for n in names],
            employee_document=[{"id": n, "emp_id": n} for n in names],
            ir_attachment=make_rows(
                "id res_model res_field res_id store_fname", *attachments
            ),
            filestore=[
                {"store_fname": name, "content": name.encode()}
                for name in names.values()
            ],
            target_records=[
                {"model": m, "id": n, "old_id": n}
                for m in ("hr.employee", "hr.contract")
                for n in names
            ],
        )
        root = unpack_files(source_dir, tmp_path / "files")
        (tmp_path / "files" / "ab" / "way out").symlink_to(tmp_path)
        directory_rows = collect_sorted_tuples(
            job(spark, open_source(spark, source_dir, root))
        )
        assert len(directory_rows) == len(
            names
        ) and directory_rows == collect_sorted_tuples(job(spark, source_dir))

    def test_permission_error_is_reported_as_unreadable_not_missing(
        self, spark, tables, tmp_path
    ):
        class PermissionDeniedFileSystem:
            def open_input_file(self, path):
                raise PermissionError(path)

        attachment = {
            "id": 1,
            "res_model": "hr.contract",
            "res_id": 2,
            "store_fname": "ab/locked",
        }
        source = open_source(
            spark,
            tables(
                hr_contract=[{"id": 2, "company_id": 1}], ir_attachment=[attachment]
            ),
        )
        file_store = DirectoryFileStore(spark, str(tmp_path))
        file_store._filesystem, source.files = (
            PermissionDeniedFileSystem(),
            lambda: file_store,
        )
        stages.migrate_contract_attachments(spark, source, tmp_path / "target")
        rejects_df = TableStore(spark, tmp_path / "target").read(
            "rejects/migrate_contract_attachments"
        )
        assert collect_sorted_tuples(rejects_df, "reason") == [("file_unreadable",)]

    @pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
    def test_heavily_referenced_file_does_not_skew_partitions(self, spark, settings):
        file_store = PackedFileStore(
            spark.range(900).selectExpr(
                "string(id) AS store_fname", "binary('x') AS content"
            )
        )
        df = spark.range(0, 900, 1, 1).selectExpr(
            "id", "string(if(id % 3 = 0, 0, id)) AS store_fname"
        )
        with session_settings(spark, settings):
            assert largest_partition_fraction(file_store.with_content(df)) < 0.2

    def test_moderately_referenced_file_is_spread_across_partitions(
        self, spark, as_if_large
    ):
        # Even a small fraction of the rows can cause skew if the file they reference is large.
        file_store = PackedFileStore(
            spark.range(20_000).selectExpr(
                "string(id) AS store_fname", "binary('x') AS content"
            )
        )
        df = spark.range(20_000).selectExpr(
            "id", "string(if(id % 100 = 0, 0, id)) AS store_fname"
        )
        partitions_df = file_store.with_content(df).selectExpr(
            "store_fname", "spark_partition_id() AS task"
        )
        assert partitions_df.filter("store_fname = '0'").distinct().count() > 4

    def test_nonexistent_root_raises_instead_of_reporting_files_missing(
        self, spark, tmp_path
    ):
        with pytest.raises(MigrationError, match="does not exist"):
            DirectoryFileStore(spark, str(tmp_path / "nowhere"))
