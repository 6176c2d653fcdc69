from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from resettle.errors import MigrationError
from resettle.runtime import materialize, get_checkpoint_dir, short_lived_scratch
from resettle.store import FOLD_EVERY, TableStore
from tests.support import collect_sorted_tuples


def test_tables_and_step_metadata_persist_after_reopening(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.step("first") as step:
        step.append("grown", spark.range(2))
        step.replace("renewed", spark.range(2))
        step.facts["answer"] = 42
    with store.step("second") as step:
        step.append("grown", spark.range(5, 6))
        step.replace("renewed", store.read("renewed").selectExpr("id + 10 AS id"))

    reopened = TableStore(spark, tmp_path)
    assert collect_sorted_tuples(reopened.read("grown")) == [(0,), (1,), (5,)]
    assert collect_sorted_tuples(spark.read.parquet(*reopened.paths("renewed"))) == [
        (10,),
        (11,),
    ]
    assert reopened.facts("first") == {"answer": 42}
    assert len(list((tmp_path / "renewed").iterdir())) == 2


def test_failed_step_commits_nothing(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    with store.step("first") as step:
        step.replace("table", spark.range(1))
    with pytest.raises(InterruptedError), store.step("second") as step:
        step.replace("table", spark.range(7, 9))
        step.append("other", spark.range(3))
        raise InterruptedError

    for reader in store, TableStore(spark, tmp_path):
        assert not reader.finished("second")
        assert reader.tables() == ["table"]
        assert collect_sorted_tuples(reader.read("table")) == [(0,)]


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.note("mine")
    with pytest.raises(FileExistsError):
        second_writer.note("theirs")
    assert not TableStore(spark, tmp_path).finished("theirs")


def test_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    assert store.read("nothing", if_absent="id bigint").dtypes == [("id", "bigint")]
    with pytest.raises(MigrationError, match="no table nothing"):
        store.read("nothing")


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )


def test_scoped_scratch_tables_are_deleted_on_context_exit(spark):
    retained_df = materialize(spark.range(1), "lasting")
    with short_lived_scratch(spark):
        path = Path(urlsplit(materialize(spark.range(1), "brief").inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists() and retained_df.count() == 1


def test_log_compaction_loses_no_data(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    for n in range(FOLD_EVERY + 1):
        with store.step(f"write {n}") as step:
            step.append_to_log(
                "log",
                spark.range(n, n + 1, 1, 1),
                lambda df: df.selectExpr("sum(id) AS id"),
            )
    assert collect_sorted_tuples(TableStore(spark, tmp_path).read("log")) == [
        (FOLD_EVERY,),
        (sum(range(FOLD_EVERY)),),
    ]


def create_fake_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_required_unless_session_is_local(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert (
        get_checkpoint_dir(
            create_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert (
        Path(get_checkpoint_dir(create_fake_session("local[2]", {}))).parent == tmp_path
    )
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_fake_session("yarn", {}))
