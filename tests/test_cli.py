import uuid
from pathlib import Path

import pytest

from resettle import catalog
from resettle.cli import main
from resettle.config import Config
from resettle.errors import MigrationError
from resettle.settings import DEFAULT_SETTINGS
from resettle.sources.schemas import DATABASE_TABLES
from resettle.sources.tables import open_source
from resettle.store import TableStore
from tests.support import make_rows, collect_sorted_tuples

EXAMPLE = Path(__file__).parent.parent / "example.toml"

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_jobs_command_lists_all_jobs(capsys):
    assert run("jobs") == 0
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


def test_load_dump_run_stage_and_show_table_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "jobs.csv").write_text("id,name,company_id\n7,Clerk,4\n8,Cook,1\n")
    (tmp_path / "settings.toml").write_text("[migration]\ncompany_id = 4\n")
    assert (
        run(
            "load-dump",
            "hr_job",
            tmp_path / "jobs.csv",
            "--output",
            tmp_path / "legacy",
        )
        == 0
    )
    path_args = (
        "--source",
        tmp_path / "legacy",
        "--target",
        tmp_path / "target",
        "--save",
        tmp_path / "report",
    )
    assert (
        run(
            "run",
            "migrate_all",
            "--stage",
            "migrate_jobs",
            "--config",
            tmp_path / "settings.toml",
            *path_args,
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "report"))) == [
        ("migrate_jobs", 1, 0, 0, 0)
    ]

    capsys.readouterr()
    assert (
        run("show", tmp_path / "target")
        == run("show", tmp_path / "target", "hr.job")
        == 0
    )
    output = capsys.readouterr().out
    assert "report" in output and "Clerk" in output and "Cook" not in output


def test_job_reads_directly_from_database(spark, tmp_path, capsys):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    spark.sql("SELECT 7L AS id, 'Clerk' AS name, 1L AS company_id").write.jdbc(
        url, "hr_job"
    )
    (tmp_path / "settings.toml").write_text(f'[database]\nurl = "{url}"\n')
    assert run("run", "jobs_in_scope", "--config", tmp_path / "settings.toml") == 0
    assert "Clerk" in capsys.readouterr().out


def test_extract_output_can_be_used_as_source(spark, tables, tmp_path, capsys):
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    source = open_source(spark, tables(hr_job=[{"id": 7, "name": "Clerk"}]))
    for table in DATABASE_TABLES:
        source.table(table).write.jdbc(url, table)
    (tmp_path / "settings.toml").write_text(f'[database]\nurl = "{url}"\n')
    assert (
        run(
            "extract",
            "--config",
            tmp_path / "settings.toml",
            "--output",
            tmp_path / "copy",
        )
        == 0
    )
    assert run("run", "jobs_in_scope", "--source", tmp_path / "copy") == 0
    assert "Clerk" in capsys.readouterr().out


def test_set_option_overrides_job_parameter(spark, tables, tmp_path):
    source_dir = tables(
        emergency_contacts=make_rows("contacts name", (1, "a"), (1, "b"))
    )
    output_dir = str(tmp_path / "pages")
    assert (
        run(
            "run",
            "page_emergency_contacts",
            "--source",
            source_dir,
            "--set",
            "page_size=1",
            "--save",
            output_dir,
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 2


def test_count_by_option_prints_grouped_counts(tables, capsys):
    source_dir = tables(hr_job=[{"id": n, "company_id": 2} for n in range(123)])
    assert (
        run(
            "run",
            "list_rows_not_loaded",
            "--source",
            source_dir,
            "--count-by",
            "reason",
        )
        == 0
    )
    assert "|other_company|  123|" in capsys.readouterr().out


def test_invalid_source_dir_reports_missing_table(tmp_path, capsys):
    assert run("run", "jobs_in_scope", "--source", tmp_path) == 1
    assert "has no table hr_job" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["audit_filestore", "--target", "somewhere"], "takes no --target"),
        (["audit_filestore", "--set", "speed=9"], "no number or text called speed"),
        (["plan_upload_batches", "--set", "batch_size=large"], "--set batch_size"),
        (["migrate_company", "--config", "nowhere.toml"], "cannot read nowhere.toml"),
        (["migrate_to_live_target"], "or --rehearse"),
        (["migrate_jobs", "--rehearse"], "takes no --rehearse"),
        (["withdraw_employees"], "say which employees"),
        (["migrate_company"], "no legacy company with id 1"),
    ],
)
def test_user_errors_print_message_and_exit_with_status_1(
    tables, capsys, arguments, message
):
    assert run("run", *arguments, "--source", tables()) == 1
    assert message in capsys.readouterr().err


def test_example_config_is_valid_and_reads_passwords_from_environment(monkeypatch):
    config = Config.load(EXAMPLE)
    monkeypatch.delenv("LEGACY_PASSWORD", raising=False)
    with pytest.raises(MigrationError, match="LEGACY_PASSWORD"):
        config.legacy_database()
    # Both passwords are dummy test values.
    monkeypatch.setenv("LEGACY_PASSWORD", "one")
    monkeypatch.setenv("TARGET_PASSWORD", "two")
    assert config.legacy_database().properties == {
        "user": "migration",
        "password": "one",
    }
    assert config.target_delivery().max_records == 500
    assert config.pace().every == "30 seconds"
    assert list(config.settings(DEFAULT_SETTINGS).rules) == ["migrate_employees"]


@pytest.mark.parametrize(
    "text",
    ["[migratoin]", "[migration]\ncompany = 1", '[migration]\non_error = "ignore"'],
)
def test_invalid_setting_raises_error(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(MigrationError):
        Config.load(tmp_path / "settings.toml").settings(DEFAULT_SETTINGS)


def test_compaction_writes_plain_parquet_and_leaves_replaced_parts_unreferenced(
    spark, tmp_path, capsys
):
    store = TableStore(spark, tmp_path)
    with store.step("load") as step:
        step.append("numbers", spark.range(100))
    with store.step("change") as step:
        step.delete("numbers", spark.range(3))
    replaced_paths = {*store.paths("numbers"), *store.paths("deletions/numbers")}

    assert (
        run("compact", tmp_path) == run("dead-parts", tmp_path, "--keep", 1) == 0
        and not capsys.readouterr().out
    )
    assert (
        spark.read.parquet(*TableStore(spark, tmp_path).paths("numbers")).count() == 97
    )
    assert run("dead-parts", tmp_path) == 0
    assert {
        line.split("\t")[1] for line in capsys.readouterr().out.splitlines()
    } == replaced_paths
