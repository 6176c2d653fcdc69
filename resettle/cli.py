"""Command-line interface. See ``python -m resettle --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from resettle import catalog
from resettle.config import Config
from resettle.errors import MigrationError
from resettle.expiry import dead_parts, expire
from resettle.plans.migration import STAGES
from resettle.sources.database import DatabaseSource, snapshot
from resettle.sources.dump import load_dump
from resettle.sources.refresh import refresh
from resettle.sources.schemas import TABLE_SCHEMAS
from resettle.sources.tables import open_source
from resettle.store import TableStore
from resettle.targets.clients import DRY_RUN_DELIVERY
from resettle.targets.readback import read_back


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("resettle").setLevel(logging.INFO)
    try:
        options.command(options)
    except MigrationError as error:
        print(f"resettle: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "resettle", description="Move a legacy HR database and its files with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Any) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _list_jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=catalog.jobs(),
        metavar="JOB",
        help="one of those that 'jobs' lists",
    )
    run_parser.add_argument(
        "--source",
        help="folder of legacy tables; without it, the database in the settings file",
    )
    run_parser.add_argument(
        "--files",
        help="root of the legacy file store; without it, the source's filestore table",
    )
    run_parser.add_argument(
        "--target",
        help="folder of the target's tables; without it, a load is a trial run",
    )
    run_parser.add_argument(
        "--output", help="folder for the tables of an export, a quarantine or a stream"
    )
    run_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        metavar="STAGE",
        help="run only this stage",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--count-by",
        action="append",
        metavar="COLUMN",
        help="give counts instead of the result's rows",
    )
    run_parser.add_argument(
        "--save",
        help="new folder for the job's result as Parquet; without it, some rows are shown",
    )
    run_parser.add_argument("--config", help="settings file")
    run_parser.add_argument(
        "--rehearse",
        action="store_true",
        help="go through a delivery without sending anything",
    )
    run_parser.add_argument(
        "--expire",
        action="store_true",
        help="afterwards, remove what this run wrote and then replaced",
    )

    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument(
        "--config", required=True, help="settings file with a [database] section"
    )
    extract_parser.add_argument("--output", required=True, help="folder for the copy")
    extract_parser.add_argument(
        "--refresh",
        action="store_true",
        help="compare the copy with the database and fetch changes",
    )

    load_dump_parser = add_command("load-dump", _load_dump)
    load_dump_parser.add_argument("table", choices=TABLE_SCHEMAS, metavar="TABLE")
    load_dump_parser.add_argument("path", help="CSV file or folder of them")
    load_dump_parser.add_argument("--output", required=True, help="folder for the copy")

    read_back_parser = add_command("read-back", _read_back)
    read_back_parser.add_argument(
        "--config", required=True, help="settings file with an [application] section"
    )
    read_back_parser.add_argument(
        "--target", required=True, help="folder of the target's tables"
    )
    read_back_parser.add_argument(
        "--whole",
        action="store_true",
        help="fetch all records, not just those changed since last time",
    )

    add_command("compact", _compact).add_argument("folder")

    dead_parts_parser = add_command("dead-parts", _list_unreferenced_parts)
    dead_parts_parser.add_argument("folder")
    dead_parts_parser.add_argument(
        "--keep",
        type=int,
        default=0,
        metavar="N",
        help="leave out what the last N steps replaced",
    )

    show_parser = add_command("show", _show)
    show_parser.add_argument("folder")
    show_parser.add_argument("table", nargs="?")
    return parser


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    for group in catalog.GROUPS:
        print(f"{group}:")
        for name, job in catalog.jobs(group).items():
            print(f"  {name:<34}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a job."""
    config = Config.load(options.config)
    job = catalog.jobs()[options.job]
    job_kwargs = _resolve_job_arguments(job, options, config)
    if not options.source and not config.database:
        raise MigrationError(
            "give --source, or a settings file with a [database] section"
        )
    spark = _get_spark_session()
    if options.source:
        source = open_source(spark, options.source, options.files)
    else:
        source = DatabaseSource(spark, config.legacy_database(), options.files)
    result_df = job(spark, source, **job_kwargs)
    if options.count_by:
        result_df = (
            result_df.groupBy(*options.count_by).count().orderBy(*options.count_by)
        )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _print(result_df)
    if options.expire and (store_dir := options.target or options.output):
        expire(TableStore(spark, store_dir))


def _resolve_job_arguments(
    job: catalog.Job, options: argparse.Namespace, config: Config
) -> dict[str, Any]:
    """Build the job's keyword arguments from CLI options and config. Raise on options it does not support."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for flag, name in (
        ("target", "target_dir"),
        ("output", "output_dir"),
        ("stage", "stages"),
    ):
        if value := getattr(options, flag):
            if name not in parameters:
                raise MigrationError(f"{options.job} takes no --{flag}")
            job_kwargs[name] = value
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        param_type = parameters[name].annotation if name in parameters else None
        if param_type not in (int, float, str):
            raise MigrationError(f"{options.job} takes no number or text called {name}")
        try:
            job_kwargs[name] = param_type(raw_value)
        except ValueError as error:
            raise MigrationError(f"--set {name}: {error}") from error
    if "settings" in parameters:
        job_kwargs["settings"] = config.settings(parameters["settings"].default)
    if options.rehearse:
        if "delivery" not in parameters:
            raise MigrationError(f"{options.job} takes no --rehearse")
        job_kwargs["delivery"] = DRY_RUN_DELIVERY
    elif "delivery" in parameters and config.application:
        job_kwargs["delivery"] = config.target_delivery()
    elif (
        "delivery" in parameters and parameters["delivery"].default is DRY_RUN_DELIVERY
    ):
        raise MigrationError(
            "give a settings file with an [application] section, or --rehearse to send nothing"
        )
    if "pace" in parameters:
        job_kwargs["pace"] = config.pace()
    return job_kwargs


def _extract(options: argparse.Namespace) -> None:
    """Copy the legacy database's tables into a folder that can serve as --source."""
    database = Config.load(options.config).legacy_database()
    spark = _get_spark_session()
    extract_fn = refresh if options.refresh else snapshot
    extract_fn(DatabaseSource(spark, database), TableStore(spark, options.output))


def _load_dump(options: argparse.Namespace) -> None:
    """Add a table's CSV dump to a folder that can serve as --source."""
    _print(
        load_dump(
            TableStore(_get_spark_session(), options.output),
            options.path,
            options.table,
        )
        .groupBy("malformed")
        .count()
    )


def _read_back(options: argparse.Namespace) -> None:
    """Fetch the keys and links of a running application's records into a target folder."""
    delivery = Config.load(options.config).target_delivery()
    _print(
        read_back(
            TableStore(_get_spark_session(), options.target), delivery, options.whole
        )
        .groupBy("model")
        .count()
    )


def _compact(options: argparse.Namespace) -> None:
    """Merge all patches and deletions into their tables so that any Parquet reader can read them."""
    store = TableStore(_get_spark_session(), options.folder)
    for table in store.tables():
        store.compact(table)


def _list_unreferenced_parts(options: argparse.Namespace) -> None:
    """List the size in bytes and the path of each subfolder that no table references."""
    for part in dead_parts(
        TableStore(_get_spark_session(), options.folder), options.keep
    ):
        print(part.n_bytes, part.path, sep="\t")


def _show(options: argparse.Namespace) -> None:
    """List the tables in a job's output folder with their paths, or preview one table."""
    store = TableStore(_get_spark_session(), options.folder)
    if options.table:
        _print(store.read(options.table))
    else:
        for table in store.tables():
            print(table, *store.paths(table), sep="\t")


def _print(df: DataFrame) -> None:
    df.show(50, truncate=40)


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("resettle").getOrCreate()
