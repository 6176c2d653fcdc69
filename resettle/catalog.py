"""Job discovery and lookup by name for the CLI."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

GROUPS = ("plans", "audits", "exports", "streaming", "analysis", "previews")


def jobs(*groups: str) -> dict[str, Job]:
    """Discover the jobs in the given subpackages (all by default), keyed by name.

    A job is a public function whose first two parameters are ``(spark, source)``.
    """
    jobs_by_name = {}
    for group in groups or GROUPS:
        package = importlib.import_module(f"resettle.{group}")
        for module_info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{module_info.name}")
            for name, member in vars(module).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module.__name__
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "source"]:
                    jobs_by_name[name] = member
    return jobs_by_name


def sql_for(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job under the default settings, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
