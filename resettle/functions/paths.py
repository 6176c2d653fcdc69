"""Validate and resolve paths in the legacy file store. File names come from source data and are untrusted."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEGMENT_PATTERN = r"(?!\.\.?(?:/|\z))[\w.-]{1,200}"


def is_plain_name(name: Column) -> Column:
    """Check whether ``name`` matches the legacy naming format: ``folder/file`` in plain ASCII."""
    return F.coalesce(
        name.rlike(rf"\A{_SEGMENT_PATTERN}/{_SEGMENT_PATTERN}\z"), F.lit(False)
    )


def is_safe_relative_path(name: Column) -> Column:
    """Check whether ``name`` is a relative path with no path traversal. Any depth and non-ASCII names are allowed."""
    return F.coalesce(~name.rlike(r"\A(/|\z)|(\A|/)\.\.(/|\z)|\x00"), F.lit(False))


def blob_path(root: str, name: Column) -> Column:
    """Return the path of ``name`` under ``root``, or null if the name is null or could escape the root."""
    return F.when(
        is_safe_relative_path(name), F.concat(F.lit(root.rstrip("/") + "/"), name)
    )
