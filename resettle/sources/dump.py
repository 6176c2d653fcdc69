"""Read CSV dumps of legacy tables."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from resettle.runtime import materialize
from resettle.sources.schemas import Columns, to_ddl, get_declared_types
from resettle.store import TableStore

# CSV dialect of database exports: a header row, quotes escaped by doubling, and line breaks inside quoted
# fields. An unquoted empty field is null, while a quoted one is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def parse_dump(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Parse a dump into its declared types, adding a ``malformed`` flag and the ``raw`` text of malformed records.

    A record is malformed if it has the wrong number of fields or a value that cannot be cast to its column's
    type. The read fails if a file's header does not match the declared columns. Multiline CSV is not
    splittable, so each file is read by one task: export large tables as multiple files.
    """
    string_schema = to_ddl({**dict.fromkeys(columns, "string"), "_broken": "string"})
    # With the default null marker, Spark reads quoted empty strings as null too.
    options = {
        **CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "_broken",
    }
    raw_records = (
        spark.read.options(multiLine=True, enforceSchema=False, **options)
        .schema(string_schema)
        .csv(path)
    )

    casts = {
        name: f"try_cast(`{name}` AS {data_type})"
        for name, data_type in columns.items()
    }
    error_conditions = [
        "_broken IS NOT NULL",
        *(f"(`{name}` IS NOT NULL AND {expr} IS NULL)" for name, expr in casts.items()),
    ]
    return raw_records.selectExpr(
        "*", f"{' OR '.join(error_conditions)} AS malformed"
    ).selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in casts.items()),
        "malformed",
        f"if(malformed, coalesce(_broken, to_json(struct({', '.join(columns)}))), NULL) AS raw",
    )


def load_dump(
    store: TableStore, path: str, table: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Write a dump's valid records to a typed table and quarantine malformed records as raw text.

    Returns all records with a ``malformed`` flag. For malformed records, every column except the first
    (the key) is set to null, since the other values are unreliable.
    """
    column_types = get_declared_types(table, columns)
    key, *other_columns = column_types
    records = materialize(parse_dump(store.spark, path, column_types), "dump")
    with store.step(f"load_dump/{table}") as step:
        step.replace(table, records.filter("NOT malformed").select(*column_types))
        step.replace(
            f"quarantine/{table}",
            records.filter("malformed").selectExpr(f"{key} AS source_key", "raw"),
        )
    return records.selectExpr(
        key,
        *(f"if(malformed, NULL, `{name}`) AS `{name}`" for name in other_columns),
        "malformed",
    )
