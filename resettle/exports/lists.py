"""Nest child rows into per-parent arrays for APIs that expect one request per employee or contract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.children import CONTACT_FIELDS, REFEREE_FIELDS
from resettle.flows.files import join_contract_files
from resettle.functions.conversions import to_json_text
from resettle.operators.joins import lookup_join
from resettle.operators.keys import ForeignKey, MissingKeyPolicy, remap_foreign_keys
from resettle.operators.nesting import (
    nest_children,
    nest_in_pages,
    reshape_children,
    unnest_children,
)
from resettle.operators.numbering import number_rows
from resettle.operators.rules import accepted
from resettle.operators.shaping import map_fields
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import SourceLike, open_source
from resettle.targets.models import EMPLOYEE

PAGE_SIZE = 1000

DOCUMENT_LIST_SCHEMA = "array<struct<name:string,file:string>>"


def nest_emergency_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each legacy employee's named emergency contacts as a sorted array and as a JSON string.

    Use :func:`page_emergency_contacts` if an employee may have too many contacts for a single array.
    """
    nested_df = nest_children(
        _named_contacts(spark, source), "old_emp_id", CONTACT_FIELDS, "contact_list"
    )
    return nested_df.select(
        "old_emp_id",
        F.expr("bigint(size(contact_list)) AS n_contacts"),
        "contact_list",
        to_json_text(F.col("contact_list")).alias("contact_json"),
    )


def page_emergency_contacts(
    spark: SparkSession, source: SourceLike, page_size: int = PAGE_SIZE
) -> DataFrame:
    """The lists of :func:`nest_emergency_contacts` cut into pages, so that none grows with the table."""
    return nest_in_pages(
        _named_contacts(spark, source),
        "old_emp_id",
        CONTACT_FIELDS,
        "contact_list",
        page_size,
    )


def nest_contract_files(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return paginated file names and paths for each contract, with its position in the upload order."""
    legacy = open_source(spark, source)
    contract_ids_df = read_in_scope(legacy, "hr_contract", settings).selectExpr(
        "id AS source_res_id"
    )
    attachments_df = join_contract_files(legacy.table("ir_attachment"), contract_ids_df)
    files_df = map_fields(
        attachments_df,
        ["attachment_id", "name"],
        res_id="source_res_id",
        path="store_fname",
    )
    pages_df = nest_in_pages(
        files_df, "res_id", ["name", "path"], "files", page_size, ["attachment_id"]
    )
    positions_df = number_rows(
        files_df.select("res_id").distinct(), ["res_id"], "contract_position"
    )
    return lookup_join(pages_df, positions_df, "res_id", keys_like=files_df).select(
        "res_id", "page", "contract_position", "files"
    )


def reshape_reference_lists(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Build one create request per loaded employee: a sorted array of referees, each with the new employee id.

    Use :func:`page_reference_lists` if an employee may have too many referees for a single request.
    """
    change = Migration.under_way(spark, source, target_dir).change(
        "migrate_employee_references"
    )
    referees_df = accepted(change.rows).withColumnRenamed("source_key", "old_emp_id")
    return nest_children(
        referees_df, "old_emp_id", [*REFEREE_FIELDS, "employee_id"], "referees"
    )


def page_reference_lists(
    spark: SparkSession,
    source: SourceLike,
    target_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate the requests of :func:`reshape_reference_lists` to keep request sizes bounded.

    The new employee id is looked up once per page and then added to each array element.
    """
    migration = Migration.under_way(spark, source, target_dir)
    referees_df = map_fields(
        read_in_scope(migration.source, "employee_references", DEFAULT_SETTINGS),
        REFEREE_FIELDS,
        old_emp_id="empl_id",
    )
    pages_df = nest_in_pages(
        referees_df.filter("old_emp_id IS NOT NULL"),
        "old_emp_id",
        REFEREE_FIELDS,
        "referees",
        page_size,
    )
    employee_fk = ForeignKey(
        "employee_id", migration.target.crosswalk(EMPLOYEE), MissingKeyPolicy.DROP
    )
    referees_with_employee_id = reshape_children(
        F.col("referees"), REFEREE_FIELDS, {"employee_id": F.col("employee_id")}
    )
    remapped_df = remap_foreign_keys(
        pages_df.withColumn("employee_id", F.col("old_emp_id")), employee_fk
    )
    return remapped_df.select(
        "old_emp_id", "page", referees_with_employee_id.alias("referees")
    )


def unnest_document_lists(lists_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Explode per-employee JSON arrays into one row per document, with the new employee id.

    ``lists_df`` has ``emp_id`` and ``documents``, a JSON array of objects with ``name`` and ``file``.
    ``crosswalk_df`` is the employee crosswalk. Rows with no match in it are dropped before parsing.
    Malformed JSON arrays fail the job so that documents are not silently lost.
    """
    documents_df = map_fields(
        lists_df, ["documents"], old_emp_id="emp_id", employee_id="emp_id"
    )
    remapped_df = remap_foreign_keys(
        documents_df, ForeignKey("employee_id", crosswalk_df, MissingKeyPolicy.DROP)
    )
    parsed_df = remapped_df.withColumn(
        "documents",
        F.from_json("documents", DOCUMENT_LIST_SCHEMA, {"mode": "FAILFAST"}),
    )
    return unnest_children(parsed_df, "documents").select(
        "old_emp_id", "position", "employee_id", "name", "file"
    )


def _named_contacts(spark: SparkSession, source: SourceLike) -> DataFrame:
    contacts_df = read_in_scope(
        open_source(spark, source), "emergency_contacts", DEFAULT_SETTINGS
    )
    return map_fields(contacts_df, CONTACT_FIELDS, old_emp_id="contacts")
