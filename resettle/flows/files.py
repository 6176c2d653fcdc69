"""Migration flows for photos, employee documents and contract files, which make up nearly all the data volume.

Owners, ids and rejects are resolved on narrow metadata rows. File content is read and encoded last, just
before the write.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.flows.reasons import (
    EMPLOYEE_UNMAPPED,
    EMPTY_FILE,
    FILE_MISSING,
    FILE_UNREADABLE,
    OWNER_UNMAPPED,
)
from resettle.functions.encoding import base64_flat, base64_lines
from resettle.functions.predicates import is_attached_to, has_payload, belongs_to_tenant
from resettle.operators.joins import lookup_join
from resettle.operators.rules import apply_reject_rules
from resettle.operators.shaping import first_per_key, map_fields
from resettle.settings import Settings
from resettle.sources.filestore import FileStore
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import Source
from resettle.targets.changes import Create, Update
from resettle.targets.models import (
    ATTACHMENT,
    CONTRACT,
    DOCUMENT,
    EMPLOYEE,
    PHOTO_FIELD,
)
from resettle.targets.tables import Target

_FILE_REJECT_RULES = {FILE_UNREADABLE: "unreadable", FILE_MISSING: "NOT file_found"}


def is_photo() -> Column:
    """Match attachments that are an employee's full-size photo."""
    return is_attached_to(EMPLOYEE, PHOTO_FIELD)


def is_document_file() -> Column:
    """Match attachments that store an employee document's file."""
    return is_attached_to(DOCUMENT, "name")


def is_contract_file() -> Column:
    """Match contract attachments in any field."""
    return is_attached_to(CONTRACT)


def photos(source: Source, target: Target, settings: Settings) -> Update:
    """Update each loaded employee's photo. Only the first photo is tried, and empty files are rejected."""
    files = source.files()

    def add_payload(rows: DataFrame) -> DataFrame:
        content = F.col("content")
        reject_rules = {
            FILE_UNREADABLE: "unreadable",
            FILE_MISSING: content.isNull(),
            EMPTY_FILE: ~has_payload(content),
        }
        return (
            apply_reject_rules(_with_content(rows, files), reject_rules)
            .withColumn(PHOTO_FIELD, base64_flat(content))
            .drop("content")
        )

    patch_df = lookup_first_photo(
        target.read(EMPLOYEE), source.table("ir_attachment"), "inner"
    )
    return Update(
        EMPLOYEE,
        patch_df.withColumnRenamed("attachment_id", "source_key"),
        [PHOTO_FIELD],
        add_payload,
    )


def documents(source: Source, target: Target, settings: Settings) -> Create:
    """Create one document per attachment for the company's loaded employees, keeping the legacy document's file name."""
    files = source.files()
    attachments_df = source.table("ir_attachment")
    employees_df = (
        source.table("hr_employee")
        .filter(belongs_to_tenant(settings.company_id))
        .selectExpr("id AS old_id")
    )
    owners_df = map_fields(
        employees_df.join(target.crosswalk(EMPLOYEE), "old_id", "left"),
        emp_id="old_id",
        employee_id="new_id",
    )
    joined_df = join_document_files(
        attachments_df, source.table("employee_document"), owners_df
    )
    df = joined_df.selectExpr("*", "attachment_id AS source_key")
    presence_df = files.with_presence(
        df, keys_like=attachments_df.filter(is_document_file())
    )
    validated_df = apply_reject_rules(
        presence_df, {EMPLOYEE_UNMAPPED: "employee_id IS NULL", **_FILE_REJECT_RULES}
    )
    add_payload = partial(
        _with_payload,
        files=files,
        name="document",
        encoded=base64_flat(F.col("content")),
    )
    return Create(
        DOCUMENT, validated_df, ["emp_id", "attachment_id"], add_payload=add_payload
    )


def contract_files(source: Source, target: Target, settings: Settings) -> Create:
    """Migrate the company's contract attachments, linking each to its contract's new id."""
    files = source.files()
    validated_df = validate_contract_files(
        source.table("ir_attachment"), contract_owners(source, target, settings), files
    )
    add_payload = partial(with_contract_payload, files=files)
    return Create(
        ATTACHMENT,
        validated_df,
        ["source_res_id", "attachment_id"],
        add_payload=add_payload,
    )


def lookup_first_photo(
    employees_df: DataFrame, attachments_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each target employee to its lowest-id legacy photo, returning ``(id, attachment_id, store_fname)``."""
    photos_df = map_fields(
        attachments_df.filter(is_photo()),
        ["store_fname"],
        old_id="res_id",
        attachment_id="id",
    )
    first_photo_df = first_per_key(photos_df, "old_id", "attachment_id")
    return lookup_join(
        employees_df.select("id", "old_id"), first_photo_df, "old_id", how
    ).select("id", "attachment_id", "store_fname")


def join_document_files(
    attachments_df: DataFrame, legacy_documents_df: DataFrame, owners_df: DataFrame
) -> DataFrame:
    """Inner join document attachments to ``owners_df`` on the document's ``emp_id``, returning one row per file."""
    documents_df = lookup_join(
        map_fields(legacy_documents_df, ["emp_id"], res_id="id", name="file_name"),
        owners_df,
        "emp_id",
        "inner",
    )
    df = map_fields(
        attachments_df.filter(is_document_file()),
        ["res_id", "store_fname"],
        attachment_id="id",
    )
    return lookup_join(df, documents_df, "res_id", "inner").drop("res_id")


def join_contract_files(attachments_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Inner join contract attachments to ``owners_df`` on the legacy id ``source_res_id``, returning one row per file."""
    contract_files_df = attachments_df.filter(is_contract_file())
    df = map_fields(
        contract_files_df,
        ["res_model", "name", "store_fname"],
        attachment_id="id",
        source_res_id="res_id",
    )
    return lookup_join(df, owners_df, "source_res_id", "inner")


def contract_owners(source: Source, target: Target, settings: Settings) -> DataFrame:
    """Return each company contract's legacy id as ``source_res_id`` and new id as ``res_id`` (null if unmapped)."""
    legacy_df = read_in_scope(source, "hr_contract", settings).selectExpr(
        "id AS old_id"
    )
    mapped_df = legacy_df.join(target.crosswalk(CONTRACT), "old_id", "left")
    return map_fields(mapped_df, source_res_id="old_id", res_id="new_id")


def validate_contract_files(
    attachments_df: DataFrame, owners_df: DataFrame, files: FileStore
) -> DataFrame:
    """Return the attachments of :func:`contract_owners` with a reject ``reason`` column.

    A missing file takes precedence over an unmapped contract.
    """
    df = join_contract_files(attachments_df, owners_df).selectExpr(
        "*", "attachment_id AS source_key"
    )
    presence_df = files.with_presence(
        df, keys_like=attachments_df.filter(is_contract_file())
    )
    return apply_reject_rules(
        presence_df, {**_FILE_REJECT_RULES, OWNER_UNMAPPED: "res_id IS NULL"}
    )


def with_contract_payload(rows: DataFrame, files: FileStore) -> DataFrame:
    """Add the ``datas`` (line-wrapped base64 content) and ``file_size`` columns."""
    return _with_payload(rows, files, "datas", base64_lines(F.col("content")))


def _with_payload(
    rows: DataFrame, files: FileStore, name: str, encoded: Column
) -> DataFrame:
    missing_file_error = F.raise_error(
        F.concat(F.lit("file vanished during the load: "), "store_fname")
    )
    payload = F.when(
        F.expr("content IS NULL AND reason IS NULL"), missing_file_error
    ).otherwise(encoded)
    return (
        _with_content(rows, files)
        .withColumns({name: payload, "file_size": F.length("content")})
        .drop("content")
    )


def _with_content(rows: DataFrame, files: FileStore) -> DataFrame:
    """Read file content only for rows that have not been rejected."""
    return files.with_content(
        rows.withColumn("store_fname", F.expr("if(reason IS NULL, store_fname, NULL)"))
    )
