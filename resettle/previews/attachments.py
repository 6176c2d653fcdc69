"""Previews of attachment processing: owner lookup, file resolution and content encoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.files import (
    is_contract_file,
    is_document_file,
    is_photo,
    join_contract_files,
    join_document_files,
    lookup_first_photo,
)
from resettle.functions.encoding import base64_flat, base64_lines
from resettle.functions.paths import blob_path, is_safe_relative_path
from resettle.functions.predicates import has_payload, belongs_to_tenant
from resettle.operators.rules import apply_reject_rules, build_reject_log
from resettle.operators.shaping import first_per_key
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import read_in_scope
from resettle.sources.tables import Source, SourceLike, open_source
from resettle.targets.models import EMPLOYEE


def attachments_in_a_flow(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the attachments that are photos, document files or contract files."""
    attachments = open_source(spark, source).table("ir_attachment")
    flow_attachments = attachments.filter(
        is_photo() | is_document_file() | is_contract_file()
    )
    return flow_attachments.select(
        "id", "res_model", "res_field", "res_id", "store_fname"
    )


def unusable_attachments(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return a reject log of the flow attachments that fail validation before any lookup."""
    rules = {
        "no_owner": "res_id IS NULL",
        "no_path": "store_fname IS NULL",
        "unsafe_path": ~is_safe_relative_path(F.col("store_fname")),
    }
    attachments = attachments_in_a_flow(spark, source).withColumnRenamed(
        "id", "source_key"
    )
    return build_reject_log(apply_reject_rules(attachments, rules), "attachments")


def first_photos(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the photo with the lowest attachment id for each legacy employee."""
    photos = (
        open_source(spark, source)
        .table("ir_attachment")
        .filter(is_photo() & F.isnotnull("res_id"))
    )
    return first_per_key(photos.select("res_id", "id", "store_fname"), "res_id", "id")


def target_employee_photos(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Return each target employee with their candidate photo attachment, if any."""
    migration = Migration.under_way(spark, source, target_dir)
    return lookup_first_photo(
        migration.target.read(EMPLOYEE), migration.source.table("ir_attachment")
    )


def company_document_files(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the document attachments of the company's employees."""
    legacy = open_source(spark, source)
    employee_ids = (
        legacy.table("hr_employee")
        .filter(belongs_to_tenant(settings.company_id))
        .selectExpr("id AS emp_id")
    )
    files = join_document_files(
        legacy.table("ir_attachment"), legacy.table("employee_document"), employee_ids
    )
    return files.select("attachment_id", "emp_id", "name", "store_fname")


def company_contract_files(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the attachments of the company's contracts."""
    legacy = open_source(spark, source)
    contracts = read_in_scope(legacy, "hr_contract", settings).selectExpr(
        "id AS source_res_id"
    )
    files = join_contract_files(legacy.table("ir_attachment"), contracts)
    return files.select("attachment_id", "source_res_id", "name", "store_fname")


def attachment_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each attachment's resolved file path, or null if its file name is missing or unsafe."""
    legacy = open_source(spark, source)
    path = blob_path(legacy.files_root or "filestore", F.col("store_fname"))
    return legacy.table("ir_attachment").select("id", path.alias("path"))


def document_contents(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document attachment with its binary content, or null if the file is missing."""
    return _read_attachment_contents(open_source(spark, source), is_document_file())


def usable_photos(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the photo attachments whose file exists and is non-empty, with the size in bytes."""
    photos = _read_attachment_contents(open_source(spark, source), is_photo()).filter(
        has_payload(F.col("content"))
    )
    return photos.selectExpr("id", "store_fname", "bigint(length(content)) AS n_bytes")


def encoded_employee_files(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return photos and document files as single-line base64 payloads, or null if the file is missing."""
    files = _read_attachment_contents(
        open_source(spark, source), is_photo() | is_document_file()
    )
    return files.select("id", base64_flat(F.col("content")).alias("payload"))


def encoded_contract_files(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return contract files as line-wrapped base64 payloads, or null if the file is missing."""
    files = _read_attachment_contents(open_source(spark, source), is_contract_file())
    return files.select("id", base64_lines(F.col("content")).alias("payload"))


def _read_attachment_contents(legacy: Source, predicate: Column) -> DataFrame:
    attachments = (
        legacy.table("ir_attachment").filter(predicate).select("id", "store_fname")
    )
    return (
        legacy.files().with_content(attachments).select("id", "store_fname", "content")
    )
