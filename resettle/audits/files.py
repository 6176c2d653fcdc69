"""Audit attachments and the file store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.files import is_contract_file, is_document_file, is_photo
from resettle.operators.joins import lookup_join
from resettle.operators.rules import first_match
from resettle.plans.migration import Migration
from resettle.settings import DEFAULT_SETTINGS, Settings
from resettle.sources.scope import in_scope
from resettle.sources.tables import Source, SourceLike, open_source
from resettle.targets.models import (
    ATTACHMENT,
    CONTRACT,
    DOCUMENT,
    EMPLOYEE,
    PHOTO_FIELD,
)


def audit_filestore(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile the file store with the attachment table, returning one row per file name.

    ``status`` is ``missing``, ``orphan`` (not referenced by any attachment), ``empty``, ``damaged`` (the name
    does not end in the content's SHA-1) or ``ok``. Content is reduced to a length and a checksum flag
    at read time to avoid shuffling it.
    """
    legacy = open_source(spark, source)
    contents = legacy.files().read_all()
    files = contents.selectExpr(
        "store_fname",
        "bigint(length(content)) AS n_bytes",
        "endswith(store_fname, sha1(content)) AS intact",
    )
    ref_counts = (
        legacy.table("ir_attachment")
        .filter("store_fname IS NOT NULL")
        .groupBy("store_fname", "file_size")
        .count()
    )
    file_stats = (
        ref_counts.join(files, "store_fname", "full")
        .groupBy("store_fname", "n_bytes", "intact")
        .agg(
            F.expr("coalesce(sum(count), 0) AS n_attachments"),
            F.expr("sum(if(file_size <> n_bytes, count, 0)) AS n_wrong_size"),
        )
    )
    status_rules = {
        "missing": "n_bytes IS NULL",
        "orphan": "n_attachments = 0",
        "empty": "n_bytes = 0",
        "damaged": "NOT intact",
    }
    status = first_match(status_rules, "ok").alias("status")
    return file_stats.select(
        "store_fname", "n_attachments", "n_bytes", "n_wrong_size", status
    )


def audit_attachment_coverage(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize attachment counts and recorded bytes by attachment type and expected outcome in a fresh load.

    Only ``covered`` attachments reach the target. ``no_flow`` marks types that no flow handles.
    """
    legacy = open_source(spark, source)
    attachments = legacy.table("ir_attachment").drop("name", "create_date")
    has_flow = (is_photo() | is_document_file() | is_contract_file()).eqNullSafe(True)

    handled = attachments.filter(has_flow)
    with_owners = lookup_join(
        handled, _get_file_owners(legacy, settings), ["res_model", "res_id"]
    )
    with_presence = legacy.files().with_presence(with_owners, keys_like=handled)
    outcome_rules = {
        "owner_unknown": "loaded IS NULL",
        "owner_not_loaded": "NOT loaded",
        "extra_photo": "id > first_photo_id",
        "file_missing": "NOT file_found",
    }
    group_cols = ["res_model", "res_field"]
    classified = with_presence.select(
        *group_cols, first_match(outcome_rules, "covered").alias("fate"), "file_size"
    )
    unhandled = attachments.filter(~has_flow).select(
        *group_cols, F.lit("no_flow"), "file_size"
    )
    return (
        classified.union(unhandled)
        .groupBy(*group_cols, "fate")
        .agg(
            F.expr("count(*) AS n_attachments"),
            F.expr("coalesce(sum(file_size), 0) AS recorded_bytes"),
        )
    )


def verify_migrated_files(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Decode every photo, document and contract file in the target and compare it with the legacy file.

    ``status`` is ``identical``, ``different``, or ``source_gone`` if the legacy attachment or its file
    no longer exists. Both sides are hashed at read time to avoid shuffling file content.
    """
    migration = Migration.under_way(spark, source, target_dir)
    attachments = migration.source.table("ir_attachment")

    def compute_digests(model: str, records: DataFrame, field: str) -> DataFrame:
        with_content = records.filter(F.isnotnull(field))
        return with_content.selectExpr(
            f"'{model}' AS model",
            "id",
            "attachment_id",
            f"sha1(unbase64({field})) AS digest",
        )

    target_digests = (
        compute_digests(DOCUMENT, migration.target.read(DOCUMENT), "document")
        .union(compute_digests(ATTACHMENT, migration.target.read(ATTACHMENT), "datas"))
        .union(
            compute_digests(
                EMPLOYEE,
                migration.target.photos().withColumnRenamed(
                    "source_key", "attachment_id"
                ),
                PHOTO_FIELD,
            )
        )
    )
    file_names = attachments.selectExpr("id AS attachment_id", "store_fname")
    source_digests = (
        migration.source.files()
        .read_all()
        .selectExpr("store_fname", "sha1(content) AS original")
    )
    joined = lookup_join(
        lookup_join(target_digests, file_names, "attachment_id"),
        source_digests,
        "store_fname",
    )
    status = first_match(
        {"source_gone": "original IS NULL", "identical": "digest = original"},
        "different",
    )
    return joined.select("model", "id", "attachment_id", status.alias("status"))


def _get_file_owners(legacy: Source, settings: Settings) -> DataFrame:
    """Return every record that can own a migrated file, with a ``loaded`` flag and each employee's first photo id."""

    def read_owners(
        model: str, table: str, employee_col: str, scope_filter: Column
    ) -> DataFrame:
        df = legacy.table(table).withColumn("wanted", scope_filter.eqNullSafe(True))
        return df.selectExpr(
            f"'{model}' AS res_model",
            "id AS res_id",
            f"{employee_col} AS employee_id",
            "wanted",
        )

    employees = read_owners(
        EMPLOYEE, "hr_employee", "id", in_scope("hr_employee", settings)
    )
    documents = read_owners(DOCUMENT, "employee_document", "emp_id", F.lit(True))
    contracts = read_owners(
        CONTRACT, "hr_contract", "employee_id", in_scope("hr_contract", settings)
    )

    employee_scope = employees.selectExpr("employee_id", "wanted AS employee_wanted")
    child_records = lookup_join(
        documents.union(contracts), employee_scope, "employee_id"
    ).selectExpr(
        "res_model",
        "res_id",
        "wanted AND employee_wanted <=> true AS loaded",
        "bigint(NULL) AS first_photo_id",
    )
    first_photos = (
        legacy.table("ir_attachment")
        .filter(is_photo())
        .groupBy("res_id")
        .agg(F.expr("min(id) AS photo_id"))
    )
    employee_photos = employees.join(first_photos, "res_id", "left")
    return child_records.union(
        employee_photos.select("res_model", "res_id", "wanted", "photo_id")
    )
