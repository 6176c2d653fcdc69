"""Export the file store as a bucketed table or base64 payloads, and plan upload batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.flows.files import is_contract_file
from resettle.functions.encoding import (
    LINE_BYTES,
    base64_flat,
    base64_lines,
    base64_lines_length,
)
from resettle.operators.numbering import add_exclusive_prefix_sum
from resettle.sources.tables import SourceLike, open_source
from resettle.store import TableStore

BATCH_CHARACTERS = 65_536


def export_payloads(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Write and return every file in the target's two base64 formats: unwrapped ``flat`` and line-wrapped ``mime``."""
    content = F.col("content")
    encoded_df = (
        open_source(spark, source)
        .files()
        .read_all()
        .select(
            "store_fname",
            F.expr("bigint(length(content)) AS n_bytes"),
            base64_flat(content).alias("flat"),
            base64_lines(content).alias("mime"),
        )
    )
    with TableStore(spark, output_dir).step("export_payloads") as step:
        return step.replace("payloads", encoded_df)


def export_payload_pieces(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    lines: int = 1024,
) -> DataFrame:
    """Write and return both base64 formats in chunks, so no task has to load a whole file from a directory.

    The chunk size is ``lines`` * 57 bytes, so full chunks need no padding and end at a line break. In
    either format, concatenating a file's chunks in order gives exactly the encoding of the whole file.
    """
    chunks_df = open_source(spark, source).files().read_pieces(lines * LINE_BYTES)
    content = F.col("content")
    encoded_df = chunks_df.withColumns(
        {"flat": base64_flat(content), "mime": base64_lines(content)}
    ).drop("content")
    with TableStore(spark, output_dir).step("export_payload_pieces") as step:
        return step.replace("payload_pieces", encoded_df)


def pack_filestore(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Copy the file store into a bucketed table so that later jobs can join file content without shuffling it.

    Pass ``output_dir`` to those jobs as the file store root. To verify the copy, returns the size and
    SHA-1 of each attachment's copied content; both are null if the file is missing.
    """
    legacy = open_source(spark, source)
    attachments_df = legacy.table("ir_attachment").selectExpr(
        "id AS attachment_id", "store_fname"
    )
    content_df = (
        legacy.files()
        .pack_into(TableStore(spark, output_dir), attachments_df)
        .with_content(attachments_df)
    )
    return content_df.selectExpr(
        *attachments_df.columns,
        "bigint(length(content)) AS n_bytes",
        "sha1(content) AS sha1",
    )


def plan_upload_batches(
    spark: SparkSession, source: SourceLike, batch_size: int = BATCH_CHARACTERS
) -> DataFrame:
    """Assign the contract files, in load order, to batches of about ``batch_size`` encoded characters.

    Files are assigned by start offset, so they are never split and batch numbers may have gaps.
    """
    legacy = open_source(spark, source)
    attachments_df = legacy.table("ir_attachment").filter(
        is_contract_file() & F.isnotnull("res_id")
    )
    file_sizes_df = legacy.files().with_size(
        attachments_df.selectExpr("id AS attachment_id", "res_id", "store_fname")
    )
    encoded_sizes_df = file_sizes_df.filter("n_bytes IS NOT NULL").select(
        "attachment_id",
        "res_id",
        base64_lines_length(F.col("n_bytes")).alias("encoded_size"),
    )
    offsets_df = add_exclusive_prefix_sum(
        encoded_sizes_df, ["res_id", "attachment_id"], "encoded_size", "start_offset"
    )
    return offsets_df.withColumn("batch", F.expr(f"start_offset div {batch_size}"))
