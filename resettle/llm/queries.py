"""Queries that run each operator on a directory of Parquet tables and summarize the result as counts and digests.

The input tables are ``documents``, ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.llm.chat import format_chats
from resettle.llm.collocations import find_collocations, top_collocations
from resettle.llm.corpus import DOCUMENT_KEY, keyed, settle
from resettle.llm.decontamination import find_contamination
from resettle.llm.exact_dedup import group_exact_duplicates
from resettle.llm.jaccard import group_near_duplicates
from resettle.llm.line_dedup import drop_duplicate_lines
from resettle.llm.lm_scoring import score_documents
from resettle.llm.mixing import plan_curriculum
from resettle.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from resettle.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_substrings,
)
from resettle.llm.text import null_to_empty
from resettle.llm.token_counts import count_tokens
from resettle.llm.toxicity import fit_severity, grade_documents


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and remaining-text digest."""
    deduped = drop_duplicate_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of at least 400 bytes and return each document's byte counts and remaining-text digest.

    A second pass searches the remaining text for repeated passages of over 50 words, which can be under 400 bytes.
    ``n_passage_words`` counts their words, and ``has_repeat`` flags documents with either kind of repeat.
    """
    deduped = remove_repeated_substrings(read_table(spark, folder, "documents"))
    n_bytes = F.octet_length(null_to_empty("text")).cast("long")
    count_cols = [
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]
    remaining = settle(
        deduped.select("doc_id", *count_cols, F.col("kept_bytes").alias("text")),
        "kept-bytes",
    )
    join_key = F.struct(*DOCUMENT_KEY).alias("key")
    passages = find_repeated_passages(remaining).select(join_key, "n_passage_words")
    digests = keyed(
        remaining,
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("text", 256).alias("kept_sha256"),
    )
    joined = (
        digests.select(join_key, "*")
        .join(passages, "key", "left")
        .drop("key", "text_hash")
    )
    return joined.fillna(0, ["n_passage_words"]).withColumn(
        "has_repeat", F.expr("n_removed + n_passage_words > 0")
    )


def chat_formatting(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that are a prefix of another conversation."""
    return format_chats(read_table(spark, folder, "conversations"))


def lm_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with language models trained on a 6/7 split of the documents."""
    is_training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(read_table(spark, folder, "documents"), is_training).drop(
        "text_hash"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model on the labelled documents and predict each document's expected severity and toxicity flag."""
    docs = read_table(spark, folder, "documents")
    model = fit_severity(docs, read_table(spark, folder, "labels"))
    return grade_documents(docs, model).select("doc_id", "severity", "grade", "toxic")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams and summarize the matched items."""
    matches = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return group_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash", "seen_before"
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's token count and whether it exceeds ``limit``.

    Uses the tokenizer ``word_bpe_49k.json`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    counts = count_tokens(
        read_table(spark, folder, "documents"),
        _tokenizer(tokenizer_dir, "word_bpe_49k.json"),
    )
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document and its first position in the training order."""
    documents, samples = plan_curriculum(read_table(spark, folder, "documents"))
    join_key = F.struct(*DOCUMENT_KEY).alias("key")
    usage = samples.groupBy(join_key).agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    joined = (
        documents.select(join_key, "*").join(usage, "key", "left").fillna(0, ["taken"])
    )
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def collocations(spark: SparkSession, folder: str, top: int = 2000) -> DataFrame:
    """Return each language's top-scoring phrases of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` count its left and right parts, and ``n`` is the language's word count.
    """
    phrases = find_collocations(
        read_table(spark, folder, "documents"), F.coalesce("lang", F.lit("und"))
    )
    counts = "count AS a", "left_count AS l", "right_count AS r", "group_words AS n"
    return top_collocations(phrases, top).selectExpr(
        "group AS lang", "bigint(rank) AS rank", "phrase", *counts, "score"
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's token id checksum and position.

    Uses the tokenizer ``byte_bpe_50k.json`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    pieces = tokenize_into_pieces(
        read_table(spark, folder, "documents"),
        _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).drop("text_hash")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
