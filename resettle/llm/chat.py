"""Render chat logs as training text, dropping snapshots that are prefixes of a longer conversation.

Logs often store the whole conversation again after every turn. A rolling hash over the turns gives
each prefix of each conversation a 128-bit fingerprint. A conversation whose fingerprint matches that of a
proper prefix is such a snapshot, and an anti-join drops it. Text is shuffled only once, when grouped into pages.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resettle.llm.corpus import settle
from resettle.llm.text import null_to_empty
from resettle.operators.joins import lookup_join
from resettle.operators.numbering import number_rows_by_group

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, a newline, the text, ``closing`` and a newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1000
) -> DataFrame:
    """Render the conversations in ``(conv_id, turn, role, text)`` that are not a proper prefix of another.

    Conversations are paginated so that no value grows without bound. Returns one row per page with
    ``conv_id``, ``page`` (zero-based), ``n_turns`` (for the whole conversation), ``n_copies`` (the number of
    identical logged conversations), ``text`` and ``trained_spans``, the ``[start, end)`` character ranges
    written by the trained role, including the closing marker. Markers inside a role or text are escaped
    by inserting a space, which prevents the injection of fake turns.

    Conversations are compared by their ordered roles and full texts, not by turn numbers. Among duplicates,
    the smallest id is kept. Turns are ordered by number, nulls last, with ties broken by a content digest.
    Duplicate rows count once. A null text is treated as empty, a null role becomes the template's unknown
    role, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and empty input produces
    empty output.
    """
    logged_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        null_to_empty("text").alias("text"),
    )
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))
    logged_turns = logged_turns.withColumn(
        "place",
        F.struct(F.isnull("turn").alias("last"), "turn", digest.alias("digest")),
    )
    turn_keys = logged_turns.select("conv_id", "place").distinct()
    numbered_turns = settle(
        number_rows_by_group(turn_keys, ["conv_id"], ["place"], "position", start=0),
        "turns",
    )

    # Nearly every turn is on its conversation's first page, so this lookup table is usually tiny.
    later_pages = numbered_turns.selectExpr(
        "conv_id", "place", f"position DIV {page_turns} AS page"
    ).filter("page > 0")
    paged_turns = lookup_join(
        logged_turns, settle(later_pages, "later-pages"), ["conv_id", "place"]
    ).fillna(0, ["page"])
    # Aggregate before the join so that collect_set removes duplicate rows ahead of the shuffle.
    turns_by_page = paged_turns.groupBy("conv_id", "page").agg(
        F.collect_set(F.struct("place", "role", "text")).alias("turns")
    )
    pages = _find_maximal_conversations(numbered_turns).selectExpr(
        "*", f"explode(sequence(0L, (n_turns - 1) DIV {page_turns})) AS page"
    )
    retained_pages = pages.join(turns_by_page, ["conv_id", "page"])
    rendered = retained_pages.withColumn(
        "turns",
        F.transform(F.sort_array("turns"), lambda turn: _render_turn(turn, template)),
    )
    text = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
        ),
        "",
    )
    return rendered.withColumns(
        {"text": text, "trained_spans": _training_spans(F.col("turns"))}
    ).drop("turns")


def _find_maximal_conversations(numbered_turns: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_turns, n_copies)`` for the conversations that are not a proper prefix of another.

    A prefix's hash is the XOR of its turns' hashes, each salted with its position. It can therefore be
    computed per segment and carried forward, so no window partition holds more than a small multiple of
    the square root of a conversation's turn count.
    """
    turn_hashes = numbered_turns.select(
        "conv_id",
        "position",
        F.floor(F.sqrt("position") / 8).alias("stretch"),
        *(
            F.xxhash64(F.lit(half), "position", "place.digest").alias(half)
            for half in _HASH_HALVES
        ),
    )
    segment_hashes = turn_hashes.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("n_turns"),
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
    )
    carry_hashes = segment_hashes.select(
        "conv_id",
        "stretch",
        *(
            _exclusive_prefix_xor(half, ["conv_id"], "stretch").alias(f"carried_{half}")
            for half in _HASH_HALVES
        ),
    )
    prefix_hashes = turn_hashes.join(carry_hashes, ["conv_id", "stretch"]).select(
        F.col("position").alias("n_turns"),
        *(
            _exclusive_prefix_xor(half, ["conv_id", "stretch"], "position")
            .bitwiseXOR(F.col(f"carried_{half}"))
            .alias(half)
            for half in _HASH_HALVES
        ),
    )
    conversation_hashes = segment_hashes.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES),
    )
    fingerprint_columns = ["n_turns", *_HASH_HALVES]
    deduplicated = conversation_hashes.groupBy(*fingerprint_columns).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    # Materialize, or Spark would push the anti-join below this aggregation, where duplicate conversations cause skew.
    deduplicated = settle(deduplicated, "conversations")
    return deduplicated.join(
        prefix_hashes.distinct(), fingerprint_columns, "left_anti"
    ).select("conv_id", "n_turns", "n_copies")


def _exclusive_prefix_xor(
    column: str, partition_by: list[str], order_by: str
) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.bit_xor(column).over(running_window).bitwiseXOR(F.col(column))


def _render_turn(turn: Column, template: ChatTemplate) -> Column:
    def escape_markers(text: Column) -> Column:
        for marker in (template.opening, template.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text

    return F.struct(
        F.concat(
            F.lit(template.opening), escape_markers(turn["role"]), F.lit("\n")
        ).alias("head"),
        F.concat(escape_markers(turn["text"]), F.lit(template.closing)).alias("body"),
        (turn["role"] == template.trained_role).alias("trained"),
    )


def _training_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + 1).alias("at"),
            F.when(turn["trained"], extended_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial_value = F.expr(
        "struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return F.aggregate(turns, initial_value, accumulate_spans, lambda acc: acc["spans"])
