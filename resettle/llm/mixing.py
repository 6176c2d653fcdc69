"""Mix data sources into a single training order, using weights that vary over the course of training.

A source's schedule specifies its weight at evenly spaced points from the start of training to the end,
with linear interpolation in between. The area under the schedule is the source's overall weight, which
determines how many words it contributes. The cumulative area determines how many of those words should
have been consumed at any point. Each document spans a known range of its source's words and is scheduled
at the point where cumulative demand reaches the midpoint of that range.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.llm.corpus import (
    DOCUMENT_KEY,
    partition_groups_round_robin,
    keyed,
    join_results_deduplicated,
    settle,
    unique_column_name,
    with_struct_fields,
)
from resettle.llm.text import null_to_empty
from resettle.operators.joins import lookup_join
from resettle.operators.numbering import number_rows, add_exclusive_prefix_sum
from resettle.runtime import task_count

Schedule = Sequence[float]

# One increasing and two decreasing schedules, with overall weights of 3, 1 and 2.
DEFAULT_SCHEDULES: Sequence[Schedule] = ((2.0, 4.0), (1.5, 0.5), (2.5, 1.5))


class Curriculum(NamedTuple):
    """A data mixture plan, stored as two DataFrames that both include the document key.

    ``documents`` has one row per document: ``source``, ``size``, ``source_size`` and the source's ``target``.
    ``draws`` has one row each time a document is sampled: zero-based ``epoch``, ``size``, ``progress`` from
    0 to 1, and ``position``, the number of words that precede it in the training order.
    """

    documents: DataFrame
    draws: DataFrame


def plan_curriculum(
    docs: DataFrame,
    schedules: Sequence[Schedule] = DEFAULT_SCHEDULES,
    by_source: Mapping[str, Schedule] | None = None,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> Curriculum:
    """Plan the mixture of ``docs`` by their ``source`` column. Sizes are in words, split on ASCII whitespace.

    The budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times its size,
    and any excess is redistributed to the others. Each source cycles through its documents in a seeded
    random order. Documents are never split; the last one is the best fit for the remaining target. The
    result is independent of input order and partitioning, and any number of sources is supported.

    Text that is null or has no words has size 0 and is never sampled. Text is never truncated. A null
    source is treated as a separate source. Rows with the same id (including null) and text are deduplicated
    and assigned to the source that sorts first. Ties in progress are broken by id. Other columns are
    ignored. Empty input gives an empty plan.

    Args:
        docs: Input documents.
        schedules: Schedules assigned round-robin to the sources, sorted by name in code point order, nulls last.
        by_source: Schedule overrides, keyed by source name.
        budget: Size of the mixture, as a multiple of the total size of all documents.
        max_epochs: Maximum number of times a document may be sampled.
        seed: Random seed for the document order within each source.
    """
    by_source = by_source or {}
    all_schedules = [*schedules, *by_source.values()]
    if not schedules or any(
        len(weights) != len(all_schedules[0]) or len(weights) < 2 or min(weights) < 0
        for weights in all_schedules
    ):
        raise ValueError(
            "schedules need the same number of weights, at least two, and none may be negative"
        )
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    n_segments = len(all_schedules[0]) - 1

    word_count = F.regexp_count(
        null_to_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    doc_sizes = keyed(docs, "source", word_count.alias("size"))
    deduplicated = doc_sizes.groupBy(*DOCUMENT_KEY, "size").agg(
        F.min("source").alias("source")
    )
    sort_keys = [F.col("source"), F.xxhash64(F.lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY]
    doc_offsets = settle(
        add_exclusive_prefix_sum(deduplicated, sort_keys, "size", "before").withColumn(
            "key", F.struct("source")
        ),
        "lined-up",
    )

    sources = doc_offsets.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.min("before").alias("source_start")
    )
    sources = number_rows(sources, [F.asc_nulls_last("key.source")], "rank", start=0)
    default_schedule = F.array(*map(_schedule_literal, schedules))[
        (F.col("rank") % len(schedules)).cast("int")
    ]
    overrides = [
        F.when(F.col("key.source") == name, _schedule_literal(weights))
        for name, weights in by_source.items()
    ]
    sources = sources.withColumn("schedule", F.coalesce(*overrides, default_schedule))
    sources = _with_source_targets(
        sources.withColumn("weight", sum(_segment_areas(n_segments))),
        budget,
        max_epochs,
    )

    documents = settle(lookup_join(doc_offsets, sources, "key"), "targets")
    midpoint_area = (
        (F.col("start") + F.col("size") / 2) / F.col("target") * F.col("weight")
    )
    draws = _build_draws(documents.filter("size > 0"), max_epochs).withColumn(
        "due", midpoint_area
    )
    scheduled_draws = draws.select(
        *DOCUMENT_KEY,
        "epoch",
        "size",
        _progress_at_area(F.col("due"), n_segments).alias("progress"),
    )
    return Curriculum(
        documents.select(*DOCUMENT_KEY, "source", "size", "source_size", "target"),
        add_exclusive_prefix_sum(
            settle(scheduled_draws, "draws"),
            ["progress", *DOCUMENT_KEY, "epoch"],
            "size",
            "position",
        ),
    )


def apply_curriculum(docs: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row of ``docs`` per draw, with ``epoch``, ``progress`` and ``position``, sorted by position.

    Existing columns with these three names are replaced. All other columns are preserved.
    """
    added_cols = ["epoch", "progress", "position"]
    draws_col = unique_column_name(docs, "draws")
    partition_col = unique_column_name(docs, "part")
    draws_by_doc = curriculum.draws.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*added_cols)).alias(draws_col)
    )
    sampled_docs = with_struct_fields(
        join_results_deduplicated(docs, draws_by_doc), F.explode(draws_col), added_cols
    ).drop(draws_col)

    # Equal-width position ranges hold equal word counts, so partition bounds can be found without sampling.
    n_words = curriculum.draws.agg(F.sum("size")).first()[0] or 0
    n_partitions = task_count(docs.sparkSession)
    docs_with_partition = sampled_docs.withColumn(
        partition_col, F.expr(f"position DIV {n_words // n_partitions + 1}")
    )
    return (
        partition_groups_round_robin(docs_with_partition, partition_col, n_partitions)
        .drop(partition_col)
        .sortWithinPartitions("position")
    )


def _build_draws(documents: DataFrame, max_epochs: int) -> DataFrame:
    """Return one row per draw, with its ``epoch`` and its ``start`` offset in the words sampled from its source."""
    draws = documents.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    start = F.expr("epoch * source_size + before - source_start AS start")
    draws = draws.filter("epoch * source_size < target").select(
        "key", *DOCUMENT_KEY, "epoch", "size", start, "target", "weight", "schedule"
    )
    overflow_draws = draws.filter("start + size > target")
    filled_by_source = overflow_draws.groupBy("key").agg(F.min("start").alias("filled"))
    best_fit_key = F.struct(
        F.abs(F.col("filled") + F.col("size") - F.col("target")), "start"
    )
    candidates = lookup_join(overflow_draws, filled_by_source, "key").filter(
        "filled + size / 2 < target"
    )
    last_draws = (
        candidates.groupBy("key")
        .agg(F.min_by(F.struct(*candidates.columns), best_fit_key).alias("best"))
        .select("best.*")
    )
    return draws.filter("start + size <= target").unionByName(
        last_draws.drop("start").withColumnRenamed("filled", "start")
    )


def _schedule_literal(schedule: Schedule) -> Column:
    return F.array(*(F.lit(float(weight)) for weight in schedule))


def _segment_areas(n_segments: int) -> list[Column]:
    """Return the area under each linear segment of the ``schedule`` column."""
    weights = F.col("schedule")
    return [(weights[i] + weights[i + 1]) / (2 * n_segments) for i in range(n_segments)]


def _progress_at_area(area: Column, n_segments: int) -> Column:
    """Return the training progress, from 0 to 1, at which the cumulative area under ``schedule`` reaches ``area``."""
    segment_progress = []
    for i, segment_area in enumerate(_segment_areas(n_segments)):
        start_weight = F.col("schedule")[i]
        end_weight = F.col("schedule")[i + 1]
        # Use the form of the quadratic formula that remains valid for a constant-weight segment.
        sqrt_discriminant = F.sqrt(
            F.greatest(
                start_weight * start_weight
                + 2 * (end_weight - start_weight) * area * n_segments,
                F.lit(0.0),
            )
        )
        fraction = 2 * area * n_segments / (start_weight + sqrt_discriminant)
        segment_progress.append(
            F.when(area <= 0, 0.0).when(area >= segment_area, 1.0).otherwise(fraction)
        )
        area = area - segment_area
    return sum(segment_progress) / n_segments


def _with_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count, proportional to its weight and capped at ``max_epochs`` epochs.

    Each iteration redistributes the remaining budget among uncapped sources, until no more reach their cap.
    """
    cap = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    prev_n_capped = -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(28, 12)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, cap.cast("double")),
            )
        words_per_weight = (budget * total_words - capped_words) / float(
            uncapped_weight
        )
        prev_n_capped = n_capped
