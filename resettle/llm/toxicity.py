"""Toxicity scoring by ordinal regression on bag-of-words features.

A text's terms are its words and their stems (short byte prefixes), which also match unseen forms of an
insult. Each feature is the square root of a term's relative frequency, so an isolated word has little
influence. The model is fitted on a bounded sample of the labelled rows, whose feature matrix stays
distributed. It then scores any number of documents without a shuffle, adding sliding windows for long ones.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import (
    KeyIndex,
    sizes_to_parent_indices,
    ragged_range,
    iter_bounded_slices,
)
from resettle.llm.corpus import (
    join_results,
    keyed,
    settle,
    unique_column_name,
    with_struct_fields,
)
from resettle.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    misfit,
)
from resettle.llm.text import Words, alphanumeric, chunks, null_to_empty
from resettle.runtime import short_lived_scratch

_STEM_BYTES = range(4, 9)
_BLOCK_BYTES = 1 << 20

# Added to each text's word count so that a single word cannot dominate a very short text.
_LENGTH_PRIOR = 20

# Smooths each term's effect with this many pseudo-observations at the mean grade.
_TEXTS_PRIOR = 3

# Array dtypes of one feature matrix block, and the maximum number of tasks that aggregate the blocks.
_MATRIX_DTYPES = {"ranks": "<i4", "sizes": "<i4", "columns": "<i4", "values": "<f2"}
_FIT_TASKS = 4


@dataclass(frozen=True)
class SeverityModel:
    """Sorted term hashes with their weights, the grades in ascending order, and the thresholds between grades."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 256 << 20,
    penalty: float = 3e-6,
) -> SeverityModel:
    """Fit a severity model on ``docs`` joined to ``labels`` by ``doc_id``. Grade 0 is harmless; higher is worse.

    Terms that occur in at least two texts get a weight. Any number of grades is supported. Labels with no
    id, grade or matching document are ignored, and a document with several labels takes the highest.
    Identical texts are deduplicated, keeping their highest grade. With only one distinct grade the model
    always predicts that grade, and with no labels it predicts 0.

    Args:
        docs: The input documents.
        labels: ``doc_id`` and the grade column.
        grade_col: The numeric target column in ``labels``.
        max_rows: Maximum number of labelled texts to train on, sampled by hash.
        max_bytes: Sampling stops once the selected texts reach this size, which bounds the model size.
        penalty: Regularization strength for a term whose texts are one full grade from the mean. Terms
            with a smaller effect are penalized much more, so a rare insult keeps its weight while
            words that merely co-occur with insults shrink to almost zero.
    """
    with short_lived_scratch(docs.sparkSession):
        sample = _sample_training_data(
            docs,
            labels.select("doc_id", F.col(grade_col).cast("double").alias("grade")),
            max_rows,
            max_bytes,
        )
        grades, grade_counts = np.array(
            sorted(sample.groupBy("grade").count().collect()) or [(0.0, 0)]
        ).T
        if len(grades) == 1:
            return SeverityModel(
                np.zeros(0, np.uint64), np.zeros(0), grades, np.zeros(0)
            )
        terms, effects = _build_vocabulary(
            sample, np.average(grades, weights=grade_counts)
        )
        matrix = _build_feature_matrix(sample, terms, grades)

        def evaluate_objective(weights: np.ndarray, gaps: np.ndarray) -> np.ndarray:
            return _sum_over_blocks(matrix, misfit, weights.astype(np.float32), gaps)

        sum_squares = _sum_over_blocks(
            matrix,
            lambda features, _, n: np.bincount(features.columns, features.values**2, n),
            len(terms),
        )
        weights, thresholds = fit_ordinal(
            evaluate_objective,
            grade_counts,
            sum_squares,
            penalty / effects.clip(min=1e-6) ** 4,
        )
    return SeverityModel(terms, weights, grades, thresholds)


def grade_documents(
    docs: DataFrame, model: SeverityModel, window_words: int = 256
) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic`` (``grade > 0``) to ``docs``.

    Each text takes the highest score of its full content and its half-overlapping windows of ``window_words``,
    so clean text cannot dilute a toxic passage. ``worst_from`` and ``worst_words`` locate that span, in words.

    Rows are scored on text alone, so null and duplicate ids have no effect. Null text is treated as empty
    and graded by the thresholds only. A probability of exactly 0.5 gives the lower grade, and ties between
    windows resolve to the first. Other columns pass through unless they share a name with an output
    column. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    output_fields = {
        "severity": "double",
        "grade": "double",
        "toxic": "boolean",
        "worst_from": "long",
        "worst_words": "long",
    }

    @F.arrow_udf(", ".join(map(" ".join, output_fields.items())))
    def grade_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = SeverityModel(**broadcast_model.value)
        vocabulary = KeyIndex(local_model.terms)
        for texts in batches:
            top_spans = (
                _find_highest_scoring_spans(
                    chunk, vocabulary, local_model.weights, window_words
                )
                for chunk in chunks(texts)
            )
            scores, starts, sizes = map(np.concatenate, zip(*top_spans))
            exceedance_probs = exceedance_probabilities(scores, local_model.thresholds)
            grades = local_model.grades[(exceedance_probs > 0.5).sum(axis=1)]
            severities = local_model.grades[0] + exceedance_probs @ np.diff(
                local_model.grades
            )
            yield pa.StructArray.from_arrays(
                [severities, grades, grades > 0, starts, sizes], list(output_fields)
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its output.
    return with_struct_fields(
        docs, grade_batches.asNondeterministic()("text"), list(output_fields)
    )


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that ``grade_documents`` flags as toxic, leaving all columns unchanged."""
    row_col = unique_column_name(docs, "row")
    return (
        grade_documents(docs.select("text", F.struct("*").alias(row_col)), model)
        .filter("NOT toxic")
        .select(f"{row_col}.*")
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the training sample's ``text`` and ``grade``. Only the keys of up to ``max_rows`` texts are collected."""
    max_grades = labels.dropna().groupBy("doc_id").agg(F.max("grade").alias("grade"))
    labelled = keyed(docs, F.octet_length(null_to_empty("text")).alias("size")).join(
        max_grades, "doc_id"
    )
    deduplicated = labelled.groupBy("text_hash", "size").agg(
        F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade")
    )
    sample_keys = deduplicated.orderBy("text_hash").limit(max_rows).toArrow()
    sizes = sample_keys["size"].to_numpy()
    sample_keys = docs.sparkSession.createDataFrame(
        sample_keys.filter(np.cumsum(sizes) - sizes < max_bytes)
    )
    sample = join_results(
        docs.select("doc_id", "text"), F.broadcast(sample_keys), "inner"
    )
    return settle(sample.select("text", "grade").distinct(), "graded-texts")


def _build_feature_matrix(
    sample: DataFrame, terms: np.ndarray, grades: np.ndarray
) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = KeyIndex(terms)
        for block in _iter_blocks(batches):
            words = Words(block["text"], alphanumeric)
            features = _extract_features(
                words, vocabulary, words.offsets[:-1], words.counts
            )
            arrays = features._asdict() | {
                "ranks": np.searchsorted(grades, block["grade"].to_numpy())
            }
            arrays["sizes"] = np.bincount(features.rows, minlength=len(block))
            yield pa.record_batch(
                {
                    name: [arrays[name].astype(dtype).tobytes()]
                    for name, dtype in _MATRIX_DTYPES.items()
                }
            )

    blocks = sample.mapInArrow(
        featurize, ", ".join(f"{name} binary" for name in _MATRIX_DTYPES)
    )
    return settle(blocks, "feature-matrix").coalesce(_FIT_TASKS)


def _sum_over_blocks(
    matrix: DataFrame, block_fn: Callable[..., np.ndarray], *args: object
) -> np.ndarray:
    """Sum ``block_fn(features, ranks, *args)`` over the matrix blocks. Each task returns one partial sum vector."""
    broadcast_args = matrix.sparkSession.sparkContext.broadcast(args)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for block in (block for batch in batches for block in zip(*batch.columns)):
            ranks, sizes, columns, values = map(
                np.frombuffer,
                (field.as_buffer() for field in block),
                _MATRIX_DTYPES.values(),
            )
            features = SparseRows(
                len(ranks),
                sizes_to_parent_indices(sizes),
                columns,
                values.astype(np.float32),
            )
            total = total + block_fn(features, ranks, *broadcast_args.value)
        yield pa.record_batch({"total": [total.astype(np.float32).tobytes()]})

    partial_sums = matrix.mapInArrow(sum_partition, "total binary").collect()
    broadcast_args.destroy()
    return sum(np.frombuffer(total, np.float32) for (total,) in partial_sums)


def _build_vocabulary(
    sample: DataFrame, mean_grade: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of terms found in multiple texts, and their smoothed deviations from the mean grade.

    A stem must be shared by distinct words, since one insult is no evidence about others with the same prefix.
    """

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            occurrences = pa.concat_tables(
                _uses(chunk, chunk_rows["grade"])
                for chunk, chunk_rows in _iter_chunks_with_rows(block)
            )
            term_stats = _aggregate_term_stats(
                occurrences, ["term"], ("grade", "count"), ("grade", "sum")
            )
            yield from term_stats.select(
                ["term", "least", "greatest", "grade_count", "grade_sum"]
            ).to_batches()

    schema = "term long, least long, greatest long, grade_count long, grade_sum double"
    partial_stats = sample.mapInArrow(compute_partial_stats, schema)
    term_stats = partial_stats.groupBy("term").agg(
        F.sum("grade_count").alias("n"),
        F.sum("grade_sum").alias("total"),
        F.expr("min(least) = term OR min(least) < max(greatest) AS usable"),
    )
    effect = F.abs(F.col("total") - F.col("n") * float(mean_grade)) / (
        F.col("n") + _TEXTS_PRIOR
    )
    vocabulary = (
        term_stats.filter("n > 1 AND usable")
        .select("term", effect.alias("effect"))
        .toArrow()
    )
    terms = vocabulary["term"].to_numpy().view(np.uint64)
    return np.sort(terms), vocabulary["effect"].to_numpy()[np.argsort(terms)]


def _uses(texts: pa.Array, grades: pa.Array) -> pa.Table:
    """Return each text's distinct terms with its grade and the ``least`` and ``greatest`` source word hash."""
    words = Words(texts, alphanumeric)
    word_indices, terms = _extract_terms(words)
    word_hashes = terms[word_indices].view(np.int64)
    row_indices = sizes_to_parent_indices(words.counts)[word_indices]
    occurrences = pa.table(
        {
            "term": terms.view(np.int64),
            "row": row_indices,
            "least": word_hashes,
            "greatest": word_hashes,
        }
    )
    occurrences = _aggregate_term_stats(occurrences, ["term", "row"])
    return occurrences.append_column(
        "grade", grades.take(occurrences["row"].to_numpy())
    )


def _aggregate_term_stats(
    occurrences: pa.Table, group_cols: list[str], *aggregations: tuple[str, str]
) -> pa.Table:
    groups = occurrences.group_by(group_cols, use_threads=False).aggregate(
        [("least", "min"), ("greatest", "max"), *aggregations]
    )
    return groups.rename_columns(
        [name.removesuffix("_min").removesuffix("_max") for name in groups.column_names]
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word index and the hash of each term. Whole words come first, in order."""
    word_indices, hashes = zip(
        (np.arange(len(words)), words.hashes()), *map(words.stems, _STEM_BYTES)
    )
    return np.concatenate(word_indices), np.concatenate(hashes)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _BLOCK_BYTES
        ):
            yield batch[row_slice]


def _iter_chunks_with_rows(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    for chunk in chunks(batch["text"]):
        yield chunk, batch[: len(chunk)]
        batch = batch[len(chunk) :]


def _extract_features(
    words: Words, vocabulary: KeyIndex, starts: np.ndarray, sizes: np.ndarray
) -> SparseRows:
    """Build one sparse feature row for each word span defined by ``starts`` and ``sizes``."""
    word_indices, terms = _extract_terms(words)
    matched, columns = vocabulary.find(terms)
    word_column_pairs = np.sort(word_indices[matched] << 32 | columns)
    pair_starts, pair_ends = np.searchsorted(
        word_column_pairs, np.stack((starts, starts + sizes)) << 32
    )
    span_columns = (
        word_column_pairs[ragged_range(pair_starts, pair_ends - pair_starts)]
        & 0xFFFFFFFF
    )
    cells, counts = np.unique(
        sizes_to_parent_indices(pair_ends - pair_starts) << 32 | span_columns,
        return_counts=True,
    )
    rows = cells >> 32
    return SparseRows(
        len(starts),
        rows,
        cells & 0xFFFFFFFF,
        np.sqrt(counts / (sizes[rows] + _LENGTH_PRIOR)),
    )


def _find_highest_scoring_spans(
    texts: pa.Array, vocabulary: KeyIndex, weights: np.ndarray, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, word offset and length of each text's highest-scoring span (the full text or a window)."""
    words = Words(texts, alphanumeric)
    stride = max(window_words // 2, 1)
    n_spans = np.where(
        words.counts > window_words, 2 - (window_words - words.counts) // stride, 1
    )
    text_indices = sizes_to_parent_indices(n_spans)
    window_indices = ragged_range(np.full(len(texts), -1), n_spans)
    sizes = np.where(window_indices < 0, words.counts[text_indices], window_words)
    starts = (window_indices * stride).clip(0, words.counts[text_indices] - sizes)

    scores = _extract_features(
        words, vocabulary, words.offsets[text_indices] + starts, sizes
    ).times(weights)
    top_indices = np.lexsort((-scores, text_indices))[window_indices < 0]
    return scores[top_indices], starts[top_indices], sizes[top_indices]
