"""Score documents with a byte-level language model trained on the corpus, plus a unigram baseline.

Both models grow with the corpus, so neither is broadcast. Documents are partitioned into blocks. Each
block sends its distinct words and n-grams, with their training counts, to the shards that own them. The
shards return lookup results in request order, and the block uses them to score its documents. A frequent
word therefore costs one entry per block, regardless of how often it occurs.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.llm.arrays import to_list_array, flatten_list_array, sizes_to_offsets
from resettle.llm.context_tree import extract_ngrams, predict
from resettle.llm.corpus import (
    BLOCK_BYTES,
    group_round_robin,
    assign_blocks,
    keyed,
    settle,
)
from resettle.llm.text import Words, chunks

_TOKEN_LIST_SCHEMA = "block int, shard int, words array<string>, word_n array<long>, grams array<long>, gram_n array<long>"
_LOOKUP_RESULT_SCHEMA = "block int, shard int, word_n array<long>, log10_p array<double>, n_words long, n_distinct long"
_DOCUMENT_TOTALS_SCHEMA = (
    "doc_id long, text_hash long, trains boolean, "
    "n_words long, n_known long, log10_n double, n_grams long, score double"
)

# N-grams are reduced modulo this prime first so that every byte affects the shard assignment.
_PRIME = 999_983


def score_documents(
    docs: DataFrame, training: Column, depth: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``training`` is true and score every row of ``docs``. A-Z is lowercased.

    Returns the document key and:

    - ``held_out``: whether the row was excluded from training.
    - ``score``: the log10 probability of the text's bytes and end marker under context-tree weighting.
    - ``bits_per_byte``: the score as a code length, counting the end marker as a byte. High for noisy text.
    - ``n_tokens``: the number of words, split on ASCII whitespace, plus one end token.
    - ``n_known``: the number of those tokens seen in training.
    - ``base_score``: the log10 probability of the tokens under a unigram model with add-one smoothing.
    - ``train_tokens``: the total number of tokens in the training rows.

    Null text is treated as empty and contains only the end marker. Text is never truncated. Rows with null
    or duplicate ids are all included. Rows where ``training`` is null are held out. With no training rows,
    each byte costs eight bits and the base score is 0. Other columns are ignored. Empty input gives empty output.

    Args:
        docs: Input documents.
        training: Boolean expression that selects the training rows.
        depth: Maximum context length, from 2 to 6 bytes.
        block_bytes: Bytes of text a task holds in memory at once. Does not affect the result.
    """
    if not 2 <= depth <= 6:
        raise ValueError("depth must be from 2 to 6")
    texts = keyed(docs, "text", F.coalesce(training, F.lit(False)).alias("trains"))
    texts_with_block, n_shards = assign_blocks(texts, block_bytes)
    blocks = group_round_robin(texts_with_block, "block", n_shards)
    token_lists = settle(
        blocks.applyInArrow(
            lambda rows: _DocumentBlock(rows, depth, n_shards).lists(),
            _TOKEN_LIST_SCHEMA,
        ),
        "block-lists",
    )

    ngram_counts = token_lists.selectExpr(
        "inline(arrays_zip(grams, gram_n)) AS (gram, n)"
    )
    model = predict(ngram_counts.groupBy("gram").agg(F.sum("n").alias("n")), depth)
    model_by_shard = group_round_robin(
        model.withColumn("shard", F.col("gram") % _PRIME % n_shards), "shard", n_shards
    )
    requests_by_shard = group_round_robin(token_lists.drop("gram_n"), "shard", n_shards)
    lookup_results = settle(
        requests_by_shard.cogroup(model_by_shard).applyInArrow(
            _answer, _LOOKUP_RESULT_SCHEMA
        ),
        "block-answers",
    )
    doc_totals = blocks.cogroup(
        group_round_robin(lookup_results, "block", n_shards)
    ).applyInArrow(
        lambda rows, block_results: _DocumentBlock(rows, depth, n_shards).sums(
            block_results
        ),
        _DOCUMENT_TOTALS_SCHEMA,
    )

    n_end_tokens = texts.filter("trains").count()
    n_words, n_distinct = (
        total or 0
        for total in lookup_results.agg(F.sum("n_words"), F.sum("n_distinct")).first()
    )
    end_token_in_vocab = int(n_end_tokens > 0)
    log10_total = math.log10(
        n_words + n_end_tokens + n_distinct + end_token_in_vocab + 1
    )
    n_tokens = F.col("n_words") + 1
    return doc_totals.select(
        "doc_id",
        "text_hash",
        (~F.col("trains")).alias("held_out"),
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + end_token_in_vocab).alias("n_known"),
        F.lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log10_n") + math.log10(n_end_tokens + 1) - n_tokens * log10_total
        ).alias("base_score"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_grams")).alias("bits_per_byte"),
    )


class _EncodedTokens:
    """Dictionary-encoded words or n-grams for the texts in a block."""

    def __init__(self, token_chunks: list[tuple[pa.Array | np.ndarray, np.ndarray]]):
        tokens, self._sizes = zip(*token_chunks)
        tokens = pa.chunked_array(tokens)
        encoded = tokens.dictionary_encode()
        self.distinct = (
            encoded.chunk(0).dictionary
            if encoded.num_chunks
            else pa.array([], tokens.type)
        )
        self.per_text = np.concatenate(self._sizes)
        token_ids = pa.chunked_array(
            [chunk.indices for chunk in encoded.chunks], pa.int32()
        )
        offsets = sizes_to_offsets([sizes.sum() for sizes in self._sizes])
        self._numbers = [
            token_ids[start:end].to_numpy() for start, end in zip(offsets, offsets[1:])
        ]

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count occurrences of each distinct token in the texts selected by ``text_mask``."""
        counts = np.zeros(len(self.distinct), np.int64)
        text_offset = 0
        for token_ids, sizes in zip(self._numbers, self._sizes):
            np.add.at(
                counts,
                token_ids[
                    np.repeat(text_mask[text_offset : text_offset + len(sizes)], sizes)
                ],
                1,
            )
            text_offset += len(sizes)
        return counts

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values in each text, given one value per distinct token."""
        sums = [
            np.add.reduceat(
                np.append(values.take(token_ids), 0), sizes_to_offsets(sizes)[:-1]
            )
            * (sizes > 0)
            for token_ids, sizes in zip(self._numbers, self._sizes)
        ]
        return np.concatenate(sums)


class _DocumentBlock:
    """A block of documents. Rows are sorted first so that the token order is deterministic."""

    def __init__(self, rows: pa.Table, depth: int, n_shards: int):
        self._rows = rows.sort_by("text")
        text_chunks = list(chunks(self._rows["text"]))
        self._words = _EncodedTokens(
            [(words.strings(), words.counts) for words in map(Words, text_chunks)]
        )
        self._grams = _EncodedTokens(
            [extract_ngrams(chunk, depth) for chunk in text_chunks]
        )
        self._word_shards = (
            Words(self._words.distinct).hashes().view(np.int64) % n_shards
        )
        self._gram_shards = (
            self._grams.distinct.to_numpy().astype(np.int64) % _PRIME % n_shards
        )
        self._word_order = np.argsort(self._word_shards, kind="stable")
        self._gram_order = np.argsort(self._gram_shards, kind="stable")

    def lists(self) -> pa.Table:
        """Return one row per shard with the distinct tokens it owns and their counts in the training rows."""
        training_mask = self._rows["trains"].to_numpy()
        shards = np.union1d(self._word_shards, self._gram_shards)
        n_words = np.bincount(
            np.searchsorted(shards, self._word_shards), minlength=len(shards)
        )
        n_ngrams = np.bincount(
            np.searchsorted(shards, self._gram_shards), minlength=len(shards)
        )
        return pa.table(
            {
                "block": pa.repeat(self._rows["block"][0], len(shards)),
                "shard": shards.astype(np.int32),
                "words": to_list_array(
                    self._words.distinct.take(self._word_order).cast(pa.string()),
                    n_words,
                ),
                "word_n": to_list_array(
                    self._words.counts(training_mask)[self._word_order], n_words
                ),
                "grams": to_list_array(
                    self._grams.distinct.take(self._gram_order).cast(pa.int64()),
                    n_ngrams,
                ),
                "gram_n": to_list_array(
                    self._grams.counts(training_mask)[self._gram_order], n_ngrams
                ),
            }
        )

    def sums(self, lookup_results: pa.Table) -> pa.Table:
        """Compute per-document totals from the shards' lookup results for this block."""
        lookup_results = lookup_results.sort_by("shard")
        word_counts = np.empty(len(self._word_order), np.int64)
        log10_p = np.empty(len(self._gram_order))
        word_counts[self._word_order] = flatten_list_array(lookup_results["word_n"])[
            0
        ].to_numpy()
        log10_p[self._gram_order] = flatten_list_array(lookup_results["log10_p"])[
            0
        ].to_numpy()
        return pa.table(
            {
                **{
                    name: self._rows[name] for name in ("doc_id", "text_hash", "trains")
                },
                "n_words": self._words.per_text,
                "n_known": self._words.sum_per_text(word_counts.clip(max=1)),
                "log10_n": self._words.sum_per_text(np.log10(word_counts + 1)),
                "n_grams": self._grams.per_text,
                "score": self._grams.sum_per_text(log10_p),
            }
        )


def _answer(lists: pa.Table, model: pa.Table) -> pa.Table:
    """Look up the word counts and n-gram log probabilities requested from one shard.

    The first result row also carries the shard's total and distinct training word counts.
    """
    words, n_words = flatten_list_array(lists["words"])
    word_ids = words.dictionary_encode().indices.to_numpy()
    word_counts = np.bincount(
        word_ids, flatten_list_array(lists["word_n"])[0].to_numpy()
    ).astype(np.int64)
    ngrams, n_ngrams = flatten_list_array(lists["grams"])
    model_indices = pc.index_in(ngrams, model["gram"].combine_chunks())
    is_first_row = np.arange(len(lists)) == 0
    return pa.table(
        {
            "block": lists["block"],
            "shard": lists["shard"],
            "word_n": to_list_array(word_counts[word_ids], n_words),
            "log10_p": to_list_array(
                model["log10_p"].to_numpy()[model_indices.to_numpy()], n_ngrams
            ),
            "n_words": is_first_row * word_counts.sum(),
            "n_distinct": is_first_row * np.count_nonzero(word_counts),
        }
    )
