"""Cached token counting that avoids encoding a text twice with the same tokenizer.

The cache maps (normalised text digest, tokenizer digest) to a token count, so lookups join on digests
only. For each cache miss, one representative document is fetched and encoded, and its count is appended.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib import import_module
from itertools import islice
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.llm.corpus import (
    DOCUMENT_KEY,
    join_results,
    freeing_shuffle_files,
    keyed,
    settle,
    materialize_and_count,
)
from resettle.llm.text import byte_strings, chunks, null_to_empty
from resettle.operators.joins import lookup_join
from resettle.runtime import fits_broadcast, task_count
from resettle.store import TableStore

_CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"

# A word cache of this size uses about 100 MB per worker. Words over the byte limit are rare and not cached.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 64

# Minimum number of texts that justifies loading the tokenizer in another task.
_TEXTS_PER_TASK = 1000

# Tokenizer pipeline steps under which no token spans or depends on whitespace.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SPACE_DROPPING_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def count_tokens(
    docs: DataFrame, tokenizer_file: str, cache_dir: str | None = None
) -> DataFrame:
    """Return the document key, UTF-8 size (``n_bytes``) and ``n_tokens`` for each row of ``docs``.

    Counts match the tokenizer library's, without added special tokens, truncation or padding. Null text
    is treated as empty, and texts of any length are counted in full. Every row gets a count, even if its
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: The input documents.
        tokenizer_file: Path to a tokenizers ``.json`` file or a sentencepiece ``.model`` file. It is
            read only on the driver.
        cache_dir: Directory that persists counts between runs. Supports any number of tokenizers, but
            only one job at a time. If omitted, counts are cached until Spark exits.
    """
    spark = docs.sparkSession
    tokenizer = _TokenizerFile.read(Path(tokenizer_file))
    normalised = null_to_empty("text")
    if tokenizer.is_wordwise:
        normalised = F.trim(F.regexp_replace(normalised, r"[\t-\r ]{2,}|[\t-\r]", " "))
    n_bytes = F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes")
    digests = settle(
        keyed(docs, n_bytes, F.unhex(F.sha2(normalised, 256)).alias("content")),
        "text-digests",
    )

    store = TableStore(spark, cache_dir)

    def read_cache() -> DataFrame:
        return (
            store.read("token_counts", _CACHE_SCHEMA)
            .filter(F.col("tokenizer") == tokenizer.digest)
            .drop("tokenizer")
        )

    uncached = lookup_join(
        digests, read_cache().select("content"), "content", "left_anti"
    )
    deduplicated = (
        uncached.groupBy("content")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("key"))
        .select("key.*", "content")
    )
    misses, n_misses = materialize_and_count(deduplicated, "cache-misses")
    if n_misses:
        broadcast_state = spark.sparkContext.broadcast({"file": vars(tokenizer)})

        def count_batch_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Workers reuse broadcast values across tasks, so storing the counter there preserves its word cache.
            if "counter" not in broadcast_state.value:
                broadcast_state.value["counter"] = _TokenizerFile(
                    **broadcast_state.value["file"]
                ).counter()
            counter = broadcast_state.value["counter"]
            for batch in batches:
                counts = [
                    n
                    for chunk in chunks(batch["text"])
                    for n in counter(list(byte_strings(chunk)))
                ]
                yield pa.record_batch(
                    {
                        "content": batch["content"],
                        "n_tokens": pa.array(counts, pa.int64()),
                    }
                )

        texts = join_results(docs.select("doc_id", "text"), misses, "inner").select(
            "content", "text"
        )
        if fits_broadcast(misses):
            # Rebalance: a broadcast join keeps the input partitioning, and new texts tend to cluster in a few files.
            texts = texts.repartition(
                min(task_count(spark), math.ceil(n_misses / _TEXTS_PER_TASK))
            )
        new_counts = texts.mapInArrow(
            count_batch_tokens, "content binary, n_tokens long"
        ).distinct()
        with freeing_shuffle_files(spark), store.step("count_tokens") as step:
            step.append(
                "token_counts",
                new_counts.select(F.lit(tokenizer.digest).alias("tokenizer"), "*"),
            )
            step.facts["n_encoded"] = n_misses
    return lookup_join(digests, read_cache(), "content").select(
        *DOCUMENT_KEY, "n_bytes", "n_tokens"
    )


@dataclass(frozen=True)
class _TokenizerFile:
    """A serialized tokenizer. Its digest covers the file content and the tokenizer library version."""

    content: bytes
    is_json: bool
    is_wordwise: bool
    digest: str

    @classmethod
    def read(cls, path: Path) -> "_TokenizerFile":
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        content = path.read_bytes()
        is_json = path.suffix == ".json"
        library = import_module("tokenizers" if is_json else "sentencepiece")
        digest = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        return cls(
            content, is_json, is_json and _is_wordwise(json.loads(content)), digest
        )

    def counter(self) -> Callable[[list[bytes]], list[int]]:
        """Build a function that maps UTF-8 texts to their token counts."""
        if not self.is_json:
            processor = import_module("sentencepiece").SentencePieceProcessor(
                model_proto=self.content
            )
            return lambda texts: [
                len(processor.encode(_decoded(text))) for text in texts
            ]
        tokenizer = import_module("tokenizers").Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.is_wordwise:
            return _CachingTokenCounter(tokenizer)
        return lambda texts: [
            len(tokenizer.encode(_decoded(text), add_special_tokens=False))
            for text in texts
        ]


def _decoded(text: bytes) -> str:
    return text.decode(errors="replace")


def _is_wordwise(config: dict) -> bool:
    """Return whether encoding each whitespace-separated word is guaranteed to match encoding the full text."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(sequence_key, [step]) if step else []

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and first_step in _SPACE_DROPPING_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


class _CachingTokenCounter:
    """Token counter that caches per-word counts to avoid most of the encoding work."""

    def __init__(self, tokenizer: Any):
        self._tokenizer = tokenizer
        self._known: dict[bytes, int] = {}

    def __call__(self, texts: list[bytes]) -> list[int]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        words_per_text = [text.split() for text in texts]
        if new_words := list(set().union(*words_per_text).difference(self._known)):
            encoded = self._tokenizer.encode(
                list(map(_decoded, new_words)),
                is_pretokenized=True,
                add_special_tokens=False,
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(new_words)
            )
            self._known.update(zip(new_words, counts.tolist()))
        totals = [sum(map(self._known.__getitem__, words)) for words in words_per_text]
        for word in new_words:
            if len(word) > _MAX_CACHED_WORD_BYTES:
                del self._known[word]
        return totals
