"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from resettle.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "one",
    " \t\x0b\x0c\r\n ",
    "ÉCOLE İ ß ΟΔΟΣ 日本語 😀 a+b 100%",
    "nul\x00byte here",
]

# Column names that the operators use internally, plus some that need quoting in SQL.
COLLIDING_COLUMNS = [
    "key",
    "text_hash",
    "lines",
    "dropped",
    "spans",
    "cut",
    "Finding",
    "fields",
    "row",
    "block",
    "size",
    "a.b",
]


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a multi-partition DataFrame from the rows, with extra columns to test for name collisions."""
    return (
        create_local_df(spark, rows, schema)
        .withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})
        .coalesce(2)
    )


def assert_passed_through(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def records(df):
    return df.toArrow().to_pylist()


def strings(texts):
    return pa.array(texts, pa.string())


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(['w', 'É', 'Longer_word'])}{rng.randrange(vocabulary)}"
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def ascii_lower_bytes(text):
    """Encode the text as UTF-8 and lowercase ASCII letters only."""
    return (text or "").encode().lower()
