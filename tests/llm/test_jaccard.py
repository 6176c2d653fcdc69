import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from resettle.llm import jaccard
from resettle.llm.incidence import count_overlaps
from resettle.llm.jaccard import (
    count_near_duplicates,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    ascii_lower_bytes,
    generate_text,
    records,
)


def test_count_overlaps_matches_matrix_product():
    rng = np.random.default_rng(0)
    matrix = (rng.random((12, 6000)) < rng.random(6000)).astype(int)
    product = count_overlaps(
        pa.chunked_array([[np.flatnonzero(row) for row in matrix]])
    )
    off_diagonal = ~np.eye(12, dtype=bool)
    assert (product[off_diagonal] == (matrix @ matrix.T)[off_diagonal]).all()


def find_similar_pairs(rows, n_words, percent):
    """Return each row's shingle set and all row index pairs that meet the Jaccard threshold."""
    tokenized = [tuple(ascii_lower_bytes(text).split()) for _, text in rows]
    shingle_sets = [
        {
            words[start : start + n_words]
            for start in range(max(1, len(words) - n_words + 1))
        }
        - {()}
        for words in tokenized
    ]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(range(len(rows)), 2)
    )
    return shingle_sets, [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def brute_force(rows, n_words, percent):
    (shingle_sets, edges), labels = find_similar_pairs(rows, n_words, percent), list(
        range(len(rows))
    )
    for a, b in edges:
        labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [row[0] for row, other_label in zip(rows, labels) if other_label == label]
        yield doc_id, len(shingles), min(set(ids) - {None}, default=None), len(ids)


def assert_matches_brute_force(spark, rows, n_words=5, percent=75, **options):
    groups_df = group_near_duplicates(
        documents(spark, rows), n_words, percent, **options
    )
    results = Counter(
        map(
            tuple,
            groups_df.select(
                "doc_id", "n_shingles", "component_id", "group_size"
            ).collect(),
        )
    )
    assert results == Counter(brute_force(rows, n_words, percent))


@pytest.mark.parametrize("options", [{}, {"tile_rows": 8, "block_bytes": 100_000}])
def test_groups_match_brute_force(spark, options):
    base_text = generate_text(1, 100)
    chain_words = generate_text(2, 200).split(" ")
    long_text = generate_text(3, 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base_text, n, 1 + n % 4) for n in range(60)),
        *[generate_text(4, 30)] * 40,
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 7)),
        *(f"{generate_text(5, 60)} {generate_text(100 + n, 5 + n)}" for n in range(20)),
        *(
            "a b c d e f g",
            "A b c d e f g\th",
            "k l m n o p",
            "k l m n o p q",
            "one two",
            "two one",
        ),
        *(long_text, replace_random_words(long_text, 0, 300)),
    ]
    random.Random(0).shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "nameless and alone"),
        *[(900, generate_text(6, 20))] * 2,
        (900, "reused"),
    ]
    assert_matches_brute_force(spark, rows, **options)


def test_heavily_overlapping_shingle_sets(spark):
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(3, 9))))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, n_words=1, percent=65, tile_rows=16)


def test_templated_texts_match_brute_force_with_wide_tiles_and_folded_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_STRIP_ROWS", 16)
    monkeypatch.setattr(jaccard, "_FOLDED_COLUMNS", 50)
    rng = random.Random(7)
    rows = [
        (
            n,
            " ".join(
                f"field{field_index} value{rng.randrange(4)}"
                for field_index in range(10)
            ),
        )
        for n in range(900)
    ]
    assert 30 < len(find_similar_pairs(rows, 2, 70)[1]) < 900
    assert_matches_brute_force(spark, rows, n_words=2, percent=70, tile_rows=4)


def test_diagonal_pass_groups_most_variants_through_their_original(spark):
    original = generate_text(1, 120)
    rows = list(
        enumerate(
            [original, *(replace_random_words(original, n, 3) for n in range(300))]
        )
    )
    matrix = jaccard._build_incidence_matrix(documents(spark, rows), 5, 75, 1 << 20)
    label_counts = Counter(
        row["label"]
        for row in records(jaccard._TiledProduct(matrix, 75, tile_rows=8).diagonal())
    )
    assert max(label_counts.values()) > 280


def test_near_duplicate_counts_match_brute_force(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.sample("abcdefghij", rng.randint(2, 8))) for _ in range(120)]
    rows = [
        *enumerate([*texts, *texts[:1] * 30, *EDGE_CASE_TEXTS * 2]),
        (None, texts[1]),
        (2, texts[2]),
    ]
    degrees = Counter(
        row_index for edge in find_similar_pairs(rows, 1, 65)[1] for row_index in edge
    )
    actual = (
        count_near_duplicates(documents(spark, rows), 1, 65, tile_rows=16)
        .select("doc_id", "n_links")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (doc_id, degrees[n]) for n, (doc_id, _) in enumerate(rows)
    )


def test_keeps_lowest_doc_id_per_group(spark):
    text = generate_text(1, 100)
    docs = documents(
        spark,
        [
            (3, text),
            *[(2, replace_random_words(text, 1, 1))] * 2,
            (None, text),
            (4, None),
            (5, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    actual = records(deduped_df)
    assert deduped_df.columns == docs.columns and sorted(
        row["doc_id"] for row in actual
    ) == [2, 4, 5]
    assert_passed_through(actual)


def test_empty_input(spark):
    assert records(group_near_duplicates(documents(spark, []))) == []
