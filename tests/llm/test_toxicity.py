"""Tests for toxicity grading. The toxic texts defined here are synthetic and use invented words as insults."""

import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pytest

from resettle.llm.ordinal import (
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    misfit,
)
from resettle.llm.queries import read_table, toxicity
from resettle.llm.text import Words
from resettle.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    grade_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    ascii_lower_bytes,
    generate_text,
    records,
    strings,
)

INSULTS = ["", "grok", "grok blarg grok", "zounk blarg grok zounk blarg"]
LABEL_SCHEMA = "doc_id long, toxic int"


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    rows, columns = np.nonzero(rng.random((3000, 4)) < 0.4)
    features = SparseRows(3000, rows, columns, np.ones(len(rows)))
    weights = [2, -1, 0, 3]
    thresholds = [0.5, 2, 3]
    exceedance_probs = exceedance_probabilities(
        features.times(np.array(weights)), np.array(thresholds)
    )
    ranks = (rng.random((3000, 1)) < exceedance_probs).sum(axis=1)
    fitted = fit_ordinal(
        partial(misfit, features, ranks),
        np.bincount(ranks),
        np.bincount(columns),
        np.full(4, 0.05),
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.25)


def test_predicts_grades_for_unseen_texts(spark):
    rows = [
        (n, f"{generate_text(n, 30, vocabulary=20)} {INSULTS[n % 4]}")
        for n in range(400)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, rows[0][1]),
        rows[0],
        (2000, f"{generate_text(1, 60_000, vocabulary=20)} grok"),
    ]
    labels = [(n, n % 4) for n in range(300)] + [
        (3, 0),
        (None, 3),
        (1000, None),
        (5000, 3),
    ]
    docs_df = documents(spark, rows + edge_cases)
    model = fit_severity(docs_df, documents(spark, labels, LABEL_SCHEMA), max_rows=280)
    assert model.grades.tolist() == [0, 1, 2, 3] and all(np.diff(model.thresholds) > 0)

    results = records(grade_documents(docs_df, model))
    expected = [n % 4 for n in range(400)] + [0] * len(edge_cases)
    assert [row["grade"] for row in results] == expected
    whole_doc_results = records(grade_documents(docs_df, model, window_words=1 << 20))
    assert [row["severity"] for row in whole_doc_results] == pytest.approx(
        expected, abs=0.3
    )
    assert_passed_through(results)

    renamed_df = docs_df.withColumnRenamed("key", "toxic")
    filtered_df = drop_toxic(renamed_df, model)
    assert filtered_df.columns == renamed_df.columns and [
        row["toxic"] for row in records(filtered_df)
    ] == ["key"] * expected.count(0)


def test_detects_unseen_insult_variants_by_shared_stem(spark):
    suffixes = ["s", "ed", "ing", "er", "ish"]
    insults = [
        f"zounkle{suffixes[n // 3 % 5]}" if n % 3 == 1 else "blargo" if n % 3 else ""
        for n in range(150)
    ]
    rows = [
        (n, f"{generate_text(n, 30, vocabulary=20)} {insult}")
        for n, insult in enumerate(insults)
    ]
    model = fit_severity(
        documents(spark, rows),
        documents(spark, [(n, int(n % 3 > 0)) for n, _ in rows], LABEL_SCHEMA),
    )

    expected = {"Zounklehead": True, "blargo": True, "blargolia": False, "": False}
    unseen_df = documents(
        spark,
        [
            (n, f"{generate_text(-n, 30, vocabulary=20)} {word}")
            for n, word in enumerate(expected)
        ],
    )
    assert [row["toxic"] for row in records(grade_documents(unseen_df, model))] == list(
        expected.values()
    )


def test_model_fitted_without_labels_flags_nothing(spark):
    model = fit_severity(documents(spark, []), documents(spark, [], LABEL_SCHEMA))
    assert records(grade_documents(documents(spark, []), model)) == []
    (row,) = records(grade_documents(documents(spark, [(1, INSULTS[3])]), model))
    assert (row["severity"], row["toxic"]) == (0, False)


def test_held_out_accuracy_on_sample_tables(spark, data_dir):
    docs_df, labels_df = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    graded_df = grade_documents(
        docs_df, fit_severity(docs_df, labels_df.filter("doc_id % 5 > 0"))
    )
    held_out_df = (
        labels_df.filter("doc_id % 5 = 0")
        .selectExpr("doc_id", "toxic = 1 AS labelled")
        .join(graded_df, "doc_id")
    )
    counts = {
        tuple(row[:2]): row[2]
        for row in held_out_df.groupBy("labelled", "toxic").count().collect()
    }
    assert counts.get((True, False), 0) <= 0.05 * counts[True, True]
    assert counts.get((False, True), 0) <= 0.01 * counts[False, False]


def test_learns_thousands_of_distinct_insults(spark):
    def make_text(n):
        return f"{generate_text(n, 20, vocabulary=300)} " + (
            f"{n % 3000}x" if n // 3000 % 3 == 0 else ""
        )

    docs_df = documents(spark, [(n, make_text(n)) for n in range(24_000)])
    model = fit_severity(
        docs_df,
        documents(
            spark, [(n, int(n // 3000 % 3 == 0)) for n in range(18_000)], LABEL_SCHEMA
        ),
    )
    flagged_ids = {
        row["doc_id"]
        for row in records(
            grade_documents(docs_df.filter("doc_id >= 18000"), model).filter("toxic")
        )
    }
    assert flagged_ids == set(range(18_000, 21_000))


def test_training_sample_respects_max_bytes(spark):
    rows = [(n, f"own{n // 2} {n} " + "pad " * 20) for n in range(40)]
    docs_df = documents(spark, rows)
    labels_df = documents(spark, [(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    assert (
        len(fit_severity(docs_df, labels_df, max_bytes=900).terms)
        <= 6
        < len(fit_severity(docs_df, labels_df).terms)
    )


def test_severity_matches_brute_force_highest_scoring_window(spark):
    weights = {"grok": 30.0, "blarg": 12.0, "w1": -2.0}
    thresholds = [0.0, 3.0]
    window = 16
    hashes = Words(strings(list(weights))).hashes()
    aligned_weights = np.array(list(weights.values()))[np.argsort(hashes)]
    model = SeverityModel(
        np.sort(hashes), aligned_weights, np.array([0.0, 1, 4]), np.array(thresholds)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n, 3)} {INSULTS[n % 4]}! {generate_text(-n, 3 * n, 3)}"
            for n in range(40)
        ),
    ]
    texts.append(
        f"{generate_text(0, 5000, 3)} {INSULTS[2]} {generate_text(1, 10_000, 3)}"
    )

    results = records(
        grade_documents(documents(spark, list(enumerate(texts))), model, window)
    )
    for text, row in zip(texts, results, strict=True):
        words = [
            word.decode()
            for word in re.findall(rb"[0-9a-z\x80-\xff]+", ascii_lower_bytes(text))
        ]
        starts = (
            [*range(0, len(words) - window, window // 2), len(words) - window]
            if len(words) > window
            else []
        )
        scores = {}
        for start, size in (0, len(words)), *((start, window) for start in starts):
            counts = Counter(words[start : start + size])
            scores[start, size] = sum(
                weight * math.sqrt(counts[word] / (size + 20))
                for word, weight in weights.items()
            )
        p_low, p_high = (
            1 / (1 + math.exp(threshold - max(scores.values())))
            for threshold in thresholds
        )
        assert row["severity"] == pytest.approx(p_low + 3 * p_high)
        assert row["grade"] == (4 if p_high > 0.5 else p_low > 0.5)
        assert scores[row["worst_from"], row["worst_words"]] == pytest.approx(
            max(scores.values())
        )
    assert results[-1]["toxic"] and not results[0]["toxic"]


def test_toxicity_query_matches_labels_and_is_robust_to_padding(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    docs_df = read_table(spark, source_dir, "documents")
    labels_df = read_table(spark, source_dir, "labels")
    graded_df = toxicity(spark, source_dir)
    assert graded_df.count() == docs_df.count()
    misclassified_df = graded_df.join(
        labels_df.selectExpr("doc_id", "toxic = 1 AS labelled"), "doc_id"
    ).filter("toxic <> labelled")
    assert misclassified_df.count() <= 0.01 * labels_df.count()

    clean_words = " ".join(
        row["text"]
        for row in records(docs_df.join(labels_df.filter("toxic = 0"), "doc_id"))
    ).split()[:10_000]
    toxic_texts = [
        row["text"]
        for row in records(docs_df.join(labels_df.filter("toxic = 1"), "doc_id"))
    ]
    padded_df = documents(
        spark,
        [
            (n, " ".join([text, *clean_words]))
            for n, text in enumerate(["", *toxic_texts])
        ],
    )
    padding_only_flag, *flags = (
        row["toxic"]
        for row in records(grade_documents(padded_df, fit_severity(docs_df, labels_df)))
    )
    assert not padding_only_flag and sum(flags) >= 0.9 * len(toxic_texts)
