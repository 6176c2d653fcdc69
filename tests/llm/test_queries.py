"""Test queries against their SQL equivalents, where available, and verify that each pipeline stage is applied."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from resettle.catalog import sql_for
from resettle.llm import queries
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_passed_through,
    documents,
    replace_random_words,
    generate_text,
    records,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.decontamination,
        queries.exact_dedup,
        queries.collocations,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    dataset_dir = data_dir / ("sf0.01" if query is queries.collocations else "sf0.001")
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(str(dataset_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(sql_for(query)).to_arrow_table()
    actual = query(spark, str(dataset_dir)).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert len(actual) and to_multiset(actual) == to_multiset(expected)


def test_pipeline_mixes_only_documents_passing_all_filters(spark, tmp_path):
    # The texts are synthetic, and "blarg" is a placeholder for a toxic word.
    clean_texts = {n: generate_text(n, 60) for n in range(40)}
    toxic_texts = {n: f"{generate_text(n, 60)} blarg blarg" for n in range(100, 120)}
    overlapping_texts = {
        200: clean_texts[0].replace("w", "W"),
        201: replace_random_words(clean_texts[1], 0, 1),
        202: f"{generate_text(202, 50)} {generate_text(-5000, 12)}",
    }
    rows = [
        *(clean_texts | toxic_texts | overlapping_texts).items(),
        *enumerate(EDGE_CASE_TEXTS[:4], 300),
        (2, clean_texts[2]),
        (None, generate_text(400, 20_000)),
    ]
    labels = [
        {"doc_id": n, "toxic": int(n in toxic_texts)}
        for n in [*clean_texts, *toxic_texts]
        if n % 4
    ]
    extra_columns = {name: name for name in COLLIDING_COLUMNS}
    docs = [
        {"doc_id": n, "text": text, "source": "web" if n else None} | extra_columns
        for n, text in rows
    ]
    tables = {
        "documents": docs,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": generate_text(-5000, 12)}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    stream = records(corpus_pipeline.run(spark, str(tmp_path)))
    assert {row["doc_id"] for row in stream} == {*range(1, 40), 200, None}
    assert list(stream[0]) == [*docs[0], "epoch", "progress", "position"]
    assert_passed_through(stream)


def test_all_stages_handle_empty_tables(spark, tmp_path):
    schemas = {
        "documents": "doc_id long, text string, source string",
        "labels": "doc_id long, toxic int",
    }
    for name, schema in (schemas | {"benchmark": "item_id long, text string"}).items():
        documents(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("toxicity", [1, 2, 3, 4, 5, 6, 6, None]),
        ("exact_dedup", [2, 3, 5, 6, None]),
        ("jaccard_join", [1, 4, 5, 6, None]),
        ("decontamination", [1, 2, 3, 4, 5, 6, 6, None]),
    ],
)
def test_each_filter_handles_edge_case_rows_with_empty_labels_and_benchmark(
    spark, tmp_path, stage, staying
):
    texts = [
        generate_text(0, 80),
        generate_text(0, 80).replace("w", "W"),
        replace_random_words(generate_text(0, 80), 0, 1),
        None,
        "",
        generate_text(1, 20_000),
    ]
    docs = documents(spark, [*enumerate(texts, 1), (6, texts[5]), (None, "no id")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name, schema in {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }.items():
        documents(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, str(tmp_path))
    assert filtered_df.columns == docs.columns and Counter(
        row["doc_id"] for row in records(filtered_df)
    ) == Counter(staying)
