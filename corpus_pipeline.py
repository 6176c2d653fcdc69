"""From raw documents to a training order: drop toxic texts, copies and benchmark leaks, then mix the sources.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages process texts without truncation, pass other columns through unchanged, and return no rows for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from resettle.llm.corpus import settle
from resettle.llm.decontamination import drop_contaminated
from resettle.llm.exact_dedup import drop_exact_duplicates
from resettle.llm.jaccard import drop_near_duplicates
from resettle.llm.mixing import apply_curriculum, plan_curriculum
from resettle.llm.queries import read_table
from resettle.llm.toxicity import drop_toxic, fit_severity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Each row is scored on its text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    return drop_toxic(
        docs,
        fit_severity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id.

    Null and empty texts are treated as equal. Non-null ids take precedence, and only one of any duplicate rows is kept.
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Null texts and texts without words never match. Non-null ids take precedence, and only one of any
    duplicate rows is kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain any text window from the benchmark in ``sf_dir``.

    Each row is checked on its text only, so null and empty texts are always kept. An empty benchmark keeps all rows.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row for each time the source mix uses a document.

    Texts without words are excluded, null is treated as a separate source, and duplicate rows count as one document.
    Adds ``epoch``, ``progress`` and ``position``, overwriting any existing columns with those names.
    """
    return apply_curriculum(docs, plan_curriculum(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_passages),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = settle(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the documents in training order")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
