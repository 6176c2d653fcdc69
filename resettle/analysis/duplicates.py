"""Detect duplicate employee records in the legacy system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.operators.components import connected_components
from resettle.operators.joins import lookup_join
from resettle.runtime import materialize
from resettle.sources.tables import SourceLike, open_source

IDENTITY_DOCUMENT_COLUMNS = ("identification_id", "passport_id", "tin_no")

# Shorter values are treated as placeholders, such as "N/A" or "0".
MIN_ID_NUMBER_LENGTH = 6


def group_duplicate_employees(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group employee records that share an identity document number, directly or transitively.

    Numbers are compared case-insensitively on their ASCII letters and digits. ``person_id`` is the group's lowest
    id. Each record is linked only to the lowest id with the same number, which avoids a pair explosion on hot keys.
    """
    employees = open_source(spark, source).table("hr_employee")
    raw_numbers = employees.unpivot(
        "id", list(IDENTITY_DOCUMENT_COLUMNS), "paper", "number"
    ).filter("number IS NOT NULL")
    cleaned = materialize(
        raw_numbers.withColumn(
            "number", F.upper(F.regexp_replace("number", r"\P{Alnum}+", ""))
        ),
        "papers",
    )
    valid_numbers = cleaned.filter(F.length("number") >= MIN_ID_NUMBER_LENGTH)
    number_stats = valid_numbers.groupBy("paper", "number").agg(
        F.expr("min(id) AS b"), F.expr("count(*) AS n")
    )
    edges = lookup_join(
        valid_numbers, number_stats.filter("n > 1"), ["paper", "number"], "inner"
    ).selectExpr("id AS a", "b")
    return connected_components(edges).selectExpr(
        "id", "component AS person_id", "size AS group_size"
    )
