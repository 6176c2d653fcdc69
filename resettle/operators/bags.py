"""Compare two multisets of rows, which have no key and may contain any number of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join, prefilter
from resettle.operators.numbering import number_rows_by_group
from resettle.runtime import materialize, materialize_with_counts


def diff_multisets(current: DataFrame, desired: DataFrame) -> DataFrame | None:
    """Return differing rows as structs ``held`` (current) and ``wanted`` (desired), or None if there are none.

    Each row has a ``digest`` of its values and a nullable ``origin``. Rows that match on both cancel out.
    The remaining rows are paired one-to-one by digest, sorted by their columns, and unmatched rows are
    paired with null. Only counts are shuffled for rows that cancel out, and heavily duplicated rows are
    numbered across many tasks. Both inputs are scanned several times, so materialize them first if they
    are expensive to compute.
    """
    sides = {"held": current, "wanted": desired}
    left, right = (
        df.select(
            F.struct("digest", "origin").alias("identity"),
            F.struct("*").dropFields("digest").alias(side),
        )
        for side, df in sides.items()
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    count_diffs = combined.groupBy("identity").agg(
        F.expr("count(held) - count(wanted) AS balance")
    )
    mismatched_keys, counts = materialize_with_counts(
        count_diffs.filter("balance <> 0"), "uneven", n="true"
    )
    if not counts["n"]:
        return None

    candidates = lookup_join(
        prefilter(combined, mismatched_keys, "identity"),
        mismatched_keys,
        "identity",
        "left_semi",
    )
    candidates = candidates.selectExpr(
        "identity.digest", "held IS NULL AS is_wanted", *sides
    )
    numbered = materialize(
        number_rows_by_group(candidates, ["digest", "is_wanted"], list(sides), "copy"),
        "left-over",
    )
    left, right = (
        numbered.filter(F.isnotnull(side)).select("digest", "copy", side)
        for side in sides
    )
    pairs = left.join(right, ["digest", "copy"], "full").select(*sides)
    return pairs.filter(
        "held IS NULL OR wanted IS NULL OR NOT held.origin <=> wanted.origin"
    )
