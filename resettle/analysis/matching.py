"""Record linkage between manually entered target records and legacy employees.

1. Normalization: name, email and phone are reduced to their letters and digits. Two values are one typo
   apart if deleting at most one character from each gives the same *deletion variant* (the ``form`` column).
2. Blocking: legacy employees are indexed by every combination of the three values, including combinations
   with one value replaced by a variant. Each target record probes the index with all of its own combinations.
   Employees that share a blocking key are represented by their lowest id, while any that agree on another
   field are found through a more specific key. Each probe therefore yields at most one candidate, even for
   a switchboard number shared by millions or a range of consecutive numbers, and the work per record
   depends only on the length of its values.
3. Scoring: a logistic regression trained on already linked records learns a weight for each agreement level.
   The same records are used to tune the score threshold below which the best candidate is rejected.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resettle.operators.joins import lookup_join
from resettle.plans.migration import Migration
from resettle.runtime import materialize
from resettle.sources.tables import SourceLike
from resettle.targets.models import EMPLOYEE

FIELDS = ("name", "work_email", "work_phone")

# Hold out every fifth linked record and match it as if unlinked, so that accuracy can be measured.
HOLDOUT_MODULUS = 5

# Candidates scoring at or below this are always rejected, even if the learned threshold is lower.
MIN_SCORE = 0.01

# Common placeholders for missing values, normalized to letters and digits.
_NULL_PLACEHOLDERS = ("na", "null", "none", "0")

# A fuzzy match on a value shorter than this is weaker evidence, so it gets a separate weight.
_SHORT_VALUE_LENGTH = 5

# Sentinel key for a missing value. Null is reserved as the wildcard in blocking keys.
_MISSING_KEY = "0L"

# Agreement levels between two values, strongest first, with their prior log odds.
# Clearly different values have a weight of 0.
_AGREEMENT_WEIGHTS = {
    "identical": 4.0,
    "equivalent": 3.5,
    "mistyped": 3.0,
    "mistyped_short": 2.0,
    "both_missing": 1.5,
    "one_missing": 0.5,
}

# SQL feature expressions mapped to their prior weights.
_PRIOR_WEIGHTS = {
    "1": -4.0,
    "crowding": -1.0,
    "int(outdone)": 0.0,
    **{
        f"int({field} = '{level}')": weight
        for field in FIELDS
        for level, weight in _AGREEMENT_WEIGHTS.items()
    },
}

# Far more than needed for convergence, even though each step changes a weight by at most 0.5.
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class MatchModel:
    """Logistic regression model holding the learned weight of each feature."""

    weights: dict[str, float]

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that both records in a pair refer to the same person."""
        log_odds = " + ".join(
            f"({weight}D) * {feature}" for feature, weight in self.weights.items()
        )
        return pairs.withColumn("score", F.expr(f"1 / (1 + exp(-({log_odds})))"))


def match_hand_entered_employees(
    spark: SparkSession, source: SourceLike, target_dir: str | None = None
) -> DataFrame:
    """Find the most likely legacy match, if any, for each target employee without a legacy id.

    Linking them prevents a load from creating duplicates. Records marked ``held_out`` do have a legacy id,
    which is masked during matching: compare it with ``matched_id`` to evaluate accuracy.
    """
    migration = Migration.under_way(spark, source, target_dir)
    is_held_out = f"old_id IS NOT NULL AND id % {HOLDOUT_MODULUS} = 0"
    records = migration.target.read(EMPLOYEE).selectExpr(
        "id",
        f"{is_held_out} AS held_out",
        f"if({is_held_out}, NULL, old_id) AS old_id",
        *FIELDS,
    )
    matches = match_records(
        records.drop("held_out"), migration.source.table("hr_employee")
    )
    return (
        records.filter("old_id IS NULL")
        .select("id", "held_out")
        .join(matches, "id", "left")
    )


def match_records(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ``(id, matched_id, score)`` for the ``records`` that match one of ``employees``.

    Both inputs must have ``id`` and the comparison fields. Records with an ``old_id`` are used as training examples.
    """
    target_df = materialize(
        _normalize_fields(records.select("id", "old_id", *FIELDS)), "typed"
    )
    legacy_df = materialize(_normalize_fields(employees.select("id", *FIELDS)), "known")
    candidates = materialize(_candidates(target_df, legacy_df), "candidates")
    pairs = materialize(_compare(candidates, target_df, legacy_df), "pairs")

    scored = _learn(pairs.filter("old_id IS NOT NULL")).score(pairs)
    best = scored.groupBy("id", "old_id").agg(
        F.expr("min(struct(-score AS rank, matched_id)) AS best")
    )
    best = best.selectExpr("id", "old_id", "best.matched_id", "-best.rank AS score")
    return best.filter(
        F.col("score")
        > _find_best_threshold(best.filter("old_id IS NOT NULL"), legacy_df)
    ).drop("old_id")


def _normalize_fields(df: DataFrame) -> DataFrame:
    """Replace each field with a struct of its raw ``text``, normalized ``plain`` value and exact-match ``key``."""
    placeholders = ", ".join(f"'{text}'" for text in ("", *_NULL_PLACEHOLDERS))
    token_cols = {
        f"{field}_words": F.expr(
            rf"split(lower({field}), r'[^\p{{L}}\p{{N}}\p{{M}}]+')"
        )
        for field in FIELDS
    }
    normalized_cols = {
        f"{field}_plain": F.expr(f"concat_ws('', {field}_words)") for field in FIELDS
    }

    def build_struct_expr(field: str) -> str:
        # Sort name tokens so that the key is independent of word order.
        canonical = (
            f"concat_ws('', sort_array({field}_words))"
            if field == "name"
            else f"{field}_plain"
        )
        key = f"if({field}_plain IN ({placeholders}), {_MISSING_KEY}, xxhash64('{field}', {canonical}))"
        return (
            f"struct({field} AS text, {field}_plain AS plain, {key} AS key) AS {field}"
        )

    other_cols = [name for name in df.columns if name not in FIELDS]
    return (
        df.withColumns(token_cols)
        .withColumns(normalized_cols)
        .selectExpr(*other_cols, *map(build_struct_expr, FIELDS))
    )


def _shared_fuzzy_variants(target_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Return ``(key, form)`` for both sides of each deletion variant shared by differing target and legacy values.

    A variant's hash is the XOR of its (position, character) hashes. All variants of a value can therefore
    be computed from two window aggregates, without copying the string.
    """

    def unpivot_values(df: DataFrame, is_target: bool) -> DataFrame:
        fields = df.unpivot([], list(FIELDS), "field", "value").select(
            "field", "value.plain", "value.key"
        )
        return fields.filter(f"key <> {_MISSING_KEY}").withColumns(
            {"typed": F.lit(is_target), "known": F.lit(not is_target)}
        )

    grouped = (
        unpivot_values(target_df, True)
        .union(unpivot_values(legacy_df, False))
        .groupBy("field", "plain", "key")
    )
    # Append a null sentinel to each value: deleting it yields the unmodified value as a variant.
    chars = (
        grouped.agg(
            F.expr("bool_or(typed) AS typed"), F.expr("bool_or(known) AS known")
        )
        .selectExpr("*", "xxhash64(plain) AS value")
        .selectExpr(
            "* EXCEPT (plain)",
            "posexplode(array_append(split(plain, ''), NULL)) AS (place, letter)",
        )
    )
    char_hash, shifted_hash = (
        F.expr(f"if(letter IS NULL, 0L, xxhash64(place - {shift}, letter))")
        for shift in (0, 1)
    )
    by_value = Window.partitionBy("key", "value").orderBy("place")
    prefix_xor = (
        F.bit_xor(char_hash.bitwiseXOR(shifted_hash))
        .over(by_value.rowsBetween(Window.unboundedPreceding, 0))
        .bitwiseXOR(char_hash)
    )
    shifted_xor = F.bit_xor(shifted_hash).over(
        by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    variants = chars.select(
        "key",
        "typed",
        "known",
        F.xxhash64("field", prefix_xor.bitwiseXOR(shifted_xor)).alias("form"),
    )

    # The number of values per variant is bounded by alphabet size and variant length, regardless of table size.
    by_variant = Window.partitionBy("form")
    on_both_sides = F.bool_or("typed").over(by_variant) & F.bool_or("known").over(
        by_variant
    )
    keys_differ = F.min("key").over(by_variant) != F.max("key").over(by_variant)
    return (
        variants.withColumn("shared", on_both_sides & keys_differ)
        .filter("shared")
        .select("key", "form")
        .distinct()
    )


def _candidates(target_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Generate candidate pairs ``(id, matched_id, n_alike, outdone)`` by joining on blocking keys.

    ``n_alike`` is the size of the smallest block that produced the candidate. ``outdone`` is true if the
    candidate has no exact value match with the record while another employee does.
    """
    variants = materialize(_shared_fuzzy_variants(target_df, legacy_df), "forms")

    def build_blocking_keys(df: DataFrame, *fallback_keys: str) -> DataFrame:
        """Emit keys from each row's values, using at most one variant and any mix of ``fallback_keys``."""
        exact_keys = df.selectExpr(
            "id", *(f"{field}.key AS {field}" for field in FIELDS)
        )
        exploded_keys = exact_keys.selectExpr(
            "*", f"explode(array({', '.join(FIELDS)})) AS key"
        )
        expanded = exact_keys.unionByName(
            lookup_join(exploded_keys, variants, "key", "inner"),
            allowMissingColumns=True,
        )
        for field in FIELDS:
            choices = f"if(key = {field}, array(form), array_distinct(array({field}, {', '.join(fallback_keys)})))"
            expanded = expanded.withColumn(field, F.expr(f"explode({choices})"))
        has_value = " OR ".join(f"{field} <> {_MISSING_KEY}" for field in FIELDS)
        blocking_key = f"xxhash64({', '.join(f'coalesce({field}, 1L)' for field in FIELDS)}) AS cell"
        return expanded.filter(has_value).selectExpr(
            "id", blocking_key, "form IS NULL AS exact"
        )

    index = (
        build_blocking_keys(legacy_df, "NULL")
        .groupBy("cell")
        .agg(F.expr("min(id) AS matched_id"), F.expr("count(*) AS n"))
    )
    hits = lookup_join(
        build_blocking_keys(target_df, "NULL", _MISSING_KEY), index, "cell", "inner"
    )
    candidates = hits.groupBy("id", "matched_id").agg(
        F.expr("min(n) AS n_alike"), F.expr("bool_or(exact) AS exact")
    )
    return candidates.selectExpr(
        "* EXCEPT (exact)",
        "NOT exact AND bool_or(exact) OVER (PARTITION BY id) AS outdone",
    )


def _compare(
    candidates: DataFrame, target_df: DataFrame, legacy_df: DataFrame
) -> DataFrame:
    """Add the record's ``old_id``, ``crowding`` (log block size) and field agreement levels to each candidate pair."""

    def build_agreement_expr(field: str) -> str:
        left, right = field, f"other.{field}"
        return f"""CASE
            WHEN {left}.key = {_MISSING_KEY} AND {right}.key = {_MISSING_KEY} THEN 'both_missing'
            WHEN {left}.key = {_MISSING_KEY} OR {right}.key = {_MISSING_KEY} THEN 'one_missing'
            WHEN {left}.text = {right}.text THEN 'identical'
            WHEN {left}.key = {right}.key THEN 'equivalent'
            WHEN levenshtein({left}.plain, {right}.plain, 2) < 0 THEN 'different'
            WHEN length({left}.plain) < {_SHORT_VALUE_LENGTH} THEN 'mistyped_short'
            ELSE 'mistyped'
        END AS {field}"""

    legacy_lookup = legacy_df.selectExpr("id AS matched_id", "struct(*) AS other")
    pairs = lookup_join(
        candidates.join(target_df, "id"), legacy_lookup, "matched_id", "inner"
    )
    log_block_size = "int(ceil(log2(n_alike))) AS crowding"
    return pairs.selectExpr(
        "id",
        "old_id",
        "matched_id",
        log_block_size,
        "outdone",
        *map(build_agreement_expr, FIELDS),
    )


def _learn(examples: DataFrame) -> MatchModel:
    """Fit the weights with Newton's method, regularized towards the prior so that a small training set is enough.

    Pairs are counted per agreement pattern in Spark. Only a few thousand patterns are possible, so the
    counts are safe to collect to the driver.
    """
    patterns = examples.groupBy(
        F.expr(f"array({', '.join(_PRIOR_WEIGHTS)}) AS features")
    )
    pattern_counts = sorted(
        patterns.agg(F.count("*"), F.expr("count_if(matched_id = old_id)")).collect()
    )
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    weights = prior.copy()
    if pattern_counts:
        features, n_pairs, n_matches = (
            np.array(column, dtype=float) for column in zip(*pattern_counts)
        )
        for _ in range(_NEWTON_STEPS):
            probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
            gradient = features.T @ (n_matches - n_pairs * probs) - (weights - prior)
            hessian = (
                features.T * (n_pairs * probs * (1 - probs))
            ) @ features + np.eye(len(prior))
            step = np.linalg.solve(hessian, gradient)
            weights += step / max(1.0, 2 * np.abs(step).max())
    return MatchModel(dict(zip(_PRIOR_WEIGHTS, weights.tolist())))


def _find_best_threshold(examples: DataFrame, legacy_df: DataFrame) -> float:
    """Return the score threshold that maximizes accuracy on ``examples``, floored at ``MIN_SCORE``.

    The number of distinct scores is bounded by the number of agreement patterns, so they are safe to collect.
    """
    legacy_ids = legacy_df.selectExpr("id AS old_id", "true AS still_there")
    rejection_gain = F.expr(
        "count_if(still_there IS NULL) - count_if(matched_id = old_id)"
    )
    gains = (
        lookup_join(examples, legacy_ids, "old_id").groupBy("score").agg(rejection_gain)
    )
    threshold, cumulative_gain, best_gain = 0.0, 0, 0
    for score, gain in sorted(gains.collect()):
        cumulative_gain += gain
        if cumulative_gain > best_gain:
            threshold, best_gain = score, cumulative_gain
    return max(threshold, MIN_SCORE)
