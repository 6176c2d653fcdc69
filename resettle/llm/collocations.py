"""Find collocations: phrases whose words co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resettle.llm.corpus import BLOCK_BYTES, settle
from resettle.llm.phrase_counts import count_frequent_phrases
from resettle.operators.joins import SkewProfile, lookup_join
from resettle.operators.numbering import number_rows_by_group

_PHRASE_KEY = ["group", "phrase"]


def find_collocations(
    docs: DataFrame,
    group: Column,
    min_count: int = 100,
    max_words: int = 5,
    covered_percent: int = 100,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the frequent phrases in each group of documents, scored by ``score_phrases``.

    See ``count_frequent_phrases`` for how phrases are defined and how nulls, long texts and duplicate rows are handled.
    """
    return score_phrases(
        count_frequent_phrases(docs, group, min_count, max_words, block_bytes),
        covered_percent,
    )


def score_phrases(counts: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score the phrases of two or more words in the output of ``count_frequent_phrases``.

    A phrase's ``score`` is the minimum over its two-way splits. Each split scores 1000 times the ratio of
    the observed ``count`` to the count expected by chance from ``left_count`` and ``right_count`` among
    ``group_words`` words, rounded down using exact arithmetic. Ties go to the earliest split.

    A phrase is dropped as a fragment if a longer phrase containing it has at least ``covered_percent`` of its count.
    """
    # Wrap the group in a struct to make the joins null-safe.
    phrase_counts = counts.withColumn("group", F.struct("group"))
    multiword_phrases = phrase_counts.filter("n_words > 1")
    splits = multiword_phrases.withColumn(
        "cut", F.explode(F.expr("sequence(1, n_words - 1)"))
    ).selectExpr(
        *_PHRASE_KEY,
        "count",
        "cut",
        "substring_index(phrase, ' ', cut) AS left",
        "substring_index(phrase, ' ', cut - n_words) AS right",
    )
    skew_profile = SkewProfile(splits, ["group", "left"], ["group", "right"], ["group"])
    for side in ("left", "right"):
        side_counts = phrase_counts.selectExpr(
            "group", f"phrase AS {side}", f"count AS {side}_count"
        )
        splits = lookup_join(
            splits, side_counts, ["group", side], "inner", keys_like=skew_profile
        )
    group_sizes = (
        phrase_counts.filter("n_words = 0")
        .groupBy("group")
        .agg(F.max("count").alias("group_words"))
    )
    splits = lookup_join(splits, group_sizes, "group", "inner", keys_like=skew_profile)

    to_decimal = "CAST({} AS decimal(38, 0))".format
    score = F.expr(
        f"({to_decimal('count')} * group_words * 1000) DIV ({to_decimal('left_count')} * right_count)"
    )
    min_split = F.min(
        F.struct(
            score.alias("score"),
            "cut",
            "count",
            "left_count",
            "right_count",
            "group_words",
        )
    )
    scored = (
        splits.groupBy(*_PHRASE_KEY)
        .agg(min_split.alias("weakest"))
        .select(*_PHRASE_KEY, "weakest.*")
    )
    without_fragments = scored.join(
        _covering_counts(phrase_counts), _PHRASE_KEY, "left"
    ).filter(
        f"covering IS NULL OR {to_decimal('covering')} * 100 < {to_decimal('count')} * {int(covered_percent)}"
    )
    return without_fragments.select(
        "group.group",
        "phrase",
        "count",
        "left_count",
        "right_count",
        "group_words",
        "score",
    )


def top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return each group's ``top_n`` collocations with their ``rank``, ordered by score, count, then phrase bytes.

    Large groups are range-partitioned and ranked across many tasks.
    """
    order_by = F.desc("score"), F.desc("count"), "phrase"
    return number_rows_by_group(
        settle(collocations, "collocations"), ["group"], order_by, "rank"
    ).filter(F.col("rank") <= top_n)


def _covering_counts(counts: DataFrame) -> DataFrame:
    """Return, for each phrase, the highest count of any longer phrase that contains it.

    Only one-word extensions are checked, since longer ones cannot be more frequent.
    """
    subphrases_sql = "array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words))"
    subphrases = counts.filter("n_words > 2").select(
        "group", F.explode(F.expr(subphrases_sql)).alias("phrase"), "count"
    )
    return subphrases.groupBy(*_PHRASE_KEY).agg(F.max("count").alias("covering"))
