import pytest
from pyspark.sql import functions as F

from resettle.operators.joins import anti_join, lookup_join, prefilter
from resettle.operators.keys import (
    ForeignKey,
    MissingKeyPolicy,
    build_crosswalk,
    build_foreign_key_patch,
    remap_foreign_keys,
)
from resettle.operators.updates import update_by_key
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    physical_plan,
    session_settings,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 8 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 90_000, 2).selectExpr("id AS key", "id * 10 AS value")


@pytest.fixture
def crosswalk(spark):
    target_df = spark.createDataFrame(
        [(8, 10), (1, 10), (7, 0), (9, None)], "id bigint, old_id bigint"
    )
    return build_crosswalk(target_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_large, skewed, even_keys, how):
    salted_df = lookup_join(skewed, even_keys, "key", how)
    assert "_salt" in physical_plan(salted_df)
    assert to_multiset(salted_df.toArrow()) == to_multiset(
        skewed.join(even_keys, "key", how).toArrow()
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    as_if_large, skewed, even_keys
):
    assert largest_partition_fraction(skewed.join(even_keys, "key", "left")) > 0.33
    assert largest_partition_fraction(lookup_join(skewed, even_keys, "key")) < 0.2


def test_duplicate_rows_are_distributed_across_partitions(
    spark, as_if_large, even_keys
):
    duplicates_df = spark.range(0, 90_000, 1, 64).select(
        F.expr("least(id + 8, 8) AS key")
    )
    assert (
        largest_partition_fraction(lookup_join(duplicates_df, even_keys, "key")) < 0.3
    )


def test_small_table_is_broadcast_without_salting(skewed, even_keys):
    plan = physical_plan(lookup_join(skewed, even_keys, "key"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_crosswalk_keeps_lowest_id_and_accepts_zero_key(crosswalk):
    assert collect_sorted_tuples(crosswalk) == [(0, 7), (10, 1)]


@pytest.mark.parametrize(
    ("on_miss", "expected"),
    [
        (MissingKeyPolicy.KEEP, [("hit", 1, 0), ("miss", 99, 1), ("null", None, 0)]),
        (MissingKeyPolicy.CLEAR, [("hit", 1, 0), ("miss", None, 1), ("null", None, 0)]),
        (MissingKeyPolicy.DROP, [("hit", 1, 0)]),
        (
            MissingKeyPolicy.REJECT,
            [("hit", 1, 0, None), ("miss", None, 0, "lost"), ("null", None, 0, "lost")],
        ),
    ],
)
def test_missing_key_policies(spark, crosswalk, on_miss, expected):
    df = spark.createDataFrame(
        [("hit", 10), ("miss", 99), ("null", None)], "name string, owner bigint"
    )
    assert (
        collect_sorted_tuples(
            remap_foreign_keys(df, ForeignKey("owner", crosswalk, on_miss, "lost"))
        )
        == expected
    )


def test_chained_remaps_accumulate_unmapped_key_count(spark, crosswalk):
    df = spark.createDataFrame([(98, 99)], "a bigint, b bigint")
    assert collect_sorted_tuples(
        remap_foreign_keys(
            remap_foreign_keys(df, ForeignKey("a", crosswalk)),
            ForeignKey("b", crosswalk),
        )
    ) == [(None, None, 2)]


def test_resolves_forward_circular_and_self_references(spark):
    legacy_df = spark.createDataFrame(
        [(2, 9), (3, 4), (4, 3), (9, 9), (5, 77)], "id bigint, parent_id bigint"
    )
    target_df = legacy_df.selectExpr("id + 100 AS id", "id AS old_id")
    patch_df = build_foreign_key_patch(
        target_df, legacy_df, ForeignKey("parent_id", build_crosswalk(target_df))
    )
    assert collect_sorted_tuples(patch_df, "id", "parent_id") == [
        (102, 109),
        (103, 104),
        (104, 103),
        (105, None),
        (109, 109),
    ]


def test_update_writes_nulls_preserves_other_columns_and_never_inserts(spark):
    target_df = spark.createDataFrame(
        [(n, "old", "kept") for n in (1, 2, 3)], "id bigint, phone string, email string"
    )
    changes = [(1, None, None), (2, "new", "no"), (4, "new", None)]
    patch_df = spark.createDataFrame(changes, "id bigint, phone string, reason string")
    assert collect_sorted_tuples(update_by_key(target_df, patch_df, ["phone"])) == [
        (1, None, "kept", (None,)),
        (2, "old", "kept", ("no",)),
        (3, "old", "kept", None),
    ]


def test_prefilter_drops_most_unmatched_rows_when_keys_exceed_broadcast_threshold(
    spark,
):
    names_df = spark.range(20_000).selectExpr("id", "sha1(string(id)) AS name")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        remaining_ids = {
            row.id
            for row in prefilter(
                names_df, names_df.filter("id % 10 = 0"), "name"
            ).collect()
        }
    assert remaining_ids >= set(range(0, 20_000, 10)) and len(remaining_ids) < 2500


@pytest.mark.parametrize(
    "threshold, least_in_place",
    [("10m", 18_000), ("16k", 17_500), ("1k", 0), ("-1", 0)],
)
def test_anti_join_is_exact_and_shuffles_only_candidate_matches(
    spark, threshold, least_in_place
):
    name_expr = "if(id % 100 = 1, NULL, sha1(string(id))) AS name"
    df = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", name_expr, "id DIV 5000 AS `read.by`"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        unmatched_df = anti_join(df, df.filter("id % 10 = 0 OR id = 1"), "name")
        actual = collect_sorted_tuples(
            unmatched_df.selectExpr("id", "`read.by` = spark_partition_id() AS stayed")
        )
    assert unmatched_df.columns == df.columns and [n for n, _ in actual] == [
        n for n in range(20_000) if n % 10
    ]
    assert sum(same_partition for _, same_partition in actual) >= least_in_place
