"""Low-cost size estimates for the file migration. Tasks shuffle fixed-size sketches instead of rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from resettle.sources.tables import SourceLike, open_source

# 2**14 registers give a standard error below 1%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def approx_key_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the attachment count and approximate distinct owner and file counts per owner model."""

    def estimate_distinct(column: str) -> Column:
        # Hash the values first because the HLL sketch ignores empty strings.
        hashed_value = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed_value, _HLL_PRECISION))

    attachments_df = open_source(spark, source).table("ir_attachment")
    return attachments_df.groupBy("res_model").agg(
        F.count("*").alias("n_attachments"),
        estimate_distinct("res_id").alias("n_owners"),
        estimate_distinct("store_fname").alias("n_files"),
    )


def approx_file_size_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the maximum and approximate p50, p90 and p99 of recorded file sizes per owner model."""
    attachments_df = (
        open_source(spark, source)
        .table("ir_attachment")
        .filter("file_size IS NOT NULL")
    )
    stats_df = attachments_df.groupBy("res_model").agg(
        F.expr("count(*) AS n_sizes"),
        F.expr("max(file_size) AS max_size"),
        F.percentile_approx("file_size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
            "q"
        ),
    )
    return stats_df.selectExpr(
        "res_model", "n_sizes", "max_size", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_hot_owners(
    spark: SparkSession, source: SourceLike, min_percent: float = 1
) -> DataFrame:
    """Find hot keys: records that own at least ``min_percent`` percent of the attachments that have an owner.

    These have too many attachments for a single list or request. A frequent-items sketch returns a few
    hundred candidates, with no false negatives. A second scan counts each candidate exactly and
    aggregates the remaining owners into one group, which also gives the total.
    """
    attachments_df = open_source(spark, source).table("ir_attachment")
    owners_df = attachments_df.filter(
        "res_model IS NOT NULL AND res_id IS NOT NULL"
    ).selectExpr(
        "struct(res_model, res_id) AS owner", "xxhash64(res_model, res_id) AS digest"
    )
    candidates = owners_df.freqItems(["digest"], min_percent / 200).first()[0]
    is_candidate = (
        f"digest IN ({', '.join(f'{digest}L' for digest in candidates) or 'NULL'})"
    )
    counts_df = owners_df.groupBy(
        F.expr(f"if({is_candidate}, owner, NULL) AS owner")
    ).count()
    total = counts_df.select(F.sum("count")).scalar()
    hot_keys_df = counts_df.filter(
        F.isnotnull("owner") & (F.col("count") * 100 >= total * min_percent)
    )
    return hot_keys_df.selectExpr("owner.*", "count AS n_estimate")
