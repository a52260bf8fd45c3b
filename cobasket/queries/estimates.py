"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cobasket.operators import estimates
from cobasket.queries.common import (
    SUPPORT,
    business_pairs,
    stringify_array,
    resolve_output_path,
    user_pairs,
    load_watchlist,
)


def approx_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each business's distinct user count from small, mergeable sketches."""
    support_estimates = estimates.approx_item_supports(user_pairs(spark, data_dir))
    return support_estimates.selectExpr("item AS business_id", "estimate")


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter business pairs, shared by at least 0.2% of users, in bounded memory."""
    heavy_hitters = estimates.heavy_pairs(
        user_pairs(spark, data_dir), min_share=0.002, error_share=0.0005
    )
    return heavy_hitters.toDF("business_a", "business_b", "estimate")


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the itemsets with at least 0.5% support from a deterministic sample of baskets."""
    pairs = user_pairs(spark, data_dir)
    return stringify_array(
        estimates.sampled_itemsets(pairs, min_share=0.005, min_support=SUPPORT)
    )


def approx_itemset_support(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sketch per business and estimate watchlist support from the sketches alone."""
    path = resolve_output_path(spark, output_dir, "summaries")
    estimates.build_item_sketches(user_pairs(spark, data_dir)).write.parquet(path)
    support_estimates = estimates.estimate_support(
        spark.read.parquet(path), load_watchlist(spark, data_dir)
    )
    return support_estimates.select("itemset_id", "k", "estimate")


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and business basket size quantiles, to tune the size filter and detect skew."""
    user_quantiles, business_quantiles = (
        estimates.approx_size_quantiles(
            load_pairs(spark, data_dir), [500, 900, 990, 999]
        ).select(lit(direction).alias("direction"), "*")
        for direction, load_pairs in (
            ("user", user_pairs),
            ("business", business_pairs),
        )
    )
    return user_quantiles.unionByName(business_quantiles)
