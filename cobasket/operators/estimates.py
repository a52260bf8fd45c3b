"""Approximate queries using mergeable sketches and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    size,
    theta_intersection_agg,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from cobasket.operators.baskets import basket_sizes, count_baskets, support_for_share
from cobasket.operators.mining import frequent_itemsets, sketched_pairs
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.plans.partitioning import repartition_by_keys
from cobasket.plans.skew import Salting
from cobasket.validation import require_at_least, require_fraction

# Samples are sized so that an itemset at the threshold has this expected support in the sample.
# The standard error of its estimate is then at most about 6%.
_EXPECTED_IN_SAMPLE = 250
# Scale the sample threshold by this factor to reduce false negatives from sampling error.
_SAMPLE_THRESHOLD_FACTOR = 0.9
_SAMPLE_HASH_BUCKETS = 2**40

_SKETCH_BYTES = 64 * 2**10


def approx_item_supports(pairs: DataFrame, log2_registers: int = 13) -> DataFrame:
    """Estimate the distinct baskets per item with HyperLogLog, in a single aggregation.

    Returns ``(item, estimate, sketch)``. The default gives a standard error of about 1%. Sketches
    from different loads can be merged with ``hll_union_agg``.
    """
    # Hash the basket id first, because sketches ignore the empty string, which is a valid id.
    sketch = hll_sketch_agg(xxhash64("basket"), log2_registers).alias("sketch")
    estimate = hll_sketch_estimate("sketch").alias("estimate")
    return pairs.groupBy("item").agg(sketch).select("item", estimate, "sketch")


def build_item_sketches(pairs: DataFrame, log2_entries: int = 12) -> DataFrame:
    """Return ``(item, sketch)``: a Theta sketch of each item's baskets, up to 64 KB by default."""
    sketch = theta_sketch_agg(xxhash64("basket"), log2_entries)
    return pairs.groupBy("item").agg(sketch.alias("sketch"))


def estimate_support(sketches: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add a support ``estimate`` to ``itemsets``, using only :func:`build_item_sketches` output."""
    estimates = (
        _with_item_sketches(itemsets, sketches)
        .groupBy("itemset")
        .agg(
            count("*").alias("known"), theta_intersection_agg("sketch").alias("shared")
        )
        .filter(col("known") == size("itemset"))
        .select("itemset", theta_sketch_estimate("shared").alias("estimate"))
    )
    return itemsets.join(estimates, "itemset", "left").select(
        *itemsets.columns, coalesce("estimate", lit(0)).alias("estimate")
    )


def _with_item_sketches(itemsets: DataFrame, sketches: DataFrame) -> DataFrame:
    """Explode each distinct itemset to one row per item and join that item's ``sketch``.

    The join copies a large sketch to many small rows, which adaptive query execution cannot
    predict. Items in many itemsets are salted so the copies per key fit within the broadcast limit.
    """
    exploded = (
        itemsets.select("itemset").distinct().withColumn("item", explode("itemset"))
    )
    max_rows_per_key = max(1, MAX_BROADCAST_BYTES.of(exploded) // _SKETCH_BYTES)
    salting = Salting.measure(exploded, "item", max_rows_per_key)
    salted = repartition_by_keys(salting.scatter(exploded, "itemset"), *salting.keys)
    return salted.join(salting.replicate(sketches).hint("merge"), salting.keys)


def approx_size_quantiles(
    pairs: DataFrame, per_milles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Return ``(per_mille, basket_size)`` quantiles, within a rank error of ``1 / accuracy``."""
    quantiles = percentile_approx(
        "basket_size", [n / 1000 for n in per_milles], accuracy
    )
    return (
        basket_sizes(pairs)
        .agg(quantiles.alias("sizes"))
        .select(posexplode("sizes").alias("place", "basket_size"))
        .select(lit(list(per_milles))[col("place")].alias("per_mille"), "basket_size")
    )


def heavy_pairs(pairs: DataFrame, min_share: float, error_share: float) -> DataFrame:
    """Return ``(item_a, item_b, estimate)`` for item pairs in at least ``min_share`` of baskets.

    There are no false negatives. An estimate exceeds the true support by at most ``error_share`` of
    the baskets, so pairs within that margin below the threshold may be false positives.
    """
    require_fraction(min_share=min_share, error_share=error_share)
    basket_count = count_baskets(pairs)
    heavy_hitters = sketched_pairs(
        pairs, support_for_share(basket_count, min_share), error_share * basket_count
    )
    return heavy_hitters.selectExpr(
        "itemset[0] AS item_a", "itemset[1] AS item_b", "support AS estimate"
    )


def sampled_itemsets(
    pairs: DataFrame, min_share: float, min_support: int = 1, seed: int = 0
) -> DataFrame:
    """Mine ``(k, itemset, estimate)`` from a sample of whole baskets (based on Toivonen, 1996).

    The threshold is ``min_share`` of the baskets or ``min_support``, whichever is larger. The
    sample size depends only on the relative threshold. Sampling by basket hash is deterministic.
    """
    require_at_least(1, min_support=min_support)
    threshold = max(min_support, support_for_share(count_baskets(pairs), min_share))
    sample_rate, sample_support = 1.0, threshold
    if threshold > _EXPECTED_IN_SAMPLE:
        sample_rate = _EXPECTED_IN_SAMPLE / threshold
        sample_support = ceil(_SAMPLE_THRESHOLD_FACTOR * _EXPECTED_IN_SAMPLE)
        hash_bucket = pmod(xxhash64(lit(seed), "basket"), lit(_SAMPLE_HASH_BUCKETS))
        pairs = pairs.filter(hash_bucket < sample_rate * _SAMPLE_HASH_BUCKETS)
    estimate = F.round(col("support") / sample_rate).cast("long").alias("estimate")
    return frequent_itemsets(pairs, sample_support).select("k", "itemset", estimate)
