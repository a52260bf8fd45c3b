"""Frequent itemset mining over narrow, weighted baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, expr, sort_array, struct

from cobasket.operators.mining.codebook import Codebook
from cobasket.plans.partitioning import collect_by, repartition_for_explode, task_count
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.validation import require_at_least

# Limits on array length and subsets per item for enumerating all subsets in a single pass.
_MAX_ENUMERATION_WIDTH = 16
_SUBSETS_PER_ITEM = 16


def weighted_itemsets(
    pairs: DataFrame, weights: DataFrame, min_support: int
) -> DataFrame:
    """Return ``(k, itemset, support, ...)`` where the weighted support reaches ``min_support``.

    ``weights`` has one ``(basket, support, ...)`` row per basket, and each weight column is summed
    over the baskets that contain an itemset. Identical baskets are merged, so cost scales with the
    number of distinct baskets. Frequent prefixes are extended one item at a time until every suffix
    is short enough to enumerate its subsets. Each basket must fit in a single row.
    """
    require_at_least(1, min_support=min_support)
    weight_cols = weights.drop("basket").columns
    sums = [F.sum(name).alias(name) for name in weight_cols]

    def aggregate_frequent(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("codes").agg(*sums).filter(col("support") >= min_support)
        )

    def merge_duplicates(df: DataFrame) -> Snapshot:
        return snapshot(
            df.groupBy("codes", "rest").agg(*sums),
            items=expr("coalesce(sum(size(rest)), 0)"),
            subsets=expr("coalesce(sum(pow(2, size(rest))), 0)"),
            widest=expr("coalesce(max(size(rest)), 0)"),
        )

    codebook = Codebook.build(pairs)
    suffix = sort_array(collect_set("item")).alias("rest")
    baskets = collect_by(codebook.encode_pairs(pairs), ["basket"], suffix).join(
        weights, "basket"
    )
    levels = []
    prefixes = merge_duplicates(baskets.withColumn("codes", F.slice("rest", 1, 0)))
    while not _has_few_subsets(prefixes):
        candidates = (
            repartition_for_explode(prefixes.frame, prefixes.metrics["items"])
            .selectExpr("*", "posexplode(rest) AS (place, code)")
            .withColumn("codes", expr("array_append(codes, code)"))
            .withColumn("rest", expr("slice(rest, place + 2, size(rest))"))
        )
        levels.append(aggregate_frequent(candidates))
        extendable = candidates.filter("size(rest) > 0").join(
            levels[-1], "codes", "left_semi"
        )
        previous = prefixes
        prefixes = merge_duplicates(extendable)
        previous.discard()
    counts = reduce(
        DataFrame.union, levels, aggregate_frequent(_enumerate_subsets(prefixes))
    )
    decoded = codebook.decode(
        counts.select("codes", struct(*weight_cols).alias("support"))
    )
    return decoded.select("k", "itemset", "support.*")


def _has_few_subsets(prefixes: Snapshot) -> bool:
    metrics = prefixes.metrics
    return (
        metrics["widest"] <= _MAX_ENUMERATION_WIDTH
        and metrics["subsets"] <= _SUBSETS_PER_ITEM * metrics["items"]
    )


def _enumerate_subsets(prefixes: Snapshot) -> DataFrame:
    """Extend each prefix with every non-empty subset of its suffix, ``rest``.

    Range partitioning co-locates rows with the same leading items, so their subsets are partially
    aggregated before the shuffle.
    """
    num_tasks = task_count(prefixes.frame.sparkSession, prefixes.metrics["subsets"])
    subset = expr("filter(rest, (code, place) -> getbit(mask, place) = 1)")
    return (
        prefixes.frame.repartitionByRange(num_tasks, "codes", "rest")
        .withColumn("mask", expr("explode(sequence(1, shiftleft(1, size(rest)) - 1))"))
        .withColumn("codes", concat("codes", subset))
    )
