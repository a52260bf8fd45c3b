"""Exploratory mining: threshold sweeps, anchored itemsets and top-N itemsets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    col,
    desc,
    explode,
    lit,
    sort_array,
    try_divide,
)

from cobasket.operators.baskets import item_supports, large_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.ranking import top_per_group, top_rows
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.validation import require_at_least


def threshold_sweep(
    pairs: DataFrame, size_filters: Sequence[int], supports: Sequence[int]
) -> DataFrame:
    """Summarize frequent itemsets over a grid of thresholds in a single mining run.

    Returns ``(size_filter, min_support, k, itemsets, max_support)``.
    """
    for size_filter in size_filters:
        require_at_least(0, size_filter=size_filter)
    filters = sorted(set(size_filters))
    supports = sorted(set(supports))
    # Every basket passes a filter of 0, so sizes are only needed for baskets above the next filter.
    filtered = pairs.select("basket", "item", lit(0).alias("size_filter"))
    filtered = filtered.filter(lit(0 in filters))
    if positive_filters := [size_filter for size_filter in filters if size_filter > 0]:
        sized_pairs = large_baskets(pairs, positive_filters[0])
        exploded = sized_pairs.withColumn("size_filter", explode(lit(positive_filters)))
        filtered = filtered.union(
            exploded.filter("basket_size > size_filter").drop("basket_size")
        )
    return (
        frequent_itemsets(filtered, supports[0], by=["size_filter"])
        .withColumn("min_support", explode(lit(supports).cast("array<long>")))
        .filter(col("support") >= col("min_support"))
        .groupBy("size_filter", "min_support", "k")
        .agg(F.count("*").alias("itemsets"), F.max("support").alias("max_support"))
    )


def most_popular_item(pairs: DataFrame) -> Any:
    """Return the item with the highest support (smallest on ties), or ``None`` for empty input."""
    top = item_supports(pairs).orderBy(desc("support"), "item").first()
    return None if top is None else top["item"]


def anchored_itemsets(pairs: DataFrame, anchor: Any, min_support: int) -> DataFrame:
    """Return the frequent itemsets that contain ``anchor`` and at least one other item.

    Only baskets containing the anchor are mined. ``anchor_share`` is the fraction of those baskets
    that contain the itemset.
    """
    anchor = lit(anchor).cast(pairs.schema["item"].dataType)
    baskets = snapshot(pairs.filter(col("item") == anchor).select("basket").distinct())
    other_items = pairs.filter(col("item") != anchor).join(
        baskets.frame, "basket", "left_semi"
    )
    return frequent_itemsets(materialize(other_items), min_support).select(
        (col("k") + 1).alias("k"),
        sort_array(array_append("itemset", anchor)).alias("itemset"),
        "support",
        try_divide("support", lit(baskets.rows)).alias("anchor_share"),
    )


def top_itemsets(pairs: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent itemsets of two or more items, with their ``position``.

    Ties are broken by ascending size, then by items. An itemset therefore ranks after all of its
    subsets, so the top pairs bound the items, support and size of every other candidate.
    """
    require_at_least(1, limit=limit)
    top = _top_pairs(pairs, limit)
    candidates = top.frame
    # Any larger itemset, together with its subsets of two or more items, would exceed the limit.
    max_size = next(k for k in count(2) if 2 ** (k + 1) - k - 2 > limit)
    if max_size > 2:
        items = materialize(
            top.frame.select(explode("itemset").alias("item")).distinct()
        )
        min_support = top.metrics["lowest"] + 1 if top.rows == limit else 1
        larger_itemsets = frequent_itemsets(
            pairs.join(items, "item", "left_semi"),
            min_support,
            min_size=3,
            max_size=max_size,
        )
        candidates = candidates.unionByName(larger_itemsets)
    return top_rows(candidates, _popularity_order(), limit)


def _popularity_order() -> list[Column]:
    return [desc("support"), asc("k"), asc("itemset")]


def _top_pairs(pairs: DataFrame, limit: int) -> Snapshot:
    """Find the top ``limit`` pairs by lowering an estimated minimum support until enough qualify."""

    def mine_pairs(df: DataFrame, min_support: int) -> DataFrame:
        return frequent_itemsets(df, min_support, min_size=2, max_size=2)

    def snapshot_top(itemsets: DataFrame) -> Snapshot:
        return snapshot(
            itemsets.orderBy(_popularity_order()).limit(limit), lowest=F.min("support")
        )

    top_items = pairs.groupBy("item").count().orderBy(desc("count")).limit(2 * limit)
    min_support = max(2, (top_items.agg(F.min("count")).first()[0] or 0) // 2)
    top = snapshot_top(mine_pairs(pairs, min_support))
    while top.rows < limit and min_support > 2:
        min_support = max(2, min_support // 3)
        top = snapshot_top(mine_pairs(pairs, min_support))
    if top.rows == limit:
        return top

    # Fill the remaining positions with pairs of support 1, in item order. A basket's first
    # limit + 1 items already form ``limit`` pairs that sort before any pair with a later item.
    deduped = pairs.select("basket", "item").distinct()
    fallback = mine_pairs(
        materialize(top_per_group(deduped, ["basket"], ["item"], limit + 1)), 1
    )
    return snapshot_top(
        top.frame.unionByName(fallback.join(top.frame, "itemset", "left_anti"))
    )
