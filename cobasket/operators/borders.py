"""Condensed itemset representations: closed itemsets, maximal itemsets and the negative border."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_remove, col, explode, struct, transform

from cobasket.operators.containment import count_support
from cobasket.operators.mining import closure_candidates, near_frequent_itemsets
from cobasket.plans.scratch import materialize


def with_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets with ``k > 1`` to one row per ``item``, adding the ``subset`` without it."""
    return (
        itemsets.filter(col("k") > 1)
        .withColumn("item", explode("itemset"))
        .withColumn("subset", array_remove("itemset", col("item")))
    )


def mine_closed(pairs: DataFrame, min_support: int) -> DataFrame:
    """Mine the closed frequent itemsets without enumerating all frequent itemsets."""
    return _drop_subsumed_candidates(closure_candidates(pairs, min_support), "support")


def mine_maximal(pairs: DataFrame, min_support: int) -> DataFrame:
    """Mine the maximal frequent itemsets without enumerating all frequent itemsets."""
    return _drop_subsumed_candidates(closure_candidates(pairs, min_support))


def _drop_subsumed_candidates(candidates: DataFrame, *match_cols: str) -> DataFrame:
    """Drop candidates that are a subset of another candidate with the same ``match_cols`` values.

    The candidates are treated as baskets, and each is kept only if no other basket contains it.
    """
    tagged = materialize(candidates).withColumnsRenamed({"itemset": "basket"})
    tagged = tagged.withColumn(
        "itemset",
        transform("basket", lambda item: struct(item.alias("item"), *match_cols)),
    )
    pairs = tagged.select("basket", explode("itemset").alias("item"))
    unsubsumed = count_support(pairs, tagged, "holders").filter("holders = 1")
    return unsubsumed.selectExpr("k", "basket AS itemset", "support")


def closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Filter a complete mining result to the itemsets with no superset of equal support."""
    return _without_superset(frequent, "support")


def maximal_itemsets(frequent: DataFrame) -> DataFrame:
    """Filter a complete mining result to the itemsets with no frequent superset."""
    return _without_superset(frequent)


def _without_superset(frequent: DataFrame, *match_cols: str) -> DataFrame:
    # Checking immediate supersets is enough: if any superset matches, so does one of size k + 1.
    frequent = materialize(frequent)
    subsumed = (
        with_subsets(frequent)
        .select(col("subset").alias("itemset"), *match_cols)
        .distinct()
    )
    # Spark underestimates the size after explode, so force a sort-merge join to avoid a broadcast.
    unsubsumed = frequent.join(
        subsumed.hint("merge"), ["itemset", *match_cols], "left_anti"
    )
    return unsubsumed.select(*frequent.columns)


def negative_border(pairs: DataFrame, min_support: int) -> DataFrame:
    """Return observed infrequent itemsets with ``k > 1`` whose proper subsets are all frequent."""
    itemsets = materialize(near_frequent_itemsets(pairs, min_support, 1))
    is_frequent = col("support") >= min_support
    frequent = itemsets.filter(is_frequent).select(col("itemset").alias("subset"))
    return (
        with_subsets(itemsets.filter(~is_frequent))
        .join(materialize(frequent), "subset", "left_semi")
        .groupBy("k", "itemset", "support")
        .count()
        .filter(col("count") == col("k"))
        .drop("count")
    )
