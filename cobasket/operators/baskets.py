"""Operators for building, measuring and filtering baskets.

Baskets are represented as ``(basket, item)`` rows instead of arrays, so that a wide basket does
not have to fit in a single task.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    explode,
    expr,
    sort_array,
)

from cobasket.functions.itemsets import count_combinations
from cobasket.plans.limits import MAX_ROWS_PER_KEY
from cobasket.plans.partitioning import collect_by
from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.skew import find_keys_above
from cobasket.validation import require_at_least, require_fraction


def as_pairs(
    df: DataFrame,
    basket_col: str | Column,
    item_col: str | Column,
    *extra_cols: str | Column,
) -> DataFrame:
    """Select two columns as ``basket`` and ``item``, dropping rows where either is null.

    Swapping the two transposes the baskets. ``extra_cols`` are also selected, and rows with a null
    in any of them are dropped too.
    """
    basket_col, item_col = (
        F.col(col) if isinstance(col, str) else col for col in (basket_col, item_col)
    )
    pairs = df.select(basket_col.alias("basket"), item_col.alias("item"), *extra_cols)
    for name in pairs.columns:
        pairs = pairs.filter(F.col(name).isNotNull())
    return pairs


def pairs_from_lists(df: DataFrame, basket_col: str, items_col: str) -> DataFrame:
    """Explode an array column of items into pairs. A basket may span multiple input rows."""
    return as_pairs(
        df.select(basket_col, explode(items_col).alias("item")), basket_col, "item"
    )


def basket_sizes(pairs: DataFrame) -> DataFrame:
    """Return ``(basket, basket_size)``: the number of distinct items in each basket."""
    distinct_pairs = pairs.select("basket", "item").distinct()
    return distinct_pairs.groupBy("basket").agg(count("*").alias("basket_size"))


def item_supports(pairs: DataFrame) -> DataFrame:
    """Return ``(item, support)``: the number of baskets that contain each item."""
    distinct_pairs = pairs.select("basket", "item").distinct()
    return distinct_pairs.groupBy("item").agg(count("*").alias("support"))


def count_baskets(pairs: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return pairs.select("basket").distinct().count()


def support_for_share(basket_count: int, share: float) -> int:
    """Convert a ``share`` of the baskets to a minimum support count, using exact arithmetic."""
    require_fraction(share=share)
    return max(1, ceil(basket_count * Fraction(str(share))))


def large_baskets(pairs: DataFrame, larger_than: int) -> DataFrame:
    """Materialize the deduplicated pairs of baskets with more than ``larger_than`` distinct items.

    Each row includes its ``basket_size``. Raw row counts are cheap to pre-aggregate, so they are
    used to filter out most baskets before shuffling and to detect hot keys too large for one task.
    """
    require_at_least(0, larger_than=larger_than)
    pairs, is_hot = pairs.select("basket", "item"), F.col(
        "row_count"
    ) > MAX_ROWS_PER_KEY.of(pairs)
    candidate_baskets = snapshot(
        find_keys_above(pairs, ["basket"], larger_than), hot=count_if(is_hot)
    )

    def deduplicate_and_filter(df: DataFrame) -> DataFrame:
        df = df.join(candidate_baskets.frame, "basket", "left_semi")
        return (
            collect_by(df, ["basket"], collect_set("item").alias("items"))
            .filter(F.size("items") > larger_than)
            .selectExpr("basket", "items", "bigint(size(items)) AS basket_size")
            .select("basket", explode("items").alias("item"), "basket_size")
        )

    if not candidate_baskets.metrics["hot"]:
        return materialize(deduplicate_and_filter(pairs))
    hot_baskets = materialize(candidate_baskets.frame.filter(is_hot))
    hot_pairs = materialize(pairs.join(hot_baskets, "basket", "left_semi").distinct())
    hot_sizes = materialize(
        find_keys_above(hot_pairs, ["basket"], larger_than).toDF(
            "basket", "basket_size"
        )
    )
    non_hot_pairs = deduplicate_and_filter(
        pairs.join(hot_baskets, "basket", "left_anti")
    )
    return materialize(non_hot_pairs.unionByName(hot_pairs.join(hot_sizes, "basket")))


def basket_lists(pairs: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one ``(basket, items)`` row per basket, with sorted items and any ``agg_exprs``.

    Intended for final output: every basket must fit in a single row. Use :func:`basket_positions`
    if baskets may be too large for that.
    """
    items = sort_array(collect_set("item")).alias("items")
    return pairs.groupBy("basket").agg(items, *agg_exprs)


def basket_positions(pairs: DataFrame) -> DataFrame:
    """Number the items of each basket in sorted order, for baskets of any size.

    Returns one ``(basket, item, position, basket_size)`` row per item.
    """
    numbered = number_rows(pairs.select("basket", "item"), ["basket"], ["item"])
    return numbered.withColumnRenamed("group_size", "basket_size")


def basket_size_distribution(pairs: DataFrame) -> DataFrame:
    """Count the baskets, larger baskets, item pairs and item triples for each basket size.

    The triple count is an exact decimal, as one basket of four million items overflows a long.
    """
    histogram = (
        basket_sizes(pairs).groupBy("basket_size").agg(count("*").alias("baskets"))
    )
    # n pairs yield fewer than sqrt(2n) distinct sizes, so this unpartitioned window stays small.
    cumulative_count = expr("sum(baskets) OVER (ORDER BY basket_size DESC)")
    size = F.col("basket_size")
    basket_count = F.col("baskets")
    return histogram.select(
        size,
        basket_count,
        (cumulative_count - basket_count).alias("larger_baskets"),
        (basket_count * count_combinations(size, 2))
        .cast("long")
        .alias("pair_combinations"),
        (basket_count * count_combinations(size, 3))
        .cast("decimal(38, 0)")
        .alias("triple_combinations"),
    )
