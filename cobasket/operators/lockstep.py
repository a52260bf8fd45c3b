"""Detect baskets that repeatedly visit the same items at about the same time.

Visits are joined on time buckets (``cell``) as long as the window. A *hot* item, with very many
baskets in one bucket, would make that self-join quadratic. To avoid this, candidate generation
excludes each basket's ``min_items - 2`` hottest items. Any qualifying pair of baskets still
co-occurs at a non-hot item or at the two least hot items it shares. Hot items are therefore joined
on two visits at once, a key that few baskets share by chance. Co-occurrences at hot items are then
counted for the candidate pairs only.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    least,
    lit,
    struct,
    unix_micros,
)

from cobasket.functions.utc import to_microseconds, time_bucket
from cobasket.plans.limits import MAX_BASKET_WIDTH, MAX_CROWD_SIZE
from cobasket.plans.partitioning import repartition_by_keys
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.skew import Salting, find_keys_above, split_by_keys
from cobasket.validation import require_at_least


def lockstep_baskets(
    pairs: DataFrame, time: str, window: timedelta, min_items: int
) -> DataFrame:
    """Return ``(basket_a, basket_b, items)`` for baskets co-occurring at ``min_items`` or more items.

    Two baskets co-occur at an item if they visit it at most ``window`` apart.
    """
    require_at_least(1, min_items=min_items, window=to_microseconds(window))
    eligible_baskets = materialize(find_keys_above(pairs, ["basket"], min_items - 1))
    epoch_micros = unix_micros(time)
    # All visits in a bucket co-occur. Across two buckets, only the closest timestamps matter.
    visits = materialize(
        pairs.groupBy("basket", "item", time_bucket(time, window).alias("cell"))
        .agg(F.min(epoch_micros).alias("first"), F.max(epoch_micros).alias("last"))
        .join(eligible_baskets, "basket", "left_semi")
    )
    hot_items = snapshot(
        find_keys_above(visits, ["item", "cell"], MAX_CROWD_SIZE.of(pairs))
        .groupBy("item")
        .agg(F.max("row_count").alias("crowd"))
    )
    if hot_items.rows:
        counts = _count_skewed_cooccurrences(visits, hot_items.frame, window, min_items)
    else:
        counts = (
            _find_cooccurrences(visits, window)
            .groupBy("a", "b")
            .agg(count("*").alias("items"))
        )
    return counts.filter(F.col("items") >= min_items).toDF(
        "basket_a", "basket_b", "items"
    )


def _alias_join_side(visits: DataFrame, name: str) -> DataFrame:
    return visits.selectExpr(
        f"basket AS {name}",
        "item",
        "cell",
        f"first AS first_{name}",
        f"last AS last_{name}",
    )


def _explode_time_buckets(visits: DataFrame, *offsets: int) -> DataFrame:
    return visits.withColumn(
        "cell", explode(array(*(F.col("cell") + n for n in offsets)))
    )


def _within_window(window: timedelta) -> Column:
    return expr("greatest(first_a - last_b, first_b - last_a)") <= to_microseconds(
        window
    )


def _deduplicate_cooccurrences(matches: DataFrame) -> DataFrame:
    return matches.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "item"
    ).distinct()


def _find_cooccurrences(visits: DataFrame, window: timedelta) -> DataFrame:
    """Return the distinct ``(a, b, item)`` rows where baskets ``a < b`` co-occur at ``item``."""
    earlier = repartition_by_keys(
        _explode_time_buckets(_alias_join_side(visits, "a"), 0, 1), "item", "cell"
    )
    matches = earlier.join(
        _alias_join_side(visits, "b").hint("merge"), ["item", "cell"]
    )
    return _deduplicate_cooccurrences(
        matches.filter((F.col("a") != F.col("b")) & _within_window(window))
    )


def _meetings_in_crowds(
    in_crowd: DataFrame, window: timedelta, min_items: int
) -> DataFrame:
    """Generate candidate basket pairs ``(a, b)`` from the hot-item visits in ``in_crowd``.

    Includes every pair that co-occurs at ``min_items`` or more hot items. May contain duplicates.
    """
    if min_items == 1:
        return _single_item_cooccurrences(in_crowd, in_crowd, window)
    hot_items = in_crowd.select("basket", "item", "crowd").distinct()
    excluded = top_per_group(
        hot_items, ["basket"], [desc("crowd"), "item"], min_items - 2
    )
    visits = materialize(in_crowd.join(excluded, ["basket", "item"], "left_anti"))
    # A basket with very many visits yields too many visit pairs, so it is joined on single visits.
    wide_baskets = snapshot(
        find_keys_above(visits, ["basket"], MAX_CROWD_SIZE.of(visits))
    )
    regular, wide = split_by_keys(visits, ["basket"], wide_baskets)
    candidates = _two_item_cooccurrences(regular, window)
    return (
        candidates
        if wide is None
        else candidates.union(_single_item_cooccurrences(wide, visits, window))
    )


def _single_item_cooccurrences(
    probe_visits: DataFrame, all_visits: DataFrame, window: timedelta
) -> DataFrame:
    def with_join_key(visits: DataFrame) -> DataFrame:
        return visits.withColumn("key", struct("item", "cell")).drop("item", "cell")

    probes = with_join_key(
        _explode_time_buckets(_alias_join_side(probe_visits, "a"), -1, 0, 1)
    )
    matches = _tiled_skew_join(probes, with_join_key(_alias_join_side(all_visits, "b")))
    cooccurrences = matches.filter((F.col("a") != F.col("b")) & _within_window(window))
    return cooccurrences.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")


def _two_item_cooccurrences(visits: DataFrame, window: timedelta) -> DataFrame:
    """Return ``(a, b)``, ``a < b``, per pair of visits to different items where both co-occur."""
    visit = struct("item", "cell", "first", "last")
    visit_pairs = (
        visits.groupBy("basket")
        .agg(collect_list(visit).alias("visits"))
        .withColumn("x", explode("visits"))
        .withColumn("y", explode("visits"))
        .filter("x.item < y.item")
    )
    probes = visit_pairs.withColumn("shift", explode(lit(list(range(9))))).selectExpr(
        "basket AS a",
        "x AS x_a",
        "y AS y_a",
        "xxhash64(x.item, x.cell + shift % 3 - 1, y.item, y.cell + shift DIV 3 - 1) AS key",
    )
    targets = visit_pairs.selectExpr(
        "basket AS b", "x", "y", "xxhash64(x.item, x.cell, y.item, y.cell) AS key"
    )
    gaps = [f"{col}_a.first - {col}.last, {col}.first - {col}_a.last" for col in "xy"]
    match_condition = (
        f"a < b AND greatest({', '.join(gaps)}) <= {to_microseconds(window)}"
    )
    return _tiled_skew_join(probes, targets).filter(match_condition).select("a", "b")


def _tiled_skew_join(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join on ``key``, salting any remaining hot keys by basket ``b`` to spread them over tasks."""
    salting = Salting.measure(targets, "key", max(1, MAX_BASKET_WIDTH.of(targets) // 2))
    tiles = repartition_by_keys(salting.scatter(targets, "b"), *salting.keys)
    return salting.replicate(probes).join(tiles.hint("merge"), salting.keys)


def _count_skewed_cooccurrences(
    visits: DataFrame, hot_items: DataFrame, window: timedelta, min_items: int
) -> DataFrame:
    """Return ``(a, b, items)`` co-occurrence counts, exact for pairs that reach ``min_items``."""
    hot_visits = materialize(visits.join(hot_items, "item"))
    non_hot_matches = _find_cooccurrences(
        visits.join(hot_items, "item", "left_anti"), window
    )
    candidates = (
        non_hot_matches.selectExpr("a", "b", "1 AS items")
        .union(
            _meetings_in_crowds(hot_visits, window, min_items).selectExpr("a", "b", "0")
        )
        .groupBy("a", "b")
        .agg(F.sum("items").alias("items"))
    )
    stats = materialize(
        hot_visits.groupBy("basket").agg(count_distinct("item"), count("*"))
    )
    for side in "ab":
        candidates = candidates.join(
            stats.toDF(side, f"crowded_{side}", f"visits_{side}"), side, "left"
        )
    viable_candidates = materialize(
        candidates.fillna(0, ["crowded_a", "crowded_b"]).filter(
            F.col("items") + least("crowded_a", "crowded_b") >= min_items
        )
    )

    # Use the basket with fewer visits as the probe side of the lookup.
    probes = viable_candidates.selectExpr(
        "if(visits_a <= visits_b, a, b) AS a", "if(visits_a <= visits_b, b, a) AS b"
    )
    matches = _explode_time_buckets(
        probes.join(_alias_join_side(hot_visits, "a"), "a"), -1, 0, 1
    ).join(_alias_join_side(hot_visits, "b"), ["b", "item", "cell"])
    hot_matches = _deduplicate_cooccurrences(
        matches.filter(_within_window(window))
    ).selectExpr("a", "b", "1 AS items")
    counts = viable_candidates.select("a", "b", "items").unionByName(hot_matches)
    return counts.groupBy("a", "b").agg(F.sum("items").alias("items"))
