"""Itemset mining by utility and outcome lift rather than frequency alone."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from cobasket.operators.baskets import support_for_share
from cobasket.operators.containment import count_support
from cobasket.operators.mining import frequent_itemsets
from cobasket.operators.mining.weighted import weighted_itemsets
from cobasket.operators.mining.wide import find_wide_baskets
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.plans.partitioning import collect_by, core_count, repartition_for_explode
from cobasket.plans.scratch import Snapshot, materialize, snapshot

# Maximum number of itemset sizes generated from one materialized prefix table.
_SIZES_PER_TABLE = 4


def high_utility_itemsets(
    pairs: DataFrame, utility_col: str, min_share: float
) -> DataFrame:
    """Mine the itemsets that account for at least ``min_share`` of the total utility.

    Returns ``(k, itemset, support, utility)``. ``utility_col`` must hold non-negative integers. An
    itemset's utility is the sum of its items' utilities in the baskets that contain the full
    itemset, so it may qualify even if its subsets do not. A prefix is extended while its
    remaining-utility upper bound meets the threshold (Liu and Qu, 2012). Items with insufficient
    transaction-weighted utilization (TWU) are pruned first. Each basket's remaining items must fit
    in one row.

    Because a basket has many prefixes, they are recomputed for each size. They are materialized
    only when pruning has made them few, when filtering them requires a shuffle, or every
    ``_SIZES_PER_TABLE`` sizes.
    """
    line_items = snapshot(
        pairs.groupBy("basket", "item").agg(F.sum(utility_col).alias("worth")),
        total=F.sum("worth"),
    )
    min_utility = (
        support_for_share(line_items.metrics["total"], min_share)
        if line_items.metrics["total"]
        else 0
    )
    baskets = materialize(
        line_items.frame.groupBy("basket").agg(F.sum("worth").alias("whole"))
    )
    item_twu = (
        line_items.frame.join(baskets, "basket")
        .groupBy("item")
        .agg(F.sum("whole").alias("bound"))
    )
    candidates = line_items.frame.join(
        materialize(item_twu.filter(col("bound") >= min_utility)), "item", "semi"
    )
    suffix = sort_array(collect_list(struct("item", "worth"))).alias("rest")
    collected = collect_by(candidates, ["basket"], suffix)
    prefixes = _snapshot_prefixes(
        collected.selectExpr("slice(rest.item, 1, 0) itemset", "0L utility", "rest")
    )

    results = []
    upper_bound = expr(
        "aggregate(rest.worth, utility, (total, worth) -> total + worth)"
    )
    frontier = _ensure_parallelism(prefixes)
    row_bytes = "64 + 24 * size(itemset) + octet_length(string(itemset))"
    while True:
        extended = frontier.selectExpr(
            "*", "posexplode(rest) AS (place, step)"
        ).selectExpr(
            "array_append(itemset, step.item) AS itemset",
            "utility + step.worth AS utility",
            "slice(rest, place + 2, size(rest)) AS rest",
        )
        can_extend = col("bound") >= min_utility
        totals = snapshot(
            extended.groupBy("itemset")
            .agg(
                count("*").alias("support"),
                F.sum("utility").alias("utility"),
                F.sum(when(size("rest") > 0, upper_bound)).alias("bound"),
                F.sum(size("rest")).alias("steps"),
            )
            .filter(greatest("utility", "bound") >= min_utility),
            growing=count_if(can_extend),
            steps=F.sum(when(can_extend, col("steps"))),
            bytes=F.sum(when(can_extend, expr(row_bytes))),
        )
        results.append(totals.frame.filter(col("utility") >= min_utility))
        if not totals.metrics["growing"]:
            itemsets = reduce(DataFrame.union, results)
            return itemsets.selectExpr(
                "size(itemset) AS k", "itemset", "support", "utility"
            )
        extendable = totals.frame.filter(can_extend).select("itemset")
        can_broadcast = totals.metrics["bytes"] <= MAX_BROADCAST_BYTES.of(pairs)
        frontier = extended.filter("size(rest) > 0").join(
            broadcast(extendable) if can_broadcast else extendable, "itemset", "semi"
        )
        work_halved = 2 * totals.metrics["steps"] < prefixes.metrics["steps"]
        if work_halved or not can_broadcast or len(results) % _SIZES_PER_TABLE == 0:
            old_prefixes = prefixes
            prefixes = _snapshot_prefixes(frontier)
            old_prefixes.discard()
            frontier = _ensure_parallelism(prefixes)


def _ensure_parallelism(prefixes: Snapshot) -> DataFrame:
    """Return the prefixes, repartitioning only if there are too few files to use all cores."""
    if len(prefixes.frame.inputFiles()) >= core_count(prefixes.frame.sparkSession):
        return prefixes.frame
    return repartition_for_explode(prefixes.frame, prefixes.metrics["steps"])


def _snapshot_prefixes(prefixes: DataFrame) -> Snapshot:
    return snapshot(prefixes, steps=expr("coalesce(sum(size(rest)), 0)"))


def enriched_itemsets(
    pairs: DataFrame, outcomes: DataFrame, min_support: int, min_lift: float
) -> DataFrame:
    """Mine the frequent itemsets that are overrepresented in flagged cases.

    Returns ``(k, itemset, support, flagged, lift)``. ``outcomes`` has one ``(basket, is_flagged)``
    row per case, including cases with no items. Cases with identical items may share a basket.
    ``lift`` is the flagged rate of an itemset's cases divided by the overall flagged rate. The
    result is empty if no case is flagged.
    """
    case_counts = snapshot(
        outcomes.groupBy("basket").agg(
            count("*").alias("support"), count_if("is_flagged").alias("flagged")
        ),
        cases=expr("coalesce(sum(support), 0)"),
        flagged=expr("coalesce(sum(flagged), 0)"),
    )
    if find_wide_baskets(pairs, []).rows:
        itemset_counts = _count_unmerged_cases(pairs, outcomes, min_support)
    else:
        itemset_counts = weighted_itemsets(pairs, case_counts.frame, min_support)
    # Compare with integer arithmetic so that a lift exactly at the threshold is included.
    threshold = Fraction(str(min_lift))
    observed = col("flagged").cast("decimal(18, 0)") * case_counts.metrics["cases"]
    expected = col("support").cast("decimal(18, 0)") * case_counts.metrics["flagged"]
    return itemset_counts.filter(
        (expected > 0)
        & (observed * threshold.denominator >= expected * threshold.numerator)
    ).withColumn("lift", observed.cast("double") / expected.cast("double"))


def _count_unmerged_cases(
    pairs: DataFrame, outcomes: DataFrame, min_support: int
) -> DataFrame:
    """Return ``(k, itemset, support, flagged)``, treating each case as its own basket.

    This is the fallback for when a basket is too wide to be merged with others.
    """
    cases = materialize(outcomes.withColumn("number", monotonically_increasing_id()))
    joined = pairs.select("basket", "item").join(cases, "basket")
    case_items = materialize(
        joined.selectExpr("number AS basket", "item", "is_flagged")
    )
    frequent = materialize(frequent_itemsets(case_items, min_support))
    return count_support(case_items.filter("is_flagged"), frequent, "flagged")
