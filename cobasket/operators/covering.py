"""Summarize a mining result by greedy maximum coverage of the ``(basket, item)`` pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sort_array,
    try_element_at,
)

from cobasket.operators.containment import find_containing_baskets
from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import materialize, snapshot
from cobasket.validation import require_at_least


def covering_itemsets(
    pairs: DataFrame, itemsets: DataFrame, picks: int, shortlist: int = 256
) -> DataFrame:
    """Greedily select the itemsets that cover the most pairs.

    Returns ``(pick, k, itemset, support, gain)``. An itemset covers its items in every basket that
    contains it. Ties are broken by smaller size, then by items. ``k * support`` is an upper bound
    on an itemset's marginal gain, so selection starts from the ``shortlist`` itemsets with the
    highest bounds. This candidate set is expanded until no excluded itemset could be selected.
    """
    require_at_least(1, picks=picks, shortlist=shortlist)
    gain_bound = col("k") * col("support")
    min_gain_bound = coalesce(F.min(gain_bound), lit(0))
    eligible = snapshot(itemsets, least_reach=min_gain_bound)
    threshold = (
        eligible.frame.orderBy(gain_bound.desc())
        .limit(shortlist)
        .agg(min_gain_bound)
        .first()[0]
    )
    while True:
        candidates = eligible.frame.filter(gain_bound >= threshold)
        numbered_candidates = materialize(number_rows(candidates, [], ["k", "itemset"]))
        gains = _greedy_gains(pairs, numbered_candidates, picks)
        last_gain = min(gains.values()) if len(gains) == picks else 0
        if threshold <= max(last_gain, eligible.metrics["least_reach"]):
            break
        threshold = max(last_gain, threshold // 8)

    pick_order = array_position(
        lit(list(gains)).cast("array<long>"), col("position")
    ).cast("int")
    gain = try_element_at(lit(list(gains.values())).cast("array<long>"), col("pick"))
    selected = numbered_candidates.withColumn("pick", pick_order).filter(
        col("pick") > 0
    )
    return selected.select("pick", "k", "itemset", "support", gain.alias("gain"))


def _greedy_gains(
    pairs: DataFrame, candidates: DataFrame, picks: int
) -> dict[int, int]:
    """Map each selected candidate's ``position`` to its marginal gain, in selection order."""
    # Pairs covered by the same itemsets are interchangeable, so pre-aggregate them into counts.
    coverage_groups = materialize(
        find_containing_baskets(pairs, candidates)
        .join(candidates, "itemset")
        .select("position", "basket", explode("itemset").alias("item"))
        .groupBy("basket", "item")
        .agg(sort_array(collect_list("position")).alias("covered_by"))
        .groupBy("covered_by")
        .count()
    )
    gains: dict[int, int] = {}
    while len(gains) < picks:
        best = (
            coverage_groups.select(explode("covered_by").alias("position"), "count")
            .groupBy("position")
            .agg(F.sum("count").alias("gain"))
            .orderBy(desc("gain"), "position")
            .first()
        )
        if best is None:
            break
        gains[best["position"]] = best["gain"]
        coverage_groups = coverage_groups.filter(
            ~array_contains("covered_by", best["position"])
        )
    return gains
