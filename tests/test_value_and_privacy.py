"""Tests that itemset utility, enrichment and re-identification risk match their definitions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from cobasket.operators.privacy import reidentification_risk
from cobasket.operators.value import enriched_itemsets, high_utility_itemsets
from tests.support import brute_force
from tests.support.frames import (
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    skewed_baskets,
)
from tests.support.work import record_stored_rows


def test_high_utility_itemset_can_have_low_utility_subsets(spark):
    rng = random.Random(0)
    line_items = [
        (f"u{rng.randrange(30)}", rng.choice("aabcdef"), rng.randrange(9))
        for _ in range(120)
    ]
    line_items += [("rare", "x", 50), ("rare", "y", 50)]
    spend = defaultdict(Counter)
    for basket, item, cents in line_items:
        spend[basket][item] += cents
    total_utility = sum(cents for *_, cents in line_items)

    def compute_utility(itemset):
        return sum(
            spend[b][item]
            for b in brute_force.baskets_containing(spend, itemset)
            for item in itemset
        )

    expected = {
        itemset: (support, compute_utility(itemset))
        for itemset, support in brute_force.frequent(spend, 1).items()
        if 10 * compute_utility(itemset) >= total_utility
    }
    pairs_df = frame(spark, line_items, "basket string, item string, cents long")
    actual = collect_as_dict(
        high_utility_itemsets(pairs_df, "cents", 0.1), "itemset", "support", "utility"
    )
    assert actual == expected
    assert ("x", "y") in actual and ("x",) not in actual


def test_expanded_prefixes_are_not_materialized(spark, monkeypatch):
    line_items = [(basket, item, 1) for basket in range(20) for item in "abcde"]
    pairs_df = frame(spark, line_items, "basket long, item string, cents long")
    stored_row_counts = record_stored_rows(monkeypatch)
    actual = collect_as_dict(
        high_utility_itemsets(pairs_df, "cents", 0.1), "itemset", "utility"
    )
    assert actual == {
        items: 20 * k for k in range(1, 6) for items in combinations("abcde", k)
    }
    assert max(stored_row_counts) <= len(line_items)


def test_lift_threshold_is_inclusive(spark):
    # Flagged baskets: 2 of 10 overall, 1 of the 4 containing a, and 1 of the 5 containing b.
    pairs_df = make_pairs(spark, {"0": "ab", "2": "ab", "3": "ab", "4": "ab", "5": "b"})
    outcomes_df = spark.range(10).selectExpr(
        "string(id) AS basket", "id < 2 AS is_flagged"
    )
    result_df = enriched_itemsets(pairs_df, outcomes_df, 4, 1.25)
    assert set(rows(result_df)) == {
        (1, ("a",), 4, 1, 1.25),
        (2, ("a", "b"), 4, 1, 1.25),
    }
    assert enriched_itemsets(
        pairs_df, outcomes_df.filter("NOT is_flagged"), 4, 1.25
    ).isEmpty()


def test_reidentification_risk(spark, limits):
    baskets = {user: set(items) for user, items in skewed_baskets().items()}
    baskets |= {"twin": baskets["wide"], "part": set(sorted(baskets["wide"])[:9])}
    baskets |= {
        "loner": {"hot", "own"},
        "x": {"p", "q"},
        "y": {"q", "r"},
        "z": {"p", *"ABCDEFG"},
    }
    baskets |= {"zz": {*"ABCDEFG", "r"}}

    def count_support(items):
        return len(brute_force.baskets_containing(baskets, items))

    def compute_risk(items):
        shared_items = [item for item in items if count_support([item]) > 1]
        unique_pair_count = sum(
            count_support(pair) == 1 for pair in combinations(shared_items, 2)
        )
        return (
            len(items),
            len(items) - len(shared_items),
            unique_pair_count,
            count_support(items),
        )

    result_df = reidentification_risk(make_pairs(spark, baskets))
    assert rows(result_df) == Counter(
        (user, *compute_risk(items)) for user, items in baskets.items()
    )
