"""Tests for basket construction, filtering, size statistics and itemset containment."""

from collections import Counter
from math import comb

from pyspark.sql.functions import col

from cobasket.functions.itemsets import count_combinations
from cobasket.operators.baskets import (
    as_pairs,
    basket_lists,
    basket_positions,
    large_baskets,
    pairs_from_lists,
    basket_size_distribution,
)
from cobasket.operators.containment import (
    count_support,
    find_containing_baskets,
    normalize_itemsets,
)
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    EDGE_CASE_IDS,
    at_hour,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    skewed_baskets,
)


def test_drops_null_ids_and_keeps_empty_ids(spark):
    visits = frame(
        spark, [("u", "a"), (None, "a"), ("u", None), ("", "")], "who string, at string"
    )
    assert rows(as_pairs(visits, "at", "who")) == Counter([("a", "u"), ("", "")])


def test_normalizes_raw_lists_into_sorted_baskets(spark):
    uploads = [
        ("u", EDGE_CASE_IDS[::-1]),
        ("u", ["a", None]),
        (None, ["a"]),
        ("v", None),
        ("w", []),
    ]
    pairs = pairs_from_lists(
        frame(spark, uploads, "id string, items array<string>"), "id", "items"
    )
    assert collect_as_dict(basket_lists(pairs), "basket", "items") == {
        "u": tuple(EDGE_CASE_IDS)
    }


def test_size_filter_is_exclusive_and_counts_distinct_items(spark, limits):
    baskets = {
        "at limit": "abc",
        "above": "abcd",
        "repeats": "ab" * 9,
        "busy": "abcdefgh" * 2,
    }
    assert rows(large_baskets(make_pairs(spark, baskets), 3)) == Counter(
        [
            *(("above", item, 4) for item in "abcd"),
            *(("busy", item, 8) for item in "abcdefgh"),
        ]
    )


def test_positions_are_consecutive_in_code_point_order(spark, limits):
    baskets = brute_force.transpose(skewed_baskets())
    with_duplicates = {
        basket_id: [*items, *items] for basket_id, items in baskets.items()
    }
    assert rows(basket_positions(make_pairs(spark, with_duplicates))) == Counter(
        (basket_id, item, position, len(items))
        for basket_id, items in baskets.items()
        for position, item in enumerate(sorted(items), 1)
    )


def test_basket_size_distribution(spark):
    assert rows(basket_size_distribution(make_pairs(spark, GOLDEN_BASKETS))) == Counter(
        [(1, 1, 7, 0, 0), (2, 1, 6, 1, 0), (3, 2, 4, 6, 2), (4, 4, 0, 24, 16)]
    )


def test_size_distribution_counts_triples_beyond_long_range(spark, monkeypatch):
    sizes = frame(
        spark, [("u", 4_000_000), ("v", 4_000_000)], "basket string, basket_size long"
    )
    monkeypatch.setattr("cobasket.operators.baskets.basket_sizes", lambda _: sizes)
    triple_count = basket_size_distribution(make_pairs(spark, {})).first()[
        "triple_combinations"
    ]
    assert triple_count == 2 * comb(4_000_000, 3) > 2**63


def test_count_combinations_is_exact_beyond_long_range(spark):
    sizes = frame(spark, zip([0, 2, 71, 999_999_937]), "size long")
    result = sizes.select("size", count_combinations(col("size"), 3))
    assert all(count == comb(size, 3) for size, count in result.collect())


def test_count_support_matches_brute_force(spark, limits):
    baskets = skewed_baskets()
    item_lists = [
        ["hot"],
        ["warm", "hot", None, "hot"],
        ["hot", "warm"],
        ["", "9", "𠮷"],
        ["hot", "?"],
    ]
    item_lists += [baskets["wide"], ["warm", "i1"], None, [], [None]]
    raw_itemsets = frame(spark, enumerate(item_lists), "id long, items array<string>")
    result = count_support(
        make_pairs(spark, baskets), normalize_itemsets(raw_itemsets, "id", "items")
    )
    normalized = {
        itemset_id: set(items or []) - {None}
        for itemset_id, items in enumerate(item_lists)
    }
    assert collect_as_dict(result, "id", "k", "support") == {
        itemset_id: (len(items), len(brute_force.baskets_containing(baskets, items)))
        for itemset_id, items in normalized.items()
        if items
    }


def test_containing_baskets_include_first_seen_timestamps(spark, limits):
    visits = [("u", "a", 5), ("u", "a", 1), ("u", "b", 3), ("u", "b", 9), ("v", "a", 0)]
    visits += [("wide", item, hour) for hour, item in enumerate("zybxwaab")]
    timestamped_visits = [
        (basket, item, at_hour(hour)) for basket, item, hour in visits
    ]
    pairs = frame(
        spark, timestamped_visits, "basket string, item string, time timestamp"
    )
    itemsets = frame(spark, zip([["a", "b"], ["a", "b"]]), "itemset array<string>")
    assert collect_as_dict(
        find_containing_baskets(pairs, itemsets, "time"),
        "basket",
        "first_seen",
        "completed_at",
    ) == {
        "u": ((at_hour(1), at_hour(3)), at_hour(3)),
        "wide": ((at_hour(5), at_hour(2)), at_hour(5)),
    }
