"""Test that frequent itemsets match brute-force results for any plan the size limits select."""

from collections import Counter

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from cobasket.operators.mining import (
    frequent_itemsets,
    frequent_pairs,
    itemsets_by_share,
    itemsets_by_size,
)
from cobasket.operators.mining.packing import PackedBaskets
from cobasket.plans.limits import (
    MAX_BASKET_WIDTH,
    FINISH_ROWS_PER_CORE,
    POPULAR_ITEM_ROWS,
)
from tests.support import brute_force, frames
from tests.support.frames import (
    GOLDEN_BASKETS,
    EDGE_CASE_IDS,
    frame,
    make_pairs,
    rows,
    skewed_baskets,
    supports,
)

BASKETS_STRATEGY = st.lists(st.text("abcdefg", max_size=9), max_size=10)


def test_golden_baskets(spark):
    actual = supports(frequent_itemsets(make_pairs(spark, GOLDEN_BASKETS), 3))
    assert {"".join(itemset): support for itemset, support in actual.items()} == {
        **{"b": 3, "c": 6, "d": 3, "e": 5, "f": 6},
        **{"bc": 3, "ce": 4, "cf": 4, "de": 3, "df": 3, "ef": 5, "cef": 4, "def": 3},
    }


def test_skewed_baskets(spark, limits):
    baskets = skewed_baskets()
    actual = supports(frequent_itemsets(make_pairs(spark, baskets), 4))
    assert actual == brute_force.frequent(baskets, 4)
    assert max(map(len, actual)) >= 5


@pytest.mark.parametrize("min_support", [1, 2])
def test_finds_itemsets_that_occur_only_in_wide_baskets(
    spark, tight_limits, min_support
):
    baskets = skewed_baskets()
    itemsets_df = frequent_itemsets(make_pairs(spark, baskets), min_support, max_size=3)
    assert supports(itemsets_df) == brute_force.frequent(
        baskets, min_support, max_size=3
    )


def test_identical_baskets_of_popular_items_are_merged(spark):
    baskets = {
        f"{name}-{copy}": items
        for name, items in GOLDEN_BASKETS.items()
        for copy in range(3)
    }
    pairs = make_pairs(spark, baskets)
    with frames.settings(
        spark, {POPULAR_ITEM_ROWS.setting: 2, FINISH_ROWS_PER_CORE.setting: 1}
    ):
        assert PackedBaskets.of(pairs, 6).arrays.rows == 6
        assert supports(frequent_itemsets(pairs, 6)) == brute_force.frequent(baskets, 6)


def test_duplicate_items_do_not_count_toward_basket_width(spark):
    pairs = make_pairs(spark, GOLDEN_BASKETS | {"busy": "ef" * 3000})
    assert PackedBaskets.of(pairs, 6).wide is None
    assert supports(frequent_itemsets(pairs, 6, min_size=2)) == {("e", "f"): 6}


def test_wide_basket_uses_lookup_instead_of_pair_enumeration(spark):
    ids_df = spark.range(60_000)
    two_item_baskets = ids_df.selectExpr("id div 2 AS basket", "id AS item")
    pairs = two_item_baskets.union(ids_df.selectExpr("-1", "id"))
    counts_df = frequent_itemsets(pairs, 2).groupBy("k", "support").count()
    assert rows(counts_df) == Counter([(1, 2, 60_000), (2, 2, 30_000)])


def test_skips_pair_enumeration_when_wide_basket_count_is_below_min_support(spark):
    ids_df = spark.range(20_000)
    two_item_baskets = ids_df.selectExpr("id div 2 AS basket", "id AS item")
    pairs = two_item_baskets.union(
        ids_df.selectExpr("explode(sequence(-29, -1))", "id")
    )
    counts_df = frequent_itemsets(pairs, 30).groupBy("k", "support").count()
    assert rows(counts_df) == Counter([(1, 30, 20_000), (2, 30, 10_000)])


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    groups=st.lists(BASKETS_STRATEGY, min_size=15, max_size=30),
    min_support=st.integers(1, 3),
)
def test_groups_are_mined_independently(session, groups, min_support):
    records = [
        (group, basket, item)
        for group, baskets in enumerate(groups)
        for basket, items in enumerate(baskets)
        for item in items
    ]
    pairs = frame(session, records, "shop int, basket int, item string")
    with frames.settings(
        session, {POPULAR_ITEM_ROWS.setting: 4, FINISH_ROWS_PER_CORE.setting: 1}
    ):
        actual = rows(frequent_itemsets(pairs, min_support, by=["shop"]))
    assert actual == Counter(
        (group, len(itemset), itemset, support)
        for group, baskets in enumerate(groups)
        for itemset, support in brute_force.frequent(
            dict(enumerate(baskets)), min_support
        ).items()
    )


@pytest.mark.parametrize("min_size, max_size", [(1, 1), (2, 2), (2, 3)])
def test_size_bounds(spark, min_size, max_size):
    itemsets_df = frequent_itemsets(
        make_pairs(spark, GOLDEN_BASKETS), 2, min_size=min_size, max_size=max_size
    )
    expected = brute_force.frequent(GOLDEN_BASKETS, 2, max_size)
    assert supports(itemsets_df) == {
        itemset: n for itemset, n in expected.items() if len(itemset) >= min_size
    }


def test_items_sort_by_code_point(spark):
    itemsets_df = frequent_itemsets(
        make_pairs(spark, {"u": EDGE_CASE_IDS[::-1]}), 1, min_size=len(EDGE_CASE_IDS)
    )
    assert supports(itemsets_df) == {tuple(EDGE_CASE_IDS): 1}


def test_item_data_type_is_preserved(spark):
    pairs = frame(
        spark, [(1, 10), (1, 9), (2, 9), (2, 10), (3, 9)], "basket long, item int"
    )
    assert supports(frequent_itemsets(pairs, 2)) == {(9,): 3, (10,): 2, (9, 10): 2}


def test_duplicates_within_a_basket_do_not_increase_support(spark):
    itemsets_df = frequent_itemsets(make_pairs(spark, {"u1": "aaabbb", "u2": "a"}), 3)
    assert itemsets_df.dtypes == [
        ("k", "int"),
        ("itemset", "array<string>"),
        ("support", "bigint"),
    ]
    assert itemsets_df.collect() == []


def test_relative_support_threshold_tolerates_float_rounding(spark):
    baskets = {f"u{i}": "a" if i < 7 else "b" for i in range(100)}
    assert supports(itemsets_by_share(make_pairs(spark, baskets), 0.07)) == {
        ("a",): 7,
        ("b",): 93,
    }


def test_frequent_pairs_include_support_of_each_item(spark, limits):
    baskets = skewed_baskets()
    expected = brute_force.frequent(baskets, 2, max_size=2)
    assert rows(frequent_pairs(make_pairs(spark, baskets), 2)) == Counter(
        (*pair, support, expected[pair[:1]], expected[pair[1:]])
        for pair, support in expected.items()
        if len(pair) == 2
    )


def test_itemsets_by_size_resumes_from_completed_levels(spark):
    baskets = skewed_baskets()
    expected = brute_force.frequent(baskets, 4)
    levels = [
        {itemset: n for itemset, n in expected.items() if len(itemset) == k}
        for k in range(1, 6)
    ]
    completed_levels = [
        frame(spark, zip(level), "itemset array<string>") for level in levels[:3]
    ]
    with frames.settings(spark, {MAX_BASKET_WIDTH.setting: 10}):
        remaining_levels = itemsets_by_size(
            make_pairs(spark, baskets), 4, completed_levels
        )
        assert list(map(supports, remaining_levels)) == levels[3:]


@pytest.mark.parametrize(
    "arguments",
    [
        {"min_support": 0},
        {"min_support": 1.5},
        {"min_support": 2, "min_size": 3, "max_size": 2},
    ],
)
def test_invalid_arguments_are_rejected(spark, arguments):
    with pytest.raises(ValueError, match="at least"):
        frequent_itemsets(make_pairs(spark, GOLDEN_BASKETS), **arguments)
