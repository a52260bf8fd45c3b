"""Tests for top-k and covering itemsets, condensed representations and association rules."""

from collections import Counter

import pytest

from cobasket.operators import borders, covering, exploration, rules
from cobasket.queries import summaries
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    skewed_baskets,
    supports,
)


def make_itemset_table(spark, support_by_itemset):
    records = [
        (len(itemset), list(itemset), support)
        for itemset, support in support_by_itemset.items()
    ]
    return frame(spark, records, "k int, itemset array<string>, support long")


@pytest.mark.parametrize(
    "baskets, limit",
    [
        (skewed_baskets(), 12),
        (GOLDEN_BASKETS, 100),
        ({"u": "abcdefghij", "v": "xyz", "w": "xyz"}, 7),
        ({"u": "abcdefghijklmnopqrstuvwxyz", "v": "abcdefghijklmnopqrstuvwxyz"}, 3),
    ],
    ids=["skewed", "fewer than asked for", "pairs that occur once", "all tied"],
)
def test_top_itemsets(spark, baskets, limit):
    exact_supports = brute_force.frequent(baskets, 1, max_size=4)
    ranked = sorted(
        (-n, len(key), key) for key, n in exact_supports.items() if len(key) > 1
    )
    result = exploration.top_itemsets(make_pairs(spark, baskets), limit)
    assert collect_as_dict(result, "position", "itemset", "support") == {
        position: (itemset, -n)
        for position, (n, _, itemset) in enumerate(ranked[:limit], 1)
    }


def test_shortlist_expands_until_greedy_selection_is_exact(spark):
    exact_supports = {
        key: n
        for key, n in brute_force.frequent(GOLDEN_BASKETS, 2).items()
        if len(key) > 1
    }
    pairs = make_pairs(spark, GOLDEN_BASKETS)
    itemsets = make_itemset_table(spark, exact_supports)
    result = covering.covering_itemsets(pairs, itemsets, picks=10, shortlist=3)
    expected = brute_force.greedy_cover(GOLDEN_BASKETS, exact_supports, 10)
    assert collect_as_dict(result, "pick", "itemset", "gain") == dict(
        enumerate(expected, 1)
    )


def test_covering_itemsets_query_matches_greedy_cover(spark, site, site_dir):
    candidates = [key for key in brute_force.frequent(site.baskets, 50) if len(key) > 1]
    cover = brute_force.greedy_cover(site.baskets, candidates, 10)
    expected = [(",".join(itemset), gain) for itemset, gain in cover]
    result = summaries.covering_itemsets(spark, site_dir)
    assert (
        collect_as_dict(result, "pick", "itemset", "gain")
        == dict(enumerate(expected, 1))
        != {}
    )


def test_closed_and_maximal_itemsets(spark):
    exact_supports = brute_force.frequent(GOLDEN_BASKETS, 2)
    superset_supports = {
        key: [n for other, n in exact_supports.items() if set(key) < set(other)]
        for key in exact_supports
    }
    closed = borders.closed_itemsets(make_itemset_table(spark, exact_supports))
    maximal = borders.maximal_itemsets(make_itemset_table(spark, exact_supports))
    assert supports(closed) == {
        key: n for key, n in exact_supports.items() if n not in superset_supports[key]
    }
    assert supports(maximal) == {
        key: n for key, n in exact_supports.items() if not superset_supports[key]
    }


def test_mines_closed_and_maximal_itemsets_directly(spark, limits):
    baskets = skewed_baskets() | GOLDEN_BASKETS
    exact_supports = brute_force.frequent(baskets, 4)
    superset_supports = {
        key: [n for other, n in exact_supports.items() if set(key) < set(other)]
        for key in exact_supports
    }
    closed = borders.mine_closed(make_pairs(spark, baskets), 4)
    maximal = borders.mine_maximal(make_pairs(spark, baskets), 4)
    assert supports(closed) == {
        key: n for key, n in exact_supports.items() if n not in superset_supports[key]
    }
    assert supports(maximal) == {
        key: n for key, n in exact_supports.items() if not superset_supports[key]
    }


def test_does_not_enumerate_subsets_of_large_closed_itemset(spark):
    items = tuple(f"i{index:02}" for index in range(40))
    identical_baskets = {f"u{index}": items for index in range(50)}
    assert supports(borders.mine_closed(make_pairs(spark, identical_baskets), 25)) == {
        items: 50
    }
    singleton_baskets = {f"v{item}": [item] for item in items}
    assert supports(
        borders.mine_maximal(
            make_pairs(spark, identical_baskets | singleton_baskets), 50
        )
    ) == {items: 50}


def test_negative_border(spark, limits):
    baskets = skewed_baskets()
    exact_supports = brute_force.frequent(baskets, 1, max_size=5)
    assert supports(borders.negative_border(make_pairs(spark, baskets), 9)) == {
        key: n
        for key, n in exact_supports.items()
        if len(key) > 1
        and n < 9
        and all(exact_supports[subset] >= 9 for subset in brute_force.subsets(key))
    }


def test_mines_applies_and_evaluates_association_rules(spark):
    train_pairs = make_pairs(
        spark, {"u": "ab", "v": "ab", "w": "a", "x": "ac", "y": "c"}
    )
    mined_rules = rules.association_rules(train_pairs, 2, 0.5)
    assert rows(mined_rules) == Counter(
        [(("a",), "b", 2, 0.5, 1.25), (("b",), "a", 2, 1.0, 1.25)]
    )
    recommendations = rules.recommend_by_rules(train_pairs, mined_rules, 5)
    assert rows(recommendations) == Counter([("w", 1, "b", 0.5), ("x", 1, "b", 0.5)])

    holdout_pairs = make_pairs(spark, {"u": "b", "w": "bb", "y": "ab"})
    metrics = rules.evaluate_rules(mined_rules, train_pairs, holdout_pairs)
    assert collect_as_dict(
        metrics, "consequent", "exposed", "converted", "hit_rate"
    ) == {
        "b": (2, 1, 0.5),
        "a": (0, 0, None),
    }
