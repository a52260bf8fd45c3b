"""Brute-force reference implementations in pure Python, written for clarity rather than speed."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import timedelta
from itertools import combinations

Baskets = Mapping[str, Iterable]


def group(rows: Iterable[tuple]) -> dict[str, set]:
    """Group ``(basket, item, ...)`` rows by basket, skipping rows with a null basket or item."""
    baskets = defaultdict(set)
    for basket, item, *_ in rows:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return dict(baskets)


def transpose(baskets: Baskets) -> dict[str, set]:
    return group((item, basket) for basket, items in baskets.items() for item in items)


def baskets_containing(baskets: Baskets, itemset: Iterable) -> set[str]:
    return {
        basket
        for basket, items in baskets.items()
        if all(item in items for item in itemset)
    }


def frequent(
    baskets: Baskets, min_support: int, max_size: int | None = None
) -> dict[tuple, int]:
    support_by_itemset = {}

    def extend(itemset: tuple, supporting_baskets: list[set]) -> None:
        for item, support in Counter(
            item for items in supporting_baskets for item in items
        ).items():
            if support >= min_support and (not itemset or item > itemset[-1]):
                support_by_itemset[(*itemset, item)] = support
                if len(itemset) + 1 != max_size:
                    extend(
                        (*itemset, item),
                        [items for items in supporting_baskets if item in items],
                    )

    extend((), [set(items) for items in baskets.values()])
    return support_by_itemset


def subsets(itemset: tuple) -> list[tuple]:
    """Return all (k-1)-subsets of a k-itemset."""
    return list(combinations(itemset, len(itemset) - 1))


def candidates(
    baskets: Baskets, min_support: int, threshold: int, pruning_rule: str
) -> dict[tuple, int]:
    frequent_itemsets = frequent(baskets, min_support)

    def passes_pruning(itemset: tuple) -> bool:
        k = len(itemset)
        eligible_items = {
            item
            for smaller in frequent_itemsets
            if len(smaller) == k - 1
            for item in smaller
        }
        n_frequent_subsets = sum(
            subset in frequent_itemsets for subset in subsets(itemset)
        )
        rule_results = {
            "none": True,
            "items": eligible_items.issuperset(itemset),
            "two_subsets": n_frequent_subsets >= 2,
            "all_but_one": n_frequent_subsets >= max(2, k - 1),
        }
        return k == 1 or rule_results[pruning_rule]

    return {
        itemset: n
        for itemset, n in frequent(baskets, threshold).items()
        if passes_pruning(itemset)
    }


def similar_pairs(
    baskets: Baskets, min_jaccard: float, larger_than: int = 0
) -> dict[tuple, float]:
    eligible = {
        basket: set(items)
        for basket, items in baskets.items()
        if len(set(items)) > larger_than
    }
    similarities = {
        (a, b): len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
        for a, b in combinations(sorted(eligible), 2)
    }
    return {
        pair: jaccard
        for pair, jaccard in similarities.items()
        if jaccard >= min_jaccard
    }


def greedy_cover(
    baskets: Baskets, itemsets: Iterable[tuple], max_itemsets: int
) -> list[tuple]:
    """Run greedy maximum coverage and return ``(itemset, gain)`` pairs in selection order."""
    uncovered = {
        itemset: {
            (basket, item)
            for basket in baskets_containing(baskets, itemset)
            for item in itemset
        }
        for itemset in itemsets
    }
    selected = []
    while len(selected) < max_itemsets and any(uncovered.values()):
        best = min(
            uncovered,
            key=lambda itemset: (-len(uncovered[itemset]), len(itemset), itemset),
        )
        selected.append((best, len(uncovered[best])))
        uncovered = {
            itemset: cells - uncovered[best] for itemset, cells in uncovered.items()
        }
    return selected


def trips(visits: Iterable[tuple], max_gap: timedelta) -> list[tuple]:
    """Sessionize ``(basket, item, time)`` rows into ``(basket, started_at, ended_at, items)``."""
    sessions = []
    for basket, time, item in sorted(
        (basket, time, item) for basket, item, time, *_ in visits
    ):
        if sessions and sessions[-1][0] == basket and time - sessions[-1][2] <= max_gap:
            _, started_at, _, items = sessions.pop()
            sessions.append((basket, started_at, time, tuple(sorted({*items, item}))))
        else:
            sessions.append((basket, time, time, (item,)))
    return sessions
