"""Exact frequent-itemset mining by pattern growth, implemented as joins and aggregations.

1. ``codebook`` drops infrequent items and assigns integer codes to the rest, rarest first.
2. ``packing`` converts each regular basket into a short array of those codes.
3. ``counting`` counts the pairs in the arrays to find the 2-itemsets. The baskets are then
   *projected*: for each item, a basket keeps only the later items that form a frequent pair with
   it. Pairs in the projected baskets are the 3-itemsets, and so on (``growth``). Popular items sort
   last, so they are rarely the prefix of a projection.
4. ``wide`` handles baskets too wide for an array, without enumerating all their item pairs.

Only a few aggregates per pass are collected to the driver.
"""

from cobasket.operators.mining.growth import (
    closure_candidates,
    frequent_itemsets,
    frequent_pairs,
    itemsets_by_share,
    itemsets_by_size,
    near_frequent_itemsets,
    ranked_pairs,
    sketched_pairs,
    surviving_item_itemsets,
)

__all__ = [
    "closure_candidates",
    "frequent_itemsets",
    "frequent_pairs",
    "itemsets_by_share",
    "itemsets_by_size",
    "near_frequent_itemsets",
    "ranked_pairs",
    "sketched_pairs",
    "surviving_item_itemsets",
]
