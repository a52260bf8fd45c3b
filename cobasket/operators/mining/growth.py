"""Level-wise itemset growth and the mining functions built on it.

Each function scans ``pairs`` several times, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    greatest,
    least,
    sort_array,
    struct,
)

from cobasket.operators.baskets import count_baskets, support_for_share
from cobasket.operators.mining.counting import (
    count_items,
    count_pairs,
    count_subsets,
    has_few_subsets,
    sketch_pairs,
)
from cobasket.operators.mining.packing import PackedBaskets
from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.validation import require_at_least

# Given packed baskets and their pair counts, selects the pairs to extend at the next level.
_ItemsetSelector = Callable[[PackedBaskets, DataFrame], Snapshot]


def frequent_itemsets(
    pairs: DataFrame,
    min_support: int,
    *,
    by: Sequence[str] = (),
    min_size: int = 1,
    max_size: int | None = None,
) -> DataFrame:
    """Return ``(*by, k, itemset, support)`` for itemsets in at least ``min_support`` baskets.

    Each group defined by the ``by`` columns is mined independently, within the same passes.
    """
    require_at_least(1, min_support=min_support, min_size=min_size)
    if max_size is not None:
        require_at_least(min_size, max_size=max_size)
    if by:
        pairs = pairs.select(
            *(struct(*by, key).alias(key) for key in ("basket", "item"))
        )

    itemsets = _mine(
        PackedBaskets.of(pairs, min_support), min_support, min_size, max_size
    )
    if not by:
        return itemsets
    group_cols = [col("itemset")[0][name].alias(name) for name in by]
    return itemsets.select(
        *group_cols, "k", col("itemset.item").alias("itemset"), "support"
    )


def itemsets_by_share(
    pairs: DataFrame, min_share: float, max_size: int | None = None
) -> DataFrame:
    """Return the itemsets with a relative support of at least ``min_share``."""
    min_support = support_for_share(count_baskets(pairs), min_share)
    return frequent_itemsets(pairs, min_support, max_size=max_size)


def frequent_pairs(pairs: DataFrame, min_support: int) -> DataFrame:
    """Return the co-occurrence table ``(item_a, item_b, support, support_a, support_b)``.

    There is one row per item pair that occurs in at least ``min_support`` baskets, with
    ``item_a < item_b`` and each item's individual support.
    """
    require_at_least(1, min_support=min_support)
    baskets = PackedBaskets.of(pairs, min_support)
    return _decoded_pair_counts(baskets, _decoded_item_counts(baskets))


def ranked_pairs(pairs: DataFrame, min_support: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(item, rank)`` by descending support, and :func:`frequent_pairs` keyed by rank."""
    require_at_least(1, min_support=min_support)
    baskets = PackedBaskets.of(pairs, 1, min_count=min_support)
    item_counts = materialize(_decoded_item_counts(baskets))
    ranked = materialize(number_rows(item_counts, [], [desc("support"), "item"]))
    counts = _decoded_pair_counts(
        baskets, ranked.selectExpr("code", "position AS item", "support")
    )
    return ranked.selectExpr("item", "position AS rank"), counts


def _decoded_item_counts(baskets: PackedBaskets) -> DataFrame:
    return baskets.codebook.table.join(count_items(baskets), "code")


def _decoded_pair_counts(baskets: PackedBaskets, item_counts: DataFrame) -> DataFrame:
    lookup = item_counts.select("code", "item", "support")
    counts = baskets.codebook.with_values(
        count_pairs(baskets), lookup, known_a="a", known_b="b"
    )
    first = least("known_a", "known_b")
    second = greatest("known_a", "known_b")
    return counts.select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "support",
        first["support"].alias("support_a"),
        second["support"].alias("support_b"),
    )


def sketched_pairs(pairs: DataFrame, min_support: int, max_error: float) -> DataFrame:
    """Return the frequent 2-itemsets, with supports overestimated by at most ``max_error``.

    Pairs of frequent items are aggregated in Misra-Gries sketches sized for the error bound, which
    avoids keeping an exact count per pair.
    """
    require_at_least(1, min_support=min_support)
    # Sketches do not accept weights, so identical baskets must not be merged.
    baskets = PackedBaskets.of(pairs, min_support, merge_equal=False)
    # A sketch omits counts below twice its error.
    error_bound = max(1, min(max_error, min_support / 3))
    return baskets.codebook.decode(sketch_pairs(baskets, error_bound))


def closure_candidates(pairs: DataFrame, min_support: int) -> DataFrame:
    """Return frequent itemsets that include all closed ones, without enumerating their subsets.

    Two rules prune the search (Zaki and Hsiao, 2002). A later item that occurs in every basket of a
    prefix is *absorbed*: it is added to all extensions of the prefix instead of doubling the search
    space. A prefix is pruned if an earlier item occurs in all its baskets, because none of its
    extensions can be closed.
    """
    require_at_least(1, min_support=min_support)
    baskets = PackedBaskets.of(pairs, min_support)
    levels = [materialize(_singleton_itemsets(baskets))]
    absorbed = levels[0].selectExpr("codes AS stem", "codes[0] AS b").limit(0)
    while baskets.has_pairs:
        if has_few_subsets(baskets):
            levels.append(count_subsets(baskets, None))
            break
        counts = count_pairs(baskets)
        for side in "ab":
            prefixes = levels[-1].toDF(f"stem_{side}", f"support_{side}")
            counts = counts.join(
                prefixes, baskets.codes(array(side)) == col(f"stem_{side}")
            )
        counts = materialize(counts)
        pruned = (
            counts.filter("support = support_b")
            .selectExpr("stem_b AS stem_a")
            .distinct()
        )
        active = counts.join(pruned, "stem_a", "left_anti")
        absorbed = absorbed.union(
            active.filter("support = support_a").select("stem_a", "b")
        )
        frontier = active.filter("support < support_a").select(
            *baskets.scope, "a", "b", "support"
        )
        frontier = snapshot(frontier)
        levels.append(_pairs_to_itemsets(baskets, frontier.frame))
        if frontier.rows < 2:
            break
        baskets = baskets.project(frontier.frame, frontier.rows)

    candidates = (
        reduce(DataFrame.unionByName, levels)
        .withColumn(
            "stem", expr("explode(transform(codes, (_, n) -> slice(codes, 1, n + 1)))")
        )
        .join(materialize(absorbed), "stem", "left")
        .groupBy("codes", "support")
        .agg(collect_list("b").alias("absorbed"))
    )
    return baskets.codebook.decode(
        candidates.selectExpr("codes || absorbed AS codes", "support")
    )


def itemsets_by_size(
    pairs: DataFrame, min_support: int, completed_levels: Sequence[DataFrame] = ()
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets one size at a time, stopping at the first empty level.

    To resume an earlier run on the same pairs, pass its itemsets of sizes 1, 2, ... as
    ``completed_levels``. These are not recounted, and output starts at the next size.
    """
    require_at_least(1, min_support=min_support)
    baskets = PackedBaskets.of(pairs, min_support)
    singletons = [] if completed_levels else [_singleton_itemsets(baskets)]
    for itemsets in completed_levels[1:]:
        level_pairs = snapshot(_itemsets_to_pairs(baskets, itemsets))
        baskets = baskets.project(level_pairs.frame, level_pairs.rows)

    for counts in chain(singletons, _grow_itemsets(baskets, min_support)):
        decoded = snapshot(baskets.codebook.decode(counts), sizes=collect_set("k"))
        if not decoded.rows:
            return
        for size in sorted(decoded.metrics["sizes"]):
            yield decoded.frame.filter(col("k") == size)


def near_frequent_itemsets(
    pairs: DataFrame, min_support: int, min_count: int
) -> DataFrame:
    """Return the frequent itemsets, plus infrequent candidates that reach ``min_count``.

    The candidates include every itemset that reaches ``min_count`` and whose proper subsets are all
    frequent.
    """
    require_at_least(1, min_count=min_count)
    require_at_least(min_count, min_support=min_support)
    return _mine(PackedBaskets.of(pairs, min_support, min_count), min_support)


def surviving_item_itemsets(
    pairs: DataFrame, min_support: int, min_count: int, max_size: int | None = None
) -> DataFrame:
    """Return itemsets of two or more items that reach ``min_count``, pruning items at each level.

    An item is pruned at the first size at which no itemset containing it reaches ``min_support``.
    The result includes every itemset whose items all survive pruning at the previous size, and may
    include a few others.
    """
    require_at_least(1, min_count=min_count)
    require_at_least(min_count, min_support=min_support)

    def prune_infrequent_items(baskets: PackedBaskets, counts: DataFrame) -> Snapshot:
        frequent = _pairs_to_itemsets(
            baskets, counts.filter(col("support") >= min_support)
        )
        active_items = frequent.select(explode("codes")).distinct()
        for side in "ab":
            counts = counts.join(active_items.toDF(side), side, "left_semi")
        return snapshot(counts)

    baskets = PackedBaskets.of(pairs, min_support, min_count)
    return _mine(baskets, min_support, 2, max_size, prune_infrequent_items)


def _mine(
    baskets: PackedBaskets,
    min_support: int,
    min_size: int = 1,
    max_size: int | None = None,
    selector: _ItemsetSelector | None = None,
) -> DataFrame:
    passes = _grow_itemsets(baskets, min_support, max_size, selector)
    counts = reduce(DataFrame.unionByName, passes, _singleton_itemsets(baskets))
    return baskets.codebook.decode(counts.filter(F.size("codes") >= min_size))


def _grow_itemsets(
    baskets: PackedBaskets,
    min_support: int,
    max_size: int | None = None,
    selector: _ItemsetSelector | None = None,
) -> Iterator[DataFrame]:
    """Yield ``(codes, support)`` for each pass, starting at ``baskets.size``.

    If no ``selector`` is given, the pairs that reach ``min_support`` are extended.
    """
    is_frequent = col("support") >= min_support
    while baskets.has_pairs and (max_size is None or baskets.size <= max_size):
        if baskets.size == max_size:
            yield _pairs_to_itemsets(baskets, count_pairs(baskets))
            return
        if has_few_subsets(baskets):
            yield count_subsets(baskets, max_size)
            return
        counts = snapshot(count_pairs(baskets), frequent=count_if(is_frequent))
        yield _pairs_to_itemsets(baskets, counts.frame)
        if counts.metrics["frequent"] < 2:
            return
        if selector is None:
            baskets = baskets.project(
                counts.frame.filter(is_frequent), counts.metrics["frequent"]
            )
        else:
            selected = selector(baskets, counts.frame)
            baskets = baskets.project(selected.frame, selected.rows)


def _singleton_itemsets(baskets: PackedBaskets) -> DataFrame:
    counts = count_items(baskets).filter(col("support") >= baskets.min_count)
    return counts.select(array("code").alias("codes"), "support")


def _pairs_to_itemsets(baskets: PackedBaskets, counts: DataFrame) -> DataFrame:
    return counts.select(baskets.codes(array("a", "b")).alias("codes"), "support")


def _itemsets_to_pairs(baskets: PackedBaskets, itemsets: DataFrame) -> DataFrame:
    """Encode itemsets of ``baskets.size`` items as ``(prefix, a, b)``."""
    codes = sort_array("codes")
    return baskets.codebook.encode_itemsets(itemsets).select(
        F.slice(codes, 1, baskets.size - 2).alias("prefix"),
        element_at(codes, -2).alias("a"),
        element_at(codes, -1).alias("b"),
    )
