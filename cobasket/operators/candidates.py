"""Candidate itemset generation at a relaxed support threshold, with optional pruning.

If the baskets are split into ``chunks`` parts, a frequent itemset reaches ``support / chunks`` in
at least one of them. That quotient is the candidate threshold. For size ``k >= 2``, a pruning rule
may also check candidates against the frequent itemsets of size ``k - 1``:

``none``
    no pruning;
``items``
    each item occurs in at least one of those itemsets;
``two_subsets``
    at least two of the candidate's subsets of size ``k - 1`` are frequent;
``all_but_one``
    at least two of those subsets are frequent, and at most one is infrequent.

Each rule is stricter than the previous one, and none prunes a frequent itemset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    arrays_overlap,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cobasket.operators.baskets import item_supports
from cobasket.operators.containment import count_support
from cobasket.operators.mining import frequent_itemsets, surviving_item_itemsets
from cobasket.plans.scratch import materialize
from cobasket.validation import require_at_least, require_one_of

PRUNING_RULES = ("none", "items", "two_subsets", "all_but_one")


def candidate_threshold(support: int, chunks: int) -> int:
    """Return ``support / chunks``, rounded up."""
    require_at_least(1, support=support, chunks=chunks)
    return -(-support // chunks)


def count_itemsets_per_item(frequent: DataFrame) -> DataFrame:
    """Return ``(k, item, itemsets)``: the number of itemsets of each size containing each item."""
    exploded = frequent.select("k", explode("itemset").alias("item"))
    return exploded.groupBy("k", "item").agg(count("*").alias("itemsets"))


def passes_pruning_rule(rule: str) -> Column:
    """Return a predicate that tests whether a :func:`with_pruning_stats` row passes ``rule``."""
    require_one_of(PRUNING_RULES, rule=rule)
    k = col("k")
    subset_count = col("frequent_subsets")
    condition = {
        "none": lit(True),
        "items": col("surviving_items") == k,
        "two_subsets": subset_count >= 2,
        "all_but_one": (subset_count >= 2) & (subset_count >= k - 1),
    }[rule]
    return (k == 1) | condition


def with_pruning_stats(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Add the counts used by the pruning rules to ``itemsets``, whose rows must be distinct.

    ``frequent_subsets`` counts an itemset's subsets of size ``k - 1`` that are in ``frequent``.
    ``surviving_items`` counts its items that occur in any frequent itemset of size ``k - 1``.
    """
    surviving_items = materialize(
        count_itemsets_per_item(frequent).selectExpr(
            "k + 1 AS k", "item", "true AS survives"
        )
    )
    return (
        itemsets.withColumn("item", explode("itemset"))
        .withColumn("subset", array_remove("itemset", col("item")))
        .join(
            frequent.selectExpr("itemset AS subset", "true AS is_frequent"),
            "subset",
            "left",
        )
        .join(surviving_items, ["k", "item"], "left")
        .groupBy(*itemsets.columns)
        .agg(
            count("is_frequent").cast("int").alias("frequent_subsets"),
            count("survives").cast("int").alias("surviving_items"),
        )
    )


def candidate_itemsets(
    pairs: DataFrame,
    support: int,
    chunks: int = 2,
    rule: str = "none",
    *,
    max_size: int | None = None,
    never_frequent: Sequence = (),
) -> DataFrame:
    """Return ``(k, itemset, support, frequent)`` for the candidates that pass ``rule``.

    A single mining run generates the candidates and flags the frequent ones. Itemsets containing
    an item in ``never_frequent`` are never flagged. With a threshold of 1 and no pruning, every
    subset of every basket is a candidate, so set ``max_size`` unless baskets are small.
    """
    threshold = candidate_threshold(support, chunks)
    require_one_of(PRUNING_RULES, rule=rule)
    is_frequent = col("support") >= support
    eligible_pairs = pairs
    if never_frequent:
        is_frequent &= ~arrays_overlap("itemset", lit(list(never_frequent)))
        eligible_pairs = pairs.filter(~col("item").isin(*never_frequent))

    if rule == "none":
        candidates = frequent_itemsets(pairs, threshold, max_size=max_size)
        return candidates.withColumn("frequent", is_frequent)

    singletons = item_supports(pairs).filter(col("support") >= threshold)
    candidates = materialize(
        surviving_item_itemsets(eligible_pairs, support, threshold, max_size=max_size)
        .unionByName(
            singletons.selectExpr("1 AS k", "array(item) AS itemset", "support")
        )
        .withColumn("frequent", is_frequent)
    )
    candidate_stats = with_pruning_stats(candidates, candidates.filter("frequent"))
    return candidate_stats.filter(passes_pruning_rule(rule)).select(*candidates.columns)


def verify_candidates(
    pairs: DataFrame, candidates: DataFrame, support: int
) -> DataFrame:
    """Recount candidate support in ``pairs`` and return ``(k, itemset, support, frequent)``."""
    require_at_least(1, support=support)
    recounted = count_support(pairs, materialize(candidates.select("k", "itemset")))
    return recounted.withColumn("frequent", col("support") >= support)


def compare_rules(pairs: DataFrame, support: int, chunks: int = 2) -> DataFrame:
    """Return ``(rule, k, candidates, false_candidates)`` for every rule, from one mining run."""
    candidates = materialize(candidate_itemsets(pairs, support, chunks))
    passed_rules = array(
        *(when(passes_pruning_rule(rule), rule) for rule in PRUNING_RULES)
    )
    return (
        with_pruning_stats(candidates, candidates.filter("frequent"))
        .withColumn("rule", explode(array_compact(passed_rules)))
        .groupBy("rule", "k")
        .agg(
            count("*").alias("candidates"),
            count_if(~col("frequent")).alias("false_candidates"),
        )
    )


def mine_each_chunk(pairs: DataFrame, min_support: int, chunks: int) -> DataFrame:
    """Return the itemsets that meet ``min_support`` in at least one ``chunk`` of the pairs.

    Every basket must belong to one of ``chunks`` chunks. ``chunk_supports`` maps each chunk where
    the itemset is locally frequent to its local support, and ``support`` is its global support.
    Only itemsets that are infrequent in some chunk need to be recounted.
    """
    candidates = materialize(
        frequent_itemsets(pairs, min_support, by=["chunk"])
        .groupBy("k", "itemset")
        .agg(
            map_from_entries(collect_list(struct("chunk", "support"))).alias(
                "chunk_supports"
            ),
            F.sum("support").alias("support"),
        )
    )
    is_fully_counted = size("chunk_supports") == chunks
    recounted = count_support(
        pairs, candidates.filter(~is_fully_counted).drop("support")
    )
    return candidates.filter(is_fully_counted).unionByName(recounted)


def chunk_local_candidates(
    pairs: DataFrame, support: int, chunks: int = 2, chunk_key: Column | None = None
) -> DataFrame:
    """Mine candidates with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

    Returns ``(k, itemset, chunks, support, frequent)``, where ``chunks`` counts the chunks in
    which the itemset meets the candidate threshold. Baskets are assigned to chunks by
    ``chunk_key``, an integer expression derived from ``basket`` that defaults to its hash.
    """
    threshold = candidate_threshold(support, chunks)
    key = xxhash64("basket") if chunk_key is None else chunk_key
    chunked_pairs = pairs.withColumn("chunk", pmod(key, lit(chunks)))
    return mine_each_chunk(chunked_pairs, threshold, chunks).select(
        "k",
        "itemset",
        size("chunk_supports").alias("chunks"),
        "support",
        (col("support") >= support).alias("frequent"),
    )
