"""Set containment joins between itemsets and baskets.

An itemset is only checked against baskets that contain its rarest item. Narrow baskets are
collected into arrays, so the remaining items are checked within the row. Wide baskets are joined
on ``(basket, item)``, a join key that is not skewed by popular items or wide baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from cobasket.functions.itemsets import to_itemset
from cobasket.operators.mining.codebook import Codebook, salt_count
from cobasket.operators.mining.wide import find_wide_baskets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.limits import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY
from cobasket.plans.partitioning import collect_by
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.plans.skew import split_by_keys, with_every_salt, with_salt


def normalize_itemsets(df: DataFrame, key_col: str, items_col: str) -> DataFrame:
    """Normalize user-supplied item lists to ``(key_col, k, itemset)``, dropping empty itemsets."""
    normalized = df.select(key_col, to_itemset(items_col).alias("itemset"))
    return normalized.select(key_col, size("itemset").alias("k"), "itemset").filter(
        col("k") > 0
    )


def count_support(
    pairs: DataFrame, itemsets: DataFrame, output_col: str = "support"
) -> DataFrame:
    """Add ``output_col`` with the number of baskets that contain each itemset, or 0 if none do."""
    counts = (
        find_containing_baskets(pairs, itemsets)
        .groupBy("itemset")
        .agg(count("*").alias(output_col))
    )
    return itemsets.join(counts, "itemset", "left").select(
        *itemsets.columns, coalesce(output_col, lit(0)).alias(output_col)
    )


def find_containing_baskets(
    pairs: DataFrame, itemsets: DataFrame, time_col: str | None = None
) -> DataFrame:
    """Return ``(itemset, basket)`` for each distinct itemset and each basket that contains it.

    If ``time_col`` names a column of ``pairs``, also return ``first_seen``, the earliest time of
    each of the itemset's items in the basket, and ``completed_at``, the latest of those times.
    """

    def encode_itemsets() -> tuple[Codebook, Snapshot]:
        required_items = itemsets.select(explode("itemset").alias("item")).distinct()
        codebook = Codebook.build(pairs, among=required_items)
        estimated_bytes = expr(
            "coalesce(sum(64 + 24 * size(codes) + octet_length(string(itemset))), 0)"
        )
        return codebook, snapshot(
            codebook.encode_itemsets(itemsets), bytes=estimated_bytes
        )

    spark = pairs.sparkSession
    (codebook, encoded_itemsets), wide_baskets = run_concurrently(
        spark, encode_itemsets, lambda: find_wide_baskets(pairs, [])
    )
    # Without a time column, use the same constant timestamp for every pair.
    events = pairs.select(
        "basket", "item", (col(time_col) if time_col else lit(0)).alias("seen_at")
    )
    narrow_events, wide_events = split_by_keys(events, ["basket"], wide_baskets)
    output_cols = ["itemset", "basket"]
    if time_col:
        output_cols += ["first_seen", array_max("first_seen").alias("completed_at")]

    encoded_narrow = codebook.encode_pairs(narrow_events, "seen_at")
    matches = _match_arrays(
        _collect_basket_arrays(encoded_narrow, codebook.pair_rows, bool(time_col)),
        encoded_itemsets,
    ).select(output_cols)
    if wide_events is None:
        return matches
    first_events = wide_events.groupBy("basket", "item").agg(
        F.min("seen_at").alias("seen_at")
    )
    encoded_wide = materialize(codebook.encode_pairs(first_events, "seen_at"))
    return matches.unionByName(
        _match_rows(encoded_wide, encoded_itemsets).select(output_cols)
    )


def _collect_basket_arrays(
    events: DataFrame, row_count: int, include_times: bool
) -> DataFrame:
    """Return ``(basket, items)`` with sorted items.

    If ``include_times`` is set, keep duplicate items and add a parallel ``times`` array.
    """
    if not include_times:
        items = sort_array(collect_set("item")).alias("items")
        return collect_by(events, ["basket"], items, rows=row_count)
    sorted_events = sort_array(collect_list(struct("item", "seen_at"))).alias("visits")
    basket_events = collect_by(events, ["basket"], sorted_events, rows=row_count)
    return basket_events.selectExpr(
        "basket", "visits.item AS items", "visits.seen_at AS times"
    )


def _match_arrays(basket_arrays: DataFrame, encoded_itemsets: Snapshot) -> DataFrame:
    """Match each itemset against the basket suffix that starts at the itemset's rarest item."""
    start = array_position("items", col("item")).cast("int")
    suffixes = basket_arrays.withColumn(
        "item", explode(array_distinct("items"))
    ).withColumns(
        {
            name: F.slice(name, start, size("items"))
            for name in basket_arrays.columns[1:]
        }
    )
    matches = _join_probes(suffixes, encoded_itemsets).filter(
        "size(array_intersect(items, codes)) = size(codes)"
    )
    if "times" not in basket_arrays.columns:
        return matches
    # Predicate pushdown may run a caller's filter before the containment check above, so a missing
    # code must not raise.
    first_seen_expr = (
        "transform(codes, code -> get(times, int(array_position(items, code)) - 1))"
    )
    return matches.withColumn("first_seen", expr(first_seen_expr))


def _match_rows(basket_items: DataFrame, encoded_itemsets: Snapshot) -> DataFrame:
    """Match itemsets by joining their items to the distinct ``(basket, item, seen_at)`` rows."""
    sorted_events = sort_array(collect_list(struct("place", "seen_at")))
    return (
        _join_probes(basket_items, encoded_itemsets)
        .select("itemset", "basket", posexplode("codes").alias("place", "item"))
        .join(basket_items, ["basket", "item"])
        .groupBy("itemset", "basket")
        .agg(sorted_events["seen_at"].alias("first_seen"))
        .filter(size("first_seen") == size("itemset"))
    )


def _join_probes(basket_items: DataFrame, encoded_itemsets: Snapshot) -> DataFrame:
    """Join ``(basket, item)`` rows to the itemsets, keyed on each itemset's rarest item."""
    keyed_itemsets = encoded_itemsets.frame.withColumn("item", array_min("codes"))
    if encoded_itemsets.metrics["bytes"] <= MAX_BROADCAST_BYTES.of(basket_items):
        return basket_items.join(broadcast(keyed_itemsets), "item")
    num_salts = salt_count("item", MAX_ROWS_PER_KEY.of(basket_items))
    replicated_itemsets = with_every_salt(keyed_itemsets, num_salts).hint("merge")
    return with_salt(basket_items, num_salts, "basket").join(
        replicated_itemsets, ["item", "salt"]
    )
