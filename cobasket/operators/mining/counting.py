"""Support counting for the items, pairs and subsets of packed baskets."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    xxhash64,
)

from cobasket.operators.mining.packing import PackedBaskets, explode_tails
from cobasket.operators.mining.wide import Tiles
from cobasket.plans.limits import FINISH_ROWS_PER_CORE, MAX_SKETCH_COUNTERS
from cobasket.plans.partitioning import collect_by, core_count, task_count
from cobasket.plans.scratch import materialize

# Maximum array length for which subsets are enumerated.
_MAX_ENUMERATION_WIDTH = 16


def count_items(baskets: PackedBaskets) -> DataFrame:
    """Return ``(code, support)`` for every item in baskets that have not been projected yet."""
    rows = baskets.arrays.frame.select(explode("items").alias("code"), "weight")
    if baskets.wide is not None:
        rows = rows.union(baskets.wide.members.select("item", lit(1)))
    return rows.groupBy("code").agg(F.sum("weight").alias("support"))


def count_pairs(baskets: PackedBaskets) -> DataFrame:
    """Return ``(*scope, a, b, support)`` for pairs with a support of at least ``min_count``."""
    if baskets.wide is None:
        return _count_undeferred(baskets).drop("is_partial")
    key = [*baskets.scope, "a", "b"]
    candidates = materialize(_count_undeferred(baskets))
    partial = candidates.filter("is_partial").select(*key, "support")
    complete = candidates.filter("NOT is_partial").select(*key, "support")
    deferred = baskets.wide.deferred_occurrences(partial).select(*key, "weight")
    merged = _sum_weights(deferred.union(partial), key)
    return complete.union(merged.filter(col("support") >= baskets.min_count))


def has_few_subsets(baskets: PackedBaskets) -> bool:
    """Return whether :func:`count_subsets` is cheaper than continuing level-wise mining."""
    arrays = baskets.arrays.frame
    metrics = baskets.arrays.metrics
    row_budget = FINISH_ROWS_PER_CORE.of(arrays) * core_count(arrays.sparkSession)
    return (
        baskets.wide is None
        and metrics["widest"] <= _MAX_ENUMERATION_WIDTH
        and metrics["subsets"] <= 2 * metrics["pairs"] + row_budget
    )


def count_subsets(baskets: PackedBaskets, max_size: int | None) -> DataFrame:
    """Return ``(codes, support)`` for the current size and above by enumerating array subsets."""
    arrays = baskets.arrays.frame
    key = [*baskets.scope, "items"]
    max_subset_size = (
        _MAX_ENUMERATION_WIDTH if max_size is None else max_size - baskets.size + 2
    )
    subset_items = expr("filter(items, (item, place) -> getbit(mask, place) = 1)")
    num_partitions = task_count(arrays.sparkSession, baskets.arrays.metrics["subsets"])
    subsets = (
        arrays.groupBy(*key)
        .agg(F.sum("weight").alias("weight"))
        .repartition(num_partitions, *key)
        .withColumn("mask", expr("explode(sequence(1, shiftleft(1, size(items)) - 1))"))
        .filter(bit_count("mask").between(2, max_subset_size))
        .withColumn("codes", baskets.codes(subset_items))
    )
    return _sum_weights(subsets, ["codes"]).filter(col("support") >= baskets.min_count)


def sketch_pairs(baskets: PackedBaskets, error_bound: float) -> DataFrame:
    """Estimate ``(codes, support)`` for pairs using frequent-items sketches.

    Support is overestimated by less than ``error_bound``. Only valid for unmerged baskets at size
    2. A single sketch is built map-side. If it would be too large, the pairs are hash-partitioned
    across several sketches, each with twice the capacity its shard needs.
    """
    occurrences = explode_tails(baskets.tails()).select("a", "b")
    total = baskets.arrays.metrics["pairs"]
    if baskets.wide is not None and not baskets.wide.members.isEmpty():
        tiles = Tiles.build(baskets.wide.members, [])
        occurrences = occurrences.union(tiles.occurrences().select("a", "b"))
        total += tiles.most_pairs

    # The sketch error is less than 3 * pairs / counters.
    counters = 8 + ceil(3 * total / error_bound)
    limit = MAX_SKETCH_COUNTERS.of(occurrences)
    num_shards = 1 if counters <= limit else ceil(2 * counters / limit)
    sketch_size = min(counters, limit)
    sharded = occurrences.selectExpr(
        "concat(a, ',', b) AS pair", f"pmod(xxhash64(a, b), {num_shards}) AS shard"
    )
    return (
        (sharded if num_shards == 1 else sharded.repartition(num_shards, "shard"))
        .groupBy("shard")
        .agg(expr(f"approx_top_k(pair, {sketch_size}, {sketch_size}) AS tracked"))
        .select(inline("tracked"))
        .selectExpr(
            "CAST(split(item, ',') AS array<long>) AS codes", "count AS support"
        )
        .filter(col("support") >= baskets.min_count)
    )


def _count_undeferred(baskets: PackedBaskets) -> DataFrame:
    """Count the pairs in arrays and tiles, keeping those that deferred baskets could make frequent.

    ``is_partial`` is set if ``a`` occurs in a wide basket. All other counts are final.
    """
    summed = _count_by_summing(baskets, baskets.unbounded_tails())
    return _count_by_sorting(baskets).unionByName(summed)


def _count_by_sorting(baskets: PackedBaskets) -> DataFrame:
    """Count pairs by sorting all tails of each ``a`` into one array, where run length is support.

    In a run of ``n`` equal codes, ``n - skip`` elements match the code ``skip`` positions later.
    Only those are counted, so the many infrequent pairs are never hashed or shuffled.
    """
    key = [*baskets.scope, "a"]
    per_item = baskets.wide and baskets.wide.per_item
    if baskets.codebook.has_blocks:
        tails = baskets.tails_by_block(1, per_item)
        block_cols = ["block"]
    else:
        tails = baskets.split_bounded(baskets.tails())[0]
        block_cols = []
        if per_item is not None:
            tails = tails.unionByName(per_item, allowMissingColumns=True)
        tails = tails.repartition(
            task_count(tails.sparkSession, baskets.tail_work), *key
        )
    skip = lit(baskets.min_count - 1)
    if per_item is not None:
        skip -= coalesce(F.max("wide_count"), lit(0))
    partners = sort_array(flatten(collect_list("tail"))).alias("partners")
    is_partial = (F.max("skip") < baskets.min_count - 1).alias("is_partial")
    return (
        # A leading hash lets Spark sort the groups by comparing longs.
        tails.groupBy(xxhash64(*key), *key, *block_cols)
        .agg(partners, skip.alias("skip"))
        # Items that are frequent in wide baskets alone are summed with their tiles instead.
        .filter("skip >= 0")
        .selectExpr("*", "posexplode(partners) AS (place, b)")
        .filter("get(partners, try_cast(place + skip AS int)) = b")
        .groupBy(*key, *block_cols, "b")
        .agg((count("*") + F.max("skip")).alias("support"), is_partial)
        .drop("block")
    )


def _count_by_summing(baskets: PackedBaskets, tails: DataFrame) -> DataFrame:
    key = [*baskets.scope, "a"]
    wide = baskets.wide
    occurrences = explode_tails(tails)
    if wide is None:
        counts = _sum_weights(occurrences, [*key, "b"]).filter(
            col("support") >= baskets.min_count
        )
        return counts.withColumn("is_partial", lit(False))
    if wide.tiles is not None:
        occurrences = occurrences.unionByName(wide.tiles.occurrences())
    return (
        _sum_weights(occurrences, [*key, "b"])
        .join(wide.per_item, key, "left")
        .filter(f"support + coalesce(wide_count, 0) >= {baskets.min_count}")
        .withColumn("is_partial", col("wide_count").isNotNull())
        .drop("wide_count")
    )


def _sum_weights(occurrences: DataFrame, key: list[str]) -> DataFrame:
    return occurrences.groupBy(*key).agg(F.sum("weight").alias("support"))
