"""Baskets packed into sorted arrays of item codes, and their projection onto frequent pairs.

An item's *tail* is the suffix of the basket that follows it, made up of more popular items. An
itemset's *leader* is its rarest item. A rare leader occurs in few baskets, so all its tails fit in
one row and can be shuffled as arrays instead of individual pairs. A popular leader's tails are
never collected: they are exploded into pairs and counted with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    transform,
    try_element_at,
    xxhash64,
)

from cobasket.operators.mining.codebook import Codebook
from cobasket.operators.mining.wide import WideBaskets, find_wide_baskets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.limits import MAX_BASKET_WIDTH, MAX_BROADCAST_BYTES
from cobasket.plans.partitioning import collect_by, repartition_for_explode, task_count
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.plans.skew import split_by_keys

# Number of pairs within tails that cost about as much to process as one row.
_PAIRS_PER_ROW = 10

# A popular leader only pairs with other popular items. Up to this many, the partner list is small
# enough to intersect with every tail.
_FEW_POPULAR_ITEMS = 256

_ROW_OVERHEAD_BYTES = 64

# Up to this mean tail length, arrays are exploded in the scan tasks without repartitioning first.
_SHORT_TAIL_LENGTH = 64

_TAIL_EXPR = "slice(items, place + 2, size(items)) AS tail"


@dataclass(frozen=True)
class PackedBaskets:
    """Encoded baskets in which a pair ``a < b`` represents an itemset of ``size`` items.

    ``arrays`` has columns ``(*scope, basket, weight, items)``. For sizes of 3 or more, ``scope`` is
    the ``prefix`` column, which holds the itemset's other items. ``weight`` is 1 unless all items
    are popular. In that case duplicate baskets are common, and it is the number merged into the
    row. Counts are exact for itemsets that reach ``min_count``.
    """

    codebook: Codebook
    size: int
    min_count: int
    arrays: Snapshot
    wide: WideBaskets | None

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        min_support: int,
        min_count: int | None = None,
        merge_equal: bool = True,
    ) -> PackedBaskets:
        """Pack the items that may reach ``min_support``, which is the default ``min_count``."""
        min_count = min_count or min_support
        codebook, wide_keys = run_concurrently(
            pairs.sparkSession,
            lambda: Codebook.build(pairs, min_support, related_together=True),
            lambda: find_wide_baskets(pairs, []),
        )
        narrow_pairs, wide_pairs = split_by_keys(
            pairs.select("basket", "item"), ["basket"], wide_keys
        )
        encoded = codebook.encode_pairs(narrow_pairs)
        wide = None
        if wide_pairs is not None:
            encoded_wide = codebook.encode_pairs(wide_pairs.distinct())
            if codebook.size > MAX_BASKET_WIDTH.of(pairs):
                wide = WideBaskets.build(encoded_wide, wide_keys, [], min_count)
            else:
                # With so few items left, no basket exceeds the width limit after deduplication.
                encoded = encoded.unionByName(encoded_wide)
        arrays = _collect_sorted_arrays(
            encoded.selectExpr("*", "1L AS weight"), [], codebook.pair_rows
        )
        materialized = _materialize_arrays(
            arrays, [], merge_equal and not codebook.rare_items
        )
        return cls(codebook, 2, min_count, materialized, wide)

    @property
    def scope(self) -> list[str]:
        """The columns that, with ``a`` and ``b``, identify an itemset."""
        return ["prefix"] if self.size > 2 else []

    @property
    def has_pairs(self) -> bool:
        """Whether any basket may still contain at least two items."""
        return self.wide is not None or self.arrays.metrics["pairs"] > 0

    @property
    def tail_work(self) -> float:
        """The estimated cost of processing all tails, as an equivalent row count."""
        return (
            self.arrays.metrics["tails"] + self.arrays.metrics["pairs"] / _PAIRS_PER_ROW
        )

    def codes(self, suffix: Column) -> Column:
        """Build the full itemset by appending the ``suffix`` array to the prefix, if any."""
        return concat(*self.scope, suffix)

    def tails(self, min_length: int = 1) -> DataFrame:
        """Return ``(*scope, basket, weight, a, tail)`` for tails of at least ``min_length``."""
        return self._tails_of(self.arrays.frame, min_length)

    def _tails_of(self, arrays: DataFrame, min_length: int) -> DataFrame:
        return (
            repartition_for_explode(arrays, self.tail_work, "basket")
            # Parquet reads the codes as nullable. Marking them non-null lets Spark sort unboxed.
            .withColumn("items", array_compact("items"))
            .selectExpr("*", "posexplode(items) AS (place, a)")
            .filter(f"place + {min_length} < size(items)")
            .selectExpr(*self.scope, "basket", "weight", "a", _TAIL_EXPR)
        )

    def unbounded_tails(
        self, min_length: int = 1, allow_popular: bool = False
    ) -> DataFrame:
        """Return unbounded tails (see :meth:`split_bounded`), skipping arrays that have none."""
        arrays = self.arrays.frame
        has_tiles = self.wide is not None and self.wide.tiles is not None
        if self.codebook.rare_items and not has_tiles:
            last_head = try_element_at("items", lit(-1 - min_length))
            arrays = arrays.filter(last_head >= self.codebook.popular_from)
        return self.split_bounded(self._tails_of(arrays, min_length), allow_popular)[1]

    def tails_by_block(self, min_length: int, metadata: DataFrame | None) -> DataFrame:
        """Return ``(*scope, block, a, tail)`` for rare leaders, partitioned by ``(*scope, block)``.

        Each array is shuffled once per block of its items and sliced into tails after the shuffle.
        Each ``(*scope, a, ...)`` row of ``metadata`` is co-partitioned with the matching tails and
        appears as a row with an empty tail.
        """
        arrays = self.arrays.frame
        metrics = self.arrays.metrics
        num_tasks = task_count(arrays.sparkSession, self.tail_work)
        if metrics["pairs"] > _SHORT_TAIL_LENGTH * metrics["tails"]:
            arrays = repartition_for_explode(arrays, self.tail_work, "basket")

        def has_rare_leader(a: Column) -> Column:
            return self.codebook.is_rare_leader(
                col("prefix")[0] if self.scope else a, self.size
            )

        heads = F.filter(
            F.slice("items", 1, F.size("items") - min_length), has_rare_leader
        )
        suffix_expr = (
            "slice(items, int(array_position(blocks, block)), size(items)) AS items"
        )
        by_block = (
            arrays.filter(
                (F.size("items") > min_length) & has_rare_leader(get("items", 0))
            )
            .withColumn(
                "blocks", transform(heads, lambda a: self.codebook.block(a, num_tasks))
            )
            .withColumn("block", explode(array_distinct("blocks")))
            .selectExpr(*self.scope, "block", suffix_expr)
        )
        if metadata is not None:
            block_cols = {
                "block": self.codebook.block("a", num_tasks),
                "items": array("a"),
            }
            by_block = by_block.unionByName(
                metadata.withColumns(block_cols).drop("a"), allowMissingColumns=True
            )
        return (
            by_block.repartition(num_tasks, *self.scope, "block")
            .withColumn("items", array_compact("items"))
            # posexplode_outer stops Spark from evaluating the arrays twice to filter empty ones.
            .selectExpr("*", "posexplode_outer(items) AS (place, a)")
            .filter(self.codebook.block("a", num_tasks) == col("block"))
            .filter(has_rare_leader(col("a")))
            .filter(f"place + {min_length} < size(items) OR size(items) = 1")
            .selectExpr("*", _TAIL_EXPR)
            .drop("items", "place")
        )

    def split_bounded(
        self, df: DataFrame, allow_popular: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into bounded and unbounded rows.

        A row is bounded if the partners of its ``(*scope, a)`` key fit in one row. The key must not
        occur in any tile, and must have a rare leader unless ``allow_popular`` is set.
        """
        leader = col("prefix")[0] if self.scope else col("a")
        is_bounded = (
            lit(True)
            if allow_popular
            else self.codebook.is_rare_leader(leader, self.size)
        )
        bounded = df.filter(is_bounded)
        unbounded = df.filter(~is_bounded)
        if self.wide is None or self.wide.tiles is None:
            return bounded, unbounded
        join_keys = [*self.scope, "a"]
        tiled_items = self.wide.per_item.filter(col("wide_count") >= self.min_count)
        unbounded = unbounded.unionByName(
            bounded.join(tiled_items, join_keys, "left_semi")
        )
        return bounded.join(tiled_items, join_keys, "left_anti"), unbounded

    def project(self, pairs: DataFrame, pair_count: int) -> PackedBaskets:
        """Project to the next size: per ``a``, keep each ``b`` in the materialized ``pairs``."""
        estimated_bytes = pair_count * (8 * self.size + _ROW_OVERHEAD_BYTES)
        can_broadcast = estimated_bytes <= MAX_BROADCAST_BYTES.of(pairs)
        allow_popular = (
            can_broadcast and self.codebook.popular_items <= _FEW_POPULAR_ITEMS
        )
        unbounded_tails = self.unbounded_tails(2, allow_popular)
        bounded_pairs, unbounded_pairs = self.split_bounded(pairs, allow_popular)

        matched = explode_tails(unbounded_tails).join(
            unbounded_pairs, [*self.scope, "a", "b"], "left_semi"
        )
        regrouped, wide = self._regroup(
            matched, self.wide and self.wide.occurrences(pairs)
        )
        trimmed = self._trim(bounded_pairs, can_broadcast, allow_popular)
        arrays = trimmed.unionByName(regrouped.drop("basket")).filter("size(items) > 1")
        materialized = _materialize_arrays(
            arrays, ["prefix"], not self.codebook.rare_items
        )
        return PackedBaskets(
            self.codebook, self.size + 1, self.min_count, materialized, wide
        )

    def _next_prefix(self) -> Column:
        return self.codes(array("a")).alias("prefix")

    def _trim(
        self, pairs: DataFrame, can_broadcast: bool, allow_popular: bool
    ) -> DataFrame:
        """Intersect each bounded tail with ``a``'s partners, giving ``(prefix, weight, items)``."""
        keys = [*self.scope, "a"]
        partners = pairs.groupBy(*keys).agg(collect_list("b").alias("partners"))
        extendable = partners.filter("size(partners) > 1")
        if self.codebook.has_blocks and not can_broadcast:
            matched = (
                self.tails_by_block(2, extendable)
                .groupBy(xxhash64(*keys), *keys, "block")
                .agg(
                    expr("collect_list(tail) AS tails"),
                    expr("max(partners) AS partners"),
                )
                .filter("partners IS NOT NULL")
                .selectExpr(*keys, "1L AS weight", "explode(tails) AS tail", "partners")
            )
        else:
            tails, _ = self.split_bounded(self.tails(min_length=2), allow_popular)
            # Spark's size estimate ignores explode, so without a hint it might broadcast the tails.
            matched = tails.join(
                extendable.hint("broadcast" if can_broadcast else "merge"), keys
            )
        items = array_intersect("tail", "partners").alias("items")
        return matched.select(self._next_prefix(), "weight", items)

    def _regroup(
        self, narrow_occurrences: DataFrame, wide_occurrences: DataFrame | None
    ) -> tuple[DataFrame, WideBaskets | None]:
        """Group pair occurrences into arrays, returning baskets that are still wide separately."""
        columns = [self._next_prefix(), "basket", "weight", col("b").alias("item")]
        narrow_rows = narrow_occurrences.select(columns)
        wide = None
        if wide_occurrences is not None:
            projected = materialize(wide_occurrences.select(columns))
            wide_keys = find_wide_baskets(projected, ["prefix"])
            now_narrow, still_wide = split_by_keys(
                projected, ["prefix", "basket"], wide_keys
            )
            narrow_rows = narrow_rows.unionByName(now_narrow)
            if still_wide is not None:
                wide = WideBaskets.build(
                    still_wide, wide_keys, ["prefix"], self.min_count
                )
        return _collect_sorted_arrays(narrow_rows, ["prefix"]), wide


def explode_tails(tails: DataFrame) -> DataFrame:
    """Explode each ``tail`` into one row per item ``b``."""
    return tails.withColumn("b", explode("tail")).drop("tail")


def _collect_sorted_arrays(
    df: DataFrame, scope: list[str], row_count: int | None = None
) -> DataFrame:
    """Aggregate the ``(*scope, basket, weight, item)`` rows of narrow baskets to sorted arrays."""
    items = sort_array(collect_set("item")).alias("items")
    weight = F.max("weight").alias("weight")
    return collect_by(df, [*scope, "basket"], weight, items, rows=row_count)


def _materialize_arrays(
    arrays: DataFrame, scope: list[str], merge_equal: bool
) -> Snapshot:
    """Materialize the arrays with new basket IDs and collect metrics for cost estimation."""
    if merge_equal:
        arrays = arrays.groupBy(*scope, "items").agg(F.sum("weight").alias("weight"))
    return snapshot(
        arrays.withColumn("basket", monotonically_increasing_id()),
        tails=expr("coalesce(sum(size(items) - 1), 0)"),
        pairs=expr("coalesce(sum(size(items) / 2 * (size(items) - 1)), 0)"),
        subsets=expr("coalesce(sum(pow(2, size(items))), 0)"),
        widest=expr("coalesce(max(size(items)), 0)"),
    )
