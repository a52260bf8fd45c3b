"""Exact pair counts for baskets that are too wide to fit in one row.

If a pair occurs in ``s`` baskets, the narrowest of them is not among the ``s - 1`` widest baskets
of either item. Each item can therefore *defer* that many of its wide baskets. Deferred memberships
generate no candidate pairs. They are only probed for candidates generated by other baskets, so a
basket with millions of items costs a join instead of a quadratic pair expansion.

Only items that are frequent within the wide baskets alone have non-deferred memberships. These are
split into blocks, and each pair of blocks in a basket forms a tile of bounded size that can be
processed independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from cobasket.plans.limits import MAX_BASKET_WIDTH
from cobasket.plans.partitioning import repartition_for_explode
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import Snapshot, materialize, snapshot
from cobasket.plans.skew import find_keys_above


def find_wide_baskets(df: DataFrame, scope: list[str]) -> Snapshot:
    """Return wide baskets with their ``width`` and a ``wide_id``, negative to avoid array IDs."""
    return snapshot(
        find_keys_above(df, [*scope, "basket"], MAX_BASKET_WIDTH.of(df))
        .withColumnRenamed("row_count", "width")
        .withColumn("wide_id", -1 - monotonically_increasing_id())
    )


def look_up_deferred(
    candidates: DataFrame, members: DataFrame, scope: list[str]
) -> DataFrame:
    """Return ``(*scope, basket, weight, a, b)`` where a candidate occurs with either item deferred.

    ``members`` contains the wide baskets as ``(*scope, basket, item, deferred)`` rows.
    """
    candidates, is_deferred = candidates.select(*scope, "a", "b"), col("deferred")

    def alias_item(df: DataFrame, name: str) -> DataFrame:
        return df.select(*scope, "basket", col("item").alias(name))

    def probe(deferred_col: str, other_col: str, lookup: DataFrame) -> DataFrame:
        joined = candidates.join(
            alias_item(members.filter(is_deferred), deferred_col),
            [*scope, deferred_col],
        )
        return joined.join(
            alias_item(lookup, other_col), [*scope, "basket", other_col], "left_semi"
        )

    matched = probe("a", "b", members).unionByName(
        probe("b", "a", members.filter(~is_deferred))
    )
    return matched.withColumn("weight", lit(1).cast("long"))


@dataclass(frozen=True)
class Tiles:
    """One row per basket and block pair ``low <= high``, containing the items of both blocks."""

    scope: list[str]
    table: DataFrame
    most_pairs: int

    @classmethod
    def build(cls, members: DataFrame, scope: list[str]) -> Tiles:
        """Build tiles from distinct ``(*scope, basket, item)`` rows."""
        keys = [*scope, "basket"]
        block_size = max(1, MAX_BASKET_WIDTH.of(members) // 2)
        block_counts = materialize(
            members.groupBy(*keys).agg(ceil(count("*") / block_size).alias("blocks"))
        )
        blocks = snapshot(
            members.join(block_counts, keys)
            .groupBy(*keys, "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
            .agg(collect_list("item").alias("items")),
            copied=expr("sum(blocks * size(items))"),
        )
        tiles = snapshot(
            repartition_for_explode(
                blocks.frame, blocks.metrics["copied"], *keys, "block"
            )
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
            .selectExpr(
                "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
            )
            .groupBy(*keys, "low", "high")
            .agg(
                expr("max(if(block = low, items, NULL)) AS low_items"),
                expr("max(if(block = high, items, NULL)) AS high_items"),
            ),
            pairs=expr("sum(1L * size(low_items) * size(high_items))"),
        )
        max_pairs = tiles.metrics["pairs"]
        return cls(
            scope,
            repartition_for_explode(tiles.frame, max_pairs, *keys, "low", "high"),
            max_pairs,
        )

    def occurrences(self) -> DataFrame:
        """Return ``(*scope, basket, weight, a, b)`` for every pair in the tiles."""
        return (
            self.table.withColumn("x", explode("low_items"))
            .withColumn("y", explode("high_items"))
            .filter("low < high OR x < y")
            .selectExpr(
                *self.scope,
                "basket",
                "1L AS weight",
                "least(x, y) AS a",
                "greatest(x, y) AS b",
            )
        )


@dataclass(frozen=True)
class WideBaskets:
    """Wide baskets as ``(*scope, basket, item, deferred)`` rows, with non-deferred items tiled.

    ``per_item`` has columns ``(*scope, a, wide_count)``: the number of wide baskets per item.
    """

    scope: list[str]
    members: DataFrame
    per_item: DataFrame
    tiles: Tiles | None

    @classmethod
    def build(
        cls, df: DataFrame, wide_keys: Snapshot, scope: list[str], min_count: int
    ) -> WideBaskets:
        """Prepare distinct wide-basket rows for counting pairs that reach ``min_count``."""
        keys = [*scope, "basket", "item"]
        with_width = df.join(wide_keys.frame, [*scope, "basket"])
        members = materialize(
            with_width.selectExpr(*scope, "wide_id AS basket", "item", "width")
        )
        per_item = snapshot(
            members.groupBy(*scope, col("item").alias("a")).agg(
                count("*").alias("wide_count")
            ),
            tiled=count_if(col("wide_count") >= min_count),
        )
        if not per_item.metrics["tiled"]:
            return cls(
                scope,
                members.selectExpr(*keys, "true AS deferred"),
                per_item.frame,
                None,
            )

        widest_first = [desc("width"), "basket"]
        widest = top_per_group(members, [*scope, "item"], widest_first, min_count - 1)
        flagged = materialize(
            members.join(widest, keys, "left").selectExpr(
                *keys, "position IS NOT NULL AS deferred"
            )
        )
        return cls(
            scope,
            flagged,
            per_item.frame,
            Tiles.build(flagged.filter("NOT deferred"), scope),
        )

    def deferred_occurrences(self, candidates: DataFrame) -> DataFrame:
        """Return ``(*scope, basket, weight, a, b)`` for candidate occurrences outside the tiles."""
        return look_up_deferred(candidates, self.members, self.scope)

    def occurrences(self, candidates: DataFrame) -> DataFrame:
        """Return ``(*scope, basket, weight, a, b)`` per candidate occurrence in a wide basket."""
        deferred = self.deferred_occurrences(candidates)
        if self.tiles is None:
            return deferred
        keys = [*self.scope, "a", "b"]
        return deferred.unionByName(
            self.tiles.occurrences().join(candidates, keys, "left_semi")
        )
