"""Item-based nearest-neighbour recommendations (based on Deshpande and Karypis, 2004)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
)

from cobasket.operators.cooccurrence import in_both_directions
from cobasket.operators.mining import ranked_pairs
from cobasket.operators.neighbourhoods import PartitionedBaskets, item_neighbourhoods
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import materialize
from cobasket.validation import require_at_least

_RANKS_PER_ROW = 1024

# Expected number of votes per basket item (the fan-out), used to size tasks.
_TYPICAL_VOTE_COUNT = 20


@dataclass(frozen=True)
class NeighbourModel:
    """A model stored as ``(item, rank, neighbours)``, where ``rank`` is the popularity rank.

    ``neighbours`` lists the ``(rank, weight)`` of the item's highest-weighted neighbours.
    """

    items: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        neighbours: int = 20,
        min_support: int = 3,
        shrinkage: float = 10,
    ) -> NeighbourModel:
        """Fit the model, weighting a neighbour by the fraction of the item's baskets containing it.

        ``shrinkage`` is added to the denominator to reduce the weights of low-support items.
        """
        require_at_least(1, neighbours=neighbours)
        ranks, edges = ranked_pairs(pairs, min_support)
        weight = (col("support") / (col("item_support") + shrinkage)).alias("weight")
        edges = in_both_directions(edges)
        nearest = top_per_group(
            edges.select("item", "other", weight),
            ["item"],
            [desc("weight"), "other"],
            neighbours,
        )
        neighbour_lists = nearest.groupBy(col("item").alias("rank")).agg(
            collect_list(struct(col("other").alias("rank"), "weight")).alias(
                "neighbours"
            )
        )
        return cls(ranks.join(neighbour_lists, "rank", "left"))

    def save(self, path: str) -> None:
        """Write the model to ``path`` as Parquet, overwriting any existing model."""
        self.items.write.parquet(str(path), mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourModel:
        """Read a saved model."""
        return cls(spark.read.parquet(str(path)))

    def recommend(
        self, pairs: DataFrame, limit: int, min_basket_size: int = 1
    ) -> DataFrame:
        """Return ``(basket, position, item, score)`` for each basket's top ``limit`` new items.

        An item's score is the sum of its weights as a neighbour of the basket's items. Baskets with
        too few recommendations are backfilled with the most popular items, with a score of 0.
        """
        require_at_least(1, limit=limit, min_basket_size=min_basket_size)
        # Items unknown to the model do not affect scores, but still count towards basket size.
        code = coalesce("rank", -1 - monotonically_increasing_id()).alias("code")
        items = item_neighbourhoods(pairs).join(self.items, "item", "left")
        items = materialize(items.select("item", code, "neighbourhood"))
        baskets = PartitionedBaskets.of(pairs, items, min_basket_size - 1)
        neighbour_lists = self.items.selectExpr("rank AS code", "neighbours")

        # Score each non-hot basket within one partition to avoid shuffling its exploded votes.
        predictions = _select_top_items(
            _neighbour_votes(
                baskets.join(neighbour_lists, _TYPICAL_VOTE_COUNT), "home"
            ),
            limit,
            "home",
        )
        if baskets.hot is not None:
            predictions = predictions.union(
                _select_top_items(
                    _neighbour_votes(baskets.hot.join(neighbour_lists, "code")), limit
                )
            )
        predictions = materialize(predictions)
        basket_items = baskets.members()

        complete_baskets = predictions.filter(col("position") == limit).select("basket")
        incomplete_baskets = materialize(
            basket_items.select("basket")
            .distinct()
            .join(complete_baskets, "basket", "anti")
        )
        incomplete_basket_items = materialize(
            basket_items.join(incomplete_baskets, "basket", "left_semi")
        )
        backfilled = _select_top_items(
            _neighbour_votes(
                incomplete_basket_items.join(neighbour_lists, "code")
            ).union(_popularity_fallback_votes(incomplete_basket_items, limit)),
            limit,
        )
        return (
            predictions.join(incomplete_baskets, "basket", "left_anti")
            .unionByName(backfilled)
            .join(self.items.select("rank", "item"), "rank")
            .select("basket", "position", "item", "score")
        )


def _neighbour_votes(basket_items: DataFrame, *extra_cols: str) -> DataFrame:
    """Return a ``(basket, rank, weight)`` vote for each neighbour of each basket item.

    Each item also emits a weight of ``-inf`` for itself, which excludes it from the results.
    """
    exclusion_expr = "array(struct(code AS rank, double('-inf') AS weight))"
    votes_expr = (
        f"inline(coalesce(concat(neighbours, {exclusion_expr}), {exclusion_expr}))"
    )
    return basket_items.selectExpr("basket", *extra_cols, votes_expr)


def _popularity_fallback_votes(basket_items: DataFrame, limit: int) -> DataFrame:
    """Return zero-weight votes for enough popular items that ``limit`` are not in the basket."""
    max_rank_expr = f"basket_size + {limit}"
    return (
        basket_items.select("basket", "basket_size")
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence(1, {max_rank_expr}, {_RANKS_PER_ROW})) AS block_start",
        )
        .selectExpr(
            "*",
            f"least({max_rank_expr}, block_start + {_RANKS_PER_ROW} - 1) AS block_end",
        )
        .selectExpr(
            "basket",
            "explode(sequence(block_start, block_end)) AS rank",
            "0D AS weight",
        )
    )


def _select_top_items(votes: DataFrame, limit: int, *partition_cols: str) -> DataFrame:
    """Return ``(basket, rank, score, position)`` for each basket's top non-excluded items."""
    group_cols = ["basket", *partition_cols]
    # Cast to single precision to mask floating-point error that depends on summation order.
    scores = votes.groupBy(*group_cols, "rank").agg(
        expr("double(float(sum(weight))) AS score")
    )
    top_items = top_per_group(
        scores.filter("score >= 0"), group_cols, [desc("score"), "rank"], limit
    )
    return top_items.drop(*partition_cols)
