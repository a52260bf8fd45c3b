"""Locality-aware partitioning that co-locates co-occurring items and overlapping baskets.

Labels only determine where rows are processed. They affect shuffle volume, never results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    mode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cobasket.operators.baskets import large_baskets
from cobasket.plans.limits import (
    MAX_BROADCAST_BYTES,
    POPULAR_ITEM_ROWS,
    MAX_ROWS_PER_KEY,
)
from cobasket.plans.partitioning import collect_by, task_count
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.skew import Salting, split_hot_keys

# Candidate minimum basket sizes for labelling. The first whose labels fit in a broadcast is used.
_LABELLING_SIZES = (2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)
_LABEL_BYTES = 48


def with_neighbourhood(pairs: DataFrame) -> DataFrame:
    """Label the rows of larger baskets with a ``neighbourhood``: the MinHash of the basket's items.

    Items that occur in overlapping baskets usually have the same minimum label.
    """
    hashed = pairs.withColumn("_basket", xxhash64("basket"))
    size = col("_size")
    labels = snapshot(
        hashed.groupBy("_basket")
        .agg(count("*").alias("_size"), F.min(F.hash("item")).alias("neighbourhood"))
        .filter(size.between(_LABELLING_SIZES[0], MAX_ROWS_PER_KEY.of(pairs))),
        **{
            f"from_{min_size}": count_if(size >= min_size)
            for min_size in _LABELLING_SIZES
        },
    )
    max_labels = MAX_BROADCAST_BYTES.of(pairs) // _LABEL_BYTES
    filters = (
        size >= n for n in _LABELLING_SIZES if labels.metrics[f"from_{n}"] <= max_labels
    )
    selected_labels = labels.frame.filter(next(filters, lit(False)))
    return hashed.join(broadcast(selected_labels), "_basket", "left").drop(
        "_basket", "_size"
    )


def item_neighbourhoods(pairs: DataFrame) -> DataFrame:
    """Return ``(item, row_count, neighbourhood)`` by plurality vote of the item's labelled baskets.

    Each basket votes for the most common label among its items, so an incidental co-occurrence does
    not propagate a label. Popular items are not assigned a neighbourhood.
    """
    item_key = F.hash("item").alias("key")
    label = col("neighbourhood")
    labelled = with_neighbourhood(pairs.select("basket", "item")).filter(
        label.isNotNull()
    )
    labelled = materialize(
        labelled.select(F.hash("basket").alias("basket"), item_key, label)
    )
    seed_label = when(count("*") < POPULAR_ITEM_ROWS.of(pairs), _most_common_label())
    seeds = materialize(
        labelled.groupBy("key").agg(seed_label.alias("neighbourhood")).dropna()
    )
    seeded_pairs = labelled.drop("neighbourhood").join(seeds, "key")
    vote_aggs = collect_set("key").alias("keys"), _most_common_label().alias("vote")
    item_labels = (
        collect_by(seeded_pairs, ["basket"], *vote_aggs)
        .select(explode("keys").alias("key"), "vote")
        .groupBy("key", "vote")
        .count()
        .groupBy("key")
        .agg(expr("max_by(vote, shiftleft(count, 32) - vote) AS neighbourhood"))
    )
    counts = pairs.groupBy("item").agg(count("*").alias("row_count"))
    return counts.select("*", item_key).join(item_labels, "key", "left").drop("key")


def _most_common_label() -> Column:
    return mode("neighbourhood", deterministic=True)


@dataclass(frozen=True)
class PartitionedBaskets:
    """Encoded baskets, grouped by similarity into buckets of bounded size keyed by ``home``.

    An item's values are shuffled once per bucket that needs them, instead of once per basket.
    ``arrays`` has columns ``(home, basket, codes)`` with ``code_count`` codes in total, and
    ``needs`` lists its distinct ``(home, code)`` pairs. Baskets too large for a bucket are kept in
    ``hot`` as ``(basket, code, basket_size)`` rows.
    """

    arrays: DataFrame
    code_count: int
    needs: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls, pairs: DataFrame, items: DataFrame, size_threshold: int = 0
    ) -> PartitionedBaskets:
        """Partition the baskets that contain more than ``size_threshold`` of the given items.

        ``items`` is a materialized ``(item, code, neighbourhood)`` table.
        """
        regular, hot = split_hot_keys(pairs.select("basket", "item"), ["basket"])
        if hot is not None:
            encoded = hot.join(items, "item").selectExpr("basket", "code AS item")
            hot = large_baskets(materialize(encoded), size_threshold).withColumnRenamed(
                "item", "code"
            )

        codes = sort_array(collect_set("code")).alias("codes")
        label = coalesce(_most_common_label(), F.min(F.hash("code"))).alias("label")
        grouped = collect_by(regular.join(items, "item"), ["basket"], codes, label)
        code_count = expr("coalesce(sum(size(codes)), 0)")
        max_rows = MAX_ROWS_PER_KEY.of(pairs)
        staged = snapshot(
            grouped.filter(F.size("codes") > size_threshold), codes=code_count
        )
        sizes = staged.frame.groupBy("label").agg(code_count.alias("row_count"))
        salting = Salting(
            "label", max_rows, snapshot(sizes.filter(col("row_count") > max_rows))
        )
        arrays = materialize(
            salting.scatter(staged.frame, "basket")
            .select(F.hash(*salting.keys).alias("home"), "basket", "codes")
            .repartition(
                task_count(pairs.sparkSession, staged.metrics["codes"]), "home"
            )
            .sortWithinPartitions("home")
        )
        staged.discard()
        bucket_codes = materialize(
            arrays.select("home", explode("codes").alias("code")).distinct()
        )
        return cls(arrays, staged.metrics["codes"], bucket_codes, hot)

    def members(self) -> DataFrame:
        """Return ``(basket, code, basket_size)`` for all baskets, clustered by bucket."""
        with_size = self.arrays.selectExpr("*", "bigint(size(codes)) AS basket_size")
        exploded = with_size.select(
            "basket", explode("codes").alias("code"), "basket_size"
        )
        return exploded if self.hot is None else exploded.unionByName(self.hot)

    def join(self, lookup: DataFrame, fan_out: int) -> DataFrame:
        """Join the non-hot ``(home, basket, code)`` rows to a ``lookup`` with one row per ``code``.

        The result is partitioned by ``home``, with tasks sized for ``fan_out`` times its row count.
        Per-basket aggregations need no further shuffle if they also group by ``home``.
        """
        payload = struct(*lookup.drop("code").columns).alias("payload")
        replicated = self.needs.join(lookup, "code")
        replicated = replicated.select("home", array("code").alias("codes"), payload)
        # A join on both columns would shuffle by both and split baskets across partitions.
        item_window = Window.partitionBy("code", "home")
        return (
            self.arrays.unionByName(replicated, allowMissingColumns=True)
            .repartition(
                task_count(lookup.sparkSession, fan_out * self.code_count), "home"
            )
            .select("home", "basket", explode("codes").alias("code"), "payload")
            .withColumn("found", first("payload", ignorenulls=True).over(item_window))
            .filter("payload IS NULL AND found IS NOT NULL")
            .select("home", "basket", "code", "found.*")
        )
