"""Track when a basket's size or a watched itemset's support crosses a threshold, by ``loaded_at``.

An out-of-order row can move a crossing time earlier. Both jobs therefore store the earliest
timestamp of each basket-item membership and recompute the crossing times for the baskets affected
by each batch. Only the buckets containing those baskets are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from cobasket.jobs.settings import fingerprint, save_or_validate_settings
from cobasket.operators.containment import find_containing_baskets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import materialize
from cobasket.sources.versioned_table import merge_by_aggregate, merge_by_latest
from cobasket.streaming.base import StreamJob
from cobasket.validation import require_at_least

_VISITS_SCHEMA = "basket string, item string, loaded_at timestamp"
_MERGE_FIRST_VISITS = merge_by_aggregate(F.min, "basket", "item")


def _earliest_visits(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("basket", "item").agg(F.min("loaded_at").alias("loaded_at"))


def _nth_arrivals(
    df: DataFrame, key_col: str, member_col: str, time_col: str, n: int
) -> DataFrame:
    """Return each key that has at least ``n`` members, with its ``n``-th earliest timestamp."""
    earliest = top_per_group(
        df.select(key_col, member_col, time_col), [key_col], [time_col, member_col], n
    )
    return earliest.filter(col("position") == n).select(key_col, time_col)


class LargeBasketStream(StreamJob):
    """Maintains ``(basket, basket_size, crossed_at)`` for baskets above ``larger_than`` items."""

    def __init__(self, spark: SparkSession, path: str, larger_than: int) -> None:
        super().__init__(spark, path)
        require_at_least(0, larger_than=larger_than)
        save_or_validate_settings(spark, path, larger_than=larger_than)
        self.larger_than = larger_than
        self.visits = self._table(
            "visits", _VISITS_SCHEMA, _MERGE_FIRST_VISITS, key="basket"
        )
        self.large = self._table(
            "large",
            "basket string, basket_size long, crossed_at timestamp",
            merge_by_latest("basket"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.visits.commit(version, _earliest_visits(batch))
        candidate_baskets = materialize(
            self.visits.log(near=self.visits.changes(version))
            .groupBy("basket")
            .agg(count("*").alias("logged"), F.max("version").alias("version"))
            .filter((col("logged") > self.larger_than) & (col("version") == version))
            .select("basket")
        )
        memberships = materialize(self.visits.read(matching=candidate_baskets))
        crossing_times = _nth_arrivals(
            memberships, "basket", "item", "loaded_at", self.larger_than + 1
        )
        large_baskets = (
            memberships.groupBy("basket").count().join(crossing_times, "basket")
        )
        self.large.commit(
            version, large_baskets.toDF("basket", "basket_size", "crossed_at")
        )

    def result(self) -> DataFrame:
        return self.large.read().drop("version")


class WatchlistAlertStream(StreamJob):
    """Maintains ``(itemset_id, support, reached_at)`` for watched sets that reach ``min_support``.

    ``watched`` is a static table of ``(itemset_id, itemset)``. Only visits to its items are stored,
    so an output directory created with a different watchlist is rejected. Each itemset stores a
    running support and only its earliest ``min_support`` completions, so its cost does not grow
    with its frequency.
    """

    def __init__(
        self, spark: SparkSession, path: str, watched: DataFrame, min_support: int
    ) -> None:
        super().__init__(spark, path)
        require_at_least(1, min_support=min_support)
        self.min_support = min_support
        self.watched = materialize(watched.select("itemset_id", "itemset"))
        save_or_validate_settings(
            spark, path, min_support=min_support, watched=fingerprint(self.watched)
        )
        self._items = materialize(
            self.watched.selectExpr("explode(itemset) AS item").distinct()
        )
        self.visits = self._table(
            "visits", _VISITS_SCHEMA, _MERGE_FIRST_VISITS, key="basket"
        )
        self.completions = self._table(
            "completions",
            "itemset array<string>, basket string, completed_at timestamp",
            lambda log: self._earliest(
                merge_by_aggregate(F.min, "itemset", "basket")(log)
            ),
            key="itemset",
        )
        self.supports = self._table(
            "supports",
            "itemset array<string>, support long",
            merge_by_aggregate(F.sum, "itemset"),
            key="itemset",
        )
        self.alerts = self._table(
            "alerts",
            "itemset_id long, support long, reached_at timestamp",
            merge_by_latest("itemset_id"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        watched_visits = batch.join(self._items, "item", "left_semi")
        self.visits.commit(
            version, watched_visits.select("basket", "item", "loaded_at")
        )
        baskets = materialize(self.visits.changes(version).select("basket").distinct())
        first_seen = expr(
            f"(min(loaded_at) AS at, min(version) = {version} AS is_new) AS seen"
        )
        # The join partitions the visits by basket, so deduplication needs no extra shuffle.
        visit_log = self.visits.log(near=baskets).join(baskets, "basket", "left_semi")
        visits = materialize(visit_log.groupBy("basket", "item").agg(first_seen))
        matches = materialize(
            find_containing_baskets(visits, self.watched, "seen").selectExpr(
                "itemset",
                "basket",
                "completed_at.at AS completed_at",
                "array_contains(first_seen.is_new, true) AS is_new",
            )
        )
        increments = matches.groupBy("itemset").agg(count_if("is_new").alias("support"))
        run_concurrently(
            self.spark,
            lambda: self.completions.commit(
                version, self._earliest(matches.drop("is_new"))
            ),
            lambda: self.supports.commit(version, increments),
        )

        affected_itemsets = self.supports.changes(version).select("itemset")
        completions = self.completions.read(matching=affected_itemsets)
        crossing_times = _nth_arrivals(
            completions, "itemset", "basket", "completed_at", self.min_support
        )
        self.alerts.commit(
            version,
            crossing_times.join(
                self.supports.read(matching=affected_itemsets), "itemset"
            )
            .join(self.watched, "itemset")
            .selectExpr("itemset_id", "support", "completed_at AS reached_at"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("version")

    def _earliest(self, completions: DataFrame) -> DataFrame:
        order_cols = ["completed_at", "basket"]
        return top_per_group(
            completions, ["itemset"], order_cols, self.min_support
        ).drop("position")
