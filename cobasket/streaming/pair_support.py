"""Count item co-occurrences over a stream of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.mining import frequent_pairs
from cobasket.plans.scratch import materialize
from cobasket.sources.versioned_table import merge_by_aggregate
from cobasket.streaming.base import StreamJob
from cobasket.validation import require_at_least

# Finding affected rows takes several joins, which only pay off below this batch-to-table ratio.
_SMALL_BATCH_SHARE = 0.1


class PairSupportStream(StreamJob):
    """Maintains ``(item_a, item_b, support)`` for the pairs that reach ``min_support``.

    Infrequent pairs far outnumber the basket-item memberships, so counts are only stored for
    frequent pairs. Each batch appends its memberships, recounts the potentially affected pairs over
    the stored baskets, and stores their totals. Support never decreases, so a pair's maximum count
    is its current support.
    """

    def __init__(self, spark: SparkSession, path: str, min_support: int) -> None:
        super().__init__(spark, path)
        require_at_least(1, min_support=min_support)
        save_or_validate_settings(spark, path, min_support=min_support, counts="totals")
        self.min_support = min_support
        self.members = self._table(
            "members",
            "basket string, item string",
            merge_by_aggregate(F.max, "basket", "item"),
        )
        self.counts = self._table(
            "counts",
            "a string, b string, support long",
            merge_by_aggregate(F.max, "a", "b"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.members.commit(version, batch.select("basket", "item"))
        affected = _affected_memberships(
            self.members.log(), self.members.changes(version)
        )
        counts = frequent_pairs(affected, self.min_support)
        self.counts.commit(
            version, counts.selectExpr("item_a AS a", "item_b AS b", "support")
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("version").toDF("item_a", "item_b", "support")


def _affected_memberships(memberships: DataFrame, delta: DataFrame) -> DataFrame:
    """Return memberships covering every occurrence of each item pair affected by ``delta``."""
    if delta.count() >= _SMALL_BATCH_SHARE * memberships.count():
        return memberships

    def semi_join(join_key: str, left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(
            materialize(right.select(join_key).distinct()), join_key, "left_semi"
        )

    candidates = materialize(
        semi_join("item", memberships, semi_join("basket", memberships, delta))
    )
    return materialize(
        semi_join("basket", candidates, semi_join("item", candidates, delta))
    )
