"""A store of baskets and frequent itemsets that supports hard deletion of user data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cobasket.filesystem import child
from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.containment import count_support, find_containing_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.scratch import materialize, scratch_scope, snapshot
from cobasket.sources.buckets import BucketedTable
from cobasket.validation import require_at_least


class ErasableStore:
    """The ``baskets`` and ``itemsets`` tables, updated in place so that no history is retained."""

    def __init__(self, spark: SparkSession, path: str, min_support: int) -> None:
        require_at_least(1, min_support=min_support)
        save_or_validate_settings(spark, path, min_support=min_support)
        self.min_support = min_support
        self.baskets = BucketedTable(
            spark, child(path, "baskets"), "basket string, item string", "basket"
        )
        self.itemsets = BucketedTable(
            spark,
            child(path, "itemsets"),
            "k int, itemset array<string>, support long",
            "itemset",
        )

    def load(self, pairs: DataFrame) -> None:
        """Merge ``pairs`` into the stored baskets, then mine all baskets."""
        memberships = pairs.select("basket", "item")
        with scratch_scope(pairs.sparkSession):
            self.baskets.update(
                memberships, lambda existing: existing.union(memberships).distinct()
            )
            mined_itemsets = frequent_itemsets(self.baskets.read(), self.min_support)
            self._set_supports(materialize(mined_itemsets))

    def erase(self, requests: DataFrame) -> DataFrame:
        """Delete each ``basket`` in ``requests``, ignoring null, unknown and duplicate IDs.

        Returns ``(k, itemset, support)`` for the stored itemsets that lost support, including those
        dropped for falling below ``min_support``. Support is recounted rather than decremented, and
        baskets are deleted last, so an interrupted run is safe to retry.
        """
        basket_ids = materialize(requests.select("basket").dropna().distinct())
        to_delete = snapshot(
            self.baskets.read(near=basket_ids).join(basket_ids, "basket", "left_semi")
        )
        stored_itemsets = self.itemsets.read()
        if not to_delete.rows:
            return stored_itemsets.limit(0)

        matched_itemsets = (
            find_containing_baskets(to_delete.frame, stored_itemsets)
            .select("itemset")
            .distinct()
        )
        affected_itemsets = materialize(
            matched_itemsets.select(size("itemset").alias("k"), "itemset")
        )
        remaining_pairs = self.baskets.read().join(basket_ids, "basket", "left_anti")
        support_counts = materialize(count_support(remaining_pairs, affected_itemsets))
        self._set_supports(support_counts)
        self.baskets.update(
            to_delete.frame,
            lambda existing: existing.join(basket_ids, "basket", "left_anti"),
        )
        return support_counts

    def _set_supports(self, support_counts: DataFrame) -> None:
        frequent = support_counts.filter(col("support") >= self.min_support)
        self.itemsets.update(
            support_counts,
            lambda existing: existing.join(
                support_counts, ["k", "itemset"], "anti"
            ).union(frequent),
        )
