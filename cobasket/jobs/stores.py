"""Stores for baskets and their frequent itemsets, updated incrementally as new pairs arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    sort_array,
    when,
)

from cobasket.filesystem import child
from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.baskets import basket_lists
from cobasket.operators.containment import count_support, find_containing_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import Snapshot, materialize, scratch_scope, snapshot
from cobasket.plans.skew import find_keys_above
from cobasket.sources.versioned_table import VersionedTable, merge_by_latest
from cobasket.validation import require_at_least

_ROW_OVERHEAD_BYTES = 40


class BasketStore:
    """An append-only basket store with one ``(basket, item, version)`` row per membership.

    An upsert appends only new memberships. It never rewrites a basket, regardless of its size.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "string") -> None:
        self.table = VersionedTable(
            spark, path, f"basket {id_type}, item {id_type}", key="basket"
        )

    def upsert(self, pairs: DataFrame) -> int | None:
        """Insert new pairs and return the new version, or ``None`` if nothing was inserted."""
        version = self.next_version()
        has_new_pairs = self.table.commit_unseen(
            version, pairs.select("basket", "item")
        )
        return version if has_new_pairs else None

    def baskets(self, since: int = 0) -> DataFrame:
        """Return ``(basket, items, outcome)``, showing changes from version ``since`` onward.

        The outcome is ``inserted``, ``updated`` or ``unchanged``.
        """
        outcome = (
            when(F.min("version") >= since, "inserted")
            .when(F.max("version") >= since, "updated")
            .otherwise("unchanged")
        )
        return basket_lists(self.table.read(), outcome.alias("outcome"))

    def next_version(self) -> int:
        """Return the version number of the next commit."""
        return self.table.next_version()


class ItemsetStore:
    """A :class:`BasketStore` with incrementally maintained frequent itemsets.

    Only baskets with more than ``larger_than`` items are eligible. Support never decreases, so an
    update only adds itemsets or increases their support. A stored itemset's support increases by
    the number of changed baskets that newly contain it. Unchanged baskets are mined only if they
    could share a new itemset with a changed one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: int,
        larger_than: int = 0,
        id_type: str = "string",
    ) -> None:
        require_at_least(1, min_support=min_support)
        require_at_least(0, larger_than=larger_than)
        save_or_validate_settings(
            spark, path, min_support=min_support, larger_than=larger_than
        )
        self.min_support = min_support
        self.larger_than = larger_than
        self.baskets = BasketStore(spark, child(path, "baskets"), id_type)
        # Inverted index: a copy of the eligible baskets, partitioned by item instead of by basket.
        self._by_item = VersionedTable(
            spark,
            child(path, "by-item"),
            f"basket {id_type}, item {id_type}",
            key="item",
        )
        self._itemsets = VersionedTable(
            spark,
            child(path, "itemsets"),
            f"k int, itemset array<{id_type}>, support long",
            merge_by_latest("k", "itemset"),
        )

    def update(self, pairs: DataFrame) -> None:
        """Upsert ``pairs`` and update the itemsets. Pairs that are already stored are ignored.

        Itemsets are committed with the basket version they reflect, so if a run fails between
        the two steps, the next run completes it.
        """
        self.baskets.upsert(pairs)
        basket_version = self.baskets.table.latest_version()
        itemset_version = self._itemsets.latest_version()
        if basket_version != itemset_version:
            with scratch_scope(pairs.sparkSession):
                changed_baskets = self._grown_baskets(
                    0 if itemset_version is None else itemset_version + 1
                )
                self._by_item.commit(
                    basket_version,
                    changed_baskets.filter("is_new").select("basket", "item"),
                )
                if itemset_version is None:
                    self._itemsets.commit(
                        basket_version,
                        frequent_itemsets(changed_baskets, self.min_support),
                    )
                else:
                    self._itemsets.commit(
                        basket_version, self._changed_itemsets(changed_baskets)
                    )

    def itemsets(self, before: int | None = None) -> DataFrame:
        """Return ``(k, itemset, support)``, either current or from ``before`` a basket version."""
        return self._itemsets.read(before).drop("version")

    def changes_since(self, version: int) -> DataFrame:
        """Return itemsets with the exact ``old_support`` before ``version``, and ``newly_frequent``."""
        old_supports = self.itemsets(version).selectExpr(
            "itemset", "support AS old_support"
        )
        comparison = materialize(self.itemsets().join(old_supports, "itemset", "left"))
        is_new = col("old_support").isNull()
        new_itemsets = comparison.filter(is_new).drop("old_support")
        recounted = count_support(
            self.baskets.table.read(version), new_itemsets, "old_support"
        )
        return (
            comparison.filter(~is_new)
            .unionByName(recounted)
            .select("k", "itemset", "support", "old_support")
            .withColumn("newly_frequent", col("old_support") < self.min_support)
        )

    def _grown_baskets(self, since: int) -> DataFrame:
        """Return ``(basket, item, is_new)`` for eligible baskets changed in or after version ``since``.

        If a basket was not previously eligible, all of its memberships are marked as new.
        """
        table = self.baskets.table
        is_old = col("version") < since
        if not since and not self.larger_than:
            return table.log().selectExpr("basket", "item", "true AS is_new")
        memberships = table.log(near=table.changes(since))
        basket_sizes = memberships.groupBy("basket").agg(
            count("*").alias("size"), count_if(is_old).alias("old_size")
        )
        changed_baskets = materialize(
            basket_sizes.filter(f"size > greatest(old_size, {self.larger_than})")
        )
        is_new = (~is_old | (col("old_size") <= self.larger_than)).alias("is_new")
        return materialize(
            memberships.join(changed_baskets, "basket").select("basket", "item", is_new)
        )

    def _changed_itemsets(self, changed_baskets: DataFrame) -> DataFrame:
        """Return the frequent itemsets whose support increased because of ``changed_baskets``.

        Each contains a new item. Any that is not yet stored also contains an anchor item (see
        :func:`_assign_item_roles`), so only baskets containing both need to be mined.
        """
        indexed_pairs = self._by_item.log(near=changed_baskets)
        stored_itemsets, frequent_items = run_concurrently(
            changed_baskets.sparkSession,
            lambda: snapshot(self.itemsets(), largest=expr("coalesce(max(k), 0)")),
            lambda: _materialize_item_lookup(
                find_keys_above(indexed_pairs, ["item"], self.min_support - 1)
            ),
        )
        roles = _materialize_item_lookup(
            _assign_item_roles(
                changed_baskets.join(frequent_items, "item"), stored_itemsets
            )
        )
        baskets_to_mine = materialize(
            _aggregate_item_roles(indexed_pairs, roles, "basket").filter("has_both")
        )
        pairs_to_mine = indexed_pairs.join(roles, "item", "left_semi").join(
            baskets_to_mine, "basket", "left_semi"
        )
        mined = frequent_itemsets(materialize(pairs_to_mine), self.min_support)

        # That mining pass may undercount stored itemsets that lack a new item or an anchor.
        exploded_itemsets = stored_itemsets.frame.withColumn("item", explode("itemset"))
        undercounted = _aggregate_item_roles(
            exploded_itemsets, roles, *mined.columns
        ).filter("items = k AND NOT has_both")
        undercounted = snapshot(undercounted.select(mined.columns))
        changed_itemsets = mined.join(stored_itemsets.frame, mined.columns, "left_anti")
        if not undercounted.rows:
            return changed_itemsets
        new_matches = find_containing_baskets(
            changed_baskets, undercounted.frame, "is_new"
        ).filter("array_contains(first_seen, true)")
        support_deltas = undercounted.frame.join(
            new_matches.groupBy("itemset").count(), "itemset"
        )
        changed_itemsets = changed_itemsets.join(
            undercounted.frame, ["k", "itemset"], "left_anti"
        )
        return changed_itemsets.union(
            support_deltas.selectExpr("k", "itemset", "support + count")
        )


def _materialize_item_lookup(items: DataFrame) -> DataFrame:
    """Materialize a lookup keyed by ``item``, with a broadcast hint if its measured size allows."""
    size_bytes = expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES} + octet_length(string(item))), 0)"
    )
    lookup = snapshot(items, bytes=size_bytes)
    can_broadcast = lookup.metrics["bytes"] <= MAX_BROADCAST_BYTES.of(items)
    return broadcast(lookup.frame) if can_broadcast else lookup.frame


def _assign_item_roles(
    changed_baskets: DataFrame, stored_itemsets: Snapshot
) -> DataFrame:
    """Derive ``(item, is_new, is_anchor)`` from ``changed_baskets`` and each item's ``row_count``.

    Rank a basket's items by descending frequency and take the longest prefix that forms a stored
    itemset. The remaining items are its *anchors*: any subset of the basket that is not stored
    contains at least one.
    """
    frequency_order = [desc("row_count"), "item"]
    top_items = top_per_group(
        changed_baskets, ["basket"], frequency_order, stored_itemsets.metrics["largest"]
    )
    prefix_items = collect_list("item").over(
        Window.partitionBy("basket").orderBy("position")
    )
    prefixes = top_items.withColumn("itemset", sort_array(prefix_items))
    stored_prefixes = prefixes.join(stored_itemsets.frame, "itemset", "left_semi")
    return (
        changed_baskets.selectExpr("item", "is_new", "1 AS uncovered")
        .union(stored_prefixes.selectExpr("item", "is_new", "-1"))
        .groupBy("item")
        .agg(
            bool_or("is_new").alias("is_new"),
            (F.sum("uncovered") > 0).alias("is_anchor"),
        )
    )


def _aggregate_item_roles(rows: DataFrame, roles: DataFrame, *keys: str) -> DataFrame:
    """Count ``items`` with roles per key, and flag keys that have both a new item and an anchor."""
    has_both = (bool_or("is_new") & bool_or("is_anchor")).alias("has_both")
    return (
        rows.join(roles, "item").groupBy(*keys).agg(count("*").alias("items"), has_both)
    )
