"""Tests that in-place table updates are idempotent and recover from failures without data loss."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cobasket.jobs import stores
from cobasket.jobs.stores import BasketStore, ItemsetStore
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.limits import STORE_BUCKETS
from cobasket.sources.buckets import BucketedTable
from cobasket.sources.versioned_table import VersionedTable, merge_by_aggregate
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    settings,
    supports,
)

COUNTS_SCHEMA = "key string, total long"


def test_versions_are_merged_compacted_and_committed_once(spark, tmp_path):
    table = VersionedTable(
        spark,
        tmp_path,
        COUNTS_SCHEMA,
        merge_by_aggregate(F.sum, "key"),
        compact_every=2,
    )
    assert table.read().collect() == []
    for version in [0, 1, 1, 2, 3]:
        table.commit(
            version, frame(spark, [("a", 1), (f"v{version}", 5)], COUNTS_SCHEMA)
        )

    assert collect_as_dict(table.read(), "key", "total") == {
        "a": 4,
        "v0": 5,
        "v1": 5,
        "v2": 5,
        "v3": 5,
    }
    assert collect_as_dict(table.read(before=2), "key", "total") == {
        "a": 2,
        "v0": 5,
        "v1": 5,
    }
    assert table.log().filter("key = 'a'").count() == 2
    with pytest.raises(ValueError, match="is at version 3"):
        table.commit(2, frame(spark, [], COUNTS_SCHEMA))


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, COUNTS_SCHEMA)
    range_df = spark.range(0, 4, 1, 2)
    with pytest.raises(Exception, match="lost"):
        table.commit(
            0,
            range_df.selectExpr("'a' key", "if(id < 3, id, raise_error('lost')) total"),
        )
    assert table.latest_version() is None
    table.commit(0, frame(spark, [("b", 1)], COUNTS_SCHEMA))
    assert rows(table.read()) == Counter([("b", 1, 0)])


def test_upsert_is_idempotent(spark, tmp_path):
    store = BasketStore(spark, tmp_path)
    store.upsert(make_pairs(spark, {"same": "ab", "grows": "a", "absent": "c"}))
    updates_df = make_pairs(spark, {"same": "b", "grows": "abb", "new": "a"})
    assert [store.upsert(updates_df), store.upsert(updates_df)] == [1, None]
    assert collect_as_dict(store.baskets(since=1), "basket", "items", "outcome") == {
        "same": (("a", "b"), "unchanged"),
        "absent": (("c",), "unchanged"),
        "grows": (("a", "b"), "updated"),
        "new": (("a",), "inserted"),
    }


def test_interrupted_itemset_update_completes_on_retry(spark, tmp_path):
    ItemsetStore(spark, tmp_path, 3).update(make_pairs(spark, GOLDEN_BASKETS))
    added = {"u7": "cex", "u8": "x", "u9": "ax"}
    store = ItemsetStore(spark, tmp_path, 3)
    version = store.baskets.upsert(make_pairs(spark, added))
    store.update(make_pairs(spark, added))

    merged = {
        user: GOLDEN_BASKETS.get(user, "") + added.get(user, "")
        for user in GOLDEN_BASKETS | added
    }
    old_supports = Counter(brute_force.frequent(GOLDEN_BASKETS, 1))
    changes_df = store.changes_since(version)
    assert collect_as_dict(
        changes_df, "itemset", "support", "old_support", "newly_frequent"
    ) == {
        itemset: (support, old_supports[itemset], old_supports[itemset] < 3)
        for itemset, support in brute_force.frequent(merged, 3).items()
    }
    with pytest.raises(ValueError, match="other parameters"):
        ItemsetStore(spark, tmp_path, 4)


def test_compaction_bounds_partition_count_and_lookup_prunes_buckets(spark, tmp_path):
    with settings(spark, {STORE_BUCKETS.setting: 8}):
        table = VersionedTable(
            spark, tmp_path, COUNTS_SCHEMA, compact_every=2, key="key"
        )
    for version in range(12):
        table.commit(
            version,
            frame(spark, [(f"k{n}", version) for n in range(40)], COUNTS_SCHEMA),
        )

    assert len(list(tmp_path.glob("part=*"))) <= 7
    lookup_df = frame(spark, [("k7",)], "key string")
    assert rows(table.read(matching=lookup_df), "total") == Counter(zip(range(12)))
    assert (
        len(table.log(near=lookup_df).inputFiles()) <= len(table.log().inputFiles()) / 6
    )
    assert (table.read(before=3).count(), table.changes(3).count()) == (3 * 40, 9 * 40)


def test_interrupted_in_place_update_is_recovered(spark, monkeypatch, tmp_path):
    table = BucketedTable(spark, tmp_path, COUNTS_SCHEMA, "key")
    initial_df = frame(spark, [(key, 1) for key in "abcdefgh"], COUNTS_SCHEMA)
    table.update(initial_df, initial_df.union)
    monkeypatch.setattr(table, "_finish_update", lambda: None)
    table.update(
        initial_df, lambda df: df.filter("key = 'a'").withColumn("total", expr("2L"))
    )

    assert rows(BucketedTable(spark, tmp_path, COUNTS_SCHEMA, "key").read()) == Counter(
        [("a", 2)]
    )
    files = map(str, tmp_path.rglob("*.parquet"))
    assert set(rows(spark.read.parquet(*files))) == {("a", 2)}


def test_incremental_update_skips_baskets_sharing_only_hot_items(
    spark, monkeypatch, tmp_path
):
    baskets = {f"u{n}": ["landmark", "tower", f"shop{n // 2}"] for n in range(200)}
    store = ItemsetStore(spark, tmp_path, 3)
    store.update(make_pairs(spark, baskets))
    mined_baskets = set()

    def spy(pairs, min_support):
        mined_baskets.update(basket for (basket,) in rows(pairs, "basket"))
        return frequent_itemsets(pairs, min_support)

    monkeypatch.setattr(stores, "frequent_itemsets", spy)
    added = {"new": ["landmark", "tower", "shop0"]}
    store.update(make_pairs(spark, added))
    assert mined_baskets == {"u0", "u1", "new"}
    assert supports(store.itemsets()) == brute_force.frequent(baskets | added, 3)


def test_incremental_updates_match_full_recompute(spark, tmp_path):
    rng, ingested = random.Random(0), []
    store = ItemsetStore(spark, tmp_path, 4, larger_than=2)
    for batch_size in (3, 90, 4, 12):
        batch = [
            (f"u{rng.randrange(25)}", rng.choice("aaabbccdefg"))
            for _ in range(batch_size)
        ]
        store.update(make_pairs(spark, brute_force.group(batch)))
        ingested += batch
        large_baskets = {
            key: items
            for key, items in brute_force.group(ingested).items()
            if len(items) > 2
        }
        assert supports(store.itemsets()) == brute_force.frequent(large_baskets, 4)
