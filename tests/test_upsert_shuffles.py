"""Tests that an upsert deduplicates and buckets its rows in a single shuffle."""

from collections import Counter

from cobasket.jobs.stores import BasketStore
from tests.support.frames import make_pairs, rows
from tests.support.work import measure_shuffles


def test_upsert_shuffles_pairs_once(spark, tmp_path):
    pairs_df = spark.range(5000).selectExpr("id DIV 10 AS basket", "id % 77 AS item")
    store = BasketStore(spark, tmp_path, "long")
    shuffle_row_counts, _ = measure_shuffles(spark, lambda: store.upsert(pairs_df))
    assert store.table.read().count() == 5000
    assert sum(shuffle_row_counts) < 6000


def test_upsert_deduplicates_items_in_hot_basket(spark, tight_limits, tmp_path):
    store = BasketStore(spark, tmp_path)
    batches = ["abcdefgh" * 2, "ghij" * 3, "aj"]
    assert [store.upsert(make_pairs(spark, {"u": items})) for items in batches] == [
        0,
        1,
        None,
    ]
    expected = Counter(("u", item, int(item > "h")) for item in "abcdefghij")
    assert rows(store.table.read()) == expected
