"""Tests for mining at high item cardinality, where items are partitioned across tasks in blocks."""

from cobasket.operators.mining import codebook, frequent_itemsets
from cobasket.operators.mining.counting import count_pairs
from cobasket.operators.mining.packing import PackedBaskets
from cobasket.plans.limits import MAX_BROADCAST_BYTES
from cobasket.plans.scratch import snapshot
from tests.support import brute_force
from tests.support.frames import make_pairs, settings, skewed_baskets, supports
from tests.support.work import measure_shuffles


def test_projection_shuffles_baskets_per_block_not_per_item(spark):
    # 200 sets of 16 items, each appearing in ten baskets.
    pairs = spark.range(32_000).selectExpr("id DIV 16 AS basket", "id % 3200 AS item")
    baskets = PackedBaskets.of(pairs, 2)
    pair_counts = snapshot(count_pairs(baskets))
    with settings(spark, {MAX_BROADCAST_BYTES.setting: 1}):
        shuffle_row_counts, _ = measure_shuffles(
            spark, lambda: baskets.project(pair_counts.frame, pair_counts.rows)
        )
    assert max(shuffle_row_counts) < 32_000 / 3


def test_block_mining_is_exact_for_wide_baskets_and_hot_items(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(codebook, "_FEW_ITEMS", 1)
    monkeypatch.setattr(codebook, "_BLOCKS_PER_TASK", 4)
    baskets = skewed_baskets()
    result = frequent_itemsets(make_pairs(spark, baskets), 3, max_size=4)
    assert supports(result) == brute_force.frequent(baskets, 3, max_size=4)
