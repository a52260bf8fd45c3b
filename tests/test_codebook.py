"""Tests for item code assignment."""

from cobasket.operators.mining.packing import PackedBaskets


def test_cooccurring_items_span_few_blocks(spark):
    # 200 sets of 16 items, each appearing in two baskets.
    pairs = spark.range(6400).selectExpr("id DIV 16 AS basket", "id % 3200 AS item")
    codebook = PackedBaskets.of(pairs, 2).codebook
    blocks = codebook.table.withColumn("block", codebook.block("code", tasks=4))
    assert blocks.select("block").distinct().count() >= 128
    assert blocks.selectExpr("item DIV 16", "block").distinct().count() <= 2 * 200
