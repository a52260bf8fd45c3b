"""Test that co-occurrence counting avoids shuffling a basket suffix per (basket, item) row."""

import pytest
from cobasket.operators.mining.codebook import Codebook
from cobasket.plans.limits import MAX_BASKET_WIDTH, MAX_ROWS_PER_KEY
from tests.support.frames import rows, settings


@pytest.fixture
def pairs(spark):
    """Return (basket, item) rows for 300 sets of 8 items, each appearing in 40 baskets."""
    return spark.range(96_000).selectExpr("id DIV 8 AS basket", "id % 2400 AS item")


def test_cooccurring_items_are_colocated_in_few_blocks(spark):
    # Generate 200 groups of 16 items. Each group has 40 baskets that sample a few of its items.
    pairs = spark.range(48_000).selectExpr(
        "id DIV 6 AS basket", "id DIV 240 * 16 + pmod(xxhash64(id), 16) AS item"
    )
    with settings(spark, {MAX_ROWS_PER_KEY.setting: 1000}):
        codebook = Codebook.build(pairs, related_together=True)
    blocks = codebook.table.withColumn("block", codebook.block("code", tasks=2))
    assert blocks.selectExpr("item DIV 16", "block").distinct().count() <= 2 * 200
