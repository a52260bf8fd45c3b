"""Tests for stored state and incremental recomputation in the co-occurrence count stream."""

from collections import Counter

import pytest

from cobasket.jobs.settings import save_or_validate_settings
from cobasket.streaming.pair_support import PairSupportStream
from tests.support.frames import make_pairs, rows


def test_stores_only_frequent_pairs_and_recounts_only_affected_pairs(spark, tmp_path):
    baskets = {f"u{n}": ["a", "b", f"i{n}", f"i{(n + 1) % 20}"] for n in range(20)}
    job = PairSupportStream(spark, tmp_path, 2)
    job.apply(make_pairs(spark, baskets), 0)
    expected = {
        ("a", "b", 20),
        *((hot_item, f"i{n}", 2) for hot_item in "ab" for n in range(20)),
    }
    assert rows(job.counts.log(), "a", "b", "support") == Counter(expected)

    job.apply(make_pairs(spark, {"u0": ["i2", "i2", "i1"]}), 1)
    expected -= {("a", "i2", 2), ("b", "i2", 2)}
    expected |= {("a", "i2", 3), ("b", "i2", 3), ("i1", "i2", 2)}
    assert rows(job.result()) == Counter(expected)
    assert job.counts.changes(1).count() < 10


def test_state_store_of_count_deltas_is_rejected(spark, tmp_path):
    save_or_validate_settings(spark, tmp_path, min_support=2)
    with pytest.raises(ValueError, match="other parameters"):
        PairSupportStream(spark, tmp_path, 2)
