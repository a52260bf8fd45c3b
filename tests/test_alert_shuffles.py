"""Tests for the shuffle volume of a watchlist stream micro-batch."""

from cobasket.streaming.thresholds import WatchlistAlertStream
from tests.support.frames import frame, collect_as_dict, settings
from tests.support.work import measure_shuffles


def test_deduplicates_visits_without_extra_shuffle(spark, tmp_path):
    watchlist = frame(
        spark, [(1, list("0123"))], "itemset_id long, itemset array<string>"
    )
    visits = spark.range(4000).selectExpr(
        "string(id DIV 4) AS basket",
        "string(id % 4) AS item",
        "timestamp_seconds(id) AS loaded_at",
    )
    job = WatchlistAlertStream(spark, tmp_path, watchlist, 5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_row_counts, _ = measure_shuffles(spark, lambda: job.apply(visits, 0))
    assert collect_as_dict(job.result(), "itemset_id", "support") == {1: 1000}
    assert shuffle_row_counts.count(4000) <= 5
