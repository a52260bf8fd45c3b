"""Tests for the materialization cost of a trip stream micro-batch."""

from collections import Counter
from datetime import timedelta

from cobasket.streaming.trips import TripStream
from tests.support.frames import at_hour, frame, rows
from tests.support.work import record_stored_rows

VISITS_SCHEMA = "basket string, item string, reviewed_at timestamp"


def test_batch_merge_is_idempotent_and_materializes_no_intermediate_rows(
    spark, tmp_path, monkeypatch
):
    job = TripStream(spark, tmp_path, timedelta(hours=2))
    stored_row_counts = record_stored_rows(monkeypatch)
    first_batch = [
        (user, item, at_hour(hour))
        for user in "uvwxyz"
        for item, hour in [("a", 0), ("c", 4)]
    ]
    job.apply(frame(spark, first_batch, VISITS_SCHEMA), 0)
    for _ in range(2):
        job.apply(frame(spark, [("u", "b", at_hour(2))], VISITS_SCHEMA), 1)
    unchanged_trips = [
        (user, time, time, (item,)) for user, item, time in first_batch if user != "u"
    ]
    assert rows(job.result()) == Counter(
        [*unchanged_trips, ("u", at_hour(0), at_hour(4), ("a", "b", "c"))]
    )
    assert sum(stored_row_counts) == 0
