"""Helpers for measuring a job's intermediate writes and shuffle volume."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from cobasket.plans import scratch


def record_stored_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Return a list that records the row count of each intermediate table written after this call."""
    row_counts = []
    original_write = scratch._write_and_reopen

    def write_and_count(df, path):
        materialized_df = original_write(df, path)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scratch, "_write_and_reopen", write_and_count)
    return row_counts


def measure_shuffles(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[list[int], int]:
    """Run ``action`` and return shuffle records written per stage and total shuffle bytes written."""
    sc, job_tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(job_tag)
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    stages = [
        status_store.lastStageAttempt(n)
        for n in stage_ids
        if tracker.getStageInfo(n).isDefined()
    ]
    total_bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    return [stage.shuffleWriteRecords() for stage in stages], total_bytes
