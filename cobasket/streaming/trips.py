"""Sessionize a stream of pairs by ``reviewed_at`` into one basket per trip."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    flatten,
    sort_array,
)

from cobasket.filesystem import child
from cobasket.functions.utc import to_microseconds, time_bucket
from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.temporal import sessionize_spans
from cobasket.plans.scratch import materialize
from cobasket.plans.skew import split_hot_keys
from cobasket.sources.buckets import BucketedTable
from cobasket.streaming.base import StreamJob
from cobasket.validation import require_at_least


class TripStream(StreamJob):
    """Maintains ``(basket, started_at, ended_at, items)``; inactivity over ``gap`` ends a trip.

    Spark's session windows close at the watermark, whereas here any late row may still extend a
    trip or merge two. Each batch is therefore merged into the stored trips of its baskets. The
    affected buckets of the ``trips`` Parquet dataset are overwritten, which removes trips that were
    merged into others. The merge is idempotent, so replaying a batch is safe.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta) -> None:
        super().__init__(spark, path)
        require_at_least(1, gap=to_microseconds(gap))
        save_or_validate_settings(spark, path, gap=str(gap))
        self.gap = gap
        schema = "basket string, started_at timestamp, ended_at timestamp, items array<string>"
        self.trips = BucketedTable(spark, child(path, "trips"), schema, "basket")

    def apply(self, batch: DataFrame, version: int) -> None:
        regular_df, hot_df = split_hot_keys(batch, ["basket"])
        spans = regular_df.selectExpr(
            "basket",
            "reviewed_at AS started_at",
            "reviewed_at AS ended_at",
            "array_compact(array(item)) AS items",
        )
        if hot_df is not None:
            spans = spans.union(materialize(self._calendar_spans(hot_df)))
        self.trips.merge(spans, self._chained)

    def result(self) -> DataFrame:
        return self.trips.read()

    def _calendar_spans(self, pairs: DataFrame) -> DataFrame:
        """Pre-aggregate into tumbling windows of length ``gap`` to bound rows per hot basket."""
        return (
            pairs.groupBy("basket", time_bucket("reviewed_at", self.gap).alias("cell"))
            .agg(
                F.min("reviewed_at").alias("started_at"),
                F.max("reviewed_at").alias("ended_at"),
                collect_set("item").alias("items"),
            )
            .drop("cell")
        )

    def _chained(self, spans: DataFrame) -> DataFrame:
        """Sessionize new spans with stored trips. A trip with no span in range is unchanged."""
        items = sort_array(array_distinct(flatten(collect_list("items")))).alias(
            "items"
        )
        return (
            sessionize_spans(spans, self.gap, "slice")
            .groupBy("basket", col("trip").alias("started_at"), "slice")
            .agg(F.max("ended_at").alias("ended_at"), items)
        )
