"""Count item support over a stream of pairs, deduplicated through Spark's state store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from cobasket.functions.utc import to_microseconds, period_start
from cobasket.jobs.settings import save_or_validate_settings
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize
from cobasket.sources.versioned_table import merge_by_aggregate
from cobasket.streaming.base import StreamJob


class ItemSupportStream(StreamJob):
    """Maintains ``(item, support)``. Each batch stores its support increment per item."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.supports = self._table(
            "supports", "item string, support long", merge_by_aggregate(F.sum, "item")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("basket", "item").dropDuplicates()

    def apply(self, batch: DataFrame, version: int) -> None:
        self.supports.commit(
            version, batch.groupBy("item").agg(count("*").alias("support"))
        )

    def result(self) -> DataFrame:
        return self.supports.read().drop("version")


class WeeklySupportStream(StreamJob):
    """Maintains ``(week_start, item, support, late_rows)`` by UTC week of ``reviewed_at``.

    A pair is late if its ``loaded_at`` is more than ``max_delay`` after its ``reviewed_at``. This
    depends only on the row, not on processing time. Late rows do not contribute to support; they
    are counted, including duplicates, and stored in the ``late`` table.
    """

    def __init__(self, spark: SparkSession, path: str, max_delay: timedelta) -> None:
        super().__init__(spark, path)
        save_or_validate_settings(spark, path, max_delay=str(max_delay))
        self.max_delay = max_delay
        self.weeks = self._table(
            "weeks",
            "week_start date, item string, support long, late_rows long",
            merge_by_aggregate(F.sum, "week_start", "item"),
        )
        self.late = self._table(
            "late",
            "basket string, item string, reviewed_at timestamp, loaded_at timestamp",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        delay = unix_micros("loaded_at") - unix_micros("reviewed_at")
        events = stream.select(
            "basket",
            "item",
            "reviewed_at",
            "loaded_at",
            period_start("reviewed_at", "week").alias("week_start"),
            (delay > to_microseconds(self.max_delay)).alias("is_late"),
        )
        deduplicated = events.filter("NOT is_late").dropDuplicates(
            ["week_start", "item", "basket"]
        )
        return deduplicated.unionByName(events.filter("is_late"))

    def apply(self, batch: DataFrame, version: int) -> None:
        events = materialize(batch)
        increments = events.groupBy("week_start", "item").agg(
            count_if(~col("is_late")).alias("support"),
            count_if("is_late").alias("late_rows"),
        )
        run_concurrently(
            self.spark,
            lambda: self.weeks.commit(version, increments),
            lambda: self.late.commit(
                version, events.filter("is_late").drop("week_start", "is_late")
            ),
        )

    def result(self) -> DataFrame:
        return self.weeks.read().drop("version")
