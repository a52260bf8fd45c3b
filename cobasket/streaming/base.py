"""Base class for streaming jobs, providing checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cobasket.filesystem import child
from cobasket.plans.scratch import scratch_scope
from cobasket.sources.versioned_table import MergeFunction, VersionedTable

_STATE_SETTINGS = {
    # State without a watermark grows with the data, and the default store holds it on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The row count is only used for a metric, and tracking it costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that commits each micro-batch to its tables, versioned by batch id.

    Spark replays an incomplete batch with the same id and rows. Tables that already have that
    version skip it, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` or, if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", child(self.path, "progress"))
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _state_store_defaults(stream.sparkSession):
            return writer.start()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming part of the plan, whose micro-batches are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Commit one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def _table(
        self,
        name: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        key: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, child(self.path, name), schema, merge_fn, key=key
        )

    def _run_batch(self, batch: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, version)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this context, keeping user overrides."""
    unset_keys = [
        name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
