"""Mine frequent itemsets from a stream of pair-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.jobs.stores import ItemsetStore
from cobasket.plans.concurrency import run_concurrently
from cobasket.sources.pair_files import accepted_pairs, classify_lines, rejected_lines
from cobasket.streaming.base import StreamJob


class FrequentItemsetStream(StreamJob):
    """Publishes, after each batch of ``(line, file)`` rows, the itemsets of the large baskets.

    A basket counts, with all its items, once it has more than ``larger_than``. Lines of more than
    two fields go to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_support: int, larger_than: int
    ) -> None:
        super().__init__(spark, path)
        self.store = ItemsetStore(spark, path, min_support, larger_than)
        self.quarantine = self._table(
            "quarantine", "line string, file string, status string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_lines(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.store.update(accepted_pairs(batch).toDF("basket", "item")),
            lambda: self.quarantine.commit(version, rejected_lines(batch, "long")),
        )

    def result(self) -> DataFrame:
        return self.store.itemsets()
