"""Extract the user-business pairs for one state from a stream of JSON review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.listings import (
    get_businesses_in_state,
    filter_reviews_by_business,
)
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize
from cobasket.sources.json_lines import parse_objects, drop_parsed_text
from cobasket.streaming.base import StreamJob


class StatePairStream(StreamJob):
    """From ``(line_id, line)`` rows to ``(line_id, user_id, business_id)``, each line once.

    Pairs are appended to ``pairs``, and lines that are no JSON object to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, path: str, businesses: DataFrame, state: str
    ) -> None:
        super().__init__(spark, path)
        save_or_validate_settings(spark, path, state=state)
        self.listed = get_businesses_in_state(businesses, state)
        self.pairs = self._table(
            "pairs", "line_id long, user_id string, business_id string"
        )
        self.quarantine = self._table("quarantine", "line_id long, line string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_parsed_text(parse_objects(stream, "user_id", "business_id"))

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = materialize(batch)
        state_pairs = filter_reviews_by_business(
            parsed.select("line_id", "user_id", "business_id"), self.listed
        )
        malformed_lines = parsed.filter("NOT is_object").select("line_id", "line")
        run_concurrently(
            self.spark,
            lambda: self.pairs.commit(version, state_pairs),
            lambda: self.quarantine.commit(version, malformed_lines),
        )

    def result(self) -> DataFrame:
        return self.pairs.read().drop("version")
