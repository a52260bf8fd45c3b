"""Incrementally refresh one state's extracted pairs as the business listings change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, zeroifnull

from cobasket.filesystem import child
from cobasket.jobs.settings import save_or_validate_settings
from cobasket.operators.listings import (
    get_businesses_in_state,
    filter_reviews_by_business,
)
from cobasket.plans.scratch import materialize, scratch_scope, snapshot
from cobasket.sources.buckets import BucketedTable
from cobasket.sources.json_lines import parse_objects, drop_parsed_text
from cobasket.sources.versioned_table import VersionedTable

_KEY_COLUMN = "business_id"
_PAIRS_SCHEMA = "business_id string, user_id string"


class StateExtraction:
    """One state's ``businesses``, their ``pairs`` (including duplicates), and a ``changes`` log."""

    def __init__(self, spark: SparkSession, path: str, state: str) -> None:
        save_or_validate_settings(spark, path, state=state)
        self.state = state
        self.businesses = BucketedTable(
            spark, child(path, "businesses"), f"{_KEY_COLUMN} string", _KEY_COLUMN
        )
        self.pairs = BucketedTable(
            spark, child(path, "pairs"), _PAIRS_SCHEMA, _KEY_COLUMN
        )
        self.changes = VersionedTable(
            spark, child(path, "changes"), f"{_PAIRS_SCHEMA}, change string"
        )

    def follow(self, reviews: DataFrame, listings: DataFrame) -> None:
        """Insert pairs for businesses added to the state, and delete pairs for those removed.

        Each pair is first logged as ``added`` or ``deleted``. The businesses are updated last, so
        the next run completes an interrupted one, though it may log some changes again.
        """
        with scratch_scope(reviews.sparkSession):
            source_ids = get_businesses_in_state(listings, self.state).dropna()
            stored_ids = self.businesses.read()
            added_ids = snapshot(source_ids.join(stored_ids, _KEY_COLUMN, "left_anti"))
            removed_ids = snapshot(
                stored_ids.join(source_ids, _KEY_COLUMN, "left_anti")
            )
            if not added_ids.rows and not removed_ids.rows:
                return

            added_pairs = filter_reviews_by_business(
                reviews.select(_KEY_COLUMN, "user_id"), added_ids.frame
            )
            deleted_pairs = self.pairs.read(near=removed_ids.frame).join(
                removed_ids.frame, _KEY_COLUMN, "left_semi"
            )
            version = self.changes.next_version()
            self.changes.commit(
                version,
                added_pairs.withColumn("change", lit("added")).union(
                    deleted_pairs.withColumn("change", lit("deleted"))
                ),
            )
            logged_inserts = (
                self.changes.changes(version)
                .filter("change = 'added'")
                .select(added_pairs.columns)
            )
            changed_ids = added_ids.frame.union(removed_ids.frame)
            self.pairs.update(
                changed_ids,
                lambda existing: existing.join(
                    changed_ids, _KEY_COLUMN, "left_anti"
                ).union(logged_inserts),
            )
            self.businesses.update(
                changed_ids,
                lambda existing: existing.join(
                    changed_ids, _KEY_COLUMN, "left_anti"
                ).union(added_ids.frame),
            )

    def pair_counts(self) -> DataFrame:
        """Return ``(business_id, pairs)`` per stored business, including those without reviews."""
        counts = self.pairs.read().groupBy(_KEY_COLUMN).count()
        business_counts = self.businesses.read().join(counts, _KEY_COLUMN, "left")
        return business_counts.select(_KEY_COLUMN, zeroifnull("count").alias("pairs"))


def refresh_extraction(
    store_path: str, reviews: DataFrame, listing_lines: DataFrame, state: str
) -> StateExtraction:
    """Sync a stored extraction with business listings given as one JSON object per ``line``.

    Lines that are not JSON objects go to ``quarantine``.
    """
    store = StateExtraction(reviews.sparkSession, store_path, state)
    with scratch_scope(reviews.sparkSession):
        listings = materialize(
            drop_parsed_text(parse_objects(listing_lines, _KEY_COLUMN, "state"))
        )
        malformed_lines = listings.filter("NOT is_object").select(listing_lines.columns)
        malformed_lines.write.parquet(child(store_path, "quarantine"), mode="overwrite")
        store.follow(reviews, listings)
    return store
