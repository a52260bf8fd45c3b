"""Jobs that extract user-business pairs from raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.filesystem import child
from cobasket.operators.listings import (
    get_businesses_in_state,
    filter_reviews_by_business,
)
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize, scratch_scope
from cobasket.sources.json_lines import parse_objects, drop_parsed_text
from cobasket.sources.pair_files import (
    accepted_pairs,
    classify_lines,
    read_pairs_csv,
    rejected_lines,
    write_pairs_csv,
)
from cobasket.sources.text import read_lines


def extract_state_pairs(
    spark: SparkSession,
    business_path: str,
    review_path: str,
    state: str,
    output_path: str,
) -> DataFrame:
    """Extract one state's review pairs from JSON Lines files and write them as CSV to ``pairs``.

    Lines in either input that are not JSON objects go to ``quarantine``. Each line is parsed once.
    """

    def read_json_fields(path: str, *fields: str) -> DataFrame:
        return materialize(
            drop_parsed_text(parse_objects(read_lines(spark, path), *fields))
        )

    pairs_path = child(output_path, "pairs")
    with scratch_scope(spark):
        businesses, reviews = run_concurrently(
            spark,
            lambda: read_json_fields(business_path, "business_id", "state"),
            lambda: read_json_fields(review_path, "user_id", "business_id"),
        )
        all_records = businesses.unionByName(reviews, allowMissingColumns=True)
        malformed_lines = all_records.filter("NOT is_object").select("file", "line")
        run_concurrently(
            spark,
            lambda: write_pairs_csv(
                filter_reviews_by_business(
                    reviews, get_businesses_in_state(businesses, state)
                ),
                pairs_path,
            ),
            lambda: malformed_lines.write.parquet(
                child(output_path, "quarantine"), mode="overwrite"
            ),
        )
    return read_pairs_csv(spark, pairs_path)


def audit_pair_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Route raw lines to the ``pairs`` and ``quarantine`` tables, and return each line's status."""
    classified = classify_lines(lines)
    accepted = accepted_pairs(classified)
    rejected = rejected_lines(classified, "short", "long")
    run_concurrently(
        lines.sparkSession,
        lambda: accepted.write.parquet(child(output_path, "pairs"), mode="overwrite"),
        lambda: rejected.write.parquet(
            child(output_path, "quarantine"), mode="overwrite"
        ),
    )
    return classified
