"""Data quality checks for raw inputs and extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit, when

from cobasket.jobs.extraction import audit_pair_lines
from cobasket.jobs.refresh import StateExtraction, refresh_extraction
from cobasket.operators.listings import audit_extraction
from cobasket.plans.scratch import materialize
from cobasket.queries.common import STATE, resolve_output_path, table
from cobasket.sources.json_lines import profile_fields
from cobasket.sources.pair_files import PAIR_COLUMNS, read_pairs_csv, write_pairs_csv


def pair_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw line's parse status, writing both accepted pairs and rejected lines."""
    lines = table(spark, data_dir, "pair_lines")
    audited = audit_pair_lines(lines, resolve_output_path(spark, output_dir, "audit"))
    return audited.select("line_id", "status", *PAIR_COLUMNS)


PAIR_LINE_AUDIT_SQL = """
    SELECT line_id,
           CASE WHEN ends_with(line, '_id') THEN 'header' WHEN len(fields) < 2 THEN 'short'
                WHEN len(fields) > 2 THEN 'long' ELSE 'pair' END AS status,
           CASE WHEN status = 'pair' THEN fields[1] END AS user_id,
           CASE WHEN status = 'pair' THEN fields[2] END AS business_id
    FROM (SELECT *, string_split(line, ',') AS fields FROM pair_lines)
"""


def pairs_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write review pairs to CSV, read them back and count the occurrences of each pair."""
    path = resolve_output_path(spark, output_dir, "pairs")
    write_pairs_csv(table(spark, data_dir, "reviews"), path)
    return (
        read_pairs_csv(spark, path)
        .groupBy(*PAIR_COLUMNS)
        .agg(count("*").alias("copies"))
    )


PAIRS_CSV_ROUND_TRIP_SQL = """
    SELECT user_id, business_id, count(*) AS copies
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY ALL
"""


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of both JSON inputs, and count malformed lines."""
    business_profile, review_profile = (
        profile_fields(table(spark, data_dir, name)).select(
            lit(name).alias("source"), "*"
        )
        for name in ("business_json", "review_json")
    )
    return business_profile.unionByName(review_profile)


JSON_FIELD_PROFILE_SQL = """
    WITH lines AS MATERIALIZED (
        SELECT source, line_id,
               CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END
               END AS document
        FROM (SELECT 'business_json' AS source, * FROM business_json
              UNION ALL SELECT 'review_json', * FROM review_json))
    SELECT source, key AS field,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
                ELSE 'number' END AS kind,
           count(DISTINCT line_id) AS line_count
    FROM lines, json_each(document) GROUP BY ALL
    UNION ALL
    SELECT source, '', 'invalid', count(*) FROM lines WHERE document IS NULL GROUP BY source
"""


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews a state extraction keeps and those it drops, by reason."""
    reviews = table(spark, data_dir, "reviews")
    businesses = table(spark, data_dir, "businesses")
    return audit_extraction(reviews, businesses, STATE)


EXTRACTION_AUDIT_SQL = f"""
    SELECT outcome, count(*) AS review_rows, count(DISTINCT user_id) AS user_count,
           count(DISTINCT business_id) AS business_count
    FROM (SELECT *, CASE
              WHEN user_id IS NULL OR business_id IS NULL THEN 'null_id'
              WHEN business_id IN (SELECT business_id FROM businesses WHERE state = '{STATE}')
                  THEN 'kept'
              WHEN business_id IN (SELECT business_id FROM businesses) THEN 'other_state'
              ELSE 'unknown_business' END AS outcome
          FROM reviews)
    GROUP BY outcome
"""


def refresh_state_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a state's pairs, refresh twice from ``business_json``, and report changes by business."""
    reviews = table(spark, data_dir, "reviews")
    path = resolve_output_path(spark, output_dir, "extraction")
    store = StateExtraction(spark, path, STATE)
    store.follow(reviews, table(spark, data_dir, "businesses"))
    counts_before = materialize(store.pair_counts().toDF("business_id", "pairs_before"))
    for _ in range(2):
        refresh_extraction(
            path, reviews, table(spark, data_dir, "business_json"), STATE
        )
    change_type = (
        when(isnull("pairs_before"), "entered")
        .when(isnull("pairs_after"), "left")
        .otherwise("stayed")
    )
    return (
        counts_before.join(
            store.pair_counts().toDF("business_id", "pairs_after"),
            "business_id",
            "full",
        )
        .select(
            "business_id", change_type.alias("change"), "pairs_before", "pairs_after"
        )
        .fillna(0)
    )


REFRESH_STATE_EXTRACTION_SQL = f"""
    WITH objects AS MATERIALIZED (SELECT line FROM business_json WHERE json_valid(line)),
    listed AS (
        SELECT business_id, bool_or(is_old) AS before, NOT bool_and(is_old) AS after
        FROM (SELECT business_id, state, true AS is_old FROM businesses
              UNION ALL SELECT line ->> '$.business_id', line ->> '$.state', false FROM objects)
        WHERE state = '{STATE}' AND business_id IS NOT NULL GROUP BY business_id)
    SELECT business_id,
           CASE WHEN NOT before THEN 'entered' WHEN NOT after THEN 'left' ELSE 'stayed' END
               AS change,
           count(user_id) FILTER (before) AS pairs_before,
           count(user_id) FILTER (after) AS pairs_after
    FROM listed LEFT JOIN reviews USING (business_id) GROUP BY business_id, before, after
"""
