"""Mining queries that persist, overwrite, resume or incrementally update their results.

Output is retained when an ``output_dir`` is provided.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cobasket.jobs import mining
from cobasket.jobs.resumable import mine_resumably
from cobasket.jobs.stores import ItemsetStore
from cobasket.operators.baskets import count_baskets, large_baskets
from cobasket.operators.candidates import candidate_itemsets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    CHUNKS,
    SIZE_FILTER,
    STATE,
    SUPPORT,
    stringify_array,
    resolve_output_path,
    split_pairs_at_cutoff,
    table,
    user_pairs,
)
from cobasket.queries.sql import REVIEWS, itemsets_sql, members_sql, itemsets_cte
from cobasket.sources.itemset_table import CANDIDATES, FREQUENT, section_totals
from cobasket.sources.reports import TUPLE_STYLE, export_itemsets, export_lines


def mine_state_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and report the frequent itemsets of one state's most active users."""
    reviews = table(spark, data_dir, "reviews")
    businesses = table(spark, data_dir, "businesses")
    output_path = resolve_output_path(spark, output_dir, "state")
    results = mining.mine_state_reviews(
        reviews, businesses, STATE, SIZE_FILTER, SUPPORT, CHUNKS, output_path
    )
    return stringify_array(results.filter(col("section") == FREQUENT).drop("section"))


_STATE_REVIEWS = f"""
    {REVIEWS} AND business_id IN (SELECT business_id FROM businesses WHERE state = '{STATE}')
"""
MINE_STATE_REVIEWS_SQL = itemsets_sql(members_sql(_STATE_REVIEWS, SIZE_FILTER), SUPPORT)


def mine_resume_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and persist itemsets up to size 2, then resume to completion in a second run."""
    pairs = user_pairs(spark, data_dir)
    store_path = resolve_output_path(spark, output_dir, "resumable")
    mine_resumably(pairs, SUPPORT, CHUNKS, store_path, stop_after=2)
    return stringify_array(mine_resumably(pairs, SUPPORT, CHUNKS, store_path))


MINE_RESUME_LEVELS_SQL = f"""
    {itemsets_cte(REVIEWS, CANDIDATE_SUPPORT)}
    SELECT '{CANDIDATES}' AS section, k, itemset, support FROM itemsets
    UNION ALL SELECT '{FREQUENT}', k, itemset, support FROM itemsets WHERE support >= {SUPPORT}
"""


def mine_rerun_replaces(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite one output path at three increasing support thresholds and return totals per run.

    The last threshold exceeds the basket count, so no itemset is frequent.
    """
    filtered_pairs = large_baskets(user_pairs(spark, data_dir), SIZE_FILTER)
    output_path = resolve_output_path(spark, output_dir, "reruns")

    def mine_and_summarize(run_number: int, min_support: int) -> DataFrame:
        results = mining.write_results(
            candidate_itemsets(filtered_pairs, min_support, CHUNKS),
            output_path,
            TUPLE_STYLE,
        )
        return materialize(section_totals(results)).select(
            lit(run_number).alias("run"),
            "section",
            lit(min_support).cast("long").alias("min_support"),
            "levels",
            "itemsets",
        )

    thresholds = [SUPPORT, 75, count_baskets(filtered_pairs) + 76]
    return reduce(
        DataFrame.union,
        [mine_and_summarize(*args) for args in enumerate(thresholds, 1)],
    )


MINE_RERUN_REPLACES_SQL = f"""
    {itemsets_cte(members_sql(REVIEWS, SIZE_FILTER), CANDIDATE_SUPPORT)},
    runs AS (SELECT unnest([1, 2, 3]) AS run, unnest([{SUPPORT}, 75, n + 76]) AS min_support
             FROM (SELECT count(DISTINCT basket) AS n FROM members))
    SELECT run, section, min_support, count(DISTINCT k)::INT AS levels, count(k) AS itemsets
    FROM (SELECT *, unnest(['{CANDIDATES}', '{FREQUENT}']) AS section,
                 unnest([(min_support + 1) // 2, min_support]) AS threshold FROM runs)
    LEFT JOIN itemsets ON support >= threshold GROUP BY run, section, min_support
"""


def ordered_itemset_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export candidate itemsets to sorted text files, one per line, and return the lines."""
    itemsets = materialize(
        frequent_itemsets(user_pairs(spark, data_dir), CANDIDATE_SUPPORT)
    )
    output_path = resolve_output_path(spark, output_dir, "export")
    lines, _ = run_concurrently(
        spark,
        lambda: export_lines(itemsets),
        lambda: export_itemsets(itemsets, output_path),
    )
    return lines


ORDERED_ITEMSET_EXPORT_SQL = f"""
    {itemsets_cte(REVIEWS, CANDIDATE_SUPPORT)}
    SELECT row_number() OVER (ORDER BY k, items) AS line_no,
           '(''' || array_to_string(items, ''', ''') || ''')' || chr(9) || support AS line
    FROM itemsets
"""


def incremental_itemsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store historical itemsets, apply the same incremental batch twice, and return the changes."""
    historical_pairs, new_pairs = split_pairs_at_cutoff(spark, data_dir)
    store = ItemsetStore(
        spark, resolve_output_path(spark, output_dir, "itemset-store"), SUPPORT
    )
    store.update(historical_pairs)
    start_version = store.baskets.next_version()
    store.update(new_pairs)
    store.update(new_pairs)
    return stringify_array(store.changes_since(start_version))


INCREMENTAL_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}
    SELECT k, array_to_string(items, ',') AS itemset, support,
           count(*) FILTER (held_before) AS old_support, old_support < {SUPPORT} AS newly_frequent
    FROM (SELECT k, items, support, bool_and(known) AS held_before
          FROM (SELECT *, unnest(items) AS item FROM holdings)
          JOIN (SELECT basket, item, bool_or(is_past) AS known FROM ({REVIEWS}) GROUP BY ALL)
          USING (basket, item)
          GROUP BY k, items, support, basket)
    GROUP BY k, items, support
"""
