"""Queries for candidate itemset generation and pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cobasket.operators import candidates
from cobasket.operators.baskets import large_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    CHUNKS,
    SIZE_FILTER,
    SUPPORT,
    stringify_array,
    table,
    user_pairs,
    load_watchlist,
)
from cobasket.queries.sql import (
    LINE_PAIRS,
    REVIEWS,
    WATCHED_ITEMS,
    members_sql,
    screening_sql,
    itemsets_cte,
)
from cobasket.sources.pair_files import accepted_pairs, classify_lines

_IS_FREQUENT = f"support >= {SUPPORT}"


def surviving_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent itemsets that contain each business, by itemset size."""
    frequent = frequent_itemsets(user_pairs(spark, data_dir), SUPPORT)
    return candidates.count_itemsets_per_item(frequent).withColumnRenamed(
        "item", "business_id"
    )


SURVIVING_ITEMS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}
    SELECT k, business_id, count(*) AS itemsets
    FROM (SELECT k, unnest(items) AS business_id FROM itemsets) GROUP BY k, business_id
"""


def screen_given_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check watchlist itemsets against each pruning rule to see which need support counting."""
    frequent = materialize(frequent_itemsets(user_pairs(spark, data_dir), SUPPORT))
    watchlist = load_watchlist(spark, data_dir).filter(col("k") > 1)
    rules = [rule for rule in candidates.PRUNING_RULES if rule != "none"]
    return candidates.with_pruning_stats(watchlist, frequent).select(
        "itemset_id",
        "k",
        "frequent_subsets",
        *(
            candidates.passes_pruning_rule(rule).alias(f"passes_{rule}")
            for rule in rules
        ),
    )


SCREEN_GIVEN_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)},
    watched AS (SELECT itemset_id, k, list(item ORDER BY item) AS items
                FROM ({WATCHED_ITEMS}) WHERE k > 1 GROUP BY itemset_id, k)
    SELECT itemset_id, k, frequent_subsets, surviving_items = k AS passes_items,
           frequent_subsets >= 2 AS passes_two_subsets,
           frequent_subsets >= greatest(2, k - 1) AS passes_all_but_one
    FROM ({screening_sql("watched", "itemset_id", _IS_FREQUENT)})
"""


def candidates_all_but_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates of the pair lines' large baskets under the strictest pruning rule."""
    pairs = accepted_pairs(classify_lines(table(spark, data_dir, "pair_lines")))
    large_basket_pairs = large_baskets(pairs.toDF("basket", "item"), SIZE_FILTER)
    return stringify_array(
        candidates.candidate_itemsets(
            large_basket_pairs, SUPPORT, CHUNKS, "all_but_one"
        )
    )


CANDIDATES_ALL_BUT_ONE_SQL = f"""
    {itemsets_cte(members_sql(LINE_PAIRS, SIZE_FILTER), CANDIDATE_SUPPORT)}
    SELECT k, itemset, support, {_IS_FREQUENT} AS frequent
    FROM ({screening_sql("itemsets", "itemset, support", _IS_FREQUENT)})
    WHERE k = 1 OR frequent_subsets >= greatest(2, k - 1)
"""


def chunk_local_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine two chunks of users independently, then verify the candidates on the full dataset.

    Users are assigned to chunks by the first character of their id.
    """
    pairs = user_pairs(spark, data_dir)
    return stringify_array(
        candidates.chunk_local_candidates(pairs, SUPPORT, CHUNKS, F.ascii("basket"))
    )


CHUNK_LOCAL_MINING_SQL = f"""
    {itemsets_cte(REVIEWS, CANDIDATE_SUPPORT)}
    SELECT k, array_to_string(items, ',') AS itemset, count(*)::INT AS chunks, support,
           {_IS_FREQUENT} AS frequent
    FROM (SELECT k, items, support FROM holdings
          GROUP BY k, items, support, greatest(unicode(basket), 0) % {CHUNKS}
          HAVING count(*) >= {CANDIDATE_SUPPORT})
    GROUP BY k, items, support
"""


def pruning_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and false positives left by each pruning rule, by itemset size."""
    return candidates.compare_rules(user_pairs(spark, data_dir), SUPPORT, CHUNKS)


PRUNING_COMPARISON_SQL = f"""
    {itemsets_cte(REVIEWS, CANDIDATE_SUPPORT)}
    SELECT rule, k, count(*) AS candidates, count(*) FILTER (NOT {_IS_FREQUENT}) AS false_candidates
    FROM (SELECT *, unnest(['none', 'items', 'two_subsets', 'all_but_one']) AS rule
          FROM ({screening_sql("itemsets", "support", _IS_FREQUENT)}))
    WHERE k = 1 OR CASE rule WHEN 'items' THEN surviving_items = k
                             WHEN 'two_subsets' THEN frequent_subsets >= 2
                             WHEN 'all_but_one' THEN frequent_subsets >= greatest(2, k - 1)
                             ELSE true END
    GROUP BY rule, k
"""
