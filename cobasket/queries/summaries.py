"""Queries for summarizing mining results and tuning mining parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobasket.operators import borders, covering, exploration
from cobasket.operators.mining import frequent_itemsets
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    LOW_SUPPORT,
    SUPPORT,
    stringify_array,
    user_pairs,
)
from cobasket.queries.sql import REVIEWS, members_sql, screening_sql, itemsets_cte

_SUBSETS = """
    SELECT list_filter(items, lambda other: other <> item) AS items, support
    FROM (SELECT *, unnest(items) AS item FROM itemsets)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size over a grid of basket size and support thresholds."""
    pairs = user_pairs(spark, data_dir)
    return exploration.threshold_sweep(
        pairs, size_filters=[0, 20, 70], supports=[25, 50, 100]
    )


_FILTERED_PAIRS = f"""
    SELECT * FROM (SELECT *, unnest([0, 20, 70]) AS size_filter FROM ({members_sql(REVIEWS)}))
    WHERE basket_size > size_filter
"""
THRESHOLD_SWEEP_SQL = f"""
    {itemsets_cte(_FILTERED_PAIRS, 25, part="size_filter")}
    SELECT part AS size_filter, min_support, k, count(*) AS itemsets, max(support) AS max_support
    FROM (SELECT *, unnest([25, 50, 100])::BIGINT AS min_support FROM itemsets)
    WHERE support >= min_support GROUP BY part, min_support, k
"""


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent business combinations, with no support threshold required."""
    ranked_itemsets = exploration.top_itemsets(user_pairs(spark, data_dir), limit=100)
    return stringify_array(ranked_itemsets).select(
        "position", "k", "itemset", "support"
    )


# The top 100 pairs alone fill the result, so the 100th pair's support is a safe lower bound.
_HUNDREDTH_PAIR = """coalesce((
    SELECT count(*) FROM members p JOIN members q ON p.basket = q.basket AND p.item < q.item
    GROUP BY p.item, q.item ORDER BY 1 DESC LIMIT 1 OFFSET 99), 1)
"""
TOP_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, _HUNDREDTH_PAIR)}
    SELECT (row_number() OVER (ORDER BY support DESC, k, items))::INT AS position,
           k, itemset, support
    FROM itemsets WHERE k > 1 QUALIFY position <= 100
"""


def anchored_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine itemsets containing the most popular business, using a low support threshold."""
    pairs = user_pairs(spark, data_dir)
    anchor = exploration.most_popular_item(pairs)
    return stringify_array(exploration.anchored_itemsets(pairs, anchor, LOW_SUPPORT))


ANCHORED_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, LOW_SUPPORT)},
    anchor AS (SELECT item, count(*) AS n FROM members GROUP BY item ORDER BY n DESC, item LIMIT 1)
    SELECT k, itemset, support, support / n AS anchor_share
    FROM itemsets JOIN anchor ON list_contains(items, item) WHERE k > 1
"""


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates with no superset of equal support; these determine all other supports."""
    return stringify_array(
        borders.mine_closed(user_pairs(spark, data_dir), CANDIDATE_SUPPORT)
    )


CLOSED_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, CANDIDATE_SUPPORT)}
    SELECT k, itemset, support FROM itemsets ANTI JOIN ({_SUBSETS}) USING (items, support)
"""


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets that have no frequent superset."""
    return stringify_array(borders.mine_maximal(user_pairs(spark, data_dir), SUPPORT))


MAXIMAL_ITEMSETS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}
    SELECT k, itemset, support FROM itemsets ANTI JOIN ({_SUBSETS}) USING (items)
"""


def negative_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return infrequent itemsets whose subsets are all frequent, with their support shortfall."""
    border = borders.negative_border(user_pairs(spark, data_dir), SUPPORT)
    return stringify_array(border).withColumn("shortfall", SUPPORT - col("support"))


NEGATIVE_BORDER_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)},
    tried AS (
        SELECT len(x.prefix)::INT + 2 AS k, x.prefix || [x.item, y.item] AS items, count(*) AS n
        FROM grown x JOIN grown y ON x.basket = y.basket AND x.prefix = y.prefix AND x.item < y.item
        GROUP BY x.prefix, x.item, y.item HAVING n < {SUPPORT})
    SELECT k, array_to_string(items, ',') AS itemset, n AS support, {SUPPORT} - n AS shortfall
    FROM ({screening_sql("tried", "n", "true")}) WHERE frequent_subsets = k
"""


def covering_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select ten frequent itemsets, each covering the most visits not yet covered."""
    pairs = user_pairs(spark, data_dir)
    eligible_itemsets = frequent_itemsets(pairs, SUPPORT, min_size=2)
    return stringify_array(
        covering.covering_itemsets(pairs, eligible_itemsets, picks=10)
    )
