"""Business and user similarity queries based on co-occurrence."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cobasket.operators import cooccurrence
from cobasket.operators.lockstep import lockstep_baskets
from cobasket.operators.similarity import approx_similar_baskets, similar_baskets
from cobasket.queries.common import CANDIDATE_SUPPORT, business_pairs, user_pairs
from cobasket.queries.sql import DATED_REVIEWS, REVIEWS, links_sql, members_sql


def related_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top ten matches by Jaccard similarity (minimum five shared users)."""
    related = cooccurrence.related_items(
        user_pairs(spark, data_dir), min_support=5, limit=10
    )
    return related.toDF("business_id", "position", "related_id", "support", "jaccard")


RELATED_BUSINESSES_SQL = f"""
    SELECT a AS business_id,
           (row_number() OVER (PARTITION BY a ORDER BY jaccard DESC, b))::INT AS position,
           b AS related_id, support, jaccard
    FROM ({links_sql(REVIEWS, 5)}) QUALIFY position <= 10
"""


def significant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business pairs that share significantly more users than expected under independence.

    A log-likelihood ratio (G-test) score of 30 occurs by chance in fewer than one in ten million
    pairs.
    """
    scored_pairs = cooccurrence.significant_pairs(
        user_pairs(spark, data_dir), min_support=5, min_score=30
    )
    return scored_pairs.withColumnsRenamed(
        {"item_a": "business_a", "item_b": "business_b"}
    )


SIGNIFICANT_PAIRS_SQL = f"""
    WITH totals AS MATERIALIZED (
        SELECT item, count(DISTINCT basket) AS users,
               (SELECT count(DISTINCT basket) FROM ({REVIEWS})) AS n
        FROM ({REVIEWS}) GROUP BY item),
    margins AS (
        SELECT a, b, support, p.users AS x, q.users AS y, p.n FROM ({links_sql(REVIEWS, 5)})
        JOIN totals p ON p.item = a JOIN totals q ON q.item = b WHERE a < b),
    cells AS (
        SELECT *, unnest([support, x - support, y - support, n - x - y + support]) AS observed,
               unnest([x * y, x * (n - y), (n - x) * y, (n - x) * (n - y)]) / n AS by_chance
        FROM margins)
    SELECT a AS business_a, b AS business_b, support, x * y / n AS expected,
           2 * sum(observed * ln(observed / by_chance)) AS score
    FROM cells WHERE observed > 0 GROUP BY ALL HAVING support > expected AND score >= 30
"""


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with Jaccard similarity >= 0.5 and more than ten businesses each."""
    similar_pairs = similar_baskets(
        user_pairs(spark, data_dir), min_jaccard=0.5, larger_than=10
    )
    return similar_pairs.toDF("user_a", "user_b", "shared", "jaccard")


_ACTIVE_USERS = (
    f"SELECT m.item AS basket, m.basket AS item FROM ({members_sql(REVIEWS, 10)}) m"
)
SIMILAR_USERS_SQL = f"""
    SELECT a AS user_a, b AS user_b, support AS shared, jaccard
    FROM ({links_sql(_ACTIVE_USERS, 1)}) WHERE a < b AND jaccard >= 0.5
"""


def approx_similar_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find popular businesses with similar user sets using MinHash; a few pairs may be missed."""
    pairs = business_pairs(spark, data_dir)
    similar_pairs = approx_similar_baskets(
        pairs, min_jaccard=0.5, larger_than=CANDIDATE_SUPPORT - 1
    )
    return similar_pairs.drop("shared").toDF("business_a", "business_b", "jaccard")


def lockstep_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs who reviewed at least eight of the same businesses at most 24 hours apart."""
    pairs = user_pairs(spark, data_dir, "reviewed_at")
    lockstep_pairs = lockstep_baskets(
        pairs, "reviewed_at", timedelta(hours=24), min_items=8
    )
    return lockstep_pairs.toDF("user_a", "user_b", "business_count")


LOCKSTEP_REVIEWERS_SQL = f"""
    WITH visits AS MATERIALIZED (
        SELECT DISTINCT basket, item, epoch_us(reviewed_at) AS micros FROM ({DATED_REVIEWS})
        QUALIFY count(*) OVER (PARTITION BY basket) >= 8)
    SELECT x.basket AS user_a, y.basket AS user_b, count(DISTINCT x.item) AS business_count
    FROM visits x JOIN visits y ON x.item = y.item AND x.basket < y.basket
    WHERE abs(x.micros - y.micros) <= 24 * 3600 * 1000000::BIGINT
    GROUP BY x.basket, y.basket HAVING business_count >= 8
"""
