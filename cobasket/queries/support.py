"""Support counts for items, pairs, triples and supplied itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from cobasket.operators.baskets import basket_sizes, item_supports
from cobasket.operators.containment import count_support, find_containing_baskets
from cobasket.operators.mining import frequent_itemsets, frequent_pairs
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    SUPPORT,
    user_pairs,
    load_watchlist,
)
from cobasket.queries.sql import (
    REVIEWS,
    WATCHED_ITEMS,
    completions_sql,
    links_sql,
    members_sql,
    itemsets_cte,
)


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's support, share of baskets and status (frequent, candidate or rare)."""
    pairs = user_pairs(spark, data_dir)
    support = col("support")
    status = (
        when(support >= SUPPORT, "frequent")
        .when(support >= CANDIDATE_SUPPORT, "candidate")
        .otherwise("rare")
    )
    return item_supports(pairs).select(
        col("item").alias("business_id"),
        support,
        (support / pairs.agg(count_distinct("basket")).scalar()).alias("share"),
        status.alias("status"),
    )


ITEM_SUPPORT_SQL = f"""
    SELECT item AS business_id, count(DISTINCT basket) AS support,
           support / (SELECT count(DISTINCT basket) FROM ({REVIEWS})) AS share,
           CASE WHEN support >= {SUPPORT} THEN 'frequent'
                WHEN support >= {CANDIDATE_SUPPORT} THEN 'candidate' ELSE 'rare' END AS status
    FROM ({REVIEWS}) GROUP BY item
"""


def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence counts for business pairs with at least two users in common."""
    counts = frequent_pairs(user_pairs(spark, data_dir), min_support=2)
    return counts.selectExpr("item_a AS business_a", "item_b AS business_b", "support")


PAIR_SUPPORT_SQL = f"""
    SELECT a AS business_a, b AS business_b, support FROM ({links_sql(REVIEWS, 2)}) WHERE a < b
"""


def triple_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business triples with support >= 10, a threshold too low for mining all sizes."""
    triples = frequent_itemsets(
        user_pairs(spark, data_dir), min_support=10, min_size=3, max_size=3
    )
    business_exprs = [
        f"itemset[{i}] AS business_{suffix}" for i, suffix in enumerate("abc")
    ]
    return triples.selectExpr(*business_exprs, "support")


TRIPLE_SUPPORT_SQL = f"""
    {itemsets_cte(REVIEWS, 10, max_size=3)}
    SELECT items[1] AS business_a, items[2] AS business_b, items[3] AS business_c, support
    FROM itemsets WHERE k = 3
"""


def given_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist itemset's support (0 if unmatched) and whether it is frequent."""
    counts = count_support(user_pairs(spark, data_dir), load_watchlist(spark, data_dir))
    return counts.drop("itemset").withColumn("frequent", col("support") >= SUPPORT)


GIVEN_ITEMSET_SUPPORT_SQL = f"""
    SELECT itemset_id, k, count(basket) AS support, count(basket) >= {SUPPORT} AS frequent
    FROM (SELECT DISTINCT itemset_id, k FROM ({WATCHED_ITEMS}))
    LEFT JOIN ({completions_sql(REVIEWS, "loaded_at")}) USING (itemset_id, k)
    GROUP BY itemset_id, k
"""


def baskets_holding_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users matching each watchlist itemset, with their count of other businesses."""
    pairs = user_pairs(spark, data_dir)
    watchlist = load_watchlist(spark, data_dir)
    matches, sizes = run_concurrently(
        spark,
        lambda: find_containing_baskets(pairs, watchlist),
        lambda: materialize(basket_sizes(pairs)),
    )
    return (
        matches.join(sizes, "basket")
        .join(watchlist, "itemset")
        .selectExpr(
            "itemset_id", "basket AS user_id", "basket_size - k AS other_businesses"
        )
    )


BASKETS_HOLDING_ITEMSETS_SQL = f"""
    SELECT itemset_id, basket AS user_id, basket_size - k AS other_businesses
    FROM ({completions_sql(REVIEWS, "loaded_at")})
    JOIN (SELECT DISTINCT basket, basket_size FROM ({members_sql(REVIEWS)})) USING (basket)
"""
