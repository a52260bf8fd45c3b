"""Frequent itemset queries for different basket definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobasket.operators.baskets import as_pairs, large_baskets
from cobasket.operators.listings import with_categories, with_states
from cobasket.operators.mining import frequent_itemsets, itemsets_by_share
from cobasket.operators.temporal import latest_values
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    LOW_SUPPORT,
    SUPPORT,
    stringify_array,
    table,
    load_uploaded_pairs,
    user_pairs,
)
from cobasket.queries.sql import (
    DATED_REVIEWS,
    REVIEWS,
    itemsets_sql,
    members_sql,
    itemsets_cte,
)

_BASKET_COUNT = "(SELECT count(DISTINCT basket) FROM members)"


def array_basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets that occur in at least ten of the baskets uploaded as raw arrays."""
    return stringify_array(
        frequent_itemsets(load_uploaded_pairs(spark, data_dir), min_support=10)
    )


ARRAY_BASKET_ITEMSETS_SQL = itemsets_sql(
    """
    SELECT * FROM (SELECT basket_id AS basket, unnest(business_ids) AS item FROM basket_uploads)
    WHERE basket IS NOT NULL AND item IS NOT NULL
    """,
    10,
)


def brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of brands that appear together in at least 0.5% of orders."""
    parts = table(spark, data_dir, "part").withColumnRenamed("p_partkey", "l_partkey")
    line_items = table(spark, data_dir, "lineitem").join(parts, "l_partkey")
    return stringify_array(
        itemsets_by_share(
            materialize(as_pairs(line_items, "l_orderkey", "p_brand")), 0.005
        )
    )


BRAND_ITEMSETS_SQL = itemsets_sql(
    """
    SELECT l_orderkey AS basket, p_brand AS item
    FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL
    """,
    f"({_BASKET_COUNT} + 199) // 200",
)


def promo_part_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of promotional parts bought by at least three customers.

    Only customers who bought more than five distinct promotional parts are counted.
    """
    promo_parts = table(spark, data_dir, "part").filter(col("p_type") == "PROMO")
    line_items = (
        table(spark, data_dir, "lineitem")
        .join(promo_parts, col("l_partkey") == col("p_partkey"), "left_semi")
        .join(table(spark, data_dir, "orders"), col("l_orderkey") == col("o_orderkey"))
    )
    pairs = materialize(
        as_pairs(line_items, "o_custkey", col("l_partkey").cast("string"))
    )
    return stringify_array(
        frequent_itemsets(large_baskets(pairs, larger_than=5), min_support=3)
    )


PROMO_PART_ITEMSETS_SQL = itemsets_sql(
    members_sql(
        """
        SELECT o_custkey AS basket, l_partkey::VARCHAR AS item
        FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
        WHERE p_type = 'PROMO' AND o_custkey IS NOT NULL
        """,
        larger_than=5,
    ),
    3,
)


def itemsets_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each state's frequent itemsets in a single run instead of one extraction per state."""
    pairs = with_states(
        user_pairs(spark, data_dir), table(spark, data_dir, "businesses")
    )
    return stringify_array(frequent_itemsets(materialize(pairs), SUPPORT, by=["state"]))


_STATE_PAIRS = f"""
    SELECT state, basket, item FROM ({REVIEWS}) JOIN businesses ON item = business_id
    WHERE state IS NOT NULL
"""
ITEMSETS_PER_STATE_SQL = f"""
    {itemsets_cte(_STATE_PAIRS, SUPPORT, part="state")}
    SELECT part AS state, k, itemset, support FROM itemsets
"""


def category_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of up to three business categories reviewed by at least 5% of users."""
    categorized = with_categories(
        user_pairs(spark, data_dir), table(spark, data_dir, "businesses")
    )
    pairs = materialize(as_pairs(categorized, "basket", "category").distinct())
    return stringify_array(itemsets_by_share(pairs, 0.05, max_size=3))


CATEGORY_ITEMSETS_SQL = itemsets_sql(
    f"""
    SELECT basket, category AS item
    FROM ({REVIEWS}) r
    JOIN (SELECT business_id, trim(unnest(string_split(categories, ',')), ' ') AS category
          FROM businesses) ON r.item = business_id
    WHERE category <> ''
    """,
    f"({_BASKET_COUNT} + 19) // 20",
    max_size=3,
)


def liked_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from pairs where the user's latest rating is at least four stars."""
    ratings = user_pairs(spark, data_dir, "reviewed_at", "stars")
    high_ratings = latest_values(ratings, "reviewed_at", "stars").filter(
        col("stars") >= 4
    )
    return stringify_array(
        frequent_itemsets(materialize(high_ratings.drop("stars")), LOW_SUPPORT)
    )


LIKED_ITEMSETS_SQL = itemsets_sql(
    f"""
    SELECT basket, item FROM ({DATED_REVIEWS}) WHERE stars IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY basket, item ORDER BY reviewed_at DESC, stars DESC) = 1
        AND stars >= 4
    """,
    LOW_SUPPORT,
)
