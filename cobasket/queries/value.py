"""Queries for high-revenue itemsets and itemsets associated with low ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, year

from cobasket.functions.utc import utc_date
from cobasket.operators.baskets import as_pairs
from cobasket.operators.listings import with_attributes
from cobasket.operators.value import enriched_itemsets, high_utility_itemsets
from cobasket.plans.scratch import materialize
from cobasket.queries.common import SUPPORT, stringify_array, table
from cobasket.queries.sql import itemsets_cte


def high_revenue_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of co-purchased brands that account for at least 0.25% of total revenue."""
    price = col("l_extendedprice")
    line_items = table(spark, data_dir, "lineitem").filter(
        (price > 0) & (price < float("inf"))
    )
    items_with_brand = line_items.join(
        table(spark, data_dir, "part"), expr("l_partkey = p_partkey")
    )
    cents = (price.cast("decimal(19, 2)") * 100).cast("long").alias("cents")
    pairs = as_pairs(items_with_brand, "l_orderkey", "p_brand", cents)
    itemsets = high_utility_itemsets(pairs, "cents", min_share=0.0025)
    return stringify_array(itemsets).withColumnRenamed("utility", "revenue_cents")


HIGH_REVENUE_ITEMSETS_SQL = """
    WITH RECURSIVE lines AS MATERIALIZED (
        SELECT l_orderkey AS basket, p_brand AS item,
               sum(l_extendedprice::VARCHAR::DECIMAL(19, 2) * 100)::BIGINT AS cents
        FROM lineitem JOIN part ON l_partkey = p_partkey
        WHERE p_brand IS NOT NULL AND isfinite(l_extendedprice) AND l_extendedprice > 0
        GROUP BY ALL),
    subsets(basket, items, cents) AS (
        SELECT basket, [item], cents FROM lines
        UNION ALL
        SELECT s.basket, list_append(items, item), s.cents + l.cents
        FROM subsets s JOIN lines l ON s.basket = l.basket AND item > items[-1])
    SELECT len(items)::INT AS k, array_to_string(items, ',') AS itemset, count(*) AS support,
           sum(cents)::BIGINT AS revenue_cents
    FROM subsets GROUP BY items HAVING 400 * sum(cents) >= (SELECT sum(cents) FROM lines)
"""


def low_rating_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state, city, category and year combinations with a low-rating lift of at least 1.5."""
    columns = "review_id", "user_id", "business_id", "stars", "reviewed_at"
    rated_reviews = (
        table(spark, data_dir, "reviews")
        .filter("stars IS NOT NULL")
        .select(*columns)
        .distinct()
    )
    # Business and year determine a review's items, so together they form the basket key.
    basket_key = struct(
        "business_id", year(utc_date("reviewed_at")).alias("year")
    ).alias("basket")
    reviews = materialize(
        rated_reviews.select(basket_key, (col("stars") <= 2).alias("is_flagged"))
    )
    baskets = materialize(reviews.select("basket").distinct()).selectExpr(
        "basket", "basket.business_id AS item", "'year=' || basket.year AS year"
    )
    attributes = with_attributes(baskets, table(spark, data_dir, "businesses"))
    pairs = as_pairs(attributes, "basket", "attribute").union(
        as_pairs(baskets, "basket", "year")
    )
    itemsets = enriched_itemsets(materialize(pairs), reviews, SUPPORT, min_lift=1.5)
    return stringify_array(itemsets).withColumnRenamed("flagged", "low_reviews")


_RATED = """
    SELECT DISTINCT (review_id, user_id, business_id, stars, reviewed_at) AS review, business_id,
           stars <= 2 AS is_low, year(timezone('UTC', reviewed_at)) AS year
    FROM reviews WHERE stars IS NOT NULL
"""
_DESCRIBED = f"""
    SELECT {{'is_low': is_low, 'id': hash(review)}} AS basket, unnest(
        ['year=' || year, 'state=' || state, 'city=' || city] || list_transform(
            string_split(coalesce(categories, ''), ','),
            lambda label: 'category=' || nullif(trim(label, ' '), ''))) AS item
    FROM ({_RATED}) LEFT JOIN businesses USING (business_id)
"""
LOW_RATING_PATTERNS_SQL = f"""
    {itemsets_cte(f"SELECT * FROM ({_DESCRIBED}) WHERE item IS NOT NULL", SUPPORT)},
    totals AS (SELECT count(*) AS n, count(*) FILTER (is_low) AS low FROM ({_RATED}))
    SELECT k, array_to_string(items, ',') AS itemset, support, low_reviews,
           low_reviews * n / (support * low) AS lift
    FROM (SELECT k, items, support, count(*) FILTER (basket.is_low) AS low_reviews
          FROM holdings GROUP BY ALL)
    JOIN totals ON low > 0 AND 2 * low_reviews * n >= 3 * support * low
"""
