"""Queries that build, transpose, profile and upsert baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cobasket.functions.itemsets import join_with_commas
from cobasket.jobs.stores import BasketStore
from cobasket.operators.baskets import (
    basket_lists,
    basket_positions,
    basket_size_distribution,
)
from cobasket.queries.common import (
    SIZE_FILTER,
    business_pairs,
    resolve_output_path,
    load_uploaded_pairs,
    user_pairs,
)
from cobasket.queries.sql import REVIEWS, members_sql


def user_baskets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each user's sorted businesses as a table, and list it with the large baskets marked."""
    path = resolve_output_path(spark, output_dir, "baskets")
    basket_lists(user_pairs(spark, data_dir)).write.parquet(path)
    size = F.size("items").cast("long")
    return spark.read.parquet(path).select(
        col("basket").alias("user_id"),
        size.alias("basket_size"),
        join_with_commas("items").alias("business_ids"),
        (size > SIZE_FILTER).alias("is_large"),
    )


USER_BASKETS_SQL = f"""
    SELECT basket AS user_id, basket_size, string_agg(item, ',' ORDER BY item) AS business_ids,
           basket_size > {SIZE_FILTER} AS is_large
    FROM ({members_sql(REVIEWS)}) GROUP BY basket, basket_size
"""


def business_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's sorted users, one per row to support baskets of millions of users."""
    positions = basket_positions(business_pairs(spark, data_dir))
    return positions.toDF("business_id", "user_id", "position", "basket_size")


BUSINESS_BASKETS_SQL = f"""
    SELECT item AS business_id, basket AS user_id,
           row_number() OVER (PARTITION BY item ORDER BY basket) AS position,
           count(*) OVER (PARTITION BY item) AS basket_size
    FROM ({members_sql(REVIEWS)})
"""


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket size distribution with counts of larger baskets, pairs and triples."""
    return basket_size_distribution(user_pairs(spark, data_dir))


BASKET_SIZE_PROFILE_SQL = f"""
    SELECT n AS basket_size, baskets,
           (sum(baskets) OVER (ORDER BY n DESC) - baskets)::BIGINT AS larger_baskets,
           baskets * (n * (n - 1) // 2) AS pair_combinations,
           (baskets * (n::HUGEINT * (n - 1) * (n - 2) // 6))::DECIMAL(38, 0) AS triple_combinations
    FROM (SELECT basket_size AS n, count(DISTINCT basket) AS baskets
          FROM ({members_sql(REVIEWS)}) GROUP BY n)
"""


def basket_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the baskets, upsert the uploaded visits twice, and report each basket's outcome."""
    store = BasketStore(spark, resolve_output_path(spark, output_dir, "basket-store"))
    store.upsert(user_pairs(spark, data_dir))
    first_upload_version = store.next_version()
    uploads = load_uploaded_pairs(spark, data_dir)
    store.upsert(uploads)
    store.upsert(uploads)
    return store.baskets(since=first_upload_version).select(
        col("basket").alias("basket_id"),
        F.size("items").cast("long").alias("basket_size"),
        join_with_commas("items").alias("business_ids"),
        "outcome",
    )


BASKET_STORE_UPSERT_SQL = f"""
    SELECT basket AS basket_id, count(*) AS basket_size,
           string_agg(item, ',' ORDER BY item) AS business_ids,
           CASE WHEN bool_and(known) THEN 'unchanged' WHEN bool_or(known) THEN 'updated'
                ELSE 'inserted' END AS outcome
    FROM (SELECT basket, item, bool_or(known) AS known
          FROM (SELECT basket, item, true AS known FROM ({REVIEWS})
                UNION ALL SELECT basket_id, unnest(business_ids), false FROM basket_uploads)
          WHERE basket IS NOT NULL AND item IS NOT NULL GROUP BY basket, item)
    GROUP BY basket
"""
