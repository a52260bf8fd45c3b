"""Privacy queries: re-identification risk and user erasure requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from cobasket.jobs.erasure import ErasableStore
from cobasket.operators import privacy
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    SUPPORT,
    stringify_array,
    resolve_output_path,
    table,
    user_pairs,
)
from cobasket.queries.sql import REVIEWS, members_sql, itemsets_cte


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user can be re-identified from one, two or all of their businesses."""
    risks = privacy.reidentification_risk(user_pairs(spark, data_dir))
    return risks.toDF(
        "user_id", "basket_size", "unique_businesses", "unique_pairs", "crowd"
    )


REIDENTIFICATION_RISK_SQL = f"""
    WITH members AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY item) AS n FROM ({members_sql(REVIEWS)})),
    baskets AS MATERIALIZED (
        SELECT basket, basket_size, count(*) FILTER (n = 1) AS unique_businesses,
               arg_min(item, n) AS rarest
        FROM members GROUP BY ALL),
    lone_pairs AS (
        SELECT min(x.basket) AS basket
        FROM members x JOIN members y ON x.basket = y.basket AND x.item < y.item
        WHERE x.n > 1 AND y.n > 1 GROUP BY x.item, y.item HAVING count(*) = 1),
    supersets AS (
        SELECT b.basket
        FROM baskets b
        JOIN members other ON other.item = b.rarest
        JOIN members own ON own.basket = b.basket
        SEMI JOIN members m ON m.basket = other.basket AND m.item = own.item
        GROUP BY b.basket, b.basket_size, other.basket HAVING count(*) = b.basket_size)
    SELECT basket AS user_id, basket_size, unique_businesses,
           coalesce(lone, 0) AS unique_pairs, crowd
    FROM baskets
    LEFT JOIN (SELECT basket, count(*) AS lone FROM lone_pairs GROUP BY ALL) USING (basket)
    JOIN (SELECT basket, count(*) AS crowd FROM supersets GROUP BY ALL) USING (basket)
"""


def erase_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store baskets and itemsets, then erase the users in ``basket_uploads`` twice.

    Returns each itemset's support before and after erasure, and whether it is still stored.
    """
    store = ErasableStore(
        spark, resolve_output_path(spark, output_dir, "erasable-store"), SUPPORT
    )
    store.load(user_pairs(spark, data_dir))
    itemsets_before = materialize(
        store.itemsets.read().withColumnRenamed("support", "old_support")
    )
    erasure_requests = table(spark, data_dir, "basket_uploads").selectExpr(
        "basket_id AS basket"
    )
    updated_supports = store.erase(erasure_requests)
    store.erase(erasure_requests)
    itemsets_after = store.itemsets.read().selectExpr("itemset", "true AS still_stored")
    return stringify_array(
        itemsets_before.join(updated_supports, ["k", "itemset"], "left")
        .join(itemsets_after, "itemset", "left")
        .withColumn("support", coalesce("support", "old_support"))
        .fillna({"still_stored": False})
        .select("k", "itemset", "old_support", "support", "still_stored")
    )


ERASE_USERS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}
    SELECT k, array_to_string(items, ',') AS itemset, count(*) AS old_support,
           count(*) - count(basket_id) AS support,
           count(*) - count(basket_id) >= {SUPPORT} AS still_stored
    FROM holdings LEFT JOIN (SELECT DISTINCT basket_id FROM basket_uploads) ON basket = basket_id
    GROUP BY k, items
"""
