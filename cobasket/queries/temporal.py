"""Temporal itemset queries. Reviews with null timestamps are ignored, and dates are in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from cobasket.operators import temporal
from cobasket.operators.baskets import as_pairs
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.scratch import materialize
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    LOW_SUPPORT,
    SUPPORT,
    TRIP_GAP,
    stringify_array,
    user_pairs,
    load_watchlist,
)
from cobasket.queries.sql import (
    DATED_REVIEWS,
    TRIP_REVIEWS,
    completions_sql,
    itemsets_sql,
    itemsets_cte,
)

_TIME = "reviewed_at"


def trip_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's visits into trips and mine itemsets with one basket per trip."""
    visits = temporal.assign_trips(user_pairs(spark, data_dir, _TIME), _TIME, TRIP_GAP)
    trip_pairs = materialize(as_pairs(visits, struct("basket", "trip"), "item"))
    return stringify_array(frequent_itemsets(trip_pairs, LOW_SUPPORT))


TRIP_ITEMSETS_SQL = itemsets_sql(
    f"SELECT dense_rank() OVER (ORDER BY t.basket, trip) AS basket, item FROM ({TRIP_REVIEWS}) t",
    LOW_SUPPORT,
)


def emerging_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare frequent itemsets in 2022 and 2023, labeling each ``new``, ``kept`` or ``gone``."""
    pairs = user_pairs(spark, data_dir, _TIME)
    return stringify_array(
        temporal.compare_years(pairs, _TIME, 2022, 2023, CANDIDATE_SUPPORT)
    )


_YEARLY_PAIRS = f"""
    SELECT year(utc_time) || r.basket AS basket, item FROM ({DATED_REVIEWS}) r
    WHERE year(utc_time) IN (2022, 2023)
"""
EMERGING_ITEMSETS_SQL = f"""
    {itemsets_cte(_YEARLY_PAIRS, CANDIDATE_SUPPORT)}
    SELECT k, array_to_string(items, ',') AS itemset,
           count(*) FILTER (basket LIKE '2022%') AS support_before,
           count(*) FILTER (basket LIKE '2023%') AS support_after,
           CASE WHEN support_before < {CANDIDATE_SUPPORT} THEN 'new'
                WHEN support_after < {CANDIDATE_SUPPORT} THEN 'gone' ELSE 'kept' END AS trend
    FROM holdings GROUP BY k, items
    HAVING greatest(support_before, support_after) >= {CANDIDATE_SUPPORT}
"""


def visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of businesses, ordered by each user's first visit."""
    pairs = user_pairs(spark, data_dir, _TIME)
    return stringify_array(
        temporal.first_visit_sequences(pairs, _TIME, CANDIDATE_SUPPORT), "route"
    )


VISIT_SEQUENCES_SQL = f"""
    WITH RECURSIVE followed(basket, prefix, item, first_at, support) AS (
        SELECT basket, []::VARCHAR[], item, min(utc_time), count(*) OVER (PARTITION BY item) AS n
        FROM ({DATED_REVIEWS}) GROUP BY basket, item QUALIFY n >= {CANDIDATE_SUPPORT}
        UNION ALL
        SELECT x.basket, list_append(x.prefix, x.item), y.item, y.first_at,
               count(*) OVER (PARTITION BY x.prefix, x.item, y.item) AS n
        FROM followed x JOIN followed y
          ON x.basket = y.basket AND x.prefix = y.prefix AND x.first_at < y.first_at
        QUALIFY n >= {CANDIDATE_SUPPORT})
    SELECT len(items)::INT AS k, array_to_string(items, ',') AS route, support
    FROM (SELECT DISTINCT list_append(prefix, item) AS items, support FROM followed) WHERE k > 1
"""


def rolling_window_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets over a trailing four-quarter window ending with each quarter."""
    pairs = user_pairs(spark, data_dir, _TIME)
    return stringify_array(temporal.rolling_itemsets(pairs, _TIME, SUPPORT, quarters=4))


_QUARTER_REVIEWS = (
    f"SELECT *, date_trunc('quarter', utc_time)::DATE AS q FROM ({DATED_REVIEWS})"
)
_WINDOW_PAIRS = f"""
    SELECT quarter_start, basket, item FROM ({_QUARTER_REVIEWS})
    JOIN (SELECT DISTINCT q AS quarter_start FROM ({_QUARTER_REVIEWS}))
      ON date_diff('month', q, quarter_start) BETWEEN 0 AND 9
"""
ROLLING_WINDOW_ITEMSETS_SQL = f"""
    {itemsets_cte(_WINDOW_PAIRS, SUPPORT, part="quarter_start")}
    SELECT part AS quarter_start, k, itemset, support FROM itemsets
"""


def watchlist_monthly_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly new users and cumulative support for each watchlist itemset."""
    watchlist = load_watchlist(spark, data_dir)
    monthly_counts = temporal.monthly_support(
        user_pairs(spark, data_dir, _TIME), _TIME, watchlist
    )
    return watchlist.join(monthly_counts, "itemset").selectExpr(
        "itemset_id", "month_start", "new_baskets AS new_users", "support"
    )


WATCHLIST_MONTHLY_SUPPORT_SQL = f"""
    SELECT *,
           (sum(new_users) OVER (PARTITION BY itemset_id ORDER BY month_start))::BIGINT AS support
    FROM (SELECT itemset_id, date_trunc('month', completed_at)::DATE AS month_start,
                 count(*) AS new_users
          FROM ({completions_sql(DATED_REVIEWS, "utc_time")}) GROUP BY ALL)
"""
