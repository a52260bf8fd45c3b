"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

from cobasket.queries.common import CUTOFF

REVIEWS = f"""
    SELECT user_id AS basket, business_id AS item, stars, reviewed_at, loaded_at,
           timezone('UTC', reviewed_at) AS utc_time, loaded_at < TIMESTAMPTZ '{CUTOFF}' AS is_past
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
"""

DATED_REVIEWS = f"{REVIEWS} AND reviewed_at IS NOT NULL"

LINE_PAIRS = """
    SELECT split_part(line, ',', 1) AS basket, split_part(line, ',', 2) AS item
    FROM pair_lines WHERE NOT ends_with(line, '_id') AND len(string_split(line, ',')) = 2
"""

WATCHED_ITEMS = """
    SELECT itemset_id, item, count(*) OVER (PARTITION BY itemset_id)::INT AS k
    FROM (SELECT DISTINCT itemset_id, unnest(business_ids) AS item FROM watch_itemsets)
    WHERE item IS NOT NULL
"""

TRIP_REVIEWS = f"""
    SELECT *, max(opened) OVER (PARTITION BY basket ORDER BY utc_time) AS trip
    FROM (
        SELECT *, CASE WHEN epoch_us(utc_time) - epoch_us(lag(utc_time) OVER in_order)
                            <= 48 * 3600 * 1000000::BIGINT THEN NULL ELSE utc_time END AS opened
        FROM ({DATED_REVIEWS}) WINDOW in_order AS (PARTITION BY basket ORDER BY utc_time))
"""


def members_sql(pairs: str, larger_than: int = 0) -> str:
    """Build SQL for distinct ``(basket, item, basket_size)`` rows of baskets above a given size."""
    return f"""
        SELECT basket, item, count(*) OVER (PARTITION BY basket) AS basket_size
        FROM (SELECT DISTINCT basket, item FROM ({pairs})) QUALIFY basket_size > {larger_than}
    """


def itemsets_cte(
    pairs: str, support: int | str, part: str = "0", max_size: int = 1000
) -> str:
    """Build a ``WITH`` clause that mines frequent itemsets within each ``part`` of the pairs.

    Defines the CTEs ``members(part, basket, item)``, ``holdings(part, basket, k, items, support)``
    and ``itemsets(part, k, items, itemset, support)``.
    """
    return f"""
    WITH RECURSIVE
    members AS MATERIALIZED (SELECT DISTINCT {part} AS part, basket, item FROM ({pairs})),
    grown(part, basket, prefix, item, support) AS (
        SELECT part, basket, []::VARCHAR[], item, count(*) OVER (PARTITION BY part, item) AS n
        FROM members QUALIFY n >= {support}
        UNION ALL
        SELECT x.part, x.basket, list_append(x.prefix, x.item), y.item,
               count(*) OVER (PARTITION BY x.part, x.prefix, x.item, y.item) AS n
        FROM grown x JOIN grown y
          ON x.part = y.part AND x.basket = y.basket AND x.prefix = y.prefix AND x.item < y.item
        WHERE len(x.prefix) + 2 <= {max_size} QUALIFY n >= {support}),
    holdings AS MATERIALIZED (
        SELECT part, basket, len(prefix)::INT + 1 AS k, list_append(prefix, item) AS items, support
        FROM grown),
    itemsets AS MATERIALIZED (
        SELECT part, k, items, array_to_string(items, ',') AS itemset, support
        FROM (SELECT DISTINCT part, k, items, support FROM holdings))
    """


def itemsets_sql(pairs: str, support: int | str, **options: str | int) -> str:
    """Build a complete query that returns frequent itemsets as ``(k, itemset, support)``."""
    return f"{itemsets_cte(pairs, support, **options)} SELECT k, itemset, support FROM itemsets"


def screening_sql(table_name: str, key: str, frequent_predicate: str) -> str:
    """Build SQL to count ``frequent_subsets`` and ``surviving_items`` per ``(key, k, items)``."""
    return f"""
        SELECT {key}, k, items, count(f.subset)::INT AS frequent_subsets,
               count(s.survivor)::INT AS surviving_items
        FROM (SELECT *, unnest(items) AS item FROM {table_name})
        LEFT JOIN (SELECT items AS subset FROM itemsets WHERE {frequent_predicate}) f
          ON f.subset = list_filter(items, lambda other: other <> item)
        LEFT JOIN (SELECT DISTINCT k AS size, unnest(items) AS survivor
                   FROM itemsets WHERE {frequent_predicate}) s
          ON s.size = k - 1 AND s.survivor = item
        GROUP BY {key}, k, items
    """


def links_sql(pairs: str, support: int) -> str:
    """Build SQL for ``(a, b, support, jaccard)`` of co-occurring items, in both directions."""
    return f"""
        WITH counted AS MATERIALIZED (
            SELECT *, count(*) OVER (PARTITION BY item) AS n FROM ({members_sql(pairs)})
            QUALIFY n >= {support})
        SELECT x.item AS a, y.item AS b, count(*) AS support,
               count(*) / (x.n + y.n - count(*)) AS jaccard
        FROM counted x JOIN counted y ON x.basket = y.basket AND x.item <> y.item
        GROUP BY x.item, y.item, x.n, y.n HAVING count(*) >= {support}
    """


def completions_sql(reviews: str, time_col: str) -> str:
    """Build SQL for ``(itemset_id, k, basket, completed_at)`` of full watchlist itemset matches."""
    return f"""
        SELECT itemset_id, k, basket, max(first_seen) AS completed_at
        FROM ({WATCHED_ITEMS})
        JOIN (SELECT basket, item, min({time_col}) AS first_seen FROM ({reviews}) GROUP BY ALL)
        USING (item)
        GROUP BY itemset_id, k, basket HAVING count(*) = k
    """
