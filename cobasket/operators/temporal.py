"""Temporal analysis of baskets and itemsets. Input pairs need a non-null timestamp column."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from cobasket.functions.utc import to_microseconds, period_start, time_bucket, utc_date
from cobasket.operators.candidates import mine_each_chunk
from cobasket.operators.containment import find_containing_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.limits import MAX_BASKET_WIDTH
from cobasket.plans.partitioning import collect_by
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.skew import find_keys_above, split_hot_keys
from cobasket.validation import require_at_least


def sessionize_spans(
    spans: DataFrame, gap: timedelta, *partition_cols: str
) -> DataFrame:
    """Add ``trip``, the session start time, to ``(basket, started_at, ended_at)`` rows.

    A new session begins when a span starts more than ``gap`` after all earlier spans have ended.
    Each basket is sorted in a single task, so callers must bound its row count. Input already
    partitioned by ``partition_cols`` is not reshuffled. Those columns must be functionally
    dependent on the basket.
    """
    window = Window.partitionBy("basket", *partition_cols).orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    within_gap = unix_micros("started_at") - unix_micros(prev_end) <= to_microseconds(
        gap
    )
    with_starts = spans.withColumn(
        "trip", when(within_gap, None).otherwise(col("started_at"))
    )
    return with_starts.withColumn("trip", F.max("trip").over(window))


def assign_trips(pairs: DataFrame, time_col: str, gap: timedelta) -> DataFrame:
    """Add ``trip``, each row's session start time. Inactivity longer than ``gap`` ends a session.

    Hot baskets are pre-aggregated to one span per time bucket of width ``gap``, so no task has to
    sort all of their rows. This is safe because rows in one bucket always share a session.
    """
    require_at_least(1, gap=to_microseconds(gap))
    columns = [*pairs.columns, "trip"]

    def sessionize_rows(df: DataFrame) -> DataFrame:
        spans = df.withColumns({"started_at": col(time_col), "ended_at": col(time_col)})
        return sessionize_spans(spans, gap).select(columns)

    regular_df, hot_df = split_hot_keys(pairs, ["basket"])
    if hot_df is None:
        return sessionize_rows(regular_df)
    bucketed = hot_df.withColumn("cell", time_bucket(time_col, gap))
    bucket_spans = bucketed.groupBy("basket", "cell").agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")
    )
    hot_trips = bucketed.join(
        materialize(sessionize_spans(bucket_spans, gap)), ["basket", "cell"]
    )
    return sessionize_rows(regular_df).unionByName(hot_trips.select(columns))


def latest_values(pairs: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Return the latest ``value_col`` per ``(basket, item)``, breaking ties by highest value."""
    latest = F.max(struct(time_col, value_col))[value_col]
    return pairs.groupBy("basket", "item").agg(latest.alias(value_col))


def rolling_itemsets(
    pairs: DataFrame, time_col: str, min_support: int, quarters: int
) -> DataFrame:
    """Mine frequent itemsets over rolling windows of the trailing ``quarters`` quarters.

    Returns ``(quarter_start, k, itemset, support)``. One window ends at each UTC quarter that has
    data. All windows are mined in the same passes.
    """
    require_at_least(1, quarters=quarters)
    quarter = period_start(time_col, "quarter").alias("quarter")
    month_offsets = explode(lit([-3 * lag for lag in range(quarters)])).alias("months")
    windows = materialize(
        pairs.select(quarter.alias("quarter_start"))
        .distinct()
        .select("quarter_start", month_offsets)
        .select("quarter_start", add_months("quarter_start", "months").alias("quarter"))
    )
    windowed = pairs.select("basket", "item", quarter).join(windows, "quarter")
    return frequent_itemsets(windowed, min_support, by=["quarter_start"])


def compare_years(
    pairs: DataFrame, time_col: str, before: int, after: int, min_support: int
) -> DataFrame:
    """Compare the frequent itemsets of two UTC years.

    Returns ``(k, itemset, support_before, support_after, trend)``. ``trend`` is ``new`` if the
    itemset meets ``min_support`` only in ``after``, ``gone`` if only in ``before``, and ``kept``
    if in both.
    """
    require_at_least(before + 1, after=after)
    yearly = (
        pairs.withColumn("chunk", F.year(utc_date(time_col)))
        .filter(col("chunk").isin(before, after))
        .select(struct("chunk", "basket").alias("basket"), "item", "chunk")
    )
    prev, curr = (
        try_element_at("chunk_supports", lit(year)) for year in (before, after)
    )
    return mine_each_chunk(yearly, min_support, 2).select(
        "k",
        "itemset",
        coalesce(prev, col("support") - curr).alias("support_before"),
        coalesce(curr, col("support") - prev).alias("support_after"),
        when(prev.isNull(), "new")
        .when(curr.isNull(), "gone")
        .otherwise("kept")
        .alias("trend"),
    )


def monthly_support(pairs: DataFrame, time_col: str, itemsets: DataFrame) -> DataFrame:
    """Compute each itemset's cumulative support for the months in which it increased.

    Returns ``(itemset, month_start, new_baskets, support)``.
    """
    cumulative_window = Window.partitionBy("itemset").orderBy("month_start")
    return (
        find_containing_baskets(pairs, itemsets, time_col)
        .groupBy("itemset", period_start("completed_at", "month").alias("month_start"))
        .agg(count("*").alias("new_baskets"))
        .withColumn("support", F.sum("new_baskets").over(cumulative_window))
    )


def first_visit_sequences(
    pairs: DataFrame, time_col: str, min_support: int
) -> DataFrame:
    """Mine frequent sequences of two or more items, ordered by first occurrence in each basket.

    Returns ``(k, route, support)``. Items with equal timestamps do not form a sequence. Only
    frequent sequences are extended, one item at a time, so items that co-occur in many baskets but
    in different orders add little cost.
    """
    item_pairs = materialize(
        frequent_itemsets(pairs, min_support, min_size=2, max_size=2)
    )
    route = sort_array(arrays_zip("first_seen", "itemset"))["itemset"].alias("route")
    ordered = find_containing_baskets(pairs, item_pairs, time_col).filter(
        "first_seen[0] <> first_seen[1]"
    )
    sequences = materialize(ordered.select("basket", route))
    results = []
    while True:
        frequent = snapshot(find_keys_above(sequences, ["route"], min_support - 1))
        results.append(frequent.frame)
        if frequent.rows < 2:
            routes = reduce(DataFrame.union, results)
            return routes.selectExpr(
                "size(route) AS k", "route", "row_count AS support"
            )
        pruned = materialize(sequences.join(frequent.frame, "route", "left_semi"))
        sequences = _extend_sequences(pruned, min_support)


def _extend_sequences(sequences: DataFrame, min_support: int) -> DataFrame:
    """Extend ``(basket, route)`` sequences by one item, keeping all occurrences of frequent ones.

    A basket contains a sequence if and only if it contains both the subsequence without the first
    item and the subsequence without the last item.
    """
    endpoints = sequences.selectExpr(
        "basket",
        """stack(2, slice(route, 2, size(route)), false, route[0],
                    slice(route, 1, size(route) - 1), true, element_at(route, -1)
           ) AS (middle, is_last, stop)""",
    )
    keys = ["middle", "basket"]
    is_wide = col("widest") > MAX_BASKET_WIDTH.of(endpoints)
    stats = snapshot(
        endpoints.groupBy(*keys)
        .agg(count("*").alias("ends"), count_if("is_last").alias("lasts"))
        .groupBy("middle")
        .agg(
            expr("max(ends) AS widest"),
            expr("sum(ends + lasts * (ends - lasts)) AS work"),
        ),
        wide=count_if(is_wide),
        work=zeroifnull(F.sum(when(~is_wide, col("work")))),
    )
    wide_keys = stats.frame.filter(is_wide)
    regular_df = (
        endpoints.join(wide_keys, "middle", "left_anti")
        if stats.metrics["wide"]
        else endpoints
    )
    first_items = expr("collect_list(if(is_last, NULL, stop)) AS firsts")
    last_items = expr("collect_list(if(is_last, stop, NULL)) AS lasts")
    extended = (
        collect_by(
            regular_df, keys, first_items, last_items, rows=stats.metrics["work"]
        )
        .withColumn("first_stop", explode("firsts"))
        .withColumn("last_stop", explode("lasts"))
        .selectExpr(
            "basket", "array(first_stop) || middle || array(last_stop) AS route"
        )
    )
    if not stats.metrics["wide"]:
        return extended

    # When a basket has too many endpoints for a cross product, mine the frequent pairs instead.
    wide_df = endpoints.join(wide_keys, "middle", "left_semi")
    basket_items = materialize(
        wide_df.select(
            struct(*keys).alias("basket"), expr("(is_last, middle, stop) AS item")
        )
    )
    item_pairs = frequent_itemsets(basket_items, min_support, min_size=2, max_size=2)
    endpoint_pairs = materialize(
        item_pairs.filter("itemset[0].is_last <> itemset[1].is_last")
    )
    route = "array(itemset[0].stop) || basket.middle || array(itemset[1].stop)"
    return extended.union(
        find_containing_baskets(basket_items, endpoint_pairs).selectExpr(
            "basket.basket", route
        )
    )
