"""Joins between reviews and the business directory, which may list a business more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    split,
    trim,
    when,
)

from cobasket.plans.scratch import materialize
from cobasket.plans.skew import skew_aware_join


def _has_both_ids() -> Column:
    return col("user_id").isNotNull() & col("business_id").isNotNull()


def get_businesses_in_state(businesses: DataFrame, state: str) -> DataFrame:
    """Materialize the distinct ``business_id`` values whose state exactly matches ``state``."""
    return materialize(
        businesses.filter(col("state") == state).select("business_id").distinct()
    )


def filter_reviews_by_business(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return reviews that have both ids and a match in ``businesses``, preserving duplicates."""
    matched = skew_aware_join(
        reviews.filter(_has_both_ids()), businesses, "business_id", "left_semi"
    )
    return matched.select(*reviews.columns)


def audit_extraction(
    reviews: DataFrame, businesses: DataFrame, state: str
) -> DataFrame:
    """Return ``(outcome, review_rows, user_count, business_count)`` for extracting ``state``.

    The outcome is either ``kept`` or the reason the review was excluded: ``null_id``,
    ``other_state`` or ``unknown_business``.
    """
    in_state = bool_or(col("state").eqNullSafe(state)).alias("in_state")
    directory = materialize(businesses.groupBy("business_id").agg(in_state))
    outcome = (
        when(~_has_both_ids(), "null_id")
        .when(col("in_state"), "kept")
        .when(~col("in_state"), "other_state")
        .otherwise("unknown_business")
    )
    ids = reviews.select("user_id", "business_id")
    # Reviews with a null id need no lookup, and null join keys would all land in one partition.
    joined = skew_aware_join(
        ids.filter(_has_both_ids()), directory, "business_id", "left"
    )
    return (
        joined.unionByName(ids.filter(~_has_both_ids()), allowMissingColumns=True)
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("review_rows"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("business_id").alias("business_count"),
        )
    )


def with_states(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per pair and distinct ``state`` in which its item, a business, is listed."""
    return _join_labels(pairs, businesses.selectExpr("business_id AS item", "state"))


def with_categories(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per pair and distinct ``category`` in its business's comma-separated lists."""
    return _join_labels(pairs, _explode_categories(businesses))


def with_attributes(pairs: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return one row per pair and state, city or category ``attribute``, such as ``city=Elko``."""
    locations = businesses.selectExpr(
        "business_id AS item",
        "explode(array('state=' || state, 'city=' || city)) AS attribute",
    )
    categories = _explode_categories(businesses).selectExpr(
        "item", "'category=' || category"
    )
    return _join_labels(pairs, locations.union(categories))


def _explode_categories(businesses: DataFrame) -> DataFrame:
    return (
        businesses.select(
            "business_id", explode(split("categories", ",")).alias("label")
        )
        .select(col("business_id").alias("item"), trim("label").alias("category"))
        .filter(col("category") != "")
    )


def _join_labels(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return skew_aware_join(pairs, materialize(labels.dropna().distinct()), "item")
