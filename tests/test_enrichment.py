"""Tests for enriched itemsets when many cases share the same items."""

from collections import Counter

from cobasket.operators.value import enriched_itemsets
from cobasket.queries.value import low_rating_patterns
from tests.support import brute_force
from tests.support.frames import at_hour, frame, collect_as_dict, make_pairs, rows
from tests.support.work import record_stored_rows


def test_counts_multiple_cases_per_basket(spark, limits):
    baskets = {
        "long": "abcdefghijklmnopqr",
        "x": "abcc",
        "twin": "abc",
        "y": "bd",
        "none": "",
    }
    cases = [("long", True), ("x", True), ("x", False), ("twin", True), ("none", False)]
    cases += [("y", False)] * 3
    items_by_case = {
        case_id: baskets[basket] for case_id, (basket, _) in enumerate(cases)
    }
    common_items = {
        case_id: set(items) & set("abcd") for case_id, items in items_by_case.items()
    }
    expected = {
        itemset: (
            support,
            sum(
                cases[n][1]
                for n in brute_force.baskets_containing(common_items, itemset)
            ),
        )
        for itemset, support in brute_force.frequent(common_items, 3).items()
    }
    outcomes = frame(spark, cases, "basket string, is_flagged boolean")
    result = enriched_itemsets(make_pairs(spark, baskets), outcomes, 3, 0.1)
    assert collect_as_dict(result, "itemset", "support", "flagged") == expected


def test_attributes_are_not_materialized_per_review(spark, tmp_path, monkeypatch):
    reviews = [
        (n, "u", "ab"[n % 2], 1 + 4 * (n % 2), at_hour(1) if n % 2 else None)
        for n in range(200)
    ]
    schema = "review_id long, user_id string, business_id string, stars int, reviewed_at timestamp"
    frame(spark, reviews, schema).write.parquet(str(tmp_path / "reviews.parquet"))
    schema = "business_id string, state string, city string, categories string"
    listings = frame(
        spark, [("a", "NV", None, "Bars"), ("b", "NV", "Elko", "Gyms")], schema
    )
    listings.write.parquet(str(tmp_path / "businesses.parquet"))

    stored_row_counts = record_stored_rows(monkeypatch)
    assert rows(low_rating_patterns(spark, str(tmp_path))) == Counter(
        [
            (1, "category=Bars", 100, 100, 2.0),
            (2, "category=Bars,state=NV", 100, 100, 2.0),
        ]
    )
    assert max(stored_row_counts) <= len(reviews)
