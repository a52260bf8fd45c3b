"""Small test cases with hand-calculated expected results."""

from collections import Counter
from datetime import date
from math import log

import pytest

from cobasket.operators import exploration, rules, temporal
from cobasket.operators.listings import audit_extraction
from tests.support.frames import at_hour, frame, collect_as_dict, make_pairs, rows


def make_repeated_baskets(spark, **counts):
    """Build basket-item pairs from counts, e.g. ``ab=2`` creates two baskets with items a and b."""
    return make_pairs(
        spark, {f"{items}{n}": items for items in counts for n in range(counts[items])}
    )


def test_productive_rule_improvement_threshold_is_inclusive(spark):
    # a -> b has confidence 60 / 100, exactly five percentage points above its base rate of 110 / 200.
    # b -> a has confidence 60 / 110, less than five points above its base rate of 100 / 200.
    result_df = rules.productive_rules(
        make_repeated_baskets(spark, ab=60, a=40, b=50, c=50), 50, 0.5, 0.05
    )
    assert list(rows(result_df)) == [(("a",), "b", 60, 0.6, pytest.approx(0.05))]


def test_anchor_share_is_relative_to_anchor_support(spark):
    pairs_df = make_repeated_baskets(spark, mab=2, ma=1, m=2, ab=1)
    result_df = exploration.anchored_itemsets(
        pairs_df, exploration.most_popular_item(pairs_df), 2
    )
    assert collect_as_dict(result_df, "itemset", "support", "anchor_share") == {
        ("a", "m"): (3, 0.6),
        ("b", "m"): (2, 0.4),
        ("a", "b", "m"): (2, 0.4),
    }


def test_sweep_uses_exclusive_basket_size_and_inclusive_support_thresholds(spark):
    result_df = exploration.threshold_sweep(
        make_repeated_baskets(spark, abc=2, ab=1, a=1), [0, 2], [2, 3]
    )
    assert rows(result_df) == Counter(
        [
            (0, 2, 1, 3, 4),
            (0, 2, 2, 3, 3),
            (0, 2, 3, 1, 2),
            (0, 3, 1, 2, 4),
            (0, 3, 2, 1, 3),
        ]
        + [(2, 2, 1, 3, 2), (2, 2, 2, 3, 2), (2, 2, 3, 1, 2)]
    )


def test_extraction_audit_accounts_for_every_review(spark):
    visits = [("u", "both"), ("u", "both"), ("", "both"), ("u", "az"), ("v", "nowhere")]
    visits += [("u", "unlisted"), (None, "both"), ("u", None)]
    listings = [
        ("both", "NV"),
        ("both", "AZ"),
        ("az", "AZ"),
        ("nowhere", None),
        (None, "NV"),
    ]
    reviews_df = frame(spark, visits, "user_id string, business_id string")
    businesses_df = frame(spark, listings, "business_id string, state string")
    assert set(rows(audit_extraction(reviews_df, businesses_df, "NV"))) == {
        ("kept", 3, 2, 1),
        ("other_state", 2, 2, 2),
        ("unknown_business", 1, 1, 1),
        ("null_id", 2, 1, 1),
    }


def test_monthly_support_counts_basket_from_first_month_with_complete_itemset(spark):
    # Hour 744 is February 1, 00:00 UTC.
    visits = [
        ("u", "a", -1),
        ("u", "b", 743),
        ("u", "a", 2000),
        ("v", "b", 0),
        ("v", "a", 744),
    ]
    visits += [("w", "a", 744), ("w", "b", 745), ("x", "a", 0)]
    records = [(user, item, at_hour(hour)) for user, item, hour in visits]
    pairs_df = frame(spark, records, "basket string, item string, time timestamp")
    watchlist_df = frame(spark, [(["a", "b"],)], "itemset array<string>")
    result_df = temporal.monthly_support(pairs_df, "time", watchlist_df)
    assert collect_as_dict(result_df, "month_start", "new_baskets", "support") == {
        date(2023, 1, 1): (1, 1),
        date(2023, 2, 1): (2, 3),
    }
