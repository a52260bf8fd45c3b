"""Boundary-case tests for trip sessionization, time windows and sequence mining."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, pairwise

from cobasket.operators import temporal
from tests.support import brute_force
from tests.support.frames import at_hour, frame, collect_as_dict, rows

HOURS_PER_YEAR = 8760


def make_timed_pairs(spark, visits):
    records = [(basket, item, at_hour(hour)) for basket, item, hour in visits]
    return frame(spark, records, "basket string, item string, time timestamp")


def test_trip_ends_only_when_inactivity_exceeds_gap(spark, limits):
    rng, gap = random.Random(0), timedelta(hours=48)
    visits = [("edge", "a", hour) for hour in (0, 0, 48, 96.001)]
    visits += [
        ("busy", "b", 16 * rng.randrange(100) - 60 * HOURS_PER_YEAR) for _ in range(40)
    ]
    trips = brute_force.trips(
        [(user, item, at_hour(hour)) for user, item, hour in visits], gap
    )
    assert rows(
        temporal.assign_trips(make_timed_pairs(spark, visits), "time", gap)
    ) == Counter(
        (user, item, at_hour(hour), start)
        for user, item, hour in visits
        for basket, start, end, _ in trips
        if basket == user and start <= at_hour(hour) <= end
    )


def test_latest_values_breaks_timestamp_ties_by_highest_value(spark):
    ratings = [
        ("u", "a", at_hour(0), 5),
        ("u", "a", at_hour(1), 2),
        ("u", "a", at_hour(1), 3),
    ]
    pairs_df = frame(
        spark, ratings, "basket string, item string, time timestamp, stars int"
    )
    assert rows(temporal.latest_values(pairs_df, "time", "stars")) == Counter(
        [("u", "a", 3)]
    )


def test_rolling_windows_align_to_utc_quarters_and_drop_expired_visits(spark):
    pairs_df = make_timed_pairs(
        spark, [("u", "a", -1), ("u", "b", 0), ("u", "c", HOURS_PER_YEAR - 1)]
    )
    result_df = temporal.rolling_itemsets(pairs_df, "time", min_support=1, quarters=4)
    assert rows(result_df, "quarter_start", "itemset") == Counter(
        (start, tuple(itemset))
        for start, itemsets in [
            (date(2022, 10, 1), ["a"]),
            (date(2023, 1, 1), ["a", "b", "ab"]),
            (date(2023, 10, 1), ["b", "c", "bc"]),
        ]
        for itemset in itemsets
    )


def test_compare_years_reports_exact_supports_below_threshold(spark):
    visits = [(user, item, -1) for user in "uv" for item in ("gone", "kept")]
    visits += [(user, item, 0) for user in "uv" for item in ("new", "kept")]
    visits += [("u", "gone", 5), ("w", "new", HOURS_PER_YEAR)]
    trends_df = temporal.compare_years(
        make_timed_pairs(spark, visits), "time", 2022, 2023, 2
    )
    assert collect_as_dict(
        trends_df, "itemset", "support_before", "support_after", "trend"
    ) == {
        ("gone",): (2, 1, "gone"),
        ("kept",): (2, 2, "kept"),
        ("new",): (0, 2, "new"),
        ("gone", "kept"): (2, 1, "gone"),
        ("kept", "new"): (0, 2, "new"),
    }


def test_sequences_use_first_visits_and_strictly_increasing_timestamps(spark):
    visits = [("c", 0), ("a", 1), ("b", 1), ("d", 2), ("c", 3)]
    pairs_df = make_timed_pairs(
        spark, [(user, *visit) for user in "uv" for visit in visits]
    )
    routes = collect_as_dict(
        temporal.first_visit_sequences(pairs_df, "time", 2), "route", "support"
    )
    assert routes == dict.fromkeys(map(tuple, "ca cb cd ad bd cad cbd".split()), 2)


def expected_sequences(times, min_support, max_length):
    route_counts = Counter(
        route
        for visits in times.values()
        for length in range(2, max_length + 1)
        for route in combinations(sorted(visits, key=visits.get), length)
        if all(visits[first] < visits[second] for first, second in pairwise(route))
    )
    return {
        route: support
        for route, support in route_counts.items()
        if support >= min_support
    }


def mine_sequences(spark, times, min_support):
    df = make_timed_pairs(
        spark,
        [(user, *visit) for user, visits in times.items() for visit in visits.items()],
    )
    return collect_as_dict(
        temporal.first_visit_sequences(df, "time", min_support), "route", "support"
    )


def test_sequences_match_brute_force(spark, limits):
    rng = random.Random(0)
    times = {
        f"u{user}": {item: n + rng.randrange(9) for n, item in enumerate("abcdefghi")}
        for user in range(12)
    }
    assert mine_sequences(spark, times, 7) == expected_sequences(times, 7, 9)


def test_sequences_handle_baskets_with_one_item_of_a_frequent_pair(spark):
    times = {"u": {"a": 0, "b": 1}, "v": {"a": 0, "b": 1}, "w": {"a": 0}, "x": {"b": 0}}
    assert mine_sequences(spark, times, 2) == {("a", "b"): 2}


def test_many_randomly_ordered_shared_items_yield_few_sequences(spark):
    rng = random.Random(0)
    items = [f"i{n}" for n in range(40)]
    times = {
        f"u{n}": dict(zip(rng.sample(items, 40), range(40), strict=True))
        for n in range(50)
    }
    assert mine_sequences(spark, times, 25) == expected_sequences(times, 25, 3)
