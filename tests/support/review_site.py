"""A small review-site dataset for tests. All users, businesses and malformed lines are synthetic.

The dataset is just large enough for the default query settings to find itemsets of several sizes.
Each state has its own users, businesses and categories, and a few popular businesses are reviewed
by users from every state.
"""

from __future__ import annotations

import json
import random
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.frames import EDGE_CASE_IDS, at_hour

# State -> (business count, user count, basket size range, categories).
TOWNS = {
    "NV": (330, 64, (65, 72), ["Bars", "Shows", "Hotels"]),
    "AZ": (36, 130, (4, 12), ["Tacos", "Golf"]),
    "nv": (36, 130, (4, 12), ["Noodles", "Tea", "noodles"]),
}
POPULAR_BUSINESSES = {"10": 0.6, "9": 0.35, "": 0.2, "𠮷": 0.1}
# Visit sequences injected for NV users, as (user count, business IDs in visit order).
PLANTED_TRIPS = [
    (56, ["tour-d", "tour-b", "tour-c", "tour-a"]),
    (29, ["crawl-b", "crawl-a"]),
]

MALFORMED_JSON = [
    "",
    "null",
    "[1]",
    '"x"',
    '{"user_id": "", "business_id": "9"',
    "{} {}",
    "{'a': 1}",
]
DIRTY_LINES = [
    "user_id,business_id",
    "",
    "lonely",
    "u2,",
    ",b",
    "u3,shop_id",
    'u4,"q"',
    "u5,a,b",
]


class Review(NamedTuple):
    user_id: str | None
    business_id: str | None
    reviewed_at: datetime | None
    loaded_at: datetime
    stars: int | None


@dataclass(frozen=True)
class ReviewSite:
    reviews: list[Review]
    listings: list[tuple]

    @cached_property
    def baskets(self) -> dict[str, set[str]]:
        return brute_force.group(self.reviews)

    def tables(self) -> dict[str, pa.Table]:
        rng = random.Random(1)
        reviews = _table(self.reviews, *Review._fields)
        businesses = _table(self.listings, "business_id", "state", "categories")
        pair_lines = [f"{user},{business}" for user, business, *_ in self.reviews]
        item_lists = [trip for _, trip in PLANTED_TRIPS] + [
            ["9", "10", "9", None],
            ["10"],
            ["", "10"],
        ]
        item_lists += [
            None,
            [],
            [None],
            ["nowhere", "10"],
            ["10", "9"],
            ["tour-a", "crawl-a", "10"],
        ]
        basket_ids = [None, "", "AZ-user-1", *(f"app-{index}" for index in range(40))]
        brands = [*"ABCDE", "", None]
        parts = [(n, rng.choice(brands), "PROMO" if n % 4 else None) for n in range(60)]
        cities = [["Elko", "Ely", "", None][n % 4] for n in range(len(businesses))]
        edge_case_prices = [
            None,
            0.0,
            -1.0,
            float("nan"),
            float("inf"),
            0.004,
            0.125,
            90_000.0,
        ]
        prices = edge_case_prices + [
            n * 1.01 for n in range(700 - len(edge_case_prices))
        ]
        return {
            "reviews": reviews.append_column(
                "review_id", [[n // 2 for n in range(len(reviews))]]
            ),
            "businesses": businesses.append_column("city", [cities]),
            "pair_lines": _lines_table(
                DIRTY_LINES + [line for line in pair_lines if line.isprintable()]
            ),
            "review_json": _json_lines_table(
                reviews.select(["user_id", "business_id", "stars"]),
                {
                    "user_id": 7,
                    "business_id": 10,
                    "tags": [],
                    "votes": {"user_id": "inner"},
                },
            ),
            "business_json": _json_lines_table(
                businesses,
                {"business_id": "AZ-1", "attributes": {"state": "NV"}, "open": True},
            ),
            "watch_itemsets": _table(
                list(enumerate(item_lists)), "itemset_id", "business_ids"
            ),
            "basket_uploads": _table(
                [(rng.choice(basket_ids), rng.choice(item_lists)) for _ in range(200)],
                "basket_id",
                "business_ids",
            ),
            "part": _table(parts, "p_partkey", "p_brand", "p_type"),
            "orders": _table(
                [(n, n % 50 or None) for n in range(200)], "o_orderkey", "o_custkey"
            ),
            "lineitem": _table(
                [
                    (rng.randrange(230), rng.choice([None, *range(63)]))
                    for _ in range(700)
                ],
                "l_orderkey",
                "l_partkey",
            ).append_column("l_extendedprice", [prices]),
        }


def generate_review_site() -> ReviewSite:
    rng = random.Random(0)
    visits, listings = [], []

    def generate_timestamp() -> datetime:
        return at_hour(rng.randrange(-2 * 8760, 8760))

    for state, (business_count, user_count, size_range, categories) in TOWNS.items():
        businesses = [f"{state}-{index}" for index in range(business_count)]
        listings += [
            (business, state, ", ".join(rng.choices(categories, k=2)))
            for business in businesses
        ]
        for user in (f"{state}-user-{index}" for index in range(user_count)):
            visited = rng.sample(businesses, rng.randint(*size_range))
            visited += [
                business
                for business, prob in POPULAR_BUSINESSES.items()
                if rng.random() < prob
            ]
            visits += [(user, business, generate_timestamp()) for business in visited]
    for year_offset, (user_count, stops) in enumerate(PLANTED_TRIPS):
        listings += [(stop, "NV", " Tours ,,") for stop in stops]
        for user in range(user_count):
            start_hour = 24 * user - 8760 * year_offset
            visits += [
                (f"NV-user-{user}", stop, at_hour(start_hour + n))
                for n, stop in enumerate(stops)
            ]
    visits += [("twin", *visit) for user, *visit in visits if user == "NV-user-0"]
    visits += [
        (user_id, rng.choice(EDGE_CASE_IDS), at_hour(0))
        for user_id in [*EDGE_CASE_IDS, 'q"\\', "a\nb", "x_id"] * 2
    ]
    visits += [
        (None, "10", at_hour(1)),
        ("AZ-user-1", None, at_hour(2)),
        ("AZ-user-1", "undated", None),
    ]
    visits += [
        (user, business, generate_timestamp())
        for user, business, _ in rng.sample(visits, 150)
    ]

    listings += [(business, "NV", "Sights") for business in POPULAR_BUSINESSES] * 2
    listings += [
        ("9", "AZ", None),
        ("a", None, ""),
        (None, "NV", "Bars"),
        ("B", "", "Tea"),
    ]

    def make_review(
        user: str | None, business: str | None, reviewed_at: datetime | None
    ) -> Review:
        delay = timedelta(hours=rng.choice([-3, 20, 20, 20, 168, 169, 900]))
        return Review(
            user,
            business,
            reviewed_at,
            (reviewed_at or at_hour(0)) + delay,
            rng.choice([None, 2, 4, 5, 5]),
        )

    reviews = [make_review(*visit) for visit in visits]
    reviews += rng.sample(reviews, 100)
    rng.shuffle(reviews)
    return ReviewSite(reviews, listings)


def write(tables: dict[str, pa.Table], output_dir: Path) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _table(records: list[tuple], *columns: str) -> pa.Table:
    return pa.table(
        dict(zip(columns, map(list, zip(*records, strict=True)), strict=True))
    )


def _lines_table(lines: list[str]) -> pa.Table:
    return _table(
        [(3 * index, line) for index, line in enumerate(lines)], "line_id", "line"
    )


def _json_lines_table(records: pa.Table, edge_case_record: dict) -> pa.Table:
    return _lines_table(
        [*MALFORMED_JSON, *map(json.dumps, [*records.to_pylist(), edge_case_record])]
    )
