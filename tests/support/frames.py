"""Helpers for building small test DataFrames and collecting results as Python values."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Eight baskets of one-letter items for which each of the four pruning rules gives a different result.
GOLDEN_BASKETS = {
    f"u{index}": items
    for index, items in enumerate(
        ["bcef", "bcef", "cdef", "cdef", "def", "abc", "aaac", "f"], 1
    )
}

# Synthetic IDs that exercise string-handling edge cases, sorted by code point.
EDGE_CASE_IDS = [
    "",
    " a",
    "-y",
    "009",
    "10",
    "9",
    "B",
    "a",
    "a ",
    "a,b",
    "é",
    "é",
    "Ｚ",
    "𠮷",
]


def frame(spark: SparkSession, values: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_pairs(spark: SparkSession, baskets: Mapping[str, Iterable[str]]) -> DataFrame:
    values = [(basket, item) for basket, items in baskets.items() for item in items]
    return frame(spark, values, "basket string, item string")


def skewed_baskets(seed: int = 0) -> dict[str, list[str]]:
    """Generate baskets with duplicate items, a hot item, and three baskets containing most items."""
    rng = random.Random(seed)
    items = [*EDGE_CASE_IDS, *(f"i{index}" for index in range(8))]
    baskets = {f"u{n}": rng.choices(items, k=rng.randint(1, 4)) for n in range(45)}
    for basket in rng.sample(sorted(baskets), 34):
        baskets[basket].append("hot")
    baskets |= {
        f"fan{n}": ["hot", "warm", "", "9", "𠮷"][: 2 + n % 4] for n in range(20)
    }
    return baskets | {
        basket_id: ["hot", *rng.sample(items, 17)]
        for basket_id in ("", "wide", "wider")
    }


def at_hour(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2023-01-01 00:00 UTC."""
    return datetime(2023, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def plain(value):
    """Recursively convert lists to tuples and Spark's local timestamps to UTC."""
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(plain, df.select(*(columns or ["*"])).collect()))


def collect_as_dict(df: DataFrame, key_column: str, *values: str) -> dict:
    """Map each key to its value or tuple of values, asserting that keys are unique."""
    records = list(rows(df, key_column, *values).elements())
    mapping = {row[0]: row[1] if len(values) == 1 else row[1:] for row in records}
    assert len(mapping) == len(records), f"{key_column} repeats"
    return mapping


def supports(itemsets: DataFrame) -> dict[tuple, int]:
    stats_by_itemset = collect_as_dict(itemsets, "itemset", "k", "support")
    assert all(k == len(itemset) for itemset, (k, _) in stats_by_itemset.items())
    return {itemset: support for itemset, (_, support) in stats_by_itemset.items()}


def read_part_files(directory: Path) -> str:
    """Concatenate the contents of a directory's part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(directory.glob("part-*"))
    ).decode()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
