"""Helpers for comparing a Spark query with its reference SQL, executed in DuckDB."""

from __future__ import annotations

from collections import Counter
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cobasket.plans.concurrency import run_concurrently
from cobasket.queries.catalog import Query


def assert_matches_sql(
    spark: SparkSession, query: Query, sql: str, *folders: str
) -> list[int]:
    """Assert that schemas and rows match for each input folder, and return the row counts."""
    results = run_concurrently(
        spark, *(partial(_run_spark, spark, query, folder) for folder in folders)
    )
    for folder, result in zip(folders, results, strict=True):
        expected = _run_sql(sql, folder)
        assert _column_types(result) == _column_types(expected), folder
        (rows, floats), (expected_rows, expected_floats) = _comparable_values(
            result
        ), _comparable_values(expected)
        assert rows == expected_rows, folder
        assert floats == pytest.approx(expected_floats, rel=1e-9), folder
    return [len(result) for result in results]


def _run_spark(spark: SparkSession, query: Query, folder: str) -> pa.Table:
    return query(spark, str(folder)).toArrow()


def _run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _comparable_values(table: pa.Table) -> tuple[Counter, list[float]]:
    """Return the multiset of rows with floats masked, and the floats ordered by masked row."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(... if isinstance(value, float) else value for value in row)

    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    rows = list(zip(*(column.to_pylist() for column in columns), strict=True))
    rows.sort(key=lambda row: repr(mask_floats(row)))
    floats = [value for row in rows for value in row if isinstance(value, float)]
    return Counter(map(mask_floats, rows)), floats
