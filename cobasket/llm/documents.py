"""Column expressions and materialization helpers shared by the document operators."""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cobasket.plans.scratch import Snapshot, snapshot

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def row_key() -> Column:
    """Return a join key that identifies a row even when ids are null or duplicated.

    Rows with the same id and text share a key, which is safe because their results are identical.
    """
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash")).alias(
        "row_key"
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def min_count_for_share(size: Column, fraction: float) -> Column:
    """Return ``ceil(size * fraction)``, using decimal arithmetic to avoid rounding errors."""
    return ceil(size * lit(Decimal(str(fraction)))).cast("long")


def store(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize an intermediate result to shared storage with shuffle file cleanup enabled.

    Spark otherwise keeps shuffle files until garbage collection, so a multi-step job would need
    local disk for all its shuffles at once. An explicit session setting is left unchanged.
    """
    conf = frame.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return snapshot(frame, **metrics)
    conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return snapshot(frame, **metrics)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)
