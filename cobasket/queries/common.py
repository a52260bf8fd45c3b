"""Input loaders, default settings and output formatting shared by the queries."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cobasket.filesystem import child, get_size_bytes
from cobasket.functions.itemsets import join_with_commas
from cobasket.operators.baskets import as_pairs, pairs_from_lists
from cobasket.operators.candidates import candidate_threshold
from cobasket.operators.containment import normalize_itemsets
from cobasket.plans.scratch import scratch_path
from cobasket.plans.sizing import configure_task_sizes

STATE = "NV"
SIZE_FILTER = 70
SUPPORT = 50
CHUNKS = 2
CANDIDATE_SUPPORT = candidate_threshold(SUPPORT, CHUNKS)
# Minimum support for queries whose baskets cover only part of a user's history.
LOW_SUPPORT = 20
TRIP_GAP = timedelta(hours=48)
# Rows loaded before this time are a model's training data or a store's initial load.
CUTOFF = datetime(2023, 7, 1, tzinfo=UTC)

# Tables with many narrow rows.
_FACT_TABLES = ("reviews", "lineitem")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Reading a fact table also configures the session's task sizes."""
    path = child(data_dir, f"{name}.parquet")
    if name in _FACT_TABLES:
        configure_task_sizes(spark, get_size_bytes(spark, path))
    return spark.read.parquet(path)


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir`` if given, or a temporary scratch path."""
    return scratch_path(spark, name) if output_dir is None else child(output_dir, name)


def user_pairs(spark: SparkSession, data_dir: str, *others: str) -> DataFrame:
    """Load reviews as pairs, with users as baskets and businesses as items."""
    return as_pairs(
        table(spark, data_dir, "reviews"), "user_id", "business_id", *others
    )


def business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews as pairs, with businesses as baskets and users as items."""
    return as_pairs(table(spark, data_dir, "reviews"), "business_id", "user_id")


def load_uploaded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit lists uploaded by an app and explode them into pairs."""
    return pairs_from_lists(
        table(spark, data_dir, "basket_uploads"), "basket_id", "business_ids"
    )


def split_pairs_at_cutoff(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split user pairs into those loaded before ``CUTOFF`` and those loaded at or after it."""
    pairs = user_pairs(spark, data_dir, "loaded_at")
    is_before_cutoff = col("loaded_at") < CUTOFF
    return pairs.filter(is_before_cutoff), pairs.filter(~is_before_cutoff)


def load_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analysts' watchlist of business itemsets as ``(itemset_id, k, itemset)``."""
    return normalize_itemsets(
        table(spark, data_dir, "watch_itemsets"), "itemset_id", "business_ids"
    )


def stringify_array(frame: DataFrame, column: str = "itemset") -> DataFrame:
    """Convert an array column of ids to a comma-separated string."""
    return frame.withColumn(column, join_with_commas(column))
