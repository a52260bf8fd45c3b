"""Session settings that scale the task count, rather than the task size, with the input."""

from __future__ import annotations

import re
from itertools import accumulate
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cobasket.filesystem import get_size_bytes
from cobasket.plans.limits import MAX_TASK_BYTES
from cobasket.plans.partitioning import shuffle_partition_count, task_count

_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)

# AQE coalesces partitions but does not split them for aggregations, so the initial partition
# count is sized for this multiple of the input.
_SHUFFLE_HEADROOM = 6

# Estimated shuffle size of a row of IDs, assuming poor compression.
_ROW_BYTES = 32


def configure_task_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Cap task sizes for processing ``input_bytes`` of narrow rows.

    Spark sizes tasks in compressed bytes, but a row of IDs takes at least ten times as much memory
    in a hash table or a sort. Hot-key rows compress best, so a join would otherwise sort millions
    of them in one task before the partition was detected as skewed.

    Size limits are only lowered, and the shuffle partition count is only raised. The settings
    persist in the session because results are evaluated lazily, after the call that builds the plan
    has returned.
    """
    max_task_bytes = MAX_TASK_BYTES.in_session(spark)
    if input_bytes <= max_task_bytes:
        return
    for setting in _TASK_SIZE_SETTINGS:
        spark.conf.set(
            setting, min(max_task_bytes, _parse_bytes(spark.conf.get(setting)))
        )
    num_partitions = ceil(_SHUFFLE_HEADROOM * input_bytes / max_task_bytes)
    if num_partitions > shuffle_partition_count(spark):
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )


def sort_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for sorting ``rows`` narrow rows, regardless of compression ratio."""
    return max(
        task_count(spark, rows),
        ceil(rows * _ROW_BYTES / MAX_TASK_BYTES.in_session(spark)),
    )


def is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table is small enough for Spark to broadcast without a hint."""
    spark = table.sparkSession
    files = table.inputFiles()
    threshold = _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    cumulative_bytes = accumulate(
        get_size_bytes(spark, unquote(file)) for file in files
    )
    return bool(files) and all(total <= threshold for total in cumulative_bytes)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
