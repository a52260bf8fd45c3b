"""Partition counts for steps whose cost Spark cannot estimate from the input size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

# Target output rows per task: enough to justify scheduling overhead, yet cheap to retry.
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

# Beyond this many tasks per core, spilling is cheaper than shuffling many small blocks.
MAX_TASKS_PER_CORE = 16


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, generated_rows: float) -> int:
    """Return the number of tasks for a step that will produce ``generated_rows`` rows."""
    rows = int(generated_rows)
    cores = core_count(spark)
    target_tasks = max(
        1, min(cores, rows // MIN_ROWS_PER_TASK), rows // MAX_ROWS_PER_TASK
    )
    return min(
        target_tasks, max(shuffle_partition_count(spark), MAX_TASKS_PER_CORE * cores)
    )


def repartition_for_explode(
    table: DataFrame, generated_rows: float, *keys: str
) -> DataFrame:
    """Partition a materialized table for an ``explode`` producing ``generated_rows`` rows."""
    spark = table.sparkSession
    num_tasks = task_count(spark, generated_rows)
    if num_tasks <= core_count(spark) and num_tasks <= 2 * len(table.inputFiles()):
        return table
    return table.repartition(num_tasks, *keys)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` with the full shuffle partition count, without AQE coalescing."""
    return df.repartition(shuffle_partition_count(df.sparkSession), *keys)


def collect_by(
    df: DataFrame, keys: list[str], *aggregates: Column, rows: float | None = None
) -> DataFrame:
    """Group by ``keys`` and apply collection aggregates such as ``collect_list``.

    Returns ``(*keys, *aggregates)``. Group sizes must be bounded. Partial aggregation would not
    reduce the data, so ``df`` is shuffled first, with the partition count derived from ``rows`` if
    given. Spark then sorts by key, and a leading hash column lets it compare longs.
    """
    count_args = [] if rows is None else [task_count(df.sparkSession, rows)]
    grouped = df.repartition(*count_args, *keys).groupBy(
        xxhash64(*keys).alias("_hash"), *keys
    )
    return grouped.agg(*aggregates).drop("_hash")
