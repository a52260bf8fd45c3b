"""SparkSession builders tuned for this library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive query execution (AQE) sizes shuffle partitions and splits skewed join partitions.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}

# Most stages are short in local mode, so minimize per-task overhead and parallelize even small
# inputs across all cores.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_session(app_name: str = "cobasket") -> SparkSession:
    """Get or create a session for ``spark-submit``, which supplies the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=CLUSTER_SETTINGS)
        .getOrCreate()
    )


def local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("cobasket")
        .config(map=CLUSTER_SETTINGS | LOCAL_SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .getOrCreate()
    )
