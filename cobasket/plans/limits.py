"""Size thresholds for choosing between a simple plan and one that splits the work further.

Each is a Spark setting that can be tuned per cluster with ``--conf``. None affects exact results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cobasket.validation import require_at_least


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the session that ``df`` belongs to."""
        return self.in_session(df.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        require_at_least(1, **{self.setting: value})
        return value


# Keys with more rows than this are hot keys, and their rows are split across several tasks.
MAX_ROWS_PER_KEY = Limit("spark.cobasket.maxRowsPerKey", 50_000)

# Baskets with more rows than this are wide, and keep one row per item rather than using an array.
MAX_BASKET_WIDTH = Limit("spark.cobasket.maxBasketWidth", 2048)

# Items with at least this many rows are popular, and their baskets are never collected in one task.
# Rounded down to a power of two.
POPULAR_ITEM_ROWS = Limit("spark.cobasket.popularItemRows", 4096)

# Time or hash buckets with more baskets than this are oversized, and skip the pairwise self-join.
MAX_CROWD_SIZE = Limit("spark.cobasket.maxCrowd", 64)

# Maximum measured size of a table that is broadcast in a join with an exploded DataFrame.
MAX_BROADCAST_BYTES = Limit("spark.cobasket.maxBroadcastBytes", 64 * 2**20)

# Maximum compressed bytes of narrow rows that one task reads from files or a shuffle.
MAX_TASK_BYTES = Limit("spark.cobasket.maxTaskBytes", 16 * 2**20)

# Maximum counters per frequent-items sketch. Pairs that need more are sharded across sketches.
MAX_SKETCH_COUNTERS = Limit("spark.cobasket.maxSketchCounters", 1_000_000)

# Number of key buckets in a new store. If unset, the default is raised to at least one per core.
STORE_BUCKETS = Limit("spark.cobasket.storeBuckets", 16)

# Mining counts all remaining sizes in one pass once that adds at most this many rows per core.
FINISH_ROWS_PER_CORE = Limit("spark.cobasket.finishRowsPerCore", 150_000)
