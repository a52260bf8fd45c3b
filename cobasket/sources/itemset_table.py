"""Mining results as a Parquet table, partitioned by ``section`` and ``k``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cobasket.filesystem import child
from cobasket.plans.concurrency import run_concurrently

# The two result sections, in report order.
CANDIDATES = "Candidates"
FREQUENT = "Frequent Itemsets"
SECTIONS = (CANDIDATES, FREQUENT)


def to_sections(candidates: DataFrame) -> DataFrame:
    """Return ``(section, k, itemset, support)``, with ``frequent`` candidates in both sections."""
    sections = when(col("frequent"), lit(list(SECTIONS))).otherwise(lit([CANDIDATES]))
    return candidates.select(
        explode(sections).alias("section"), "k", "itemset", "support"
    )


def section_totals(sections: DataFrame) -> DataFrame:
    """Count distinct itemset sizes and rows per section, including empty sections.

    Returns ``(section, levels, itemsets)``.
    """

    def aggregate_section(section: str) -> Column:
        size = when(col("section") == section, col("k"))
        return struct(
            lit(section).alias("section"),
            F.size(collect_set(size)).alias("levels"),
            count(size).alias("itemsets"),
        )

    return sections.agg(
        array(*map(aggregate_section, SECTIONS)).alias("totals")
    ).select(inline("totals"))


def write_itemsets(sections: DataFrame, path: str) -> None:
    """Overwrite the entire table, removing partitions absent from the new result."""
    writer = sections.write.partitionBy("section", "k").option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(str(path), mode="overwrite")


def overwrite_level(sections: DataFrame, path: str, size: int) -> None:
    """Overwrite both sections' partitions for one itemset size, leaving other sizes unchanged."""

    def write_section(section: str) -> None:
        df = sections.filter(col("section") == section).select("itemset", "support")
        df.write.parquet(
            child(path, f"section={section}", f"k={size}"), mode="overwrite"
        )

    run_concurrently(
        sections.sparkSession,
        *(partial(write_section, section) for section in SECTIONS),
    )


def read_itemsets(
    spark: SparkSession, path: str, item_type: str = "string"
) -> DataFrame:
    """Read the itemset table, which may be empty."""
    schema = f"itemset array<{item_type}>, support long, section string, k int"
    df = spark.read.schema(schema).parquet(str(path))
    return df.select("section", "k", "itemset", "support")
