"""Compare the reports of two mining runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from cobasket.filesystem import child
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import scratch_scope
from cobasket.sources.itemset_table import FREQUENT
from cobasket.sources.report_reader import read_report


def compare_reports(
    spark: SparkSession, old_report: str, new_report: str, output_path: str
) -> DataFrame:
    """Compare each itemset's status in two reports and write the ``comparison`` table.

    Rows are ``(k, itemset, old_status, new_status)``. A status is ``frequent``, ``candidate``
    or ``absent``. Each report may be in list or tuple style.
    """

    def read_statuses(path: str, status_column: str) -> DataFrame:
        status = when(bool_or(col("section") == FREQUENT), "frequent").otherwise(
            "candidate"
        )
        return (
            read_report(spark, path)
            .groupBy("k", "itemset")
            .agg(status.alias(status_column))
        )

    table_path = child(output_path, "comparison")
    with scratch_scope(spark):
        old_statuses, new_statuses = run_concurrently(
            spark,
            partial(read_statuses, old_report, "old_status"),
            partial(read_statuses, new_report, "new_status"),
        )
        comparison = old_statuses.join(new_statuses, ["k", "itemset"], "full").fillna(
            "absent"
        )
        comparison.write.parquet(table_path, mode="overwrite")
    return spark.read.schema(comparison.schema).parquet(table_path)
