"""Read text files as ``(line, file)`` rows. The file path traces a bad line to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_COLUMNS = ["value AS line", "_metadata.file_path AS file"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, directory or glob."""
    return spark.read.text(str(path)).selectExpr(*_COLUMNS)


def stream_lines(
    spark: SparkSession, path: str, **options: str | int | bool
) -> DataFrame:
    """Stream lines from files arriving in a directory. ``options`` go to Spark's file source."""
    return spark.readStream.options(**options).text(str(path)).selectExpr(*_COLUMNS)
