"""Readers and writers for user-business pairs as raw comma-separated lines or standard CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, substring_index, when

HEADER_SUFFIX = "_id"
PAIR_COLUMNS = ("user_id", "business_id")

# Use RFC 4180 quoting and disable whitespace trimming so every ID round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def classify_lines(lines: DataFrame, header_suffix: str = HEADER_SUFFIX) -> DataFrame:
    """Add ``status``, ``user_id`` and ``business_id`` columns parsed from the raw ``line``.

    Any line ending in ``header_suffix`` is a ``header``, regardless of position. Other lines are
    ``short`` (no comma), ``pair`` (one comma) or ``long`` (multiple commas). IDs are set only for
    pairs and are extracted verbatim: spaces and quotes are preserved, and an ID may be empty.
    """
    line = col("line")
    first_field = substring_index(line, ",", 1)
    last_field = substring_index(line, ",", -1)
    parsed = lines.withColumns({"user_id": first_field, "business_id": last_field})
    gap_bytes = (
        octet_length(line) - octet_length("user_id") - octet_length("business_id")
    )
    status = (
        when(line.endswith(header_suffix), "header")
        .when(gap_bytes == 1, "pair")
        .when(line.contains(","), "long")
        .otherwise("short")
    )
    id_cols = [
        when(col("status") == "pair", col(name)).alias(name) for name in PAIR_COLUMNS
    ]
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *id_cols
    )


def accepted_pairs(classified: DataFrame) -> DataFrame:
    """``(user_id, business_id)`` of the lines that are pairs, repeats kept."""
    return classified.filter(col("status") == "pair").select(*PAIR_COLUMNS)


def rejected_lines(classified: DataFrame, *statuses: str) -> DataFrame:
    """Return lines with any of the given statuses so they can be quarantined."""
    return classified.filter(col("status").isin(*statuses)).drop(*PAIR_COLUMNS)


def write_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Write pairs with non-null IDs to CSV files with headers, overwriting existing output."""
    valid_pairs = pairs.select(*PAIR_COLUMNS).dropna()
    valid_pairs.write.options(**_CSV_OPTIONS).csv(str(path), mode="overwrite")


def read_pairs_csv(
    spark: SparkSession, path: str, line_breaks: bool = True
) -> DataFrame:
    """Read two-column CSV files with headers, failing fast on malformed records.

    With ``line_breaks=True``, IDs may contain newlines and each file is read by a single task.
    Set it to ``False`` to let Spark split large files across tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=line_breaks, mode="FAILFAST")
    pairs = reader.schema("user_id string, business_id string").csv(str(path))
    # Restore empty IDs, which the reader parses as null. Actual nulls are never written.
    return pairs.fillna("")
