"""JSON Lines parsing that retains malformed records instead of dropping them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    when,
)

from cobasket.functions.json_text import infer_field_types, parse_object_fields


def parse_objects(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse ``line`` as JSON, adding ``is_object`` and the top-level ``fields`` as strings."""
    # Generator output is opaque to the optimizer, so downstream filters do not reparse the JSON.
    record = explode(array(parse_object_fields(col("line"), fields))).alias("record")
    return lines.select("*", record).select(
        *lines.columns,
        col("record").isNotNull().alias("is_object"),
        *(col("record")[name].alias(name) for name in fields),
    )


def drop_parsed_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for valid JSON objects to reduce storage size."""
    return parsed.withColumn("line", when(~col("is_object"), col("line")))


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines by top-level field and value type, returning ``(field, kind, line_count)``.

    Lines that are not JSON objects are counted under an empty field name with kind ``invalid``.
    """
    invalid = array(struct(lit("").alias("field"), lit("invalid").alias("kind")))
    return (
        lines.select(inline(coalesce(infer_field_types(col("line")), invalid)))
        .groupBy("field", "kind")
        .agg(count("*").alias("line_count"))
    )
