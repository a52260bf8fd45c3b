"""Parse a text report, in either style, back into a DataFrame.

Report lines can be arbitrarily long, so the text is split on commas instead. Each token then holds
one id, and its position in the report determines which itemset it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sort_array,
    split,
    struct,
    when,
)

from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import materialize, snapshot
from cobasket.sources.itemset_table import SECTIONS

_HEADERS = [f"{section}:" for section in SECTIONS]
_QUOTED_ID = r"(?s)^ ?\[?\(?'(.*)'\)?\]?\z"

# A report has one line per section and itemset size, so input with more lines is not a report.
_MAX_LINES = 1000


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``(section, k, itemset)`` rows.

    ``path`` is a file, or a directory of files that are split right after a separator. Ids may
    contain any character except commas and line breaks. Raises ``ValueError`` if a section header
    is missing or there is unexpected text outside the quoted ids.
    """
    records = spark.read.text(str(path), lineSep=",").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS record",
        "value",
    )
    token = col("piece")
    order_cols = ["file", "block", "record", "part"]
    tokens = snapshot(
        records.select(
            *order_cols[:3], posexplode(split("value", "\n")).alias("part", "piece")
        ).filter(~token.isin("", " ")),
        stray=count_if(~token.isin(_HEADERS) & ~token.rlike(_QUOTED_ID)),
    )
    numbered = materialize(number_rows(tokens.frame, [], order_cols))
    line_starts = numbered.filter("part > 0 OR position = 1").select(
        "position", "piece"
    )
    lines = sorted(line_starts.take(_MAX_LINES + 1))
    headers = [first_token for _, first_token in lines if first_token in _HEADERS]
    if headers != _HEADERS or lines[0].piece != _HEADERS[0]:
        raise ValueError(
            f"{path} is no report: it must have the headers {_HEADERS}, in that order"
        )
    if tokens.metrics["stray"] or len(lines) > _MAX_LINES:
        raise ValueError(
            f"{path} is no report: it has text that is no list of quoted ids"
        )

    ids = numbered.filter(~token.isin(_HEADERS)).select(
        "*", inline(array(_locate_line(lines)))
    )
    # Every entry on a line has the same size as the first. A list of single ids has no parentheses.
    is_entry_end = token.rlike(r"\)\]?\z") | token.startswith("['")
    sizes = (
        ids.filter(is_entry_end)
        .groupBy("start")
        .agg(expr("int(min(position) - start + 1) k"))
    )
    item = struct("position", regexp_extract(token, _QUOTED_ID, 1).alias("item"))
    return (
        ids.join(materialize(sizes), "start")
        .groupBy("section", "start", "k", expr("(position - start) DIV k"))
        .agg(sort_array(collect_list(item))["item"].alias("itemset"))
        .select("section", "k", "itemset")
    )


def _locate_line(lines: list[tuple[int, str]]) -> Column:
    """Build a column that maps ``position`` to the ``section`` and ``start`` of its line."""
    line, section = lit(None), None
    for start, first_token in lines:
        section = first_token.removesuffix(":") if first_token in _HEADERS else section
        line_info = struct(lit(section).alias("section"), lit(start).alias("start"))
        line = when(col("position") >= start, line_info).otherwise(line)
    return line
