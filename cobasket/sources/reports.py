"""Text reports of mining results, written in parallel as part files ordered by file name."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from cobasket.filesystem import child, write_text
from cobasket.functions.itemsets import list_entry, tuple_entry
from cobasket.plans.ranking import number_rows
from cobasket.sources.itemset_table import SECTIONS


@dataclass(frozen=True)
class ReportStyle:
    """Format of a report line, which lists the itemsets of one size."""

    entry: Callable[[Column | str], Column]
    opening: str
    separator: str
    closing: str


# ['a', 'b'] and [('a', 'b'), ('a', 'c')]
LIST_STYLE = ReportStyle(list_entry, opening="[", separator=", ", closing="]")
# ('a'),('b') and ('a', 'b'),('a', 'c')
TUPLE_STYLE = ReportStyle(tuple_entry, opening="", separator=",", closing="")


def report_entries(sections: DataFrame, style: ReportStyle) -> DataFrame:
    """Add each itemset's ``position`` within its report line and its formatted ``entry``."""
    numbered = number_rows(sections, ["section", "k"], ["itemset"])
    return numbered.drop("group_size").withColumn("entry", style.entry("itemset"))


def write_report(sections: DataFrame, path: str, style: ReportStyle) -> None:
    """Write the report, overwriting any existing one. ``cat part-*`` yields the full text.

    Each section has a header, followed by one line and a blank line per itemset size. Lines can be
    arbitrarily long, so they are never built in memory: entries are sorted globally and written
    with the separator as the line delimiter. Only the first and last entry of each line are
    collected, so that the text between two lines can be prepended to the right entry. The text
    after the final separator goes to ``part-end.txt``, which is written last.
    """
    line_bounds = (
        sections.groupBy("section", "k")
        .agg(F.min("itemset").alias("first"), F.max("itemset").alias("last"))
        .withColumn("last_entry", style.entry("last"))
        .collect()
    )

    def matches_entry(section: str, itemset: list) -> Column:
        return (col("section") == section) & (col("itemset") == lit(itemset))

    pending_text = ""
    prefix = lit("")
    is_line_end = lit(False)
    for section in SECTIONS:
        pending_text += f"{section}:\n"
        for line in sorted(line for line in line_bounds if line.section == section):
            pending_text += style.opening
            if line.first != line.last:
                prefix = when(
                    matches_entry(section, line.first), pending_text
                ).otherwise(prefix)
                pending_text = ""
            pending_text += f"{line.last_entry}{style.closing}\n\n"
            is_line_end |= matches_entry(section, line.last)

    ordered = sections.filter(~is_line_end).orderBy("section", "k", "itemset")
    text_df = ordered.select(concat(prefix, style.entry("itemset")).alias("text"))
    text_df.write.mode("overwrite").text(str(path), lineSep=style.separator)
    write_text(sections.sparkSession, child(path, "part-end.txt"), pending_text)


def export_lines(itemsets: DataFrame) -> DataFrame:
    """Return the lines that :func:`export_itemsets` writes, as ``(line_no, line)`` rows."""
    numbered = number_rows(itemsets, [], ["k", "itemset"])
    return numbered.select(col("position").alias("line_no"), _export_line())


def export_itemsets(itemsets: DataFrame, path: str) -> None:
    """Write one itemset and its support per line, overwriting any existing export.

    When the files are read in name order, itemsets are sorted by size and then lexicographically.
    """
    itemsets.orderBy("k", "itemset").select(_export_line()).write.mode(
        "overwrite"
    ).text(str(path))


def _export_line() -> Column:
    return concat_ws("\t", tuple_entry("itemset"), "support").alias("line")
