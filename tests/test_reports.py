"""Tests for the exact text of reports and exports, regardless of the number of part files."""

from itertools import groupby

import pytest

from cobasket.sources.itemset_table import to_sections
from cobasket.sources.reports import (
    LIST_STYLE,
    TUPLE_STYLE,
    export_itemsets,
    export_lines,
    report_entries,
    write_report,
)
from tests.support import brute_force
from tests.support.frames import frame, collect_as_dict, skewed_baskets, read_part_files


def candidates(spark, supports, min_support):
    records = [
        (len(itemset), list(itemset), n, n >= min_support)
        for itemset, n in supports.items()
    ]
    return frame(
        spark, records, "k int, itemset array<string>, support long, frequent boolean"
    )


def sort_itemsets(itemsets):
    return sorted(itemsets, key=lambda itemset: (len(itemset), itemset))


@pytest.mark.parametrize(
    "style, text",
    [
        (
            LIST_STYLE,
            "Candidates:\n['a', 'b', 'c']\n\n[('a', 'b'), ('a', 'c')]\n\n"
            "Frequent Itemsets:\n['a', 'b']\n\n[('a', 'b')]\n\n",
        ),
        (
            TUPLE_STYLE,
            "Candidates:\n('a'),('b'),('c')\n\n('a', 'b'),('a', 'c')\n\n"
            "Frequent Itemsets:\n('a'),('b')\n\n('a', 'b')\n\n",
        ),
    ],
    ids=["list", "tuple"],
)
def test_report_text(spark, tmp_path, style, text):
    candidates_df = candidates(spark, {"ac": 1, "c": 1, "ab": 2, "b": 2, "a": 3}, 2)
    write_report(to_sections(candidates_df), tmp_path, style)
    assert read_part_files(tmp_path) == text


def test_empty_sections_keep_their_headers(spark, tmp_path):
    write_report(to_sections(candidates(spark, {"a": 1}, 2)), tmp_path, TUPLE_STYLE)
    assert read_part_files(tmp_path) == "Candidates:\n('a')\n\nFrequent Itemsets:\n"
    write_report(to_sections(candidates(spark, {}, 2)), tmp_path, LIST_STYLE)
    assert read_part_files(tmp_path) == "Candidates:\nFrequent Itemsets:\n"


def test_report_line_can_span_part_files(spark, tight_limits, tmp_path):
    supports = brute_force.frequent(skewed_baskets(), 4)
    write_report(to_sections(candidates(spark, supports, 9)), tmp_path, LIST_STYLE)

    def format_section(min_support):
        itemsets = sort_itemsets(
            itemset for itemset, n in supports.items() if n >= min_support
        )
        lines = (
            [itemset if k > 1 else itemset[0] for itemset in group]
            for k, group in groupby(itemsets, len)
        )
        return "".join(f"{line}\n\n" for line in lines)

    assert len(list(tmp_path.glob("part-0*"))) > 1
    assert (
        read_part_files(tmp_path)
        == f"Candidates:\n{format_section(4)}Frequent Itemsets:\n{format_section(9)}"
    )


def test_entries_are_sorted_by_itemset_not_formatted_text(spark):
    candidates_df = candidates(spark, {("a b", "c"): 1, ("a", "z"): 1, ("it's",): 1}, 2)
    entries = report_entries(to_sections(candidates_df), LIST_STYLE)
    assert collect_as_dict(entries, "entry", "position") == {
        "'it's'": 1,
        "('a', 'z')": 1,
        "('a b', 'c')": 2,
    }


def test_exported_files_match_numbered_lines(spark, limits, tmp_path):
    supports = brute_force.frequent(skewed_baskets(), 4)
    candidates_df = candidates(spark, supports, 4)
    expected_lines = [
        f"{itemset}\t{supports[itemset]}".replace(",)", ")")
        for itemset in sort_itemsets(supports)
    ]
    export_itemsets(candidates(spark, {"stale": 1}, 1), tmp_path)
    export_itemsets(candidates_df, tmp_path)
    assert read_part_files(tmp_path).splitlines() == expected_lines
    assert collect_as_dict(export_lines(candidates_df), "line_no", "line") == dict(
        enumerate(expected_lines, 1)
    )
