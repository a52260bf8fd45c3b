"""Tests for user erasure, extraction refresh and report comparison."""

import json
from collections import Counter

import pytest

from cobasket import cli
from cobasket.jobs.erasure import ErasableStore
from cobasket.jobs.refresh import refresh_extraction
from cobasket.sources.itemset_table import CANDIDATES, FREQUENT
from cobasket.sources.report_reader import read_report
from cobasket.sources.reports import LIST_STYLE, TUPLE_STYLE, write_report
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    settings,
    supports,
)


def test_erasure_purges_users_from_data_files_after_interrupted_run(
    spark, monkeypatch, tmp_path
):
    store = ErasableStore(spark, tmp_path, 3)
    store.load(make_pairs(spark, GOLDEN_BASKETS))
    requests_df = frame(spark, zip(["u3", "u3", "u8", "nobody", None]), "basket string")
    with monkeypatch.context() as patch:
        patch.setattr(store.baskets, "update", lambda *_: None)
        assert supports(store.erase(requests_df))["d",] == 2
    store.erase(requests_df)

    remaining_baskets = {
        user: items
        for user, items in GOLDEN_BASKETS.items()
        if user not in ("u3", "u8")
    }
    assert store.erase(requests_df).isEmpty()
    assert supports(store.itemsets.read()) == brute_force.frequent(remaining_baskets, 3)
    files = map(str, (tmp_path / "baskets").rglob("*.parquet"))
    assert set(rows(spark.read.parquet(*files), "basket")) == set(
        zip(remaining_baskets)
    )


def test_refresh_extraction_applies_business_directory_changes(spark, tmp_path):
    visits = [
        ("u", "stays"),
        ("u", "leaves"),
        ("v", "enters"),
        ("v", "enters"),
        (None, "enters"),
    ]
    reviews_df = frame(spark, visits, "user_id string, business_id string")

    def refresh(*ids):
        # The last line is intentionally truncated.
        lines = [
            json.dumps({"business_id": business_id, "state": "NV"})
            for business_id in ids
        ] + ["{"]
        return refresh_extraction(
            tmp_path, reviews_df, frame(spark, zip(lines), "line string"), "NV"
        )

    refresh("stays", "leaves", None)
    refresh("stays", "enters", "enters", "unvisited")
    store = refresh("stays", "enters", "unvisited")
    counts = collect_as_dict(store.pair_counts(), "business_id", "pairs")
    assert counts == {"stays": 1, "enters": 2, "unvisited": 0}
    assert rows(store.changes.changes(1)) == Counter(
        {("enters", "v", "added", 1): 2, ("leaves", "u", "deleted", 1): 1}
    )
    assert rows(spark.read.parquet(str(tmp_path / "quarantine"))) == Counter([("{",)])


@pytest.mark.parametrize("style", [LIST_STYLE, TUPLE_STYLE], ids=["list", "tuple"])
def test_report_round_trip_preserves_ids(spark, tight_limits, tmp_path, style):
    ids = ["", " ", "')", "('", "['a']", "\\", "Candidates:", "é\r"]
    itemsets = brute_force.frequent({"u": ids}, 1, max_size=3)
    report_rows = [(CANDIDATES, len(itemset), itemset) for itemset in itemsets] + [
        (FREQUENT, 1, ("')",))
    ]
    sections_df = frame(
        spark, report_rows, "section string, k int, itemset array<string>"
    )
    write_report(sections_df, tmp_path / "report", style)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        assert rows(read_report(spark, tmp_path / "report")) == Counter(report_rows)


@pytest.mark.parametrize(
    "text", ["", "Candidates:\n['a']\n", "Candidates:\nx\nFrequent Itemsets:"]
)
def test_read_report_rejects_malformed_input(spark, tmp_path, text):
    (tmp_path / "report.txt").write_text(text)
    with pytest.raises(ValueError, match="is no report"):
        read_report(spark, tmp_path / "report.txt")


def test_cli_compares_reports(spark, monkeypatch, tmp_path):
    old_path = tmp_path / "old.txt"
    new_path = tmp_path / "new.txt"
    old_path.write_text(
        "Candidates:\n['a', 'b']\n\n[('a', 'b')]\n\nFrequent Itemsets:\n['a']\n\n"
    )
    new_path.write_text("Candidates:\n('a'),('c')\n\nFrequent Itemsets:\n")
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["compare-reports", str(old_path), str(new_path), str(tmp_path)])
    assert set(rows(spark.read.parquet(str(tmp_path / "comparison")))) == {
        (1, ("a",), "frequent", "candidate"),
        (1, ("b",), "candidate", "absent"),
        (1, ("c",), "absent", "candidate"),
        (2, ("a", "b"), "candidate", "absent"),
    }
