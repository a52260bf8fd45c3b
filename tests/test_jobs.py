"""End-to-end tests for the batch jobs. All input lines, including malformed ones, are synthetic."""

import json
from collections import Counter

import pytest

from cobasket import cli
from cobasket.jobs import extraction, mining
from cobasket.jobs.resumable import mine_resumably
from cobasket.sources.itemset_table import CANDIDATES, FREQUENT
from tests.support import brute_force
from tests.support.frames import (
    GOLDEN_BASKETS,
    frame,
    make_pairs,
    rows,
    supports,
    read_part_files,
)


@pytest.fixture
def pair_file(tmp_path):
    lines = [
        f"{user},{item}" for user, items in GOLDEN_BASKETS.items() for item in items
    ]
    lines = [
        "user_id,business_id",
        *lines,
        "",
        "lonely",
        "u8,a,extra",
        "user_id,business_id",
    ]
    path = tmp_path / "pairs.csv"
    path.write_text("\r\n".join(lines))
    return str(path)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


def section(itemsets_df, name):
    return supports(itemsets_df.filter(itemsets_df.section == name))


def read_stored_rows(spark, path, *columns):
    return rows(spark.read.parquet(str(path)), *columns)


def test_extraction_filters_by_state_and_overwrites_output(spark, tmp_path, output):
    def write_json_lines(name, fields, records, malformed_line):
        lines = [
            json.dumps(dict(zip(fields, record, strict=True))) for record in records
        ]
        (tmp_path / name).write_text("\n".join([malformed_line, *lines]))
        return str(tmp_path / name)

    business_rows = [
        ("b1", "NV"),
        ("b1", "NV"),
        ("b2", "AZ"),
        ("b3", "nv"),
        (None, "NV"),
        ("5", "NV"),
    ]
    review_rows = [
        ("u1", "b1"),
        ("u1", "b1"),
        ("u1", "b2"),
        ("u2", "b3"),
        ("", 5),
        (None, "b1"),
    ]
    businesses_path = write_json_lines(
        "businesses.json", ["business_id", "state"], business_rows, '{"state": "N'
    )
    reviews_path = write_json_lines(
        "reviews.json", ["user_id", "business_id"], [*review_rows, ("u3", None)], "[]"
    )

    pairs = extraction.extract_state_pairs(
        spark, businesses_path, reviews_path, "NV", output
    )
    assert rows(pairs) == Counter([("u1", "b1"), ("u1", "b1"), ("", "5")])
    assert read_stored_rows(spark, output / "quarantine", "line") == Counter(
        zip(['{"state": "N', "[]"])
    )
    extraction.extract_state_pairs(spark, businesses_path, reviews_path, "AZ", output)
    assert read_part_files(output / "pairs") == "user_id,business_id\nu1,b2\n"


def test_line_audit_writes_valid_pairs_and_quarantines_malformed_lines(spark, output):
    lines = frame(spark, zip(["u,a", "x", ",,", "a_id"]), "line string")
    extraction.audit_pair_lines(lines, output)
    assert read_stored_rows(spark, output / "pairs") == Counter([("u", "a")])
    assert read_stored_rows(spark, output / "quarantine") == Counter(
        [("x", "short"), (",,", "long")]
    )


def test_user_baskets_are_reported_in_list_style(spark, pair_file, output):
    mining.mine_baskets(spark, mining.USER_BASKETS, 5, 2, pair_file, output)
    assert read_part_files(output / "report") == (
        "Candidates:\n['b', 'c', 'd', 'e', 'f']\n\n"
        "[('b', 'c'), ('c', 'e'), ('c', 'f'), ('d', 'e'), ('d', 'f'), ('e', 'f')]\n\n"
        "[('c', 'e', 'f'), ('d', 'e', 'f')]\n\n"
        "Frequent Itemsets:\n['c', 'e', 'f']\n\n[('e', 'f')]\n\n"
    )
    [(file, line)] = read_stored_rows(spark, output / "quarantine", "file", "line")
    assert (file.endswith(pair_file), line) == (True, "u8,a,extra")


def test_business_baskets_contain_users(spark, pair_file, output):
    itemsets_df = mining.mine_baskets(
        spark, mining.BUSINESS_BASKETS, 4, 2, pair_file, output
    )
    assert section(itemsets_df, CANDIDATES) == brute_force.frequent(
        brute_force.transpose(GOLDEN_BASKETS), 2
    )
    assert read_part_files(output / "report").endswith(
        "Frequent Itemsets:\n['u1', 'u2', 'u3', 'u4']\n\n[('u1', 'u2'), ('u3', 'u4')]\n\n"
    )


def test_two_pass_mining_matches_brute_force(spark, pair_file, output):
    itemsets_df = mining.mine_two_pass(spark, 3, 2, pair_file, output)
    assert section(itemsets_df, CANDIDATES) == brute_force.frequent(GOLDEN_BASKETS, 2)
    assert section(itemsets_df, FREQUENT) == brute_force.frequent(GOLDEN_BASKETS, 3)


@pytest.mark.parametrize(
    "job, rule",
    [(mining.mine_item_pruned, "items"), (mining.mine_subset_pruned, "two_subsets")],
)
def test_pruned_jobs_filter_baskets_first(spark, pair_file, output, job, rule):
    large_baskets = {
        user: items for user, items in GOLDEN_BASKETS.items() if len(set(items)) > 2
    }
    itemsets_df = job(spark, 2, 3, 2, pair_file, output)
    assert section(itemsets_df, CANDIDATES) == brute_force.candidates(
        large_baskets, 3, 2, rule
    )
    assert section(itemsets_df, FREQUENT) == brute_force.frequent(large_baskets, 3)


def test_rerun_overwrites_stale_output_and_preserves_unrelated_files(
    spark, pair_file, output
):
    mining.mine_large_baskets(spark, 3, 3, 1, pair_file, output)
    section_text = (
        "('c'),('e'),('f')\n\n('c', 'e'),('c', 'f'),('e', 'f')\n\n('c', 'e', 'f')\n\n"
    )
    assert (
        read_part_files(output / "report")
        == f"Candidates:\n{section_text}Frequent Itemsets:\n{section_text}"
    )

    (output / "notes.txt").write_text("kept")
    assert mining.mine_large_baskets(spark, 4, 3, 1, pair_file, output).collect() == []
    assert read_part_files(output / "report") == "Candidates:\nFrequent Itemsets:\n"
    assert (output / "notes.txt").read_text() == "kept"


def test_state_mining_writes_extracted_pairs_and_report(spark, output):
    review_rows = [
        ("u", "a"),
        ("u", "a"),
        ("u", "b"),
        ("v", "a"),
        ("v", "far"),
        (None, "a"),
    ]
    reviews = frame(spark, review_rows, "user_id string, business_id string")
    business_rows = [("a", "NV"), ("b", "NV"), ("b", "AZ"), ("far", "AZ")]
    businesses = frame(spark, business_rows, "business_id string, state string")
    mining.mine_state_reviews(reviews, businesses, "NV", 1, 2, 2, output)
    pair_lines = (
        read_part_files(output / "pairs").replace("user_id,business_id\n", "").split()
    )
    assert sorted(pair_lines) == ["u,a", "u,a", "u,b", "v,a"]
    expected_report = "Candidates:\n('a'),('b')\n\n('a', 'b')\n\nFrequent Itemsets:\n"
    assert read_part_files(output / "report") == expected_report


@pytest.mark.parametrize(
    "job, arguments",
    [
        (mining.mine_baskets, (3, 2, 2)),
        (mining.mine_baskets, (1, 0, 2)),
        (mining.mine_two_pass, (2, 0)),
        (mining.mine_large_baskets, (-1, 2, 2)),
        (mining.mine_item_pruned, (0, 0, 2)),
        (mining.mine_subset_pruned, (0, 2, 0)),
    ],
)
def test_invalid_settings_are_rejected_before_writing_output(
    spark, pair_file, output, job, arguments
):
    with pytest.raises(ValueError, match="must be"):
        job(spark, *arguments, pair_file, output)
    assert not output.exists()


def test_resumed_run_skips_completed_itemset_sizes(spark, output):
    pairs = make_pairs(spark, GOLDEN_BASKETS)

    def list_part_files(size):
        return set(output.glob(f"itemsets/*/k={size}/part-*"))

    partial_df = mine_resumably(pairs, 3, 2, output, stop_after=3)
    assert section(partial_df, CANDIDATES) == brute_force.frequent(
        GOLDEN_BASKETS, 2, max_size=3
    )
    # Simulate a crash between writing the k=3 partitions and their completion marker.
    (output / "_finished" / "3").unlink()
    committed_files = list_part_files(1) | list_part_files(2)
    uncommitted_files = list_part_files(3)

    resumed_df = mine_resumably(pairs, 3, 2, output)
    assert section(resumed_df, CANDIDATES) == brute_force.frequent(GOLDEN_BASKETS, 2)
    assert section(resumed_df, FREQUENT) == brute_force.frequent(GOLDEN_BASKETS, 3)
    assert list_part_files(1) | list_part_files(2) == committed_files
    assert uncommitted_files and not uncommitted_files & list_part_files(3)

    for mismatched_args in [
        (pairs, 4, 2),
        (pairs, 3, 1),
        (pairs.filter("item <> 'a'"), 3, 2),
    ]:
        with pytest.raises(ValueError, match="other parameters"):
            mine_resumably(*mismatched_args, output)


def test_cli_runs_job(spark, monkeypatch, pair_file, output):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["mine-large-baskets", "0", "6", pair_file, str(output), "--chunks", "1"])
    expected_report = "Candidates:\n('c'),('f')\n\nFrequent Itemsets:\n('c'),('f')\n\n"
    assert read_part_files(output / "report") == expected_report


def test_cli_runs_query(spark, monkeypatch, site, site_dir, output):
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["run-query", "user_baskets", site_dir, str(output)])
    assert read_stored_rows(spark, output / "result", "user_id") == Counter(
        zip(site.baskets)
    )
    assert read_stored_rows(spark, output / "baskets", "basket") == Counter(
        zip(site.baskets)
    )
    with pytest.raises(FileExistsError):
        cli.main(["run-query", "item_support", site_dir, str(output)])


def test_cli_mines_state_reviews(spark, monkeypatch, tmp_path, output):
    reviews = make_pairs(spark, GOLDEN_BASKETS).toDF("user_id", "business_id")
    reviews.write.parquet(str(tmp_path / "reviews.parquet"))
    businesses = frame(
        spark, [("a", "NV"), ("c", "NV")], "business_id string, state string"
    )
    businesses.write.parquet(str(tmp_path / "businesses.parquet"))
    monkeypatch.setattr(cli, "cluster_session", lambda: spark)
    cli.main(["mine-state-reviews", "NV", "1", "2", str(tmp_path), str(output)])
    assert read_part_files(output / "report").endswith(
        "Itemsets:\n('a'),('c')\n\n('a', 'c')\n\n"
    )


def test_cli_reports_invalid_argument(capsys):
    with pytest.raises(SystemExit):
        cli.main(["mine-baskets", "1", "0", "in", "out"])
    assert "support: must be at least 1" in capsys.readouterr().err
