"""Tests for the pair file, CSV and JSON Lines sources. All IDs and malformed lines are synthetic."""

import csv
import json
from collections import Counter
from itertools import product

import pytest

from cobasket.sources.json_lines import profile_fields, parse_objects
from cobasket.sources.pair_files import classify_lines, read_pairs_csv, write_pairs_csv
from tests.support.frames import EDGE_CASE_IDS, frame, collect_as_dict, rows, settings

SPECIAL_CHARACTER_IDS = [
    *EDGE_CASE_IDS,
    '"',
    '""',
    'q"q',
    "\\",
    '\\"',
    "a\nb",
    "\r",
    "a\r\nb",
    "\n",
    "\t",
    " ",
]
SPECIAL_CHARACTER_IDS += [
    "#note",
    "null",
    "\\N",
    "user_id",
    "business_id",
    "﻿mark",
    "a\x00b",
    "x" * 9000,
]

NON_OBJECT_LINES = [
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id": "a"}]',
    '{"id": "a"',
    '{"id": "a"} x',
]
NON_OBJECT_LINES += [
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    '{"id": "a"}]',
    "{'id': 'a'}",
]
NON_OBJECT_LINES += [
    '{"id": NaN}',
    '{"id": "a",}',
    '{"id": 01}',
    '{"other": [1, }',
    '{"id": "a\tb"}',
]


def test_lines_are_classified_without_trimming_or_unquoting(spark):
    expected = {
        "user_id,business_id": ("header", None, None),
        "u3,shop_id": ("header", None, None),
        "a,b,c_id": ("header", None, None),
        "USER_ID,BUSINESS_ID": ("pair", "USER_ID", "BUSINESS_ID"),
        "": ("short", None, None),
        "x": ("short", None, None),
        "u5,a,extra": ("long", None, None),
        ",,": ("long", None, None),
        "é, 𠮷": ("pair", "é", " 𠮷"),
        "u2,": ("pair", "u2", ""),
        ",": ("pair", "", ""),
        'u4,"q"': ("pair", "u4", '"q"'),
    }
    classified_df = classify_lines(frame(spark, zip(expected), "line string"))
    assert (
        collect_as_dict(classified_df, "line", "status", "user_id", "business_id")
        == expected
    )


def test_csv_round_trip_preserves_special_character_ids(spark, tmp_path):
    pairs = [*product(SPECIAL_CHARACTER_IDS, repeat=2), ("a", "a")]
    input_rows = [*pairs, (None, "a"), ("a", None)]
    write_pairs_csv(
        frame(spark, input_rows, "user_id string, business_id string"), tmp_path
    )
    assert rows(read_pairs_csv(spark, tmp_path)) == Counter(pairs)

    stdlib_csv_rows = Counter()
    for part_file in tmp_path.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["user_id", "business_id"]
        stdlib_csv_rows.update(map(tuple, records))
    assert stdlib_csv_rows == Counter(pairs)


def test_csv_without_multiline_ids_is_splittable(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("user_id,business_id\n" + 'u,"a,b"\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        pairs = read_pairs_csv(spark, tmp_path, line_breaks=False)
        assert len(rows(pairs.selectExpr("spark_partition_id()"))) > 3
        assert rows(pairs) == Counter({("u", "a,b"): 500})


def test_malformed_csv_record_raises_on_read(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("user_id,business_id\nu,a,extra\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_pairs_csv(spark, tmp_path).collect()


def test_only_valid_json_objects_are_parsed(spark):
    expected_ids = {
        "{}": None,
        ' {"id" : "a"}\t': "a",
        '{"id": null}': None,
        '{"id": ""}': "",
        '{"ID": "a", "inner": {"id": "b"}}': None,
        '{"\\u0069d": "\\u004e\\n\\ud842\\udfb7"}': "N\n𠮷",
        '{"id": 12345678901234567890123}': "12345678901234567890123",
        '{"id": true}': "true",
        '{"id": [1,"a"]}': '[1,"a"]',
        json.dumps({"text": "long " * 20_000, "id": "last"}): "last",
    }
    parsed_df = parse_objects(
        frame(spark, zip([*expected_ids, *NON_OBJECT_LINES]), "line string"), "id"
    )
    assert collect_as_dict(parsed_df, "line", "is_object", "id") == {
        **{line: (True, value) for line, value in expected_ids.items()},
        **dict.fromkeys(NON_OBJECT_LINES, (False, None)),
    }


def test_numeric_literals_are_preserved_verbatim(spark):
    valid_values = [
        "1.50",
        "1e3",
        "-0",
        "1E400",
        "12345678901234567890.5",
        '[1.0,{"2.50":-1e-2}]',
    ]
    expected = {
        f'{{"a\\" 1,": 2.0, "id": {value} , "b": "3"}}': (True, value)
        for value in valid_values
    }
    malformed_values = [
        "01",
        "1.",
        ".5",
        "-",
        "+1",
        "1e",
        "1 2",
        "true1",
        "{1: 2}",
        "{1}",
    ]
    expected |= {f'{{"id": {value}}}': (False, None) for value in malformed_values}
    expected[json.dumps({"many": ["a", 1] * 20_000, "id": 0.5})] = (True, "0.5")
    parsed_df = parse_objects(frame(spark, zip(expected), "line string"), "id")
    assert collect_as_dict(parsed_df, "line", "is_object", "id") == expected


def test_fields_are_profiled_by_json_type(spark):
    lines = [
        '{"a": "1", "b": 1.5e3, "c": {"d": 1}}',
        '{"a": 1, "A": [], "": null}',
        "{}",
    ]
    lines += [
        '{"\\u0061": "x", "b": false}',
        '{"b": 123456789012345678901234567890123456789012}',
    ]
    lines += ['{"c": {"d": 1, "d": 2}}', json.dumps({"a": '\\":' * 50_000})]
    profile = profile_fields(frame(spark, zip(lines + NON_OBJECT_LINES), "line string"))
    assert {(field, json_type): count for field, json_type, count in rows(profile)} == {
        ("a", "string"): 3,
        ("a", "number"): 1,
        ("A", "array"): 1,
        ("b", "number"): 2,
        ("b", "boolean"): 1,
        ("c", "object"): 2,
        ("", "null"): 1,
        ("", "invalid"): len(NON_OBJECT_LINES),
    }
