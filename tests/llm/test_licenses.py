"""Test license phrase matching and the filtered block-template join against brute force."""

import random
import re
from collections import Counter

from cobasket.llm.license_notices import PHRASES
from cobasket.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents,
    lower,
    edge_case_rows,
    generate_text,
    sliding_windows,
)
from tests.support.frames import frame, collect_as_dict, rows

TEMPLATES_SCHEMA = "label string, text string"


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def phrase_summary(text):
    words = split_license_words(text)
    matches = [
        (position, label)
        for phrase, label in PHRASES.items()
        for position, window in enumerate(sliding_windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    positions = [position for position, _ in matches]
    labels = tuple(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_detects_phrases_and_standard_notices(spark):
    expected_labels = {
        "CC-BY cc_by, MIT\n\nLicense; Apache  License": ("apache", "cc-by", "mit"),
        "mit licenses, émit license, MİT license, cc\u00a0by": (),
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by-nc"),
        "Released under the Lesser License.": (),
        f"{generate_text(0, 20_000)} All rights reserved.": ("all-rights-reserved",),
        (
            " * Redistribution and use in source and binary forms, with or without\n"
            " * changes, are permitted provided that the following conditions are met:"
        ): ("bsd",),
    }
    docs = [
        *edge_case_rows(),
        *enumerate(expected_labels, 200),
        *[(None, "Licensed under CC BY-NC 4.0.")] * 2,
    ]
    columns = (
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        "base_labels",
        "labels",
    )
    assert rows(scan_licenses(make_documents(spark, docs)), *columns) == Counter(
        (doc_id, *phrase_summary(text), expected_labels.get(text, ()))
        for doc_id, text in docs
    )


def test_template_join_matches_brute_force(spark, limits):
    rng = random.Random(0)

    def make_random_text(length):
        return " ".join(rng.choices("abcdefg", weights=range(1, 8), k=length))

    templates = [(f"t{i % 12}", make_random_text(2 + i)) for i in range(16)]
    docs = [
        (n, "\n\n".join(make_random_text(rng.randrange(50)) for _ in range(3)))
        for n in range(60)
    ]

    def expected_notices(document):
        max_scores = Counter()
        for block, paragraph in enumerate(document.split("\n\n")):
            for label, template in templates:
                template_bigrams, block_bigrams = (
                    set(sliding_windows(text.split(), 2))
                    for text in (template, paragraph)
                )
                max_scores[block, label] = max(
                    max_scores[block, label],
                    len(template_bigrams & block_bigrams) / len(template_bigrams),
                )
        return tuple(
            sorted((*key, score) for key, score in max_scores.items() if score >= 0.75)
        )

    edge_case_templates = [templates[0], (None, "a b"), ("null", None), ("short", "a")]
    templates_df = frame(spark, templates + edge_case_templates, TEMPLATES_SCHEMA)
    result_df = scan_licenses(
        make_documents(spark, docs), templates_df, containment=0.75
    )
    expected = {doc_id: expected_notices(document) for doc_id, document in docs}
    assert collect_as_dict(result_df, "doc_id", "notices") == expected
    assert {0.75, 1.0} < {
        score for matches in expected.values() for *_, score in matches
    }


def test_empty_templates_and_phrases_give_no_labels(spark):
    result_df = scan_licenses(
        make_documents(spark, [(1, "MIT License")]),
        frame(spark, [], TEMPLATES_SCHEMA),
        {},
    )
    assert collect_as_dict(result_df, "doc_id", "labels", "score") == {1: ((), 0.0)}
