"""Test quality metrics against a reference, and policies and ablations on a precomputed ledger."""

from collections import Counter

import pytest

from cobasket.llm import quality
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    generate_text,
    sliding_windows,
    words_of,
)
from tests.support.frames import frame, collect_as_dict, rows

CLEAN_TEXT = generate_text(1, 200)

# Each text is constructed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": "buy this now " * 30 + "please.",
    "many_symbols": CLEAN_TEXT.replace(" ", "$ "),
    "repeated_lines": "Share.\n" * 20 + CLEAN_TEXT,
    "few_letters": " ".join(map(str, range(1000, 1100))) + " " + CLEAN_TEXT,
    "shouting": CLEAN_TEXT.upper(),
    "abusive": f"You Idiot, you moron! {CLEAN_TEXT}",
    "odd_word_length": " ".join(word * 3 for word in words_of(CLEAN_TEXT)),
    "unfinished_lines": CLEAN_TEXT.replace(".", ""),
}


def measure(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeat_starts = [
        start
        for start, window in enumerate(sliding_windows(words, 3))
        if trigram_counts[window] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
        len(lines),
    )


def test_metrics_match_reference_implementation(spark):
    docs = [*edge_case_rows(), *enumerate(LOW_QUALITY_TEXTS.values(), 200)]
    ledger_df = quality.measure_quality(make_documents(spark, docs))
    assert rows(ledger_df, "doc_id", *quality.MEASUREMENTS[:6]) == Counter(
        (doc_id, *measure(text)) for doc_id, text in docs
    )


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(spark):
    half_repeated = " ".join(f"word{n}" for n in range(25)) + " again" * 25 + " \n"
    expected = {text: [name] for name, text in LOW_QUALITY_TEXTS.items()}
    expected |= {
        CLEAN_TEXT: [],
        generate_text(1, 50): [],
        half_repeated: ["unfinished_lines"],
    }
    expected |= {
        None: ["too_short"],
        "": ["too_short"],
        generate_text(2, 100_001): ["too_long"],
    }
    ledger_df = quality.measure_quality(make_documents(spark, enumerate(expected)))
    assert collect_as_dict(ledger_df, "doc_id", "failures") == dict(
        enumerate(map(quality.mask, expected.values()))
    )


def test_policies_and_ablations_evaluate_from_failure_bitmask(spark):
    failed_rules = [
        [],
        ["too_short"],
        ["too_short"],
        ["too_short", "shouting"],
        ["shouting"],
        ["too_long"],
        ["too_long", "unfinished_lines"],
    ]
    ledger_rows = [
        (doc_id, 10, quality.mask(names)) for doc_id, names in enumerate(failed_rules)
    ]
    ledger_df = frame(spark, ledger_rows, "doc_id long, n_words long, failures long")

    accepted_df = quality.apply_policy(ledger_df).filter("kept")
    assert collect_as_dict(accepted_df, "doc_id", "policy_version") == {0: 2, 5: 2}
    ablation_df = quality.ablate_rules(ledger_df).filter("n_failed > 0")
    assert collect_as_dict(
        ablation_df, "rule", "n_failed", "n_regained", "words_regained"
    ) == {
        "too_short": (3, 2, 20),
        "shouting": (2, 1, 10),
        "too_long": (2, 1, 10),
        "unfinished_lines": (1, 1, 10),
    }
    comparison_df = quality.compare_policies(
        ledger_df, quality.BASE_POLICY, quality.STANDARD_POLICY
    )
    assert set(rows(comparison_df)) == {
        (True, True, 2, 20),
        (True, False, 2, 20),
        (False, False, 3, 30),
    }


def test_rejects_unknown_rules():
    with pytest.raises(ValueError, match="no rules named"):
        quality.mask(["too_shrot"])
