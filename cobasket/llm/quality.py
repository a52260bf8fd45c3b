"""Document quality rules, with failures recorded in a per-document bitmask.

Scanning the text is the expensive step, so it runs once and produces a metrics table with each
document's measurements and one bit per failed rule. Policies are masks over those bits, so
evaluating a new policy or measuring each rule's impact needs only the metrics table.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.blocked_words import BLOCKED_WORDS, normalize_words
from cobasket.llm.documents import sanitized_text
from cobasket.llm.tokens import (
    Tokens,
    combine,
    counts_to_offsets,
    split_words,
    text_bytes,
    window_hashes,
)

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_unfinished_lines",
    "n_letterless_words",
    "n_upper_words",
    "n_blocked_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 3


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over the measurements that is true for failing documents."""

    name: str
    fails_if: str


# A rule's index is its bit position. Append rules and never reorder, so stored bitmasks stay valid.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule("few_letters", "100 * n_letterless_words > 30 * n_words"),
    Rule("shouting", "100 * n_upper_words > 50 * n_words"),
    Rule("abusive", "n_blocked_words > 1 AND 1000 * n_blocked_words > n_words"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("unfinished_lines", "100 * n_unfinished_lines > 80 * n_lines"),
    Rule("too_long", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A filter allowing no ``hard`` rule failures and at most ``tolerance`` ``soft`` failures."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failures: Column, rules: Sequence[Rule] = RULES) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        hard_failures, soft_failures = (
            failures.bitwiseAND(mask(names, rules)) for names in (self.hard, self.soft)
        )
        return (hard_failures == 0) & (bit_count(soft_failures) <= self.tolerance)


BASE_POLICY = Policy(1, hard=("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
        "abusive",
    ),
    soft=("odd_word_length", "unfinished_lines", "too_long"),
)


def mask(names: Collection[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the combined bitmask for the named rules."""
    bits = {rule.name: 1 << index for index, rule in enumerate(rules)}
    if unknown := set(names) - bits.keys():
        raise ValueError(f"There are no rules named {sorted(unknown)}")
    return sum(bits[name] for name in set(names))


def measure_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked_words: Collection[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Add the :data:`MEASUREMENTS` columns and ``failures``, a bitmask of the failed rules.

    Blank lines are not counted. ``n_repeat_words`` counts the words covered by a trigram that
    occurs more than once in the text. Null or empty text has all-zero measurements and fails only
    ``too_short``. A rule that evaluates to null passes. Rows are processed independently, so
    duplicates are preserved.
    """
    if len(rules) > 63:
        raise ValueError("A ledger has bits for at most 63 rules")
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    metrics = with_kernel_columns(
        docs, partial(_measure_texts, list(blocked_words)), schema, sanitized_text()
    )
    failures = lit(0).cast("long")
    for index, rule in enumerate(rules):
        failures = failures.bitwiseOR(
            when(expr(rule.fails_if), 1 << index).otherwise(0)
        )
    return metrics.withColumn("failures", failures)


def apply_policy(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    is_kept = policy.keeps(col("failures"), rules)
    return metrics.withColumns({"kept": is_kept, "policy_version": lit(policy.version)})


def ablate_rules(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``(rule, bit, n_failed, n_regained, words_regained)`` for each rule.

    A document is *regained* if the policy rejects it but would keep it with that rule disabled.
    Empty input produces no rows.
    """
    failures, bit = col("failures"), col("bit")
    rule_structs = array(
        *(
            struct(
                lit(rule.name).alias("rule"), lit(1 << index).cast("long").alias("bit")
            )
            for index, rule in enumerate(rules)
        )
    )
    other_failures = failures.bitwiseAND(bitwise_not(bit))
    is_regained = policy.keeps(other_failures, rules) & ~policy.keeps(failures, rules)
    return (
        _aggregate_by_failures(metrics)
        .select("*", inline(rule_structs))
        .groupBy("rule", "bit")
        .agg(
            _sum_if(failures.bitwiseAND(bit) != 0, "documents").alias("n_failed"),
            _sum_if(is_regained, "documents").alias("n_regained"),
            _sum_if(is_regained, "words").alias("words_regained"),
        )
    )


def compare_policies(
    metrics: DataFrame,
    old_policy: Policy,
    new_policy: Policy,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Summarize a policy change's impact as ``(kept_before, kept_after, documents, words)``."""
    kept_before, kept_after = (
        policy.keeps(col("failures"), rules) for policy in (old_policy, new_policy)
    )
    return (
        _aggregate_by_failures(metrics)
        .groupBy(kept_before.alias("kept_before"), kept_after.alias("kept_after"))
        .agg(F.sum("documents").alias("documents"), F.sum("words").alias("words"))
    )


def _aggregate_by_failures(metrics: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("documents"), F.sum("n_words").alias("words")
    return metrics.groupBy("failures").agg(*agg_exprs)


def _sum_if(condition: Column, column: str) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _measure_texts(blocked_words: list[str], texts: pa.Array) -> dict:
    words = split_words(texts)
    vocabulary = words.vocabulary
    data, offsets = text_bytes(vocabulary)
    word_metrics = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": np.diff(counts_to_offsets(np.isin(data, list(_SYMBOLS)))[offsets]),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_blocked_words": pc.is_in(
            normalize_words(vocabulary), pa.array(blocked_words, pa.string())
        ),
    }
    return {
        "n_words": words.counts,
        "n_repeat_words": words.totals(_repeated_window_mask(words)),
        **{
            name: words.totals(np.asarray(value)[words.codes])
            for name, value in word_metrics.items()
        },
        **_measure_lines(texts),
    }


def _repeated_window_mask(words: Tokens) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WIDTH)
    hashes = window_hashes(combine(words.owners, words.codes), _REPEAT_WIDTH)[starts]
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WIDTH)] = True
    return is_repeated


def _measure_lines(texts: pa.Array) -> dict:
    line_lists = pc.split_pattern(texts, "\n")
    lines = Tokens.of(line_lists.flatten(), line_lists.offsets.to_numpy())
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim_whitespace(lines.vocabulary), -1
    )
    has_word = np.asarray(pc.not_equal(last_chars, ""))[lines.codes]
    has_end_punctuation = np.asarray(
        pc.is_in(last_chars, pa.array(list(".!?:\"'”’»。！？")))
    )[lines.codes]
    is_first = np.zeros(len(lines.codes), bool)
    is_first[np.unique(lines.owners << 32 | lines.codes, return_index=True)[1]] = True
    return {
        "n_lines": lines.totals(has_word),
        "n_dup_lines": lines.totals(has_word & ~is_first),
        "n_unfinished_lines": lines.totals(has_word & ~has_end_punctuation),
    }
