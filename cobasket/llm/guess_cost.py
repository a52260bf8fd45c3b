"""Estimate the number of guesses needed to crack a value, following zxcvbn (Wheeler, 2016).

The value is segmented into words, dates, repeats, keyboard walks, sequences and brute-force spans
to minimize the product of their guess counts. All costs are the log10 of a guess count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from math import log10
from typing import NamedTuple

# Common password and placeholder words, most likely first.
COMMON_WORDS = tuple("""
    password secret admin test example changeme your my token key api here none null true false
    default letmein welcome login user root guest pass master access sample dummy placeholder
    redacted hidden insert enter replace change me string value name required optional undefined
    the new old super private auth client config env get set todo foo bar demo hello love iloveyou
    dragon monkey shadow sunshine princess football baseball soccer summer winter spring autumn
    superman batman starwars freedom whatever trustno computer internet server database
    """.split())

# US keyboard layout, unshifted and shifted. Each row is offset half a key right of the one above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Map uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ4@31!0$57", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), 200)] + [
    (re.compile(f"(?=({separator.join(parts)}))"), 365 * num_years * num_separators)
    for year, num_years in ((_YEAR, 200), ("[0-9]{2}", 100))
    for parts in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
    for separator, num_separators in (("", 1), ("[-./_]", 4))
]

# The repeated unit is capped at 16 characters to keep the search linear in the value's length.
_REPEAT_PATTERNS = re.compile(r"(.{1,16}?)\1+", re.DOTALL), re.compile(
    r"(.{1,16})\1+", re.DOTALL
)

_CHARACTER_COST = 1.0
# Each additional segment adds the cost of guessing its pattern type.
_SEGMENT_PENALTY = log10(4)


class Segment(NamedTuple):
    """A character span ``[start, end)`` matched by a single pattern."""

    kind: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates a value's minimum guess cost, assuming an attacker tries ``words`` in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(words, 1):
            self._ranks.setdefault(word.translate(_LEET_TRANSLATION), rank)
        self._beginnings = {
            word[: end + 1] for word in self._ranks for end in range(len(word))
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum total cost and its segmentation, using dynamic programming."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        costs = [-_SEGMENT_PENALTY]
        backpointers = [None]
        brute_start = 0
        for end in range(1, len(value) + 1):
            if (
                costs[end - 1]
                < costs[brute_start] + (end - 1 - brute_start) * _CHARACTER_COST
            ):
                brute_start = end - 1
            brute_force = Segment(
                "brute_force", brute_start, end, (end - brute_start) * _CHARACTER_COST
            )
            best = min(
                [*segments_by_end[end], brute_force],
                key=lambda seg: costs[seg.start] + seg.cost,
            )
            costs.append(costs[best.start] + best.cost + _SEGMENT_PENALTY)
            backpointers.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = segments[-1].start
        return max(costs[-1], 0.0), segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield the segments of ``value`` that match a pattern other than brute force."""
        yield from self._words(value)
        for _, start, end, cost in self._words(value[::-1]):
            yield Segment("word", len(value) - end, len(value) - start, cost + log10(2))
        for pattern, guesses in _DATE_PATTERNS:
            for match in pattern.finditer(value):
                yield Segment("date", *match.span(1), log10(guesses))
        for pattern in _REPEAT_PATTERNS:
            for match in pattern.finditer(value):
                cost = self.cheapest(match[1])[0] + log10(len(match[0]) / len(match[1]))
                yield Segment("repeat", *match.span(), cost)
        yield from _find_sequences(
            value,
            "keyboard_walk",
            _key_step,
            len(_KEY_POSITIONS),
            len(_ADJACENT_KEY_OFFSETS),
        )
        yield from _find_sequences(value, "sequence", _alphabet_step, 26, 2)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    raw_word = value[start:end]
                    substitutions = (
                        1
                        if raw_word == word.upper()
                        else sum(map(str.__ne__, word, raw_word))
                    )
                    yield Segment(
                        "word", start, end, log10(self._ranks[word] * 2**substitutions)
                    )
                end += 1


def _key_step(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = (
        _KEY_POSITIONS[first],
        _KEY_POSITIONS[second],
    )
    step = next_row - row, next_column - column
    return step if step in _ADJACENT_KEY_OFFSETS else None


def _alphabet_step(first: str, second: str) -> int | None:
    step = ord(second) - ord(first)
    return step if abs(step) == 1 else None


def _find_sequences(
    value: str,
    kind: str,
    step_fn: Callable[[str, str], object],
    num_start_chars: int,
    num_directions: int,
) -> Iterator[Segment]:
    """Yield maximal sequences and their prefixes of length 3+. Each direction change adds cost."""
    start, turns, previous_step = 0, 0, None
    for end in range(2, len(value) + 1):
        step = step_fn(value[end - 2], value[end - 1])
        start, turns = (
            (end - 1, 0) if step is None else (start, turns + (step != previous_step))
        )
        previous_step = step
        if end - start >= 3:
            cost = log10(num_start_chars * (end - start)) + turns * log10(
                num_directions
            )
            yield Segment(kind, start, end, cost)
