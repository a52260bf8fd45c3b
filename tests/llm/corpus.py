"""A small synthetic corpus covering edge cases."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import frame

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = """
    row_key key row count value length start end spans words tokens score matches failures kept
    ids n_words n_tokens fingerprint secrets block token label passage runs keeper input_0
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "  leading and  doubled \t spaces \n\n and trailing ",
    "no\u00a0break\u2003em\x1cfile\x85next\u2028line are not spaces",
    "É İ ß \u212a ǅ stay as they are, A-Z do not",
    "𠮷野家 😀😀 漢字 e\u0301 \x00 nul",
    "<s> literal </s> <unk> <0x41>",
    "same line\r\nsame line\r\nsame line\n\n \n \nsame line",
    "la " * 120,
    "x" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd é ción sch ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return (
        "".join(
            word + rng.choice([" "] * 12 + [". ", ".\n"]) for word in words
        ).rstrip()
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, duplicate texts and ids, and a null id."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed % 9, 90) for seed in range(1, 13)),
    ]
    duplicate_row = (100, generate_text(20, 70))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (100, generate_text(21, 60)),
        (None, generate_text(22, 80)),
    ]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with ``CONFLICTING_COLUMNS`` added."""
    docs = frame(spark, rows, "doc_id long, text string").repartition(2)
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
