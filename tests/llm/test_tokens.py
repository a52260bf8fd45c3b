"""Tests for word tokenization, sliding-window hashing and block-wise processing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from cobasket.llm.batches import with_kernel_columns
from cobasket.llm.documents import sanitized_text
from cobasket.llm.tokens import hash_strings, split_words, window_hashes, window_minima
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    edge_case_rows,
    sliding_windows,
    words_of,
)


def test_splits_words_on_ascii_whitespace_only():
    texts = EDGE_CASE_TEXTS[1:]
    words = split_words(pa.array(["sliced away", *texts])[1:])
    joined = words.joined(np.arange(len(words.codes)), words.counts)
    assert joined.to_pylist() == [" ".join(words_of(text)) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=30), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, width):
    windows = sliding_windows(values, width)
    values = np.array(values, np.int64)
    hashes = window_hashes(values, width).tolist()
    assert (
        len(set(zip(hashes, windows, strict=True)))
        == len(set(hashes))
        == len(set(windows))
    )
    assert window_minima(values, width).tolist() == [min(window) for window in windows]


def test_small_blocks_preserve_row_alignment_and_match_spark_xxhash64(spark):
    hashed_df = with_kernel_columns(
        make_documents(spark, edge_case_rows()),
        lambda texts: {"key": hash_strings(texts)},
        "key long",
        sanitized_text(),
        block_size=40,
    )
    assert hashed_df.filter(col("key") == xxhash64(sanitized_text())).count() == len(
        edge_case_rows()
    )


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert docs_df.select(sanitized_text()).first()[0] == "a\ufffdb"
