"""Flat token arrays for a batch of texts, and 64-bit sliding-window hashes over them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

# Matches the seed of Spark's xxhash64, so a string has the same hash in Python and in Spark SQL.
_SEED = 42

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens for a batch of texts.

    Text ``i`` consists of the tokens ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> Tokens:
        """Build from a flat array of tokens and the offsets that delimit the texts."""
        encoded = tokens.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def keys(self) -> np.ndarray:
        """The hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.keys[self.codes]

    def totals(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token boolean or integer values for each text."""
        return np.diff(counts_to_offsets(token_values)[self.offsets])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-token window that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def joined(self, selection: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected tokens with spaces, into strings of ``counts`` tokens each."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes[selection]), counts), " "
        )


def split_words(texts: pa.Array) -> Tokens:
    """Split each text on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return Tokens.of(
        tokens.filter(is_word),
        counts_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of :func:`text_bytes`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes as a signed 64-bit integer."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = map(xxh64_intdigest, values, repeat(_SEED))
    return np.fromiter(digests, np.uint64, len(values)).view(np.int64)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes element-wise into one order-sensitive hash."""
    mixed = first.view(np.uint64) * _GOLDEN_GAMMA + np.asarray(second, np.int64).view(
        np.uint64
    )
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> 31
        mixed *= multiplier
    return (mixed ^ (mixed >> 31)).view(np.int64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` hashes, indexed by start position."""
    return _fold_windows(hashes, width, combine)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, indexed by start position."""
    return _fold_windows(values, width, np.minimum)


def _fold_windows(values: np.ndarray, width: int, merge) -> np.ndarray:
    """Reduce sliding windows by doubling: merge possibly overlapping pairs up to ``width``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values
