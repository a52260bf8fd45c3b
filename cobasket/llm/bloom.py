"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in independent segments.

A key with count ``c`` is quantized to level ``1 + floor(log2 c)`` and inserted once for each level
up to that one. A lookup probes successive levels until the first miss. It never underestimates, and
overestimates by ``d`` levels with a probability of about ``0.012 ** d`` at ten bits per entry.

The high 32 bits of a 64-bit key select its segment. A segment uses only the low 32 bits, the *tag*,
so only four bytes per key need to be shuffled. With a million tags, the collision probability is
about 1 in 4,000. This is small relative to the false positive rate and also only overestimates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cobasket.llm.tokens import combine

BITS_PER_ENTRY = 10

_NUM_HASHES = 4
_MAX_LEVEL = 63
_LOW_32_MASK = np.uint32(2**32 - 1)


def keys_to_segments(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the segment id of each key."""
    return (keys >> 32) % num_segments


def keys_to_tags(keys: np.ndarray) -> np.ndarray:
    """Return the 32-bit tag that represents each key within its segment."""
    return keys.astype(np.int32)


def keys_to_addresses(keys: np.ndarray, num_segments: int) -> np.ndarray:
    """Pack each key's segment id and tag into an equivalent key that sorts by segment."""
    return keys_to_segments(keys, num_segments) << 32 | keys & _LOW_32_MASK


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-scale levels. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    midpoints = np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)
    return midpoints[levels]


def build_segment(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int = BITS_PER_ENTRY
) -> bytes:
    """Build a segment's bit array, sized by entry count for a constant false positive rate."""
    levels = quantize_counts(counts)
    bits = np.zeros(64 * (1 + int(levels.sum()) * bits_per_entry // 64), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _hash_entries(keys, level)
        for hash_idx in range(_NUM_HASHES):
            bits[_bit_position(hashes, hash_idx, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class LogFrequencyFilter:
    """Segments concatenated at byte ``offsets``. A single-segment filter also accepts tags."""

    data: bytes | bytearray
    offsets: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated level of each key, or 0 if the key is not found."""
        data = np.frombuffer(self.data, np.uint8)
        bit_offsets = 8 * self.offsets
        segment_ids = keys_to_segments(
            keys.astype(np.int64, copy=False), len(bit_offsets) - 1
        )
        starts = bit_offsets[segment_ids]
        sizes = np.diff(bit_offsets).astype(np.uint64)[segment_ids]
        levels = np.zeros(len(keys), np.int8)
        active = np.flatnonzero(sizes)
        for level in range(1, _MAX_LEVEL + 1):
            if not len(active):
                break
            hashes = _hash_entries(keys[active], level)
            start = starts[active]
            size = sizes[active]
            present = np.ones(len(active), np.uint8)
            for hash_idx in range(_NUM_HASHES):
                position = start + _bit_position(hashes, hash_idx, size)
                present &= data[position >> 3] >> (position & 7).astype(np.uint8)
            active = active[present.view(bool)]
            levels[active] = level
        return levels


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return combine(keys & _LOW_32_MASK, level).view(np.uint64)


def _bit_position(
    hashes: np.ndarray, hash_idx: int, num_bits: np.ndarray
) -> np.ndarray:
    """Double-hash the two halves of each hash to a position below ``num_bits`` (< 2 ** 32)."""
    return (
        ((hashes + hash_idx * (hashes >> 32)) & _LOW_32_MASK) * num_bits >> 32
    ).view(np.int64)
