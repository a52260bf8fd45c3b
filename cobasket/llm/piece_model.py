"""SentencePiece model loading and Viterbi segmentation of words into subword pieces."""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from cobasket.llm.tokens import Tokens, bytes_to_strings, text_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# The largest published vocabularies are about 5 MB.
_MAX_MODEL_BYTES = 64 * 2**20

# SentencePiece's space marker, and its unknown-piece penalty relative to the lowest piece score.
_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0

# The transition and score caches are cleared when their combined entry count exceeds this.
_MAX_CACHE_SIZE = 2**19


def broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Broadcast a model file, defaulting to the 32k vocabulary in ``$TOKENIZER_DIR``."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    if model_path.stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be a SentencePiece model")
    serialized = model_path.read_bytes()
    load_model(serialized)
    return spark.sparkContext.broadcast(serialized)


@lru_cache(maxsize=1)
def load_model(serialized: bytes) -> PieceModel:
    """Deserialize a model. Each worker reuses the model and its caches across tasks."""
    return PieceModel(serialized)


class _MemoCache(dict):
    """A dict that computes missing values on first access. A cache hit is a plain dict lookup."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str):
        value = self[key] = self._compute(key)
        return value


class PieceModel:
    """A unigram or BPE vocabulary with no user-defined symbols and no pieces that span words.

    In a unigram model, a path's score is the sum of its pieces' log probabilities. A BPE model
    stores merge ranks instead, and summing those would not reproduce the BPE segmentation. However,
    a segmentation matches BPE if and only if running BPE on each adjacent pair of pieces yields
    that same pair (Berglund and van der Merwe, 2023). Such transitions score 0, and all others
    score ``-inf``. In both cases, the best path to a position depends only on the preceding text.
    """

    def __init__(self, serialized: bytes) -> None:
        self._processor = model = SentencePieceProcessor(model_proto=serialized)
        self.unknown_id = model.unk_id()
        self.adds_space = model.normalize("a").startswith(_WORD_BOUNDARY_MARKER)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces = []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_WORD_BOUNDARY_MARKER, " ").encode())
                self._ids[piece] = piece_id
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("The model has pieces that span several words")

        self.surfaces = pa.array(surfaces, pa.binary())
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[: end + 1] for piece in self._ids for end in range(len(piece))
        }
        is_bpe = all(score.is_integer() for score in self._scores.values())
        self._step_score = self._merge_step if is_bpe else self._unigram_step
        self._forget()

    def marked_words(self, texts: pa.Array) -> Tokens:
        """Apply the model's normalization, then split the texts before each run of spaces."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        data, offsets = text_bytes(pa.array(normalized, pa.string()))
        byte0, byte1, byte2 = _WORD_BOUNDARY_MARKER.encode()
        marker_pos = np.flatnonzero(data == byte0)
        marker_pos = marker_pos[
            (data[marker_pos + 1] == byte1) & (data[marker_pos + 2] == byte2)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[marker_pos[np.diff(marker_pos, prepend=-4) > 3]] = True
        boundaries = np.flatnonzero(is_boundary)
        return Tokens.of(
            bytes_to_strings(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def split(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word's Viterbi path.

        Iterating over sorted words is a depth-first traversal of their trie. ``lattice`` is the
        traversal stack, holding each prefix's forward score and last piece, so a shared prefix is
        scored only once.
        """
        lattice = [(0.0, "", self._moves[""])]
        prev_word = ""
        for word in words:
            if self._remembered > _MAX_CACHE_SIZE:
                self._forget()
                lattice = [(0.0, "", self._moves[""])]
                prev_word = ""
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del lattice[prefix_len + 1 :]
            transitions = lattice[-1][2]
            for next_char in word[prefix_len:]:
                transitions, candidates = transitions[next_char]
                best_score, best_piece = -math.inf, next_char
                for start, piece, step_scores in candidates:
                    score, prev_piece, _ = lattice[start]
                    score += step_scores[prev_piece]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if score == 0:
                            break
                lattice.append((best_score, best_piece, transitions))
            prev_word = word
            yield self._backtrack(lattice)

    def _backtrack(self, lattice: list[tuple[float, str, _MemoCache]]) -> list[int]:
        ids, end = [], len(lattice) - 1
        while end:
            piece = lattice[end][1]
            end -= len(piece)
            if (piece_id := self._ids.get(piece)) is not None:
                ids.append(piece_id)
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        ids.reverse()
        return ids

    def _forget(self) -> None:
        """Reset the ``_moves[state][char]`` and ``_step_scores[piece][prev_piece]`` caches."""

        def compute_and_count(compute: Callable, outer_key: str, inner_key: str):
            self._remembered += 1
            return compute(outer_key, inner_key)

        self._remembered = 0
        self._moves = _MemoCache(
            lambda state: _MemoCache(partial(compute_and_count, self._move, state))
        )
        self._step_scores = _MemoCache(
            lambda piece: _MemoCache(
                partial(compute_and_count, self._step_score, piece)
            )
        )

    def _move(
        self, state: str, char: str
    ) -> tuple[_MemoCache, list[tuple[int, str, _MemoCache]]]:
        """Advance by ``char`` from ``state``, the longest text suffix that is a prefix of a piece.

        Return the next state's transitions and each piece ending there, with its negative start
        offset and step scores.
        """
        suffixes = [sys.intern(state[start:] + char) for start in range(len(state) + 1)]
        transitions = self._moves[
            next((suffix for suffix in suffixes if suffix in self._beginnings), "")
        ]
        pieces = [
            suffix for suffix in suffixes if suffix in self._ids or len(suffix) == 1
        ]
        return transitions, [
            (-len(piece), piece, self._step_scores[piece]) for piece in pieces
        ]

    def _unigram_step(self, piece: str, prev_piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_step(self, piece: str, prev_piece: str) -> float:
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            pairs = map(str.__add__, symbols, symbols[1:])
            scores = [self._scores.get(pair, -math.inf) for pair in pairs]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -math.inf:
                break
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )
