"""Hashed n-gram features over tokens and word shapes."""

import string

import numpy as np

from skyledger.llm.batches import find_run_starts
from skyledger.llm.hashing import RollingHash, mix_hashes

FEATURE_BITS = 20
TOKEN_ORDER = 2
SHAPE_ORDER = 4

# Longer texts are processed in chunks of this size. Tokens are split at chunk boundaries.
BATCH_BYTES = 1 << 18

_SPACE, _WORD, _MARK, _LINE_BREAK = range(4)
_LOWER, _UPPER, _DIGIT, _ECHO = 1, 2, 4, 8


def _build_byte_lookup(default: int, classes: dict[int, bytes]) -> np.ndarray:
    table = np.full(256, default, np.uint8)
    for value, members in classes.items():
        table[list(members)] = value
    return table


_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_BYTE_CLASSES = _build_byte_lookup(
    _MARK, {_SPACE: b" \t\v\f\r", _WORD: _WORD_BYTES, _LINE_BREAK: b"\n"}
)
_CASE_CLASSES = _build_byte_lookup(
    0,
    {
        _LOWER: string.ascii_lowercase.encode(),
        _UPPER: string.ascii_uppercase.encode(),
        _DIGIT: string.digits.encode(),
    },
)


class NgramHasher:
    """Maps UTF-8 text to hashed n-gram feature indices.

    A token is a lowercased word, a run of punctuation or a line break. A word's shape encodes
    whether it contains lowercase letters, uppercase letters or digits, and whether it repeats the
    previous word. Shapes let a model recognise all-caps text, lists and repetition even in
    out-of-vocabulary words.
    """

    def __init__(self):
        self._hasher = RollingHash(BATCH_BYTES)

    def features(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct feature indices for the full text."""
        indices = np.empty(0, np.int32)
        for start in range(0, len(text), BATCH_BYTES):
            tokens, shapes = self._tokens(text[start : start + BATCH_BYTES])
            ngrams = np.concatenate(
                [
                    *_build_ngrams(tokens, TOKEN_ORDER),
                    *_build_ngrams(~shapes, SHAPE_ORDER),
                ]
            )
            indices = np.append(
                indices, (ngrams >> (64 - FEATURE_BITS)).astype(np.int32)
            )
            indices.sort()
            indices = indices[find_run_starts(indices)]
        return indices

    def _tokens(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        classes = np.frombuffer(text.translate(_BYTE_CLASSES), np.uint8)
        starts = find_run_starts(classes)
        classes = classes[starts]
        tokens = self._hasher.of_pieces(np.frombuffer(text.lower(), np.uint8), starts)

        word_indices = np.flatnonzero(classes == _WORD)
        shape_flags = np.bitwise_or.reduceat(
            np.frombuffer(text.translate(_CASE_CLASSES), np.uint8), starts
        )
        shape_flags[
            word_indices[1:][tokens[word_indices[1:]] == tokens[word_indices[:-1]]]
        ] |= _ECHO
        shapes = np.where(classes == _WORD, shape_flags, tokens)
        non_space_indices = np.flatnonzero(classes != _SPACE)
        return tokens[non_space_indices], shapes[non_space_indices]


def _build_ngrams(tokens: np.ndarray, max_order: int) -> list[np.ndarray]:
    ngrams = [mix_hashes(tokens)]
    for offset in range(1, max_order):
        ngrams.append(mix_hashes(ngrams[-1][:-1] + tokens[offset:]))
    return ngrams
