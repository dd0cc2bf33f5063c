"""Vectorized 64-bit hashing of the words and word shingles in a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallymart.llm.ragged import Ragged, prefix_sums

SPACE, LINE_BREAK, PUNCTUATION, SYMBOL, CONTROL, DIGIT, LOWER, UPPER, IDEOGRAPH = range(
    9
)
NUM_CHARACTER_CLASSES = IDEOGRAPH + 1

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MODULUS = 1 << 64
_FIRST_EAST_ASIAN = "\u2e80"
_ASCII_SYMBOLS = "#%&*@\\_{}"


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return LINE_BREAK if character == "\n" else SPACE
    if category == "Lo" and character >= _FIRST_EAST_ASIAN:
        return IDEOGRAPH
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if character in _ASCII_SYMBOLS:
        return SYMBOL
    return {"N": DIGIT, "P": PUNCTUATION, "S": SYMBOL}.get(category[0], CONTROL)


# Covers the first two Unicode planes. Higher code points are clipped to the last entry, an ideograph.
_CLASS_BY_CODE_POINT = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x20001)], np.uint8
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer arrays element-wise into one hash per row."""
    hashes = first.astype(np.uint64)
    for other in others:
        hashes = hashes * np.uint64(_HASH_BASE) + other.astype(np.uint64)
    return mix_bits(hashes)


class RangeHasher:
    """Polynomial rolling hash that hashes any range of an integer array in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.multiply.accumulate(
            np.broadcast_to(np.uint64(_HASH_BASE), len(values) + 1)
        )
        self._sums = prefix_sums((values + 1) * self._powers[:-1], np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = len(self._powers) - 1
        aligned_sums = (self._sums[ends] - self._sums[starts]) * self._powers[
            length - starts
        ]
        return mix_bits(
            aligned_sums * np.uint64(pow(_HASH_BASE, -length, _HASH_MODULUS))
        )


class CharacterBatch:
    """A batch of texts as one array of code points, with a newline before each text and after the last."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = 1 + prefix_sums(
            np.array([len(text) + 1 for text in texts], np.int64)
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> CharacterBatch:
        """Build a batch of case-folded texts."""
        return cls([text.casefold() for text in texts.to_pylist()])

    @cached_property
    def classes(self) -> np.ndarray:
        return _CLASS_BY_CODE_POINT.take(self.points, mode="clip")

    @cached_property
    def hashes(self) -> RangeHasher:
        return RangeHasher(self.points)

    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets. A word is an alphanumeric run or a single East Asian character."""
        in_word = self.classes >= DIGIT
        return runs(in_word, in_word & (self.classes != IDEOGRAPH))

    def by_text(self, positions: np.ndarray, values: np.ndarray) -> Ragged:
        """Group ``values`` by source text using their character ``positions``, which must be in ascending order."""
        return Ragged(values, np.searchsorted(positions, self.text_starts))


def runs(mask: np.ndarray, can_merge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of runs in ``mask``. Neighbours share a run if both are set in ``can_merge``."""
    boundary = ~(can_merge[1:] & can_merge[:-1])
    return (
        np.flatnonzero(mask & np.append(True, boundary)),
        np.flatnonzero(mask & np.append(boundary, True)) + 1,
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each text's words, ignoring case, punctuation and whitespace."""
    characters = CharacterBatch.folded(texts)
    starts, ends = characters.word_bounds()
    return characters.by_text(starts, characters.hashes(starts, ends))


def shingle_starts(words: Ragged, width: int) -> Ragged:
    """Return the indices in ``words.values`` where a full shingle of ``width`` words starts, grouped by text."""
    indices = np.arange(len(words.values))
    return Ragged(indices, words.offsets).where(
        indices + width <= np.repeat(words.offsets[1:], words.lengths)
    )


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles in order. A shorter non-empty text is hashed as a single shingle."""
    text_ends = np.repeat(words.offsets[1:], words.lengths)
    indices = np.arange(len(text_ends))
    is_start = indices + width <= text_ends
    is_start[words.offsets[:-1][words.lengths > 0]] = True
    hashes = RangeHasher(words.values)(indices, np.minimum(indices + width, text_ends))
    return Ragged(hashes, words.offsets).where(is_start)
