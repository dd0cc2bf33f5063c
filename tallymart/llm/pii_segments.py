"""Candidate segment generation and span-level feature extraction for PII detection.

A token is an alphanumeric run or a single other character. A candidate spans at most ``MAX_TOKENS`` tokens on one line
and must contain an anchor: a token with a digit, an ``@``, or a token right after a cue such as a title.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

from tallymart.llm.ragged import prefix_sums
from tallymart.llm.semi_crf import Segments
from tallymart.llm.words import (
    DIGIT,
    IDEOGRAPH,
    SPACE,
    UPPER,
    CharacterBatch,
    RangeHasher,
    combine_hashes,
    runs,
)

MAX_TOKENS = 16
FEATURE_BITS = 17

_CUE_PATTERN = (
    r"\b(?:(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme)\.?|Herr|Frau|Monsieur|Madame|Señora?|[Nn]ame(?: is|:)) "
    r"|(?i:password|passwd|passwort|secret|token|api_?key)[\"']? ?[=:] ?[\"']?"
)
_CUE_REGEX = re.compile(_CUE_PATTERN, re.ASCII)

# Texts that don't match have no anchor and therefore no candidates. The pattern behaves the same in Python and RE2.
ANCHOR_PATTERN = f"[0-9@]|{_CUE_PATTERN}"

_NUMBER, _HEX, _CODE, _SMALL, _CAPITALS, _TITLE, _MIXED, _FIRST_MARK = range(8)
_STARTS_PER_BATCH = 4096
_LOWER_CASE_BIT = 0x20
_PHONE_PREFIX_CODES = [ord("+"), ord("(")]
_LENGTH_BIN_EDGES = [2, 3, 4, 5, 7, 9, 12, 16, 20, 24, 32, 40, 64]
_LUHN_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


class Tokens:
    """The tokens of a batch of texts as one sequence. Line breaks are tokens, and one precedes and follows every text.

    Count features are stored as prefix sums over the tokens, so they take constant time for a segment of any length.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.characters = CharacterBatch(texts)
        code_points = self.characters.points
        char_classes = self.characters.classes
        self.starts, self.ends = runs(
            char_classes != SPACE, (char_classes >= DIGIT) & (char_classes != IDEOGRAPH)
        )
        first_chars = code_points[self.starts]
        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        is_break = first_chars == ord("\n")
        digit_counts = self._per_token(is_digit)
        self._is_word = char_classes[self.starts] >= DIGIT
        self._opens = self._is_word | np.isin(first_chars, _PHONE_PREFIX_CODES)
        self._glued = np.append(False, self.starts[1:] == self.ends[:-1])

        self._form, self._shape = self._forms_and_shapes(digit_counts)
        self._forms = RangeHasher(combine_hashes(self._form, self._glued))
        self._shapes = RangeHasher(combine_hashes(self._shape, self._glued))
        self._word = RangeHasher(code_points | _LOWER_CASE_BIT)(self.starts, self.ends)
        self._last_word = np.maximum.accumulate(
            np.where(self._is_word | is_break, np.arange(len(is_break)), 0)
        )
        self._word_before = np.where(
            is_break[self._last_word],
            self._last_word,
            self._last_word[self._last_word - 1],
        )

        self._breaks = prefix_sums(is_break)
        self._digits = prefix_sums(digit_counts)
        self._gaps = prefix_sums(~self._glued)
        self._capitals = prefix_sums(char_classes[self.starts] == UPPER)
        self._marks = [prefix_sums(first_chars == ord(symbol)) for symbol in "@.:"]
        self._clutter = prefix_sums(
            ~self._opens & ~np.isin(first_chars, list(b"@.:-_/)"))
        )
        self._luhn = _luhn_prefix_sums(code_points[is_digit] - ord("0"))

        is_anchor = (digit_counts > 0) | (first_chars == ord("@"))
        texts_with_offsets = zip(texts, self.characters.text_starts)
        cue_ends = [
            start + cue.end()
            for text, start in texts_with_offsets
            for cue in _CUE_REGEX.finditer(text)
        ]
        is_anchor[np.searchsorted(self.starts, cue_ends)] = True
        self._anchors = prefix_sums(is_anchor)

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments in batches of bounded size."""
        num_tokens = len(self.starts)
        max_ends = np.minimum(np.arange(num_tokens) + MAX_TOKENS, num_tokens)
        candidate_starts = np.flatnonzero(
            self._opens & (self._anchors[max_ends] > self._anchors[:-1])
        )
        for offset in range(0, len(candidate_starts), _STARTS_PER_BATCH):
            starts = np.repeat(
                candidate_starts[offset : offset + _STARTS_PER_BATCH], MAX_TOKENS
            )
            ends = np.minimum(
                starts + 1 + np.arange(len(starts)) % MAX_TOKENS, num_tokens
            )
            has_anchor = self._anchors[ends] > self._anchors[starts]
            is_valid = (
                self._is_word[ends - 1]
                & has_anchor
                & (self._breaks[ends] == self._breaks[starts])
            )
            starts, ends = starts[is_valid], ends[is_valid]
            features = self._describe(starts, ends) | self._describe_surroundings(
                starts, ends
            )
            hashes = [
                combine_hashes(np.full_like(starts, feature_id), *values)
                for feature_id, values in enumerate(features.values(), 1)
            ]
            yield Segments(
                starts, ends, (np.array(hashes).T >> 64 - FEATURE_BITS).astype(np.int32)
            )

    def _describe(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, tuple[np.ndarray, ...]]:
        """Extract the segments' content features, each as a tuple of its component arrays."""

        def clipped_count(sums: np.ndarray, max_count: int) -> np.ndarray:
            return np.minimum(sums[ends] - sums[starts], max_count)

        last_tokens = ends - 1
        char_starts = self.starts[starts]
        digit_counts = clipped_count(self._digits, 24)
        gaps = np.minimum(self._gaps[ends] - self._gaps[starts + 1], 7)
        at_signs, dots, colons = (
            clipped_count(sums, max_count)
            for sums, max_count in zip(self._marks, (2, 4, 8))
        )
        parity = self._digits[ends] % 2
        passes_luhn = (
            self._luhn[parity, self._digits[ends]]
            - self._luhn[parity, self._digits[starts]]
        ) % 10 == 0
        return {
            "bias": (np.zeros_like(starts),),
            "forms": (self._form[starts], self._forms(starts + 1, ends)),
            "shapes": (self._shape[starts], self._shapes(starts + 1, ends)),
            "tokens": (ends - starts, gaps),
            "digits": (digit_counts, passes_luhn & (digit_counts >= 13)),
            "at signs": (at_signs, gaps > 0, clipped_count(self._clutter, 1)),
            "separators": (dots, colons, gaps > 0),
            "capitals": (gaps, clipped_count(self._capitals, 5), digit_counts > 0),
            "length": (
                np.searchsorted(
                    _LENGTH_BIN_EDGES, self.ends[last_tokens] - char_starts
                ),
                gaps > 0,
            ),
            "first shape": (self._shape[starts],),
            "last shape": (self._shape[last_tokens],),
            "first word": (self._word[starts],),
            "last word": (self._word[last_tokens],),
            "prefix": (
                self.characters.hashes(
                    char_starts, np.minimum(char_starts + 2, self.ends[starts])
                ),
            ),
        }

    def _describe_surroundings(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, tuple[np.ndarray, ...]]:
        """Extract context features. A segment counts as truncated if punctuation joins it directly to another word."""
        lookahead = np.minimum(ends + 1, len(self.starts) - 1)
        truncated_left = (
            self._glued[starts] & self._glued[starts - 1] & self._is_word[starts - 2]
        )
        truncated_left &= self._breaks[starts] == self._breaks[starts - 1]
        truncated_right = (
            self._glued[ends] & self._glued[lookahead] & self._is_word[lookahead]
        )
        truncated_right &= self._breaks[lookahead] == self._breaks[ends]
        return {
            "left": (self._form[starts - 1], self._glued[starts], truncated_left),
            "right": (self._form[ends], self._glued[ends], truncated_right),
            "among numbers": tuple(
                self._form[token] == _NUMBER
                for token in (starts - 1, starts, ends - 1, ends)
            ),
            "cue": (self._word[self._last_word[starts - 1]],),
            "earlier cue": (self._word[self._word_before[starts - 1]],),
        }

    def _forms_and_shapes(
        self, digit_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's form (word type, or character for non-words) and shape (form plus length, if relevant)."""
        code_points = self.characters.points
        lengths = self.ends - self.starts
        upper_counts = self._per_token(self.characters.classes == UPPER)
        is_hex = (
            digit_counts + self._per_token(np.isin(code_points, list(b"abcdefABCDEF")))
            == lengths
        )
        form_rules = [
            (~self._is_word, _FIRST_MARK + code_points[self.starts].astype(np.int64)),
            (digit_counts == lengths, _NUMBER),
            ((digit_counts > 0) & is_hex, _HEX),
            (digit_counts > 0, _CODE),
            (upper_counts == 0, _SMALL),
            (upper_counts == lengths, _CAPITALS),
            (upper_counts == 1, _TITLE),
        ]
        form = np.select(*zip(*form_rules), _MIXED)
        length_features = [
            np.minimum(lengths, 20),
            np.searchsorted(_LENGTH_BIN_EDGES, lengths, side="right"),
        ]
        return form, combine_hashes(
            form,
            np.select(
                [digit_counts == lengths, (digit_counts > 0) | (upper_counts > 1)],
                length_features,
            ),
        )

    def _per_token(self, mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, self.starts, dtype=np.int64)


def _luhn_prefix_sums(digits: np.ndarray) -> np.ndarray:
    """Return two Luhn prefix sums, doubling even and odd positions. A number's end offset determines which applies."""
    is_odd = np.arange(len(digits)) % 2
    return np.array(
        [
            prefix_sums(np.where(is_odd == parity, _LUHN_DOUBLED[digits], digits))
            for parity in (0, 1)
        ]
    )
