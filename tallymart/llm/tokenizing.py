"""Batch text encoding with the tokenizers library, caching the token ids of repeated words."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymart.llm.bpe import BYTE_TO_CHAR
from tallymart.llm.piece_memo import PieceMemo
from tallymart.llm.ragged import Ragged

# The tokenizer.json pipeline of a lowercasing word-level tokenizer, which discards whitespace.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# For pieces matching this pattern, the pipeline only lowercases and splits off trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_CAPITAL = np.isin(np.arange(256), list(string.ascii_uppercase.encode()))
_IS_MARK = np.isin(np.arange(256), list(b".,:;!?"))
_AS_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))


class TextEncoder:
    """Per-task encoder for a ``tokenizer.json``. Does not add special tokens, pad or truncate.

    With a word-level tokenizer, texts are split on whitespace and the token ids of each piece are cached and
    concatenated. Other tokenizers encode each text in full. Both paths produce the same ids.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._tokenize_word = self._tokenizer.model.tokenize
        self._memo = PieceMemo() if _is_word_level(self._tokenizer) else None

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode texts as token ids. Avoids the library's multithreaded batch API because a task has one core."""
        if self._memo is None:
            return _flatten_token_ids(map(self._encode_whole, texts.to_pylist()))
        utf8_texts = texts.cast(pa.large_binary()).to_pylist()
        buffer, starts, ends = _pretokenize(b" ".join([b"", *utf8_texts, b""]))
        text_offsets = np.cumsum([1, *(len(text) + 1 for text in utf8_texts)])
        ids = self._memo.ids(
            buffer,
            starts,
            ends,
            lambda pieces: _flatten_token_ids(map(self._encode_piece, pieces)),
        )
        return ids.joined(np.searchsorted(starts, text_offsets))

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if piece.isalpha():
            tokens = self._tokenize_word(text.lower())
        elif word_match := _PLAIN_WORD.fullmatch(text):
            byte_level_word = (
                word_match[1].lower().encode().decode("latin-1").translate(BYTE_TO_CHAR)
            )
            tokens = self._tokenize_word(byte_level_word) + self._tokenize_word(
                word_match[2]
            )
        else:
            return self._encode_whole(text)
        return [token.id for token in tokens]

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _pretokenize(text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Normalize ``text`` for cache lookup and return it with the start and end offsets of its pieces.

    ``text`` must start and end with a space. Two tokenizer steps are applied early so that ``Word`` and ``word,`` share
    the cache entry for ``word``: a leading capital is lowercased unless a combining accent might follow, and a trailing
    punctuation mark after a letter becomes a separate piece.
    """
    data = np.frombuffer(text.translate(_AS_SPACES), np.uint8).copy()
    non_space = data != ord(" ")
    starts, ends = (
        (np.flatnonzero(non_space[1:] != non_space[:-1]) + 1).reshape(-1, 2).T
    )
    uppercase_starts = starts[_IS_CAPITAL[data[starts]]]
    data[uppercase_starts[data[uppercase_starts + 1] < 0x80]] += ord("a") - ord("A")
    split_indices = np.flatnonzero(_IS_MARK[data[ends - 1]])
    split_indices = split_indices[_IS_LETTER[data[ends[split_indices] - 2]]]
    splits = ends[split_indices] - 1
    return (
        data.tobytes(),
        np.insert(starts, split_indices + 1, splits),
        np.insert(ends, split_indices, splits),
    )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> Ragged:
    ids, offsets = array("i"), [0]
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return Ragged(np.frombuffer(ids, np.intc), np.array(offsets))


def _is_word_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the supported word-level pipeline.

    Added tokens must also be in angle brackets, so that none spans pieces or occurs inside a plain word.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    return (
        json.loads(tokenizer.normalizer.__getstate__()).get("normalizers")
        == _WORD_LEVEL_NORMALIZERS
        and json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers")
        == _WORD_LEVEL_SPLITS
        and all(
            re.fullmatch(r"<\S+>", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
