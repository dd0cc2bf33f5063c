"""Byte-level BPE encoding and decoding, vectorized with NumPy.

Each task pre-tokenizes a batch of texts into words, deduplicates them and stores their symbols in one flat array. In
each round, every unfinished word merges its lowest-ranked pair. Only pairs adjacent to a merge are looked up again,
by binary search over the sorted pair keys. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tallymart.llm.documents import limit_arrow_batch_size, map_texts, sanitize_text
from tallymart.llm.ragged import Ragged, find_sorted

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 3 << 19

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Bytes that map to their own code point in a byte-level vocabulary. The rest map to code points from U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(code_point)
    for code_point, byte in enumerate(
        sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=256
    )
}


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary."""

    token_bytes: Ragged
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added_tokens: dict[bytes, int]
    character_classes: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizer.json`` on the driver. The vocabulary is serialized to the executors with the job."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = {
            ord(character): byte for byte, character in BYTE_TO_CHAR.items()
        }
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys)
        return cls(
            token_bytes=Ragged.of_bytes(
                pa.array([id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)])
            ),
            byte_ids=np.array(
                [vocab[BYTE_TO_CHAR[byte]] for byte in range(256)], np.int32
            ),
            pair_keys=keys[ranks],
            pair_ranks=np.append(ranks, _NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            added_tokens=added_tokens,
            character_classes=_build_character_classes(),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as token ids. Added tokens, such as an end-of-text marker, map directly to their ids."""
        text_bytes = Ragged.of_bytes(texts)
        bounds = self._word_bounds(text_bytes)
        words = Ragged(text_bytes.values, bounds).to_binary().dictionary_encode()
        word_bytes = Ragged.of_bytes(words.dictionary)
        symbols = self.byte_ids[word_bytes.values]
        keep_mask = np.ones(len(word_bytes.values), bool)
        for token, token_id in self.added_tokens.items():
            if (word_id := words.dictionary.index(token).as_py()) >= 0:
                symbols[word_bytes.offsets[word_id]] = token_id
                keep_mask[
                    word_bytes.offsets[word_id] + 1 : word_bytes.offsets[word_id + 1]
                ] = False
        merged = self._merge(Ragged(symbols, word_bytes.offsets).where(keep_mask))
        return merged.take(words.indices.to_numpy()).joined(
            np.searchsorted(bounds, text_bytes.offsets)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each id sequence to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.token_bytes)))
        texts = self.token_bytes.take(valid_ids.values).joined(valid_ids.offsets)
        return [text.tobytes().decode(errors="replace") for text in texts]

    def _word_bounds(self, text_bytes: Ragged) -> np.ndarray:
        """Return the start offset of each word, followed by the end offset.

        A word is a contraction, or a run of one character class with at most one leading space.
        """
        raw_bytes = text_bytes.values.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
        classes = self.character_classes.take(code_points, mode="clip")
        added_spans = np.searchsorted(
            offsets, self._added_token_spans(raw_bytes, text_bytes.offsets.tolist())
        )
        is_boundary = np.zeros(len(offsets), bool)
        is_boundary[np.searchsorted(offsets, text_bytes.offsets)] = True
        is_boundary[added_spans.ravel()] = True

        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_word_start[1:-1] & ~is_boundary[1:-1]
        )
        is_word_start[last_spaces] = True
        is_word_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, start=1):
                matches = matches[~is_boundary[matches + step]]
                matches = matches[code_points[matches + step] == letter]
            is_word_start[matches + 1] = False
            is_word_start[matches + 1 + len(suffix)] = True
        for start, end in added_spans.tolist():
            is_word_start[start + 1 : end] = False
        return offsets[is_word_start]

    def _added_token_spans(
        self, raw_bytes: bytes, text_bounds: Sequence[int]
    ) -> np.ndarray:
        present_tokens = sorted(
            (token for token in self.added_tokens if token in raw_bytes),
            key=len,
            reverse=True,
        )
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        text_ranges = zip(text_bounds, text_bounds[1:]) if present_tokens else ()
        spans = [
            match.span()
            for start, end in text_ranges
            for match in pattern.finditer(raw_bytes, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges to non-empty words. ``ranks[i]`` is the merge rank of symbols ``i`` and ``i + 1``."""
        symbols, word_ids = words.values, words.owners()
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols))
            )
            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            merge_positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self.merged_ids[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            active_positions = np.flatnonzero(is_active)
            symbols = symbols[active_positions]
            word_ids = word_ids[active_positions]
            ranks = ranks[active_positions]
            merge_positions = np.searchsorted(active_positions, merge_positions)
            changed_positions = np.concatenate(
                [merge_positions[merge_positions > 0] - 1, merge_positions]
            )
            ranks[changed_positions] = self._ranks(symbols, word_ids, changed_positions)
        word_ids = np.concatenate(finished_word_ids)
        ordered_symbols = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return Ragged.of_lengths(
            ordered_symbols, np.bincount(word_ids, minlength=len(words))
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pair_indices = find_sorted(
            self.pair_keys,
            symbols[positions].astype(np.int64) << 32 | symbols[next_positions],
        )
        in_same_word = (next_positions > positions) & (
            word_ids[next_positions] == word_ids[positions]
        )
        return np.where(in_same_word, self.pair_ranks[pair_indices], _NO_MERGE)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, including duplicates. Null or empty text has no ids.

    Args:
        packed: Return the ids as packed little-endian 32-bit integers instead of an array.
        round_trip: Add a ``decoded`` column with the text decoded from the ids.
    """

    def encode_slice(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        ids = vocabulary.encode(batch["text"])
        id_column = (
            Ragged(ids.values.astype("<i4", copy=False), ids.offsets).to_binary()
            if packed
            else ids.to_lists()
        )
        return [
            ids.lengths,
            id_column,
            *([pa.array(vocabulary.decode(ids))] if round_trip else []),
        ]

    output_ddl = (
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * round_trip
    )
    return map_texts(
        docs.select("doc_id", sanitize_text()), encode_slice, output_ddl, _SLICE_BYTES
    )


def decode(tokens_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids``. Null arrays and null ids decode to empty text."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged.of_lengths(id_lists.flatten().fill_null(-1).to_numpy(), lengths)
        return pa.array(vocabulary.decode(ids), pa.string())

    return limit_arrow_batch_size(tokens_df).select(
        "doc_id", F.arrow_udf(decode_batch, "string")("token_ids").alias("text")
    )


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _build_character_classes() -> np.ndarray:
    """Classify letters, numbers and whitespace with the tokenizers library, since Unicode versions differ.

    All characters in these classes are within the first four Unicode planes.
    """
    classes = np.full(0x40000, _OTHER, np.uint8)
    characters = "".join(
        "\0" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(len(classes))
    )
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(characters):
            classes[start:end] = char_class
    return classes


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefix space or word affixes is supported."
        )
