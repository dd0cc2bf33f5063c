"""A token id cache for short pieces of text, backed by a hash table with vectorized NumPy lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallymart.llm.ragged import Ragged
from tallymart.llm.words import combine_hashes

_KEY_BYTES = 24
_KEY = np.dtype((np.void, _KEY_BYTES))
_SLOT_BITS = 22
_EMPTY = -1

# Key padding, indexed by piece length. The pad byte 0xFF never occurs in valid UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class PieceMemo:
    """A cache of token ids, keyed by the piece's own bytes so that hash collisions never cause false hits.

    The cache stops growing at ``max_entries`` and never evicts, since frequent words are cached by then. This limits
    memory to about 120 MB for typical words. Pieces longer than 24 bytes are never cached.
    """

    def __init__(self, max_entries: int = 1 << _SLOT_BITS - 1) -> None:
        self._entries = 0
        self._slots = np.full(1 << _SLOT_BITS, _EMPTY, np.int32)
        self._keys = np.zeros(
            (np.clip(max_entries, 1, len(self._slots) // 2), _KEY_BYTES // 8), np.uint64
        )
        self._ids = np.zeros(0, np.int32)
        self._offsets = np.zeros(1, np.int64)

    def ids(
        self,
        text: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
        encode: Callable[[list[bytes]], Ragged],
    ) -> Ragged:
        """Return the token ids of each ``text[start:end]``, which must be UTF-8. Call ``encode`` for cache misses."""
        keys = _keys(text, starts, ends)
        is_cacheable = ends - starts <= _KEY_BYTES
        entries = np.where(is_cacheable, self._find(keys), _EMPTY)
        misses = np.flatnonzero(is_cacheable & (entries == _EMPTY))
        oversized = np.flatnonzero(~is_cacheable)
        _, unique_indices, inverse = np.unique(
            keys[misses].view(_KEY)[:, 0], return_index=True, return_inverse=True
        )
        entries[misses] = self._entries + inverse
        entries[oversized] = (
            self._entries + len(unique_indices) + np.arange(len(oversized))
        )

        to_encode = np.concatenate([misses[unique_indices], oversized])
        self._store(
            encode(
                [
                    text[start:end]
                    for start, end in zip(
                        starts[to_encode].tolist(), ends[to_encode].tolist()
                    )
                ]
            )
        )
        self._insert(keys[misses[unique_indices][: len(self._keys) - self._entries]])
        return Ragged(self._ids, self._offsets).take(entries)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's entry index, or ``_EMPTY`` if absent. Collisions are resolved by linear probing."""
        slots = _hash_to_slots(keys)
        entries = self._slots.take(slots)
        collisions = np.flatnonzero(self._holds_another(entries, keys))
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = self._slots.take(slots[collisions], mode="wrap")
            collisions = collisions[
                self._holds_another(entries[collisions], keys[collisions])
            ]
        return entries

    def _holds_another(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        first, second, third = (self._keys.take(entries, axis=0) != keys).T
        return (first | second | third) & (entries != _EMPTY)

    def _store(self, ids: Ragged) -> None:
        """Append token ids after the cached ones. The next batch overwrites them unless their keys are inserted."""
        write_offset = self._offsets[self._entries]
        self._ids = _write_to_buffer(self._ids, write_offset, ids.values)
        self._offsets = _write_to_buffer(
            self._offsets, self._entries, write_offset + ids.offsets
        )

    def _insert(self, keys: np.ndarray) -> None:
        """Append distinct new keys as entries. If several collide on a free slot, one takes it and the rest reprobe."""
        entries = self._entries + np.arange(len(keys))
        slots = _hash_to_slots(keys)
        self._keys[entries] = keys
        self._entries += len(keys)
        while len(entries):
            is_free = self._slots[slots] == _EMPTY
            self._slots[slots[is_free]] = entries[is_free]
            is_pending = self._slots[slots] != entries
            entries = entries[is_pending]
            slots = (slots[is_pending] + 1) % len(self._slots)


def _keys(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sliding_windows = np.ndarray(
        len(text) + 1, _KEY, text + bytes(_KEY_BYTES), strides=(1,)
    )
    keys = sliding_windows[starts].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys |= _PADDING.take(ends - starts, axis=0, mode="clip")
    return keys


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (combine_hashes(*keys.T) >> 64 - _SLOT_BITS).view(np.int64)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the buffer, reallocating with 50% spare capacity if they don't fit."""
    end = start + len(values)
    if end > len(buffer):
        buffer = np.pad(buffer[:start], (0, len(values) + end // 2))
    buffer[start:end] = values
    return buffer
