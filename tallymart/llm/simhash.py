"""Windowed SimHash fingerprints and Hamming radius search."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tallymart.llm.ragged import concat_ranges, prefix_sums

FINGERPRINT_BITS = 64

_STARTS_PER_BATCH = 1 << 14


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the weighted SimHash of ``hashes[start:end]`` for each window. Windows must be sorted by start.

    Uses per-bit prefix sums, so the cost of a window is independent of its size.
    """
    fingerprints = np.empty(len(starts), np.uint64)
    batch_offsets = np.flatnonzero(np.diff(starts // _STARTS_PER_BATCH, prepend=-1))
    for batch_start, batch_end in pairwise([*batch_offsets, len(starts)]):
        low = starts[batch_start]
        high = ends[batch_start:batch_end].max()
        signs = (
            np.unpackbits(hashes[low:high].view(np.uint8))
            .view(np.int8)
            .reshape(-1, FINGERPRINT_BITS)
            * 2
            - 1
        )
        bit_sums = prefix_sums(
            signs * weights[low:high, None].astype(np.int32), np.int32
        )
        for chunk in np.array_split(
            np.arange(batch_start, batch_end),
            (batch_end - batch_start) // _STARTS_PER_BATCH + 1,
        ):
            fingerprints[chunk] = np.packbits(
                bit_sums[ends[chunk] - low] > bit_sums[starts[chunk] - low]
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over fingerprints partitioned by group id.

    Fingerprints are split into blocks. Two fingerprints within ``radius`` bits differ by at most
    ``radius // num_blocks`` bits in some block. Every block value within that distance of an indexed value is stored
    as a key, so one probe per block finds all matches.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        group_ids: np.ndarray,
        radius: int,
        num_blocks: int,
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._bounds = _block_bounds(num_blocks)
        self._tables = []
        for block, flip_masks in enumerate(_build_flip_masks(radius, num_blocks)):
            keys = (
                self._keys(fingerprints, group_ids, block)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def bytes_per_fingerprint(radius: int, num_blocks: int) -> int:
        return 12 * sum(map(len, _build_flip_masks(radius, num_blocks)))

    def search(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return (query position, index position, distance) for every same-group match within the radius."""
        matches = set()
        for block, (keys, entries) in enumerate(self._tables):
            probes = self._keys(fingerprints, group_ids, block)
            starts = np.searchsorted(keys, probes)
            counts = np.searchsorted(keys, probes, side="right") - starts
            query_ids = np.repeat(np.arange(len(probes)), counts)
            candidate_ids = entries[concat_ranges(starts, counts)]
            distances = np.bitwise_count(
                fingerprints[query_ids] ^ self._fingerprints[candidate_ids]
            )
            is_match = distances <= self._radius
            matches.update(
                zip(
                    query_ids[is_match].tolist(),
                    candidate_ids[is_match].tolist(),
                    distances[is_match].tolist(),
                )
            )
        return matches

    def _keys(
        self, fingerprints: np.ndarray, group_ids: np.ndarray, block: int
    ) -> np.ndarray:
        low, high = self._bounds[block]
        return (
            group_ids.astype(np.uint64) << (high - low)
            | (fingerprints >> low) & (1 << high - low) - 1
        )


def _block_bounds(num_blocks: int) -> list[tuple[int, int]]:
    if not 3 <= num_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"A fingerprint is cut into 3 to {FINGERPRINT_BITS} blocks.")
    return list(
        pairwise(
            FINGERPRINT_BITS * block // num_blocks for block in range(num_blocks + 1)
        )
    )


def _build_flip_masks(radius: int, num_blocks: int) -> list[np.ndarray]:
    """Return, for each block, all XOR masks with at most ``radius // num_blocks`` bits set."""
    masks = [
        np.arange(1 << high - low, dtype=np.uint64)
        for low, high in _block_bounds(num_blocks)
    ]
    return [mask[np.bitwise_count(mask) <= radius // num_blocks] for mask in masks]
