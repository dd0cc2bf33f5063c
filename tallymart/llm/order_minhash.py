"""Order MinHash sketches and banded alignment of k-mer sequences.

Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance", 2019.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from tallymart.llm.ragged import Ragged
from tallymart.llm.words import combine_hashes, mix_bits

_HASH_BATCH_SIZE = 1 << 20
_INITIAL_BAND_RADIUS = 32
_ROWS_PER_STEP = 512

# Subtracted before taking the ceiling of a fraction of a length, so 0.8 * 35 gives 28 despite floating-point error.
ROUNDING_EPSILON = 1e-9


def label_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Make a text's k-mer hashes unique by mixing in each k-mer's occurrence index."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence_indices = np.empty(len(kmers), np.uint64)
    occurrence_indices[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return kmers ^ mix_bits(occurrence_indices)


def sketch(text_kmers: Ragged, bands: int, picks: int) -> Ragged:
    """Compute one LSH bucket key per band for each text that has k-mers.

    Each band selects the ``picks`` smallest labelled k-mers under its own hash function. They are combined in text
    order, so texts with the same passages in a different order tend to get different keys.
    """
    multipliers = (
        mix_bits(np.arange(1, bands + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )[:, None]
    selected = [
        _select_min_hashes(label_occurrences(kmers), multipliers, picks)
        for kmers in text_kmers
        if len(kmers)
    ]
    signatures = np.array(selected, np.uint64).reshape(-1, picks)
    keys = combine_hashes(np.arange(len(signatures)) % bands, *signatures.T)
    return Ragged.of_lengths(
        keys.view(np.int64), np.where(text_kmers.lengths > 0, bands, 0)
    )


def _select_min_hashes(
    labelled_kmers: np.ndarray, multipliers: np.ndarray, picks: int
) -> np.ndarray:
    positions = np.empty((len(multipliers), picks), np.int64)
    step = max(_HASH_BATCH_SIZE // len(labelled_kmers), 1)
    for start in range(0, len(multipliers), step):
        hashes = labelled_kmers.astype(np.uint32) * multipliers[start : start + step]
        for rank in range(picks):
            positions[start : start + step, rank] = min_indices = hashes.argmin(axis=1)
            hashes[np.arange(len(hashes)), min_indices] = 0xFFFFFFFF
    positions.sort(axis=1)
    return labelled_kmers[positions]


def meets_alignment_threshold(
    first: np.ndarray, second: np.ndarray, similarity: float
) -> bool:
    """Return whether an alignment matches at least a ``similarity`` fraction of the longer sequence's k-mers, in order.

    The band starts narrow and doubles, up to the maximum width that an alignment meeting the threshold could need.
    """
    shorter, longer = sorted((first, second), key=len)
    min_matches = math.ceil(similarity * len(longer) - ROUNDING_EPSILON)
    if (
        len(
            np.intersect1d(
                label_occurrences(first), label_occurrences(second), assume_unique=True
            )
        )
        < min_matches
    ):
        return False
    max_radius = len(shorter) - min_matches
    radius = _INITIAL_BAND_RADIUS
    while (
        count_banded_matches(shorter.tolist(), longer.tolist(), min(radius, max_radius))
        < min_matches
    ):
        if radius >= max_radius:
            return False
        radius *= 2
    return True


def count_banded_matches(shorter: list[int], longer: list[int], slack: int) -> int:
    """Return the longest common subsequence (LCS) length within a band around the start and end diagonals.

    Each row of the alignment table is a bit vector, with a zero at each column where the match count increases
    (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004). The band has radius ``slack`` but advances in
    blocks of rows, so matches slightly outside that radius may also count.
    """
    lookahead = len(longer) - len(shorter) + slack
    row, left, right, prefix_matches = 0, 0, 0, 0
    for row_start in range(0, len(shorter), _ROWS_PER_STEP):
        new_left = max(row_start - slack, 0)
        new_right = min(row_start + _ROWS_PER_STEP + lookahead, len(longer))
        shift = new_left - left
        overlap = right - new_left
        band_mask = (1 << (new_right - new_left)) - 1
        prefix_matches += shift - (row & ((1 << shift) - 1)).bit_count()
        row = (row >> shift) | (band_mask >> overlap << overlap)
        left, right = new_left, new_right

        kmers = shorter[row_start : row_start + _ROWS_PER_STEP]
        column_masks = _build_column_masks(set(kmers), longer[left:right])
        for kmer in kmers:
            match_bits = row & column_masks.get(kmer, 0)
            row = ((row + match_bits) | (row - match_bits)) & band_mask
    return prefix_matches + right - left - row.bit_count()


def _build_column_masks(target_kmers: set[int], band: list[int]) -> dict[int, int]:
    """Map each target k-mer in the band to a bitmask of the columns where it occurs."""
    masks: dict[int, bytearray] = defaultdict(lambda: bytearray(len(band) // 8 + 1))
    for column, kmer in enumerate(band):
        if kmer in target_kmers:
            masks[kmer][column // 8] |= 1 << column % 8
    return {kmer: int.from_bytes(mask, "little") for kmer, mask in masks.items()}
