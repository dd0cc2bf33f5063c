"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A segmentation is a set of non-overlapping candidates, each with a label. Its score is the sum of the segments' feature
weights for those labels, plus a transition weight for each pair of adjacent segments. Tokens outside all segments
score 0.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segments(NamedTuple):
    """Candidate token spans from ``starts`` to ``ends`` (exclusive), each with a row of feature indices."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class Batch(NamedTuple):
    """Candidates from several short sequences, with sequence-relative positions. ``labels`` is -1 for negatives."""

    segments: Segments
    sequences: np.ndarray
    labels: np.ndarray


class _Path(NamedTuple):
    score: float
    last: tuple[int, int, int] | None = None
    before: int = 0


@dataclass(frozen=True)
class SemiCrf:
    """A semi-Markov CRF with ``weights`` indexed by (feature, label) and ``transitions`` by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[Batch],
        num_features: int,
        num_labels: int,
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> SemiCrf:
        """Maximize the likelihood of the labelled segmentations using AdaGrad."""
        model = cls(
            np.zeros((num_features, num_labels), np.float32),
            np.zeros((num_labels, num_labels)),
        )
        weight_accumulator = np.full_like(model.weights, 0.1)
        transition_accumulator = np.ones_like(model.transitions)
        for batch in [*batches] * epochs:
            score_grad, transition_grad = model.expectations(batch)
            gold_indices = np.flatnonzero(batch.labels >= 0)
            score_grad[gold_indices, batch.labels[gold_indices]] -= 1
            transition_grad -= _count_label_transitions(batch, num_labels)

            active_features, inverse = np.unique(
                batch.segments.features, return_inverse=True
            )
            weight_grad = np.column_stack(
                [
                    np.bincount(inverse.ravel(), row.repeat(inverse.shape[1]))
                    for row in score_grad.T
                ]
            )
            weight_accumulator[active_features] += weight_grad**2
            model.weights[active_features] -= (
                learning_rate
                * weight_grad
                / np.sqrt(weight_accumulator[active_features])
            )
            transition_accumulator += transition_grad**2
            model.transitions[:] -= (
                learning_rate * transition_grad / np.sqrt(transition_accumulator)
            )
        return model

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each candidate's score for each label."""
        return sum(self.weights[column] for column in features.T)

    def expectations(self, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
        """Compute (candidate, label) marginals and expected transition counts using forward-backward."""
        (starts, ends, features), seq_ids = batch.segments, batch.sequences
        potentials = np.exp(self.scores(features), dtype=float)
        transition_potentials = np.exp(self.transitions)
        max_length = ends.max()
        num_seqs = seq_ids.max() + 1
        num_labels = len(transition_potentials)

        # Forward pass: total weight of the prefixes that end outside any segment, or with a segment of each label.
        alpha_outside = np.ones((max_length + 1, num_seqs, 1))
        alpha_end = np.zeros((max_length + 1, num_seqs, num_labels))
        alpha_start = np.ones_like(alpha_end)
        for end in range(1, max_length + 1):
            rows = np.flatnonzero(ends == end)
            np.add.at(
                alpha_end[end],
                seq_ids[rows],
                alpha_start[starts[rows], seq_ids[rows]] * potentials[rows],
            )
            alpha_outside[end] = alpha_outside[end - 1] + alpha_end[end - 1].sum(
                axis=1, keepdims=True
            )
            alpha_start[end] = (
                alpha_outside[end] + alpha_end[end] @ transition_potentials
            )

        # Backward pass: total weight of the suffixes that start with, or follow, a segment of each label.
        beta_start = np.zeros_like(alpha_end)
        beta_end = np.ones_like(alpha_end)
        normalizer = np.ones((num_seqs, 1))
        for start in reversed(range(max_length)):
            rows = np.flatnonzero(starts == start)
            np.add.at(
                beta_start[start],
                seq_ids[rows],
                potentials[rows] * beta_end[ends[rows], seq_ids[rows]],
            )
            beta_end[start] = normalizer + beta_start[start] @ transition_potentials.T
            normalizer = normalizer + beta_start[start].sum(axis=1, keepdims=True)

        marginals = (
            alpha_start[starts, seq_ids]
            * potentials
            * beta_end[ends, seq_ids]
            / normalizer[seq_ids]
        )
        return marginals, transition_potentials * (
            alpha_end.reshape(-1, num_labels).T
            @ (beta_start / normalizer).reshape(-1, num_labels)
        )

    def decode(self, blocks: Iterable[Segments]) -> list[tuple[int, int, int]]:
        """Return the Viterbi segmentation as (start, end, label) tuples. Ties go to the earliest segment end.

        A labelled candidate that scores below zero even with the best transitions cannot be on the best path. These
        candidates are pruned from each block, which keeps memory usage low on long sequences.
        """
        prune_threshold = -2 * max(self.transitions.max(), 0.0)
        candidates: list[tuple[int, int, int, float]] = []
        for starts, ends, features in blocks:
            scores = self.scores(features)
            rows, labels = np.nonzero(scores > prune_threshold)
            candidates += zip(
                ends[rows].tolist(),
                starts[rows].tolist(),
                labels.tolist(),
                scores[rows, labels].tolist(),
            )

        paths, path_ids_by_end = [_Path(0.0)], {}
        best_path_ends, best_path_ids = [-1], [0]
        for end, start, label, score in sorted(candidates):
            backpointer = best_path_ids[bisect_right(best_path_ends, start - 1) - 1]
            best_score = paths[backpointer].score
            for prev_id in path_ids_by_end.get(start, ()):
                if (
                    prefix_score := paths[prev_id].score
                    + self.transitions[paths[prev_id].last[2], label]
                ) > best_score:
                    best_score, backpointer = prefix_score, prev_id
            if best_score + score > paths[best_path_ids[-1]].score:
                best_path_ends.append(end)
                best_path_ids.append(len(paths))
            path_ids_by_end.setdefault(end, []).append(len(paths))
            paths.append(_Path(best_score + score, (start, end, label), backpointer))

        segments, path = [], paths[best_path_ids[-1]]
        while path.last:
            segments.append(path.last)
            path = paths[path.before]
        return segments[::-1]


def _count_label_transitions(batch: Batch, num_labels: int) -> np.ndarray:
    gold_indices = np.flatnonzero(batch.labels >= 0)
    seq_ids = batch.sequences[gold_indices]
    starts = batch.segments.starts[gold_indices]
    ends = batch.segments.ends[gold_indices]
    prev_indices, next_indices = np.nonzero(
        (seq_ids[:, None] == seq_ids) & (ends[:, None] == starts)
    )
    counts = np.zeros((num_labels, num_labels))
    np.add.at(
        counts,
        (
            batch.labels[gold_indices[prev_indices]],
            batch.labels[gold_indices[next_indices]],
        ),
        1,
    )
    return counts
