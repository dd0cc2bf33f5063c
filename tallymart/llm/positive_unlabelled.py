"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator.

Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017.
"""

from __future__ import annotations

import numpy as np

from tallymart.llm.ragged import Ragged


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_non_negative_pu(
    positives: Ragged,
    unlabelled: Ragged,
    prior: float,
    penalties: np.ndarray,
    num_steps: int = 400,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit on rows of feature indices and return the weights and bias. ``prior`` is the overall fraction of positives.

    Treating unlabelled rows as negative overestimates the loss, since some of them are positive. The corrected risk is

        prior * E_p[loss(+)] + max(0, E_u[loss(-)] - prior * E_p[loss(-)])

    with the sigmoid loss. The true value of the second term can't be negative. A negative estimate means the model is
    overfitting the positives, so that step performs gradient ascent on the term instead. Updates use Adam with a
    decaying learning rate. Weights are constrained to be non-negative, with per-weight L2 ``penalties``.
    """
    rows = positives.followed_by(unlabelled)
    row_indices = rows.owners()
    is_positive = np.arange(len(rows)) < len(positives)
    positive_coefs = np.where(is_positive, prior / len(positives), 0.0)
    negative_coefs = np.where(is_positive, -prior / len(positives), 1 / len(unlabelled))

    parameters = np.append(np.zeros(len(penalties)), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, num_steps + 1):
        scores = sigmoid(
            Ragged(weights[rows.values], rows.offsets).sums(np.float64) + parameters[-1]
        )
        logit_grads = (
            scores
            * (1 - scores)
            * (
                negative_coefs - positive_coefs
                if negative_coefs @ scores >= 0
                else -negative_coefs
            )
        )
        gradient = np.append(
            np.bincount(rows.values, logit_grads[row_indices], len(weights))
            + penalties * weights,
            logit_grads.sum(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters -= (
            learning_rate
            * (1 - step / (num_steps + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
