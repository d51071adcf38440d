"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF that scores a label sequence as the sum of emission and transition scores.

    Each item with label 1 adds the dot product of its features and ``weights``, and each transition
    from label i to label j adds ``transitions[i, j]``. All methods take the features of multiple
    sequences stacked in one matrix, with a mask marking the first item of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        start_mask: np.ndarray,
        labels: np.ndarray,
        ridge: float = 0.1,
    ) -> LinearChainCRF:
        """Fit the model by maximising the L2-regularised conditional log-likelihood."""
        non_starts = np.flatnonzero(~start_mask)
        transition_counts = np.bincount(
            2 * labels[non_starts - 1] + labels[non_starts], minlength=4
        )
        observed = np.r_[labels @ features, transition_counts]

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(params).expectations(
                features, start_mask
            )
            penalty = ridge * params @ params / 2
            return (
                log_partition - params @ observed + penalty,
                expected - observed + ridge * params,
            )

        return build_model(_minimize_bfgs(compute_loss, np.zeros(len(observed))))

    def expectations(
        self, features: np.ndarray, start_mask: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the log partition function and its gradient using forward-backward."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        starts = np.flatnonzero(start_mask)
        non_starts = np.flatnonzero(~start_mask)
        lengths = np.diff(starts, append=len(emissions))
        step_indices = [
            starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in step_indices:
            forward[idx] += _log_matmul(forward[idx - 1], self.transitions)
        for idx in reversed(step_indices):
            backward[idx - 1] = _log_matmul(
                emissions[idx] + backward[idx], self.transitions.T
            )
        log_partition = np.logaddexp(*(forward + backward).T)
        suffix_scores = (emissions + backward - log_partition[:, None])[
            non_starts, None
        ]
        transition_counts = np.exp(
            forward[non_starts - 1, :, None] + self.transitions + suffix_scores
        ).sum(axis=0)
        marginals = np.exp(forward[:, 1] + backward[:, 1] - log_partition)
        return (
            log_partition[starts].sum(),
            np.r_[marginals @ features, transition_counts.ravel()],
        )

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return each sequence's most likely labels using Viterbi decoding. Ties go to label 1."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        # Margin: the score of the best path ending in label 1 minus the best ending in label 0.
        margins, margin = [], 0.0
        for score, is_start in zip(
            (features @ self.weights).tolist(), start_mask.tolist(), strict=True
        ):
            margin = (
                score
                if is_start
                else score
                + max(trans_01, margin + trans_11)
                - max(trans_00, margin + trans_10)
            )
            margins.append(margin)
        labels, transition_bias = [], 0.0
        for margin, is_start in zip(
            reversed(margins), start_mask[::-1].tolist(), strict=True
        ):
            labels.append(margin + transition_bias >= 0)
            transition_bias = (
                0.0
                if is_start
                else trans_11 - trans_01 if labels[-1] else trans_10 - trans_00
            )
        return np.array(labels[::-1], bool)


def _log_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return np.logaddexp(vectors[:, :1] + matrix[0], vectors[:, 1:] + matrix[1])


def _minimize_bfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Return the minimiser of a strictly convex function, using BFGS with backtracking."""
    loss, grad = loss_fn(params)
    inv_hessian = identity = np.eye(len(params))
    for _ in range(_MAX_ITERATIONS):
        step = -inv_hessian @ grad
        if -grad @ step < 1e-7 * (1 + abs(loss)):
            break
        step /= max(1, np.abs(step).max() / 2)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        grad_delta = trial[1] - grad
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params, (loss, grad) = params + step, trial
    return params
