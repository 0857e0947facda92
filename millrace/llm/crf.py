"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one feature matrix, where sequence `i` occupies rows `offsets[i]:offsets[i + 1]`.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF that scores `weights . features` for each true label and `transitions[a][b]` for each transition."""

    weights: tuple[float, ...]
    transitions: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence using the Viterbi algorithm. Ties resolve to false."""
        emissions = (features @ np.array(self.weights)).tolist()
        (false_false, false_true), (true_false, true_true) = np.array(
            self.transitions
        ).tolist()
        labels = np.zeros(len(emissions), bool)
        for start, stop in pairwise(np.unique(offsets).tolist()):
            best_false = 0.0
            best_true = emissions[start]
            backpointers = [(False, False)]
            for emission in emissions[start + 1 : stop]:
                to_false = (best_false + false_false, best_true + true_false)
                to_true = (best_false + false_true, best_true + true_true)
                backpointers.append(
                    (to_false[1] > to_false[0], to_true[1] > to_true[0])
                )
                best_false = max(to_false)
                best_true = max(to_true) + emission
            label = best_true > best_false
            for row in reversed(range(start, stop)):
                labels[row], label = label, backpointers.pop()[label]
        return labels

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> "ChainModel":
        """Fit by maximizing the log-likelihood of `labels` minus `l2_penalty` times half the squared parameter norm."""
        scales = np.sqrt((features**2).sum(axis=0) / max(len(features), 1)) + 1e-3
        scaled_features, labels, offsets = (
            features / scales,
            labels.astype(np.int64),
            np.unique(offsets),
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = negative_log_likelihood(
                parameters, scaled_features, labels, offsets
            )
            num_rows = max(len(labels), 1)
            return (loss + l2_penalty * parameters @ parameters / 2) / num_rows, (
                gradient + l2_penalty * parameters
            ) / num_rows

        optimum = _minimize_bfgs(objective, np.zeros(features.shape[1] + 4))
        return cls(
            tuple((optimum[:-4] / scales).tolist()),
            tuple(map(tuple, optimum[-4:].reshape(2, 2).tolist())),
        )


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient by forward-backward. `parameters` holds the weights, then four transitions."""
    transitions = parameters[-4:].reshape(2, 2)
    emissions = np.column_stack([np.zeros(len(features)), features @ parameters[:-4]])
    lengths = np.diff(offsets)
    rows_by_step = [
        offsets[:-1][lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for rows in rows_by_step:
        forward[rows] += np.logaddexp(
            forward[rows - 1, :1] + transitions[0],
            forward[rows - 1, 1:] + transitions[1],
        )
    for rows in reversed(rows_by_step):
        suffix_scores = emissions[rows] + backward[rows]
        backward[rows - 1] = np.logaddexp(
            suffix_scores[:, :1] + transitions[:, 0],
            suffix_scores[:, 1:] + transitions[:, 1],
        )
    log_partitions = np.logaddexp(*forward[offsets[1:] - 1].T)
    backward -= np.repeat(log_partitions, lengths)[:, None]

    non_start_rows = np.delete(np.arange(len(labels)), offsets[:-1])
    observed_counts = np.bincount(
        2 * labels[non_start_rows - 1] + labels[non_start_rows], minlength=4
    )
    expected_counts = np.exp(
        forward[non_start_rows - 1, :, None]
        + transitions
        + (emissions + backward)[non_start_rows, None, :]
    ).sum(axis=0)
    loss = (
        log_partitions.sum()
        - emissions[:, 1] @ labels
        - transitions.ravel() @ observed_counts
    )
    residuals = np.exp(forward + backward)[:, 1] - labels
    return loss, np.concatenate(
        [residuals @ features, expected_counts.ravel() - observed_counts]
    )


def _minimize_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a smooth, strictly convex objective using BFGS with a backtracking line search."""
    identity = np.eye(len(point))
    inverse_hessian = identity
    value, gradient = objective(point)
    for _ in range(200):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -inverse_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        projection = identity - np.outer(step, gradient_delta) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_delta)
        point, (value, gradient) = point + step, trial
    return point
