"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: their items are the rows of one feature matrix, delimited by an offsets array.
An item's emission score for label 1 is linear in its own features and in those of the previous and next items.
Each of the four pairs of consecutive labels has a transition score.
"""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

# Clip scores to this magnitude so that odds can be multiplied without overflow.
_MAX_LOGIT = 60.0


def weight_count(features: int) -> int:
    """Return the weight vector length: three weights per feature, a bias, and four transition scores."""
    return 3 * features + 5


def _parts(weights: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    return weights[:-5].reshape(-1, 3), weights[-5], weights[-4:].reshape(2, 2)


def _non_terminal_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the last of each sequence. Sequences must be non-empty."""
    return np.delete(np.arange(offsets[-1]), offsets[1:] - 1)


def item_scores(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each item's emission score for label 1. The score for label 0 is fixed at zero."""
    feature_weights, bias, _ = _parts(weights)
    own_scores, prev_scores, next_scores = (features @ feature_weights).T
    scores = own_scores + bias
    left = _non_terminal_indices(offsets)
    scores[left + 1] += prev_scores[left]
    scores[left] += next_scores[left + 1]
    return np.clip(scores, -_MAX_LOGIT, _MAX_LOGIT)


def _iter_chain_steps(
    endpoints: np.ndarray, lengths: np.ndarray, step: int
) -> Iterator[np.ndarray]:
    """Traverse all sequences in lockstep from ``endpoints``, yielding item indices from the second position on."""
    longest_first = endpoints[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    return (
        longest_first[:count] + step * distance
        for distance, count in enumerate(active_counts[1:-1].tolist(), 1)
    )


def _forward_backward(
    odds: np.ndarray, potentials: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's forward and backward messages, as ratios of label 1 to label 0."""
    (trans_00, trans_01), (trans_10, trans_11) = potentials.tolist()
    forward = odds.copy()
    backward = np.ones(len(odds))
    lengths = np.diff(offsets)
    for indices in _iter_chain_steps(offsets[:-1], lengths, 1):
        prev_odds = forward[indices - 1]
        forward[indices] *= (trans_01 + prev_odds * trans_11) / (
            trans_00 + prev_odds * trans_10
        )
    for indices in _iter_chain_steps(offsets[1:] - 1, lengths, -1):
        next_odds = odds[indices + 1] * backward[indices + 1]
        backward[indices] = (trans_10 + next_odds * trans_11) / (
            trans_00 + next_odds * trans_01
        )
    return forward, backward


def marginals(
    weights: np.ndarray, features: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute each item's marginal probability of label 1, given its whole sequence."""
    odds = np.exp(item_scores(weights, features, offsets))
    forward, backward = _forward_backward(odds, np.exp(_parts(weights)[2]), offsets)
    return forward * backward / (1 + forward * backward)


def loss_and_gradient(
    weights: np.ndarray,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    sequence_weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of ``labels``, weighted by ``sequence_weights``, and its gradient."""
    scores = item_scores(weights, features, offsets)
    transitions = _parts(weights)[2]
    odds = np.exp(scores)
    potentials = np.exp(transitions)
    left = _non_terminal_indices(offsets)
    forward, backward = _forward_backward(odds, potentials, offsets)
    item_weights = np.repeat(sequence_weights, np.diff(offsets))

    log_partition = item_weights[left] @ np.log(
        potentials[0, 0] + forward[left] * potentials[1, 0]
    )
    log_partition += sequence_weights @ np.log1p(forward[offsets[1:] - 1])
    observed_counts = np.bincount(
        2 * labels[left] + labels[left + 1], item_weights[left], 4
    )
    loss = (
        log_partition
        - item_weights @ (scores * labels)
        - observed_counts @ transitions.ravel()
    )

    prev_odds = forward[left]
    next_odds = (odds * backward)[left + 1]
    pair_odds = potentials.reshape(4, 1) * np.stack(
        (np.ones(len(left)), next_odds, prev_odds, prev_odds * next_odds)
    )
    errors = np.zeros((3, len(scores)))
    errors[0] = item_weights * (forward * backward / (1 + forward * backward) - labels)
    errors[1, left], errors[2, left + 1] = errors[0, left + 1], errors[0, left]
    expected_counts = pair_odds @ (item_weights[left] / pair_odds.sum(axis=0))
    return loss, np.concatenate(
        (
            (errors @ features).T.ravel(),
            [errors[0].sum()],
            expected_counts - observed_counts,
        )
    )


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 1.0,
) -> np.ndarray:
    """Fit by L2-regularized maximum likelihood, weighting sequences by 1/sqrt(length) so long ones don't dominate."""
    sequence_weights = np.diff(offsets) ** -0.5

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = loss_and_gradient(
            weights, features, offsets, labels, sequence_weights
        )
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    return _minimize(objective, np.zeros(weight_count(features.shape[1])))


def _minimize(
    objective: Callable, x: np.ndarray, max_steps: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    (value, gradient), history = objective(x), deque(maxlen=20)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        step = direction / max(1, np.linalg.norm(direction))
        while (trial := objective(x + step))[
            0
        ] > value + 1e-4 * gradient @ step and np.abs(step).max() > 1e-9:
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement, x, (value, gradient) = value - trial[0], x + step, trial
        if improvement < tolerance * abs(value):
            break
    return x
