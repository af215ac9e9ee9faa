"""Batched inference and training for a linear-chain conditional random field (CRF).

Sequences are concatenated into one array with a row per position, and ``is_start`` marks the first position of each.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

LANE_LENGTH = 256
REMEMBERED_STEPS = 8


class Features(NamedTuple):
    """A sparse binary matrix in coordinate format with ``size`` rows: row ``rows[i]`` has feature ``ids[i]``."""

    rows: np.ndarray
    ids: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each row's score for each label, given weights indexed by label and feature."""
        return np.stack(
            [
                np.bincount(self.rows, label_weights.take(self.ids), self.size)
                for label_weights in weights
            ],
            axis=1,
        )


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the scores, scaling each row to a maximum of 1."""
    return np.exp(scores - scores.max(axis=1, keepdims=True))


def compute_marginals(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the marginal probability of each label at each position with the forward-backward algorithm."""
    marginals, backward_messages = _forward_backward(
        potentials, np.exp(transitions), is_start
    )
    marginals *= potentials
    marginals *= backward_messages
    marginals /= _row_sums(marginals)[:, None]
    return marginals


def fit_weights(
    features: Features,
    observations: np.ndarray,
    labels: np.ndarray,
    is_start: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transition scores by maximizing the L2-regularized log-likelihood.

    ``observations`` holds the row index into ``features`` for each position. Labels are zero-based.
    """
    num_labels = labels.max() + 1
    num_features = features.ids.max() + 1
    one_hot = np.eye(num_labels)[labels]
    non_starts = np.flatnonzero(~is_start)
    transition_counts = one_hot[non_starts - 1].T @ one_hot[non_starts]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:, :num_features]
        transitions = parameters[:, num_features:]
        scores = features.scores(weights)
        exp_transitions = np.exp(transitions)
        scores -= scores.max(axis=1, keepdims=True)
        potentials = np.exp(scores)[observations]
        forward_messages, backward_messages = _forward_backward(
            potentials, exp_transitions, is_start
        )
        forward = forward_messages * potentials
        backward = backward_messages * potentials
        scale = _row_sums(forward)[:, None]
        normalizer = _row_sums(forward * backward_messages)[:, None]
        loss = (
            np.log(scale).sum()
            - scores[observations, labels].sum()
            - np.vdot(transition_counts, transitions)
        )

        residuals = (
            np.bincount(observations, column, features.size)
            for column in (forward * backward_messages / normalizer - one_hot).T
        )
        weight_grad = [
            np.bincount(features.ids, residual[features.rows], num_features)
            for residual in residuals
        ]
        transition_grad = (
            exp_transitions
            * (
                (forward / scale)[non_starts - 1].T
                @ (backward / normalizer)[non_starts]
            )
            - transition_counts
        )
        gradient = np.hstack([weight_grad, transition_grad]) + l2_penalty * parameters
        return loss + l2_penalty / 2 * np.vdot(parameters, parameters), gradient

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros((num_labels, num_features + num_labels)), max_iter
    )
    return solution[:, :num_features], solution[:, num_features:]


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1])


def _forward_backward(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_end = np.roll(is_start, -1)
    return (
        _compute_forward_messages(potentials, exp_transitions, is_start),
        _compute_forward_messages(potentials[::-1], exp_transitions.T, is_end[::-1])[
            ::-1
        ],
    )


def _compute_forward_messages(
    potentials: np.ndarray, exp_transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the preceding positions in its sequence.

    Positions are split into equal-length lanes and vectorized across lanes, so one very long sequence costs no more
    than many short ones. Each lane is initialized with its predecessor's final belief from the previous pass, and
    passes repeat until convergence. The effect of the initial belief decays quickly, so two nearly always suffice.
    """
    num_positions, num_labels = potentials.shape
    padding = -num_positions % LANE_LENGTH
    step_potentials = np.pad(
        potentials, ((0, padding), (0, 0)), constant_values=1
    ).reshape(-1, LANE_LENGTH, num_labels)
    step_potentials = np.ascontiguousarray(step_potentials.transpose(1, 2, 0))
    reset_mask = (
        np.pad(is_start, (0, padding), constant_values=True).reshape(-1, LANE_LENGTH).T
    )
    messages = np.empty_like(step_potentials)
    initial_belief = np.ones_like(step_potentials[0])
    while True:
        belief = initial_belief
        for step in range(LANE_LENGTH):
            messages[step] = np.where(reset_mask[step], 1, exp_transitions.T @ belief)
            belief = messages[step] * step_potentials[step]
            belief /= belief.sum(axis=0)
        prev_initial_belief = initial_belief
        initial_belief = np.roll(belief, 1, axis=1)
        if np.allclose(
            initial_belief, prev_initial_belief, rtol=0, atol=1e-12, equal_nan=True
        ):
            return messages.transpose(2, 0, 1).reshape(-1, num_labels)[:num_positions]


def _minimize_lbfgs(objective: Callable, x: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=REMEMBERED_STEPS)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-4:
            break
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(np.vdot(delta_x, step) / np.vdot(delta_x, delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            step *= np.vdot(*history[-1]) / np.vdot(history[-1][1], history[-1][1])
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - np.vdot(delta_grad, step) / np.vdot(delta_x, delta_grad)
            ) * delta_x
        step /= max(1, np.abs(step).max())

        while (trial := objective(x + step))[0] > loss + 1e-4 * np.vdot(gradient, step):
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    return x
