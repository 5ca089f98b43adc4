"""Lasso solver for standardised data, vectorised over a batch of correlation matrices.

Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009) with adaptive restarts
(O'Donoghue and Candes, 2015). Each problem stops iterating once its duality gap is within
tolerance. Weights that have not converged are never returned.
"""

import numpy as np

RELATIVE_GAP = 1e-6
_STEPS_PER_CHECK = 50
_MAX_CHECKS = 2_000


def solve_lasso(
    correlations: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal weights and objective for each matrix. The last variable is the label."""
    gram = correlations[:, :-1, :-1]
    target = correlations[:, :-1, -1]
    step = 1 / np.maximum(np.linalg.eigvalsh(gram)[:, -1:], 1.0)
    weights = np.zeros_like(target)
    lookahead = np.zeros_like(target)
    momentum_steps = np.zeros_like(step)
    pending = np.arange(len(gram))
    for _ in range(_MAX_CHECKS):
        objective, gap = _objective_and_gap(
            gram[pending], target[pending], weights[pending], penalty
        )
        pending = pending[gap > RELATIVE_GAP * objective]
        if not pending.size:
            return weights, _objective_and_gap(gram, target, weights, penalty)[0]
        state = (
            array[pending]
            for array in (gram, target, step, weights, lookahead, momentum_steps)
        )
        weights[pending], lookahead[pending], momentum_steps[pending] = (
            _run_proximal_gradient(*state, penalty)
        )
    raise ArithmeticError(
        f"the lasso did not converge in {_MAX_CHECKS * _STEPS_PER_CHECK} steps"
    )


def _run_proximal_gradient(
    gram, target, step, weights, lookahead, momentum_steps, penalty
):
    for _ in range(_STEPS_PER_CHECK):
        prox_input = lookahead + step * (
            target - np.einsum("nij,nj->ni", gram, lookahead)
        )
        new_weights = prox_input - np.clip(prox_input, -step * penalty, step * penalty)
        restart = (
            np.sum(
                (lookahead - new_weights) * (new_weights - weights),
                axis=1,
                keepdims=True,
            )
            > 0
        )
        momentum_steps = np.where(restart, 0, momentum_steps + 1)
        weights, lookahead = new_weights, new_weights + momentum_steps / (
            momentum_steps + 3
        ) * (new_weights - weights)
    return weights, lookahead, momentum_steps


def _objective_and_gap(gram, target, weights, penalty):
    neg_gradient = target - np.einsum("nij,nj->ni", gram, weights)
    residual_dot_label = 1 - np.sum(target * weights, axis=1)
    squared_error = residual_dot_label - np.sum(neg_gradient * weights, axis=1)
    objective = squared_error / 2 + penalty * np.abs(weights).sum(axis=1)
    dual_scale = penalty / np.maximum(np.abs(neg_gradient).max(axis=1), penalty)
    return objective, objective - (
        dual_scale * residual_dot_label - dual_scale**2 * squared_error / 2
    )
