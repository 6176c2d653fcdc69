"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

All grades share one weight per feature. The probability that a row exceeds a grade is the logistic
function of the row's linear score minus that grade's threshold. Thresholds increase with the grade,
which is enforced by parameterising them as the lowest threshold and the positive gaps between them.
Fitting only requires sums over rows, so the data can be partitioned into any number of blocks.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Number of correction pairs stored by L-BFGS, and maximum number of step halvings per line search.
_LBFGS_HISTORY_SIZE = 5
_MAX_BACKTRACKING_STEPS = 20

# Approximate per-row curvature near the optimum, where few predictions are uncertain. Only used for preconditioning.
_CURVATURE = 2e-5


class SparseRows(NamedTuple):
    """A sparse matrix with ``n_rows`` rows, in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return, for each linear score, the probability of exceeding each grade except the highest."""
    return _logistic(scores[:, None] - thresholds)


def misfit(
    features: SparseRows, ranks: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return a batch's negative log-likelihood, followed by its gradients with respect to the weights and gaps.

    ``ranks`` holds the zero-based grade index of each row.
    """
    bounds = np.concatenate(([-np.inf], _gaps_to_thresholds(gaps), [np.inf]))
    scores = features.times(weights)
    logit_above = scores - bounds[ranks + 1]
    logit_below = bounds[ranks] - scores
    n_grades = len(gaps) + 1
    p_above = _logistic(logit_above)
    p_below = _logistic(logit_below)
    grade_counts = np.bincount(ranks, minlength=n_grades)
    loss = (
        np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)
    ).sum() - grade_counts @ np.log(-np.expm1(-np.diff(bounds)))
    weight_grad = np.bincount(
        features.columns,
        features.values * (p_above - p_below)[features.rows],
        len(weights),
    )

    # A grade bounded by two thresholds adds a gradient term that favours a wider gap between them.
    width_term = grade_counts / np.expm1(np.diff(bounds))
    lower_grad, neg_upper_grad = (
        np.bincount(ranks, probs, n_grades) + width_term for probs in (p_below, p_above)
    )
    gap_grad = np.cumsum((lower_grad[1:] - neg_upper_grad[:-1])[::-1])[
        ::-1
    ] * np.append(1, _logistic(gaps[1:]))
    return np.concatenate(([loss], weight_grad, gap_grad))


def fit_ordinal(
    loss_and_grad: Callable[[np.ndarray, np.ndarray], np.ndarray],
    grade_counts: np.ndarray,
    sum_squares: np.ndarray,
    penalties: np.ndarray,
    tolerance: float = 1e-3,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximise the L2-regularised log-likelihood.

    Args:
        loss_and_grad: Returns the sum of :func:`misfit` over all rows for the given weights and gaps.
        grade_counts: Number of rows in each grade.
        sum_squares: Sum of squared values for each feature, used to precondition its weight.
        penalties: L2 regularisation strength per weight. Each adds ``penalty * weight**2 / 2`` to the loss.
        tolerance: Stop when three consecutive steps together improve the loss by less than this fraction
            of its initial value.
    """
    n_features = len(penalties)
    n_gaps = len(grade_counts) - 1
    if n_gaps < 1:
        return np.zeros(n_features), np.zeros(0)
    penalties = np.append(penalties, np.zeros(n_gaps))
    scales = (
        _CURVATURE * np.append(sum_squares, np.full(n_gaps, grade_counts.sum()))
        + penalties
    ) ** -0.5

    def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
        params = scaled_params * scales
        totals = loss_and_grad(params[:n_features], params[n_features:])
        penalty_grad = penalties * params
        return (
            totals[0] + penalty_grad @ params / 2,
            (totals[1:] + penalty_grad) * scales,
        )

    best_params = _minimise_lbfgs(objective, np.zeros(len(scales)), tolerance) * scales
    return best_params[:n_features], _gaps_to_thresholds(best_params[n_features:])


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Minimise a positive objective with L-BFGS (Nocedal, 1980), which needs few loss and gradient evaluations."""
    (loss, grad), history, recent_losses = (
        objective(params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        deque([np.inf], maxlen=3),
    )
    min_improvement = tolerance * loss
    while recent_losses[0] - loss > min_improvement and grad.any():
        recent_losses.append(loss)
        step = (
            -_apply_inverse_hessian(grad, history)
            if history
            else -grad * loss / (grad @ grad)
        )
        for _ in range(_MAX_BACKTRACKING_STEPS):
            new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * grad @ step:
                break
            step = step / 2
        else:
            break
        if step @ (grad_diff := new_grad - grad) > 0:
            history.append((step.astype(np.float32), grad_diff.astype(np.float32)))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(gaps[0], np.logaddexp(0, gaps[1:])))


def _logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
