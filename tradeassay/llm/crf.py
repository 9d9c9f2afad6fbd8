"""Binary linear-chain conditional random fields (CRFs), vectorised across chains.

With two labels, a forward message is a single ratio and each step applies a Mobius (linear
fractional) transformation to it. These transformations compose, so all chains in a block are solved
together by a prefix scan whose depth is logarithmic in their total length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Larger log-odds saturate the probability in double precision and overflow when multiplied.
_MAX_LOG_ODDS = 40.0
_LBFGS_HISTORY_SIZE = 8
# Approximate number of positions per block. Chains are never split across blocks.
_BLOCK_POSITIONS = 2**15


@dataclass(frozen=True)
class ChainParams:
    """Feature-independent CRF parameters: the bias and transition weights.

    ``bias`` is added to the score of label 1. ``enter``, ``leave`` and ``stay`` are the weights of
    the 0 -> 1, 1 -> 0 and 1 -> 1 transitions, relative to 0 -> 0.
    """

    bias: float = 0.0
    enter: float = 0.0
    leave: float = 0.0
    stay: float = 0.0

    def marginals(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return P(label = 1) at each position of the chains delimited by ``bounds``."""
        return self.forward_backward(scores, has_previous(bounds))[0]

    def forward_backward(
        self, scores: np.ndarray, has_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return P(y[i] = 1), P(y[i - 1] = y[i] = 1) and the log partition function."""
        unary = np.empty(len(scores))
        pairwise = np.empty(len(scores))
        log_z = 0.0
        chain_starts = np.flatnonzero(~has_prev)
        block_starts = chain_starts[
            np.unique(chain_starts // _BLOCK_POSITIONS, return_index=True)[1]
        ].tolist()
        for block in map(slice, block_starts, [*block_starts[1:], None]):
            unary[block], pairwise[block], block_log_z = self._solve(
                scores[block], has_prev[block]
            )
            log_z += block_log_z
        return unary, pairwise, log_z

    def _solve(self, scores: np.ndarray, has_prev: np.ndarray) -> tuple:
        log_odds = (
            scores
            + self.bias
            + self.enter * has_prev
            + self.leave * np.roll(has_prev, -1)
        )
        odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        log_coupling = np.clip(
            self.stay - self.enter - self.leave, -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )
        # A coupling of 1 makes adjacent chains independent, so np.roll's wraparound is harmless.
        coupling = np.where(has_prev, np.exp(log_coupling), 1.0)
        forward = odds * _compute_messages(np.roll(odds, 1), coupling)
        posterior = (
            forward
            * _compute_messages(np.roll(odds, -1)[::-1], np.roll(coupling, -1)[::-1])[
                ::-1
            ]
        )
        unary = posterior / (1 + posterior)
        prev_odds = coupling * np.roll(forward, 1)
        return (
            unary,
            has_prev * unary * prev_odds / (1 + prev_odds),
            float(np.log1p(forward).sum()),
        )


@dataclass(frozen=True)
class FeatureMap:
    """A linear map from ``width`` weights to one score per position, and its transpose."""

    width: int
    scores: Callable[[np.ndarray], np.ndarray]
    gradient: Callable[[np.ndarray], np.ndarray]

    @classmethod
    def dense(cls, matrix: np.ndarray) -> FeatureMap:
        """Build a feature map from a dense matrix of shape (positions, features)."""
        return cls(
            matrix.shape[1],
            lambda weights: np.einsum("pf,f->p", matrix, weights),
            lambda errors: np.einsum("pf,p->f", matrix, errors),
        )


def has_previous(bounds: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions that have a predecessor in their chain."""
    mask = np.ones(bounds[-1] + 1, bool)
    mask[bounds] = False
    return mask[:-1]


def fit_chain(
    features: FeatureMap,
    labels: np.ndarray,
    bounds: np.ndarray,
    penalty: float,
    prior_bias: float = 0.0,
    iterations: int = 60,
) -> tuple[ChainParams, np.ndarray]:
    """Maximise the conditional likelihood of ``labels`` under an L2 ``penalty``.

    Return the chain parameters and feature weights. With no data, the bias is ``prior_bias``.
    """
    has_prev, labels = has_previous(bounds), labels.astype(float)

    def compute_chain_counts(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
        one_to_one = pairwise.sum()
        to_one = unary[has_prev].sum()
        from_one = np.roll(unary, 1)[has_prev].sum()
        return np.array(
            [unary.sum(), to_one - one_to_one, from_one - one_to_one, one_to_one]
        )

    observed = compute_chain_counts(labels, has_prev * labels * np.roll(labels, 1))
    prior = np.array([prior_bias, 0, 0, 0])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        chain_params = params[:4] + prior
        scores = features.scores(params[4:])
        unary, pairwise, log_z = ChainParams(*chain_params).forward_backward(
            scores, has_prev
        )
        loss = (
            log_z
            - _deterministic_dot(scores, labels)
            - _deterministic_dot(chain_params, observed)
        )
        grad = np.r_[
            compute_chain_counts(unary, pairwise) - observed,
            features.gradient(unary - labels),
        ]
        # A step large enough to trigger log-odds clipping can produce a spurious negative loss.
        loss = loss if loss > -1e-6 else np.inf
        return (
            loss + penalty * _deterministic_dot(params, params) / 2,
            grad + penalty * params,
        )

    best_params = _minimise_lbfgs(
        compute_loss_and_grad, np.zeros(4 + features.width), iterations
    )
    return ChainParams(*(best_params[:4] + prior)), best_params[4:]


def _compute_messages(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    ones = np.ones(len(odds))
    return _mobius_scan(coupling * odds, ones, odds)


def _mobius_scan(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return every iterate of ``x = (a * x + b) / (c * x + 1)``, starting from ``x = 1``."""
    values = (a[:1] + b[:1]) / (c[:1] + 1)
    if len(a) < 2:
        return values
    (a1, b1, c1), (a2, b2, c2) = (x[:-1:2] for x in (a, b, c)), (
        x[1::2] for x in (a, b, c)
    )
    scale = 1 / (c2 * b1 + 1)
    odd = _mobius_scan(
        (a2 * a1 + b2 * c1) * scale, (a2 * b1 + b2) * scale, (c2 * a1 + c1) * scale
    )
    values = np.repeat(values, len(a))
    values[1::2], previous = odd, odd[: (len(a) - 1) // 2]
    values[2::2] = (a[2::2] * previous + b[2::2]) / (c[2::2] * previous + 1)
    return values


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, iterations: int
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(iterations):
        direction, alphas = -grad, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_deterministic_dot(step, direction) / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction = (
                direction
                * history[-1][2]
                / _deterministic_dot(history[-1][1], history[-1][1])
            )
        else:
            direction = direction / max(1.0, np.abs(grad).max())
        for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _deterministic_dot(grad_diff, direction) / curvature) * step
            )

        while (expected_decrease := -_deterministic_dot(grad, direction)) > 1e-6 * max(
            1.0, loss
        ):
            new_loss, new_grad = objective(params + direction)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            direction = direction / 3
        else:
            return params
        if (curvature := _deterministic_dot(direction, new_grad - grad)) > 0:
            history.append((direction, new_grad - grad, curvature))
        params = params + direction
        loss = new_loss
        grad = new_grad
    return params


def _deterministic_dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose result depends on the number of threads."""
    return float(np.einsum("i,i->", left, right))
