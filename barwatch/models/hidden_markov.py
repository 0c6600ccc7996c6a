"""NumPy routines for a two-state hidden Markov model of returns, vectorised over blocks of bars.

Returns are scaled by their ticker's typical return and follow a zero-mean Student-t distribution.
Both states share an outlier mixture component, so that a split or a bad print carries no
information about the state. A model is represented by its expected counts, with one row of
``SUFFICIENT_STATISTICS`` per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

DEGREES_OF_FREEDOM = 6.0
# Expected bar counts and weighted squared returns per component, then state transition counts.
SUFFICIENT_STATISTICS = (
    "calm_bars",
    "turbulent_bars",
    "outlier_bars",
    "calm_squares",
    "turbulent_squares",
    "outlier_squares",
    "calm_stays",
    "calm_ends",
    "turbulent_ends",
    "turbulent_stays",
)
# Pseudocounts that initialise the fit and keep it well defined for short series.
_PRIOR = np.array([4.0, 4.0, 0.05, 4 * 0.6, 4 * 3.0, 0.05 * 400, 49.0, 1.0, 1.0, 19.0])
# Lower bounds on the mean regime duration in bars and on the turbulent-to-calm variance ratio.
_MIN_DURATION, _MIN_VARIANCE_RATIO = 20.0, 4.0
_MAX_OUTLIER_SHARE = 0.02
_TOLERANCE = 1e-3


class Parameters(NamedTuple):
    """Three variances, the outlier share and the 2x2 transition matrix, per block (last axis)."""

    variances: np.ndarray
    outlier_share: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Parameters:
        """Estimate the parameters from rows of expected counts (the M-step)."""
        bars, squares, transitions = np.split((counts + _PRIOR).T, [3, 6])
        variances = squares / bars
        for i in (1, 2):
            variances[i] = variances[i].clip(_MIN_VARIANCE_RATIO * variances[i - 1])
        p_switch = np.minimum(
            transitions[1:3] / (transitions[1:3] + transitions[[0, 3]]),
            1 / _MIN_DURATION,
        )
        transition_matrix = np.array(
            [[1 - p_switch[0], p_switch[0]], [p_switch[1], 1 - p_switch[1]]]
        )
        return cls(
            variances,
            (bars[2] / bars.sum(axis=0)).clip(0, _MAX_OUTLIER_SHARE),
            transition_matrix,
        )

    def stationary(self) -> np.ndarray:
        """Return the unnormalised stationary distribution of the two states."""
        return np.array([self.moves[1, 0], self.moves[0, 1]])


class Blocks:
    """Concatenated blocks of returns, each with its own model. NaN marks a missing return."""

    def __init__(self, returns: Sequence[np.ndarray], counts: np.ndarray) -> None:
        lengths = np.array([len(block) for block in returns])
        self.last = lengths.cumsum() - 1
        self.first = self.last - lengths + 1
        self.parameters = Parameters.of(counts)
        variances, outlier_share, transitions = (
            np.repeat(p, lengths, axis=-1) for p in self.parameters
        )

        flat = np.concatenate(returns)
        self._squares = np.nan_to_num(flat) ** 2
        self._damping = (DEGREES_OF_FREEDOM + 1) / (
            DEGREES_OF_FREEDOM + self._squares / variances
        )
        density = self._damping ** ((DEGREES_OF_FREEDOM + 1) / 2) / np.sqrt(variances)
        likelihood = (1 - outlier_share) * density[:2] + outlier_share * density[2]
        self._ordinary = (1 - outlier_share) * density[:2] / likelihood
        # Each bar's step matrix is the transition probability times the emission likelihood.
        self._steps = transitions * np.where(
            np.isnan(flat), 1.0, likelihood / likelihood.sum(axis=0)
        )

    def transfers(self) -> np.ndarray:
        """Return each block's transfer matrix, the rescaled product of its step matrices.

        Other blocks depend on a block only through this matrix.
        """
        products = []
        for steps in np.split(np.moveaxis(self._steps, 2, 0), self.first[1:]):
            while len(steps) > 1:
                steps = np.concatenate(
                    [steps[:-1:2] @ steps[1::2], steps[len(steps) // 2 * 2 :]]
                )
                steps /= steps.sum(axis=(1, 2), keepdims=True)
            products.append(steps[0])
        return np.array(products)

    def smooth(
        self, entries: np.ndarray, exits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward smoothing (the E-step).

        Args:
            entries: forward weights of the state before each block, from the earlier bars.
            exits: backward weights of each block's last state, from the later bars.

        Returns:
            Each bar's turbulent and outlier probabilities, and each block's new expected counts.
        """
        forward = self._steps.copy()
        backward = np.roll(self._steps, -1, axis=2).swapaxes(0, 1)
        # A step matrix with identical rows resets the recursion, which keeps blocks independent.
        forward[..., self.first] = np.einsum(
            "in,ijn->jn", entries, forward[..., self.first]
        )
        backward[..., self.last] = exits
        prev_alpha = np.roll(_propagate(forward), 1, axis=1)
        prev_alpha[:, self.first] = entries
        pair_probs = (
            prev_alpha[:, None] * self._steps * _propagate(backward[..., ::-1])[:, ::-1]
        )
        pair_probs /= pair_probs.sum(axis=(0, 1))
        state_probs = pair_probs.sum(axis=0)

        inlier_probs = state_probs * self._ordinary
        posteriors = np.vstack([inlier_probs, (state_probs - inlier_probs).sum(axis=0)])
        bar_stats = np.vstack(
            [
                posteriors,
                posteriors * self._damping * self._squares,
                pair_probs.reshape(4, -1),
            ]
        )
        # Exclude zero returns from the counts, as they may reflect a halt or a coarse tick size.
        counts = np.add.reduceat(bar_stats * (self._squares > 0), self.first, axis=1)
        return np.array([state_probs[1], posteriors[2]]), counts.T


def compute_block_boundaries(
    transfers: np.ndarray, initial: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute exact entry and exit weights per block from a series' ordered transfer matrices."""
    entries = _propagate(np.stack([np.tile(initial, (2, 1)), *transfers[:-1]], axis=2))
    exits = _propagate(
        np.stack([np.ones((2, 2)), *transfers[:0:-1].swapaxes(1, 2)], axis=2)
    )
    return entries, exits[:, ::-1]


def has_converged(old_counts: np.ndarray, new_counts: np.ndarray) -> np.ndarray:
    """Check, per model, that no state variance or transition probability changed by over 0.1%."""
    old, new = (
        np.vstack([params.variances[:2], params.moves.reshape(4, -1)])
        for params in map(Parameters.of, (old_counts, new_counts))
    )
    return (np.abs(new / old - 1) <= _TOLERANCE).all(axis=0)


def _propagate(steps: np.ndarray) -> np.ndarray:
    """Propagate uniform weights through the 2x2 step matrices by prefix scan in O(log n) passes."""
    num_steps = steps.shape[2]
    weights = np.ones((2, num_steps + 1))
    if num_steps > 1:
        pair_products = np.einsum("ijn,jkn->ikn", steps[..., :-1:2], steps[..., 1::2])
        weights[:, 2::2] = _propagate(pair_products / pair_products.sum(axis=(0, 1)))
    odd_weights = np.einsum("in,ijn->jn", weights[:, :-1:2], steps[..., ::2])
    weights[:, 1::2] = odd_weights / odd_weights.sum(axis=0)
    return weights[:, 1:]
