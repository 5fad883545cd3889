"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of terms: one lookup table per binned feature and one per selected pair.
Boosting cycles through the terms, each time adding a depth-two tree that may split only on that
term's features. The tables can be inspected and plotted to explain why a row scores low.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 50
    learning_rate: float = 0.05
    regularisation: float = 1.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over one or two binned features; bins include their upper edge."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(e, rows[:, f]) for f, e in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges between adjacent distinct values: half quantile-based, half equal-width."""
    fractions = np.linspace(0, 1, bins // 2, endpoint=False)
    distinct = np.unique(values)
    targets = np.append(
        np.quantile(values, fractions), distinct[0] + fractions * np.ptp(distinct)
    )
    upper_idx = np.unique(np.searchsorted(distinct, targets, "right"))
    upper_idx = upper_idx[upper_idx < len(distinct)]
    return (distinct[upper_idx - 1].astype(float) + distinct[upper_idx]) / 2


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, probs: np.ndarray
) -> np.ndarray:
    """Sum the negative gradient and the Hessian of the log loss in each cell."""
    derivatives = (labels - probs, probs * (1 - probs))
    sums = [
        np.bincount(cells, derivative, term.table.size) for derivative in derivatives
    ]
    return np.reshape(sums, (2, *term.table.shape))


def _score_leaf(sums: np.ndarray, plan: BoostingConfig) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + plan.regularisation)


def _fit_tree(sums: np.ndarray, plan: BoostingConfig, depth: int = 2) -> np.ndarray:
    """Greedily fit a tree of at most ``depth`` to a histogram; return each cell's Newton step."""
    axes = range(1, sums.ndim)
    total = sums.reshape(2, -1).sum(1)
    best_gain, best_axis, best_split = _score_leaf(total, plan), 0, 0
    for axis in axes if depth else ():
        left_sums = sums.sum(tuple(other for other in axes if other != axis)).cumsum(1)[
            :, :-1
        ]
        gains = _score_leaf(left_sums, plan) + _score_leaf(
            total[:, None] - left_sums, plan
        )
        if gains.max(initial=0) > best_gain:
            best_gain, best_axis, best_split = gains.max(), axis, gains.argmax() + 1
    if not best_split:
        return np.full(sums.shape[1:], total[0] / (total[1] + plan.regularisation))
    steps = [
        _fit_tree(child, plan, depth - 1)
        for child in np.split(sums, [best_split], best_axis)
    ]
    return np.concatenate(steps, best_axis - 1)


def _compute_quadrant_gains(sums: np.ndarray, plan: BoostingConfig) -> np.ndarray:
    """Compute the gain from splitting a pair's histogram into four quadrants after each cell."""
    corner = sums.cumsum(1).cumsum(2)
    row_sums = corner[:, :, -1:]
    col_sums = corner[:, -1:]
    total = corner[:, -1:, -1:]
    quadrants = (
        corner,
        row_sums - corner,
        col_sums - corner,
        total - row_sums - col_sums + corner,
    )
    return sum(_score_leaf(quadrant, plan) for quadrant in quadrants)


def _fit_interaction_tree(sums: np.ndarray, plan: BoostingConfig) -> np.ndarray:
    """Fit a tree with lookahead at the root, since no single split reveals a pure interaction."""
    best_split = _compute_quadrant_gains(sums, plan).max(1).argmax() + 1
    return np.concatenate(
        [_fit_tree(child, plan, 1) for child in np.split(sums, [best_split], 1)]
    )


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, plan: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals.

    With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(rows):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(rows), intercept)

    def init_terms(order: int, bins: int) -> list[Term]:
        edges = [_compute_bin_edges(values, bins) for values in rows.T]
        candidates = zip(
            combinations(range(len(edges)), order), combinations(edges, order)
        )
        return [
            Term(f, cuts, np.zeros([len(c) + 1 for c in cuts]))
            for f, cuts in candidates
        ]

    def boost(
        terms: Sequence[Term],
        fit_tree: Callable[[np.ndarray, BoostingConfig], np.ndarray],
    ) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in term_cells * plan.cycles:
            sums = _build_gradient_histogram(term, cells, labels, _sigmoid(log_odds))
            step = plan.learning_rate * fit_tree(sums, plan)
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]

    def score_interaction(pair: Term) -> float:
        return _compute_quadrant_gains(
            _build_gradient_histogram(pair, pair.cells(rows), labels, probs), plan
        ).max()

    main_effects = init_terms(1, plan.bins)
    boost(main_effects, _fit_tree)
    probs = _sigmoid(log_odds)
    pairs = sorted(init_terms(2, plan.pair_bins), key=score_interaction, reverse=True)[
        : plan.pairs
    ]
    boost(pairs, _fit_interaction_tree)
    return AdditiveModel(intercept, (*main_effects, *pairs))
