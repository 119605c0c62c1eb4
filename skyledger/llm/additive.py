"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups: one per feature and one per selected feature pair. The
tables are learned by cyclic boosting of shallow trees, one table at a time, so each is
interpretable on its own. See Lou et al., "Accurate Intelligible Models with Pairwise Interactions"
(2013).
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Quantile bins per table axis, keyed by the table's number of features.
_BINS = {1: 256, 2: 32}


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. `damping` is the L2 penalty on leaf values."""

    cycles: int = 30
    pairs: int = 6
    pair_cycles: int = 10
    learning_rate: float = 0.05
    damping: float = 2.0


@dataclass
class AdditiveModel:
    """`tables` maps one or two feature indices to their log-odds contribution per bin."""

    edges: np.ndarray
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of every value, with one row per feature."""
        return np.stack(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        bins = self.bins(features)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_flat_bin_indices(bins, term)]
        return _sigmoid(logits)


def fit_additive(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit the main effects, rank all feature pairs on the residuals, and fit the best pairs.

    With no training rows, the model always predicts 0.5.
    """
    n_rows, n_cols = features.shape
    if not n_rows:
        return AdditiveModel(np.zeros((n_cols, 0)), 0.0, {})
    edges = np.quantile(features, np.arange(1, _BINS[1]) / _BINS[1], axis=0).T
    model = AdditiveModel(
        edges, np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1)), {}
    )
    bins = model.bins(features)
    logits = np.full(n_rows, model.intercept)

    def compute_grad_hess() -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(logits)
        return labels - probs, probs * (1 - probs)

    def fit_tree(
        term: tuple[int, ...], stats: tuple[np.ndarray, ...]
    ) -> tuple[float, np.ndarray]:
        shape = (_BINS[len(term)],) * len(term)
        indices = _flat_bin_indices(bins, term)
        sums = np.stack(
            [np.bincount(indices, weights, np.prod(shape)) for weights in stats]
        )
        fit_fn = _fit_single_feature_tree if len(term) == 1 else _fit_pairwise_tree
        return fit_fn(sums.reshape(2, *shape), params.damping)

    def boost(terms: list[tuple[int, ...]], cycles: int) -> None:
        for term in terms * cycles:
            step = params.learning_rate * fit_tree(term, compute_grad_hess())[1]
            model.tables[term] = model.tables.get(term, 0) + step
            logits[:] += step.ravel()[_flat_bin_indices(bins, term)]

    boost([(feature,) for feature in range(n_cols)], params.cycles)
    grad_hess = compute_grad_hess()
    ranked = sorted(
        combinations(range(n_cols), 2), key=lambda pair: -fit_tree(pair, grad_hess)[0]
    )
    boost(ranked[: params.pairs], params.pair_cycles)
    return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _flat_bin_indices(bins: np.ndarray, term: tuple[int, ...]) -> np.ndarray:
    """Return each row's index into the flattened table for `term`."""
    n_bins, indices = _BINS[len(term)], 0
    for feature in term:
        indices = indices * n_bins + bins[feature] // (_BINS[1] // n_bins)
    return indices


def _find_best_split(sums: np.ndarray, damping: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split's gain and index along the last axis of gradient and Hessian sums."""
    left = sums.cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = sum(side[0] ** 2 / (side[1] + damping) for side in (left, right))
    return gains.max(axis=-1), gains.argmax(axis=-1) + 1


def _fit_stump(sums: np.ndarray, damping: float) -> np.ndarray:
    """Return each bin's value after the best single split, using one Newton step per leaf."""
    if not sums.size:
        return np.zeros(0)
    leaves = np.split(sums, [_find_best_split(sums, damping)[1]], axis=1)
    leaf_values = [leaf[0].sum() / (leaf[1].sum() + damping) for leaf in leaves]
    return np.repeat(leaf_values, [leaf.shape[1] for leaf in leaves])


def _fit_single_feature_tree(
    sums: np.ndarray, damping: float
) -> tuple[float, np.ndarray]:
    """Fit a depth-two tree on one feature and return its root split gain and lookup table."""
    gain, split = _find_best_split(sums, damping)
    return gain, np.concatenate(
        [_fit_stump(side, damping) for side in np.split(sums, [split], axis=1)]
    )


def _fit_pairwise_tree(sums: np.ndarray, damping: float) -> tuple[float, np.ndarray]:
    """Return the gain and table of the best tree that splits on one feature, then on the other."""

    def split_rows_first(histogram: np.ndarray) -> tuple[float, np.ndarray]:
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        gains = _find_best_split(left, damping)[0] + _find_best_split(right, damping)[0]
        best_idx = gains.argmax()
        stumps = [_fit_stump(side[:, best_idx], damping) for side in (left, right)]
        return gains[best_idx], np.repeat(
            stumps, [best_idx + 1, len(gains) - best_idx - 1], axis=0
        )

    gain, table = split_rows_first(sums)
    swapped_gain, swapped_table = split_rows_first(sums.swapaxes(1, 2))
    return (gain, table) if gain >= swapped_gain else (swapped_gain, swapped_table.T)
