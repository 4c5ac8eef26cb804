"""One-versus-one linear support vector machines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from ledgersift.llm.sparse import SparseExample

_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# The slope of the logistic function that maps margins to confidence: 0.98 at a margin of 1.
_CONFIDENCE_SLOPE = 4


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one binary SVM per pair of classes, in ``combinations`` order."""

    classes: tuple[str, ...]
    # One row per pair. A positive decision value predicts the first class of the pair.
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Mapping[str, Sequence[SparseExample]],
        n_features: int,
        cost: float,
    ):
        """Train on the examples of each class. A higher ``cost`` penalises errors more heavily."""
        classes = tuple(sorted(examples))
        pairs = combinations(classes, 2)
        weights = [
            fit_binary_svm(examples[a], examples[b], n_features, cost) for a, b in pairs
        ]
        return cls(classes, np.array(weights, np.float32).reshape(-1, n_features))

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the class with the most votes, and its confidence, for each row.

        A class's minimum margin breaks ties and determines the confidence. With only one class,
        the confidence is 1.
        """
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        pairs = combinations(range(len(self.classes)), 2)
        for pair, decision_values in zip(pairs, self.weights @ features.T):
            for class_index, margins in zip(pair, (decision_values, -decision_values)):
                votes[class_index] += margins > 0
                min_margins[class_index] = np.minimum(min_margins[class_index], margins)
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE * min_margins / 2)) / 2
        predictions = (votes + confidence / 2).argmax(axis=0)
        return predictions, confidence[predictions, np.arange(len(features))]


def fit_binary_svm(
    positive: Sequence[SparseExample],
    negative: Sequence[SparseExample],
    n_features: int,
    cost: float,
) -> np.ndarray:
    """Return the weights that minimise the squared hinge loss, using dual coordinate descent.

    Follows Hsieh et al. (2008). Class weights are balanced, so both classes contribute equally
    regardless of their size.
    """
    n_examples = len(positive) + len(negative)
    rows = []
    for sign, examples in ((1, positive), (-1, negative)):
        ridge = len(examples) / (cost * n_examples)
        rows += [
            (e.places, e.values, sign, ridge, ridge + e.values @ e.values)
            for e in examples
        ]
    weights = np.zeros(n_features)
    duals = np.zeros(n_examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(n_examples):
            indices, values, sign, ridge, curvature = rows[i]
            gradient = sign * (weights.take(indices) @ values) - 1 + ridge * duals[i]
            step = max(-gradient / curvature, -duals[i])
            if step:
                duals[i] += step
                weights[indices] += sign * step * values
                max_violation = max(max_violation, abs(step) * curvature)
        if max_violation < _TOLERANCE:
            break
    return weights
