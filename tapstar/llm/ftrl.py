"""Logistic regression over hashed binary features, trained with FTRL-proximal (McMahan et al., KDD 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(margin):
    """Convert a log-odds margin to a probability without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def log_count_ratios(
    examples: Sequence[np.ndarray],
    labels: Sequence[int],
    n_features: int,
    smoothing: float = 20.0,
) -> np.ndarray:
    """Compute each feature's naive Bayes log-count ratio for label 1 (Wang and Manning, ACL 2012).

    Used as feature scales, the ratios stop common, neutral features from taking weight from rare, discriminative
    ones. Each feature gets ``smoothing`` pseudo-counts, split by the class prior. Features that occur in only one
    example get a ratio of zero.
    """
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(examples, labels, strict=True):
        counts[label][features] += 1
    prior = (sum(labels) + 1) / (len(labels) + 2)
    ratios = np.log1p(counts[1] / (smoothing * prior)) - np.log1p(
        counts[0] / (smoothing * (1 - prior))
    )
    return ratios * (counts.sum(axis=0) > 1)


@dataclass(frozen=True)
class FtrlModel:
    """FTRL-proximal trainer with per-coordinate learning rates.

    The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so rare features learn quickly. A
    weight stays exactly zero until its accumulated gradient exceeds ``l1`` times the number of passes so far, so
    repeated passes over the same examples do not count as new evidence for a feature.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.6
    l2: float = 0.0
    passes: int = 5

    def fit(
        self,
        examples: Sequence[np.ndarray],
        labels: Sequence[int],
        n_features: int,
        scales: np.ndarray | None = None,
    ) -> np.ndarray:
        """Fit the model and return each feature's contribution to the margin.

        Each example is an array of distinct feature indices. During training, an active feature takes its value
        from ``scales``, which defaults to all ones.
        """
        scales = np.ones(n_features, np.float32) if scales is None else scales
        examples = [features[scales.take(features) != 0] for features in examples]
        z_sums = np.zeros(n_features, np.float32)
        norms = np.zeros(n_features, np.float32)
        rng = np.random.default_rng(0)
        for epoch in range(1, self.passes + 1):
            for index in rng.permutation(len(examples)):
                features = examples[index].astype(np.intp)
                z = z_sums[features]
                norm = norms[features]
                values = scales[features]
                weights = self._weights(z, norm, epoch)
                gradient = (
                    np.float32(sigmoid((weights * values).sum()) - labels[index])
                    * values
                )
                new_norm = np.sqrt(norm * norm + gradient * gradient)
                z_sums[features] = (
                    z + gradient - (new_norm - norm) / self.alpha * weights
                )
                norms[features] = new_norm
        return self._weights(z_sums, norms, self.passes) * scales

    def _weights(self, z: np.ndarray, norm: np.ndarray, epoch: int) -> np.ndarray:
        penalty = self.l1 * epoch
        return (np.clip(z, -penalty, penalty) - z) / (
            (self.beta + norm) / self.alpha + self.l2
        )
