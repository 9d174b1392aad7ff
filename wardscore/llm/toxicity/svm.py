"""A kernel support vector machine restricted to the span of a small set of landmark words.

The approximation is from Williams and Seeger, "Using the Nyström Method to Speed Up Kernel Machines" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardscore.llm.toxicity.kernel import N_SLOTS, SubsequenceKernel

_MAX_STEPS = 100


@dataclass(frozen=True)
class KernelSvm:
    """An SVM that stores the weighted sum of its landmarks as sparse ``weights`` over the kernel's ``slots``."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, kernel: SubsequenceKernel, margin: float) -> "KernelSvm":
        return cls(kernel, np.empty(0, np.int64), np.empty(0), margin)

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        signed_costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> "KernelSvm":
        """Fit the SVM. The sign of a word's cost is its label, and the magnitude weights its squared hinge loss."""
        landmarks = pa.array(landmarks, pa.string())
        slots, vectors = kernel.vectors(landmarks)
        eigvals, eigvecs = np.linalg.eigh((vectors.T @ vectors).astype(np.float64))
        whitening = (
            eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        ).astype(np.float32)
        features = kernel.gram(pa.array(words, pa.string()), landmarks) @ whitening
        coef = _minimise_hinge(
            np.hstack([features, np.ones((len(words), 1), np.float32)]), signed_costs
        )
        return cls(kernel, slots, vectors @ (whitening @ coef[:-1]), float(coef[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(N_SLOTS, np.float32)
        dense_weights[self.slots] = self.weights
        return self.kernel.dot(words, dense_weights) + self.bias


def _minimise_hinge(features: np.ndarray, signed_costs: np.ndarray) -> np.ndarray:
    """Solve the primal with Newton's method, converging when a full step leaves the support vectors unchanged."""
    labels = np.sign(signed_costs)
    costs = np.abs(signed_costs)

    def slack(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ coef), 0)

    def loss(coef: np.ndarray) -> float:
        return coef @ coef + costs @ slack(coef) ** 2

    coef = np.zeros(features.shape[1], np.float32)
    for _ in range(_MAX_STEPS):
        is_support = slack(coef) > 0
        sqrt_costs = np.sqrt(costs[is_support]).astype(np.float32)
        scaled = features[is_support] * sqrt_costs[:, None]
        hessian = np.eye(len(coef)) + scaled.T @ scaled
        newton_coef = np.linalg.solve(
            hessian, (sqrt_costs * labels[is_support].astype(np.float32)) @ scaled
        ).astype(np.float32)
        if np.array_equal(slack(newton_coef) > 0, is_support):
            return newton_coef
        next_coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(next_coef) >= loss(coef):
            break
        coef = next_coef
    return coef
