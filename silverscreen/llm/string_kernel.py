"""A word-level SVM using the string subsequence kernel and the Nyström approximation.

The kernel compares words by their common character subsequences, with a penalty for each skipped character
(Lodhi et al., "Text Classification using String Kernels", 2002). This makes it robust to single-character insertions
and deletions. The SVM is trained on each word's similarities to a small set of landmark words (Williams and
Seeger, "Using the Nyström Method to Speed Up Kernel Machines", 2001).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from silverscreen.llm.batches import to_code_points, mix64

# Subsequences are hashed to this many bits, so the lookup table size is independent of the alphabet.
SLOT_BITS = 20
# Target number of subsequences held in memory per block.
BLOCK_SUBSEQUENCES = 2**17


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over `length`-character subsequences of boundary-marked words, weighted by `decay` per skipped character."""

    length: int = 3
    decay: float = 0.7

    def features(
        self, words: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence hash slots, subsequence weights, norms) per block of equal-length words."""
        lengths = np.array([len(word) for word in words])
        for word_length in np.unique(lengths).tolist():
            positions = np.array(
                list(combinations(range(word_length + 2), self.length)), dtype=int
            ).reshape(-1, self.length)
            weights = (
                self.decay ** (positions[:, -1] - positions[:, 0] + 1 - self.length)
            ).astype(np.float32)
            same_length_indices = np.flatnonzero(lengths == word_length)
            for indices in np.array_split(
                same_length_indices,
                len(same_length_indices) * len(positions) // BLOCK_SUBSEQUENCES + 1,
            ):
                code_points = to_code_points(
                    "".join([f"^{words[i]}$" for i in indices.tolist()])
                ).reshape(-1, word_length + 2)
                yield indices, self._slots(
                    code_points, positions
                ), weights, self._norms(code_points)

    def similarities(self, words: list[str], landmarks: list[str]) -> np.ndarray:
        """Return the normalised kernel matrix between words (rows) and landmarks (columns)."""
        blocks = list(self.features(landmarks))
        landmark_slots = np.unique(
            np.concatenate([slots.ravel() for _, slots, _, _ in blocks])
        )
        # Subsequences that appear in no landmark map to row 0 of the feature matrix, which is all zeros.
        slot_to_row = np.zeros(2**SLOT_BITS, dtype=np.int32)
        slot_to_row[landmark_slots] = np.arange(1, len(landmark_slots) + 1)
        landmark_features = np.zeros(
            (len(landmark_slots) + 1, len(landmarks)), dtype=np.float32
        )
        for indices, slots, weights, norms in blocks:
            np.add.at(
                landmark_features,
                (slot_to_row[slots], indices[:, None]),
                weights / norms[:, None],
            )

        kernel_matrix = np.zeros((len(words), len(landmarks)))
        for indices, slots, weights, norms in self.features(words):
            for i, rows, norm in zip(indices, slot_to_row[slots], norms, strict=True):
                kernel_matrix[i] = weights @ landmark_features[rows] / norm
        return kernel_matrix

    def _slots(self, code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
        slots = np.zeros((len(positions), len(code_points)), dtype=np.int32)
        for i, char_positions in enumerate(positions.T):
            hashes = mix64(
                code_points.T.astype(np.uint64, order="C") * self.length + i
            ) >> (64 - SLOT_BITS)
            slots ^= hashes.astype(np.int32)[char_positions]
        return slots.T

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        """Compute sqrt(K(w, w)) for each word, using the kernel's dynamic programming recurrence in matrix form."""
        distances = (
            np.arange(code_points.shape[1]) - np.arange(code_points.shape[1])[:, None]
        )
        decay_matrix = np.where(
            distances > 0, self.decay ** np.abs(distances - 1), 0
        ).astype(np.float32)
        partial_kernel = char_matches = (
            code_points[:, :, None] == code_points[:, None, :]
        ).astype(np.float32)
        for _ in range(self.length - 1):
            partial_kernel = char_matches * (
                decay_matrix.T @ partial_kernel @ decay_matrix
            )
        return np.sqrt(np.maximum(partial_kernel.sum(axis=(1, 2)), 1))


@dataclass(frozen=True)
class WordClassifier:
    """A trained SVM. Weights are pre-aggregated per subsequence, so inference cost is independent of landmark count."""

    kernel: SubsequenceKernel
    slot_weights: np.ndarray
    bias: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Return each word's decision value. Positive values predict the positive class."""
        margins = np.full(len(words), self.bias)
        for indices, slots, weights, norms in self.kernel.features(words):
            margins[indices] += weights @ self.slot_weights.take(slots.T) / norms
        return margins


def constant_classifier(kernel: SubsequenceKernel, margin: float) -> WordClassifier:
    """Create a classifier that returns the same margin for every word."""
    return WordClassifier(kernel, np.zeros(2**SLOT_BITS, dtype=np.float32), margin)


def fit_word_classifier(
    signed_costs: dict[str, float], landmarks: list[str], kernel: SubsequenceKernel
) -> WordClassifier:
    """Train an SVM from per-word costs. The sign gives the class, and the magnitude weights margin violations."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.similarities(landmarks, landmarks)
    )
    is_stable = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])
    features = np.column_stack(
        [
            kernel.similarities(list(signed_costs), landmarks) @ whitening,
            np.ones(len(signed_costs)),
        ]
    )
    solution = _minimise_squared_hinge(features, np.array(list(signed_costs.values())))

    coefficients = whitening @ solution[:-1]
    classifier = constant_classifier(kernel, float(solution[-1]))
    for indices, slots, weights, norms in kernel.features(landmarks):
        np.add.at(
            classifier.slot_weights,
            slots,
            np.outer(coefficients[indices] / norms, weights),
        )
    return classifier


def _minimise_squared_hinge(
    features: np.ndarray, signed_costs: np.ndarray, max_iter: int = 50
) -> np.ndarray:
    """Fit a linear SVM using Newton's method. The last feature is the bias term, which is only weakly regularised."""
    signs = np.sign(signed_costs)
    costs = np.abs(signed_costs)
    penalties = np.append(np.ones(features.shape[1] - 1), 1e-3)

    def objective(solution: np.ndarray) -> float:
        return (
            penalties @ solution**2
            + costs @ np.maximum(1 - signs * (features @ solution), 0) ** 2
        )

    solution = np.zeros(features.shape[1])
    for _ in range(max_iter):
        violates_margin = signs * (features @ solution) < 1
        weighted_features = features[violates_margin].T * costs[violates_margin]
        newton_point = np.linalg.solve(
            weighted_features @ features[violates_margin] + np.diag(penalties),
            weighted_features @ signs[violates_margin],
        )
        if np.allclose(newton_point, solution):
            break
        solution = min(
            (
                solution + 0.5**halvings * (newton_point - solution)
                for halvings in range(8)
            ),
            key=objective,
        )
    return solution
