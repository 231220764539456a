"""Gap-weighted subsequence kernel for short strings, and a support vector machine on Nyström features.

The kernel is from Lodhi et al., "Text Classification using String Kernels" (2002). Two strings are
similar if they share three-character subsequences, contiguous or not. Each skipped character only
reduces the weight of a match, so a word obfuscated with an inserted character still matches.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import combinations

import numpy as np

_SUBSEQUENCE_LENGTH = 3
_ALPHABET_SIZE = 128
_CELLS_PER_CHUNK = 1 << 18
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class Expansion:
    """Weighted sums of the normalized kernel between an input string and a set of landmarks.

    Landmark subsequences are precomputed in a lookup table with one column per sum, so the cost per string
    does not depend on the number of landmarks. Only their 127 most frequent characters can match.
    """

    decay: float
    letters: np.ndarray
    rows: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, landmarks: Sequence[str], decay: float) -> "Expansion":
        """Build an expansion with one column per landmark."""
        top_chars = Counter(" ".join(landmarks) + " ").most_common(_ALPHABET_SIZE - 1)
        alphabet = np.sort([ord(char) for char, _ in top_chars])
        entries = [
            (
                np.repeat(indices, codes.shape[1]),
                codes.ravel(),
                (weights / norms[:, None]).ravel(),
            )
            for indices, codes, weights, norms in _iter_subsequences(
                landmarks, alphabet, decay, 1
            )
        ]
        columns, codes, values = (np.concatenate(parts) for parts in zip(*entries))
        in_alphabet = np.all(
            [
                codes // _ALPHABET_SIZE**power % _ALPHABET_SIZE > 0
                for power in range(_SUBSEQUENCE_LENGTH)
            ],
            axis=0,
        )
        distinct_codes = np.unique(codes[in_alphabet])
        rows = np.zeros(_ALPHABET_SIZE**_SUBSEQUENCE_LENGTH, np.int32)
        rows[distinct_codes] = np.arange(1, len(distinct_codes) + 1)
        table = np.zeros((len(distinct_codes) + 1, len(landmarks)), np.float32)
        np.add.at(
            table, (rows[codes[in_alphabet]], columns[in_alphabet]), values[in_alphabet]
        )
        return cls(decay, alphabet, rows, table)

    def weighted(self, coefficients: np.ndarray) -> "Expansion":
        """Return an expansion whose columns are linear combinations of the current columns."""
        return replace(self, table=self.table @ coefficients.astype(np.float32))

    def at(self, strings: Sequence[str]) -> np.ndarray:
        """Evaluate every column for each string. Strings must be non-empty."""
        values = np.zeros((len(strings), self.table.shape[1]), np.float32)
        for indices, codes, weights, norms in _iter_subsequences(
            strings, self.letters, self.decay, self.table.shape[1]
        ):
            terms = self.table.take(self.rows.take(codes), axis=0)
            values[indices] = weights @ terms / norms[:, None]
        return values


def nystrom_features(landmarks: Sequence[str], decay: float) -> Expansion:
    """Return a feature map whose inner product is the kernel projected onto the span of the landmarks."""
    kernel = Expansion.of(landmarks, decay)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.at(landmarks).astype(np.float64))
    is_stable = eigenvalues > 1e-4
    return kernel.weighted(eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable]))


def fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the L2-regularized squared hinge loss, using primal Newton steps."""
    design_matrix = np.column_stack([features, np.ones(len(features))])

    def compute_loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + sample_weights @ np.maximum(1 - labels * (design_matrix @ coef), 0) ** 2
        )

    coef = np.zeros(design_matrix.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (design_matrix @ coef) < 1
        weighted_support = design_matrix[is_support].T * sample_weights[is_support]
        newton_coef = np.linalg.solve(
            np.eye(len(coef)) + weighted_support @ design_matrix[is_support],
            weighted_support @ labels[is_support],
        )
        if np.allclose(newton_coef, coef, atol=1e-6):
            break
        # Use a line search, since a full step can overshoot when it changes the support vectors.
        coef = min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(8)),
            key=compute_loss,
        )
    return coef[:-1], float(coef[-1])


@cache
def _position_patterns(
    length: int, decay: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all position combinations, their gap weights, and the decay matrix from each position to each later one."""
    positions = np.array(list(combinations(range(length), _SUBSEQUENCE_LENGTH))).T
    distances = np.arange(length) - np.arange(length)[:, None]
    decay_matrix = np.where(distances > 0, decay ** np.abs(distances - 1.0), 0)
    weights = decay ** (positions[-1] - positions[0] - (_SUBSEQUENCE_LENGTH - 1))
    return positions, weights.astype(np.float32), decay_matrix.astype(np.float32)


def _iter_subsequences(
    strings: Sequence[str], alphabet: np.ndarray, decay: float, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (string indices, subsequence codes, gap weights, kernel norms) for each chunk of equal-length strings.

    Strings are padded with a space at both ends so that their boundaries contribute to matches.
    """
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    for length in np.unique(lengths).tolist():
        positions, weights, decay_matrix = _position_patterns(length + 2, decay)
        group_indices = np.flatnonzero(lengths == length)
        chunk_size = max(_CELLS_PER_CHUNK // (len(weights) * n_columns), 4)
        for indices in np.split(
            group_indices, range(chunk_size, len(group_indices), chunk_size)
        ):
            joined = f" {'  '.join([strings[i] for i in indices.tolist()])} "
            code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(
                len(indices), -1
            )
            ranks = np.searchsorted(alphabet, code_points)
            char_ids = np.where(
                alphabet.take(ranks, mode="clip") == code_points, ranks + 1, 0
            ).T.astype(np.int32, order="C")
            codes = sum(
                (char_ids * _ALPHABET_SIZE**power)[char_positions]
                for power, char_positions in enumerate(positions)
            )
            yield indices, codes.T, weights, _kernel_norms(code_points, decay_matrix)


def _kernel_norms(code_points: np.ndarray, decay_matrix: np.ndarray) -> np.ndarray:
    """Compute ``sqrt(K(s, s))`` for each string with the standard dynamic programming recurrence."""
    matches = (code_points[:, :, None] == code_points[:, None, :]).astype(np.float32)
    match_weights = matches
    for _ in range(_SUBSEQUENCE_LENGTH - 1):
        match_weights = matches * (decay_matrix.T @ match_weights @ decay_matrix)
    return np.sqrt(match_weights.reshape(len(code_points), -1).sum(axis=1))
