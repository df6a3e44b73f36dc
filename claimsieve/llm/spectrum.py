"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

An orthogonal similarity first brings the matrix V to tridiagonal form T. By
Sylvester's law of inertia, the signs of the pivots in the LDLᵀ factors of
T - sI then tell how many eigenvalues of V lie above any shift s. Bisection
by these counts isolates each eigenvalue in an interval of its own, Rayleigh
quotient iteration converges to it, and a last pair of counts around the value
found proves its number. Eigenvalues too close for the counts to separate are
solved together, each vector orthogonal to those before it.
"""

from __future__ import annotations

import numpy as np

#: Steps of Rayleigh quotient iteration; three or four are enough from an isolating interval.
STEPS = 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    t = np.array(matrix, float)
    size = len(t)
    for k in range(size - 2):
        x = t[k + 1 :, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length == 0:
            continue
        x /= length
        rest = t[k + 1 :, k + 1 :]
        p = rest @ x
        p -= (x @ p) * x
        rest -= 2 * (np.outer(x, p) + np.outer(p, x))
        t[k + 1 :, k] -= 2 * x * (x @ t[k + 1 :, k])
        t[k, k + 1 :] = t[k + 1 :, k]
    return np.diag(t).copy(), np.diag(t, -1).copy()


class Spectrum:
    """Counts and solves over one symmetric matrix."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self._diagonal, off = tridiagonal(matrix)
        self._squares = [0.0, *(off**2)]
        around = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
        self.low, self.high = float((self._diagonal - around).min()), float((self._diagonal + around).max())
        self.tolerance = 4 * len(matrix) * np.finfo(float).eps * max(abs(self.low), abs(self.high))

    def above(self, shift: float) -> int:
        """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
        count, pivot = 0, 1.0
        least = np.finfo(float).tiny
        for entry, square in zip(self._diagonal, self._squares):
            pivot = entry - shift - square / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    def isolate(self, number: int) -> tuple[float, float]:
        """An interval that holds the ``number``-th largest eigenvalue, alone where counts can tell."""
        low, high = self.low - self.tolerance, self.high + self.tolerance
        above_low, above_high = len(self.matrix), 0
        while high - low > self.tolerance and not (above_low == number and above_high == number - 1):
            middle = (low + high) / 2
            count = self.above(middle)
            if count >= number:
                low, above_low = middle, count
            else:
                high, above_high = middle, count
        return low, high

    def _halve(self, number: int, low: float, high: float) -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if self.above(middle) >= number else (low, middle)

    def _iterate(self, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from a shift, orthogonal to the vectors known."""
        size = len(self.matrix)

        def unit(vector: np.ndarray) -> np.ndarray:
            for _ in range(3):
                vector = vector / np.linalg.norm(vector)
                vector = vector - known.T @ (known @ vector)
            return vector / np.linalg.norm(vector)

        vector = unit(np.random.default_rng([size, len(known)]).normal(size=size))
        value = shift
        for step in range(STEPS):
            try:
                vector = np.linalg.solve(self.matrix - value * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue
                vector = np.linalg.solve(self.matrix - (value + self.tolerance) * np.eye(size), vector)
            vector = unit(vector)
            rest = self.matrix @ vector
            quotient = float(vector @ rest)
            if np.linalg.norm(rest - quotient * vector) <= self.tolerance:
                return quotient, vector
            # The first step settles the direction; from then on the shift follows the quotient.
            value = quotient if step else shift
        return quotient, vector

    def component(self, number: int, known: np.ndarray) -> tuple[float, np.ndarray]:
        """The ``number``-th largest eigenvalue and its unit vector; ``known`` holds the vectors before it."""
        low, high = self.isolate(number)
        while True:
            value, vector = self._iterate((low + high) / 2, known)
            margin = 2 * self.tolerance
            certain = self.above(value - margin) >= number > self.above(value + margin)
            if certain or high - low <= self.tolerance:
                return value, vector
            low, high = self._halve(number, low, high)  # it went to a neighbour


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above zero, falling, and their unit vectors as rows."""
    size = len(matrix)
    values, vectors = np.zeros(0), np.zeros((0, size))
    if not size or not np.any(matrix):
        return values, vectors
    # Scaled to entries of at most one, so that no square overflows.
    scale = float(np.abs(matrix).max())
    spectrum = Spectrum(matrix / scale)
    for number in range(1, min(most, size) + 1):
        value, vector = spectrum.component(number, vectors)
        if value <= spectrum.tolerance:
            break
        values, vectors = np.append(values, value * scale), np.vstack((vectors, vector))
    return values, vectors
