"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST).

The spectrum is cut into intervals that hold few eigenvalues each. Solves with complex shifts around an interval filter
a block of vectors down to the interval's eigenvectors, and a small Rayleigh-Ritz problem separates them. The inertia of
shifted matrices says how many eigenvalues an interval holds, so none can be missed unnoticed.
"""

from __future__ import annotations

import numpy as np

_NODES = 8
_MOST_IN_INTERVAL = 12
_ROUNDS = 40


class Inertia:
    """Counts the eigenvalues of a symmetric matrix above any place, by the signs of pivots (Sylvester's law).

    The matrix is brought to three diagonals once, by reflections, so that each count takes one pass over them.
    """

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            length = v @ v
            if length == 0:
                continue
            rest = a[k + 1:, k + 1:]
            p = 2 / length * (rest @ v)
            p -= (p @ v) / length * v
            rest -= np.outer(v, p) + np.outer(p, v)
            a[k + 1:, k] -= 2 / length * v * (v @ a[k + 1:, k])
        self.diagonal = np.diag(a).tolist()
        self.squares = [0.0, *(np.diag(a, -1) ** 2).tolist()]
        self.tiny = np.finfo(float).eps * max(1e-290, float(np.abs(matrix).max(initial=0)))

    def above(self, place: float) -> int:
        pivot, n = 1.0, 0
        for d, square in zip(self.diagonal, self.squares, strict=True):
            pivot = d - place - square / pivot
            if abs(pivot) < self.tiny:
                pivot = -self.tiny
            n += pivot > 0
        return n


def _cut(inertia: Inertia, low: float, high: float, n_low: int, wanted: int, finest: float) -> tuple[float, int]:
    """A place between ``low`` and ``high`` with ``wanted`` eigenvalues above it, or more where equal ones can't be parted."""
    while n_low > wanted and high - low > finest:
        middle = (low + high) / 2
        n = inertia.above(middle)
        if n >= wanted:
            low, n_low = middle, n
        else:
            high = middle
    return low, n_low


def _in_interval(matrix: np.ndarray, low: float, high: float, expected: int, near: int, scale: float) -> np.ndarray:
    """Eigenvectors for the ``expected`` eigenvalues between ``low`` and ``high``.

    ``near`` eigenvalues lie there or so close that the filter hardly weakens them: the block has room for all of these.
    """
    size = len(matrix)
    x, weights = np.polynomial.legendre.leggauss(_NODES)
    turns = np.exp(1j * np.pi / 2 * (1 - x))
    centre, radius = (low + high) / 2, (high - low) / 2
    width = min(size, max(2 * expected, near) + 4)
    block = np.random.default_rng(7).standard_normal((size, width))
    for _ in range(_ROUNDS):
        filtered = np.zeros_like(block)
        for turn, weight in zip(turns, weights, strict=True):
            shifted = (centre + radius * turn) * np.eye(size) - matrix
            filtered += weight / 2 * np.real(radius * turn * np.linalg.solve(shifted, block.astype(complex)))
        basis = np.linalg.qr(filtered)[0]
        values, small = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ small
        errors = np.linalg.norm(matrix @ block - block * values, axis=0)
        inside = (values > low) & (values <= high)
        if inside.sum() == expected and errors[inside].max() <= 1e-13 * scale:
            return block[:, inside]
        if inside.sum() > expected or width < size and inside.all():  # too narrow a block, or eigenvalues on the edge
            width = min(size, 2 * width)
            block = np.hstack([block, np.random.default_rng(width).standard_normal((size, width - block.shape[1]))])
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {int(inside.sum())} were found")


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above zero, falling, with unit eigenvectors as columns; the matrix has none below zero.

    Eigenvalues that rounding can't tell from zero are left out, so fewer may come back. Each vector's largest entry is positive.
    """
    scale = float(np.trace(matrix))
    if not len(matrix) or scale <= 0:
        return np.zeros(0), np.zeros((len(matrix), 0))
    finest, zero = 1e-13 * scale, 1e-12 * scale
    inertia = Inertia(matrix)
    found = inertia.above(zero)
    wanted = min(most, found)
    bottom, total = _cut(inertia, zero, scale * 1.01, found, wanted, finest)
    parts, high, done = [], scale * 1.01, 0
    while done < total:
        # Intervals span a factor of four at most: seen from a wide contour, small eigenvalues would lie too close together.
        low = max(bottom, high / 4)
        n = inertia.above(low)
        if n > done + _MOST_IN_INTERVAL:
            low, n = _cut(inertia, low, high, n, done + _MOST_IN_INTERVAL, finest)
        if n > done:
            beside = (high - low) / 2
            near = inertia.above(low - beside) - inertia.above(high + beside)
            parts.append(_in_interval(matrix, low, high, n - done, near, scale))
        high, done = low, n
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, small = np.linalg.eigh(basis.T @ matrix @ basis)
    values, vectors = values[::-1][:wanted], (basis @ small)[:, ::-1][:, :wanted]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=0)[None], axis=0)[0]
    return values, vectors * np.sign(largest)
