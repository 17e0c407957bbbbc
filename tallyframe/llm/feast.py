"""Largest eigenvalues of a symmetric matrix by contour integration (the FEAST method).

For an interval of the real axis, the resolvent of the matrix is integrated
along a circle around it. That projects random vectors onto the eigenvectors of
the eigenvalues inside, from which a Rayleigh-Ritz step extracts them. The inertia of
the shifted matrix tells how many there must be, so none goes missing.
"""

from __future__ import annotations

import numpy as np

NODES = 12  # quadrature nodes on the upper half circle
PER_INTERVAL = 16
ROUNDS = 40
PIVOT_RATIO = (1 + 17**0.5) / 8  # keeps the growth of entries smallest


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are larger than ``shift``: positive pivots of its symmetric factorisation.

    A pivot is the largest diagonal entry or, where others are much larger, a two by two
    block around the largest of them, which has one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        others = np.abs(rest - np.diag(rest.diagonal()))
        if diagonal.max() >= PIVOT_RATIO * others.max():
            chosen = [int(diagonal.argmax())]
            if diagonal.max() == 0:
                return positive
            positive += int(rest[chosen[0], chosen[0]] > 0)
        else:
            chosen = list(map(int, np.unravel_index(others.argmax(), others.shape)))
            positive += 1
        kept = np.setdiff1d(np.arange(len(rest)), chosen)
        column = rest[np.ix_(kept, chosen)]
        rest = rest[np.ix_(kept, kept)] - column @ np.linalg.solve(rest[np.ix_(chosen, chosen)], column.T)
    return positive


def rayleigh_ritz(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best approximations, within the span of ``vectors``, to eigenvalues (falling) and unit eigenvectors."""
    basis, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    basis = basis[:, sizes > sizes[0] * 1e-13]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1], (basis @ turned)[:, ::-1]


def eigenvectors_inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie above ``low`` and up to ``high``, as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    directions = np.exp(-0.5j * np.pi * (angles - 1))
    vectors = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    scale = np.abs(matrix).sum(axis=1).max()
    for _ in range(ROUNDS):
        projected = sum(
            w / 2 * np.real(radius * d * np.linalg.solve((centre + radius * d) * np.eye(size) - matrix, vectors + 0j))
            for w, d in zip(weights, directions)
        )
        values, vectors = rayleigh_ritz(matrix, projected)
        inside = np.argsort(np.abs(values - centre), kind="stable")[:count]
        off = np.abs(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside]).max(initial=0)
        if len(inside) == count and off <= 1e-13 * scale:
            break
    return vectors[:, inside]


def largest_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a matrix without negative ones, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    high = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    floor = high * 1e-12
    wanted = min(most, count_above(matrix, floor)) if high > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((len(matrix), 0))
    low, above = floor, high
    while count_above(matrix, low) > wanted and above - low > high * 1e-12:
        middle = (low + above) / 2
        low, above = (middle, above) if count_above(matrix, middle) >= wanted else (low, middle)
    low -= min(high * 1e-11, floor / 2)  # equal eigenvalues at the edge all count

    found, intervals = [], [(low, high)]
    while intervals:
        bottom, top = intervals.pop()
        inside = count_above(matrix, bottom) - count_above(matrix, top)
        if inside > PER_INTERVAL and top - bottom > high * 1e-10:
            middle = (bottom + top) / 2
            intervals += [(bottom, middle), (middle, top)]
        elif inside:
            found.append(eigenvectors_inside(matrix, bottom, top, inside))
    values, vectors = rayleigh_ritz(matrix, np.hstack(found))
    if len(values) != count_above(matrix, low):
        raise ArithmeticError(f"found {len(values)} eigenvalues above {low}, not {count_above(matrix, low)}")
    return values[:wanted], vectors[:, :wanted]
