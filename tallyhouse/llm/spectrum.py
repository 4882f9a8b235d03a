"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

By Sylvester's law, the positive pivots of an LDLᵀ factorisation of ``matrix - shift * I`` count
the eigenvalues above ``shift``. Such counts isolate the k-th largest one in an interval, Rayleigh
quotient iteration finds it there, and two more counts certify its number. Matrices here are as
wide as one vector, whatever the number of vectors.
"""

from __future__ import annotations

import numpy as np

# Bunch and Kaufman's bound, which keeps the factors from growing.
PIVOT_RATIO = (1 + 17**0.5) / 8
ROUNDING = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` are larger than ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        step = _pivot(a)
        block, column = a[:step, :step], a[step:, :step]
        if step == 2:
            above += 1  # such a block has one positive and one negative eigenvalue
        elif block[0, 0] > 0:
            above += 1
        rest = a[step:, step:]
        a = rest - column @ np.linalg.solve(block, column.T) if block.any() else rest
    return above


def _pivot(a: np.ndarray) -> int:
    """Swap rows and columns of ``a`` so that its first one or two are a safe pivot; returns how many."""
    if len(a) == 1:
        return 1
    first = np.abs(a[1:, 0])
    r, largest = int(first.argmax()) + 1, first.max()
    if abs(a[0, 0]) >= PIVOT_RATIO * largest:
        return 1
    other = np.abs(a[r])
    other[r] = 0
    if abs(a[0, 0]) * other.max() >= PIVOT_RATIO * largest**2:
        return 1
    step = 1 if abs(a[r, r]) >= PIVOT_RATIO * other.max() else 2
    to = step - 1
    a[[to, r]] = a[[r, to]]
    a[:, [to, r]] = a[:, [r, to]]
    return step


def leading_pairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Only eigenvalues above rounding error are returned, so a matrix of lower rank gives fewer.
    Equal eigenvalues get vectors at right angles.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0))
    wanted = min(wanted, count_above(matrix, ROUNDING * top)) if top else 0
    bounds = {0.0: len(matrix), top * (1 + ROUNDING): 0}
    values, vectors = [], np.empty((len(matrix), 0))
    for k in range(1, wanted + 1):
        value, vector = _kth(matrix, k, bounds, vectors, ROUNDING * top)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _kth(matrix, k: int, bounds: dict[float, int], found: np.ndarray, width: float) -> tuple[float, np.ndarray]:
    while True:
        low = max(s for s, n in bounds.items() if n >= k)
        high = min(s for s, n in bounds.items() if n < k)
        middle = (low + high) / 2
        alone = bounds[low] == k and bounds[high] == k - 1
        if alone or high - low <= width:
            # Equal eigenvalues: those already found are moved away to 0.
            near = matrix if alone else matrix - found @ (found.T @ matrix @ found) @ found.T
            value, vector = _rayleigh(near, middle, found)
            certain = count_above(matrix, value - width) >= k > count_above(matrix, value + width)
            if certain:
                return value, vector
            if high - low <= width:
                raise ArithmeticError(f"eigenvalue {k} could not be told from its neighbours")
        bounds[middle] = count_above(matrix, middle)


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those in ``found``."""
    size = len(matrix)
    vector = np.random.default_rng(found.shape[1]).standard_normal(size)
    best, best_error = (shift, vector), np.inf
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - shift * (1 + 1e-15) * np.eye(size), vector)
        vector /= np.linalg.norm(vector)
        for _ in range(2):
            vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error < best_error:
            best, best_error = (value, vector), error
        elif step > 3:
            break
        if step:  # the first solution is still a mixture: solve once more before following its quotient
            shift = value
    return best
