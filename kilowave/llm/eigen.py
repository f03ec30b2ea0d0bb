"""Leading eigenvectors of a symmetric matrix of moderate size."""

from __future__ import annotations

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: diagonal, off-diagonal, and the reflections' vectors."""
    a = np.array(matrix, dtype=float)
    n, reflections = len(a), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        size = np.linalg.norm(v)
        v = v / size if size > 0 else v
        reflections.append(v)
        rest = a[k + 1:, k + 1:]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] = a[k, k + 1:] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(length, v[0]) if size > 0 else 0
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def eigenvalues_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues are smaller than each ``x``."""
    squares = np.concatenate([[0.0], beside ** 2])
    count, pivot = np.zeros(len(x), dtype=int), np.ones(len(x))
    with np.errstate(over="ignore"):  # a tiny pivot may make the next one infinite
        for d, square in zip(diagonal, squares):
            pivot = d - x - square / pivot
            pivot = np.where(np.abs(pivot) < TINY / EPS, -TINY / EPS, pivot)
            count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, number: int) -> np.ndarray:
    """Bisection for all wanted eigenvalues side by side, largest first."""
    radius = np.concatenate([[0.0], np.abs(beside)]) + np.concatenate([np.abs(beside), [0.0]])
    place = len(diagonal) - 1 - np.arange(number)  # how many eigenvalues are smaller
    low = np.full(number, (diagonal - radius).min())
    high = np.full(number, (diagonal + radius).max())
    while True:
        middle = low + (high - low) / 2
        if not ((low < middle) & (middle < high)).any():
            return middle
        above = eigenvalues_below(diagonal, beside, middle) > place
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, scale: float) -> np.ndarray:
    """Solve (T - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    main, upper, second = diagonal - shift, np.append(beside, 0.0), np.zeros(n)
    x = right.copy()
    for k in range(n - 1):
        below = beside[k]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k], upper[k], second[k], main[k + 1], upper[k + 1] = (
                below, main[k + 1], upper[k + 1], upper[k] - factor * main[k + 1], -factor * upper[k + 1])
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = below / main[k] if main[k] else 0.0
            main[k + 1] -= factor * upper[k]
            x[k + 1] -= factor * x[k]
    main = np.where(np.abs(main) < EPS * scale, EPS * scale, main)
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= upper[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= second[k] * x[k + 2]
        x[k] /= main[k]
        if abs(x[k]) > 1e100:
            x /= abs(x[k])
    return x / np.linalg.norm(x)


def leading_eigenvectors(matrix: np.ndarray, number: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as columns.

    Householder reflections make the matrix tridiagonal, bisection on Sturm
    counts finds the eigenvalues, and inverse iteration the vectors.  Vectors of
    eigenvalues that lie close together are kept at right angles.  Each vector's
    largest entry is positive.
    """
    matrix = np.asarray(matrix, dtype=float)
    diagonal, beside, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, beside, min(number, len(diagonal)))
    scale = max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), TINY / EPS)
    vectors, rng, cluster = np.zeros((len(diagonal), len(values))), np.random.default_rng(0), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            cluster = k
        near = vectors[:, cluster:k]
        x = rng.standard_normal(len(diagonal))
        for _ in range(rounds):
            x = solve_shifted(diagonal, beside, value, x, scale)
            for _ in range(2):
                x -= near @ (near.T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k][:, None]
        vectors[k + 1:] -= 2 * v @ (v.T @ vectors[k + 1:])
    tallest = vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))]
    return values, vectors * np.where(tallest < 0, -1, 1)
