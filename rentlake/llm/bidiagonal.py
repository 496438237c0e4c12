"""Singular values and right singular vectors of a small matrix, by its bidiagonal form.

Householder reflections bring the matrix to bidiagonal form. The differential
qd algorithm with shifts (dqds) finds its singular values to high relative
accuracy. Twisted factorisations of the shifted tridiagonal matrix then give one
vector for each value, without reference to the others.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
# Squared singular values that differ by less than this share of them get vectors made orthogonal to each other.
CLUSTER = 1e-5


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and superdiagonal of an upper bidiagonal B = U' M V for a square M, and V."""
    m = np.array(matrix, float)
    n = len(m)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector w for which x - 2 w (w x) has only its first entry left."""
        w = x.copy()
        w[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(w)
        return w / size if size else w

    for i in range(n):
        w = reflector(m[i:, i])
        m[i:, i:] -= 2 * np.outer(w, w @ m[i:, i:])
        if i < n - 2:
            w = reflector(m[i, i + 1:])
            m[i:, i + 1:] -= 2 * np.outer(m[i:, i + 1:] @ w, w)
            v[:, i + 1:] -= 2 * np.outer(v[:, i + 1:] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform: the new q and e, and the d of each step. A negative d tells that the shift was too large."""
    d = q[0] - shift
    new_q, new_e, ds = [], [], [d]
    for i in range(len(e)):
        new_q.append(d + e[i])
        t = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * t)
        d = d * t - shift
        ds.append(d)
    return [*new_q, d], new_e, ds


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, largest first, by dqds."""
    found = []
    parts = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            # Negligible entries split the matrix; the last one sets a value free.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (10 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, ds = _sweep(q, e, 0.0)
            # The reciprocals of d add up to the trace of the inverse, so this is below the smallest value.
            shift = (1 - 4 * len(q) * EPS) / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
            shifted = _sweep(q, e, shift)
            if shift and min(shifted[2]) >= 0:
                (q, e, _), moved = shifted, moved + shift
        if q:
            found.append(moved + q[0])
    return np.array(sorted(found, reverse=True))


def _twisted_vectors(d: np.ndarray, l: np.ndarray, value: float):
    """Vectors z with (L D L' - value) z small, the best twist first; ``l`` holds the entries below L's diagonal."""
    n = len(d)
    down, up = np.zeros(n), np.zeros(n)
    s, p = np.zeros(n), np.zeros(n)
    tiny = EPS * EPS * (abs(value) + d.max()) + np.finfo(float).tiny
    s[0] = -value
    for i in range(n - 1):
        pivot = d[i] + s[i]
        down[i] = d[i] * l[i] / (pivot if pivot else tiny)
        s[i + 1] = down[i] * l[i] * s[i] - value
    p[n - 1] = d[n - 1] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * l[i] ** 2 + p[i + 1]
        t = d[i] / (pivot if pivot else tiny)
        up[i] = l[i] * t
        p[i] = p[i + 1] * t - value
    for k in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[k] = 1
        for i in range(k - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The squares of the largest singular values, up to ``most``, and their right singular vectors as columns.

    Values that are zero to working precision are left out.
    """
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, above, v = bidiagonalise(matrix / scale)
    # Entries far below the precision of the matrix are cleared or made not quite zero.
    least = EPS * EPS * np.abs(diagonal).max()
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    pairs = []
    edges = [0, *(np.flatnonzero(np.abs(above) <= least) + 1), n]
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        d, l = diagonal[a:b] ** 2, above[a:b - 1] / diagonal[a:b - 1]
        near: list[tuple[float, np.ndarray]] = []
        for value in squared_singular_values(diagonal[a:b], above[a:b - 1]):
            near = [x for x in near if x[0] - value <= CLUSTER * x[0]]
            best, size = np.zeros(b - a), 0.0
            for z in _twisted_vectors(d, l, value):
                for _ in range(2):
                    for _, other in near:
                        z = z - other * (other @ z)
                if np.linalg.norm(z) > size:
                    best, size = z, np.linalg.norm(z)
                if size > 0.1:
                    break
            near.append((value, best / size))
            whole = np.zeros(n)
            whole[a:b] = best / size
            pairs.append((value, whole))
    pairs.sort(key=lambda x: -x[0])
    pairs = [x for x in pairs if x[0] > (n * EPS) ** 2 * pairs[0][0]][:most]
    return np.array([x[0] for x in pairs]) * scale ** 2, v @ np.array([x[1] for x in pairs]).T
