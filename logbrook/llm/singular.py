"""Singular values and right singular vectors of a small square matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal, the differential quotient-difference algorithm with shifts (dqds)
finds its singular values, and twisted factorisations give one vector for each of them.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
#: Keeps a pivot of zero from ending a factorisation.
_TINY = np.finfo(float).tiny / _EPS
#: Neighbouring squared singular values nearer than this share of themselves get vectors made orthogonal to each other.
CLUSTER = 1e-7


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, right): ``matrix @ right`` has the singular values of that bidiagonal matrix."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    right = np.eye(size)
    for k in range(size):
        _reflect(a[k:, k:], a[k:, k])
        if k + 2 < size:
            mirror = _reflect(a[k:, k + 1 :].T, a[k, k + 1 :])
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ mirror, 2 * mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflect(part: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Mirror ``part`` in place so that only the first entry of ``column`` is left; the mirror's unit normal."""
    normal = column.copy()
    normal[0] += np.copysign(np.linalg.norm(column), column[0])
    length = np.linalg.norm(normal)
    if length:
        normal /= length
        part -= np.outer(2 * normal, normal @ part)
    return normal


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    """One dqds transform, with the sum of the reciprocal pivots; None if the shift was above the least value."""
    new_q, new_e, d, inverse = [], [], q[0] - shift, 0.0
    for i, off in enumerate(e):
        if d < 0:
            return None
        inverse += 1 / max(d, _TINY)
        pivot = d + off
        ratio = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = (d * ratio if pivot else q[i + 1]) - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, inverse + 1 / max(d, _TINY)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, falling, by dqds."""
    found: list[float] = []
    parts = [(list(map(float, diagonal**2)), list(map(float, above**2)), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            if len(q) == 1 or e[-1] <= _EPS**2 * (moved + q[-1]):
                found.append(moved + q.pop())
                e = e[: len(q) - 1] if q else []
                continue
            cut = next((i for i, off in enumerate(e) if off <= _EPS**2 * (moved + q[i])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1]:  # small values leave at the end, so they are kept there
                q, e = q[::-1], e[::-1]
            # The pivots of a step without shift bound the least value from below; the last two rows often show it closer.
            *still, inverse = _step(q, e, 0.0)
            below = 1 / inverse
            middle, half = (q[-2] + e[-1] + q[-1]) / 2, (q[-2] * q[-1])
            near = half / (middle + np.sqrt(max(middle * middle - half, 0.0))) if middle else 0.0
            for shift in sorted({near * (1 - 4 * _EPS), (near + below) / 2, below * (1 - 4 * _EPS * len(q))}, reverse=True):
                after = _step(q, e, shift) if shift > 0 else None
                if after:
                    q, e, moved = after[0], after[1], moved + shift
                    break
            else:
                q, e = still
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(lower, upper, twist) of the matrix's square less ``value``: factors from both ends, and where they fit best."""
    size = len(diagonal)
    squares, off, cross = diagonal**2, above**2, diagonal[:-1] * above
    down, up, lower, upper = np.empty(size), np.empty(size), np.empty(size - 1), np.empty(size - 1)
    down[0] = -value
    for i in range(size - 1):
        pivot = squares[i] + down[i] or _TINY
        lower[i] = cross[i] / pivot
        down[i + 1] = off[i] * (down[i] / pivot) - value
    up[-1] = squares[-1] - value
    for i in range(size - 2, -1, -1):
        pivot = off[i] + up[i + 1] or _TINY
        upper[i] = cross[i] / pivot
        up[i] = squares[i] * (up[i + 1] / pivot if off[i] else 1.0) - value
    return lower, upper, np.abs(down + up + value)


def _vector(lower: np.ndarray, upper: np.ndarray, twist: int) -> np.ndarray:
    out = np.zeros(len(lower) + 1)
    out[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        out[i] = -lower[i] * out[i + 1]
    for i in range(twist, len(lower)):
        out[i + 1] = -upper[i] * out[i]
    return out / np.linalg.norm(out)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector, as a column, for each of the falling squared singular ``values`` of a bidiagonal matrix.

    Of equal or nearly equal values, each vector is made orthogonal to those before it, from the twist that leaves most.
    """
    out = np.empty((len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * value:
            first = k
        lower, upper, misfit = _twisted(diagonal, above, value)
        near, best, left = out[:, first:k], None, 0.0
        for twist in np.argsort(misfit):
            vector = _vector(lower, upper, twist)
            rest = vector - near @ (near.T @ vector)
            if (length := np.linalg.norm(rest)) > left:
                best, left = rest / length, length
            if left > 0.1:
                break
        best -= near @ (near.T @ best)
        out[:, k] = best / np.linalg.norm(best)
    return out


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest squared singular values, falling, and their right singular vectors as columns.

    Values that rounding cannot tell from zero are left out.
    """
    if not np.any(matrix):
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, above, right = bidiagonal(matrix)
    values = squared_singular_values(diagonal, above)
    values = values[values > (len(matrix) * _EPS) ** 2 * 4 * values[0]][:most]
    return values, right @ right_vectors(diagonal, above, values)
