"""Non-negative solve of a small quadratic problem, run per segment.

minimise  b'Gb - 2c'b  subject to  b >= 0,  with G symmetric positive definite.

This is the active-set method of Lawson and Hanson (1974) in the covariance
form of Bro and De Jong (1997): only the K x K matrix G and the K-vector c
are needed, never the data rows. G = S + alpha*I is positive definite for
alpha > 0, so the minimiser is unique.
"""

from __future__ import annotations

import numpy as np


def nonnegative_quadratic_solve(G: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return b minimising b'Gb - 2c'b over b >= 0.

    Every round ends at the minimum over its set of positive coordinates, and
    each lowers the objective, so no set comes back and the search ends.
    Rounding can let a coordinate enter that lowers nothing; a round without
    progress therefore ends the search if the optimality conditions hold up to
    rounding, and raises ArithmeticError if they don't.
    """
    K = c.shape[0]
    b = np.zeros(K)
    if K == 0:
        return b
    scale = max(float(np.max(np.abs(c))), float(np.max(np.abs(np.diag(G)))), 1e-300)
    tol = 1e-12 * scale
    passive = np.zeros(K, dtype=bool)
    w, value = c.copy(), 0.0
    while (candidates := (~passive) & (w > tol)).any():
        previous = b, value
        passive[int(np.argmax(np.where(candidates, w, -np.inf)))] = True
        while True:  # each pass removes at least one coordinate
            s = np.zeros(K)
            idx = np.flatnonzero(passive)
            s[idx] = np.linalg.solve(G[np.ix_(idx, idx)], c[idx])
            if np.all(s[idx] > 0):
                b = s
                break
            bad = idx[s[idx] <= 0]
            ratios = b[bad] / (b[bad] - s[bad])
            step = float(np.min(ratios))
            b = b + step * (s - b)
            passive &= b > 0  # drop coordinates that reached zero
            passive[bad[ratios <= step]] = False
            b[~passive] = 0.0
        w = c - G @ b
        value = float(b @ G @ b - 2 * c @ b)
        if value >= previous[1]:
            b = previous[0]
            if np.max(c - G @ b) > 1e-6 * scale:
                raise ArithmeticError("the non-negative fit makes no progress; its moments are too ill-conditioned")
            break
    return b
