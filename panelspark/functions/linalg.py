"""Small dense linear algebra on k x k cross-product matrices (driver side).

The matrices come out of Spark aggregations and have one row and column per
model term, so their size is fixed by the model, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


DOUBTFUL_SHARE = 1e-4  # below this, shares from cross-products are checked on the rows


def projection(q: np.ndarray, j: int, basis: list[int]) -> tuple[float, np.ndarray]:
    """Share of column ``j``'s sum of squares left after least-squares projection
    on ``basis``, and the coefficients, from the cross-product matrix ``q``.
    Columns are scaled to unit length first, whatever their units."""
    scale = np.sqrt(np.diag(q)[[*basis, j]])
    unit = q[np.ix_([*basis, j], [*basis, j])] / np.outer(scale, scale)
    coef = np.linalg.lstsq(unit[:-1, :-1], unit[:-1, -1], rcond=None)[0]
    return float(1 - unit[-1, :-1] @ coef), coef * scale[-1] / scale[:-1]


def screen_terms(q: np.ndarray, absorbed: list[bool] | None = None, tol: float = 1e-8,
                 exact: Callable[[int, list[int], np.ndarray], float] | None = None) -> list[str]:
    """Classify terms in order: ``absorvido`` (given), ``redundante`` when the
    residual after projection on earlier kept terms is below ``tol`` of its
    own sum of squares, else ``mantido``. ``exact`` gives that share from the
    rows, for terms where the matrix is too coarse to tell."""
    status, kept = [], []
    for j in range(q.shape[0]):
        if absorbed is not None and absorbed[j]:
            status.append("absorvido")
            continue
        share = 1.0 if q[j, j] > 0 else 0.0
        if kept and share:
            share, coef = projection(q, j, kept)
            if exact is not None and share < DOUBTFUL_SHARE:
                share = exact(j, kept, coef)
        status.append("redundante" if share < tol else "mantido")
        if share >= tol:
            kept.append(j)
    return status


def solve_sym(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve ``a x = b`` for a symmetric positive definite ``a``."""
    try:
        c = np.linalg.cholesky(a)
        y = np.linalg.solve(c, b)
        return np.linalg.solve(c.T, y)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, b, rcond=None)[0]


def inverse_sym(a: np.ndarray) -> np.ndarray:
    return solve_sym(a, np.eye(a.shape[0]))


def quadratic_ssr(qyy: float, qxy: np.ndarray, qxx: np.ndarray, b: np.ndarray) -> float:
    """``sum (y - x'b)^2`` from cross-products."""
    return float(qyy - 2.0 * b @ qxy + b @ qxx @ b)
