"""Two-way and Poisson fixed effects against dense NumPy fits with one column per effect."""

import numpy as np
import pytest

from panelspark.operators.regression.entity_rows import poisson_within, two_way_ols


@pytest.fixture(scope="module")
def rows():
    """Clients join late, leave early and skip months; ``fixed`` never varies
    within a client, ``common`` only by month, and ``twice`` repeats ``x1``."""
    rng = np.random.default_rng(8)
    out = []
    for g in range(35):
        level, first, last = rng.normal(), rng.integers(0, 4), rng.integers(6, 10)
        for t in range(first, last):
            if rng.random() < 0.2 and t > first:
                continue
            x1, x2 = rng.normal() + 0.4 * level + 0.3 * t, float(rng.integers(0, 3))
            y = 0.8 * x1 - 0.5 * x2 + level + np.sin(t) + rng.normal() * (0.3 + 0.2 * x2)
            count = 0.0 if g % 7 == 0 else float(rng.poisson(np.exp(0.3 * x1 - 0.4 * x2 + 0.5 * level)))
            out.append((f"c{g}", 202101 + t, float(y), count, float(x1), x2, float(g), float(t * t), 2.0 * float(x1) + 1.0))
    return out


@pytest.fixture(scope="module")
def sample(spark, rows):
    return spark.createDataFrame(rows, "cliente string, anomes int, y double, n double, x1 double, x2 double, fixed double, common double, twice double").repartition(6)


def dummies(ids):
    return (np.array(ids)[:, None] == np.unique(ids)[None, :]).astype(float)


def test_two_way_matches_dummy_columns(sample, rows):
    ids, months = [r[0] for r in rows], [r[1] for r in rows]
    y, x = np.array([r[2] for r in rows]), np.array([r[4:6] for r in rows])
    effects = np.column_stack((dummies(ids), dummies(months)))
    left = x - effects @ np.linalg.lstsq(effects, x, rcond=None)[0]
    beta = np.linalg.lstsq(np.column_stack((x, effects)), y, rcond=None)[0][:2]
    e = y - effects @ np.linalg.lstsq(effects, y, rcond=None)[0] - left @ beta
    meat = sum(np.outer(s, s) for g in np.unique(ids) for s in [left[np.array(ids) == g].T @ e[np.array(ids) == g]])
    bread, n, k = np.linalg.inv(left.T @ left), len(y), 2
    fit = two_way_ols(sample, "y", ["fixed", "x1", "common", "x2", "twice"], "cliente", "anomes")
    assert fit.status == ["absorvido", "mantido", "absorvido", "mantido", "redundante"]
    assert np.allclose(fit.beta, beta, rtol=1e-10) and np.allclose(fit.cov, n / (n - k) * bread @ meat @ bread, rtol=1e-9)
    assert (fit.n, fit.entities, fit.df_resid) == (n, 35, n - 35 - len(set(months)) + 1 - k)
    moved = sample.selectExpr("*", "y + anomes % 7 * 100 + length(cliente) AS shifted")
    assert np.allclose(two_way_ols(moved, "shifted", ["x1", "x2"], "cliente", "anomes").beta, beta, rtol=1e-8)


def test_poisson_matches_dense_newton(sample, rows):
    used = [r for r in rows if sum(q[3] for q in rows if q[0] == r[0]) > 0]
    ids, y, x = [r[0] for r in used], np.array([r[3] for r in used]), np.array([r[4:6] for r in used])
    full = np.column_stack((x, dummies(ids)))
    b = np.zeros(full.shape[1])
    b[2:] = np.log([y[np.array(ids) == g].mean() for g in np.unique(ids)])
    for _ in range(60):
        m = np.exp(full @ b)
        b += np.linalg.solve((full.T * m) @ full, full.T @ (y - m))
    w = x - np.vstack([(x[np.array(ids) == g].T @ m[np.array(ids) == g]) / m[np.array(ids) == g].sum() for g in ids])
    scores = np.array([(w * (y - m)[:, None])[np.array(ids) == g].sum(axis=0) for g in np.unique(ids)])
    bread = np.linalg.inv((w.T * m) @ w)
    fit = poisson_within(sample, "n", ["x1", "fixed", "x2", "twice"], "cliente", "anomes")
    assert fit.status == ["mantido", "absorvido", "mantido", "redundante"]
    assert np.allclose(fit.beta, b[:2], rtol=1e-8) and np.allclose(fit.cov, bread @ scores.T @ scores @ bread, rtol=1e-7)
    assert (fit.n, fit.entities) == (len(used), len(set(ids)))
    doubled = poisson_within(sample.selectExpr("*", "2 * n AS double_n"), "double_n", ["x1", "x2"], "cliente", "anomes")
    assert np.allclose(doubled.beta, fit.beta, rtol=1e-9)


def test_without_rows_all_terms_are_omitted(sample):
    none = sample.limit(0)
    for fit in (two_way_ols(none, "y", ["x1"], "cliente", "anomes"), poisson_within(none, "n", ["x1"], "cliente", "anomes"),
                poisson_within(sample.selectExpr("cliente", "anomes", "0 AS n", "x1"), "n", ["x1"], "cliente", "anomes")):
        assert [r["estimate"] for r in fit.coefficients()] == [None] and fit.n == 0
