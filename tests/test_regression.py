"""Panel estimators against dense NumPy fits on small panels built here."""

import math

import numpy as np
import pytest

from panelspark.operators.regression.estimators import (hausman, poolability, pooled_ols, pooled_ols_with_constant,
                                                        random_effects, within_ols)
from panelspark.operators.regression.moments import EntityMoments, entity_sums
from panelspark.plans import config as C
from panelspark.plans.models import ModelSet, ModelSpec


def make_panel(seed=3, entities=40, periods=6):
    rng = np.random.default_rng(seed)
    rows = []
    for g in range(entities):
        alpha = rng.normal(scale=2.0)
        t_len = periods - (g % 3)  # unbalanced
        for t in range(t_len):
            x1 = rng.normal() + 0.3 * alpha
            x2 = rng.normal(loc=5.0, scale=0.2)
            y = 1.5 * x1 - 0.7 * x2 + alpha + rng.normal(scale=0.5 + 0.2 * abs(x1))
            rows.append((f"e{g:03d}", t, float(y), float(x1), float(x2)))
    return rows


@pytest.fixture(scope="module")
def panel(spark):
    rows = make_panel()
    df = spark.createDataFrame(rows, "cliente string, t int, y double, x1 double, x2 double").repartition(5)
    arr = np.array([[r[2], r[3], r[4]] for r in rows])
    ids = np.array([r[0] for r in rows])
    return df, arr, ids


def within_numpy(arr, ids):
    y, x = arr[:, 0], arr[:, 1:]
    groups = {g: np.where(ids == g)[0] for g in np.unique(ids)}
    yd, xd = y.copy(), x.copy()
    for idx in groups.values():
        yd[idx] -= y[idx].mean()
        xd[idx] -= x[idx].mean(axis=0)
    return y, x, yd, xd, groups


def test_within_matches_dummy_variable_ols(spark, panel):
    df, arr, ids = panel
    y, x, yd, xd, groups = within_numpy(arr, ids)
    dummies = np.column_stack([(ids == g).astype(float) for g in groups])
    full = np.column_stack([x, dummies])
    coef = np.linalg.lstsq(full, y, rcond=None)[0][:2]
    mom = EntityMoments(df, "y", ["x1", "x2"], "cliente")
    fit = within_ols(mom, [1, 2], cov="classical")
    assert np.allclose(fit.beta, coef, rtol=1e-9, atol=1e-10)
    n, g, k = len(y), len(groups), 2
    e = yd - xd @ coef
    v = (e @ e) / (n - g - k) * np.linalg.inv(xd.T @ xd)
    assert np.allclose(fit.cov, v, rtol=1e-8)
    clustered = within_ols(mom, [1, 2], cov="clustered")
    bread = np.linalg.inv(xd.T @ xd)
    meat = sum(np.outer(xd[i].T @ e[i], xd[i].T @ e[i]) for i in groups.values())
    assert np.allclose(clustered.cov, n / (n - k) * bread @ meat @ bread, rtol=1e-8)
    assert clustered.df_resid == n - g - k


def test_pooled_hc1_and_constant(spark, panel):
    df, arr, _ = panel
    y, x = arr[:, 0], arr[:, 1:]
    mom = EntityMoments(df, "y", ["x1", "x2"], "cliente")
    fit = pooled_ols(df, mom, [1, 2], cov="robust")
    b = np.linalg.solve(x.T @ x, x.T @ y)
    e = y - x @ b
    bread = np.linalg.inv(x.T @ x)
    hc1 = len(y) / (len(y) - 2) * bread @ (x.T * e ** 2) @ x @ bread
    assert np.allclose(fit.beta, b, rtol=1e-10) and np.allclose(fit.cov, hc1, rtol=1e-8)
    assert math.isclose(fit.r2, 1 - (e @ e) / (y @ y), rel_tol=1e-9)
    xc = np.column_stack([x, np.ones(len(y))])
    bc = np.linalg.solve(xc.T @ xc, xc.T @ y)
    ec = y - xc @ bc
    cfit = pooled_ols_with_constant(mom, [1, 2])
    assert np.allclose(cfit.beta, bc[:2], rtol=1e-9) and math.isclose(cfit.intercept, bc[2], rel_tol=1e-9)
    vc = (ec @ ec) / (len(y) - 3) * np.linalg.inv(xc.T @ xc)
    assert np.allclose(cfit.extra["cov_full"], vc, rtol=1e-8)


def test_random_effects_swamy_arora(spark, panel):
    df, arr, ids = panel
    y, x, yd, xd, groups = within_numpy(arr, ids)
    n, g, k = len(y), len(groups), 2
    bw = np.linalg.lstsq(xd, yd, rcond=None)[0]
    se2 = np.sum((yd - xd @ bw) ** 2) / (n - g - k + 1)
    ym = np.array([y[i].mean() for i in groups.values()])
    xm = np.array([x[i].mean(axis=0) for i in groups.values()])
    bb = np.linalg.lstsq(xm, ym, rcond=None)[0]
    ssr_b = np.sum((ym - xm @ bb) ** 2)
    t_i = np.array([len(i) for i in groups.values()])
    t_h = g / np.sum(1.0 / t_i)
    su2 = max(0.0, ssr_b / (g - k) - se2 / t_h)
    ys, xs = y.copy(), x.copy()
    for (gname, idx), ti in zip(groups.items(), t_i):
        theta = 1 - math.sqrt(se2 / (ti * su2 + se2))
        ys[idx] = y[idx] - theta * y[idx].mean()
        xs[idx] = x[idx] - theta * x[idx].mean(axis=0)
    b = np.linalg.solve(xs.T @ xs, xs.T @ ys)
    e = ys - xs @ b
    bread = np.linalg.inv(xs.T @ xs)
    meat = sum(np.outer(xs[i].T @ e[i], xs[i].T @ e[i]) for i in groups.values())
    fit = random_effects(EntityMoments(df, "y", ["x1", "x2"], "cliente"), [1, 2], cov="clustered")
    assert np.allclose(fit.beta, b, rtol=1e-8)
    assert np.allclose(fit.cov, n / (n - k) * bread @ meat @ bread, rtol=1e-7)
    assert math.isclose(fit.sigma_u ** 2, su2, rel_tol=1e-8) and math.isclose(fit.sigma_e ** 2, se2, rel_tol=1e-8)


def test_random_effects_with_a_constant(spark, panel):
    df, arr, ids = panel
    y, x, yd, xd, groups = within_numpy(arr, ids)
    n, g, k, x1 = len(y), len(groups), 2, np.column_stack((np.ones(len(y)), x))
    se2 = np.sum((yd - xd @ np.linalg.lstsq(xd, yd, rcond=None)[0]) ** 2) / (n - g - k)
    ym, xm = np.array([y[i].mean() for i in groups.values()]), np.array([x1[i].mean(axis=0) for i in groups.values()])
    ssr_b = np.sum((ym - xm @ np.linalg.lstsq(xm, ym, rcond=None)[0]) ** 2)
    su2 = max(0.0, ssr_b / (g - k - 1) - se2 * np.mean([1 / len(i) for i in groups.values()]))
    ys, xs = y.copy(), x1.copy()
    for i in groups.values():
        theta = 1 - math.sqrt(se2 / (len(i) * su2 + se2))
        ys[i], xs[i] = y[i] - theta * y[i].mean(), x1[i] - theta * x1[i].mean(axis=0)
    b = np.linalg.solve(xs.T @ xs, xs.T @ ys)
    cov = np.sum((ys - xs @ b) ** 2) / (n - k - 1) * np.linalg.inv(xs.T @ xs)
    models = ModelSet(df.withColumnRenamed("y", C.OUTCOME), {"re": ModelSpec("re", ("x1", "x2"), "random", None)})
    fit = models.random_effects_with_constant("re")
    assert fit.terms == ["_cons", "x1", "x2"]
    assert np.allclose(fit.beta, b, rtol=1e-7) and np.allclose(fit.cov, cov, rtol=1e-6)
    assert math.isclose(fit.sigma_u**2, su2, rel_tol=1e-7) and math.isclose(fit.sigma_e**2, se2, rel_tol=1e-7)


def test_hausman_and_poolability_are_finite(spark, panel):
    df, _, _ = panel
    mom = EntityMoments(df, "y", ["x1", "x2"], "cliente")
    fe, re = within_ols(mom, [1, 2]), random_effects(mom, [1, 2])
    h = hausman(fe, re)
    assert h["df"] == 2 and h["stat"] is not None and 0.0 <= h["p"] <= 1.0
    p = poolability(mom, fe)
    assert p["df1"] == 39 and p["f"] > 1.0


def test_within_slope_two(spark):
    df = spark.createDataFrame([("a", 12.0, 1.0), ("a", 14.0, 2.0), ("b", 6.0, 3.0), ("b", 10.0, 5.0)],
                               "cliente string, y double, x double")
    fit = within_ols(EntityMoments(df, "y", ["x"], "cliente"), [1], cov="classical")
    assert math.isclose(fit.beta[0], 2.0, rel_tol=1e-12)


def test_absorbed_and_spanned_terms_are_omitted(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(30):
        level = float(g % 3)
        for t in range(4):
            d = [1.0 if (g + t) % 3 == j else 0.0 for j in range(3)]
            rows.append((f"e{g}", float(rng.normal()), float(g * 0.5), float(rng.normal()), *d))
    df = spark.createDataFrame(rows, "cliente string, y double, fixed double, x double, d0 double, d1 double, d2 double")
    mom = EntityMoments(df, "y", ["fixed", "x", "d0", "d1", "d2"], "cliente")
    fit = within_ols(mom, [1, 2, 3, 4, 5])
    assert fit.status == ["absorvido", "mantido", "mantido", "mantido", "redundante"]
    assert [r["omitido"] for r in fit.coefficients()] == [True, False, False, False, True]


def test_catalogue_fits_match_dense_least_squares(spark, sf001):
    """All six analysis models against NumPy on the same panel: kept terms by
    the rank of the client-demeaned columns, estimates by least squares."""
    from panelspark.plans import config as C
    from panelspark.plans import models

    found = models.analysis_models(spark, sf001)
    names = sorted({t for s in found.specs.values() for t in s.terms} | {C.OUTCOME, C.ENTITY, "renda"})
    panel = found.panel.select(*names).toPandas()
    for name, spec in found.specs.items():
        rows = panel.dropna(subset=[C.OUTCOME, *spec.terms])
        rows = rows if spec.min_income is None else rows[rows["renda"] > spec.min_income]
        data = rows[[C.OUTCOME, *spec.terms]].astype(float)
        if spec.estimator == "within":
            data = data - data.groupby(rows[C.ENTITY]).transform("mean")
        kept = []
        for term in spec.terms:
            x = data[term].to_numpy()
            if kept and x.any():
                basis = data[kept].to_numpy() / np.linalg.norm(data[kept].to_numpy(), axis=0)
                rest = x - basis @ np.linalg.lstsq(basis, x, rcond=None)[0]
            else:
                rest = x
            if np.abs(x).max() > 1e-9 and (rest @ rest) >= 1e-8 * (x @ x):
                kept.append(term)
        fit = found.fit(name)
        assert [fit.terms[j] for j in fit.kept] == kept, name
        assert all(r["omitido"] or r["std_error"] for r in fit.coefficients()), name
        if spec.estimator != "random":
            beta = np.linalg.lstsq(data[kept].to_numpy(), data[C.OUTCOME].to_numpy(), rcond=None)[0]
            assert np.allclose(fit.beta, beta, rtol=1e-4, atol=1e-7), name
    assert "regiao_centro_oeste" not in [found.fit("h1").terms[j] for j in found.fit("h1").kept]


def test_entity_sums_give_one_row_per_entity_and_batch(spark):
    rows = [("a", 1.0, 2.0), ("b", 3.0, 5.0), ("a", 4.0, -1.0), (None, 7.0, 0.5), ("b", 2.0, 2.0), (None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "cliente string, y double, x double").coalesce(1)
    got = {r.cliente: r.asDict() for r in entity_sums(df, np.array([1.0, 2.0])).collect()}
    assert len(got) == 3
    for key in ("a", "b", None):
        y, x = np.array([r[1:] for r in rows if r[0] == key]).T
        expected = {"cliente": key, "T": 2, "s_0": (y - 1).sum(), "s_1": (x - 2).sum(), "s_0_0": ((y - 1) ** 2).sum(),
                    "s_0_1": ((y - 1) * (x - 2)).sum(), "s_1_1": ((x - 2) ** 2).sum(), "hi_1": x.max(), "lo_1": x.min()}
        assert got[key] == expected
