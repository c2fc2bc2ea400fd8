"""The Stata preset's rules, tests and comparison against worked-out values and dense NumPy fits."""

import math

import numpy as np
import pytest

from panelspark.functions.distributions import student_t_two_sided
from panelspark.operators.regression.estimators import few_clusters, within_ols
from panelspark.operators.regression.moments import EntityMoments
from panelspark.plans import models
from panelspark.plans.features import stata_row_features, with_occupation_group
from panelspark.sources.tables import BALANCE_COLUMNS


@pytest.fixture(scope="module")
def panel(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g in range(25):
        for t in range(int(rng.integers(2, 7))):
            a, b = rng.normal() + g / 10, float(rng.integers(0, 2))
            rows.append((f"c{g}", float(0.4 * a - b + g + rng.normal()), float(a), b, 1.0 - b, 7.0, float(a + 1e-3 * rng.normal())))
    return spark.createDataFrame(rows, "cliente string, y double, a double, b double, not_b double, same double, near_a double").repartition(4), np.array([r[1:] for r in rows]), [r[0] for r in rows]


def test_row_features(spark):
    balances = {c: 0.0 for c in BALANCE_COLUMNS}
    people = [
        # share above 1: the simple products are negative
        (1, "M", "1990-06-01", "SP", "PROFESSOR", 5000.0, balances | {"RENDA_FIXA_PRE": -50.0, "RENDA_VARIAVEL": 150.0}),
        # total negative, birth date half a year ahead, lower-case text
        (2, "F", "2025-07-01", "XX", "professor", 0.0, balances | {"RENDA_FIXA_PRE": -50.0, "RENDA_VARIAVEL": 10.0}),
        (3, None, None, None, None, math.nan, balances | {"MULTIMERCADOS": math.nan}),
    ]
    rows = spark.createDataFrame(
        [(i, s, d, u, o, r, "OUTRA", *b.values()) for i, s, d, u, o, r, b in people],
        "id int, SEXO string, nascimento string, UF_CADASTRO string, DS_OCUPACAO string, renda double, NM_TIP_CTRA string, "
        + ", ".join(f"{c} double" for c in balances)).selectExpr("*", "CAST(nascimento AS DATE) AS DT_NASCIMENTO")
    regions = spark.createDataFrame([("SP", 3, "Sudeste", 9.0, 1.0, 0.8, 50.0)], "_uf string, regiao_codigo int, regiao string, escolaridade_regiao double, "
                                    "renda_regional double, idh_regional double, pib_percapita_regional double")
    out = with_occupation_group(stata_row_features(rows, regions), [("PROFESSOR", 4, "Educação")], ignore_case=False)
    one, two, three = out.orderBy("id").collect()
    assert (one.diver, one.idade_int, one.regiao_codigo, one.grupo_ocupacao) == (1.5, 34, 3, "Educação")
    assert one.ln_renda == pytest.approx(math.log(5000)) and one.ln_diver == pytest.approx(math.log(1.51))
    assert (two.diver, two.complex, two.idade_int, two.regiao_codigo, two.grupo_ocupacao) == (0.0, 1, -1, None, "Outros")
    assert two.ln_renda is None and two.ln_ESC is None
    assert (three.diver, three.idade_int, three.ln_renda, three.grupo_ocupacao) == (0.0, None, None, "Outros")


def test_few_clusters_scaling(panel):
    sample, x, ids = panel
    fit = few_clusters(within_ols(EntityMoments(sample, "y", ["a", "b"], "cliente"), [1, 2], "clustered"))
    groups = [np.array(ids) == g for g in dict.fromkeys(ids)]
    within = x[:, :3].copy()
    for g in groups:
        within[g] -= within[g].mean(axis=0)
    y, xs = within[:, 0], within[:, 1:]
    bread = np.linalg.inv(xs.T @ xs)
    beta = bread @ xs.T @ y
    scores = [xs[g].T @ (y[g] - xs[g] @ beta) for g in groups]
    n, k, count = len(y), 3, len(groups)
    cov = count / (count - 1) * (n - 1) / (n - k) * bread @ sum(np.outer(s, s) for s in scores) @ bread
    assert np.allclose(fit.cov, cov, rtol=1e-8)
    first = fit.coefficients()[0]
    assert first["p"] == pytest.approx(student_t_two_sided(beta[0] / math.sqrt(cov[0, 0]), count - 1), rel=1e-6)


def test_comparison_is_aligned_by_term(panel):
    mom = EntityMoments(panel[0], "y", ["a", "b"], "cliente")
    one, two = within_ols(mom, [1, 2], "classical"), few_clusters(within_ols(mom, [2], "clustered"))
    rows, schema = models.compare_fits({"one": one, "two": two})
    table = {r[1]: r[2:] for r in rows}
    assert list(table) == ["a", "b", "_cons", "r2", "gl", "n"] and schema.count("double") == 4
    assert table["a"][:2] == (round(one.beta[0], 3), round(math.sqrt(one.cov[0, 0]), 2)) and table["a"][3:] == (None, None, None)
    assert table["gl"][::3] == (one.df_resid, 24) and table["n"][0] == one.n


def test_inflation_of_every_model(spark, sf0001):
    rows = models.variance_inflation_by_model(spark, sf0001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.modelo, {})[r.termo] = (r.vif, r.inverso)
    assert len(by_model) == 15 and all("media" in m for m in by_model.values())
    pooled = {r.termo: r.vif for r in models.variance_inflation(spark, sf0001).collect()}
    assert {t: vif for t, (vif, _) in by_model["pooled"].items()} == pytest.approx(pooled, rel=1e-6)
    # The profile indicators add up to the constant.
    assert by_model["perfil_completo"]["perfil_agressivo"] == (None, 0.0)


def test_base_tests(spark, sf0001):
    found = {(r.teste, r.termo): r for r in models.stata_base_tests(spark, sf0001).collect()}
    assert [t for t, _ in found].count("vif") == 5
    assert found["hettest", ""].gl == found["xttest0", ""].gl == 1
    assert 0 <= found["hausman", ""].p <= 1 and found["hausman", ""].gl <= 4
