"""Permuted regions and the specification curve against plain pandas and NumPy fits of every case."""

from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelspark.plans import config as C
from panelspark.plans import robustness
from panelspark.sources.tables import Tables


@pytest.fixture(scope="module")
def delivered(sf0001):
    read = lambda name: pd.read_parquet(f"{sf0001}/{name}.parquet")
    regions = read("state_regions").merge(read("region_indicators"), on="regiao_codigo")
    rows = read("investor_months").drop_duplicates(["batch_id", "linha"])
    rows = rows[rows.cliente.fillna("").ne("") & rows.anomes.between(100000, 999999) & (rows.anomes % 100).between(1, 12)]
    rows = rows.merge(regions, left_on="UF_CADASTRO", right_on="uf", how="left").sort_values(["extraido_em", "batch_id", "linha"])
    part, total = rows[C.COMPLEX_HOLDINGS].fillna(0).sum(axis=1), rows[C.ALL_HOLDINGS].fillna(0).sum(axis=1)
    days = (pd.Timestamp("2025-01-01") - pd.to_datetime(rows.DT_NASCIMENTO)).dt.days
    return rows.assign(
        sexo_dummy=rows.SEXO.map({"M": 1.0, "F": 0.0}), idade_nova=np.trunc(days / 365.25), idade_original=np.floor(days / 365.25),
        diver_nova=np.where(total != 0, part / total.where(total != 0), 0.0).clip(max=1), diver_original=np.where(total > 0, part / total.where(total > 0), 0.0))


def log(values):
    return np.log(values.where(values > 0))


def winsorised(x, percentile=False):
    v, n = np.sort(x.dropna()), x.count()
    if percentile:
        ends = [(v[n * p // 100 - 1] + v[n * p // 100]) / 2 if n * p % 100 == 0 else v[n * p // 100] for p in (1, 99)]
    else:
        ends = v[n // 100], v[n - n // 100 - 1]
    return x.clip(*ends)


def within_fit(rows, y, terms):
    """Coefficients and clustered errors of the terms that earlier ones don't span."""
    rows = rows.dropna(subset=[y, *terms])
    left = rows[[y, *terms]] - rows.groupby("cliente")[[y, *terms]].transform("mean")
    kept = []
    for t in terms:
        own = left[t].to_numpy()
        rest = own - left[kept].to_numpy() @ np.linalg.lstsq(left[kept].to_numpy(), own, rcond=None)[0] if kept else own
        if own @ own > 1e-18 * (rows[t] @ rows[t]) and rest @ rest > 1e-8 * (own @ own):
            kept.append(t)
    x, n = left[kept].to_numpy(), len(rows)
    b = np.linalg.lstsq(x, left[y].to_numpy(), rcond=None)[0]
    scores = pd.DataFrame(x * (left[y].to_numpy() - x @ b)[:, None]).groupby(rows.cliente.to_numpy()).sum().to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(n / (n - len(kept)) * inverse @ scores.T @ scores @ inverse))
    return dict(zip(kept, zip(b, errors))), n


def test_specification_curve(spark, sf0001, delivered):
    got = {tuple(r[:6]): r for r in robustness.specification_curve(spark, sf0001).collect()}
    assert len(got) == 32 * 4
    for choice in product(*robustness.CHOICES.values()):
        linhas, regras, renda, ausentes, limites = choice
        rows = delivered.drop_duplicates(["cliente", "anomes"], keep="first" if linhas == "primeira" else False)
        rows = rows.assign(idade_int=rows[f"idade_{regras}"], ln_diver=log(rows[f"diver_{regras}"] + 0.01),
                           ln_renda=log(rows["renda_regional" if renda == "regional" else "renda"]), ln_IDH=log(rows.idh_regional))
        logs = ["ln_diver", "ln_renda", "ln_IDH"]
        rows = rows.fillna({"ln_renda": 0.0, "ln_IDH": 0.0}) if ausentes == "zero" else rows.dropna(subset=logs)
        for c in logs:
            rows[f"{c}_w"] = winsorised(rows[c], limites == "percentil")
        terms = ["sexo_dummy", "idade_int", "ln_renda_w", "ln_IDH_w"]
        want, n = within_fit(rows, "ln_diver_w", terms)
        for t in terms:
            r = got[(*choice, t)]
            assert r.n == n
            if t in want:
                assert (r.estimate, r.std_error) == pytest.approx(want[t], rel=1e-6, abs=1e-12), (choice, t)
            else:
                assert r.estimate is None, (choice, t)


def test_rows_of_a_client_are_stored_together(spark, sf0001):
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")  # else so few rows end up in one file anyway
    try:
        rows = robustness.rows_for_all_choices(Tables(spark, sf0001))
    finally:
        spark.conf.set(adaptive, before)
    files = rows.select("cliente", F.input_file_name().alias("file")).distinct()
    assert files.select("file").distinct().count() > 1
    assert files.count() == files.select("cliente").distinct().count()


def test_region_permutations(spark, sf0001, delivered):
    rows = delivered.drop_duplicates(["cliente", "anomes"])
    rows = rows.assign(idade_int=rows.idade_nova, y=winsorised(log(rows.diver_nova + 0.01)))
    known = rows.dropna(subset="regiao_codigo").drop_duplicates("regiao_codigo").set_index("regiao_codigo").sort_index()
    assert len(known) == 5
    fits = []
    for given in permutations(range(5)):
        for name, source in (("ln_renda_w", "renda_regional"), ("ln_IDH_w", "idh_regional")):
            values = dict(zip(known.index, np.log(known[source].to_numpy()[list(given)])))
            rows[name] = winsorised(rows.regiao_codigo.map(values).fillna(0.0))
        fits.append(within_fit(rows, "y", ["sexo_dummy", "idade_int", "ln_renda_w", "ln_IDH_w"])[0])
    got = {r.termo: r for r in robustness.region_permutation_test(spark, sf0001).collect()}
    assert set(got) == {"ln_renda_w", "ln_IDH_w"}
    for term, r in got.items():
        found = np.array([f[term][0] for f in fits if term in f])
        assert r.permutacoes == len(found)
        assert (r.menor, r.maior) == pytest.approx((found.min(), found.max()), rel=1e-6)
        if term in fits[0]:
            actual = fits[0][term][0]
            assert r.estimate == pytest.approx(actual, rel=1e-6)
            assert r.p == pytest.approx(np.mean(np.abs(found) >= abs(actual) * (1 - 1e-9)))
        else:
            assert r.estimate is None and r.p is None


def test_levels_are_winsorised_by_their_rows():
    got = robustness.winsorise_levels(np.array([3.0, 1.0, 2.0, 0.0]), np.array([1, 100, 98, 1]))
    assert got.tolist() == [2.0, 1.0, 2.0, 1.0]
    assert robustness.winsorise_levels(np.array([3.0, 1.0]), np.array([0, 0])).tolist() == [3.0, 1.0]
