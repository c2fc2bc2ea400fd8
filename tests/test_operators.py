"""Edge cases of the row-level and panel operators on small inputs built here."""

import datetime as dt
import math

import numpy as np
import pytest

from panelspark.functions import columns as X
from panelspark.functions.text import classify_contains, slug
from panelspark.operators.dedupe import drop_repeated, keep_first
from panelspark.operators.panel import dense_ids, fill_from_later_years, group_skewness, log_growth, period_gaps
from panelspark.operators.quantiles import RankTarget, percentile_ranks, rank_winsor_ranks, values_at_ranks
from panelspark.plans import config as C
from panelspark.plans.features import education_group, marital_group, profile_group


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"x {ddl}")


def evaluate(df, sql):
    return [r[0] for r in df.selectExpr(sql).collect()]


def test_blank_keys(spark):
    df = one_col(spark, [None, "", " ", "a"], "string")
    assert [r.x for r in df.filter(X.non_blank("x")).collect()] == [" ", "a"]


def test_valid_period_and_month_start(spark):
    df = one_col(spark, [202102, 202113, 202100, 20211, 0], "int")
    assert evaluate(df, X.valid_period("x")) == [True, False, False, False, False]
    assert evaluate(df, X.period_start("x"))[0] == dt.date(2021, 2, 1)


def test_age_in_whole_years(spark):
    df = one_col(spark, [dt.date(1960, 1, 1), None, dt.date(2026, 6, 1)], "date")
    assert evaluate(df, X.age_years("x", dt.date(2025, 1, 1))) == [65, None, -1]


def test_row_total_and_share(spark):
    df = spark.createDataFrame([(1.0, None, 2.0), (None, None, None), (float("nan"), 1.0, 1.0)], "a double, b double, c double")
    assert evaluate(df, X.row_total(["a", "b", "c"])) == [3.0, 0.0, 2.0]
    pairs = spark.createDataFrame([(0.0, 0.0), (5.0, 0.0), (15.0, 10.0), (-5.0, 10.0), (-5.0, -10.0)], "p double, t double")
    assert evaluate(pairs, X.portfolio_share("p", "t", cap=1.0)) == [0.0, 0.0, 1.0, -0.5, 0.5]
    assert evaluate(pairs, X.portfolio_share("p", "t", cap=None, positive_total=True)) == [0.0, 0.0, 1.5, -0.5, 0.0]


def test_binary_and_recodes(spark):
    sex = one_col(spark, ["M", "F", "m", None], "string")
    assert evaluate(sex, X.encode_binary("x", "M", "F")) == [1.0, 0.0, None, None]
    codes = one_col(spark, [10, 11, None, 0, 9, 7], "int")
    assert evaluate(codes, marital_group("x"))[:3] == ["nao_informado", "casado", "nao_informado"]
    assert evaluate(codes, education_group("x"))[2:5] == ["nao_informado", "missing", "media"]
    assert evaluate(codes, profile_group("x"))[2:4] == ["nao_resp", "nao_resp"]
    assert evaluate(codes, profile_group("x"))[5] is None


def test_income_band_edges(spark):
    df = one_col(spark, [-1.0, 0.0, 19999.99, 20000.0, None, float("nan")], "double")
    assert evaluate(df, X.bucketize("x", C.INCOME_EDGES, C.INCOME_BANDS)) == [
        None, "Até 20k", "Até 20k", "Acima de 20k", None, None]


def test_occupation_rules_last_match_wins(spark):
    rules = [("MEDICO", 3, "Saúde"), ("MILITAR", 9, "Segurança"), ("ATOR", 10, "Cultura/Comunicação"),
             ("TECNIC", 7, "Industrial"), ("ANALISTA", 1, "Administração"), ("PROFESSOR", 4, "Educação")]
    df = one_col(spark, ["MEDICO MILITAR", "TECNICO DE LABORATORIO", "analista", None, "", "Médico",
                         "  PROFESSOR  "], "string")
    label, number = classify_contains("x", rules, "Outros")
    assert evaluate(df, label) == ["Segurança", "Cultura/Comunicação", "Administração", "Outros", "Outros",
                                   "Outros", "Educação"]
    assert evaluate(df, number)[:4] == [9, 10, 1, None]
    label_cs, _ = classify_contains("x", rules, "Outros", ignore_case=False)
    assert evaluate(df, label_cs)[2] == "Outros"


def test_occupation_group_matches_rules(spark):
    from panelspark.plans import features

    rules = [("MEDICO", 3, "Saúde"), ("MILITAR", 9, "Segurança"), ("ANALISTA", 1, "Administração")]
    texts = ["MEDICO MILITAR", "analista", None, "", "Médico", "  MEDICO  ", "analista", None, "PEDREIRO"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, DS_OCUPACAO string")
    got = {r.id: r.g for r in features.with_occupation_group(rows, rules, "g").collect()}
    label, _ = classify_contains("DS_OCUPACAO", rules, "Outros")
    want = {r.id: r.g for r in rows.selectExpr("id", f"{label} AS g").collect()}
    assert got == want
    assert got[0] == "Segurança" and got[2] == "Outros" and got[4] == "Outros"


def test_slug():
    assert slug("Cultura/Comunicação") == "cultura_comunicacao"
    assert slug("Autônomo/Comércio") == "autonomo_comercio"
    assert slug("Não Respondeu") == "nao_respondeu"


def test_keep_first_and_drop_all(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 1, 1), ("b", 1, 5)], "k string, t int, o int")
    first = {(r.k, r.o) for r in keep_first(df, ["k", "t"], ["o"]).collect()}
    assert first == {("a", 1), ("b", 5)}
    assert [r.k for r in drop_repeated(df, ["k", "t"]).collect()] == ["b"]


def test_log_growth_across_gaps(spark):
    df = spark.createDataFrame([("c", 202101, 99.0), ("c", 202104, 199.0), ("c", 202105, None), ("c", 202106, 99.0)],
                               "cliente string, anomes int, renda double")
    rows = log_growth(df, "renda", "cliente", "anomes").orderBy("anomes").collect()
    got = [r.delta_y for r in rows]
    assert got[0] is None and math.isclose(got[1], math.log(2)) and got[2] is None and got[3] is None


def test_skewness_of_standardised_values(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 10)], "g string, v double")
    skew = group_skewness(df, ["g"], "v", min_count=1).collect()[0].skew
    assert math.isclose(skew, 0.661362, abs_tol=1e-6)
    small = spark.createDataFrame([("g", float(v)) for v in range(29)], "g string, v double")
    assert group_skewness(small, ["g"], "v", min_count=30).collect()[0].skew is None
    flat = spark.createDataFrame([("g", 1.0)] * 30, "g string, v double")
    row = group_skewness(flat, ["g"], "v", min_count=30).collect()[0]
    assert row.skew is None and row.n_validos == 0


def test_skew_fill_from_later_years(spark):
    df = spark.createDataFrame([(1, 2021, 9.0, 10), (1, 2022, 1.0, 30), (1, 2023, 3.0, 90), (1, 2024, None, 50)],
                               "r int, ano int, skew double, linhas long")
    out = fill_from_later_years(df, "r", "ano", "skew", "linhas", 2021, "p").orderBy("ano").collect()
    assert [r.p for r in out] == [9.0, 1.0, 3.0, 2.5]


def test_rank_bounds(spark):
    df = one_col(spark, [float(v) for v in range(1, 101)] + [None], "double")
    n = 100
    lo, hi = rank_winsor_ranks(n)
    assert values_at_ranks(df, [RankTarget("x", lo), RankTarget("x", hi)], [n, n]) == [2.0, 99.0]
    p1, p99 = percentile_ranks(n, 1), percentile_ranks(n, 99)
    vals = values_at_ranks(df, [RankTarget("x", r) for r in (*p1, *p99)], [n] * 4)
    assert (vals[0] + vals[1]) / 2 == 1.5 and (vals[2] + vals[3]) / 2 == 99.5


@pytest.mark.parametrize("limit", [5, 100_000])
def test_exact_ranks_with_ties_through_brackets(spark, limit):
    rng = np.random.default_rng(7)
    values = np.concatenate([np.zeros(400), rng.normal(size=600).round(2)])
    df = one_col(spark, [float(v) for v in values] + [None] * 5, "double").repartition(7)
    ordered = np.sort(values)
    ranks = [1, 2, 399, 400, 401, 733, 999, 1000]
    got = values_at_ranks(df, [RankTarget("x", r) for r in ranks], [len(values)] * len(ranks),
                          accuracy=50, collect_limit=limit)
    assert got == [float(ordered[r - 1]) for r in ranks]


def test_ranks_of_two_columns_from_shared_value_counts(spark):
    rows = [(float(i % 3), float(50 - i)) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double")
    ranks = [1, 17, 18, 34, 50]
    targets = [RankTarget("a", r) for r in ranks] + [RankTarget("b", r) for r in ranks]
    got = values_at_ranks(df, targets, [50] * 10, distinct=[3] * 5 + [50] * 5, collect_limit=20)
    a, b = sorted(r[0] for r in rows), sorted(r[1] for r in rows)
    assert got == [a[r - 1] for r in ranks] + [b[r - 1] for r in ranks]


def test_dense_ids_in_code_point_order(spark):
    keys = ["b", "a", "A", " a", "b", "é", "z"]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(3)
    got = {r.k: r.id for r in dense_ids(df, "k", "id").collect()}
    assert [k for k, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(set(keys))
    assert sorted(got.values()) == list(range(len(set(keys))))


def test_period_gaps(spark):
    df = spark.createDataFrame([("c", 202111), ("c", 202202), ("c", 202203), ("d", 202101)], "cliente string, anomes int")
    got = sorted((r.cliente, r.anomes, r.meses_antes) for r in period_gaps(df, "cliente", "anomes").collect())
    assert got == [("c", 202112, 1), ("c", 202201, 1)]
