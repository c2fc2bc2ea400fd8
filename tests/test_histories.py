"""Client histories, release checks and series editions, with values worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from panelspark.plans import editions, histories
from panelspark.plans.marts import disclosure_check
from panelspark.sources.tables import Tables


def months(spark, rows, columns):
    return spark.createDataFrame(rows, f"cliente string, anomes int, {columns}")


def test_survival_of_complex_products(spark):
    rows = [
        # a: held at first sight (no start), again from March to June, again from August on, last seen in October
        *[("a", 202101 + i, c, "x") for i, c in enumerate([1, 0, 1, 1, 1, 0, 0, 1, 1, 1])],
        # b: starts over new year, a month missing, ends after 3 months; its profile changes meanwhile
        ("b", 202011, 0, "y"), ("b", 202012, 1, "x"), ("b", 202103, 0, "y"),
        ("c", 202101, 0, "x"), ("c", 202102, 1, "x"), ("c", 202103, 0, "x"),
        ("d", 202101, 0, None), ("d", 202102, 1, None), ("d", 202106, 0, None),
        ("e", 202101, 0, "x"), ("f", 202101, 0, "z"), ("f", 202102, 1, "z")]
    spells = histories.complexity_spells(months(spark, rows, "complex int, perfil string"))
    assert sorted(map(tuple, spells.collect()), key=str) == sorted([("x", 3, 1), ("x", 2, 0), ("x", 3, 1), ("x", 1, 1), (None, 4, 1), ("z", 0, 0)], key=str)
    curve = {(r.perfil, r.meses): (r.em_risco, r.saidas, round(r.sobrevivencia, 12)) for r in histories.survival_curve(spells).collect()}
    assert curve == {("x", 1): (4, 1, 0.75), ("x", 3): (2, 2, 0.0), (None, 4): (1, 1, 0.0)}


def test_profile_around_moves(spark):
    idh = {0: None, 1: 0.6, 2: 0.8, 3: 0.8}
    path = {"up": [1, 1, 2, 2, 1], "down": [2, 0, 1], "level": [2, 3], "stays": [1, 1, 0, 1]}
    rows = [(c, 202011 + i if i < 2 else 202099 + i, r, idh[r], i / 10, i % 2) for c, regions in path.items() for i, r in enumerate(regions)]
    got = histories.move_profile(months(spark, rows, "regiao_codigo int, idh_regional double, diver double, complex int")).collect()
    assert {(r.sentido, r.meses): (r.clientes, round(r.diver, 12), r.proporcao_complex) for r in got} == {
        ("sobe", -2): (1, 0.0, 0.0), ("sobe", -1): (1, 0.1, 1.0), ("sobe", 0): (1, 0.2, 0.0), ("sobe", 1): (1, 0.3, 1.0), ("sobe", 2): (1, 0.4, 0.0),
        ("desce", -2): (1, 0.0, 0.0), ("desce", 0): (1, 0.2, 0.0), ("igual", -1): (1, 0.0, 0.0), ("igual", 0): (1, 0.1, 1.0)}


def test_who_stands_behind_each_cell(spark):
    day = dt.date(2021, 1, 1)
    rows = [("a", day, "Sul", "RS", "Até 20k", "Moderado", "Outros", 0, 0.0)] * 3 + [
        ("b", day, "Sul", "", "Até 20k", None, "Outros", 1, 1.0), ("b", day, "Norte", None, None, None, "Saúde", 1, 0.02)]
    schema = "cliente string, mes date, regiao string, UF_CADASTRO string, faixa_renda string, perfil_grupo string, grupo_ocupacao string, complex int, diver double"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in disclosure_check(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("mart_region_income", "Sul", "Até 20k"): (4, 2, 0.75), ("mart_state", "RS", ""): (3, 1, 1.0),
        ("mart_monthly_region", "2021-01-01", "Sul"): (4, 2, 0.75), ("mart_monthly_region", "2021-01-01", "Norte"): (1, 1, 1.0),
        ("mart_risk_profile", "Moderado", ""): (3, 1, 1.0), ("mart_risk_profile", None, ""): (2, 1, 1.0),
        ("mart_occupation", "Outros", ""): (4, 2, 0.75), ("mart_occupation", "Saúde", ""): (1, 1, 1.0),
        ("mart_income_complexity", "Até 20k", "Apenas Ativos Simples"): (3, 1, 1.0), ("mart_income_complexity", "Até 20k", "Possui Ativos Complexos"): (1, 1, 1.0),
        ("diver_histogram", "1", ""): (4, 2, 0.75), ("diver_histogram", "50", ""): (1, 1, 1.0)}
    assert disclosure_check(spark.createDataFrame([], schema)).count() == 0


def test_corrections_move_between_cells(spark):
    day, t = dt.date(2021, 1, 1), [dt.datetime(2021, m, 3) for m in range(1, 6)]
    schema = T.StructType([*editions.IN_USE.fields, T.StructField("edicao", T.IntegerType())])
    rows = [("a", 202101, t[1], 1, 1, day, "Sul", 0.5, 0), ("a", 202101, t[2], 1, 2, day, "Norte", 0.7, 202103),
            ("b", 202101, t[2], 2, 2, day, "Sul", 0.1, 202103), ("b", 202101, t[0], 9, 3, day, "Norte", 0.9, 202104),  # extracted before what is in use
            ("a", 202101, t[4], 1, 4, day, "Norte", 0.3, 202105)]
    got = {(r.edicao, r.regiao): (round(r.soma, 12), r.linhas) for r in editions.cell_changes(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(202103, "Norte"): (0.7, 1), (202103, "Sul"): (-0.4, 0), (202105, "Norte"): (-0.4, 0)}


def cells_of(table):
    return {(r.edicao, r.mes, r.regiao): (round(r.soma, 9), r.linhas) for r in table.collect()}


def test_editions_are_added_once_and_kept(spark, sf0001, monkeypatch):
    rows = spark.read.parquet(os.path.join(sf0001, "investor_months.parquet"))
    early = Tables(spark, sf0001)
    early.investor_months = rows.where("extraido_em < '2023-01-01'")
    whole = Tables(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="editions-")
    first = cells_of(editions.add_editions(early, folder).table())

    class Stopped(Exception):
        pass

    def stop(self, *args):
        raise Stopped

    merge = editions.KeyedTable.merge
    with monkeypatch.context() as m:  # the cells are written, the rows in use aren't
        m.setattr(editions.KeyedTable, "merge", lambda self, *a: stop(self) if a[1:] else merge(self, *a))
        with pytest.raises(Stopped):
            editions.add_editions(whole, folder)
    second = cells_of(editions.add_editions(whole, folder).table())
    assert {k: v for k, v in second.items() if k in first} == first and len(second) > len(first)
    assert second == cells_of(editions.add_editions(whole, tempfile.mkdtemp(prefix="editions-")).table())
    assert cells_of(editions.add_editions(whole, folder).table()) == second
