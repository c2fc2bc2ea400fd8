"""What happens to clients over time: how long they keep complex products, and
how their portfolios differ before and after they move.

Both read each client's months in order, from rows that hold one row per
client-month, so a window never grows beyond the months observed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import months_between_sql
from panelspark.plans.features import (ANALYSIS_FEATURES_CTE, DELIVERY_ORDER, analysis_row_features, first_delivered, profile_group,
                                       region_dimension)
from panelspark.session import select_sql
from panelspark.sources.extracts import valid_rows
from panelspark.sources.tables import Tables


def client_months(tables: Tables, columns: list[str]) -> DataFrame:
    """``cliente``, ``anomes`` and SQL ``columns`` of the analysis features. Only
    these go through the shuffle that picks one row per client-month."""
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rows = analysis_row_features(valid_rows(tables.investor_months), regions)
    return first_delivered(rows.selectExpr("cliente", "anomes", *columns, *DELIVERY_ORDER)).drop(*DELIVERY_ORDER)


def complexity_spells(months: DataFrame) -> DataFrame:
    """Spells with complex products: ``perfil`` at the start, ``meses`` until they
    end or the client is last seen, and ``fim`` (1 if seen to end).

    ``months`` has ``cliente``, ``anomes``, ``complex`` and ``perfil``. A spell
    starts where ``complex`` turns from 0 to 1 between two rows of a client, so
    what was held at its first row has no known start and is left out.
    """
    by_month = "(PARTITION BY cliente ORDER BY anomes)"
    turns = months.selectExpr("*", f"complex = 1 AND lag(complex) OVER {by_month} = 0 AS inicio")
    numbered = turns.selectExpr("*", f"count_if(inicio) OVER {by_month} AS numero").where("numero > 0")
    end = "min(CASE WHEN complex = 0 THEN anomes END)"
    spells = select_sql(numbered, ["cliente", "numero", "max(CASE WHEN inicio THEN perfil END) AS perfil", "min(anomes) AS de",
                                   f"coalesce({end}, max(anomes)) AS ate", f"CASE WHEN {end} IS NULL THEN 0 ELSE 1 END AS fim"], group_by=["cliente", "numero"])
    return spells.selectExpr("perfil", f"{months_between_sql('ate', 'de')} AS meses", "fim")


def survival_curve(spells: DataFrame) -> DataFrame:
    """Kaplan-Meier curve of each ``perfil``: one row for each duration at which a
    spell ends. Running sums over one row per profile and duration give those at risk."""
    counts = select_sql(spells, ["perfil", "meses", "count(1) AS n", "sum(fim) AS saidas"], group_by=["perfil", "meses"])
    risk = counts.selectExpr("perfil", "meses", "saidas", "sum(n) OVER (PARTITION BY perfil ORDER BY meses DESC) AS em_risco").where("saidas > 0")
    kept = "collect_list(1 - saidas / em_risco) OVER (PARTITION BY perfil ORDER BY meses)"
    return risk.selectExpr("perfil", "CAST(meses AS INT) AS meses", "em_risco", "saidas", f"aggregate({kept}, 1D, (s, k) -> s * k) AS sobrevivencia")


def move_profile(months: DataFrame) -> DataFrame:
    """Means of ``diver`` and ``complex`` by months since clients first moved to
    another region, apart for moves up, down and level in human development.

    ``months`` has ``cliente``, ``anomes``, ``regiao_codigo`` (0 for unknown, left
    out), ``idh_regional``, ``diver`` and ``complex``.
    """
    by_month = "(PARTITION BY cliente ORDER BY anomes)"
    seen = months.where("regiao_codigo > 0").selectExpr("*", f"lag(regiao_codigo) OVER {by_month} AS antes", f"lag(idh_regional) OVER {by_month} AS idh_antes")
    move = "CASE WHEN antes <> regiao_codigo THEN struct(anomes AS quando, sign(idh_regional - idh_antes) AS rumo) END"
    moved = seen.selectExpr("anomes", "diver", "complex", f"min({move}) OVER (PARTITION BY cliente) AS m").where("m IS NOT NULL")
    placed = moved.selectExpr("CASE m.rumo WHEN 1 THEN 'sobe' WHEN -1 THEN 'desce' ELSE 'igual' END AS sentido",
                              f"CAST({months_between_sql('anomes', 'm.quando')} AS INT) AS meses", "diver", "complex")
    # A client has one row per month, so rows are clients.
    return select_sql(placed, ["sentido", "meses", "count(1) AS clientes", "avg(diver) AS diver", "avg(complex) AS proporcao_complex"], group_by=["sentido", "meses"])


# Query entry points ------------------------------------------------------------

def complexity_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long clients of each risk profile keep complex products."""
    return survival_curve(complexity_spells(client_months(Tables(spark, tables_dir), ["complex", f"{profile_group()} AS perfil"])))


def region_move_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diversification around the month in which clients move to another region."""
    return move_profile(client_months(Tables(spark, tables_dir), ["regiao_codigo", "idh_regional", "diver", "complex"]))


# Reference SQL (DuckDB) ----------------------------------------------------------

_MONTH = "(anomes // 100 * 12 + anomes % 100)"

COMPLEXITY_SURVIVAL_SQL = "WITH " + ANALYSIS_FEATURES_CTE + f""",
t AS (SELECT cliente, {_MONTH} AS m, complex,
             CASE WHEN CD_PRFL_API = 1 THEN 'conservador' WHEN CD_PRFL_API = 2 THEN 'moderado' WHEN CD_PRFL_API = 3 THEN 'arrojado'
                  WHEN CD_PRFL_API = 4 THEN 'agressivo' WHEN CD_PRFL_API IN (0, 5) OR CD_PRFL_API IS NULL THEN 'nao_resp' END AS perfil,
             lag(complex) OVER (PARTITION BY cliente ORDER BY anomes) AS antes
      FROM analysis_features),
starts AS (SELECT * FROM t WHERE complex = 1 AND antes = 0),
spells AS (SELECT s.perfil, coalesce((SELECT min(m) FROM t WHERE t.cliente = s.cliente AND t.m > s.m AND t.complex = 0),
                                     (SELECT max(m) FROM t WHERE t.cliente = s.cliente)) - s.m AS meses,
                  EXISTS (SELECT 1 FROM t WHERE t.cliente = s.cliente AND t.m > s.m AND t.complex = 0) AS fim
           FROM starts s),
ended AS (SELECT perfil, meses, count(*) AS saidas FROM spells WHERE fim GROUP BY perfil, meses),
risk AS (SELECT e.*, (SELECT count(*) FROM spells s WHERE s.perfil IS NOT DISTINCT FROM e.perfil AND s.meses >= e.meses) AS em_risco FROM ended e)
SELECT perfil, CAST(meses AS INTEGER) AS meses, em_risco, saidas, product(1 - saidas / em_risco) OVER (PARTITION BY perfil ORDER BY meses) AS sobrevivencia
FROM risk"""

REGION_MOVE_PROFILE_SQL = "WITH " + ANALYSIS_FEATURES_CTE + f""",
t AS (SELECT cliente, {_MONTH} AS m, regiao_codigo, idh_regional, diver, complex,
             lag(regiao_codigo) OVER w AS antes, lag(idh_regional) OVER w AS idh_antes
      FROM analysis_features WHERE regiao_codigo > 0 WINDOW w AS (PARTITION BY cliente ORDER BY anomes)),
moves AS (SELECT cliente, m AS quando, CASE WHEN idh_regional > idh_antes THEN 'sobe' WHEN idh_regional < idh_antes THEN 'desce' ELSE 'igual' END AS sentido
          FROM t WHERE antes <> regiao_codigo QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY m) = 1)
SELECT sentido, CAST(m - quando AS INTEGER) AS meses, count(DISTINCT cliente) AS clientes, avg(diver) AS diver, avg(complex) AS proporcao_complex
FROM t JOIN moves USING (cliente) GROUP BY ALL"""
