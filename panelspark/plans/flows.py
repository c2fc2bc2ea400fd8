"""Monthly account of each investment product: how clients who arrive, leave or
stay change its balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import month_number, quote, zero_if_missing
from panelspark.plans.features import VALID_ROWS_CTE
from panelspark.plans.intake import latest_positions
from panelspark.session import select_sql
from panelspark.sources.extracts import valid_rows
from panelspark.sources.tables import BALANCE_COLUMNS, Tables


def monthly_flows(months: DataFrame, products: list[str]) -> DataFrame:
    """One row per month and product, so that ``saldo = saldo_anterior + novos -
    encerrados + aumentos - reducoes``.

    ``months`` has one row per ``cliente`` and ``anomes``, and a balance column for
    each product; null and NaN count as 0. Clients who skip a month leave and
    return. Who leaves is summed up in the client's last month and carried to
    the next one in the small table of months, so no rows are made up for
    clients who are gone.
    """
    rows = months.selectExpr("cliente", "anomes", f"{month_number('anomes')} AS k", *[f"{zero_if_missing(p)} AS {p}" for p in products])
    by_month = "PARTITION BY cliente ORDER BY k RANGE BETWEEN"
    paired = rows.selectExpr("*", f"first(struct({', '.join(products)})) OVER ({by_month} 1 PRECEDING AND 1 PRECEDING) AS antes",
                             f"count(1) OVER ({by_month} 1 FOLLOWING AND 1 FOLLOWING) = 0 AS sai")
    sums = [f"named_struct('produto', {quote(p)}, 'saldo', sum({p}), 'novos', sum(IF(antes IS NULL, {p}, 0D)), 'deixam', sum(IF(sai, {p}, 0D)), "
            f"'aumentos', sum(IF({p} > antes.{p}, {p} - antes.{p}, 0D)), 'reducoes', sum(IF({p} < antes.{p}, antes.{p} - {p}, 0D)), "
            f"'entradas', count_if({p} > 0 AND antes.{p} <= 0), 'saidas', count_if({p} <= 0 AND antes.{p} > 0))" for p in products]
    totals = select_sql(paired, ["anomes", "k", f"array({', '.join(sums)}) AS contas"], group_by=["anomes", "k"]).selectExpr("anomes", "k", "inline(contas)")
    before = "OVER (PARTITION BY produto ORDER BY k RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return totals.selectExpr("anomes", "produto", f"coalesce(sum(saldo) {before}, 0D) AS saldo_anterior", "novos",
                             f"coalesce(sum(deixam) {before}, 0D) AS encerrados", "aumentos", "reducoes", "saldo", "entradas", "saidas")


def product_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows of the ten balances between the current rows of clients' months."""
    rows = valid_rows(Tables(spark, tables_dir).investor_months)
    return monthly_flows(latest_positions(rows, ["cliente", "anomes", "extraido_em", "linha", *BALANCE_COLUMNS]), BALANCE_COLUMNS)


PRODUCT_FLOWS_SQL = "WITH " + VALID_ROWS_CTE + """,
latest AS (SELECT *, anomes // 100 * 12 + anomes % 100 AS k FROM valid
           QUALIFY row_number() OVER (PARTITION BY cliente, anomes ORDER BY extraido_em DESC, linha) = 1),
held AS (""" + " UNION ALL ".join(
    f"SELECT cliente, k, '{p}' AS produto, CASE WHEN {p} IS NULL OR isnan({p}) THEN 0 ELSE {p} END AS v FROM latest" for p in BALANCE_COLUMNS) + """),
pairs AS (SELECT coalesce(a.k, b.k + 1) AS k, coalesce(a.produto, b.produto) AS produto, a.v AS agora, b.v AS antes
          FROM held a FULL JOIN held b ON a.cliente = b.cliente AND a.produto = b.produto AND a.k = b.k + 1)
SELECT m.anomes, produto, coalesce(sum(antes), 0) AS saldo_anterior,
       coalesce(sum(agora) FILTER (antes IS NULL), 0) AS novos, coalesce(sum(antes) FILTER (agora IS NULL), 0) AS encerrados,
       coalesce(sum(agora - antes) FILTER (agora > antes), 0) AS aumentos, coalesce(sum(antes - agora) FILTER (agora < antes), 0) AS reducoes,
       coalesce(sum(agora), 0) AS saldo, count(*) FILTER (agora > 0 AND antes <= 0) AS entradas, count(*) FILTER (agora <= 0 AND antes > 0) AS saidas
FROM pairs JOIN (SELECT DISTINCT anomes, k FROM latest) m USING (k) GROUP BY m.anomes, produto"""
