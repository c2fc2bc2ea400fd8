"""Win back rejected position rows: find the missing client or month from what
else was delivered about the client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import non_blank, valid_period
from panelspark.plans.features import VALID_ROWS_CTE
from panelspark.session import cut_lineage, new_work_path, select_sql
from panelspark.sources import extracts as X
from panelspark.sources.tables import Tables

PERSON = ["ano", "renda", "DT_NASCIMENTO"]


def client_candidates(nameless: DataFrame, valid: DataFrame) -> DataFrame:
    """Clients that rows without one may belong to: same income and birth date
    within the year, and no valid row in the row's month.

    The twelve months' candidates are counted once for each income and birth date.
    Rows read their month's count, so that many rows and many clients with the
    same two values never meet in pairs.
    """
    known = nameless.where("DT_NASCIMENTO IS NOT NULL AND renda IS NOT NULL AND NOT isnan(renda)")
    alike = valid.select("cliente", *PERSON).join(known.select(*PERSON).distinct(), PERSON, "left_semi").distinct()
    seen = select_sql(valid, ["cliente", "ano", "bit_or(shiftleft(1, anomes % 100)) AS meses"], group_by=["cliente", "ano"])
    free = [f"(meses & {1 << m}) = 0" for m in range(1, 13)]
    months = [f"struct(count_if({f}) AS n, min(CASE WHEN {f} THEN cliente END) AS cliente)" for f in free]
    found = select_sql(alike.join(seen, ["cliente", "ano"]), [*PERSON, f"array({', '.join(months)}) AS livres"], group_by=PERSON)
    return known.select(*X.ROW_KEY, "anomes", *PERSON).join(found, PERSON).selectExpr(
        *X.ROW_KEY, "livres[anomes % 100 - 1].n AS candidatos", "livres[anomes % 100 - 1].cliente AS achado_cliente", "anomes AS achado_anomes")


def month_candidates(undated: DataFrame, valid: DataFrame, batches: DataFrame) -> DataFrame:
    """Months that rows with an invalid one may belong to: those of their extract
    in which the client has no valid row."""
    months = batches.where(valid_period("anomes_ref")).selectExpr("batch_id", "anomes_ref AS anomes").distinct()
    open_months = undated.select(*X.ROW_KEY, "cliente").join(months, "batch_id").join(valid.select("cliente", "anomes").distinct(), ["cliente", "anomes"], "left_anti")
    return select_sql(open_months, [*X.ROW_KEY, "count(1) AS candidatos", "min(cliente) AS achado_cliente", "min(anomes) AS achado_anomes"], group_by=X.ROW_KEY)


def find_repairs(positions: DataFrame, batches: DataFrame) -> DataFrame:
    """Every rejected row with all delivered columns, its ``motivo``, the number of
    ``candidatos`` for its key, and the key in ``achado_cliente`` and
    ``achado_anomes`` if there is exactly one (``reparada``).

    Only valid rows serve as evidence. Rows that lack both client and month have no
    candidates.
    """
    valid = X.valid_rows(positions)
    rejected = X.delivered_rows(positions.where(f"NOT {X.is_valid_row()}")).selectExpr("*", f"{X.rejection_reason()} AS motivo")
    dated = f"coalesce({valid_period('anomes')}, false)"
    nameless = X.with_period(rejected.where(f"NOT {non_blank('cliente')} AND {dated}"))
    undated = rejected.where(f"{non_blank('cliente')} AND NOT {dated}")
    found = client_candidates(nameless, valid).unionByName(month_candidates(undated, valid, batches))
    return rejected.join(found, X.ROW_KEY, "left").selectExpr(
        *positions.columns, "motivo", "coalesce(candidatos, 0L) AS candidatos", "coalesce(candidatos = 1, false) AS reparada",
        "CASE WHEN candidatos = 1 THEN achado_cliente END AS achado_cliente", "CASE WHEN candidatos = 1 THEN achado_anomes END AS achado_anomes")


def write_repairs(repairs: DataFrame, batches: DataFrame, out_dir: str) -> dict[str, str]:
    """Write repaired rows as a positions table, ready for loading, and the others
    as a quarantine table."""
    paths = {"positions": f"{out_dir}/positions", "quarantine": f"{out_dir}/quarantine"}
    keys = {"cliente": repairs["achado_cliente"], "anomes": repairs["achado_anomes"]}
    X.write_by(X.load_extracts(repairs.where("reparada").withColumns(keys), batches), "mes", paths["positions"])
    X.write_by(X.quarantine_rows(repairs.where("NOT reparada")), "motivo", paths["quarantine"])
    return paths


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each row in quarantine; both written tables go to a fresh folder."""
    t = Tables(spark, tables_dir)
    repairs = cut_lineage(find_repairs(t.investor_months, t.extract_batches), "repairs")
    write_repairs(repairs, t.extract_batches, new_work_path(spark, "quarantine_repair"))
    return repairs.selectExpr("batch_id", "linha", "motivo", "candidatos", "reparada", "achado_cliente AS cliente", "achado_anomes AS anomes")


QUARANTINE_REPAIR_SQL = "WITH " + VALID_ROWS_CTE + """,
rejected AS (
    SELECT *, coalesce(cliente, '') = '' AS sem_cliente,
           NOT coalesce(anomes BETWEEN 100000 AND 999999 AND anomes % 100 BETWEEN 1 AND 12, false) AS sem_mes
    FROM delivered WHERE sem_cliente OR sem_mes),
options AS (
    SELECT r.batch_id, r.linha, v.cliente, r.anomes FROM rejected r JOIN valid v
      ON r.anomes // 100 = v.ano AND r.renda = v.renda AND NOT isnan(r.renda) AND r.DT_NASCIMENTO = v.DT_NASCIMENTO
    WHERE r.sem_cliente AND NOT r.sem_mes
    UNION
    SELECT r.batch_id, r.linha, r.cliente, b.anomes_ref FROM rejected r JOIN extract_batches b USING (batch_id)
    WHERE r.sem_mes AND NOT r.sem_cliente AND b.anomes_ref BETWEEN 100000 AND 999999 AND b.anomes_ref % 100 BETWEEN 1 AND 12),
found AS (
    SELECT batch_id, linha, count(*) AS n, min(cliente) AS cliente, min(anomes) AS anomes
    FROM options o WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.cliente = o.cliente AND v.anomes = o.anomes)
    GROUP BY batch_id, linha)
SELECT r.batch_id, r.linha, CASE WHEN sem_cliente THEN 'cliente_ausente' ELSE 'anomes_invalido' END AS motivo,
       coalesce(n, 0) AS candidatos, coalesce(n = 1, false) AS reparada,
       CASE WHEN n = 1 THEN f.cliente END AS cliente, CASE WHEN n = 1 THEN f.anomes END AS anomes
FROM rejected r LEFT JOIN found f USING (batch_id, linha)"""
