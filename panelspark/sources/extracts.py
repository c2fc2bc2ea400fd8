"""Ingest of monthly position extracts: validation, lineage, quarantine, reconciliation.

Each delivered row is identified by its extract (``batch_id``) and its row
ordinal inside the extract (``linha``).  An extract that was loaded twice
delivers every row twice with the same identifier, so one row per identifier
is kept.  A row is valid when it names a client (not null, not ``''``; blanks
are not trimmed) and its reference month is a six-digit ``YYYYMM`` with a
month 01-12.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import non_blank, period_start, period_year, quote, valid_period
from panelspark.sources.tables import BALANCE_COLUMNS

ROW_KEY = ["batch_id", "linha"]

MISSING_CLIENT = "cliente_ausente"
INVALID_MONTH = "anomes_invalido"

POSITION_COLUMNS = [
    "batch_id", "linha", "cliente", "anomes", "mes", "ano", "extraido_em",
    "SEXO", "DT_NASCIMENTO", "UF_CADASTRO", "EST_CIVIL", "ESCOLAR", "CD_PRFL_API",
    "DS_OCUPACAO", "NM_TIP_CTRA",
] + BALANCE_COLUMNS + ["renda"]


def rejection_reason(cliente: str = "cliente", anomes: str = "anomes") -> str:
    """SQL for why a row is rejected, or null when it is valid.

    A row failing both checks is reported as a missing client only.
    """
    return (f"(CASE WHEN NOT {non_blank(cliente)} THEN {quote(MISSING_CLIENT)} "
            f"WHEN NOT coalesce({valid_period(anomes)}, FALSE) THEN {quote(INVALID_MONTH)} END)")


def is_valid_row(cliente: str = "cliente", anomes: str = "anomes") -> str:
    """SQL predicate of a valid row."""
    return f"({non_blank(cliente)} AND coalesce({valid_period(anomes)}, FALSE))"


def delivered_rows(positions: DataFrame) -> DataFrame:
    """One row per ``(batch_id, linha)``.

    Rows sharing the identifier are exact copies, so any one of them is kept.
    The aggregation combines map-side before its shuffle.
    """
    return positions.dropDuplicates(ROW_KEY)


def with_period(rows: DataFrame) -> DataFrame:
    """Add ``mes`` (first day of the month) and ``ano``."""
    return rows.selectExpr("*", f"{period_start('anomes')} AS mes", f"{period_year('anomes')} AS ano")


def valid_positions(positions: DataFrame) -> DataFrame:
    """Valid delivered rows (one per identifier) with ``mes`` and ``ano``.

    Copies are alike, so the filter comes first, where the scan can apply it."""
    return with_period(delivered_rows(positions.filter(is_valid_row())))


def valid_rows(positions: DataFrame) -> DataFrame:
    """Valid rows as delivered, copies of an identifier included.

    For steps that pick one row per client-month anyway: copies share their
    client-month, so the pick collapses them without a separate shuffle.
    """
    return with_period(positions.filter(is_valid_row()))


def load_extracts(positions: DataFrame, batches: DataFrame) -> DataFrame:
    """The validated positions table with lineage: every input column plus
    ``mes``, ``ano`` and the extract's file name ``arquivo``.

    Text keeps its case, blanks and Unicode form; NaN balances stay NaN.
    """
    files = batches.select("batch_id", "arquivo").dropDuplicates(["batch_id"])
    rows = valid_positions(positions)
    out = rows.join(files, "batch_id", "left")
    cols = POSITION_COLUMNS[:6] + ["arquivo"] + POSITION_COLUMNS[6:]
    return out.select(*cols)


def quarantine_rows(positions: DataFrame) -> DataFrame:
    """Every delivered row that fails validation, with the reason ``motivo``."""
    rows = delivered_rows(positions.select("batch_id", "linha", "cliente", "anomes", "extraido_em"))
    return (rows.selectExpr("batch_id", "linha", "cliente", "anomes", "extraido_em", f"{rejection_reason()} AS motivo")
            .filter("motivo IS NOT NULL"))


def extract_reconciliation(positions: DataFrame, batches: DataFrame) -> DataFrame:
    """Per loaded extract: rows received, valid and rejected against the
    count its sender declared.

    An extract loaded twice gives two rows, told apart by ``carregado_em``.
    Counts are per distinct row identifier.
    """
    rows = delivered_rows(positions.select("batch_id", "linha", "cliente", "anomes"))
    counts = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("linhas_recebidas"),
        F.expr(f"count_if({is_valid_row()})").alias("linhas_validas"),
    )
    out = batches.join(counts, "batch_id", "left")
    recebidas = F.coalesce(F.col("linhas_recebidas"), F.lit(0)).cast("bigint")
    validas = F.coalesce(F.col("linhas_validas"), F.lit(0)).cast("bigint")
    return out.select(
        "batch_id", "carregado_em", "arquivo", "anomes_ref", "codificacao", "linhas_declaradas",
        recebidas.alias("linhas_recebidas"),
        validas.alias("linhas_validas"),
        (recebidas - validas).alias("linhas_rejeitadas"),
        (recebidas == F.col("linhas_declaradas")).alias("confere"),
    )


def write_by(rows: DataFrame, column: str, path: str) -> None:
    """Write rows partitioned by a column. Only the partitions found in them are
    overwritten, each written by as many tasks as its size asks for."""
    (rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def write_ingest(positions: DataFrame, batches: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the positions table partitioned by month, the quarantine table
    and the reconciliation report under ``out_dir``.

    Rerunning after a stop leaves each row exactly once.
    """
    paths = {
        "positions": f"{out_dir}/positions",
        "quarantine": f"{out_dir}/quarantine",
        "reconciliation": f"{out_dir}/reconciliation",
    }
    write_by(load_extracts(positions, batches), "mes", paths["positions"])
    write_by(quarantine_rows(positions), "motivo", paths["quarantine"])
    extract_reconciliation(positions, batches).write.mode("overwrite").parquet(paths["reconciliation"])
    return paths
