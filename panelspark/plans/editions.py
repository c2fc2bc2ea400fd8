"""The monthly regional diversification series as it stood after each month's
extracts, so that late and corrected rows show as revisions.

A run adds the editions of the extracts that are new. It reads the last edition
and the rows in use, and works out what the new rows add to each cell and what
they withdraw from it; earlier editions aren't touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.dedupe import keep_last
from panelspark.operators.upsert import KeyedTable
from panelspark.plans import config as C
from panelspark.plans.features import MART_FEATURES_CTE, mart_row_features, occupation_rules, region_dimension
from panelspark.plans.intake import LATEST_ORDER
from panelspark.session import cut_lineage, new_work_path, select_sql
from panelspark.sources.extracts import valid_rows
from panelspark.sources.tables import Tables


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


IN_USE = _schema(cliente=T.StringType(), anomes=T.IntegerType(), extraido_em=T.TimestampType(), linha=T.LongType(), batch_id=T.LongType(),
                 mes=T.DateType(), regiao=T.StringType(), diver=T.DoubleType())
CELLS = _schema(edicao=T.IntegerType(), mes=T.DateType(), regiao=T.StringType(), soma=T.DoubleType(), linhas=T.LongType())


def edition_tables(spark: SparkSession, folder: str) -> tuple[KeyedTable, KeyedTable]:
    """The editions' cells, and the rows that the last edition uses."""
    return (KeyedTable(spark, f"{folder}/editions", CELLS, ["edicao", "mes", "regiao"], ["linhas"], "edicao"),
            KeyedTable(spark, f"{folder}/in_use", IN_USE, [C.ENTITY, C.PERIOD], LATEST_ORDER, C.PERIOD))


def cell_changes(versions: DataFrame) -> DataFrame:
    """What each edition adds to the cells and withdraws from them.

    ``versions`` has at most one row per client-month and ``edicao``; edition 0
    holds the rows in use before. A row counts in its cell from its edition on,
    until an edition brings a later extraction of the client-month."""
    in_order = "(PARTITION BY cliente, anomes ORDER BY edicao)"
    row = f"struct({', '.join(LATEST_ORDER)}, mes, regiao, diver)"
    best = versions.selectExpr("cliente", "anomes", "edicao", f"max({row}) OVER {in_order} AS now")
    steps = best.selectExpr("edicao", "now", f"lag(now) OVER {in_order} AS before").where("edicao > 0 AND NOT now <=> before")
    signed = steps.selectExpr("edicao", "explode(array(struct(now AS r, 1 AS s), struct(before AS r, -1 AS s))) AS e").where("e.r IS NOT NULL")
    return select_sql(signed, ["edicao", "e.r.mes AS mes", "e.r.regiao AS regiao", "sum(e.s * e.r.diver) AS soma", "sum(e.s) AS linhas"],
                      group_by=["edicao", "e.r.mes", "e.r.regiao"])


def add_editions(tables: Tables, folder: str) -> KeyedTable:
    """Add an edition for each month in which new extracts were taken.

    An extract that arrives after its own month's edition was written counts from
    the next new edition on. The cells are written before the rows in use, whose
    markers tell which extracts are done; a run that stops in between is repeated
    and writes the same cells again.
    """
    editions, in_use = edition_tables(tables.spark, folder)
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rows = mart_row_features(valid_rows(tables.investor_months), regions, occupation_rules(tables.occupation_rules), keep=["anomes", "extraido_em"])
    rows = rows.select(*IN_USE.names, F.expr("year(extraido_em) * 100 + month(extraido_em)").alias("edicao"))
    done = in_use.markers()
    last = max((int(m.removeprefix("edition-")) for m in done if m.startswith("edition-")), default=0)
    found = rows.select("batch_id", "edicao").distinct().collect()  # one row for each delivered file
    new = [r for r in found if f"extract-{r['batch_id']}" not in done]
    added = sorted({r["edicao"] for r in new if r["edicao"] > last})
    if not added:
        return editions
    fresh = rows.where(F.col("batch_id").isin([r["batch_id"] for r in new])).withColumn("edicao", F.greatest("edicao", F.lit(added[0])))
    fresh = cut_lineage(keep_last(fresh, [C.ENTITY, C.PERIOD, "edicao"], LATEST_ORDER), "versions")
    before = in_use.table().join(fresh.select(C.ENTITY, C.PERIOD).distinct(), [C.ENTITY, C.PERIOD], "left_semi").withColumn("edicao", F.lit(0))
    changes = cell_changes(fresh.unionByName(before)).unionByName(editions.table().where(F.col("edicao") == last))
    since = F.explode(F.filter(F.array(*map(F.lit, added)), lambda e: e >= F.col("edicao")))
    cells = changes.withColumn("edicao", since).groupBy("edicao", "mes", "regiao").agg(F.sum("soma").alias("soma"), F.sum("linhas").alias("linhas"))
    editions.merge(cells.where("linhas > 0"))
    in_use.merge(fresh, *[f"extract-{r['batch_id']}" for r in new], *[f"edition-{e}" for e in added])
    return editions


def with_first_published(cells: DataFrame) -> DataFrame:
    """Each edition's means, beside the mean first published for the cell."""
    return cells.selectExpr("edicao", "mes", "regiao", "soma / linhas AS diver", "linhas",
                            "first_value(soma / linhas) OVER (PARTITION BY mes, regiao ORDER BY edicao) AS diver_primeira")


def series_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All editions of the series, written to a fresh table and read back."""
    return with_first_published(add_editions(Tables(spark, tables_dir), new_work_path(spark, "series_editions")).table())


# Reference SQL (DuckDB): every edition is picked anew from all rows it knows.
SERIES_EDITIONS_SQL = "WITH " + MART_FEATURES_CTE + """,
f AS (SELECT m.*, v.anomes, v.extraido_em, year(v.extraido_em) * 100 + month(v.extraido_em) AS extraida
      FROM mart_features m JOIN valid v USING (batch_id, linha)),
used AS (SELECT e.edicao, f.* FROM (SELECT DISTINCT extraida AS edicao FROM f) e JOIN f ON f.extraida <= e.edicao
         QUALIFY row_number() OVER (PARTITION BY e.edicao, f.cliente, f.anomes ORDER BY f.extraido_em DESC, f.linha) = 1),
cells AS (SELECT edicao, mes, regiao, avg(diver) AS diver, count(*) AS linhas FROM used GROUP BY ALL)
SELECT CAST(edicao AS INTEGER) AS edicao, mes, regiao, diver, linhas,
       first_value(diver) OVER (PARTITION BY mes, regiao ORDER BY edicao) AS diver_primeira
FROM cells"""
