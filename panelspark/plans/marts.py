"""The seven dashboard marts and the job that writes them.

Means weight every client-month row equally and skip nulls; client counts
are exact distinct counts, so they cannot be added across cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import recode
from panelspark.operators.aggregates import complete_grid, means_and_distinct, rank_by
from panelspark.operators.summaries import bin_edges, bin_number, equal_width_histogram
from panelspark.plans import config as C
from panelspark.plans.features import MART_FEATURES_CTE as _MF
from panelspark.plans.features import mart_features_from_tables
from panelspark.session import cut_lineage, new_work_path, select_sql
from panelspark.sources.files import read_csv_table, write_csv_table
from panelspark.sources.tables import Tables


def region_income_mart(features: DataFrame, by_year: bool = False) -> DataFrame:
    """By region and income band, every observed region with both bands;
    ``by_year`` splits this by the reference month's year."""
    rows = features.filter(F.col("faixa_renda").isNotNull())
    keys = {"ano": None} if by_year else {}
    keys |= {"regiao": None, "faixa_renda": C.INCOME_BANDS}
    cells = means_and_distinct(
        rows, list(keys),
        {"diversificacao_media": "diver", "renda_media": "renda", "idade_media": "idade_int",
         "proporcao_complex": "complex"},
        distinct="cliente", distinct_name="total_clientes")
    out = complete_grid(cells, keys, fill={"total_clientes": 0})
    return out.select(*keys, "diversificacao_media", "renda_media", "idade_media",
                      "proporcao_complex", F.col("total_clientes").cast("bigint"))


def approx_region_income_mart(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``region_income_mart`` with HyperLogLog++ client counts.

    One aggregation with exact means; the distinct count keeps a sketch of
    fixed size per cell instead of a shuffle by client.
    """
    rows = features.filter(F.col("faixa_renda").isNotNull())
    cells = rows.groupBy("regiao", "faixa_renda").agg(
        F.avg("diver").alias("diversificacao_media"),
        F.avg("renda").alias("renda_media"),
        F.avg("idade_int").alias("idade_media"),
        F.avg("complex").alias("proporcao_complex"),
        F.approx_count_distinct("cliente", rsd).alias("total_clientes"),
    )
    out = complete_grid(cells, {"regiao": None, "faixa_renda": C.INCOME_BANDS}, fill={"total_clientes": 0})
    return out.select("regiao", "faixa_renda", "diversificacao_media", "renda_media", "idade_media",
                      "proporcao_complex", F.col("total_clientes").cast("bigint"))


def state_mart(features: DataFrame) -> DataFrame:
    """By state code as written (no trimming or case folding), blanks left out."""
    rows = features.filter(F.col("UF_CADASTRO").isNotNull() & (F.col("UF_CADASTRO") != ""))
    return rows.groupBy("UF_CADASTRO").agg(
        F.avg("diver").alias("diversificacao_media"), F.avg("renda").alias("renda_media"))


def diver_histogram_mart(features: DataFrame, bins: int = 50) -> DataFrame:
    """Share of all rows in each of ``bins`` equal-width, right-closed bins of
    ``diver``, which is written first, as the range and the bins both read it."""
    return equal_width_histogram(cut_lineage(features.select("diver"), "diver"), "diver", bins).select(
        F.col("bin").alias("faixa"), F.col("lower").alias("limite_inferior"),
        F.col("upper").alias("limite_superior"), F.col("share").alias("percentual"))


def monthly_region_mart(features: DataFrame) -> DataFrame:
    """Mean diversification per month and region; observed pairs only."""
    return features.groupBy("mes", "regiao").agg(F.avg("diver").alias("diver"))


def _ranked_group_mart(features: DataFrame, key: str) -> DataFrame:
    cells = means_and_distinct(features, [key], {"diversificacao_media": "diver", "proporcao_complex": "complex"},
                               distinct="cliente", distinct_name="total_clientes")
    ranked = rank_by(cells, "diversificacao_media", key)
    return ranked.select(key, "diversificacao_media", "proporcao_complex",
                         F.col("total_clientes").cast("bigint"), F.col("posicao").cast("int"))


def risk_profile_mart(features: DataFrame) -> DataFrame:
    """By risk profile, ranked by mean diversification."""
    return _ranked_group_mart(features, "perfil_grupo")


def occupation_mart(features: DataFrame) -> DataFrame:
    """By occupation group, ranked by mean diversification."""
    return _ranked_group_mart(features, "grupo_ocupacao")


def income_complexity_mart(features: DataFrame) -> DataFrame:
    """By income band and complex-asset flag, both bands for every flag value."""
    rows = features.filter(F.col("faixa_renda").isNotNull())
    cells = means_and_distinct(rows, ["complex", "faixa_renda"], {"diversificacao_media": "diver"},
                               distinct="cliente", distinct_name="total_clientes")
    out = complete_grid(cells, {"complex": None, "faixa_renda": C.INCOME_BANDS}, fill={"total_clientes": 0})
    label = recode("complex", C.COMPLEX_LABELS)
    return out.selectExpr("faixa_renda", f"{label} AS complex", "diversificacao_media",
                          "CAST(total_clientes AS BIGINT) AS total_clientes")


# The columns that make up each mart's cells, and which rows the mart leaves out.
MART_CELLS = {
    "mart_region_income": (["regiao", "faixa_renda"], "faixa_renda IS NOT NULL"),
    "mart_state": (["UF_CADASTRO"], "UF_CADASTRO <> ''"),
    "mart_monthly_region": (["CAST(mes AS STRING)", "regiao"], "TRUE"),
    "mart_risk_profile": (["perfil_grupo"], "TRUE"),
    "mart_occupation": (["grupo_ocupacao"], "TRUE"),
    "mart_income_complexity": (["faixa_renda", recode("complex", C.COMPLEX_LABELS)], "faixa_renda IS NOT NULL"),
}


def disclosure_check(features: DataFrame, bins: int = 50) -> DataFrame:
    """Who stands behind each published cell: its rows, its distinct clients and
    the share of rows that the client with most rows supplies.

    All marts' cells are counted in one pass: each row names the cells it belongs
    to, rows are counted per cell and client, and these counts per cell. No client
    and no cell passes through one task row by row.
    """
    rows = cut_lineage(features.select("cliente", "mes", "regiao", "UF_CADASTRO", "faixa_renda", "perfil_grupo", "grupo_ocupacao", "complex", "diver"), "disclosure")
    edges, _ = bin_edges(rows, "diver", bins)
    cells = MART_CELLS | ({"diver_histogram": ([f"CAST({bin_number('diver', edges)} AS STRING)"], "diver IS NOT NULL")} if edges else {})
    named = [f"CASE WHEN {kept} THEN named_struct('mart', '{mart}', 'grupo_1', {keys[0]}, 'grupo_2', {keys[1] if len(keys) > 1 else repr('')}) END"
             for mart, (keys, kept) in cells.items()]
    each = rows.selectExpr("cliente", f"explode(array({', '.join(named)})) AS c").where("c IS NOT NULL").selectExpr("c.*", "cliente")
    by = ["mart", "grupo_1", "grupo_2"]
    supplied = select_sql(each, [*by, "cliente", "count(1) AS n"], group_by=[*by, "cliente"])
    return select_sql(supplied, [*by, "sum(n) AS linhas", "count(1) AS clientes", "max(n) / sum(n) AS maior_parte"], group_by=by)


MARTS = {
    "mart_region_income": region_income_mart,
    "mart_state": state_mart,
    "diver_histogram": diver_histogram_mart,
    "mart_monthly_region": monthly_region_mart,
    "mart_risk_profile": risk_profile_mart,
    "mart_occupation": occupation_mart,
    "mart_income_complexity": income_complexity_mart,
}


def build_marts(features: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the seven marts as headed UTF-8 CSV folders under ``out_dir``.

    ``features`` should be materialised once by the caller; each mart is one
    aggregation over it.  Every mart overwrites its previous version.
    """
    paths = {}
    for name, build in MARTS.items():
        path = f"{out_dir}/{name}"
        write_csv_table(build(features), path)
        paths[name] = path
    return paths


# Query entry points: each takes the session and the folder of input tables.

def mart_row_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_features_from_tables(Tables(spark, tables_dir))


def _written(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, name)
    write_csv_table(mart, path)
    return read_csv_table(spark, path, mart.schema)


def mart_region_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region mart, written as a headed UTF-8 table and read back."""
    mart = region_income_mart(mart_features_from_tables(Tables(spark, tables_dir)))
    return _written(spark, mart, "mart_region_income")


def mart_region_income_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region mart per year of the reference month, written and read back.
    A client counts once in each year, so years don't add up."""
    mart = region_income_mart(mart_features_from_tables(Tables(spark, tables_dir)), by_year=True)
    return _written(spark, mart, "mart_region_income_by_year")


def mart_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def diver_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return diver_histogram_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_monthly_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_region_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_profile_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return occupation_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_income_complexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return income_complexity_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_disclosure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check of all published marts before their release."""
    return disclosure_check(mart_features_from_tables(Tables(spark, tables_dir)))


def approx_mart_region_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_region_income_mart(mart_features_from_tables(Tables(spark, tables_dir)))


def mart_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole mart job: ingest, features written once, seven marts written.

    Returns a listing of the written marts with their row counts.
    """
    from panelspark.sources.extracts import write_ingest

    tables = Tables(spark, tables_dir)
    run_dir = new_work_path(spark, "mart_build")
    ingest = write_ingest(tables.investor_months, tables.extract_batches, f"{run_dir}/ingest")
    positions = spark.read.parquet(ingest["positions"])
    from panelspark.plans.features import mart_row_features as features_of, occupation_rules, region_dimension
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rules = occupation_rules(tables.occupation_rules)
    features_path = f"{run_dir}/features"
    features_of(positions, regions, rules).write.mode("overwrite").parquet(features_path)
    features = spark.read.parquet(features_path)
    paths = build_marts(features, f"{run_dir}/marts")
    counts = [(name, path, spark.read.option("header", True).csv(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "mart string, caminho string, linhas long")


# Reference SQL (DuckDB) of each mart, as an independent statement of what it returns.

MART_REGION_INCOME_SQL = "WITH " + _MF + """,
banded AS (SELECT * FROM mart_features WHERE faixa_renda IS NOT NULL),
cells AS (
    SELECT regiao, faixa_renda, avg(diver) AS diversificacao_media, avg(renda) AS renda_media,
           avg(idade_int) AS idade_media, avg(complex) AS proporcao_complex, count(DISTINCT cliente) AS total_clientes
    FROM banded GROUP BY regiao, faixa_renda),
grid AS (SELECT DISTINCT b.regiao, f.faixa_renda FROM banded b, (VALUES ('Até 20k'), ('Acima de 20k')) f(faixa_renda))
SELECT g.regiao, g.faixa_renda, c.diversificacao_media, c.renda_media, c.idade_media, c.proporcao_complex,
       CAST(coalesce(c.total_clientes, 0) AS BIGINT) AS total_clientes
FROM grid g LEFT JOIN cells c ON g.regiao = c.regiao AND g.faixa_renda = c.faixa_renda"""

MART_REGION_INCOME_BY_YEAR_SQL = "WITH " + _MF + """,
banded AS (SELECT * FROM mart_features WHERE faixa_renda IS NOT NULL),
cells AS (
    SELECT ano, regiao, faixa_renda, avg(diver) AS diversificacao_media, avg(renda) AS renda_media,
           avg(idade_int) AS idade_media, avg(complex) AS proporcao_complex, count(DISTINCT cliente) AS total_clientes
    FROM banded GROUP BY ano, regiao, faixa_renda),
grid AS (SELECT * FROM (SELECT DISTINCT ano FROM banded), (SELECT DISTINCT regiao FROM banded),
                       (VALUES ('Até 20k'), ('Acima de 20k')) f(faixa_renda))
SELECT g.ano, g.regiao, g.faixa_renda, c.diversificacao_media, c.renda_media, c.idade_media, c.proporcao_complex,
       CAST(coalesce(c.total_clientes, 0) AS BIGINT) AS total_clientes
FROM grid g LEFT JOIN cells c ON g.ano = c.ano AND g.regiao = c.regiao AND g.faixa_renda = c.faixa_renda"""

MART_STATE_SQL = "WITH " + _MF + """
SELECT UF_CADASTRO, avg(diver) AS diversificacao_media, avg(renda) AS renda_media
FROM mart_features WHERE UF_CADASTRO IS NOT NULL AND UF_CADASTRO <> '' GROUP BY UF_CADASTRO"""

MART_MONTHLY_REGION_SQL = "WITH " + _MF + """
SELECT mes, regiao, avg(diver) AS diver FROM mart_features GROUP BY mes, regiao"""

MART_RISK_PROFILE_SQL = "WITH " + _MF + """,
g AS (SELECT perfil_grupo, avg(diver) AS diversificacao_media, avg(complex) AS proporcao_complex,
             count(DISTINCT cliente) AS total_clientes FROM mart_features GROUP BY perfil_grupo)
SELECT perfil_grupo, diversificacao_media, proporcao_complex, CAST(total_clientes AS BIGINT) AS total_clientes,
       CAST(row_number() OVER (ORDER BY diversificacao_media DESC NULLS LAST, perfil_grupo ASC NULLS LAST) AS INTEGER)
           AS posicao
FROM g"""

MART_OCCUPATION_SQL = "WITH " + _MF + """,
g AS (SELECT grupo_ocupacao, avg(diver) AS diversificacao_media, avg(complex) AS proporcao_complex,
             count(DISTINCT cliente) AS total_clientes FROM mart_features GROUP BY grupo_ocupacao)
SELECT grupo_ocupacao, diversificacao_media, proporcao_complex, CAST(total_clientes AS BIGINT) AS total_clientes,
       CAST(row_number() OVER (ORDER BY diversificacao_media DESC NULLS LAST, grupo_ocupacao ASC) AS INTEGER) AS posicao
FROM g"""

MART_INCOME_COMPLEXITY_SQL = "WITH " + _MF + """,
banded AS (SELECT * FROM mart_features WHERE faixa_renda IS NOT NULL),
cells AS (SELECT faixa_renda, complex, avg(diver) AS d, count(DISTINCT cliente) AS n FROM banded
          GROUP BY faixa_renda, complex),
grid AS (SELECT DISTINCT b.complex, f.faixa_renda FROM banded b, (VALUES ('Até 20k'), ('Acima de 20k')) f(faixa_renda))
SELECT g.faixa_renda,
       CASE WHEN g.complex = 0 THEN 'Apenas Ativos Simples' WHEN g.complex = 1 THEN 'Possui Ativos Complexos' END
           AS complex,
       c.d AS diversificacao_media, CAST(coalesce(c.n, 0) AS BIGINT) AS total_clientes
FROM grid g LEFT JOIN cells c ON g.complex = c.complex AND g.faixa_renda = c.faixa_renda"""

DIVER_HISTOGRAM_SQL = "WITH " + _MF + """,
r AS (SELECT min(diver) AS lo, max(diver) AS hi, count(*) AS n FROM mart_features),
bins AS (SELECT b AS faixa FROM range(1, 51) t(b)),
edges AS (SELECT faixa, lo + (faixa - 1) * ((hi - lo) / 50) AS e0, lo + faixa * ((hi - lo) / 50) AS e1, n, lo, hi
          FROM bins, r),
placed AS (
    SELECT e.faixa, count(m.diver) AS c
    FROM edges e LEFT JOIN mart_features m
      ON m.diver IS NOT NULL AND (m.diver > e.e0 OR e.faixa = 1) AND (m.diver <= e.e1 OR e.faixa = 50)
    GROUP BY e.faixa)
SELECT CAST(e.faixa AS INTEGER) AS faixa, e.e0 AS limite_inferior, e.e1 AS limite_superior, p.c / e.n AS percentual
FROM edges e JOIN placed p ON e.faixa = p.faixa"""

MART_DISCLOSURE_SQL = "WITH " + _MF + """,
r AS (SELECT min(diver) AS lo, max(diver) AS hi FROM mart_features),
cells AS (
    SELECT 'mart_region_income' AS mart, regiao AS grupo_1, faixa_renda AS grupo_2, cliente FROM mart_features WHERE faixa_renda IS NOT NULL
    UNION ALL SELECT 'mart_state', UF_CADASTRO, '', cliente FROM mart_features WHERE UF_CADASTRO <> ''
    UNION ALL SELECT 'mart_monthly_region', strftime(mes, '%Y-%m-%d'), regiao, cliente FROM mart_features
    UNION ALL SELECT 'mart_risk_profile', perfil_grupo, '', cliente FROM mart_features
    UNION ALL SELECT 'mart_occupation', grupo_ocupacao, '', cliente FROM mart_features
    UNION ALL SELECT 'mart_income_complexity', faixa_renda,
        CASE complex WHEN 0 THEN 'Apenas Ativos Simples' ELSE 'Possui Ativos Complexos' END, cliente FROM mart_features WHERE faixa_renda IS NOT NULL
    UNION ALL SELECT 'diver_histogram', CAST(1 + (SELECT count(*) FROM range(1, 50) t(i) WHERE m.diver > r.lo + i * ((r.hi - r.lo) / 50)) AS VARCHAR), '', cliente
        FROM mart_features m, r WHERE diver IS NOT NULL),
supplied AS (SELECT mart, grupo_1, grupo_2, cliente, count(*) AS n FROM cells GROUP BY ALL)
SELECT mart, grupo_1, grupo_2, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS clientes, max(n) / sum(n) AS maior_parte
FROM supplied GROUP BY mart, grupo_1, grupo_2"""
