"""Intake of the monthly extracts: validated positions, quarantine, checks on
each extract, late and corrected deliveries, deduplicated panels, the
current-position table, and the code and text recodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import ident, months_between_sql, quote
from panelspark.functions.text import slug
from panelspark.operators.dedupe import keep_last
from panelspark.operators.upsert import KeyedTable
from panelspark.operators.panel import attribute_changes as attribute_change_rows
from panelspark.operators.panel import panel_profile as panel_profile_of
from panelspark.operators.panel import period_gaps
from panelspark.plans import config as C
from panelspark.plans.features import FIRST_ROWS_CTE, OCCUPATION_CTE, VALID_ROWS_CTE
from panelspark.plans.features import (education_group, first_delivered, marital_group, occupation_group,
                                       occupation_rules, profile_group, single_delivery, with_occupation_probe)
from panelspark.session import new_work_path, select_sql
from panelspark.sources import extracts as X
from panelspark.sources.tables import BALANCE_COLUMNS, POSITIONS_SCHEMA, REQUIRED_COLUMNS, Tables, require_columns, table_path


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def load_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every extract: positions partitioned by month, quarantine and
    reconciliation written to a fresh folder; returns the positions table."""
    t = _tables(spark, tables_dir)
    paths = X.write_ingest(t.investor_months, t.extract_batches, new_work_path(spark, "ingest"))
    schema = X.load_extracts(t.investor_months, t.extract_batches).schema
    positions = spark.read.schema(schema).parquet(paths["positions"])
    return positions.select(*schema.names)


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.quarantine_rows(_tables(spark, tables_dir).investor_months)


def extract_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return X.extract_reconciliation(t.investor_months, t.extract_batches)


def input_counts(positions: DataFrame, states: list[str]) -> DataFrame:
    """Missing and unrecognised values of each delivered column.

    ``positions`` is the delivery as it came: an absent optional column gets a
    row too, and an absent required one fails with its name. Each row is first
    reduced to two numbers whose bits tell which columns are missing or
    invalid, so that only these travel when repeated rows are joined.
    """
    require_columns(positions.columns)
    fields = [f for f in POSITIONS_SCHEMA if f.name not in ("batch_id", "linha", "extraido_em")]
    known = {
        "anomes": "anomes BETWEEN 100000 AND 999999 AND anomes % 100 BETWEEN 1 AND 12", "SEXO": "SEXO IN ('M', 'F')",
        "UF_CADASTRO": f"UF_CADASTRO IN ({', '.join(map(quote, states)) or 'NULL'})", "EST_CIVIL": "EST_CIVIL BETWEEN 1 AND 9 OR EST_CIVIL IN (11, 12)",
        "ESCOLAR": "ESCOLAR BETWEEN 0 AND 9", "CD_PRFL_API": "CD_PRFL_API BETWEEN 0 AND 5"}
    absent, invalid = [], []
    for i, f in enumerate(fields):
        if f.name in positions.columns:
            c = ident(f.name)
            empty = f"{c} IS NULL" + {"string": f" OR {c} = ''", "double": f" OR isnan({c})"}.get(f.dataType.simpleString(), "")
            absent.append(f"IF({empty}, {1 << i}L, 0L)")
            if f.name in known:
                invalid.append(f"IF({empty} OR coalesce({known[f.name]}, false), 0L, {1 << i}L)")
    rows = positions.selectExpr("batch_id", "linha", f"{' + '.join(absent)} AS a", f"{' + '.join(invalid)} AS v").groupBy("batch_id", "linha").agg(
        F.min("a").alias("a"), F.min("v").alias("v"))
    sums = [f"count_if((shiftright({m}, {i}) & 1) = 1) AS {m}{i}" for i in range(len(fields)) for m in "av"]
    items = [f"named_struct('coluna', {quote(f.name)}, 'obrigatoria', {f.name in REQUIRED_COLUMNS}, 'presente', {here}, 'linhas', n, "
             f"'ausentes', {f'a{i}' if here else 'CAST(NULL AS BIGINT)'}, 'invalidos', {f'v{i}' if here else 'CAST(NULL AS BIGINT)'})"
             for i, f in enumerate(fields) for here in [f.name in positions.columns]]
    return select_sql(rows, ["count(1) AS n", *sums]).selectExpr(f"inline(array({', '.join(items)}))")


def input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the delivered positions before an analysis."""
    states = [r["uf"] for r in _tables(spark, tables_dir).state_regions.select("uf").where("uf IS NOT NULL").distinct().collect()]
    return input_counts(spark.read.parquet(table_path(tables_dir, "investor_months")), states)


def late_arrival_counts(positions: DataFrame, batches: DataFrame) -> DataFrame:
    """Per reference month: rows delivered on time, rows delivered late (in a
    later month's extract), clients whose rows for the month are all late,
    and the largest delay in months."""
    refs = batches.select("batch_id", "anomes_ref").dropDuplicates(["batch_id"])
    rows = positions.select("batch_id", "cliente", "anomes").join(refs, "batch_id", "left")
    delay = months_between_sql("anomes_ref", "anomes")
    per_client = select_sql(rows, [
        "anomes", "cliente", "count(1) AS total",
        "count_if(anomes_ref = anomes) AS on_time", "count_if(anomes_ref > anomes) AS late",
        f"max(CASE WHEN anomes_ref > anomes THEN {delay} END) AS delay"], group_by=["anomes", "cliente"])
    return select_sql(per_client, [
        "anomes", "CAST(sum(on_time) AS BIGINT) AS linhas_no_prazo", "CAST(sum(late) AS BIGINT) AS linhas_atrasadas",
        "CAST(count_if(late = total) AS BIGINT) AS clientes_so_atrasados",
        "CAST(coalesce(max(delay), 0) AS INT) AS atraso_max_meses"], group_by=["anomes"])


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return late_arrival_counts(X.valid_positions(t.investor_months), t.extract_batches)


VALUE_COLUMNS = ["renda"] + BALANCE_COLUMNS


def correction_summary(positions: DataFrame) -> DataFrame:
    """Client-months carried by two or more delivered rows: how many, from how
    many extractions, whether income or balances differ (null equals null,
    NaN equals NaN), and the income of the first and last copy."""
    values = "struct(" + ", ".join(ident(c) for c in VALUE_COLUMNS) + ")"
    order = "extraido_em, batch_id, linha"
    agg = select_sql(positions, [
        "cliente", "anomes", "count(1) AS copias", "count(DISTINCT extraido_em) AS extracoes",
        f"min({values}) AS _lo", f"max({values}) AS _hi",
        f"min(struct({order}, renda)) AS _first", f"max(struct({order}, renda)) AS _last"],
        group_by=["cliente", "anomes"])
    return agg.filter("copias >= 2").selectExpr(
        "cliente", "anomes", "CAST(copias AS BIGINT) AS copias", "CAST(extracoes AS BIGINT) AS extracoes",
        "NOT (_lo <=> _hi) AS difere", "_first.renda AS renda_primeira", "_last.renda AS renda_ultima")


def corrections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correction_summary(X.valid_positions(_tables(spark, tables_dir).investor_months))


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = first_delivered(X.valid_rows(_tables(spark, tables_dir).investor_months)
                           .select("cliente", "anomes", "mes", "extraido_em", "batch_id", "linha"))
    return rows.select("cliente", "anomes", "mes", "batch_id", "linha")


def dedupe_drop_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = single_delivery(X.valid_rows(_tables(spark, tables_dir).investor_months)
                           .select("cliente", "anomes", "batch_id", "linha"))
    return rows.select("cliente", "anomes", "batch_id", "linha")


def _first_rows(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    positions = X.valid_rows(_tables(spark, tables_dir).investor_months)
    return first_delivered(positions.select(*sorted(set(columns + ["cliente", "anomes", "extraido_em", "batch_id",
                                                                   "linha"]))))


def panel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return panel_profile_of(_first_rows(spark, tables_dir, []), C.ENTITY, C.PERIOD)


def attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    attrs = ["SEXO", "DT_NASCIMENTO", "UF_CADASTRO"]
    return attribute_change_rows(_first_rows(spark, tables_dir, attrs), C.ENTITY, C.PERIOD, attrs)


def panel_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_gaps(_first_rows(spark, tables_dir, []), C.ENTITY, C.PERIOD)


def occupation_group_counts(positions: DataFrame, rules: list[tuple[str, int, str]]) -> DataFrame:
    """Distinct occupation texts with their group, winning rule and row count.

    Texts are grouped first, so the rule expression runs once per distinct
    text rather than once per row.
    """
    grupo, regra = occupation_group("DS_OCUPACAO", rules)
    texts = select_sql(positions, ["DS_OCUPACAO", "count(1) AS linhas"], group_by=["DS_OCUPACAO"])
    return texts.selectExpr("DS_OCUPACAO", f"{grupo} AS grupo", f"CAST({regra} AS INT) AS regra",
                            "CAST(linhas AS BIGINT) AS linhas")


def occupation_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return occupation_group_counts(X.valid_positions(t.investor_months), occupation_rules(t.occupation_rules))


RECODED = {
    "EST_CIVIL": marital_group("codigo"),
    "ESCOLAR": education_group("codigo"),
    "CD_PRFL_API": profile_group("codigo"),
}


def code_counts(positions: DataFrame) -> DataFrame:
    """Rows per code of each recoded variable, with the code's group."""
    items = ", ".join(f"named_struct('variavel', {quote(v)}, 'codigo', {ident(v)})" for v in RECODED)
    long = positions.selectExpr(f"explode(array({items})) AS p").selectExpr("p.variavel AS variavel",
                                                                           "p.codigo AS codigo")
    counts = select_sql(long, ["variavel", "codigo", "count(1) AS linhas"], group_by=["variavel", "codigo"])
    grupo = "CASE " + " ".join(f"WHEN variavel = {quote(v)} THEN {expr}" for v, expr in RECODED.items()) + " END"
    return counts.selectExpr("variavel", "CAST(codigo AS INT) AS codigo", f"{grupo} AS grupo",
                             "CAST(linhas AS BIGINT) AS linhas")


def code_recodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return code_counts(X.valid_positions(_tables(spark, tables_dir).investor_months))


def dummy_column_counts(rows: DataFrame, rules: list[tuple[str, int, str]]) -> DataFrame:
    """One row per observed group of each recoded variable: the indicator
    column it becomes in the analysis panel and the rows it marks."""
    from panelspark.plans.panel import GROUP_COLUMNS, group_columns

    grouped = with_occupation_probe(rows).selectExpr(*group_columns(rules))
    items = ", ".join(f"named_struct('prefixo', {quote(p)}, 'variavel', {quote(v)}, 'grupo', {g})"
                      for p, (v, g) in GROUP_COLUMNS.items())
    long = grouped.selectExpr(f"explode(array({items})) AS p").selectExpr(
        "p.prefixo AS prefixo", "p.variavel AS variavel", "p.grupo AS grupo").filter("grupo IS NOT NULL")
    counts = select_sql(long, ["prefixo", "variavel", "grupo", "count(1) AS linhas"],
                        group_by=["prefixo", "variavel", "grupo"])
    labels = sorted(set(C.MARITAL_GROUPS.values()) | {C.MARITAL_DEFAULT} | set(C.EDUCATION_GROUPS.values())
                    | {C.EDUCATION_DEFAULT} | set(C.PROFILE_GROUPS.values()) | {r[2] for r in rules}
                    | {C.OTHER_OCCUPATION})
    slug_case = "CASE " + " ".join(f"WHEN grupo = {quote(g)} THEN {quote(slug(g))}" for g in labels) + " END"
    return counts.selectExpr(f"concat(prefixo, '_', {slug_case}) AS coluna", "variavel", "grupo",
                             "CAST(linhas AS BIGINT) AS linhas")


def dummy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    rows = _first_rows(spark, tables_dir, ["EST_CIVIL", "ESCOLAR", "CD_PRFL_API", "DS_OCUPACAO"])
    return dummy_column_counts(rows, occupation_rules(t.occupation_rules))


# Current positions: one row per client-month, a later extraction replaces an earlier one.

LATEST_COLUMNS = ["cliente", "anomes", "batch_id", "linha", "extraido_em", "renda"] + BALANCE_COLUMNS + [
    "SEXO", "UF_CADASTRO", "CD_PRFL_API", "DS_OCUPACAO"]

# Latest extraction first; among rows of one extraction the smallest ordinal.
LATEST_ORDER = ["extraido_em", "-linha"]


def latest_positions(rows: DataFrame, columns: list[str] = LATEST_COLUMNS) -> DataFrame:
    """One row per client-month: the latest extraction, ties to the smallest ordinal."""
    return keep_last(rows.select(*columns), [C.ENTITY, C.PERIOD], LATEST_ORDER)


def latest_positions_schema(columns: list[str] = LATEST_COLUMNS):
    from pyspark.sql import types as T

    from panelspark.sources.tables import POSITIONS_SCHEMA

    fields = {f.name: f for f in POSITIONS_SCHEMA.fields}
    return T.StructType([fields[c] for c in columns])


def current_positions_table(spark: SparkSession, folder: str, columns: list[str] = LATEST_COLUMNS) -> KeyedTable:
    """The current client-month table at ``folder``: partitioned by month, a
    row replaces the key's row only when its extraction is later (ties to
    the smaller ordinal)."""
    return KeyedTable(spark, folder, latest_positions_schema(columns), [C.ENTITY, C.PERIOD], LATEST_ORDER, C.PERIOD)


def apply_extracts(spark: SparkSession, positions: DataFrame, folder: str) -> KeyedTable:
    """Merge the extracts found in ``positions`` into the current table.

    Extracts that were merged before are left out, so a stopped run is resumed
    by running it again. All new ones are merged in one pass: the later
    extraction of a client-month wins, whatever the order of arrival."""
    table = current_positions_table(spark, folder)
    rows = X.valid_rows(positions)
    found = [r[0] for r in rows.select("batch_id").distinct().collect()]  # one for each delivered file
    new = sorted(set(found) - {int(m.removeprefix("extract-")) for m in table.markers() if m.startswith("extract-")})
    if new:
        pending = rows if len(new) == len(found) else rows.where(F.col("batch_id").isin(new))
        table.merge(latest_positions(pending), *[f"extract-{b}" for b in new])
    return table


def latest_positions_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table after merging every extract into a fresh one."""
    positions = _tables(spark, tables_dir).investor_months
    return apply_extracts(spark, positions, new_work_path(spark, "current_positions")).table()


# Reference SQL (DuckDB), an independent statement of what each query returns.

_POSITION_COLS = ("batch_id, linha, cliente, anomes, mes, ano, extraido_em, SEXO, DT_NASCIMENTO, UF_CADASTRO, "
                  "EST_CIVIL, ESCOLAR, CD_PRFL_API, DS_OCUPACAO, NM_TIP_CTRA, " + ", ".join(BALANCE_COLUMNS) + ", renda")

LOAD_EXTRACTS_SQL = "WITH " + VALID_ROWS_CTE + f""",
files AS (SELECT DISTINCT batch_id, arquivo FROM extract_batches)
SELECT v.batch_id, v.linha, v.cliente, v.anomes, v.mes, v.ano, f.arquivo, v.extraido_em, v.SEXO, v.DT_NASCIMENTO,
       v.UF_CADASTRO, v.EST_CIVIL, v.ESCOLAR, v.CD_PRFL_API, v.DS_OCUPACAO, v.NM_TIP_CTRA,
       {", ".join("v." + c for c in BALANCE_COLUMNS)}, v.renda
FROM valid v LEFT JOIN files f ON v.batch_id = f.batch_id"""

QUARANTINE_ROWS_SQL = """
WITH delivered AS (SELECT DISTINCT batch_id, linha, cliente, anomes, extraido_em FROM investor_months)
SELECT batch_id, linha, cliente, anomes, extraido_em,
       CASE WHEN cliente IS NULL OR cliente = '' THEN 'cliente_ausente' ELSE 'anomes_invalido' END AS motivo
FROM delivered
WHERE cliente IS NULL OR cliente = '' OR NOT (anomes BETWEEN 100000 AND 999999 AND anomes % 100 BETWEEN 1 AND 12)"""

EXTRACT_RECONCILIATION_SQL = """
WITH delivered AS (SELECT DISTINCT batch_id, linha, cliente, anomes FROM investor_months),
counts AS (
    SELECT batch_id, count(*) AS rec,
           count(*) FILTER (WHERE cliente IS NOT NULL AND cliente <> '' AND anomes BETWEEN 100000 AND 999999
                                  AND anomes % 100 BETWEEN 1 AND 12) AS val
    FROM delivered GROUP BY batch_id)
SELECT b.batch_id, b.carregado_em, b.arquivo, b.anomes_ref, b.codificacao, b.linhas_declaradas,
       CAST(coalesce(c.rec, 0) AS BIGINT) AS linhas_recebidas, CAST(coalesce(c.val, 0) AS BIGINT) AS linhas_validas,
       CAST(coalesce(c.rec, 0) - coalesce(c.val, 0) AS BIGINT) AS linhas_rejeitadas,
       coalesce(c.rec, 0) = b.linhas_declaradas AS confere
FROM extract_batches b LEFT JOIN counts c ON b.batch_id = c.batch_id"""

LATE_ARRIVALS_SQL = "WITH " + VALID_ROWS_CTE + """,
refs AS (SELECT DISTINCT batch_id, anomes_ref FROM extract_batches),
r AS (SELECT v.anomes, v.cliente, f.anomes_ref,
             (f.anomes_ref // 100) * 12 + f.anomes_ref % 100 - ((v.anomes // 100) * 12 + v.anomes % 100) AS delay
      FROM valid v LEFT JOIN refs f ON v.batch_id = f.batch_id),
pc AS (SELECT anomes, cliente, count(*) AS total, count(*) FILTER (WHERE anomes_ref = anomes) AS on_time,
              count(*) FILTER (WHERE anomes_ref > anomes) AS late, max(delay) FILTER (WHERE anomes_ref > anomes) AS d
       FROM r GROUP BY anomes, cliente)
SELECT anomes, CAST(sum(on_time) AS BIGINT) AS linhas_no_prazo, CAST(sum(late) AS BIGINT) AS linhas_atrasadas,
       CAST(count(*) FILTER (WHERE late = total) AS BIGINT) AS clientes_so_atrasados,
       CAST(coalesce(max(d), 0) AS INTEGER) AS atraso_max_meses
FROM pc GROUP BY anomes"""

CORRECTIONS_REPORT_SQL = "WITH " + VALID_ROWS_CTE + f""",
k AS (SELECT cliente, anomes, count(*) AS copias, count(DISTINCT extraido_em) AS extracoes,
             count(DISTINCT ({", ".join(VALUE_COLUMNS)})) AS versions,
             (list(renda ORDER BY extraido_em, batch_id, linha))[1] AS renda_primeira,
             (list(renda ORDER BY extraido_em DESC, batch_id DESC, linha DESC))[1] AS renda_ultima
      FROM valid GROUP BY cliente, anomes)
SELECT cliente, anomes, CAST(copias AS BIGINT) AS copias, CAST(extracoes AS BIGINT) AS extracoes,
       versions > 1 AS difere, renda_primeira, renda_ultima
FROM k WHERE copias >= 2"""

DEDUPE_KEEP_FIRST_SQL = "WITH " + FIRST_ROWS_CTE + """
SELECT cliente, anomes, mes, batch_id, linha FROM first_rows"""

DEDUPE_DROP_ALL_SQL = "WITH " + VALID_ROWS_CTE + """
SELECT cliente, anomes, min(batch_id) AS batch_id, min(linha) AS linha FROM valid
GROUP BY cliente, anomes HAVING count(*) = 1"""

CLIENT_IDS_SQL = "WITH " + VALID_ROWS_CTE + """,
c AS (SELECT DISTINCT cliente FROM valid)
SELECT cliente, CAST(row_number() OVER (ORDER BY cliente COLLATE "C") - 1 AS BIGINT) AS id_cliente FROM c"""

PANEL_PROFILE_SQL = "WITH " + FIRST_ROWS_CTE + """,
pc AS (SELECT cliente, count(*) AS c FROM first_rows GROUP BY cliente),
pp AS (SELECT anomes, count(*) AS c FROM first_rows GROUP BY anomes)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM first_rows) AS linhas,
       (SELECT CAST(count(*) AS BIGINT) FROM pc) AS clientes, (SELECT CAST(count(*) AS BIGINT) FROM pp) AS periodos,
       (SELECT min(anomes) FROM pp) AS primeiro, (SELECT max(anomes) FROM pp) AS ultimo,
       (SELECT avg(c) FROM pc) AS media_por_cliente, (SELECT CAST(min(c) AS BIGINT) FROM pc) AS min_por_cliente,
       (SELECT CAST(max(c) AS BIGINT) FROM pc) AS max_por_cliente,
       (SELECT avg(c) FROM pp) AS media_por_periodo, (SELECT CAST(min(c) AS BIGINT) FROM pp) AS min_por_periodo,
       (SELECT CAST(max(c) AS BIGINT) FROM pp) AS max_por_periodo, TRUE AS chave_unica"""

ATTRIBUTE_CHANGES_SQL = "WITH " + FIRST_ROWS_CTE + """,
l AS (SELECT cliente, anomes, 'SEXO' AS atributo, SEXO AS valor FROM first_rows
      UNION ALL SELECT cliente, anomes, 'DT_NASCIMENTO', CAST(DT_NASCIMENTO AS VARCHAR) FROM first_rows
      UNION ALL SELECT cliente, anomes, 'UF_CADASTRO', UF_CADASTRO FROM first_rows)
SELECT cliente, atributo, CAST(count(DISTINCT valor) AS BIGINT) AS valores, min(anomes) AS primeiro_mes,
       max(anomes) AS ultimo_mes
FROM l WHERE valor IS NOT NULL GROUP BY cliente, atributo HAVING count(DISTINCT valor) >= 2"""

PANEL_GAPS_SQL = "WITH " + FIRST_ROWS_CTE + """,
m AS (SELECT cliente, (anomes // 100) * 12 + anomes % 100 - 1 AS k FROM first_rows),
span AS (SELECT cliente, min(k) AS lo, max(k) AS hi FROM m GROUP BY cliente),
grid AS (SELECT s.cliente, g.k FROM span s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS k) g)
SELECT g.cliente, CAST((g.k // 12) * 100 + g.k % 12 + 1 AS INTEGER) AS anomes,
       CAST((SELECT count(*) FROM m WHERE m.cliente = g.cliente AND m.k < g.k) AS BIGINT) AS meses_antes
FROM grid g ANTI JOIN m ON g.cliente = m.cliente AND g.k = m.k"""

OCCUPATION_GROUPS_SQL = "WITH " + VALID_ROWS_CTE + "," + OCCUPATION_CTE + """,
t AS (SELECT DS_OCUPACAO, count(*) AS linhas FROM valid GROUP BY DS_OCUPACAO)
SELECT t.DS_OCUPACAO, coalesce(o.grupo, 'Outros') AS grupo, o.regra, CAST(t.linhas AS BIGINT) AS linhas
FROM t LEFT JOIN occ o ON t.DS_OCUPACAO = o.DS_OCUPACAO"""

CODE_RECODES_SQL = "WITH " + VALID_ROWS_CTE + """,
l AS (SELECT 'EST_CIVIL' AS variavel, EST_CIVIL AS codigo FROM valid
      UNION ALL SELECT 'ESCOLAR', ESCOLAR FROM valid UNION ALL SELECT 'CD_PRFL_API', CD_PRFL_API FROM valid)
SELECT variavel, codigo,
       CASE variavel
         WHEN 'EST_CIVIL' THEN CASE WHEN codigo = 1 THEN 'solteiro' WHEN codigo IN (2, 3, 4, 8, 9, 11, 12) THEN 'casado'
                                    WHEN codigo = 5 THEN 'viuvo' WHEN codigo IN (6, 7) THEN 'separado'
                                    ELSE 'nao_informado' END
         WHEN 'ESCOLAR' THEN CASE WHEN codigo = 0 THEN 'missing' WHEN codigo IN (1, 2) THEN 'baixa'
                                  WHEN codigo IN (3, 4, 9) THEN 'media' WHEN codigo BETWEEN 5 AND 8 THEN 'alta'
                                  ELSE 'nao_informado' END
         ELSE CASE WHEN codigo = 1 THEN 'conservador' WHEN codigo = 2 THEN 'moderado' WHEN codigo = 3 THEN 'arrojado'
                   WHEN codigo = 4 THEN 'agressivo' WHEN codigo IN (0, 5) OR codigo IS NULL THEN 'nao_resp' END
       END AS grupo,
       CAST(count(*) AS BIGINT) AS linhas
FROM l GROUP BY variavel, codigo"""

_LATEST_CTE = VALID_ROWS_CTE + """,
latest AS (SELECT * FROM valid
           QUALIFY row_number() OVER (PARTITION BY cliente, anomes ORDER BY extraido_em DESC, linha ASC) = 1)"""

LATEST_POSITIONS_UPSERT_SQL = "WITH " + _LATEST_CTE + f"""
SELECT {", ".join(LATEST_COLUMNS)} FROM latest"""
