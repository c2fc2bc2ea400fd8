"""Row-level features of the investor study.

Two presets derive features from the validated positions:

* the mart preset keeps every valid row (repeated client-months included)
  and adds region, income band, profile, occupation group, age and the
  diversification share;
* the analysis preset first keeps the first delivered row of each
  client-month, then adds the sex dummy, region code and indicators, the
  regional covariates and their logs.

Dimension tables (27 states, 5 regions, a few dozen occupation rules) are
fixed in size; they are broadcast behind a row-count check or turned into a
``CASE`` expression.  Each feature set is one projection of SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import (age_years, bucketize, encode_binary, ident, indicator, log_offset, nan_to_null,
                                          portfolio_share, quote, recode, row_total)
from panelspark.functions.text import classify_contains
from panelspark.operators.dedupe import drop_repeated, keep_first
from panelspark.plans import config as C
from panelspark.sources.extracts import valid_positions, valid_rows
from panelspark.sources.tables import Tables


def region_dimension(state_regions: DataFrame, region_indicators: DataFrame) -> DataFrame:
    """State code -> region code, name and the four regional covariates."""
    return state_regions.join(region_indicators, "regiao_codigo", "left").selectExpr(
        "uf AS _uf", "regiao_codigo", "regiao", "escolaridade_regiao", "renda_regional",
        "idh_regional", "pib_percapita_regional")


def occupation_rules(rules: DataFrame) -> list[tuple[str, int, str]]:
    """The occupation rules as ``(pattern, number, group)``.

    The rule table is written by hand and doesn't grow with the data; it is
    read whole to build the classification expression.
    """
    rows = rules.select("padrao", "regra", "grupo").collect()
    return [(r["padrao"], int(r["regra"]), r["grupo"]) for r in rows]


# Upper-cased occupation text that the rule tests read (see with_occupation_probe).
OCCUPATION_PROBE = "_ocupacao_maiuscula"


def with_occupation_probe(df: DataFrame, text: str = "DS_OCUPACAO") -> DataFrame:
    """``df`` plus its occupation text upper-cased, in a projection of its own.

    The rule tests read the probe many times, so the planner keeps it as a
    column computed once per row instead of inlining it into every test,
    which also keeps the generated code of the classifying projection small.
    """
    return df.selectExpr("*", f"upper({ident(text)}) AS {OCCUPATION_PROBE}")


def with_occupation_group(rows: DataFrame, rules: list[tuple[str, int, str]], name: str = "grupo_ocupacao",
                          ignore_case: bool = True) -> DataFrame:
    """``rows`` plus the occupation group of their ``DS_OCUPACAO`` as ``name``."""
    if not ignore_case:
        return rows.selectExpr("*", f"{classify_contains('DS_OCUPACAO', rules, C.OTHER_OCCUPATION, ignore_case=False)[0]} AS {ident(name)}")
    grupo, _ = occupation_group("DS_OCUPACAO", rules, probed=True)
    return with_occupation_probe(rows).selectExpr(*[ident(c) for c in rows.columns], f"{grupo} AS {ident(name)}")


def occupation_group(text: str, rules: list[tuple[str, int, str]], probed: bool = False) -> tuple[str, str]:
    """SQL of the ``(group, rule number)`` of an occupation text.

    With ``probed`` the rows carry the probe of :func:`with_occupation_probe`.
    """
    probe = ident(OCCUPATION_PROBE) if probed else None
    return classify_contains(text, rules, C.OTHER_OCCUPATION, ignore_case=True, probe=probe)


SOMA_COMPLEX = row_total(C.COMPLEX_HOLDINGS)
SOMA_TOTAL = row_total(C.ALL_HOLDINGS)


def share_columns() -> list[str]:
    """Holdings sums, diversification share (capped at 1) and complex flag."""
    return [
        f"{SOMA_COMPLEX} AS soma_complex",
        f"{SOMA_TOTAL} AS soma_total",
        f"{portfolio_share(SOMA_COMPLEX, SOMA_TOTAL, cap=1.0)} AS diver",
        f"{indicator(f'{SOMA_COMPLEX} > 0')} AS complex",
    ]


def profile_label(c: str = "CD_PRFL_API") -> str:
    return recode(c, C.PROFILE_LABELS, null_value=C.PROFILE_LABEL_NO_ANSWER)


def profile_group(c: str = "CD_PRFL_API") -> str:
    return recode(c, C.PROFILE_GROUPS, null_value=C.PROFILE_NO_ANSWER)


def marital_group(c: str = "EST_CIVIL") -> str:
    return recode(c, C.MARITAL_GROUPS, default=C.MARITAL_DEFAULT, null_value=C.MARITAL_DEFAULT)


def education_group(c: str = "ESCOLAR") -> str:
    return recode(c, C.EDUCATION_GROUPS, default=C.EDUCATION_DEFAULT, null_value=C.EDUCATION_DEFAULT)


def mart_row_features(positions: DataFrame, regions: DataFrame, rules: list[tuple[str, int, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Features the marts aggregate, one row per valid position row, and the
    columns to ``keep`` beside them.

    Most marts never read the occupation group; the planner then drops its
    expression."""
    grupo, _ = occupation_group("DS_OCUPACAO", rules, probed=True)
    rows = with_occupation_probe(positions.join(regions.select("_uf", "regiao"),
                                                F.col("UF_CADASTRO") == F.col("_uf"), "left"))
    return rows.selectExpr(
        "batch_id", "linha", "cliente", "mes", "ano", "UF_CADASTRO",
        f"coalesce(regiao, {quote(C.UNKNOWN_REGION)}) AS regiao",
        f"{nan_to_null('renda')} AS renda",
        f"{bucketize('renda', C.INCOME_EDGES, C.INCOME_BANDS)} AS faixa_renda",
        f"{profile_label()} AS perfil_grupo",
        f"{grupo} AS grupo_ocupacao",
        f"{age_years('DT_NASCIMENTO', C.AGE_AS_OF)} AS idade_int",
        *share_columns(), *keep,
    )


def mart_features_from_tables(tables: Tables) -> DataFrame:
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rules = occupation_rules(tables.occupation_rules)
    return mart_row_features(valid_positions(tables.investor_months), regions, rules)


# Delivery order of the rows of one client-month.
DELIVERY_ORDER = ["extraido_em", "batch_id", "linha"]


def first_delivered(positions: DataFrame) -> DataFrame:
    """The analysis panel's rows: the first delivered row of each client-month.

    Copies of one delivered row are identical, so ``positions`` may still
    hold them (see ``valid_rows``): the pick collapses them.
    """
    return keep_first(positions, [C.ENTITY, C.PERIOD], DELIVERY_ORDER)


def single_delivery(positions: DataFrame) -> DataFrame:
    """The Stata panel's rows: client-months carried by exactly one delivered
    row (copies of one row identifier count once)."""
    return drop_repeated(positions, [C.ENTITY, C.PERIOD], identity=["batch_id", "linha"])


def analysis_row_features(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Analysis features on deduplicated client-month rows.

    Keeps the source columns so later steps (income growth, profile dummies,
    income restriction) can use them.
    """
    joined = rows.join(regions.drop("regiao"), F.col("UF_CADASTRO") == F.col("_uf"), "left")
    logs = [f"{log_offset('diver', C.DIVER_LOG_OFFSET)} AS ln_diver"]
    logs += [f"{log_offset(source, fill=1.0)} AS {name}" for name, source in C.REGIONAL_LOGS.items()]
    out = joined.selectExpr(
        *rows.columns,
        f"{encode_binary('SEXO', 'M', 'F')} AS sexo_dummy",
        f"{age_years('DT_NASCIMENTO', C.AGE_AS_OF)} AS idade_int",
        "coalesce(regiao_codigo, 0) AS regiao_codigo",
        *share_columns(),
        f"{indicator(f'NM_TIP_CTRA = {quote(C.INVESTOR_STYLE)}')} AS estilo_investidor",
        "escolaridade_regiao", "renda_regional", "idh_regional", "pib_percapita_regional",
    )
    return out.selectExpr("*", *logs)


def stata_row_features(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Features by the rules of the Stata preset, beside the source columns.

    They differ from the analysis features in five points: income is the
    client's own, the diversification share has no cap and is 0 unless the total is
    positive, ages are rounded down, an unknown region is missing, and so is a log
    of anything that isn't positive.
    """
    joined = rows.join(regions.drop("regiao"), F.col("UF_CADASTRO") == F.col("_uf"), "left")
    out = joined.selectExpr(
        *rows.columns,
        f"{encode_binary('SEXO', 'M', 'F')} AS sexo_dummy",
        f"{age_years('DT_NASCIMENTO', C.AGE_AS_OF, truncate=False)} AS idade_int",
        "regiao_codigo",
        f"{portfolio_share(SOMA_COMPLEX, SOMA_TOTAL, cap=None, positive_total=True)} AS diver",
        f"{indicator(f'{SOMA_COMPLEX} > 0')} AS complex",
        f"{indicator(f'NM_TIP_CTRA = {quote(C.INVESTOR_STYLE)}')} AS estilo_investidor",
        *[c for c in C.REGIONAL_LOGS.values() if c != "renda_regional"],
    )
    logged = {"ln_diver": f"diver + {quote(C.DIVER_LOG_OFFSET)}", **C.REGIONAL_LOGS, "ln_renda": "renda"}
    return out.selectExpr("*", *[f"{nan_to_null(f'ln({source})')} AS {name}" for name, source in logged.items()])


STATA_FEATURE_COLUMNS = [
    "cliente", "anomes", "sexo_dummy", "idade_int", "regiao_codigo", "grupo_ocupacao", "estilo_investidor",
    "diver", "complex", "ln_diver", "ln_renda", "ln_ESC", "ln_IDH", "ln_PIB",
]


def stata_features_from_tables(tables: Tables) -> DataFrame:
    """The features and the case-sensitive occupation group of each client-month
    that was delivered once. Only the feature columns go through the pick's shuffle."""
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    feats = with_occupation_group(stata_row_features(valid_rows(tables.investor_months), regions),
                                  occupation_rules(tables.occupation_rules), ignore_case=False)
    return single_delivery(feats.select(*STATA_FEATURE_COLUMNS, "batch_id", "linha")).select(*STATA_FEATURE_COLUMNS)


ANALYSIS_FEATURE_COLUMNS = [
    "cliente", "anomes", "sexo_dummy", "idade_int", "regiao_codigo", "diver", "complex",
    "estilo_investidor", "escolaridade_regiao", "renda_regional", "idh_regional",
    "pib_percapita_regional", "ln_diver", "ln_renda", "ln_ESC", "ln_IDH", "ln_PIB",
]


def analysis_features_from_tables(tables: Tables) -> DataFrame:
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    return analysis_row_features(first_delivered(valid_rows(tables.investor_months)), regions)


# Reference SQL (DuckDB) of the shared row sets, used by the queries' own
# reference statements.  Each fragment is a list of common table expressions.

def _zero(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END)"


VALID_ROWS_CTE = """
delivered AS (
    SELECT * FROM investor_months
    QUALIFY row_number() OVER (PARTITION BY batch_id, linha ORDER BY extraido_em) = 1),
valid AS (
    SELECT *, make_date(CAST(anomes // 100 AS INTEGER), CAST(anomes % 100 AS INTEGER), 1) AS mes,
           CAST(anomes // 100 AS INTEGER) AS ano
    FROM delivered
    WHERE cliente IS NOT NULL AND cliente <> '' AND anomes BETWEEN 100000 AND 999999
      AND anomes % 100 BETWEEN 1 AND 12)"""

OCCUPATION_CTE = """
occ AS (
    SELECT t.DS_OCUPACAO, arg_max(r.grupo, r.regra) AS grupo, max(r.regra) AS regra
    FROM (SELECT DISTINCT DS_OCUPACAO FROM valid WHERE DS_OCUPACAO IS NOT NULL) t
    JOIN occupation_rules r ON contains(upper(t.DS_OCUPACAO), r.padrao)
    GROUP BY t.DS_OCUPACAO)"""

SHARES_SQL = (
    f"{' + '.join(_zero(c) for c in C.COMPLEX_HOLDINGS)} AS soma_complex, "
    f"{' + '.join(_zero(c) for c in C.ALL_HOLDINGS)} AS soma_total")

MART_FEATURES_CTE = VALID_ROWS_CTE + "," + OCCUPATION_CTE + f""",
shares AS (SELECT v.*, {SHARES_SQL} FROM valid v),
mart_features AS (
    SELECT s.batch_id, s.linha, s.cliente, s.mes, s.ano, s.UF_CADASTRO,
           coalesce(ri.regiao, 'Não Identificada') AS regiao,
           CASE WHEN isnan(s.renda) THEN NULL ELSE s.renda END AS renda,
           CASE WHEN isnan(s.renda) THEN NULL WHEN s.renda >= 0 AND s.renda < 20000 THEN 'Até 20k'
                WHEN s.renda >= 20000 THEN 'Acima de 20k' END AS faixa_renda,
           CASE WHEN s.CD_PRFL_API = 1 THEN 'Conservador' WHEN s.CD_PRFL_API = 2 THEN 'Moderado'
                WHEN s.CD_PRFL_API = 3 THEN 'Arrojado' WHEN s.CD_PRFL_API = 4 THEN 'Agressivo'
                WHEN s.CD_PRFL_API IN (0, 5) OR s.CD_PRFL_API IS NULL THEN 'Não Respondeu' END AS perfil_grupo,
           coalesce(o.grupo, 'Outros') AS grupo_ocupacao,
           CAST(trunc(date_diff('day', s.DT_NASCIMENTO, DATE '2025-01-01') / 365.25) AS INTEGER) AS idade_int,
           s.soma_complex, s.soma_total,
           least(coalesce(s.soma_complex / nullif(s.soma_total, 0), 0), 1) AS diver,
           CASE WHEN s.soma_complex > 0 THEN 1 ELSE 0 END AS complex
    FROM shares s
    LEFT JOIN state_regions sr ON s.UF_CADASTRO = sr.uf
    LEFT JOIN region_indicators ri ON sr.regiao_codigo = ri.regiao_codigo
    LEFT JOIN occ o ON s.DS_OCUPACAO = o.DS_OCUPACAO)"""

FIRST_ROWS_CTE = VALID_ROWS_CTE + """,
first_rows AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY cliente, anomes ORDER BY extraido_em, batch_id, linha) = 1)"""

ANALYSIS_FEATURES_CTE = FIRST_ROWS_CTE + f""",
fshares AS (SELECT f.*, {SHARES_SQL} FROM first_rows f),
analysis_features AS (
    SELECT s.*,
           CASE WHEN s.SEXO = 'M' THEN 1.0 WHEN s.SEXO = 'F' THEN 0.0 END AS sexo_dummy,
           CAST(trunc(date_diff('day', s.DT_NASCIMENTO, DATE '2025-01-01') / 365.25) AS INTEGER) AS idade_int,
           coalesce(sr.regiao_codigo, 0) AS regiao_codigo,
           least(coalesce(s.soma_complex / nullif(s.soma_total, 0), 0), 1) AS diver,
           CASE WHEN s.soma_complex > 0 THEN 1 ELSE 0 END AS complex,
           CASE WHEN s.NM_TIP_CTRA = 'ESTILO INVESTIDOR' THEN 1 ELSE 0 END AS estilo_investidor,
           ri.escolaridade_regiao, ri.renda_regional, ri.idh_regional, ri.pib_percapita_regional,
           CASE WHEN least(coalesce(s.soma_complex / nullif(s.soma_total, 0), 0), 1) + 0.01 > 0
                THEN ln(least(coalesce(s.soma_complex / nullif(s.soma_total, 0), 0), 1) + 0.01) END AS ln_diver,
           ln(coalesce(ri.renda_regional, 1)) AS ln_renda,
           ln(coalesce(ri.escolaridade_regiao, 1)) AS ln_ESC,
           ln(coalesce(ri.idh_regional, 1)) AS ln_IDH,
           ln(coalesce(ri.pib_percapita_regional, 1)) AS ln_PIB
    FROM fshares s
    LEFT JOIN state_regions sr ON s.UF_CADASTRO = sr.uf
    LEFT JOIN region_indicators ri ON sr.regiao_codigo = ri.regiao_codigo)"""

MART_ROW_FEATURES_SQL = "WITH " + MART_FEATURES_CTE + "\nSELECT * FROM mart_features"

ANALYSIS_ROW_FEATURES_SQL = "WITH " + ANALYSIS_FEATURES_CTE + """
SELECT cliente, anomes, sexo_dummy, idade_int, regiao_codigo, diver, complex, estilo_investidor,
       escolaridade_regiao, renda_regional, idh_regional, pib_percapita_regional,
       ln_diver, ln_renda, ln_ESC, ln_IDH, ln_PIB
FROM analysis_features"""

STATA_ROW_FEATURES_SQL = "WITH " + VALID_ROWS_CTE + f""",
occ AS (
    SELECT t.DS_OCUPACAO, arg_max(r.grupo, r.regra) AS grupo
    FROM (SELECT DISTINCT DS_OCUPACAO FROM valid) t JOIN occupation_rules r ON contains(t.DS_OCUPACAO, r.padrao)
    GROUP BY t.DS_OCUPACAO),
single AS (SELECT *, {SHARES_SQL} FROM valid QUALIFY count(*) OVER (PARTITION BY cliente, anomes) = 1),
f AS (
    SELECT s.*, sr.regiao_codigo, coalesce(o.grupo, 'Outros') AS grupo_ocupacao, escolaridade_regiao, idh_regional, pib_percapita_regional,
           CASE WHEN soma_total > 0 THEN soma_complex / soma_total ELSE 0 END AS diver
    FROM single s LEFT JOIN state_regions sr ON s.UF_CADASTRO = sr.uf LEFT JOIN region_indicators USING (regiao_codigo)
    LEFT JOIN occ o ON s.DS_OCUPACAO = o.DS_OCUPACAO)
SELECT cliente, anomes, CASE SEXO WHEN 'M' THEN 1.0::DOUBLE WHEN 'F' THEN 0.0::DOUBLE END AS sexo_dummy,
       CAST(floor(date_diff('day', DT_NASCIMENTO, DATE '2025-01-01') / 365.25) AS INTEGER) AS idade_int, regiao_codigo, grupo_ocupacao,
       CASE WHEN NM_TIP_CTRA = 'ESTILO INVESTIDOR' THEN 1 ELSE 0 END AS estilo_investidor, diver,
       CASE WHEN soma_complex > 0 THEN 1 ELSE 0 END AS complex,
       CASE WHEN diver + 0.01 > 0 THEN ln(diver + 0.01) END AS ln_diver,
       CASE WHEN renda > 0 AND NOT isnan(renda) THEN ln(renda) END AS ln_renda,
       CASE WHEN escolaridade_regiao > 0 THEN ln(escolaridade_regiao) END AS ln_ESC,
       CASE WHEN idh_regional > 0 THEN ln(idh_regional) END AS ln_IDH,
       CASE WHEN pib_percapita_regional > 0 THEN ln(pib_percapita_regional) END AS ln_PIB
FROM f"""
