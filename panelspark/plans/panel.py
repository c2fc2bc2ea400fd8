"""The model-ready client x month panel of the analysis and Stata presets.

Order of steps (it matters):

1. deduplicate client-months (keep the first delivery, or drop repeated ones);
2. row features (sex dummy, age, region code and covariates, shares, logs);
3. monthly log income growth from the client's previous row, and its
   client-year mean (windows by client over a deduplicated panel, so each
   window partition holds at most one row per month);
4. skewness of the standardised yearly growth per region and year, with the
   missing values filled from the region's later years (a small table of
   regions x years, broadcast back);
5. winsorising bounds of the five logs over the whole panel (exact order
   statistics), then clamping.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import clamp, ident, indicator, quote
from panelspark.functions.text import slug
from panelspark.operators.panel import (dense_ids, fill_from_later_years, group_mean, group_skewness,
                                        log_growth)
from panelspark.operators.quantiles import (RankTarget, distinct_screen, percentile_ranks, rank_winsor_ranks,
                                           values_at_ranks)
from panelspark.plans import config as C
from panelspark.plans.features import ANALYSIS_FEATURES_CTE, VALID_ROWS_CTE
from panelspark.plans.features import DELIVERY_ORDER
from panelspark.plans.features import (analysis_row_features, education_group, first_delivered, marital_group,
                                       occupation_group, occupation_rules, profile_group, region_dimension,
                                       single_delivery, stata_features_from_tables, stata_row_features, with_occupation_group)
from panelspark.session import bounded_broadcast, cut_lineage, select_sql
from panelspark.sources.extracts import valid_positions, valid_rows
from panelspark.sources.tables import Tables


@dataclass(frozen=True)
class PanelOptions:
    """Choices on which the analysis and Stata presets differ."""

    dedupe: str = "first"            # "first" keeps the first delivery, "drop_all" drops repeated client-months
    features: str = "analysis"       # whose rules the row features follow: "analysis" or "stata"
    winsor: str = "rank"             # "rank" (m+1, n-m order statistics) or "percentile" (1st / 99th)
    listwise_logs: bool = False      # drop rows with a missing log before winsorising
    id_base: int = 0                 # first client id


# Columns of the deduplicated feature rows that the panel keeps.
STAGED_COLUMNS = ["cliente", "anomes", "ano", "renda", "sexo_dummy", "idade_int", "regiao_codigo", "diver",
                  "complex", "estilo_investidor", "ln_diver", "ln_renda", "ln_ESC", "ln_IDH", "ln_PIB"]

ANALYSIS = PanelOptions()
STATA = PanelOptions(dedupe="drop_all", features="stata", winsor="percentile", listwise_logs=True, id_base=1)


def income_growth(rows: DataFrame) -> DataFrame:
    """``log_renda``, ``delta_y`` and the client-year mean ``delta_y_anual``."""
    grown = log_growth(rows, "renda", C.ENTITY, C.PERIOD)
    return group_mean(grown, [C.ENTITY, "ano"], "delta_y", "delta_y_anual")


def region_year_skew(growth: DataFrame) -> DataFrame:
    """Income-risk measure per region code and year."""
    return group_skewness(growth, ["regiao_codigo", "ano"], "delta_y_anual", C.SKEW_MIN_ROWS)


def skew_proxy(skew: DataFrame) -> DataFrame:
    """Missing skewness filled with the region's row-weighted mean over later years."""
    out = fill_from_later_years(skew, "regiao_codigo", "ano", "skew", "linhas", C.SKEW_FILL_AFTER_YEAR, "skew_proxy")
    return out.select("regiao_codigo", "ano", "skew", "skew_proxy")


def winsor_bounds(df: DataFrame, columns: list[str], method: str = "rank",
                  limit: float = C.WINSOR_LIMIT) -> list[dict]:
    """Exact winsorising bounds of each column over all of ``df``.

    ``rank``: the (m+1)-th and (n-m)-th smallest values, m = floor(limit n).
    ``percentile``: the 1st and 99th percentiles by the averaged empirical rule.
    """
    counts_row = select_sql(df, [f"count({ident(c)}) AS {ident(c)}" for c in columns]
                            + [f"{distinct_screen(ident(c))} AS {ident('u_' + c)}" for c in columns]
                            ).collect()[0]
    targets, counts, plan, distinct = [], [], [], []
    for c in columns:
        n = counts_row[c]
        if n == 0:
            plan.append((c, n, None))
            continue
        if method == "rank":
            lo, hi = rank_winsor_ranks(n, limit)
            ranks = [(lo, lo), (hi, hi)]
        else:
            p_lo, p_hi = round(limit * 100), round((1 - limit) * 100)
            ranks = [percentile_ranks(n, p_lo), percentile_ranks(n, p_hi)]
        plan.append((c, n, len(targets)))
        for a, b in ranks:
            x = f"CAST({ident(c)} AS DOUBLE)"
            targets += [RankTarget(x, a), RankTarget(x, b)]
            counts += [n, n]
            distinct += [counts_row["u_" + c]] * 2
    vals = values_at_ranks(df, targets, counts, distinct=distinct) if targets else []
    out = []
    for c, n, t in plan:
        if t is None:
            out.append({"variavel": c, "n": n, "inferior": None, "superior": None})
            continue
        lo = (vals[t] + vals[t + 1]) / 2.0
        hi = (vals[t + 2] + vals[t + 3]) / 2.0
        out.append({"variavel": c, "n": n, "inferior": lo, "superior": hi})
    return out


GROUP_COLUMNS = {
    "ec": ("EST_CIVIL", "estado_civil_grupo"),
    "esc": ("ESCOLAR", "escolaridade_grupo"),
    "perfil": ("CD_PRFL_API", "perfil_grupo"),
    "oc": ("DS_OCUPACAO", "grupo_ocupacao"),
}


def group_columns(rules: list[tuple[str, int, str]], occupation: str | None = None) -> list[str]:
    """SQL of the coded group of each recoded variable (computed once per row).

    ``occupation`` names a column that already holds the occupation group
    (``with_occupation_group``); otherwise the rows carry the occupation
    probe (``with_occupation_probe``) and the rules run on it."""
    occ = ident(occupation) if occupation else occupation_group('DS_OCUPACAO', rules, probed=True)[0]
    return [f"{marital_group()} AS estado_civil_grupo", f"{education_group()} AS escolaridade_grupo",
            f"{profile_group()} AS perfil_grupo", f"{occ} AS grupo_ocupacao"]


def group_dummies(rules: list[tuple[str, int, str]]):
    """Indicator columns of the coded groups: ``(name, variable, group, sql)``.

    The SQL compares the group columns of :func:`group_columns`; a null group
    marks no column.
    """
    levels = {
        "ec": sorted(set(C.MARITAL_GROUPS.values())) + [C.MARITAL_DEFAULT],
        "esc": sorted(set(C.EDUCATION_GROUPS.values())) + [C.EDUCATION_DEFAULT],
        "perfil": sorted(set(C.PROFILE_GROUPS.values())),
        "oc": sorted({r[2] for r in rules}) + [C.OTHER_OCCUPATION],
    }
    specs = []
    for prefix, (variable, group_col) in GROUP_COLUMNS.items():
        for level in levels[prefix] if prefix != "oc" or rules else []:
            specs.append((f"{prefix}_{slug(level)}", variable, level,
                          indicator(f"{group_col} = {quote(level)}")))
    return specs


def build_panel(tables: Tables, options: PanelOptions = ANALYSIS, write_to: str | None = None,
                with_ids: bool = True, occupations: bool = True) -> DataFrame:
    """The model-ready panel of a preset (one row per client-month).

    The deduplicated feature rows are materialised once; the skewness table
    and the winsorising bounds are small results computed from them.  With
    ``write_to`` the panel is also written there sorted by client and month.
    Without ``occupations`` the occupation groups are null and their indicator
    columns left out; neither the texts nor the rules are read.
    """
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rules = occupation_rules(tables.occupation_rules) if occupations else []
    # Row features are computed before the client-month pick, so the pick's
    # shuffle carries the narrow staged columns (coded groups instead of raw
    # codes, free text and the ten balances).
    stata = options.features == "stata"
    feats = (stata_row_features if stata else analysis_row_features)(valid_rows(tables.investor_months), regions)
    if occupations:
        feats = with_occupation_group(feats, rules, "_grupo_ocupacao", ignore_case=not stata)
    else:
        feats = feats.selectExpr("*", "CAST(NULL AS STRING) AS _grupo_ocupacao")
    feats = feats.selectExpr(*STAGED_COLUMNS, *group_columns(rules, "_grupo_ocupacao"), *DELIVERY_ORDER)
    rows = first_delivered(feats) if options.dedupe == "first" else single_delivery(feats)
    feats = rows.drop(*DELIVERY_ORDER)
    growth = cut_lineage(income_growth(feats))
    proxy = skew_proxy(region_year_skew(growth))
    base = growth
    if options.listwise_logs:
        base = growth.filter(" AND ".join(f"{c} IS NOT NULL" for c in C.LOG_VARIABLES))
    bounds = winsor_bounds(base, C.LOG_VARIABLES, options.winsor)
    panel = base.join(bounded_broadcast(proxy.select("regiao_codigo", "ano", "skew_proxy")),
                      ["regiao_codigo", "ano"], "left")
    if with_ids:
        panel = panel.join(dense_ids(base, C.ENTITY, "id_cliente", options.id_base), C.ENTITY, "left")
    derived = [f"{clamp(b['variavel'], b['inferior'], b['superior'])} AS {b['variavel']}_w" for b in bounds]
    derived += [f"{indicator(f'regiao_codigo = {code}')} AS {name}" for code, name in C.REGION_FLAGS.items()]
    panel = panel.selectExpr("*", *derived)
    panel = panel.selectExpr("*", *[f"{expr} AS {name}" for name, _variable, _level, expr in group_dummies(rules)])
    panel = panel.selectExpr("*", "complex * ln_renda_w AS complex_renda")
    if write_to:
        from panelspark.sources.files import write_parquet_table
        write_parquet_table(panel, write_to, sort_by=[C.ENTITY, C.PERIOD])
        panel = panel.sparkSession.read.parquet(write_to)
    return panel


PANEL_COLUMNS = [
    "cliente", "anomes", "id_cliente", "ano", "sexo_dummy", "idade_int", "complex", "regiao_codigo", "skew_proxy",
    "ln_diver_w", "ln_renda_w", "ln_ESC_w", "ln_IDH_w", "ln_PIB_w",
    "regiao_norte", "regiao_nordeste", "regiao_sul", "regiao_centro_oeste",
]


def analysis_base(tables: Tables) -> DataFrame:
    """Deduplicated analysis rows with their features and income growth."""
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rows = first_delivered(valid_rows(tables.investor_months))
    return income_growth(analysis_row_features(rows, regions))


# Query entry points ------------------------------------------------------------

def income_growth_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = analysis_base(Tables(spark, tables_dir))
    return base.select("cliente", "anomes", "ano", "log_renda", "delta_y", "delta_y_anual")


def region_year_skew_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    skew = region_year_skew(analysis_base(Tables(spark, tables_dir)))
    return skew.selectExpr("CAST(regiao_codigo AS INT) AS regiao_codigo", "CAST(ano AS INT) AS ano", "linhas",
                           "n_validos", "media", "sd", "skew")


def skew_proxy_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    proxy = skew_proxy(region_year_skew(analysis_base(Tables(spark, tables_dir))))
    return proxy.selectExpr("CAST(regiao_codigo AS INT) AS regiao_codigo", "CAST(ano AS INT) AS ano", "skew",
                            "skew_proxy")


def _bounds_frame(spark: SparkSession, bounds: list[dict]) -> DataFrame:
    rows = [(b["variavel"], int(b["n"]), b["inferior"], b["superior"]) for b in bounds]
    return spark.createDataFrame(rows, "variavel string, n bigint, inferior double, superior double")


def winsor_bounds_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    feats = cut_lineage(analysis_row_features(first_delivered(valid_rows(tables.investor_months)), regions))
    return _bounds_frame(spark, winsor_bounds(feats, C.LOG_VARIABLES, "rank"))


def winsor_bounds_percentile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile bounds of the analysis logs on the single-delivery rows."""
    tables = Tables(spark, tables_dir)
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    feats = cut_lineage(analysis_row_features(single_delivery(valid_rows(tables.investor_months)), regions))
    return _bounds_frame(spark, winsor_bounds(feats, C.LOG_VARIABLES, "percentile"))


def analysis_panel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis panel, written sorted by client and month and read back."""
    from panelspark.session import new_work_path

    panel = build_panel(Tables(spark, tables_dir), ANALYSIS, write_to=new_work_path(spark, "analysis_panel"), occupations=False)
    return panel.select(*PANEL_COLUMNS)


def stata_panel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Stata preset's panel: single-delivery client-months, individual
    log income, listwise deletion of missing logs, percentile winsorising."""
    panel = build_panel(Tables(spark, tables_dir), STATA, occupations=False)
    return panel.select(*PANEL_COLUMNS, "renda", "ln_renda", "estilo_investidor", "complex_renda")


def stata_row_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the Stata preset's panel starts from, before income risk and winsorising."""
    return stata_features_from_tables(Tables(spark, tables_dir))


def client_ids_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    positions = valid_positions(Tables(spark, tables_dir).investor_months)
    return dense_ids(positions.select(C.ENTITY), C.ENTITY, "id_cliente", 0)


def region_flag_totals_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from panelspark.operators.summaries import column_totals

    panel = build_panel(Tables(spark, tables_dir), ANALYSIS, occupations=False)
    return column_totals(panel.select(*PANEL_COLUMNS), r"^regiao_")



# Reference SQL (DuckDB): the panel chain stated step by step.

GROWTH_CTE = ANALYSIS_FEATURES_CTE + """,
g1 AS (SELECT *, CASE WHEN renda IS NOT NULL AND NOT isnan(renda) AND renda + 1 > 0 THEN ln(renda + 1) END AS log_renda
       FROM analysis_features),
g2 AS (SELECT *, log_renda - lag(log_renda) OVER (PARTITION BY cliente ORDER BY anomes) AS delta_y FROM g1),
growth AS (SELECT *, avg(delta_y) OVER (PARTITION BY cliente, ano) AS delta_y_anual FROM g2)"""

SKEW_CTE = GROWTH_CTE + """,
ry AS (SELECT regiao_codigo, ano, count(*) AS linhas, avg(delta_y_anual) AS media, stddev_samp(delta_y_anual) AS sd
       FROM growth GROUP BY regiao_codigo, ano),
zs AS (SELECT g.regiao_codigo, g.ano, (g.delta_y_anual - r.media) / r.sd AS z
       FROM growth g JOIN ry r ON g.regiao_codigo = r.regiao_codigo AND g.ano = r.ano
       WHERE r.sd > 0 AND g.delta_y_anual IS NOT NULL),
zm AS (SELECT regiao_codigo, ano, count(*) AS n, avg(z * z * z) AS m3 FROM zs GROUP BY regiao_codigo, ano),
skew AS (SELECT r.regiao_codigo, r.ano, r.linhas, coalesce(zm.n, 0) AS n_validos, r.media, r.sd,
                CASE WHEN coalesce(zm.n, 0) >= 30 THEN zm.m3 END AS skew
         FROM ry r LEFT JOIN zm ON r.regiao_codigo = zm.regiao_codigo AND r.ano = zm.ano),
fill AS (SELECT regiao_codigo, sum(skew * linhas) / sum(linhas) AS f FROM skew
         WHERE ano > 2021 AND skew IS NOT NULL GROUP BY regiao_codigo),
proxy AS (SELECT s.regiao_codigo, s.ano, s.skew, coalesce(s.skew, f.f) AS skew_proxy
          FROM skew s LEFT JOIN fill f ON s.regiao_codigo = f.regiao_codigo)"""


def _rank_bound_sql(source: str, var: str) -> str:
    return f"""(SELECT '{var}' AS variavel, any_value(n) AS n,
        max(v) FILTER (WHERE rk = floor(0.01 * n) + 1) AS inferior,
        max(v) FILTER (WHERE rk = n - floor(0.01 * n)) AS superior
     FROM (SELECT {var} AS v, row_number() OVER (ORDER BY {var}) AS rk, count(*) OVER () AS n
           FROM {source} WHERE {var} IS NOT NULL))"""


def _pct_bound_sql(source: str, var: str) -> str:
    def pct(p: int) -> str:
        whole = f"((n * {p}) % 100 = 0)"
        h = f"((n * {p}) // 100)"
        c = f"(((n * {p}) + 99) // 100)"
        return (f"CASE WHEN {whole} THEN (max(v) FILTER (WHERE rk = greatest({h}, 1)) + "
                f"max(v) FILTER (WHERE rk = least({h} + 1, n))) / 2 ELSE max(v) FILTER (WHERE rk = {c}) END")
    return f"""(SELECT '{var}' AS variavel, n, {pct(1)} AS inferior, {pct(99)} AS superior
     FROM (SELECT {var} AS v, row_number() OVER (ORDER BY {var}) AS rk, count(*) OVER () AS n
           FROM {source} WHERE {var} IS NOT NULL) GROUP BY n)"""


BOUNDS_CTE = SKEW_CTE + ",\nbounds AS (" + " UNION ALL ".join(
    _rank_bound_sql("growth", v) for v in C.LOG_VARIABLES) + ")"

INCOME_GROWTH_SQL = "WITH " + GROWTH_CTE + """
SELECT cliente, anomes, ano, log_renda, delta_y, delta_y_anual FROM growth"""

REGION_YEAR_SKEW_SQL = "WITH " + SKEW_CTE + """
SELECT CAST(regiao_codigo AS INTEGER) AS regiao_codigo, CAST(ano AS INTEGER) AS ano, CAST(linhas AS BIGINT) AS linhas,
       CAST(n_validos AS BIGINT) AS n_validos, media, sd, skew FROM skew"""

SKEW_PROXY_SQL = "WITH " + SKEW_CTE + """
SELECT CAST(regiao_codigo AS INTEGER) AS regiao_codigo, CAST(ano AS INTEGER) AS ano, skew, skew_proxy FROM proxy"""

WINSOR_BOUNDS_SQL = "WITH " + BOUNDS_CTE + """
SELECT variavel, CAST(n AS BIGINT) AS n, inferior, superior FROM bounds"""

WINSOR_BOUNDS_PERCENTILE_SQL = "WITH " + ANALYSIS_FEATURES_CTE.replace(
    "first_rows AS (\n    SELECT * FROM valid\n    QUALIFY row_number() OVER (PARTITION BY cliente, anomes ORDER BY extraido_em, batch_id, linha) = 1)",
    "first_rows AS (\n    SELECT * FROM valid\n    QUALIFY count(*) OVER (PARTITION BY cliente, anomes) = 1)") + """,
pb AS (""" + " UNION ALL ".join(_pct_bound_sql("analysis_features", v) for v in C.LOG_VARIABLES) + """)
SELECT variavel, CAST(n AS BIGINT) AS n, inferior, superior FROM pb"""


def _clamped(var: str) -> str:
    b = f"(SELECT inferior FROM bounds WHERE variavel = '{var}')"
    t = f"(SELECT superior FROM bounds WHERE variavel = '{var}')"
    return f"CASE WHEN g.{var} < {b} THEN {b} WHEN g.{var} > {t} THEN {t} ELSE g.{var} END AS {var}_w"


ANALYSIS_PANEL_SQL = "WITH " + BOUNDS_CTE + """,
ids AS (SELECT cliente, CAST(row_number() OVER (ORDER BY cliente COLLATE "C") - 1 AS BIGINT) AS id_cliente
        FROM (SELECT DISTINCT cliente FROM growth))
SELECT g.cliente, g.anomes, i.id_cliente, g.ano, g.sexo_dummy, g.idade_int, g.complex, g.regiao_codigo, p.skew_proxy,
       """ + ",\n       ".join(_clamped(v) for v in C.LOG_VARIABLES) + """,
       CASE WHEN g.regiao_codigo = 1 THEN 1 ELSE 0 END AS regiao_norte,
       CASE WHEN g.regiao_codigo = 2 THEN 1 ELSE 0 END AS regiao_nordeste,
       CASE WHEN g.regiao_codigo = 4 THEN 1 ELSE 0 END AS regiao_sul,
       CASE WHEN g.regiao_codigo = 5 THEN 1 ELSE 0 END AS regiao_centro_oeste
FROM growth g JOIN ids i ON g.cliente = i.cliente
LEFT JOIN proxy p ON g.regiao_codigo = p.regiao_codigo AND g.ano = p.ano"""

REGION_FLAG_TOTALS_SQL = "WITH p AS (" + ANALYSIS_PANEL_SQL + """)
SELECT 'regiao_codigo' AS coluna, CAST(sum(regiao_codigo) AS BIGINT) AS total FROM p
UNION ALL SELECT 'regiao_norte', CAST(sum(regiao_norte) AS BIGINT) FROM p
UNION ALL SELECT 'regiao_nordeste', CAST(sum(regiao_nordeste) AS BIGINT) FROM p
UNION ALL SELECT 'regiao_sul', CAST(sum(regiao_sul) AS BIGINT) FROM p
UNION ALL SELECT 'regiao_centro_oeste', CAST(sum(regiao_centro_oeste) AS BIGINT) FROM p"""

CLIENT_IDS_SQL = "WITH " + VALID_ROWS_CTE + """
SELECT cliente, CAST(row_number() OVER (ORDER BY cliente COLLATE "C") - 1 AS BIGINT) AS id_cliente
FROM (SELECT DISTINCT cliente FROM valid)"""
