"""Do the findings of the base fixed-effects model hold under other choices?

Two checks of the catalogue's model ``fe``: its regional effects against all
other ways of assigning the indicators to the regions, and its coefficients
under each combination of the rules on which the two presets differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations, product

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import age_years, clamp, encode_binary, indicator, log_offset, nan_to_null, portfolio_share
from panelspark.functions.linalg import screen_terms, solve_sym
from panelspark.operators.quantiles import rank_winsor_ranks
from panelspark.operators.regression.estimators import ABSORB_TOL, REDUNDANT_TOL, Fit, within_ols
from panelspark.operators.regression.moments import EntityMoments, complete_sample
from panelspark.plans import config as C
from panelspark.plans.features import DELIVERY_ORDER, SOMA_COMPLEX, SOMA_TOTAL, region_dimension
from panelspark.plans.models import ModelSpec, analysis_models, read_catalogue
from panelspark.plans.panel import winsor_bounds
from panelspark.session import cut_lineage, rows_frame, select_sql
from panelspark.sources.extracts import valid_rows
from panelspark.sources.tables import Tables

SAME = 1e-9  # relative difference up to which two coefficients count as equal


def winsorise_levels(values: np.ndarray, counts: np.ndarray, limit: float = C.WINSOR_LIMIT) -> np.ndarray:
    """Rank-winsorise a column that has ``values[i]`` in ``counts[i]`` rows."""
    order = np.argsort(values, kind="stable")
    reached = np.cumsum(counts[order])
    if not len(values) or not reached[-1]:
        return values
    low, high = (values[order][np.searchsorted(reached, rank)] for rank in rank_winsor_ranks(int(reached[-1]), limit))
    return np.clip(values, low, high)


def refit(mom: EntityMoments, terms: Sequence[str], levels: dict[str, dict[str, float]]) -> dict[str, float]:
    """Within coefficients of the terms that the fit keeps.

    A term in ``levels`` isn't a variable of the sample: it is the sum of the given
    indicator variables, each times its level. Its cross-products follow from
    theirs, so other levels need no other pass over the rows.
    """
    mix = np.zeros((1 + len(terms), len(mom.vars)))
    mix[0, 0] = 1
    for j, term in enumerate(terms, 1):
        for name, level in levels.get(term, {term: 1.0}).items():
            mix[j, mom.vars.index(name)] = level
    w = mix @ mom.within @ mix.T
    size = mix**2 @ np.diag(mom.within)  # what rounding is measured against
    absorbed = [w[j, j] <= ABSORB_TOL * size[j] if t in levels else mom.range[mom.vars.index(t)] <= ABSORB_TOL * mom.scale[mom.vars.index(t)]
                for j, t in enumerate(terms, 1)]
    status = screen_terms(w[1:, 1:], absorbed, REDUNDANT_TOL)
    kept = [j for j, s in enumerate(status, 1) if s == "mantido"]
    return dict(zip([terms[j - 1] for j in kept], solve_sym(w[np.ix_(kept, kept)], w[kept, 0]))) if kept else {}


def region_permutation_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often other assignments of the indicators to regions give effects as strong.

    Regional terms vary only between a handful of regions, which errors clustered
    by client don't tell. So each region gets the indicators of one region in every
    possible way, the logs are winsorised anew and the model is fitted again.
    ``p`` is the share of assignments, the actual one included, whose coefficient is
    at least as far from zero. The rows are read once, for one indicator per
    region; all fits come from the cross-products of these.
    """
    models = analysis_models(spark, tables_dir)
    terms = models.specs["fe"].terms
    regional = {f"{log}_w": source for log, source in C.REGIONAL_LOGS.items() if f"{log}_w" in terms}
    regions = Tables(spark, tables_dir).region_indicators.orderBy("regiao_codigo").collect()
    flags = {f"_em_{r.regiao_codigo}": r.regiao_codigo for r in regions}
    others = [t for t in terms if t not in regional]
    rows = {r.regiao_codigo: r.n for r in select_sql(models.panel, ["regiao_codigo", "count(1) AS n"], group_by=["regiao_codigo"]).collect()}
    counts = np.array([rows.pop(code, 0) for code in flags.values()] + [0])
    counts[-1] = sum(rows.values())  # in no known region, where every log is 0
    sample = complete_sample(models.panel, [C.OUTCOME, *others]).selectExpr(
        C.ENTITY, C.OUTCOME, *others, *[f"{indicator(f'regiao_codigo = {code}')} AS {flag}" for flag, code in flags.items()])
    mom = EntityMoments(sample, C.OUTCOME, [*others, *flags], C.ENTITY, centers=models.centers())
    logs = {t: np.log([1.0 if r[source] is None else r[source] for r in regions]) for t, source in regional.items()}

    def fit(given: Sequence[int]) -> dict[str, float]:
        levels = {t: winsorise_levels(np.append(v[list(given)], 0.0), counts) for t, v in logs.items()}
        return refit(mom, terms, {t: dict(zip(flags, v)) for t, v in levels.items()})

    fits = [fit(given) for given in permutations(range(len(regions)))]  # the first is the actual assignment
    out = []
    for term in regional:
        actual, found = fits[0].get(term), np.array([f[term] for f in fits if term in f])
        p = None if actual is None else np.mean(np.abs(found) >= abs(actual) * (1 - SAME))
        out.append((term, actual, len(found), *((found.min(), found.max()) if len(found) else (None, None)), p))
    return rows_frame(spark, out, "termo string, estimate double, permutacoes int, menor double, maior double, p double")


# What the presets disagree on, the analysis preset's choice first.
CHOICES = {"linhas": ("primeira", "unica"), "regras": ("nova", "original"), "renda": ("regional", "propria"),
           "ausentes": ("zero", "excluir"), "limites": ("posto", "percentil")}


def rows_for_all_choices(tables: Tables) -> DataFrame:
    """One row per client-month with each preset's version of every variable.

    A client-month that was delivered once is also its own first delivery, so one
    pick serves both rules; ``unica`` marks these. A client's rows are stored
    together: each fit adds them up by client, and so sends one row per client
    through its shuffle instead of one per client-month.
    """
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    joined = valid_rows(tables.investor_months).join(regions, F.col("UF_CADASTRO") == F.col("_uf"), "left")
    original = portfolio_share(SOMA_COMPLEX, SOMA_TOTAL, cap=None, positive_total=True)
    log = lambda value, offset=0.0: nan_to_null(log_offset(value, offset))
    columns = {
        "sexo_dummy": encode_binary("SEXO", "M", "F"),
        "idade_nova": age_years("DT_NASCIMENTO", C.AGE_AS_OF),
        "idade_original": age_years("DT_NASCIMENTO", C.AGE_AS_OF, truncate=False),
        "diver_nova": log(portfolio_share(SOMA_COMPLEX, SOMA_TOTAL), C.DIVER_LOG_OFFSET),
        "diver_original": log(original, C.DIVER_LOG_OFFSET),
        "renda_regional": log("renda_regional"),
        "renda_propria": log("renda"),
        "idh": log("idh_regional"),
    }
    feats = joined.selectExpr(C.ENTITY, C.PERIOD, *DELIVERY_ORDER, *[f"{sql} AS {name}" for name, sql in columns.items()])
    picked = select_sql(feats, [C.ENTITY, f"min(struct({', '.join([*DELIVERY_ORDER, *columns])})) AS r",
                                "min(struct(batch_id, linha)) = max(struct(batch_id, linha)) AS unica"], group_by=[C.ENTITY, C.PERIOD])
    rows = picked.selectExpr(C.ENTITY, "unica", *[f"r.{c}" for c in columns])
    return cut_lineage(rows.repartition(C.ENTITY).sortWithinPartitions(C.ENTITY))


def fit_under(rows: DataFrame, spec: ModelSpec, linhas: str, regras: str, renda: str, ausentes: str, limites: str) -> Fit:
    """The within fit of a model under one combination of :data:`CHOICES`."""
    logs = ["ln_diver", "ln_renda", "ln_IDH"]
    fill = (lambda c: f"coalesce({c}, 0D)") if ausentes == "zero" else (lambda c: c)
    chosen = (rows.where("unica") if linhas == "unica" else rows).selectExpr(
        C.ENTITY, "sexo_dummy", f"idade_{regras} AS idade_int", f"diver_{regras} AS ln_diver",
        f"{fill(f'renda_{renda}')} AS ln_renda", f"{fill('idh')} AS ln_IDH")
    if ausentes == "excluir":
        chosen = complete_sample(chosen, logs)
    bounds = winsor_bounds(chosen, logs, "rank" if limites == "posto" else "percentile")
    clamped = chosen.selectExpr("*", *[f"{clamp(b['variavel'], b['inferior'], b['superior'])} AS {b['variavel']}_w" for b in bounds])
    mom = EntityMoments(complete_sample(clamped, [C.OUTCOME, *spec.terms]), C.OUTCOME, spec.terms, C.ENTITY)
    return within_ols(mom, list(range(1, len(spec.terms) + 1)))


def specification_curve(spark: SparkSession, tables_dir: str, at_once: int = 4) -> DataFrame:
    """Model ``fe`` under all combinations of the presets' rules, to tell findings
    that survive from those that hang on one choice.

    Deliveries are read and picked once. The fits don't depend on each other;
    ``at_once`` of them run at a time, so that small stages don't wait in line.
    """
    tables = Tables(spark, tables_dir)
    spec, rows = read_catalogue(tables.model_terms)["fe"], rows_for_all_choices(tables)
    combinations = list(product(*CHOICES.values()))
    with ThreadPoolExecutor(at_once) as pool:
        fits = list(pool.map(inheritable_thread_target(spark)(lambda choice: fit_under(rows, spec, *choice)), combinations))
    out = [(*choice, r["termo"], r["estimate"], r["std_error"], r["p"], r["n"]) for choice, fit in zip(combinations, fits) for r in fit.coefficients()]
    return rows_frame(spark, out, ", ".join(f"{c} string" for c in CHOICES) + ", termo string, estimate double, std_error double, p double, n bigint")
