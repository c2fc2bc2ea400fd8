"""The study's regression catalogue: fits, diagnostics and report tables.

Models come from the ``model_terms`` table (one row per model and term, in
order, with the estimator and an optional income restriction); the outcome
is always ``ln_diver_w``.  Each distinct sample (complete on the model's
variables, restricted if the model says so) costs one shuffle by client to
build its per-client moments; every fit and diagnostic of the models on that
sample reuses them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.columns import ident, quote
from panelspark.functions.distributions import chi2_sf, student_t_two_sided
from panelspark.operators.regression.estimators import (REDUNDANT_TOL, Fit, few_clusters, hausman, poolability, pooled_ols,
                                                        pooled_ols_with_constant, random_effects, screen, within_ols)
from panelspark.operators.regression.entity_rows import poisson_within, two_way_ols
from panelspark.operators.regression.inflation import variance_inflation as inflation
from panelspark.operators.regression.moments import EntityMoments, complete_sample
from panelspark.plans import config as C
from panelspark.plans.panel import ANALYSIS, STATA, build_panel
from panelspark.session import cut_lineage, rows_frame, select_sql
from panelspark.sources.tables import Tables


CONSTANT = "_cons"


@dataclass(frozen=True)
class ModelSpec:
    name: str
    terms: tuple[str, ...]
    estimator: str            # pooled, within or random
    min_income: float | None  # sample restriction renda > min_income


def read_catalogue(model_terms: DataFrame) -> dict[str, ModelSpec]:
    """Model specifications from the term table (written by hand, read whole)."""
    rows = model_terms.select("modelo", "posicao", "termo", "estimador", "renda_minima").distinct().collect()
    by_model: dict[str, list] = {}
    for r in rows:
        by_model.setdefault(r["modelo"], []).append(r)
    specs = {}
    for name, items in by_model.items():
        items.sort(key=lambda r: r["posicao"])
        specs[name] = ModelSpec(name, tuple(r["termo"] for r in items), items[0]["estimador"],
                                items[0]["renda_minima"])
    return specs


def sample_of(panel: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows complete on the outcome and terms; income strictly above the
    model's minimum when it has one."""
    extra = None
    if spec.min_income is not None:
        extra = f"renda > {quote(float(spec.min_income))} AND NOT isnan(renda)"
    return complete_sample(panel, [C.OUTCOME, *spec.terms], extra)


class ModelSet:
    """Fits of several catalogue models over one panel, sharing per-client
    moments between models with identical samples."""

    def __init__(self, panel: DataFrame, specs: dict[str, ModelSpec], names: list[str] | None = None):
        self.panel = panel
        self.specs = {k: v for k, v in specs.items() if names is None or k in names}
        self._moments: dict[tuple, tuple[DataFrame, EntityMoments]] = {}
        self._centers: dict[str, float] | None = None

    def centers(self) -> dict[str, float]:
        """Means over the whole panel of every catalogue variable, one pass
        shared by all samples as the shift of their cross-products."""
        if self._centers is None:
            names = sorted({C.OUTCOME} | {t for s in self.specs.values() for t in s.terms} & set(self.panel.columns))
            row = select_sql(self.panel, [f"avg(CAST({ident(v)} AS DOUBLE)) AS {ident(v)}" for v in names]).collect()[0]
            self._centers = {v: row[v] for v in names}
        return self._centers

    def moments(self, spec: ModelSpec) -> tuple[DataFrame, EntityMoments]:
        key = (frozenset(spec.terms), spec.min_income)
        if key not in self._moments:
            sample = sample_of(self.panel, spec)
            terms = sorted(set(spec.terms))
            self._moments[key] = (sample, EntityMoments(sample, C.OUTCOME, terms, C.ENTITY, centers=self.centers()))
        return self._moments[key]

    def term_index(self, spec: ModelSpec) -> list[int]:
        _, mom = self.moments(spec)
        return [mom.vars.index(t) for t in spec.terms]

    def fit(self, name: str, cov: str | None = None) -> Fit:
        """Fit a model by its catalogue estimator; pooled uses HC1 errors,
        within and random effects client-clustered errors, unless ``cov``
        says ``classical``."""
        spec = self.specs[name]
        sample, mom = self.moments(spec)
        idx = self.term_index(spec)
        if spec.estimator == "pooled":
            return pooled_ols(sample, mom, idx, cov or "robust")
        if spec.estimator == "random":
            return random_effects(mom, idx, cov or "clustered")
        return within_ols(mom, idx, cov or "clustered")

    def random_effects_with_constant(self, name: str) -> Fit:
        """Random effects with an intercept, the first term ``_cons``, and
        classical errors."""
        spec = self.specs[name]
        sample = sample_of(self.panel, spec).withColumn(CONSTANT, F.lit(1.0))
        terms = [CONSTANT, *spec.terms]
        mom = EntityMoments(sample, C.OUTCOME, terms, C.ENTITY, centers=self.centers() | {CONSTANT: 0.0})
        return random_effects(mom, list(range(1, len(terms) + 1)), "classical", constant=True)

    def stata_fit(self, name: str) -> Fit:
        """Fit as the Stata preset reports it: base models with classical errors
        and a constant where they have one, hypothesis models clustered."""
        spec = self.specs[name]
        if spec.estimator == "pooled":
            return pooled_ols_with_constant(self.moments(spec)[1], self.term_index(spec))
        if spec.estimator == "random":
            return self.random_effects_with_constant(name)
        return self.fit(name, cov="classical") if name == "fe" else few_clusters(self.fit(name))

    def screen(self, name: str) -> list[str]:
        spec = self.specs[name]
        _, mom = self.moments(spec)
        return screen(mom, self.term_index(spec), within=spec.estimator == "within")


def analysis_models(spark: SparkSession, tables_dir: str) -> ModelSet:
    """The analysis panel, materialised once, with the model catalogue."""
    tables = Tables(spark, tables_dir)
    # The deduplicated feature rows inside the panel are already materialised;
    # each distinct model sample is one pass over them into its moments.
    panel = build_panel(tables, ANALYSIS, with_ids=False, occupations=False)
    return ModelSet(panel, read_catalogue(tables.model_terms), C.ANALYSIS_MODELS)


COEF_SCHEMA = ("termo string, posicao int, estimate double, std_error double, t double, p double, "
               "ci_lower double, ci_upper double, n bigint")


def _coef_rows(fit: Fit, with_omitted: bool = False):
    out = []
    for r in fit.coefficients():
        row = [r["termo"], r["posicao"], r["estimate"], r["std_error"], r["t"], r["p"], r["ci_lower"], r["ci_upper"]]
        if with_omitted:
            row.append(r["omitido"])
        row.append(r["n"])
        out.append(tuple(row))
    return out


def coefficient_frame(spark: SparkSession, fit: Fit) -> DataFrame:
    return rows_frame(spark, _coef_rows(fit), COEF_SCHEMA)


def _normal_rows(fit: Fit) -> list[tuple]:
    """Term, position, estimate, error, z, p and interval by the standard normal."""
    width, rows = NormalDist().inv_cdf(0.975), []
    for r in fit.coefficients():
        b, se, z = r["estimate"], r["std_error"], r["t"]
        tests = (math.erfc(abs(z) / math.sqrt(2)), b - width * se, b + width * se) if se else (None, None, None)
        rows.append((r["termo"], r["posicao"], b, se, z, *tests))
    return rows


# Query entry points -------------------------------------------------------------

def pooled_ols_robust(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficient_frame(spark, analysis_models(spark, tables_dir).fit("pooled"))


def fixed_effects_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficient_frame(spark, analysis_models(spark, tables_dir).fit("fe"))


def fixed_effects_classical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coefficient_frame(spark, analysis_models(spark, tables_dir).fit("fe", cov="classical"))


def two_way_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 'fe' model with a constant for each month beside those of the clients,
    so that what moves the whole market isn't taken for an effect of the terms."""
    models = analysis_models(spark, tables_dir)
    spec = models.specs["fe"]
    return coefficient_frame(spark, two_way_ols(sample_of(models.panel, spec), C.OUTCOME, spec.terms, C.ENTITY, C.PERIOD))


def poisson_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The terms of the 'fe' model on the diversification share itself.

    Months without complex products count as they are; the log outcome needs a
    constant added to them, which the estimates depend on."""
    models = analysis_models(spark, tables_dir)
    spec = models.specs["fe"]
    fit = poisson_within(complete_sample(models.panel, spec.terms, "diver >= 0"), "diver", spec.terms, C.ENTITY, C.PERIOD)
    return rows_frame(spark, [(*r, fit.n, fit.entities) for r in _normal_rows(fit)],
                      "termo string, posicao int, estimate double, std_error double, z double, p double, ci_lower double, "
                      "ci_upper double, n bigint, clientes bigint")


def random_effects_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    fit = analysis_models(spark, tables_dir).fit("re")
    rows = [r + (fit.sigma_u, fit.sigma_e) for r in _coef_rows(fit)]
    return rows_frame(spark, rows, COEF_SCHEMA + ", sigma_u double, sigma_e double")


def random_effects_classical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-effects fit with an intercept and classical errors; tests and
    intervals come from the standard normal, as Stata reports them."""
    fit = analysis_models(spark, tables_dir).random_effects_with_constant("re")
    shared = (fit.n, fit.sigma_u, fit.sigma_e, fit.sigma_u**2 / (fit.sigma_u**2 + fit.sigma_e**2))
    rows = [(termo, posicao - 1, *rest, *shared) for termo, posicao, *rest in _normal_rows(fit)]
    return rows_frame(spark, rows, "termo string, posicao int, estimate double, std_error double, z double, p double, ci_lower double, "
                                   "ci_upper double, n bigint, sigma_u double, sigma_e double, rho double")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient table of the six analysis models, omitted terms flagged."""
    models = analysis_models(spark, tables_dir)
    rows = []
    for name in C.ANALYSIS_MODELS:
        fit = models.fit(name)
        rows += [(name,) + r for r in _coef_rows(fit, with_omitted=True)]
    schema = ("modelo string, termo string, posicao int, estimate double, std_error double, t double, p double, "
              "ci_lower double, ci_upper double, omitido boolean, n bigint")
    return rows_frame(spark, rows, schema)


def high_income_fixed_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hypothesis h3: within fit on client-months with income above the
    model's minimum (bounds winsorised on the whole panel first)."""
    fit = analysis_models(spark, tables_dir).fit("h3")
    schema = ("termo string, posicao int, estimate double, std_error double, t double, p double, "
              "ci_lower double, ci_upper double, omitido boolean, n bigint")
    return rows_frame(spark, _coef_rows(fit, with_omitted=True), schema)


def collinear_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = analysis_models(spark, tables_dir)
    rows = []
    for name in C.ANALYSIS_MODELS:
        spec = models.specs[name]
        for j, (term, status) in enumerate(zip(spec.terms, models.screen(name))):
            rows.append((name, term, j + 1, status))
    return rows_frame(spark, rows, "modelo string, termo string, posicao int, situacao string")


def fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = analysis_models(spark, tables_dir)
    rows = []
    for name in C.ANALYSIS_MODELS:
        f = models.fit(name)
        rows.append((name, f.n, f.entities, f.k, f.df_resid, f.r2, f.r2_within, f.r2_between, f.r2_overall, f.loglik))
    schema = ("modelo string, n bigint, clientes bigint, k int, df_resid bigint, r2 double, r2_within double, "
              "r2_between double, r2_overall double, loglik double")
    return rows_frame(spark, rows, schema)


def joint_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = analysis_models(spark, tables_dir)
    rows = []
    for name in C.ANALYSIS_MODELS:
        t = models.fit(name).joint_tests()
        rows.append((name, t["q"], t["f_classico"], t["p_classico"], t["f_robusto"], t["p_robusto"]))
    return rows_frame(spark, 
        rows, "modelo string, q int, f_classico double, p_classico double, f_robusto double, p_robusto double")


def poolability_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = analysis_models(spark, tables_dir)
    rows = []
    for name in C.ANALYSIS_MODELS:
        spec = models.specs[name]
        if spec.estimator != "within":
            continue
        fit = models.fit(name)
        _, mom = models.moments(spec)
        r = poolability(mom, fit)
        rows.append((name, r["f"], r["df1"], r["df2"], r["p"]))
    return rows_frame(spark, rows, "modelo string, f double, df1 bigint, df2 bigint, p double")


def hausman_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = analysis_models(spark, tables_dir)
    r = hausman(models.fit("fe"), models.fit("re"))
    return rows_frame(spark, [(r["stat"], r["df"], r["p"])], "stat double, df int, p double")


def pooled_ols_classical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled least squares with a constant ``_cons`` (last, position 0)."""
    models = analysis_models(spark, tables_dir)
    spec = models.specs["pooled"]
    _, mom = models.moments(spec)
    fit = pooled_ols_with_constant(mom, models.term_index(spec))
    rows = _coef_rows(fit)
    from panelspark.functions.distributions import student_t_ppf
    b, se = fit.intercept, fit.intercept_se
    crit = student_t_ppf(0.975, fit.df_resid)
    t = b / se if se else None
    rows.append(("_cons", 0, b, se, t, student_t_two_sided(t, fit.df_resid) if t is not None else None,
                 b - crit * se if se else None, b + crit * se if se else None, fit.n))
    return rows_frame(spark, rows, COEF_SCHEMA)


def inflation_rows(models: ModelSet, name: str) -> list[tuple]:
    """Variance inflation factors of a model's terms on its own sample."""
    spec = models.specs[name]
    return inflation(sample_of(models.panel, spec), spec.terms, models.centers(), REDUNDANT_TOL)


def variance_inflation_of(models: ModelSet) -> DataFrame:
    """Variance inflation factors of the pooled model and their mean."""
    return rows_frame(models.panel.sparkSession, inflation_rows(models, "pooled"), "termo string, vif double, inverso double")


def heteroskedasticity_of(models: ModelSet) -> DataFrame:
    """Breusch-Pagan / Cook-Weisberg test against the fitted values of the
    pooled model with a constant: one pass over the sample with the fitted
    coefficients as literals."""
    spec = models.specs["pooled"]
    sample, mom = models.moments(spec)
    fit = pooled_ols_with_constant(mom, models.term_index(spec))
    kept = [spec.terms[i] for i in fit.kept]
    yhat = quote(float(fit.intercept)) + "".join(
        f" + {quote(float(b))} * CAST({ident(t)} AS DOUBLE)" for b, t in zip(fit.beta, kept))
    scale = fit.ssr / fit.n
    scored = sample.selectExpr(f"({yhat}) AS yhat", f"CAST({ident(C.OUTCOME)} AS DOUBLE) AS y")
    g = f"((y - yhat) * (y - yhat) / {quote(scale)})"
    row = select_sql(scored, [f"regr_sxy({g}, yhat) AS sxy", "regr_sxx(" + g + ", yhat) AS sxx"]).collect()[0]
    ess = row["sxy"] ** 2 / row["sxx"] if row["sxx"] else None
    chi2 = ess / 2.0 if ess is not None else None
    return rows_frame(models.panel.sparkSession, [(chi2, 1, chi2_sf(chi2, 1) if chi2 is not None else None)],
                                 "chi2 double, df int, p double")


def random_effects_lm_of(models: ModelSet) -> DataFrame:
    """Breusch-Pagan LM test of a zero random-effect variance on the
    residuals of pooled least squares with a constant."""
    spec = models.specs["re"]
    _, mom = models.moments(spec)
    idx = models.term_index(spec)
    fit = pooled_ols_with_constant(mom, idx)
    cols = [idx[i] for i in fit.kept]
    sum_e2 = mom.entity_residual_sums(cols, fit.beta, fit.intercept)
    n = mom.n
    denom = 2.0 * (mom.sum_T2 - n)
    if denom <= 0 or fit.ssr <= 0:
        return rows_frame(models.panel.sparkSession, [(None, None)], "lm double, p double")
    lm = n * n / denom * (sum_e2 / fit.ssr - 1.0) ** 2
    return rows_frame(models.panel.sparkSession, [(lm, 0.5 * chi2_sf(lm, 1))], "lm double, p double")


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return variance_inflation_of(analysis_models(spark, tables_dir))


def variance_inflation_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variance inflation factors of every catalogue model, to show which regional
    terms collide. The panel is written once and each model reads its columns."""
    tables = Tables(spark, tables_dir)
    models = ModelSet(cut_lineage(build_panel(tables, ANALYSIS, with_ids=False)), read_catalogue(tables.model_terms))
    rows = [(name, *row) for name in sorted(models.specs) for row in inflation_rows(models, name)]
    return rows_frame(spark, rows, "modelo string, termo string, vif double, inverso double")


def heteroskedasticity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heteroskedasticity_of(analysis_models(spark, tables_dir))


def re_lm_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_effects_lm_of(analysis_models(spark, tables_dir))


def stata_models(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> ModelSet:
    """The Stata preset's panel, written once, with the model catalogue or the
    models in ``names``, which must not use occupation groups."""
    tables = Tables(spark, tables_dir)
    panel = cut_lineage(build_panel(tables, STATA, with_ids=False, occupations=names is None))
    return ModelSet(panel, read_catalogue(tables.model_terms), names)


def stata_base_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tests that follow the Stata preset's base models: variance inflation and
    heteroskedasticity of the pooled one, the random effect's variance, and the
    Hausman contrast, whose degrees of freedom are the rank of the difference of
    both classical covariances."""
    models = stata_models(spark, tables_dir, ["pooled", "fe", "re"])
    rows = [("vif", term, vif, None, None) for term, vif, _ in inflation_rows(models, "pooled")]
    het, lm = heteroskedasticity_of(models).first(), random_effects_lm_of(models).first()
    rows += [("hettest", "", het["chi2"], 1, het["p"]), ("xttest0", "", lm["lm"], 1, lm["p"])]
    contrast = hausman(models.stata_fit("fe"), models.stata_fit("re"))
    rank = contrast.get("rank", 0)
    p = None if contrast["stat"] is None else chi2_sf(contrast["stat"], rank) if contrast["stat"] > 0 else 1.0
    rows.append(("hausman", "", contrast["stat"], rank, p))
    return rows_frame(spark, rows, "teste string, termo string, estatistica double, gl int, p double")


def compare_fits(fits: dict[str, Fit]) -> tuple[list[tuple], str]:
    """Rows and schema of a table that aligns models by term: for each model the
    estimate (3 decimals), its error (2) and stars at 0.10, 0.05 and 0.01.

    Terms stand in order of first use, then the constant, then the R-squared, the
    degrees of freedom of its tests and the number of rows, in the estimate's
    column. A term that a model lacks or omits is null there.
    """
    cells: dict[str, dict[str, tuple]] = {}
    for name, fit in fits.items():
        for r in fit.coefficients():
            cells.setdefault(r["termo"], {})[name] = _rounded(r["estimate"], r["std_error"], r["p"])
    constant = cells.pop(CONSTANT, {})
    for name, fit in fits.items():
        if fit.intercept_se:
            p = student_t_two_sided(fit.intercept / fit.intercept_se, fit.df_resid)
            constant[name] = _rounded(fit.intercept, fit.intercept_se, p)
    cells[CONSTANT] = constant
    cells["r2"] = {name: (_round(fit.r2, 3), None, None) for name, fit in fits.items()}
    cells["gl"] = {name: (float(fit.df_resid if fit.df_t is None else fit.df_t), None, None) for name, fit in fits.items()}
    cells["n"] = {name: (float(fit.n), None, None) for name, fit in fits.items()}
    rows = [(i + 1, term, *[v for name in fits for v in found.get(name, (None, None, None))]) for i, (term, found) in enumerate(cells.items())]
    return rows, ", ".join(["posicao int, termo string", *[f"b_{m} double, se_{m} double, estrelas_{m} string" for m in fits]])


def _round(value: float | None, digits: int) -> float | None:
    return None if value is None else round(float(value), digits)


def _rounded(b: float | None, se: float | None, p: float | None) -> tuple:
    stars = None if p is None else "*" * sum(p < level for level in (0.10, 0.05, 0.01))
    return _round(b, 3), _round(se, 2), stars


def stata_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue model fitted on the Stata panel, side by side.

    Pooled least squares has a constant and classical errors, as have the base
    within and random-effects fits; the hypothesis models' errors are clustered by client.
    """
    models = stata_models(spark, tables_dir)
    order = [*["pooled", "fe", "re"], *sorted(set(models.specs) - {"pooled", "fe", "re"})]
    return rows_frame(spark, *compare_fits({m: models.stata_fit(m) for m in order if m in models.specs}))
