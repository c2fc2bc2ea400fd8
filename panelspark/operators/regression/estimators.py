"""Pooled, within (fixed-effects) and random-effects (Swamy-Arora) estimators.

All estimators read the per-entity moments of :class:`EntityMoments`; only
k x k matrices come back to the driver, where the coefficients are solved.
Terms that the entity effect absorbs, or that earlier terms span, are
omitted and reported.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import DataFrame

from panelspark.functions.columns import ident, quote
from panelspark.functions.distributions import f_sf, student_t_ppf, student_t_two_sided
from panelspark.functions.linalg import inverse_sym, quadratic_ssr, screen_terms, solve_sym
from panelspark.operators.regression.moments import EntityMoments
from panelspark.session import select_sql

ABSORB_TOL = 1e-12
REDUNDANT_TOL = 1e-8


@dataclass
class Fit:
    """A fitted linear panel model."""

    estimator: str
    terms: list[str]
    status: list[str]
    kept: list[int]
    beta: np.ndarray
    cov: np.ndarray
    n: int
    entities: int
    df_resid: int
    ssr: float
    tss: float
    r2: float | None
    r2_within: float | None
    r2_between: float | None
    r2_overall: float | None
    cov_type: str
    intercept: float | None = None
    intercept_se: float | None = None
    df_t: int | None = None  # degrees of freedom of t tests, if not the residual ones
    sigma_u: float | None = None
    sigma_e: float | None = None
    extra: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.kept)

    @property
    def loglik(self) -> float | None:
        if self.n == 0 or self.ssr <= 0:
            return None
        return -self.n / 2.0 * (math.log(2 * math.pi) + math.log(self.ssr / self.n) + 1.0)

    def coefficients(self, level: float = 0.95) -> list[dict]:
        """One record per term: estimate, se, t, two-sided p and interval
        (Student t with ``df_t`` or the residual degrees of freedom)."""
        df = self.df_resid if self.df_t is None else self.df_t
        crit = student_t_ppf(0.5 + level / 2.0, df) if df > 0 else float("nan")
        out = []
        pos = {j: i for i, j in enumerate(self.kept)}
        for j, term in enumerate(self.terms):
            rec = {"termo": term, "posicao": j + 1, "estimate": None, "std_error": None, "t": None, "p": None,
                   "ci_lower": None, "ci_upper": None, "omitido": j not in pos, "n": self.n}
            if j in pos:
                i = pos[j]
                b = float(self.beta[i])
                var = float(self.cov[i, i])
                se = math.sqrt(var) if var > 0 else None
                rec["estimate"] = b
                rec["std_error"] = se
                if se:
                    t = b / se
                    rec.update(t=t, p=student_t_two_sided(t, df) if df > 0 else None,
                               ci_lower=b - crit * se, ci_upper=b + crit * se)
            out.append(rec)
        return out

    def joint_tests(self) -> dict:
        """Classical F from the fall in SSR and robust Wald F = b'V^-1 b / q."""
        q, df = self.k, self.df_resid
        rec = {"q": q, "f_classico": None, "p_classico": None, "f_robusto": None, "p_robusto": None}
        if q == 0 or df <= 0 or self.ssr <= 0:
            return rec
        f_c = ((self.tss - self.ssr) / q) / (self.ssr / df)
        rec.update(f_classico=f_c, p_classico=f_sf(f_c, q, df))
        try:
            wald = float(self.beta @ np.linalg.solve(self.cov, self.beta)) / q
            rec.update(f_robusto=wald, p_robusto=f_sf(wald, q, df))
        except np.linalg.LinAlgError:
            pass
        return rec


def _r2(ssr: float, tss: float) -> float | None:
    return 1.0 - ssr / tss if tss > 0 else None


def _select(mat: np.ndarray, idx: list[int]) -> np.ndarray:
    return mat[np.ix_(idx, idx)]


def _fit_stats(mom: EntityMoments, cols: list[int], beta: np.ndarray):
    """Within, between and overall R-squared of ``beta`` (uncentred sums)."""
    def r2_of(mat):
        ssr = quadratic_ssr(mat[0, 0], mat[0, cols], _select(mat, cols), beta)
        return _r2(ssr, mat[0, 0])
    return r2_of(mom.within), r2_of(mom.between), r2_of(mom.raw)


def screen(mom: EntityMoments, term_idx: list[int], within: bool) -> list[str]:
    """Status of each term: absorbed by the entity effect (within only),
    redundant given earlier kept terms, or kept."""
    mat = mom.within if within else mom.raw
    q = _select(mat, term_idx)
    absorbed = None
    if within:
        absorbed = [mom.range[a] <= ABSORB_TOL * mom.scale[a] for a in term_idx]

    def exact(j: int, basis: list[int], coef: np.ndarray) -> float:
        return mom.residual_share(term_idx[j], [term_idx[b] for b in basis], coef, within)

    return screen_terms(q, absorbed, REDUNDANT_TOL, exact)


def pooled_ols(sample: DataFrame, mom: EntityMoments, term_idx: list[int], cov: str = "robust") -> Fit:
    """Least squares without a constant; ``cov`` is ``robust`` (HC1) or ``classical``."""
    terms = [mom.vars[a] for a in term_idx]
    status = screen(mom, term_idx, within=False)
    kept_local = [i for i, s in enumerate(status) if s == "mantido"]
    cols = [term_idx[i] for i in kept_local]
    xx = _select(mom.raw, cols)
    xy = mom.raw[0, cols]
    beta = solve_sym(xx, xy)
    n, k = mom.n, len(cols)
    ssr = quadratic_ssr(mom.raw[0, 0], xy, xx, beta)
    inv = inverse_sym(xx)
    if cov == "robust":
        xv = {a: f"CAST({ident(mom.vars[a])} AS DOUBLE)" for a in [0] + cols}
        resid = xv[0] + "".join(f" - {quote(float(beta[j]))} * {xv[a]}" for j, a in enumerate(cols))
        scored = sample.selectExpr(f"({resid}) * ({resid}) AS _e2", *[f"{xv[a]} AS _x{i}" for i, a in enumerate(cols)])
        exprs = [f"sum(_e2 * _x{i} * _x{j}) AS h_{i}_{j}" for i in range(k) for j in range(i, k)]
        row = select_sql(scored, exprs).collect()[0]
        meat = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                meat[i, j] = meat[j, i] = row[f"h_{i}_{j}"] or 0.0
        v = n / (n - k) * inv @ meat @ inv
    else:
        v = ssr / (n - k) * inv
    r2w, r2b, r2o = _fit_stats(mom, cols, beta)
    return Fit("pooled", terms, status, kept_local, beta, v, n, mom.G, n - k, ssr, mom.raw[0, 0],
               _r2(ssr, mom.raw[0, 0]), r2w, r2b, r2o, cov)


def pooled_ols_with_constant(mom: EntityMoments, term_idx: list[int]) -> Fit:
    """Least squares with a constant and classical errors (the constant is
    reported separately as ``intercept``)."""
    terms = [mom.vars[a] for a in term_idx]
    centred = mom.centred
    status = screen_terms(_select(centred, term_idx), None, REDUNDANT_TOL)
    kept_local = [i for i, s in enumerate(status) if s == "mantido"]
    cols = [term_idx[i] for i in kept_local]
    n, k = mom.n, len(cols) + 1
    slopes = solve_sym(_select(centred, cols), centred[0, cols]) if cols else np.zeros(0)
    means = mom.raw_sum / n
    intercept = float(means[0] - means[cols] @ slopes) if cols else float(means[0])
    ssr = quadratic_ssr(centred[0, 0], centred[0, cols], _select(centred, cols), slopes) if cols else centred[0, 0]
    # Classical covariance from the augmented raw cross-product matrix [x, 1].
    aug = np.zeros((k, k))
    aug[:-1, :-1] = _select(mom.raw, cols)
    aug[:-1, -1] = aug[-1, :-1] = mom.raw_sum[cols]
    aug[-1, -1] = n
    v_full = ssr / (n - k) * inverse_sym(aug)
    fit = Fit("pooled", terms, status, kept_local, slopes, v_full[:-1, :-1], n, mom.G, n - k, ssr,
              centred[0, 0], _r2(ssr, centred[0, 0]), None, None, None, "classical",
              intercept=intercept, intercept_se=math.sqrt(v_full[-1, -1]) if v_full[-1, -1] > 0 else None)
    fit.extra["cov_full"] = v_full
    return fit


def within_ols(mom: EntityMoments, term_idx: list[int], cov: str = "clustered") -> Fit:
    """Fixed-effects (within) estimator; ``cov`` is ``clustered`` (by entity,
    scaled N/(N-k)) or ``classical`` (SSR/(N-G-k))."""
    terms = [mom.vars[a] for a in term_idx]
    status = screen(mom, term_idx, within=True)
    kept_local = [i for i, s in enumerate(status) if s == "mantido"]
    cols = [term_idx[i] for i in kept_local]
    w = mom.within
    xx = _select(w, cols)
    xy = w[0, cols]
    beta = solve_sym(xx, xy) if cols else np.zeros(0)
    n, g, k = mom.n, mom.G, len(cols)
    ssr = quadratic_ssr(w[0, 0], xy, xx, beta) if cols else w[0, 0]
    inv = inverse_sym(xx) if cols else np.zeros((0, 0))
    if cov == "clustered" and cols:
        meat = mom.cluster_meat(cols, beta, 1.0)
        v = n / (n - k) * inv @ meat @ inv
    else:
        v = ssr / (n - g - k) * inv
    r2w, r2b, r2o = _fit_stats(mom, cols, beta) if cols else (None, None, None)
    means = mom.raw_sum / n
    fit = Fit("within", terms, status, kept_local, beta, v, n, g, n - g - k, ssr, w[0, 0], _r2(ssr, w[0, 0]),
              r2w, r2b, r2o, cov)
    fit.intercept = float(means[0] - means[cols] @ beta) if cols else float(means[0])
    fit.extra["within_ssr"] = ssr
    return fit


def random_effects(mom: EntityMoments, term_idx: list[int], cov: str = "clustered", constant: bool = False) -> Fit:
    """Swamy-Arora random-effects GLS. With ``constant``, one of the terms is a
    column of ones, and ``se2`` is divided by N-G less the within fit's terms.

    ``se2`` comes from the within residuals (divisor N-G-K+1), ``su2`` from
    the between regression on entity means, and the data are
    quasi-demeaned by ``theta_i``.  Errors are clustered by entity (scaled
    N/(N-K)) or classical.
    """
    terms = [mom.vars[a] for a in term_idx]
    status = screen(mom, term_idx, within=False)
    kept_local = [i for i, s in enumerate(status) if s == "mantido"]
    cols = [term_idx[i] for i in kept_local]
    n, g, k = mom.n, mom.G, len(cols)
    w = mom.within
    w_status = screen_terms(_select(w, cols), [mom.range[a] <= ABSORB_TOL * mom.scale[a] for a in cols], REDUNDANT_TOL)
    w_cols = [a for a, s in zip(cols, w_status) if s == "mantido"]
    if w_cols:
        bw = solve_sym(_select(w, w_cols), w[0, w_cols])
        ssr_w = quadratic_ssr(w[0, 0], w[0, w_cols], _select(w, w_cols), bw)
    else:
        ssr_w = w[0, 0]
    se2 = ssr_w / (n - g - (len(w_cols) if constant else k - 1))
    bm = mom.between
    bb = solve_sym(_select(bm, cols), bm[0, cols])
    ssr_b = quadratic_ssr(bm[0, 0], bm[0, cols], _select(bm, cols), bb)
    su2 = max(0.0, ssr_b / (g - k) - se2 / mom.harmonic_T) if g > k and mom.harmonic_T > 0 else 0.0
    theta = mom.theta_column(se2, su2)
    qm = mom.transformed(theta)
    xx = _select(qm, cols)
    xy = qm[0, cols]
    beta = solve_sym(xx, xy)
    ssr = quadratic_ssr(qm[0, 0], xy, xx, beta)
    inv = inverse_sym(xx)
    if cov == "clustered":
        meat = mom.cluster_meat(cols, beta, theta)
        v = n / (n - k) * inv @ meat @ inv
    else:
        v = ssr / (n - k) * inv
    r2w, r2b, r2o = _fit_stats(mom, cols, beta)
    return Fit("random", terms, status, kept_local, beta, v, n, g, n - k, ssr, qm[0, 0], _r2(ssr, qm[0, 0]),
               r2w, r2b, r2o, cov, sigma_u=math.sqrt(su2), sigma_e=math.sqrt(se2))


def few_clusters(fit: Fit) -> Fit:
    """A clustered within fit with errors scaled for G clusters, by
    ``G / (G - 1) (N - 1) / (N - K)`` with the constant counted in K, and t tests on G - 1
    degrees of freedom."""
    n, g, k = fit.n, fit.entities, fit.k
    if g < 2 or n <= k + 1:
        return fit
    scale = g / (g - 1) * (n - 1) / (n - k - 1) * (n - k) / n
    return replace(fit, cov=fit.cov * scale, df_t=g - 1)


def poolability(mom: EntityMoments, fit: Fit) -> dict:
    """F test that the entity effects are jointly zero: pooled least squares
    with a constant on the within fit's kept terms against the within fit."""
    cols = [mom.vars.index(fit.terms[i]) for i in fit.kept]
    centred = mom.centred
    if cols:
        b = solve_sym(_select(centred, cols), centred[0, cols])
        ssr_p = quadratic_ssr(centred[0, 0], centred[0, cols], _select(centred, cols), b)
    else:
        ssr_p = centred[0, 0]
    n, g, k = mom.n, mom.G, fit.k
    df1, df2 = g - 1, n - g - k
    if df1 <= 0 or df2 <= 0 or fit.ssr <= 0:
        return {"f": None, "df1": df1, "df2": df2, "p": None}
    f = ((ssr_p - fit.ssr) / df1) / (fit.ssr / df2)
    return {"f": f, "df1": df1, "df2": df2, "p": f_sf(f, df1, df2)}


def hausman(fe: Fit, re: Fit) -> dict:
    """Hausman contrast over terms estimated by both fits, with the
    Moore-Penrose inverse of the covariance difference, whose ``rank`` is given too."""
    from panelspark.functions.distributions import chi2_sf

    fe_terms = {fe.terms[j]: i for i, j in enumerate(fe.kept)}
    re_terms = {re.terms[j]: i for i, j in enumerate(re.kept)}
    shared = [t for t in fe.terms if t in fe_terms and t in re_terms]
    if not shared:
        return {"stat": None, "df": 0, "p": None}
    fi = [fe_terms[t] for t in shared]
    ri = [re_terms[t] for t in shared]
    d = fe.beta[fi] - re.beta[ri]
    diff = _select(fe.cov, fi) - _select(re.cov, ri)
    try:
        stat = float(d @ np.linalg.pinv(diff) @ d)
    except np.linalg.LinAlgError:
        return {"stat": None, "df": len(shared), "p": None}
    if not math.isfinite(stat):
        return {"stat": None, "df": len(shared), "p": None}
    return {"stat": stat, "df": len(shared), "p": chi2_sf(stat, len(shared)) if stat > 0 else 1.0,
            "rank": int(np.linalg.matrix_rank(diff))}
