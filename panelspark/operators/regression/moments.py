"""Per-entity cross-product moments: the one shuffle every panel estimator needs.

For a sample with outcome ``y`` and terms ``x1..xk`` (together ``v0..vk``),
each variable is first shifted by a constant ``c`` near its centre (the
sample mean, or a mean shared by several samples) so that products do not
subtract large raw sums.  One
``groupBy(entity)`` then keeps, per entity ``i``:

* ``T`` - rows of the entity,
* ``s_a = sum(v_a - c_a)`` and ``s_ab = sum((v_a - c_a)(v_b - c_b))``,
* the range ``max - min`` of each term (to detect terms the entity effect absorbs).

The sums are taken batch by batch and combined map-side, so the shuffle
carries at most one partial row per entity and map task.  Everything else - within, between,
raw and quasi-demeaned cross-products, clustered scores, R-squared - is an
aggregation over this entity table (one row per entity) with k x k results.

For a transformation ``v -> v - theta_i * mean_i(v)`` the entity's
cross-product of shifted sums is::

    s_ab - (2 theta - theta^2) s_a s_b / T + (1 - theta)^2 (c_b s_a + c_a s_b + T c_a c_b)

``theta = 1`` is the within (demeaned) transformation, ``theta = 0`` gives raw
cross-products and ``theta_i`` from Swamy-Arora gives random effects.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from panelspark.functions.columns import ident, quote
from panelspark.session import cut_lineage, select_sql


def _pair(a: int, b: int) -> str:
    a, b = min(a, b), max(a, b)
    return f"s_{a}_{b}"


def _sym(row, m: int, prefix: str) -> np.ndarray:
    out = np.zeros((m, m))
    for a in range(m):
        for b in range(a, m):
            out[a, b] = out[b, a] = row[f"{prefix}_{a}_{b}"] or 0.0
    return out


def entity_sums(rows: DataFrame, centers: np.ndarray) -> DataFrame:
    """The columns ``T``, ``s_a``, ``s_a_b``, ``hi_a`` and ``lo_a`` of the module
    docstring for the entity in the first column and the doubles behind it.

    Each batch of rows gives one row per entity in it, so an entity can have
    several. The products are summed as arrays: one SQL aggregate for each of
    more than a hundred sums makes code too long for the JVM to compile.
    """
    m = len(centers)
    pairs = [(a, b) for a in range(m) for b in range(a, m)]
    names = [*[f"s_{a}" for a in range(m)], *[_pair(a, b) for a, b in pairs], *[f"{end}_{a}" for end in ("hi", "lo") for a in range(1, m)]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            entity = batch.column(0).dictionary_encode(null_encoding="encode")
            code = entity.indices.to_numpy()
            order = np.argsort(code, kind="stable")
            starts = np.flatnonzero(np.diff(code[order], prepend=-1))
            values = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])[:, order]
            x = values - centers[:, None]
            sums = [np.add.reduceat(x, starts, axis=1), *[np.add.reduceat(x[a] * x[a:], starts, axis=1) for a in range(m)],
                    np.maximum.reduceat(values[1:], starts, axis=1), np.fmin.reduceat(values[1:], starts, axis=1)]
            rows_of = np.diff(starts, append=len(code)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([entity.dictionary, pa.array(rows_of), *map(pa.array, np.concatenate(sums))], [batch.schema.names[0], "T", *names])

    schema = StructType([rows.schema[0], StructField("T", LongType()), *[StructField(n, DoubleType()) for n in names]])
    return rows.mapInArrow(add_up, schema)


class EntityMoments:
    """Moments of ``y`` and ``xs`` per entity over one sample."""

    def __init__(self, sample: DataFrame, y: str, xs: Sequence[str], entity: str, materialise: bool = True,
                 centers: dict[str, float] | None = None):
        """``centers`` are shifts per variable (for example means over a
        larger table shared by several samples); by default one pass
        computes the sample means.  Any constant near the data's centre
        gives the same results; it only guards against cancellation."""
        self.sample, self.y, self.xs, self.entity = sample, y, list(xs), entity
        self.vars = [y] + list(xs)
        m = len(self.vars)
        vals = [f"CAST({ident(v)} AS DOUBLE)" for v in self.vars]
        if centers is None:
            head = select_sql(sample, [f"avg({v}) AS c{i}" for i, v in enumerate(vals)]).collect()[0]
            self.c = np.array([head[f"c{i}"] or 0.0 for i in range(m)], dtype=float)
        else:
            self.c = np.array([float(centers.get(v) or 0.0) for v in self.vars], dtype=float)
        parts = entity_sums(select_sql(sample, [ident(entity), *[f"{v} AS v_{i}" for i, v in enumerate(vals)]]), self.c)
        combine = {"hi": "max", "lo": "min"}
        ent = select_sql(parts, [ident(entity), *[f"{combine.get(name.split('_')[0], 'sum')}({name}) AS {name}" for name in parts.columns[1:]]],
                         group_by=[ident(entity)])
        self.table = cut_lineage(ent) if materialise else ent
        self._totals()

    # -- per-entity SQL expressions -----------------------------------------------
    def q(self, a: int, b: int, theta: str | float) -> str:
        """Per-entity cross-product of variables ``a`` and ``b`` after the
        transformation ``v - theta mean_i(v)`` (see module docstring)."""
        th = quote(float(theta)) if isinstance(theta, (int, float)) else f"({theta})"
        sab, sa, sb = _pair(a, b), f"s_{a}", f"s_{b}"
        ca, cb = float(self.c[a]), float(self.c[b])
        if th == quote(1.0):
            expr = f"({sab} - {sa} * {sb} / T)"
        else:
            expr = f"({sab} - (2D * {th} - {th} * {th}) * {sa} * {sb} / T"
            if ca != 0.0 or cb != 0.0:
                expr += (f" + (1D - {th}) * (1D - {th}) * ({quote(cb)} * {sa} + {quote(ca)} * {sb}"
                         f" + T * {quote(ca * cb)})")
            expr += ")"
        return expr

    def mean(self, a: int) -> str:
        """Raw entity mean of variable ``a``."""
        return f"(s_{a} / T + {quote(float(self.c[a]))})"

    # -- totals -----------------------------------------------------------------
    def _totals(self):
        m = len(self.vars)
        exprs = ["count(1) AS G", "sum(T) AS N", "sum(CAST(T AS DOUBLE) * T) AS TT", "sum(1D / T) AS Tinv"]
        for a in range(m):
            exprs += [f"sum(s_{a}) AS S_{a}", f"sum(s_{a} / T) AS U_{a}"]
            for b in range(a, m):
                p = _pair(a, b)
                exprs += [f"sum({p}) AS R_{a}_{b}", f"sum({p} - s_{a} * s_{b} / T) AS W_{a}_{b}",
                          f"sum(s_{a} * s_{b} / (CAST(T AS DOUBLE) * T)) AS B_{a}_{b}"]
        for a in range(1, m):
            exprs += [f"max(hi_{a} - lo_{a}) AS rng_{a}", f"max(greatest(abs(hi_{a}), abs(lo_{a}))) AS abs_{a}"]
        row = select_sql(self.table, exprs).collect()[0]
        self.G = int(row["G"])
        self.n = int(row["N"] or 0)
        self.sum_T2 = float(row["TT"] or 0.0)
        self.harmonic_T = self.G / float(row["Tinv"]) if row["Tinv"] else 0.0
        c, n, G = self.c, self.n, self.G
        S = np.array([row[f"S_{a}"] or 0.0 for a in range(m)])
        U = np.array([row[f"U_{a}"] or 0.0 for a in range(m)])
        R, W, Bs = _sym(row, m, "R"), _sym(row, m, "W"), _sym(row, m, "B")
        self.S = S
        # Uncentred raw cross-products, centred ones, within and between (raw means).
        self.raw = R + np.outer(S, c) + np.outer(c, S) + n * np.outer(c, c)
        self.centred = R - np.outer(S, S) / n if n else R
        self.within = W
        self.between = Bs + np.outer(U, c) + np.outer(c, U) + G * np.outer(c, c)
        self.raw_sum = S + n * c
        self.range = [0.0] + [row[f"rng_{a}"] or 0.0 for a in range(1, m)]
        self.scale = [0.0] + [row[f"abs_{a}"] or 0.0 for a in range(1, m)]

    # -- aggregations with coefficients ------------------------------------------
    def transformed(self, theta: str | float) -> np.ndarray:
        """Total cross-products after ``v - theta mean_i(v)``."""
        m = len(self.vars)
        exprs = [f"sum({self.q(a, b, theta)}) AS q_{a}_{b}" for a in range(m) for b in range(a, m)]
        return _sym(select_sql(self.table, exprs).collect()[0], m, "q")

    def cluster_meat(self, terms: Sequence[int], beta: np.ndarray, theta: str | float) -> np.ndarray:
        """``sum_i s_i s_i'`` with the entity score ``s_i = sum_t x*_t e*_t``
        of the transformed data, for coefficients ``beta`` on ``terms``."""
        k = len(terms)
        scores = []
        for a in terms:
            parts = [self.q(a, 0, theta)] + [f"{quote(float(beta[j]))} * {self.q(a, b, theta)}"
                                             for j, b in enumerate(terms)]
            scores.append(parts[0] + "".join(f" - {p}" for p in parts[1:]))
        scored = self.table.selectExpr(*[f"{sc} AS g{i}" for i, sc in enumerate(scores)])
        exprs = [f"sum(g{i} * g{j}) AS m_{i}_{j}" for i in range(k) for j in range(i, k)]
        return _sym(select_sql(scored, exprs).collect()[0], k, "m")

    def entity_residual_sums(self, terms: Sequence[int], beta: np.ndarray, intercept: float) -> float:
        """``sum_i (sum_t e_it)^2`` for raw residuals ``y - x'beta - intercept``."""
        e = f"(s_0 + T * {quote(float(self.c[0]))} - T * {quote(float(intercept))}"
        for j, a in enumerate(terms):
            e += f" - {quote(float(beta[j]))} * (s_{a} + T * {quote(float(self.c[a]))})"
        e += ")"
        return float(select_sql(self.table, [f"sum({e} * {e}) AS v"]).collect()[0]["v"] or 0.0)

    def residual_share(self, a: int, others: Sequence[int], coef: np.ndarray, within: bool) -> float:
        """Share of variable ``a``'s sum of squares that ``coef`` on other
        variables leaves, summed from the rows' own residuals.

        Subtracting cross-products loses the last eight digits or so, which is
        where an exactly spanned variable must be told from a nearly spanned one."""
        own = f"CAST({ident(self.vars[a])} AS DOUBLE)"
        rest = own + "".join(f" - {quote(float(b))} * CAST({ident(self.vars[o])} AS DOUBLE)" for o, b in zip(others, coef))
        if within:
            sums = select_sql(self.sample, [f"var_pop({rest}) * count(1) AS r", f"var_pop({own}) * count(1) AS o"], group_by=[ident(self.entity)])
        else:
            sums = select_sql(self.sample, [f"({rest}) * ({rest}) AS r", f"{own} * {own} AS o"])
        row = select_sql(sums, ["sum(r) AS r", "sum(o) AS o"]).collect()[0]
        return float(row["r"] / row["o"]) if row["o"] else 0.0

    def theta_column(self, sigma_e2: float, sigma_u2: float) -> str:
        """Swamy-Arora ``theta_i = 1 - sqrt(se2 / (T_i su2 + se2))`` as SQL."""
        if sigma_e2 <= 0:
            return "0D"
        return f"(1D - sqrt({quote(sigma_e2)} / (T * {quote(sigma_u2)} + {quote(sigma_e2)})))"


def complete_sample(df: DataFrame, columns: Sequence[str], extra: str | None = None) -> DataFrame:
    """Rows where every listed column is non-null (listwise deletion), and
    the optional ``extra`` SQL predicate holds."""
    cond = [f"{ident(c)} IS NOT NULL" for c in columns]
    if extra:
        cond.append(f"({extra})")
    return df.filter(" AND ".join(cond)) if cond else df
