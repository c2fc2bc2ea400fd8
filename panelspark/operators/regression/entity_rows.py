"""Fits that need an entity's rows together: crossed effects and counts.

The rows of each entity are gathered once into arrays, which hold at most one
value per period, and written. A fit then makes a few passes over them. A pass
adds up a small vector in every task (a months x months matrix, terms x terms
cross-products); only the totals reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.linalg import inverse_sym, screen_terms, solve_sym
from panelspark.operators.regression.estimators import ABSORB_TOL, REDUNDANT_TOL, Fit
from panelspark.session import cut_lineage


@dataclass
class Batch:
    """Rows of some entities, each entity's in a row."""

    period: np.ndarray   # index into the sample's sorted periods
    starts: np.ndarray   # first row of each entity
    sizes: np.ndarray    # rows of each entity
    values: np.ndarray   # rows x variables, the outcome first

    def spread(self, by_entity: np.ndarray) -> np.ndarray:
        return np.repeat(by_entity, self.sizes, axis=0)

    def sums(self, by_row: np.ndarray) -> np.ndarray:
        return np.add.reduceat(by_row, self.starts, axis=0)

    def demeaned(self, by_row: np.ndarray) -> np.ndarray:
        mean = self.sums(by_row) / self.sizes.reshape(-1, *[1] * (by_row.ndim - 1))
        return by_row - self.spread(mean)


Part = Callable[[Batch], np.ndarray]


class EntityRows:
    """The rows of a sample that is complete on ``columns``, by entity; each
    entity has at most one row per period."""

    def __init__(self, sample: DataFrame, columns: Sequence[str], entity: str, period: str, where: str | None = None):
        """``where`` keeps entities by a predicate on arrays ``v0``, ``v1`` ... of the columns."""
        self.width = len(columns)
        row = F.struct(F.col(period).alias("t"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(columns)])
        rows = sample.groupBy(entity).agg(F.collect_list(row).alias("r")).select("r.t", *[f"r.v{i}" for i in range(self.width)])
        self.table = cut_lineage(rows.where(where) if where else rows, "entity_rows")
        self.periods = np.array(sorted(r[0] for r in self.table.select(F.explode("t")).distinct().collect()))

    def total(self, part: Part, biggest: bool = False) -> np.ndarray:
        """Sum, or largest value, of each place of the vectors that ``part`` gives."""
        periods, width, join = self.periods, self.width, np.maximum if biggest else np.add

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = None
            for batch in batches:
                if batch.num_rows:
                    sizes = np.asarray(batch.column(0).value_lengths())
                    flat = [np.asarray(batch.column(i).flatten()) for i in range(width + 1)]
                    own = part(Batch(np.searchsorted(periods, flat[0]), sizes.cumsum() - sizes, sizes, np.column_stack(flat[1:])))
                    found = own if found is None else join(found, own)
            if found is not None:
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(found), dtype=np.int32), "value": found.astype(float)})

        parts = self.table.mapInArrow(add_up, "place int, value double").groupBy("place")
        rows = parts.agg((F.max if biggest else F.sum)("value").alias("value")).collect()
        return np.array([r["value"] for r in sorted(rows)])


def _products(x: np.ndarray) -> np.ndarray:
    return (x.T @ x).ravel()


def _screened(rows: EntityRows, left: Part) -> tuple[np.ndarray, list[str]]:
    """Cross-products of what ``left`` leaves of each variable, and each term's
    status: absorbed by the effects, spanned by earlier terms, or kept."""
    k = rows.width
    q = rows.total(lambda b: _products(left(b))).reshape(k, k)
    largest = rows.total(lambda b: np.concatenate((np.abs(left(b)).max(axis=0), np.abs(b.values).max(axis=0))), biggest=True)
    absorbed = (largest[:k] <= ABSORB_TOL * largest[k:]).tolist()

    def share(j: int, basis: list[int], coef: np.ndarray) -> float:
        def part(b: Batch) -> np.ndarray:
            x = left(b)[:, 1:]
            return np.array([np.sum((x[:, j] - x[:, basis] @ coef) ** 2), np.sum(x[:, j] ** 2)])

        rest, own = rows.total(part)
        return float(rest / own)

    return q, screen_terms(q[1:, 1:], absorbed[1:], REDUNDANT_TOL, share)


def two_way_ols(sample: DataFrame, y: str, terms: Sequence[str], entity: str, period: str) -> Fit:
    """Least squares with one free constant per entity and one per period.

    Entity means are taken out first. What the period constants explain of the
    rest follows from one periods x periods system, which counts for each pair of
    periods the entities seen in both. Errors are clustered by entity, scaled
    N/(N-k); tests have N-G-M+1-k degrees of freedom for G entities and M periods.
    """
    rows = EntityRows(sample, [y, *terms], entity, period)
    m, k = len(rows.periods), len(terms)
    if not m:
        return Fit("two_way", list(terms), ["absorvido"] * k, [], np.zeros(0), np.zeros((0, 0)), 0, 0, 0, 0.0, 0.0, None, None, None, None, "clustered")

    def normal(b: Batch) -> np.ndarray:
        seen = np.zeros((len(b.sizes), m))
        seen[b.spread(np.arange(len(b.sizes))), b.period] = 1.0
        system = np.diag(seen.sum(axis=0)) - seen.T @ (seen / b.sizes[:, None])
        rest = b.demeaned(b.values)
        right = np.column_stack([np.bincount(b.period, rest[:, j], m) for j in range(k + 1)])
        return np.concatenate(([len(b.period), len(b.sizes)], system.ravel(), right.ravel()))

    found = rows.total(normal)
    n, g = int(found[0]), int(found[1])
    effects = np.linalg.lstsq(found[2 : 2 + m * m].reshape(m, m), found[2 + m * m :].reshape(m, k + 1), rcond=None)[0]

    def left(b: Batch) -> np.ndarray:
        return b.demeaned(b.values - effects[b.period])

    q, status = _screened(rows, left)
    kept = [j for j, s in enumerate(status) if s == "mantido"]
    cols = [j + 1 for j in kept]
    xx = q[np.ix_(cols, cols)]
    beta, size = solve_sym(xx, q[cols, 0]) if cols else np.zeros(0), len(cols)

    def scores(b: Batch) -> np.ndarray:
        x = left(b)
        e = x[:, 0] - x[:, cols] @ beta
        return np.concatenate(([e @ e], x[:, cols].T @ e, _products(b.sums(x[:, cols] * e[:, None]))))

    if cols:
        beta = beta + solve_sym(xx, rows.total(scores)[1 : 1 + size])  # what rounding left in the products
    found = rows.total(scores)
    inverse = inverse_sym(xx) if cols else np.zeros((0, 0))
    cov = n / (n - size) * inverse @ found[1 + size :].reshape(size, size) @ inverse if n > size else np.full((size, size), np.nan)
    ssr, tss = float(found[0]), float(q[0, 0])
    return Fit("two_way", list(terms), status, kept, beta, cov, n, g, n - g - m + 1 - size, ssr, tss, 1 - ssr / tss if tss > 0 else None, None, None, None, "clustered")


def poisson_within(sample: DataFrame, y: str, terms: Sequence[str], entity: str, period: str, most_steps: int = 100) -> Fit:
    """Poisson regression of ``y`` >= 0 with one free constant per entity.

    The constants that fit best make an entity's expected values add up to its
    own total, so they drop out: a row expects its share exp(x b) / sum exp(x b)
    of that total. Newton steps on ``b`` are halved while the likelihood falls,
    and end when no term's effect moves any more. Entities without a positive
    value say nothing about ``b`` and are left out. Errors are clustered by entity.
    """
    rows = EntityRows(sample, [y, *terms], entity, period, where="exists(v0, v -> v > 0)")
    if not len(rows.periods):
        return Fit("poisson", list(terms), ["absorvido"] * len(terms), [], np.zeros(0), np.zeros((0, 0)), 0, 0, 0, 0.0, 0.0, None, None, None, None, "clustered")
    q, status = _screened(rows, lambda b: b.demeaned(b.values))
    n, g = map(int, rows.total(lambda b: np.array([len(b.period), len(b.sizes)])))
    kept = [j for j, s in enumerate(status) if s == "mantido"]
    cols, k = [j + 1 for j in kept], len(kept)
    scale = np.sqrt(np.diag(q)[cols] / n)

    def at(b: np.ndarray) -> Part:
        def part(batch: Batch) -> np.ndarray:
            count, x = batch.values[:, 0], batch.demeaned(batch.values[:, cols]) / scale
            line = x @ b
            line -= batch.spread(np.maximum.reduceat(line, batch.starts))
            weight = np.exp(line)
            whole = batch.sums(weight)
            expected = weight * batch.spread(batch.sums(count) / whole)
            centre = batch.sums(x * weight[:, None]) / whole[:, None]
            w = x - batch.spread(centre)
            score = batch.sums(w * (count - expected)[:, None])
            likelihood = count @ (line - np.log(batch.spread(whole)))
            return np.concatenate(([likelihood], score.sum(axis=0), _products(w * np.sqrt(expected)[:, None]), _products(score)))

        return part

    b = np.zeros(k)
    now = rows.total(at(b))
    for _ in range(most_steps if k else 0):
        step = solve_sym(now[1 + k : 1 + k + k * k].reshape(k, k), now[1 : 1 + k])
        while True:
            ahead = rows.total(at(b + step))
            if ahead[0] >= now[0] - 1e-12 * abs(now[0]) or np.abs(step).max() < 1e-10:
                break
            step = step / 2
        b, now = b + step, ahead
        if np.abs(step).max() < 1e-10:
            break
    else:
        if k:
            raise RuntimeError(f"the Poisson fit has not settled after {most_steps} steps")
    inverse = inverse_sym(now[1 + k : 1 + k + k * k].reshape(k, k)) if k else np.zeros((0, 0))
    cov = inverse @ now[1 + k + k * k :].reshape(k, k) @ inverse / np.outer(scale, scale)
    return Fit("poisson", list(terms), status, kept, b / scale, cov, n, g, n - g - k, math.nan, math.nan, None, None, None, None, "clustered")
