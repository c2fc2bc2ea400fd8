"""Exact order statistics at scale.

Spark's exact ``percentile`` keeps every value of a group in one buffer, and
a global sort funnels all rows through one ordering.  Instead, the value at
rank ``r`` is found by narrowing a bracket:

1. ``percentile_approx`` proposes values just below and above rank ``r``;
2. one pass counts exactly how many values fall below and up to them;
3. if the bracket is small enough, only the distinct values inside it are
   brought back (with their multiplicities) and walked in order; otherwise
   the bracket is narrowed again with ``percentile_approx`` restricted to it.

Every pass is one distributed aggregation over all targets at once; what
reaches the driver is bounded by ``collect_limit`` per target, whatever the
table size.  Ties are counted with multiplicity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.columns import ident, quote
from panelspark.session import cut_lineage, select_sql

ACCURACY = 10_000
COLLECT_LIMIT = 20_000

# The distinct-count estimate only screens columns for the value-count path,
# whose answer is exact either way.  A coarse sketch (relative error 0.1) is
# an order of magnitude cheaper to merge than a fine one; the margin keeps a
# three-sigma underestimate within ``COLLECT_LIMIT``.
SCREEN_RSD = 0.1
SCREEN_MARGIN = 1.5


def distinct_screen(value: str) -> str:
    """SQL estimate of the number of distinct values of ``value``, for
    :func:`values_at_ranks`'s ``distinct`` argument."""
    return f"approx_count_distinct({value}, {SCREEN_RSD})"


@dataclass
class RankTarget:
    """The ``rank``-th smallest (1-based) non-null value of the SQL expression
    ``value``.

    ``value`` may be masked (``CASE WHEN group = g THEN x END``) to select
    within a group.
    """

    value: str
    rank: int


def _bracket_pass(df: DataFrame, targets, brackets, accuracy):
    """Approximate values at the target ranks, relative to each bracket."""
    exprs = []
    for i, (t, b) in enumerate(zip(targets, brackets)):
        if b["done"]:
            continue
        lo, hi, below, inside = b["lo"], b["hi"], b["below"], b["inside"]
        x = t.value
        cond = ["TRUE"]
        if lo is not None:
            cond.append(f"{x} >= {quote(float(lo))}")
        if hi is not None:
            cond.append(f"{x} <= {quote(float(hi))}")
        masked = f"CASE WHEN {' AND '.join(cond)} THEN {x} END"
        pos = t.rank - below
        margin = 3.0 * inside / accuracy + 1.0
        q_lo = min(max((pos - margin) / inside, 0.0), 1.0)
        q_hi = min(max((pos + margin) / inside, 0.0), 1.0)
        exprs.append(f"percentile_approx({masked}, array({q_lo!r}D, {q_hi!r}D), {int(accuracy)}) AS a{i}")
    if not exprs:
        return {}
    row = select_sql(df, exprs).collect()[0]
    return {int(k[1:]): row[k] for k in row.asDict()}


def _count_pass(df: DataFrame, targets, proposals):
    exprs = []
    for i, (lo, hi) in proposals.items():
        x = targets[i].value
        exprs += [f"count_if({x} < {quote(float(lo))}) AS a{i}", f"count_if({x} <= {quote(float(lo))}) AS b{i}",
                  f"count_if({x} < {quote(float(hi))}) AS c{i}", f"count_if({x} <= {quote(float(hi))}) AS d{i}"]
    row = select_sql(df, exprs).collect()[0]
    return {i: (row[f"a{i}"], row[f"b{i}"], row[f"c{i}"], row[f"d{i}"]) for i in proposals}


def _collect_pass(df: DataFrame, targets, brackets, todo):
    # Targets on the same expression with the same bracket (quartiles of one
    # column, both ranks of an interpolated quantile) share one value count.
    slots: dict[tuple, int] = {}
    items = []
    for i in todo:
        b = brackets[i]
        x = targets[i].value
        key = (x, b["lo"], b["hi"])
        if key in slots:
            continue
        slots[key] = len(items)
        cond = [f"{x} IS NOT NULL"]
        if b["lo"] is not None:
            cond.append(f"{x} >= {quote(float(b['lo']))}")
        if b["hi"] is not None:
            cond.append(f"{x} <= {quote(float(b['hi']))}")
        items.append(f"CASE WHEN {' AND '.join(cond)} THEN named_struct('t', {slots[key]}, 'v', CAST({x} AS DOUBLE)) END")
    long = df.selectExpr(f"explode(array({', '.join(items)})) AS p").filter("p IS NOT NULL")
    rows = select_sql(long, ["p.t AS t", "p.v AS v", "count(1) AS count"], group_by=["p.t", "p.v"]).collect()
    by_slot: dict[int, list[tuple[float, int]]] = {}
    for r in rows:
        by_slot.setdefault(r["t"], []).append((r["v"], r["count"]))
    for counts in by_slot.values():
        counts.sort()
    out = {}
    for i in todo:
        b = brackets[i]
        need = targets[i].rank - b["below"]
        acc = 0
        value = None
        for v, c in by_slot.get(slots[(targets[i].value, b["lo"], b["hi"])], []):
            acc += c
            if acc >= need:
                value = v
                break
        out[i] = value
    return out


def _few_distinct(df: DataFrame, targets, brackets, limit: int, distinct=None) -> list[int]:
    """Targets whose values have at most ``limit`` distinct values (HyperLogLog
    estimate with a safety margin), so their value counts can be collected.

    ``distinct`` gives estimates the caller already has; otherwise one pass
    computes them."""
    if distinct is not None:
        return [i for i, d in enumerate(distinct)
                if not brackets[i]["done"] and brackets[i]["inside"] > limit and d is not None and d * SCREEN_MARGIN <= limit]
    exprs, idx = {}, []
    for i, t in enumerate(targets):
        if brackets[i]["done"] or brackets[i]["inside"] <= limit:
            continue
        exprs.setdefault(t.value, f"{distinct_screen(t.value)} AS d{len(exprs)}")
        idx.append(i)
    if not exprs:
        return []
    row = select_sql(df, list(exprs.values())).collect()[0]
    names = {v: f"d{k}" for k, v in enumerate(exprs)}
    return [i for i in idx if row[names[targets[i].value]] * SCREEN_MARGIN <= limit]


def values_at_ranks(df: DataFrame, targets: list[RankTarget], counts: list[int],
                    accuracy: int = ACCURACY, collect_limit: int = COLLECT_LIMIT,
                    distinct: list[int] | None = None) -> list[float | None]:
    """Exact values at the requested ranks.

    ``counts[i]`` is the number of non-null values of ``targets[i].value``;
    a rank outside ``1..count`` gives None.  ``distinct[i]``, if given, is an
    estimate of its number of distinct values.
    """
    results: list[float | None] = [None] * len(targets)
    brackets = []
    for t, n in zip(targets, counts):
        ok = n > 0 and 1 <= t.rank <= n
        brackets.append({"lo": None, "hi": None, "below": 0, "inside": n, "done": not ok})
    few = _few_distinct(df, targets, brackets, collect_limit, distinct)
    if few:
        # Columns with few distinct values (flags, codes, regional levels) are
        # answered exactly from one pass of value counts, whatever the rows.
        for i, v in _collect_pass(df, targets, brackets, few).items():
            results[i] = v
            brackets[i]["done"] = True
    while True:  # each round narrows every open bracket
        active = [i for i, b in enumerate(brackets) if not b["done"]]
        if not active:
            break
        small = [i for i in active if brackets[i]["inside"] <= collect_limit]
        if small:
            for i, v in _collect_pass(df, targets, brackets, small).items():
                results[i] = v
                brackets[i]["done"] = True
        large = [i for i in active if not brackets[i]["done"]]
        if not large:
            break
        approx = _bracket_pass(df, targets, brackets, accuracy)
        proposals = {i: (approx[i][0], approx[i][1]) for i in large if approx.get(i) is not None}
        counted = _count_pass(df, targets, proposals) if proposals else {}
        for i in large:
            b = brackets[i]
            if i not in counted:
                continue
            lo, hi = proposals[i]
            lt_lo, le_lo, lt_hi, le_hi = counted[i]
            r = targets[i].rank
            if lt_lo < r <= le_lo:
                # The target sits among the copies of the lower proposal.
                results[i], b["done"] = float(lo), True
            elif lt_hi < r <= le_hi:
                results[i], b["done"] = float(hi), True
            elif le_lo < r <= lt_hi:
                b.update(lo=math.nextafter(lo, math.inf), hi=math.nextafter(hi, -math.inf), below=le_lo,
                         inside=lt_hi - le_lo)
            elif r <= lt_lo:
                b.update(hi=math.nextafter(lo, -math.inf), inside=lt_lo - b["below"])
            else:
                b.update(lo=math.nextafter(hi, math.inf), inside=b["below"] + b["inside"] - le_hi, below=le_hi)
    return results


def interpolated_quantile_ranks(n: int, q: float) -> tuple[int, int, float]:
    """Ranks (1-based) and weight of the linear-interpolation quantile.

    The quantile sits at position ``q (n - 1)`` counted from 0, between the
    order statistics at ranks ``lo`` and ``lo + 1``.
    """
    pos = q * (n - 1)
    lo = math.floor(pos)
    return lo + 1, min(lo + 2, n), pos - lo


def rank_winsor_ranks(n: int, limit: float = 0.01) -> tuple[int, int]:
    """Ranks of the rank-based winsorising bounds: ``m + 1`` and ``n - m`` with
    ``m = floor(limit n)``."""
    m = math.floor(limit * n + 1e-9)
    return m + 1, n - m


def percentile_ranks(n: int, p: int) -> tuple[int, int]:
    """Ranks whose mean is the ``p``-th percentile by the averaged empirical
    rule: with ``h = n p / 100``, the mean of ranks ``h`` and ``h + 1`` if ``h``
    is whole, else rank ``ceil(h)`` twice."""
    if (n * p) % 100 == 0:
        h = n * p // 100
        return max(h, 1), min(h + 1, n)
    c = -(-(n * p) // 100)
    return c, c


_STATE = ["_g", "_rank", "_value", "_lo", "_hi", "_below", "_inside"]


def grouped_quantiles(df: DataFrame, by: list[str], value: str, quantiles: list[float], small: int = 10_000) -> DataFrame:
    """Exact quantiles of ``value`` in every group at once: the columns ``by``,
    ``n`` (values that aren't null) and ``quantiles``, an array in the order given.

    Quantiles interpolate between order statistics, at position ``q (n - 1)``
    from 0. A table of one row per group and wanted rank holds the open interval
    in which its value lies. Each round cuts the intervals by approximate
    percentiles and counts exactly what lies on either side. An interval with at
    most ``small`` values is sorted. The plan is the same for any number of
    groups, and no group's values come together in one task.
    """
    keys = f"struct({', '.join(map(ident, by))})"
    rows = cut_lineage(df.selectExpr(f"{keys} AS _g", f"CAST({ident(value)} AS DOUBLE) AS _v"), "ranked")
    sizes = cut_lineage(select_sql(rows, ["_g", "count(_v) AS _n"], group_by=["_g"]), "sizes")
    wanted = ", ".join(f"floor({q!r}D * (_n - 1)), least(floor({q!r}D * (_n - 1)) + 1, _n - 1)" for q in quantiles)
    found = sizes.where("_n > 0").selectExpr("_g", f"explode(transform(array_distinct(array({wanted})), r -> r + 1)) AS _rank", "_n").selectExpr(
        "_g", "_rank", "CAST(NULL AS DOUBLE) AS _value", "CAST(NULL AS DOUBLE) AS _lo", "CAST(NULL AS DOUBLE) AS _hi", "0L AS _below", "_n AS _inside")
    percentiles = ", ".join(f"{i / 100!r}D" for i in range(101))
    within = "(_lo IS NULL OR _v > _lo) AND (_hi IS NULL OR _v < _hi)"
    while True:
        found = cut_lineage(found, "ranks")
        wide = found.where(f"_value IS NULL AND _inside > {int(small)}")
        if wide.isEmpty():
            break
        spans = select_sql(wide.select("_g", "_lo", "_hi").distinct().join(rows, "_g").where(within), [
            "_g", "_lo", "_hi", f"percentile_approx(_v, array({percentiles}), {ACCURACY}) AS _cuts"], group_by=["_g", "_lo", "_hi"])
        same = "a._g = b._g AND a._lo <=> b._lo AND a._hi <=> b._hi"
        place = "100D * (a._rank - a._below) / a._inside"
        cut = wide.alias("a").join(spans.alias("b"), F.expr(same)).selectExpr(
            *[f"a.{c}" for c in _STATE], f"b._cuts[CAST(greatest(0, floor({place}) - 1) AS INT)] AS _p", f"b._cuts[CAST(least(100, ceil({place}) + 1) AS INT)] AS _q")
        # Values on either side of the two cuts, within the interval.
        counted = select_sql(cut.join(rows, "_g").where(within), [
            *_STATE, "_p", "_q", "_below + count_if(_v < _p) AS _lt_p", "_below + count_if(_v <= _p) AS _le_p",
            "_below + count_if(_v < _q) AS _lt_q", "_below + count_if(_v <= _q) AS _le_q"], group_by=[*_STATE, "_p", "_q"])
        left, right = "_rank <= _lt_p", "_rank > _le_q"
        narrowed = counted.selectExpr(
            "_g", "_rank", "CASE WHEN _rank > _lt_p AND _rank <= _le_p THEN _p WHEN _rank > _lt_q AND _rank <= _le_q THEN _q END AS _value",
            f"CASE WHEN {left} THEN _lo WHEN {right} THEN _q ELSE _p END AS _lo", f"CASE WHEN {left} THEN _p WHEN {right} THEN _hi ELSE _q END AS _hi",
            f"CASE WHEN {left} THEN _below WHEN {right} THEN _le_q ELSE _le_p END AS _below",
            f"CASE WHEN {left} THEN _lt_p - _below WHEN {right} THEN _below + _inside - _le_q ELSE _lt_q - _le_p END AS _inside")
        found = narrowed.unionByName(found.where(f"_value IS NOT NULL OR _inside <= {int(small)}"))
    few = found.where("_value IS NULL").join(rows, "_g").where(within)
    sorted_ = select_sql(few, ["_g", "_rank", "sort_array(collect_list(_v))[CAST(_rank - _below - 1 AS INT)] AS _value"], group_by=["_g", "_rank", "_below"])
    values = select_sql(found.where("_value IS NOT NULL").select("_g", "_rank", "_value").unionByName(sorted_),
                        ["_g", "map_from_entries(collect_list(struct(_rank, _value))) AS _at"], group_by=["_g"])

    def interpolated(q: float) -> str:
        low, high = f"_at[floor({q!r}D * (_n - 1)) + 1]", f"_at[least(floor({q!r}D * (_n - 1)) + 2, _n)]"
        return f"{low} + ({q!r}D * (_n - 1) - floor({q!r}D * (_n - 1))) * ({high} - {low})"

    return sizes.join(values, "_g", "left").selectExpr("_g.*", "_n AS n", f"array({', '.join(map(interpolated, quantiles))}) AS quantiles")

