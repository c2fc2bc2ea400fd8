"""Column-level building blocks as Spark SQL expressions.

Each builder returns SQL text over column names (or other SQL fragments),
so a whole derived projection reaches the JVM in one ``selectExpr`` call and
is parsed, optimised and compiled there; nothing runs in Python per row.
``column(sql)`` turns any of them into a ``Column``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(sql: str) -> Column:
    """A ``Column`` from SQL text."""
    return F.expr(sql)


def quote(value: object) -> str:
    """SQL literal of a Python value."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        if value != value:
            return "CAST('NaN' AS DOUBLE)"
        if value in (float("inf"), float("-inf")):
            return f"CAST('{'Infinity' if value > 0 else '-Infinity'}' AS DOUBLE)"
        return f"CAST({value!r} AS DOUBLE)"
    if isinstance(value, _dt.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def ident(name: str) -> str:
    """Back-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(c: str) -> str:
    """NaN becomes null; Spark orders NaN above every number otherwise."""
    return f"(CASE WHEN isnan({c}) THEN CAST(NULL AS DOUBLE) ELSE {c} END)"


def zero_if_missing(c: str) -> str:
    """Null and NaN count as 0.0."""
    return f"(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0D ELSE {c} END)"


def row_total(cols: Iterable[str]) -> str:
    """Sum across columns where a missing value counts as 0; all missing gives 0."""
    parts = [zero_if_missing(c) for c in cols]
    return "(" + (" + ".join(parts) if parts else "0D") + ")"


def portfolio_share(part: str, total: str, cap: float | None = 1.0, positive_total: bool = False) -> str:
    """``part / total``; undefined (total 0) gives 0.

    ``cap`` bounds the share from above (no lower bound).  With
    ``positive_total`` the share is 0 unless the total is strictly positive.
    """
    share = f"coalesce(try_divide({part}, {total}), 0D)"
    if positive_total:
        share = f"(CASE WHEN {total} > 0 THEN {share} ELSE 0D END)"
    if cap is not None:
        share = f"least({share}, {quote(float(cap))})"
    return share


def indicator(condition: str) -> str:
    """Non-null 0/1 flag; a null condition gives 0."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def encode_binary(c: str, one: str, zero: str) -> str:
    """``one`` -> 1.0, ``zero`` -> 0.0, anything else null (exact match)."""
    return f"(CASE WHEN {c} = {quote(one)} THEN 1D WHEN {c} = {quote(zero)} THEN 0D END)"


def recode(c: str, mapping: Mapping[object, str], default: str | None = None,
           null_value: str | None = None) -> str:
    """Map code values to labels with one ``CASE``.

    ``default`` labels every non-null value not in ``mapping``;
    ``null_value`` labels null input; otherwise both give null.
    """
    by_label: dict[str, list[object]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code)
    branches = [f"WHEN {c} IN ({', '.join(quote(v) for v in codes)}) THEN {quote(label)}"
                for label, codes in by_label.items()]
    if null_value is not None:
        branches.append(f"WHEN {c} IS NULL THEN {quote(null_value)}")
    tail = f" ELSE {quote(default)}" if default is not None else ""
    return "(CASE " + " ".join(branches) + tail + " END)"


def bucketize(c: str, edges: list[float], labels: list[str]) -> str:
    """Left-closed bands ``[edges[i], edges[i+1])``; outside, NaN or missing gives null."""
    branches = []
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        cond = f"{c} >= {quote(float(lo))}"
        if hi != float("inf"):
            cond += f" AND {c} < {quote(float(hi))}"
        branches.append(f"WHEN {cond} THEN {quote(label)}")
    return f"(CASE WHEN isnan({c}) THEN NULL " + " ".join(branches) + " END)"


def log_offset(c: str, offset: float = 0.0, fill: float | None = None) -> str:
    """``ln(c + offset)``, with a missing input replaced by ``fill`` first.

    Spark returns null for the log of zero or a negative number.
    """
    if fill is not None:
        c = f"coalesce({c}, {quote(float(fill))})"
    return f"ln({c} + {quote(float(offset))})" if offset else f"ln({c})"


def age_years(birth: str, as_of: _dt.date, truncate: bool = True) -> str:
    """Whole years as ``days / 365.25``, not calendar age.

    ``truncate`` rounds toward zero (a future birth date gives a small
    negative age rounded up); otherwise the value is floored.  A null birth
    date gives null.
    """
    years = f"(datediff({quote(as_of)}, {birth}) / 365.25D)"
    return f"CAST({years} AS INT)" if truncate else f"CAST(floor({years}) AS INT)"


def valid_period(c: str) -> str:
    """True when a ``YYYYMM`` integer has six digits and a month 01-12."""
    return f"({c} BETWEEN 100000 AND 999999 AND {c} % 100 BETWEEN 1 AND 12)"


def period_start(c: str) -> str:
    """First day of the month of a ``YYYYMM`` integer (null when invalid)."""
    return f"(CASE WHEN {valid_period(c)} THEN make_date(CAST({c} DIV 100 AS INT), CAST({c} % 100 AS INT), 1) END)"


def period_year(c: str) -> str:
    return f"CAST({c} DIV 100 AS INT)"


def month_number(c: str) -> str:
    """Months since year 0 of a ``YYYYMM`` integer, for month arithmetic."""
    return f"(CAST({c} DIV 100 AS INT) * 12 + CAST({c} % 100 AS INT) - 1)"


def clamp(c: str, lo: float | None, hi: float | None) -> str:
    """Clamp into ``[lo, hi]``; null stays null, a null bound leaves that side open."""
    branches = []
    if lo is not None:
        branches.append(f"WHEN {c} < {quote(float(lo))} THEN {quote(float(lo))}")
    if hi is not None:
        branches.append(f"WHEN {c} > {quote(float(hi))} THEN {quote(float(hi))}")
    if not branches:
        return c
    return "(CASE " + " ".join(branches) + f" ELSE {c} END)"


def non_blank(c: str) -> str:
    """Neither null nor the empty string (no trimming)."""
    return f"({c} IS NOT NULL AND {c} <> '')"


def months_between_sql(later: str, earlier: str) -> str:
    """Whole months from ``earlier`` to ``later``, both ``YYYYMM`` integers."""
    return f"({month_number(later)} - {month_number(earlier)})"
