"""Deduplication of keyed rows.

All three strategies are aggregations, not windows: each map task first
reduces its rows to one per key, so a key that holds a large share of the
rows (a placeholder account, say) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.functions.columns import ident
from panelspark.session import select_sql

_PICK = "_picked"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None, agg: str):
    cols = [c for c in (columns or df.columns) if c not in keys]
    fields = [f"{o} AS _o{i}" for i, o in enumerate(order)] + [ident(c) for c in cols]
    picked = select_sql(df, [*map(ident, keys), f"{agg}(struct({', '.join(fields)})) AS {_PICK}"],
                        group_by=[ident(k) for k in keys])
    return picked.selectExpr(*map(ident, keys), *[f"{_PICK}.{ident(c)} AS {ident(c)}" for c in cols])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is smallest in ``order`` (SQL
    expressions compared left to right).  ``columns`` limits what is carried
    along (default: all)."""
    return _pick(df, keys, order, columns, "min")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is largest in ``order``."""
    return _pick(df, keys, order, columns, "max")


def drop_repeated(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None,
                  identity: Sequence[str] | None = None) -> DataFrame:
    """Keep only keys carried by exactly one row; every copy of a repeated
    key is removed.

    With ``identity`` (columns that identify a delivered row), exact copies
    of one row count once: a key is kept when the smallest and largest
    identity agree, tested in the same aggregation.
    """
    cols = [c for c in (columns or df.columns) if c not in keys]
    if identity:
        ident_struct = f"struct({', '.join(map(ident, identity))})"
        single = f"min({ident_struct}) = max({ident_struct})"
    else:
        single = "count(1) = 1"
    agg = select_sql(df, [*map(ident, keys), f"{single} AS _single",
                          f"min(struct({', '.join(map(ident, cols))})) AS {_PICK}"],
                     group_by=[ident(k) for k in keys])
    return agg.filter("_single").selectExpr(*map(ident, keys), *[f"{_PICK}.{ident(c)} AS {ident(c)}" for c in cols])
