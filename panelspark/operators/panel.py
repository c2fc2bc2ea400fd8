"""Panel operators over entity x period rows.

Windows are partitioned by entity only on deduplicated panels, where an
entity holds at most one row per period, so no window partition grows with
the data.  Statistics of a few huge groups (region-years) are aggregations
whose small results are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelspark.functions.columns import ident, month_number, quote
from panelspark.session import cut_lineage, select_sql

_MID = "_mid"
_PART = 2 ** 33


def dense_ids(df: DataFrame, key: str, name: str = "id", base: int = 0) -> DataFrame:
    """Consecutive integer ids of the distinct ``key`` values in sorted
    (binary, code-point) order, starting at ``base``.

    The distinct keys are range-partitioned and sorted; a monotonically
    increasing id then numbers rows within each partition in order (its high
    bits are the partition index).  The per-partition row counts, one row per
    partition, give each partition's offset.  No step moves all keys through
    one task.
    """
    k = ident(key)
    keys = df.select(key).distinct().orderBy(key)
    numbered = cut_lineage(keys.selectExpr(k, f"monotonically_increasing_id() AS {_MID}"))
    part = f"CAST({_MID} DIV {_PART} AS BIGINT)"
    sizes = select_sql(numbered, [f"{part} AS _p", "count(1) AS _n"], group_by=[part])
    offsets = sizes.selectExpr(
        "_p", "coalesce(sum(_n) OVER (ORDER BY _p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _off")
    out = numbered.selectExpr(k, f"{part} AS _p", f"{_MID} - {part} * {_PART} AS _local").join(
        offsets, "_p")
    return out.selectExpr(k, f"CAST(_local + _off + {int(base)} AS BIGINT) AS {ident(name)}")


def log_growth(df: DataFrame, value: str, entity: str, time: str, name: str = "delta_y",
               log_name: str = "log_renda") -> DataFrame:
    """``ln(value + 1)`` and its change from the entity's previous row in
    time order (even across a gap); null on the first row or when either
    side is null."""
    v = ident(value)
    lg = f"CASE WHEN {v} IS NOT NULL AND NOT isnan({v}) AND {v} + 1 > 0 THEN ln({v} + 1) END"
    out = df.selectExpr("*", f"{lg} AS {ident(log_name)}")
    return out.selectExpr(
        "*", f"{ident(log_name)} - lag({ident(log_name)}) OVER (PARTITION BY {ident(entity)} "
             f"ORDER BY {ident(time)}) AS {ident(name)}")


def group_mean(df: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Mean of non-null ``value`` over each group, on every row of the group."""
    return df.selectExpr(
        "*", f"avg({ident(value)}) OVER (PARTITION BY {', '.join(map(ident, by))}) AS {ident(name)}")


def group_skewness(df: DataFrame, by: Sequence[str], value: str, min_count: int = 30) -> DataFrame:
    """Per group: rows, mean, sample sd and the skewness of the standardised
    values, ``mean(z^3)`` with ``z = (v - mean) / sd``.

    ``n_validos`` counts rows with a defined z (0 when sd is 0 or undefined);
    the skewness is null below ``min_count`` valid rows.  One aggregation with
    Spark's stable central moments: ``mean(z^3) = skewness * ((n-1)/n)^1.5``.
    """
    v = ident(value)
    keys = list(map(ident, by))
    agg = select_sql(df, keys + ["count(1) AS linhas", f"count({v}) AS _n", f"avg({v}) AS media",
                                 f"stddev_samp({v}) AS sd", f"skewness({v}) AS _g1"], group_by=keys)
    valid = "(CASE WHEN sd > 0 THEN _n ELSE 0 END)"
    skew = f"CASE WHEN {valid} >= {int(min_count)} THEN _g1 * power((_n - 1D) / _n, 1.5D) END"
    return agg.selectExpr(*keys, "CAST(linhas AS BIGINT) AS linhas", f"CAST({valid} AS BIGINT) AS n_validos",
                          "media", "sd", f"{skew} AS skew")


def fill_from_later_years(stats: DataFrame, group: str, year: str, value: str, weight: str,
                          after: int, name: str) -> DataFrame:
    """Keep ``value`` where present; otherwise the ``weight``-weighted mean of
    the group's non-null values in years after ``after``."""
    g, y, v, w = map(ident, (group, year, value, weight))
    later = f"{y} > {int(after)} AND {v} IS NOT NULL"
    fills = select_sql(stats, [g, f"try_divide(sum(CASE WHEN {later} THEN {v} * {w} END), "
                                  f"sum(CASE WHEN {later} THEN {w} END)) AS _fill"], group_by=[g])
    out = stats.join(fills, group, "left")
    return out.selectExpr(*map(ident, stats.columns), f"coalesce({v}, _fill) AS {ident(name)}")


def panel_profile(df: DataFrame, entity: str, time: str) -> DataFrame:
    """Rows, entities, periods, first and last period, and rows per entity
    and per period (mean, min, max); whether the key is unique.

    The rows are read once into counts per entity and period, which are
    written; three aggregations of these give one row each.
    """
    e, t = ident(entity), ident(time)
    cells = cut_lineage(select_sql(df, [e, t, "count(1) AS c"], group_by=[e, t]), "profile")
    per_entity = select_sql(select_sql(cells, [e, "sum(c) AS c"], group_by=[e]),
                            ["count(1) AS n", "avg(c) AS m", "min(c) AS lo", "max(c) AS hi"]).collect()[0]
    per_time = select_sql(select_sql(cells, [t, "sum(c) AS c"], group_by=[t]),
                          ["count(1) AS n", "avg(c) AS m", "min(c) AS lo", "max(c) AS hi",
                           f"min({t}) AS first", f"max({t}) AS last"]).collect()[0]
    keys = select_sql(cells, ["sum(c) AS rows", "max(c) AS maxc"]).collect()[0]
    row = (int(keys["rows"] or 0), per_entity["n"], per_time["n"], per_time["first"], per_time["last"],
           per_entity["m"], per_entity["lo"], per_entity["hi"], per_time["m"], per_time["lo"], per_time["hi"],
           keys["maxc"] is None or keys["maxc"] <= 1)
    schema = ("linhas bigint, clientes bigint, periodos bigint, primeiro int, ultimo int, "
              "media_por_cliente double, min_por_cliente bigint, max_por_cliente bigint, "
              "media_por_periodo double, min_por_periodo bigint, max_por_periodo bigint, chave_unica boolean")
    return df.sparkSession.createDataFrame([row], schema)


def period_gaps(df: DataFrame, entity: str, time: str) -> DataFrame:
    """Months with no row between each entity's first and last ``YYYYMM``
    period, with the number of the entity's periods before each gap.

    Gaps come from consecutive observed periods (a window over the entity's
    own rows), so no full entity x month grid is built.
    """
    e, t = ident(entity), ident(time)
    rows = df.select(entity, time).distinct().selectExpr(
        e, f"{month_number(t)} AS _m",
        f"row_number() OVER (PARTITION BY {e} ORDER BY {t}) AS _k",
        f"lead({month_number(t)}) OVER (PARTITION BY {e} ORDER BY {t}) AS _next")
    gaps = rows.filter("_next - _m > 1").selectExpr(e, "_k", "explode(sequence(_m + 1, _next - 1)) AS _g")
    return gaps.selectExpr(e, f"CAST((_g DIV 12) * 100 + (_g % 12) + 1 AS INT) AS {t}",
                           "CAST(_k AS BIGINT) AS meses_antes")


def attribute_changes(df: DataFrame, entity: str, time: str, attributes: Sequence[str]) -> DataFrame:
    """Entities whose attribute takes two or more distinct non-null values,
    with the first and last period that has a non-null value."""
    e, t = ident(entity), ident(time)
    items = ", ".join(f"named_struct('atributo', {quote(a)}, 'valor', CAST({ident(a)} AS STRING))" for a in attributes)
    long = df.selectExpr(e, t, f"explode(array({items})) AS _a").selectExpr(
        e, t, "_a.atributo AS atributo", "_a.valor AS valor").filter("valor IS NOT NULL")
    per_value = select_sql(long, [e, "atributo", "valor", f"min({t}) AS _lo", f"max({t}) AS _hi"],
                           group_by=[e, "atributo", "valor"])
    out = select_sql(per_value, [e, "atributo", "count(1) AS valores", "min(_lo) AS primeiro_mes",
                                 "max(_hi) AS ultimo_mes"], group_by=[e, "atributo"])
    return out.filter("valores >= 2").selectExpr(
        e, "atributo", "CAST(valores AS BIGINT) AS valores", "CAST(primeiro_mes AS INT) AS primeiro_mes",
        "CAST(ultimo_mes AS INT) AS ultimo_mes")
