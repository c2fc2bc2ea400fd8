"""Seeded synthetic stand-in of the client-month panel.

The stand-in has as many clients as the real panel, numbered from 1; nothing
about one of them comes from one real client. What is taken over are counts and
moments of the whole panel: how many clients start in each month and how long
they stay, shares of common codes and texts, and how often and how much each
product is held. Each value is drawn by a hash of seed, client number, month and
field, so rows don't depend on partitioning, task order or retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import ident, month_number, quote
from panelspark.plans import config as C
from panelspark.session import select_sql
from panelspark.sources.extracts import valid_positions
from panelspark.sources.tables import Tables

# Drawn once for each client; the risk profile is drawn anew each year.
CODES = {"SEXO": "STRING", "UF_CADASTRO": "STRING", "EST_CIVIL": "INT", "ESCOLAR": "INT", "CD_PRFL_API": "INT",
         "DS_OCUPACAO": "STRING", "NM_TIP_CTRA": "STRING"}
AMOUNTS = [*C.ALL_HOLDINGS, "renda"]


def uniform(seed: int, *parts: str) -> str:
    """SQL of a number in (0, 1) that hashes ``parts``."""
    return f"((shiftrightunsigned(xxhash64({int(seed)}, {', '.join(parts)}), 11) + 0.5D) / {float(1 << 53)!r}D)"


def normal(seed: int, *parts: str) -> str:
    """SQL of a standard normal number that hashes ``parts``."""
    radius, turn = uniform(seed, *parts, "'radius'"), uniform(seed, *parts, "'turn'")
    return f"(sqrt(-2D * ln({radius})) * cos(2D * pi() * {turn}))"


def draw(u: str, weights: dict, kind: str) -> str:
    """SQL that picks a key of ``weights`` by its share, for a uniform ``u``."""
    total, reached, cases = sum(weights.values()), 0.0, []
    for value, weight in weights.items():
        reached += weight / total
        cases.append(f"WHEN {u} <= {reached!r}D THEN {quote(value)}")
    last = quote(next(reversed(weights))) if weights else "NULL"
    return f"CAST(CASE {' '.join(cases)} ELSE {last} END AS {kind})" if cases else f"CAST(NULL AS {kind})"


@dataclass
class PanelShape:
    """Counts and moments of a whole panel; its size doesn't grow with the panel."""

    clients: int
    starts: dict[int, int]
    stays: dict[int, int]
    codes: dict[str, dict]
    amounts: dict[str, tuple[float, float, float]]  # share of positive values, mean and deviation of their logs


def panel_shape(positions: DataFrame, least_share: float = 0.01) -> PanelShape:
    """Measure a panel. Only codes and texts in at least ``least_share`` of the
    rows are taken over: rare ones could point to a person."""
    spans = select_sql(positions, [f"min({month_number('anomes')}) AS start", f"max({month_number('anomes')}) AS stop"], group_by=["cliente"])
    starts = dict(sorted(tuple(r) for r in spans.groupBy("start").count().collect()))
    stays = dict(sorted(tuple(r) for r in spans.selectExpr("stop - start AS stay").groupBy("stay").count().collect()))
    rows = positions.count()
    codes = {}
    for c in CODES:
        common = positions.groupBy(c).count().where(f"{ident(c)} IS NOT NULL AND count >= {least_share * rows!r}D")
        codes[c] = dict(sorted(tuple(r) for r in common.collect()))
    held = {a: f"CASE WHEN {ident(a)} > 0 AND NOT isnan({ident(a)}) THEN ln({ident(a)}) END" for a in AMOUNTS}
    row = select_sql(positions, [f"struct(count({x}) / greatest(count(1), 1), avg({x}), stddev_pop({x})) AS {ident(a)}" for a, x in held.items()]).first()
    return PanelShape(sum(starts.values()), starts, stays, codes, {a: tuple(v or 0.0 for v in row[a]) for a in AMOUNTS})


def client_grid(spark: SparkSession, shape: PanelShape, seed: int) -> DataFrame:
    """Numbered clients and their months: start and stay are drawn apart."""
    last = max(shape.starts, default=0)
    start, stay = (draw(uniform(seed, "id", quote(name)), w, "INT") for name, w in (("start", shape.starts), ("stay", shape.stays)))
    months = spark.range(1, shape.clients + 1).selectExpr("id", f"{start} AS m0", f"{stay} AS n")
    months = months.selectExpr("id", f"explode(sequence(m0, greatest(m0, least(m0 + n, {last})))) AS m")
    return months.selectExpr("id", "CAST((m DIV 12) * 100 + (m % 12) + 1 AS INT) AS anomes")


def synthesize(grid: DataFrame, shape: PanelShape, seed: int) -> DataFrame:
    """Attributes, balances and income over a grid of client numbers and months."""
    year = "CAST(anomes DIV 100 AS INT)"
    columns = ["concat('SY', lpad(id, 11, '0')) AS cliente", "anomes",
               f"date_add(DATE'1940-01-01', CAST(floor({uniform(seed, 'id', quote('birth'))} * 25000) AS INT)) AS DT_NASCIMENTO"]
    for c, kind in CODES.items():
        of = [quote(c), "id", year] if c == "CD_PRFL_API" else [quote(c), "id"]
        columns.append(f"{draw(uniform(seed, *of), shape.codes[c], kind)} AS {ident(c)}")
    for a, (share, mean, deviation) in shape.amounts.items():
        of = [quote(a), "id", year if a == "renda" else "anomes"]
        amount = f"exp({mean!r}D + {deviation!r}D * {normal(seed, *of)})"
        columns.append(f"CASE WHEN {uniform(seed, *of)} < {share!r}D THEN {amount} ELSE 0D END AS {ident(a)}")
    return grid.selectExpr(*columns)


def synthesize_panel(spark: SparkSession, tables_dir: str, seed: int = 20240101) -> DataFrame:
    """A synthetic panel that can be shared in place of the delivered one."""
    shape = panel_shape(valid_positions(Tables(spark, tables_dir).investor_months))
    return synthesize(client_grid(spark, shape, seed), shape, seed)
