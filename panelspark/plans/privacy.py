"""How easily clients could be told apart by their personal attributes."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.columns import ident
from panelspark.operators.dedupe import keep_first
from panelspark.plans.features import DELIVERY_ORDER, FIRST_ROWS_CTE
from panelspark.session import rows_frame, select_sql
from panelspark.sources.extracts import valid_rows
from panelspark.sources.tables import Tables

PERSONAL_ATTRIBUTES = ["SEXO", "DT_NASCIMENTO", "UF_CADASTRO", "EST_CIVIL", "ESCOLAR", "DS_OCUPACAO"]


def singled_out(people: DataFrame, attributes: list[str]) -> DataFrame:
    """For each non-empty subset of ``attributes``: the groups of people who agree
    on all of it, those alone in their group, and the largest group.

    Null agrees with null only. People are first counted per full combination,
    and all subsets come from those counts in one grouping, in which no group
    needs its members. An empty table gives zeros and a null share.
    """
    names = [ident(a) for a in attributes]
    full = select_sql(people, [*names, "count(1) AS n"], group_by=names)
    groups = select_sql(full, ["grouping_id() AS fora", "sum(n) AS n"], group_by=[f"CUBE({', '.join(names)})"])
    sizes = select_sql(groups, ["fora", "count(1) AS grupos", "count_if(n = 1) AS unicos", "max(n) AS maior", "sum(n) AS total"], group_by=["fora"])
    # A set bit of the grouping id is an attribute left out, the last one in the lowest bit.
    last = len(attributes) - 1
    subsets = [("+".join(a for i, a in enumerate(attributes) if not out >> last - i & 1), out) for out in range(2 ** len(attributes) - 1)]
    return rows_frame(people.sparkSession, subsets, "atributos string, fora bigint").join(sizes, "fora", "left").selectExpr(
        "atributos", "coalesce(grupos, 0L) AS grupos", "coalesce(unicos, 0L) AS clientes_unicos", "coalesce(maior, 0L) AS maior_grupo",
        "unicos / total AS proporcao_unicos")


def reidentification_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients singled out by each combination of attributes in their newest month."""
    rows = valid_rows(Tables(spark, tables_dir).investor_months)
    newest = keep_first(rows, ["cliente"], ["-anomes", *DELIVERY_ORDER], PERSONAL_ATTRIBUTES)
    return singled_out(newest, PERSONAL_ATTRIBUTES)


def _subset_sql(subset: tuple[str, ...]) -> str:
    return (f"SELECT '{'+'.join(subset)}' AS atributos, count(*) AS grupos, count(*) FILTER (n = 1) AS clientes_unicos, "
            "CAST(coalesce(max(n), 0) AS BIGINT) AS maior_grupo, count(*) FILTER (n = 1) / sum(n) AS proporcao_unicos "
            f"FROM (SELECT count(*) AS n FROM newest GROUP BY {', '.join(subset)})")


REIDENTIFICATION_RISK_SQL = "WITH " + FIRST_ROWS_CTE + """,
newest AS (SELECT * FROM first_rows QUALIFY row_number() OVER (PARTITION BY cliente ORDER BY anomes DESC) = 1)
""" + " UNION ALL ".join(_subset_sql(s) for r in range(1, 7) for s in combinations(PERSONAL_ATTRIBUTES, r))
