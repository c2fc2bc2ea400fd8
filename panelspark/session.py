"""Session helpers: shared work folder, lineage cuts and SQL statements."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def work_dir(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and streaming state.

    This is the checkpoint folder the cluster configures
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  The
    library never invents a machine-local folder: on a cluster every
    executor must see the same path.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)"
        )
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared work folder, unique to this call."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and
    read it back.

    The written table survives the loss of executors and cuts the lineage
    like a reliable checkpoint, but the plan runs once (a checkpoint of an
    unpersisted plan runs it twice: once to count, once to write), and later
    reads prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast a table whose size is bounded by construction.

    Use only for tables whose row count follows from fixed dimensions, for
    example one row per region and year, never from the data volume.
    """
    return F.broadcast(df)


def python_value(v):
    """Plain Python value of a numpy scalar (for building small result frames)."""
    import numpy as np

    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and v != v:
        return None
    return v


def rows_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small result table (model coefficients, test statistics) from rows
    computed on the driver out of fixed-size aggregates."""
    return spark.createDataFrame([tuple(python_value(v) for v in r) for r in rows], schema)


def _escape(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")


def select_sql(df: DataFrame, columns: list[str], where: str | None = None,
               group_by: list[str] | None = None) -> DataFrame:
    """Run one ``SELECT`` of SQL expressions over ``df``.

    The whole projection or aggregation is sent to the JVM as one statement,
    which matters for wide aggregations (cross-products of many terms).
    """
    query = "SELECT " + ", ".join(_escape(c) for c in columns) + " FROM {t}"
    if where:
        query += " WHERE " + _escape(where)
    if group_by:
        query += " GROUP BY " + ", ".join(_escape(g) for g in group_by)
    return df.sparkSession.sql(query, t=df)
