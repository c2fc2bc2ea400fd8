"""Headed CSV and Parquet readers and writers for published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T



def write_csv_table(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with a headed UTF-8 CSV.

    With ``single_file`` the (small) table is written by one task; large
    tables should pass ``single_file=False``.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", "").csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV written by :func:`write_csv_table` with a declared schema.

    An empty field reads as null, except that string columns keep an empty
    string written as ``""``.
    """
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("mode", "FAILFAST").csv(path))


def write_parquet_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                        sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with Parquet, optionally partitioned and range-sorted.

    ``sort_by`` range-partitions the rows and sorts each partition, so the
    files hold consecutive key ranges in order.
    """
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
