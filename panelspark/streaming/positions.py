"""Structured Streaming jobs over arriving position rows.

* :func:`start_current_positions` keeps the current client-month table: each
  micro-batch merges its rows into the month-partitioned table, where the row
  with the latest extraction wins (ties to the smallest ordinal).  A merge
  writes about as much as it brings, however large the table is.  Invalid rows
  go to a quarantine table through an exactly-once file sink.
* :func:`start_monthly_region` keeps the monthly regional diversification
  mart: each micro-batch adds its new rows to a new snapshot of the (small)
  mart. Which rows were counted is kept as ranges of row numbers per extract, so
  a reloaded extract counts once and a complete extract takes one range, however
  many rows it has.

Arrival order does not matter: the later extraction always wins and sums
are order-free, so no watermark is needed and no late row is dropped.
Micro-batches are cut by size, since each has a fixed cost and a delivery may
come as many small files.  At cluster scale set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider, since the quarantine's state grows with the rejected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelspark.plans.features import MART_FEATURES_CTE, VALID_ROWS_CTE
from panelspark.plans.features import mart_row_features, occupation_rules, region_dimension
from panelspark.session import select_sql
from panelspark.sources.extracts import is_valid_row, rejection_reason, valid_positions
from panelspark.sources.tables import POSITIONS_SCHEMA, Tables

STREAM_COLUMNS = ["cliente", "anomes", "batch_id", "linha", "extraido_em", "renda", "MULTIMERCADOS", "RENDA_VARIAVEL"]


BATCH_BYTES = 1 << 30  # files that a micro-batch reads, at least one


def position_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Position rows read as a stream of Parquet files with the declared schema."""
    return (spark.readStream.schema(POSITIONS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(path))


def start_current_positions(spark: SparkSession, source: str, folder: str,
                            columns: list[str] = STREAM_COLUMNS, available_now: bool = True,
                            batch_bytes: int = BATCH_BYTES) -> list[StreamingQuery]:
    """Start the current-position stream and its quarantine stream.

    ``folder`` holds the table (``current``), the quarantine (``quarantine``)
    and both checkpoints; restarting with the same folder resumes.
    """
    from panelspark.plans.intake import current_positions_table, latest_positions

    table = current_positions_table(spark, f"{folder}/current", columns)
    stream = position_stream(spark, source, batch_bytes)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.merge(latest_positions(batch, columns), f"epoch-{epoch}")

    # The table itself lets the later row win, so the stream keeps no state.
    writer = stream.filter(is_valid_row()).select(*columns).writeStream.foreachBatch(upsert) \
        .option("checkpointLocation", f"{folder}/_checkpoint/current")
    rejected = stream.selectExpr("batch_id", "linha", "cliente", "anomes", "extraido_em",
                                 f"{rejection_reason()} AS motivo").filter("motivo IS NOT NULL") \
        .dropDuplicates(["batch_id", "linha"])
    qwriter = rejected.writeStream.outputMode("append").format("parquet") \
        .option("path", f"{folder}/quarantine").option("checkpointLocation", f"{folder}/_checkpoint/quarantine")
    if available_now:
        writer, qwriter = writer.trigger(availableNow=True), qwriter.trigger(availableNow=True)
    return [writer.start(), qwriter.start()]


def current_positions(spark: SparkSession, folder: str, columns: list[str] = STREAM_COLUMNS) -> DataFrame:
    from panelspark.plans.intake import current_positions_table

    return current_positions_table(spark, f"{folder}/current", columns).table()


def row_ranges(rows: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Ranges ``de`` to ``ate`` of consecutive ``linha`` per ``batch_id``. They are
    found block by block, so that a large extract isn't put in order by one task."""
    part = f"PARTITION BY batch_id, linha DIV {block}"
    placed = rows.selectExpr("batch_id", "linha", f"linha DIV {block} AS b", f"linha - dense_rank() OVER ({part} ORDER BY linha) AS gap")
    return joined_ranges(select_sql(placed, ["batch_id", "min(linha) AS de", "max(linha) AS ate"], group_by=["batch_id", "b", "gap"]))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """The same row numbers in as few ranges as possible."""
    order = "(PARTITION BY batch_id ORDER BY de, ate"
    opens = ranges.selectExpr("*", f"coalesce(de > max(ate) OVER {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1, TRUE) AS opens")
    numbered = opens.selectExpr("*", f"count_if(opens) OVER {order}) AS n")
    return select_sql(numbered, ["batch_id", "min(de) AS de", "max(ate) AS ate"], group_by=["batch_id", "n"])


class MonthlyRegionSnapshots:
    """The monthly regional mart written as one snapshot per micro-batch, with
    the ranges of rows that it counts.

    Both are small: one row per month and region, and a few ranges per extract.
    The mart is written last and completes the snapshot; a replayed micro-batch
    writes its own snapshot again from the one before.
    """

    MART = "mes date, regiao string, soma double, linhas bigint"
    COUNTED = "batch_id bigint, de bigint, ate bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _epochs(self) -> list[int]:
        jvm = self.spark._jvm
        path_cls = jvm.org.apache.hadoop.fs.Path
        fs = path_cls(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(path_cls(f"{self.folder}/mart")):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(path_cls(f"{self.folder}/mart"))]
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("epoch=")
                      and fs.exists(path_cls(f"{self.folder}/mart/{n}/_SUCCESS")))

    def latest(self, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Mart and counted ranges of the last snapshot, or the last before an epoch."""
        epochs = [e for e in self._epochs() if before is None or e < before]
        return tuple(self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/epoch={epochs[-1]}") if epochs else self.spark.createDataFrame([], schema)
                     for name, schema in (("mart", self.MART), ("counted", self.COUNTED)))

    def add(self, rows: DataFrame, regions: DataFrame, rules: list[tuple[str, int, str]], epoch: int) -> None:
        """Count the delivered ``rows`` that no earlier snapshot counts."""
        mart, counted = self.latest(before=epoch)
        known = counted.groupBy("batch_id").agg(F.collect_list(F.struct("de", "ate")).alias("_known"))
        fresh = rows.join(known, "batch_id", "left").where("NOT coalesce(exists(_known, r -> linha BETWEEN r.de AND r.ate), FALSE)").drop("_known")
        features = mart_row_features(valid_positions(fresh), regions, rules)
        sums = select_sql(features, ["mes", "regiao", "sum(diver) AS soma", "count(1) AS linhas"], group_by=["mes", "regiao"])
        joined_ranges(counted.unionByName(row_ranges(rows))).coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/counted/epoch={epoch}")
        total = select_sql(mart.unionByName(sums), ["mes", "regiao", "sum(soma) AS soma", "sum(linhas) AS linhas"], group_by=["mes", "regiao"])
        total.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/mart/epoch={epoch}")

    def mart(self) -> DataFrame:
        return self.latest()[0].selectExpr("mes", "regiao", "soma / linhas AS diver", "linhas")


def start_monthly_region(spark: SparkSession, source: str, tables: Tables, folder: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the monthly regional mart stream (checkpoint and snapshots in ``folder``)."""
    regions = region_dimension(tables.state_regions, tables.region_indicators)
    rules = occupation_rules(tables.occupation_rules)
    snapshots = MonthlyRegionSnapshots(spark, f"{folder}/monthly_region")
    writer = position_stream(spark, source).writeStream.foreachBatch(lambda df, epoch: snapshots.add(df, regions, rules, epoch)) \
        .option("checkpointLocation", f"{folder}/_checkpoint/mart")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def monthly_region(spark: SparkSession, folder: str) -> DataFrame:
    return MonthlyRegionSnapshots(spark, f"{folder}/monthly_region").mart()


# Query entry points: the stream is run over all available rows, then the
# resulting table is read.

def latest_positions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from panelspark.session import new_work_path
    from panelspark.sources.tables import table_glob

    folder = new_work_path(spark, "current_positions_stream")
    for q in start_current_positions(spark, table_glob(tables_dir, "investor_months"), folder):
        q.awaitTermination()
    return current_positions(spark, folder)


def stream_monthly_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    from panelspark.session import new_work_path
    from panelspark.sources.tables import table_glob

    folder = new_work_path(spark, "monthly_region_stream")
    start_monthly_region(spark, table_glob(tables_dir, "investor_months"), Tables(spark, tables_dir),
                         folder).awaitTermination()
    return monthly_region(spark, folder)


# Reference SQL (DuckDB): the tables the streams converge to once every row is read.

LATEST_POSITIONS_STREAM_SQL = "WITH " + VALID_ROWS_CTE + f""",
latest AS (SELECT * FROM valid
           QUALIFY row_number() OVER (PARTITION BY cliente, anomes ORDER BY extraido_em DESC, linha ASC) = 1)
SELECT {", ".join(STREAM_COLUMNS)} FROM latest"""

STREAM_MONTHLY_REGION_SQL = "WITH " + MART_FEATURES_CTE + """
SELECT mes, regiao, avg(diver) AS diver, CAST(count(*) AS BIGINT) AS linhas FROM mart_features GROUP BY mes, regiao"""
