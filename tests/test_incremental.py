"""Current-position upserts and streams: incremental equals all at once,
re-applying changes nothing, and a restart resumes without loss or copies."""

import math
import os
import tempfile

import pytest
from pyspark.sql import types as T

from panelspark.operators.upsert import KeyedTable
from panelspark.plans import intake
from panelspark.sources import extracts as X
from panelspark.sources.tables import POSITIONS_SCHEMA, Tables
from panelspark.streaming import positions as S


def _plain(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def rows_of(df, cols):
    return sorted((tuple(_plain(r[c]) for c in cols) for r in df.collect()), key=repr)


def test_merging_extracts_one_at_a_time(spark, sf0001):
    positions = Tables(spark, sf0001).investor_months
    expected = rows_of(intake.latest_positions(X.valid_positions(positions)), intake.LATEST_COLUMNS)
    folder = tempfile.mkdtemp(prefix="current-")
    ids = sorted(r[0] for r in positions.select("batch_id").distinct().collect())
    early = positions.filter(f"batch_id IN ({', '.join(map(str, ids[::2]))})")
    intake.apply_extracts(spark, early, folder)
    # Later runs add the extracts that are new, listed anywhere else or not.
    table = intake.apply_extracts(spark, positions, folder)
    assert rows_of(table.table(), intake.LATEST_COLUMNS) == expected
    again = intake.current_positions_table(spark, folder)
    assert not again.merge(early, *again.markers())
    # Re-applying every row under a new marker changes nothing.
    again.merge(intake.latest_positions(X.valid_positions(positions)), "replay")
    assert rows_of(again.table(), intake.LATEST_COLUMNS) == expected


def test_merge_that_stops_half_way_loses_nothing(spark, sf0001, monkeypatch):
    positions = Tables(spark, sf0001).investor_months
    folder = tempfile.mkdtemp(prefix="current-")
    early = positions.filter("batch_id % 2 = 0")
    before = rows_of(intake.apply_extracts(spark, early, folder).table(), intake.LATEST_COLUMNS)

    def stop(self, state):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            intake.apply_extracts(spark, positions, folder)
    assert rows_of(intake.current_positions_table(spark, folder).table(), intake.LATEST_COLUMNS) == before
    expected = rows_of(intake.latest_positions(X.valid_positions(positions)), intake.LATEST_COLUMNS)
    assert rows_of(intake.apply_extracts(spark, positions, folder).table(), intake.LATEST_COLUMNS) == expected


def test_a_large_month_is_written_by_several_tasks(spark):
    schema = T.StructType.fromDDL("cliente string, anomes int, v bigint")
    rows = spark.range(200_000).selectExpr("concat('c', id) AS cliente", "IF(id = 0, 202102, 202101) AS anomes", "id AS v")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        table = KeyedTable(spark, tempfile.mkdtemp(prefix="large-"), schema, ["cliente", "anomes"], ["v"], "anomes")
        table.merge(rows)
        first = table.table().inputFiles()
        assert len([f for f in first if "anomes=202101" in f]) > 1
        table.merge(rows.where("id < 10").selectExpr("cliente", "anomes", "-v AS v"))
        # Ten rows don't write the large month again.
        assert {f for f in first if "anomes=202101" in f} < set(table.table().inputFiles())
        assert table.table().selectExpr("count(1)", "sum(v)").first() == (200_000, 200_000 * 199_999 // 2)
        table.merge(rows.selectExpr("cliente", "anomes", "v - 1 AS v"))
    finally:
        spark.conf.set(size, before)
    assert table.table().selectExpr("count(1)", "sum(v)").first() == (200_000, 200_000 * 199_999 // 2)
    assert not any(os.path.exists(f.removeprefix("file://")) for f in first)  # what was replaced is gone


def test_many_small_merges_write_in_proportion(spark):
    """Each of 16 merges brings 10 keys, one of which an earlier merge has with a smaller value."""
    schema = T.StructType.fromDDL("cliente string, anomes int, v bigint")
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="small-"), schema, ["cliente", "anomes"], ["v"], "anomes")
    runs = []
    for i in range(16):
        table.merge(spark.range(9 * i, 9 * i + 10).selectExpr("concat('c', id) AS cliente", "202101 AS anomes", f"id + {i} AS v"), f"m{i}")
        runs.append(len(table._state()["runs"]["202101"]))
    assert runs == [(i + 1).bit_count() for i in range(16)]
    got = {r.cliente: r.v for r in table.table().collect()}
    assert got == {f"c{k}": k + min(k // 9, 15) for k in range(145)}
    assert table.merge(spark.createDataFrame([], schema), "none") and table.table().count() == 145


def test_small_files_share_a_micro_batch(spark, sf0001):
    src, work = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-")
    for p in split_by_batch(spark, sf0001, src):
        os.makedirs(os.path.join(src, "arriving"), exist_ok=True)
        os.rename(p, os.path.join(src, "arriving", os.path.basename(p)))
    for q in S.start_current_positions(spark, os.path.join(src, "arriving"), work):
        q.awaitTermination()
    assert intake.current_positions_table(spark, f"{work}/current", S.STREAM_COLUMNS).markers() == {"epoch-0"}


def split_by_batch(spark, tables_dir, out):
    """Write the positions as six Parquet files of interleaved extracts, so
    the stream sees late rows and corrections out of order."""
    df = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{tables_dir}/investor_months.parquet")
    ids = sorted((r[0] for r in df.select("batch_id").distinct().collect()), reverse=True)
    files = []
    groups = [ids[i::6] for i in range(6)]
    for i, group in enumerate(groups):
        tmp = os.path.join(out, f"_w{i:04d}")
        df.filter(f"batch_id IN ({', '.join(map(str, group))})").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        files.append(os.path.join(out, f"extract-{i:04d}.parquet"))
        os.rename(os.path.join(tmp, part), files[-1])
    return files


def test_counted_rows_take_few_ranges(spark):
    rows = [(1, n) for n in [*range(1, 3000), *range(5, 20)]] + [(2, 7), (2, 9), (2, 10)]
    first = S.row_ranges(spark.createDataFrame(rows, "batch_id bigint, linha bigint"), block=100)
    assert sorted(map(tuple, first.collect())) == [(1, 1, 2999), (2, 7, 7), (2, 9, 10)]
    more = first.unionByName(S.row_ranges(spark.createDataFrame([(2, 8), (2, 12)], "batch_id bigint, linha bigint")))
    assert sorted(map(tuple, S.joined_ranges(more).collect())) == [(1, 1, 2999), (2, 7, 10), (2, 12, 12)]


def test_stream_restart_equals_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    src = tempfile.mkdtemp(prefix="stream-src-")
    parts = split_by_batch(spark, sf0001, src)
    work = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(src, "arriving")
    os.makedirs(staged)
    half = len(parts) // 2
    for p in parts[:half]:
        os.rename(p, os.path.join(staged, os.path.basename(p)))
    for q in S.start_current_positions(spark, staged, work):
        q.awaitTermination()
    mart_q = S.start_monthly_region(spark, staged, t, work)
    mart_q.awaitTermination()
    for p in parts[half:]:
        os.rename(p, os.path.join(staged, os.path.basename(p)))
    for q in S.start_current_positions(spark, staged, work, batch_bytes=1):
        q.awaitTermination()
    S.start_monthly_region(spark, staged, t, work).awaitTermination()
    expected = rows_of(intake.latest_positions(X.valid_positions(t.investor_months), S.STREAM_COLUMNS),
                       S.STREAM_COLUMNS)
    assert rows_of(S.current_positions(spark, work), S.STREAM_COLUMNS) == expected
    from panelspark.plans.features import mart_features_from_tables
    feats = mart_features_from_tables(t)
    want = sorted((r.mes, r.regiao, r.n) for r in feats.groupBy("mes", "regiao").count().withColumnRenamed("count", "n").collect())
    got = sorted((r.mes, r.regiao, r.linhas) for r in S.monthly_region(spark, work).collect())
    assert got == want
    _, counted = S.MonthlyRegionSnapshots(spark, f"{work}/monthly_region").latest()
    assert counted.count() == t.investor_months.select("batch_id").distinct().count()  # whole extracts: one range each
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantine.count() == X.quarantine_rows(t.investor_months).count()
