"""Repair of rejected rows on a few deliveries made up for the test."""

from panelspark.plans.repair import find_repairs, write_repairs
from panelspark.session import new_work_path
from panelspark.sources.tables import POSITIONS_SCHEMA


def test_repaired_rows_are_ready_for_loading(spark):
    import datetime as dt

    born, when = dt.date(1980, 1, 1), dt.datetime(2024, 4, 2)
    given = [(1, 1, "A", 202401, 10.0), (1, 2, "B", 202401, 20.0), (1, 3, "C", 202401, 20.0), (2, 1, "C", 202402, 20.0),
             (2, 2, None, 202402, 10.0),   # only A has this income
             (2, 3, "", 202402, 20.0),     # B or C, but C has a row in this month
             (2, 4, None, 202403, 20.0),   # B or C
             (2, 5, "A", 202413, 10.0),    # the extract's month is open for A
             (2, 6, "C", 0, 20.0),         # but not for C
             (2, 7, None, 0, 10.0), (2, 8, None, 202402, float("nan")), (2, 2, None, 202402, 10.0)]
    rows = [tuple({"batch_id": b, "linha": n, "cliente": c, "anomes": m, "renda": r, "DT_NASCIMENTO": born, "extraido_em": when}.get(f.name)
                  for f in POSITIONS_SCHEMA) for b, n, c, m, r in given]
    positions = spark.createDataFrame(rows, POSITIONS_SCHEMA)
    batches = spark.createDataFrame([(1, "a.csv", 202401), (2, "b.csv", 202402), (2, "b.csv", 202402)], "batch_id long, arquivo string, anomes_ref int")
    repairs = find_repairs(positions, batches)
    got = {r.linha: (r.candidatos, r.achado_cliente, r.achado_anomes) for r in repairs.collect()}
    assert got == {2: (1, "A", 202402), 3: (1, "B", 202402), 4: (2, None, None), 5: (1, "A", 202402), 6: (0, None, None),
                   7: (0, None, None), 8: (0, None, None)}
    paths = write_repairs(repairs, batches, new_work_path(spark, "repair"))
    loaded = spark.read.parquet(paths["positions"])
    assert set(POSITIONS_SCHEMA.fieldNames()) | {"mes", "ano", "arquivo"} == set(loaded.columns)
    assert sorted((r.linha, r.cliente, r.anomes) for r in loaded.collect()) == [(2, "A", 202402), (3, "B", 202402), (5, "A", 202402)]
    assert sorted(r.linha for r in spark.read.parquet(paths["quarantine"]).collect()) == [4, 6, 7, 8]
