"""Synthetic panel, statistical-file ingest and the written tables."""

import os
import tempfile


from panelspark.sources import synthetic
from panelspark.sources.files import read_csv_table, write_csv_table



def test_synthetic_panel_keeps_no_client(spark, sf0001):
    real = spark.read.parquet(f"{sf0001}/investor_months.parquet")
    shape = synthetic.panel_shape(real.where("cliente <> '' AND anomes BETWEEN 202101 AND 202412"))
    grid = synthetic.client_grid(spark, shape, 11)
    a = synthetic.synthesize(grid, shape, 11)
    rows = sorted(map(str, a.collect()))
    assert rows == sorted(map(str, synthetic.synthesize(grid.repartition(13), shape, 11).collect()))
    assert rows != sorted(map(str, synthetic.synthesize(grid, shape, 12).collect()))
    assert a.select("cliente").distinct().count() == shape.clients
    # Keys are plain numbers, so no hash of a real key leads to one.
    keys = {r[0] for r in a.select("cliente").distinct().collect()}
    assert keys == {f"SY{i:011d}" for i in range(1, shape.clients + 1)}
    share = a.where("SEXO = 'M'").count() / a.count()
    assert abs(share - shape.codes["SEXO"]["M"] / sum(shape.codes["SEXO"].values())) < 0.15

def test_csv_round_trip(spark):
    df = spark.createDataFrame([("Não Identificada", "Até 20k", 0.5, 3), ("Sul", "Acima de 20k", None, 0)],
                               "regiao string, faixa_renda string, d double, n bigint")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "mart")
    write_csv_table(df, path)
    assert sorted(map(tuple, read_csv_table(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))
