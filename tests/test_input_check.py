"""Counts of missing and unrecognised values in a delivery."""

import pytest

from panelspark.plans.intake import input_counts

SCHEMA = "batch_id long, linha long, cliente string, anomes int, renda double, SEXO string, UF_CADASTRO string, EST_CIVIL int"


def test_counts_missing_and_invalid_values(spark):
    # Rows made up for the test; the last one repeats the first.
    rows = [(1, 1, "a", 202101, 1.0, "m", " SP", 10), (1, 2, "", 202113, float("nan"), None, "SP", 12),
            (1, 3, None, 20211, None, "F", "", None), (1, 1, "a", 202101, 1.0, "m", " SP", 10)]
    got = {r.coluna: tuple(r)[1:] for r in input_counts(spark.createDataFrame(rows, SCHEMA), ["SP", "RJ"]).collect()}
    assert len(got) == 21
    assert got["cliente"] == (True, True, 3, 2, 0)
    assert got["anomes"] == (True, True, 3, 0, 2)
    assert got["renda"] == (True, True, 3, 2, 0)
    assert got["SEXO"] == (False, True, 3, 1, 1)
    assert got["UF_CADASTRO"] == (False, True, 3, 1, 1)
    assert got["EST_CIVIL"] == (False, True, 3, 1, 1)
    assert got["ESCOLAR"] == (False, False, 3, None, None)


def test_an_absent_required_column_is_named(spark):
    with pytest.raises(ValueError, match="renda"):
        input_counts(spark.createDataFrame([], SCHEMA).drop("renda"), ["SP"])


def test_empty_delivery(spark):
    assert {r.linhas for r in input_counts(spark.createDataFrame([], SCHEMA), []).collect()} == {0}
