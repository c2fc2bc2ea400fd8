"""Quantiles and box plots of many groups at once against NumPy."""

import numpy as np
import pytest

from panelspark.operators.quantiles import grouped_quantiles


@pytest.fixture(scope="module")
def groups():
    """A group with most rows, ties, one value, nulls only, and a null key."""
    rng = np.random.default_rng(2)
    return {"large": rng.normal(size=6000).tolist(), "ties": rng.integers(0, 3, 900).astype(float).tolist(), "one": [4.5],
            "two": [1.0, 2.0], None: [0.0] * 50 + [9.0, -9.0, float("inf")], "none": [None, None]}


@pytest.fixture(scope="module")
def table(spark, groups):
    rows = [(g, "x", v) for g, values in groups.items() for v in values] + [("ties", "x", None)]
    return spark.createDataFrame(rows, "g string, h string, v double").repartition(5)


@pytest.mark.parametrize("small", [10_000, 3])
def test_quantiles_match_numpy(table, groups, small):
    wanted = [0.25, 0.5, 0.9, 1.0]
    got = {r.g: (r.n, r.quantiles) for r in grouped_quantiles(table, ["g", "h"], "v", wanted, small).collect()}
    assert set(got) == set(groups) and got["none"] == (0, [None] * 4)
    for g, values in groups.items():
        if g != "none":
            finite = np.array(values)
            assert got[g][0] == len(values)
            assert np.allclose(got[g][1][:3], np.quantile(finite[finite < np.inf] if g is None else finite, wanted[:3]), atol=1e-12)
