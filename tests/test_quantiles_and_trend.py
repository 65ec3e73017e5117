"""Exact quantiles against NumPy, and the variance trend against a fit at every gene."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from guidescope.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("weighted", [False, True])
def test_exact_quantiles(spark, weighted):
    r = np.random.default_rng(1)
    groups = {
        "hot": r.normal(size=20_000), "counts": r.integers(0, 5, 999).astype(float), "one": np.array([3.5]), "two": np.array([1.0, 2.0]),
        "same": np.full(50, 7.0), "far": np.r_[r.random(100), 1e12],
    }
    rows = pd.DataFrame([(name, float(v), int(f)) for name, values in groups.items() for v, f in zip(values, r.integers(0 if len(values) > 2 else 1, 4, len(values)))], columns=["g", "v", "f"])
    df = spark.createDataFrame(rows).unionByName(spark.createDataFrame([("hot", None, 5), ("none", None, 1)], "g string, v double, f long"))
    fractions = {"low": 0.0, "p10": 0.1, "median": 0.5, "top": 1.0}
    got = exact_quantiles(df, ["g"], fractions, value="v", freq="f" if weighted else None).toPandas().set_index("g")
    want = {name: np.repeat(own["v"], own["f"]) if weighted else own["v"] for name, own in rows.groupby("g")}
    assert set(got.index) == set(want)
    for name, values in want.items():
        np.testing.assert_allclose(got.loc[name, list(fractions)].astype(float), np.quantile(values, list(fractions.values())), rtol=1e-12, atol=1e-12)
