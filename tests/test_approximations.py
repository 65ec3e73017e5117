"""The one-pass approximations stay within their stated error against exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from guidescope.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_cells_per_guide_within_five_percent(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    exact = {(r["sample"], r["barcode"]): r["n_cells"] for r in jobs.cells_per_guide_sample(spark, path).collect()}
    approx = {(r["sample"], r["barcode"]): r["approx_cells"] for r in jobs.approx_cells_per_guide(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_approx_qc_quantiles_within_rank_error(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    metrics = jobs.cell_qc_metrics(spark, path).where("total_counts > 0").toPandas()
    approx = jobs.qc_distribution_approx(spark, path).toPandas()
    exact = jobs.qc_distribution(spark, path).toPandas().set_index(["sample", "metric"])
    for row in approx.itertuples():
        values = np.sort(metrics.loc[metrics["sample"] == row.sample, row.metric].astype(float).to_numpy())
        n = len(values)
        ex = exact.loc[(row.sample, row.metric)]
        assert (row.n, row.min, row.max) == (ex["n"], ex["min"], ex["max"])
        assert row.mean == pytest.approx(ex["mean"])
        for level, got in [(0.25, row.p25), (0.5, row.median), (0.75, row.p75)]:
            lo = np.searchsorted(values, got, side="left")
            hi = np.searchsorted(values, got, side="right")
            target = level * (n - 1)
            # Some rank of the returned value lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi - 1 + 0.01 * n + 1, (row.sample, row.metric, level)
