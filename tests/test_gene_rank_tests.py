"""Per-gene rank tests against a brute-force pandas computation on the sf0.001 tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from guidescope.operators.assessment import gene_rank_tests
from guidescope.plans.screen import Screen


def _test(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    x, y = np.round(x, 9), np.round(y, 9)
    n1, n2 = len(x), len(y)
    pooled = np.concatenate([x, y])
    ranks = pd.Series(pooled).rank(method="average").to_numpy()
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    u = max(u1, n1 * n2 - u1)
    _, ties = np.unique(pooled, return_counts=True)
    n = n1 + n2
    var = n1 * n2 / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1)))
    if var <= 0:
        return u1, 1.0
    z = (u - n1 * n2 / 2 - 0.5) / math.sqrt(var)
    return u1, min(1.0, math.erfc(z / math.sqrt(2.0)))


def test_gene_rank_tests_match_brute_force(spark, data_dir):
    table = Screen(spark, os.path.join(data_dir, "sf0.001")).perturbation_table
    got = gene_rank_tests(table).toPandas().set_index(["condition", "target", "gene"])
    pdf = table.toPandas()
    cells = pdf[["condition", "target", "sample", "cell"]].drop_duplicates()
    values = pdf.drop_duplicates(["condition", "target", "sample", "cell", "gene"])
    genes = sorted(pdf["gene"].unique())
    checked = 0
    rng = np.random.default_rng(1)
    for (cond, target), members in cells.groupby(["condition", "target"]):
        if target == "Control":
            continue
        controls = cells[(cells["condition"] == cond) & (cells["target"] == "Control")]
        for gene in rng.choice(genes, size=min(25, len(genes)), replace=False):
            def sample(who, tgt):
                v = values[(values["condition"] == cond) & (values["target"] == tgt) & (values["gene"] == gene)]
                return who.merge(v[["sample", "cell", "value"]], on=["sample", "cell"], how="left")["value"].fillna(0.0)
            x, y = sample(members, target).to_numpy(), sample(controls, "Control").to_numpy()
            stat, p = _test(x, y)
            row = got.loc[(cond, target, gene)]
            assert (row["n1"], row["n2"]) == (len(x), len(y))
            assert row["stat"] == pytest.approx(stat)
            assert row["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)
            checked += 1
    assert checked > 100
    for _, group in got.groupby(level=["condition", "target"]):
        assert (group["q_value"] >= group["p_value"] - 1e-15).all() and (group["q_value"] <= 1).all()
