"""The guide ranking against a dense pandas model of the same steps, on the sf0.01 tables.

The model starts from the library's trimmed labelled table and chosen genes,
builds every group's full cells-by-genes block with zeros filled in, and
computes medians, the control profile, the rank test (mid-ranks, tie
correction, continuity 0.5), Fisher's statistic and Benjamini-Hochberg
q-values directly.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from guidescope.plans.screen import Screen


def _upper(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def _mann_whitney(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    x, y = np.round(x, 9), np.round(y, 9)
    n1, n2 = len(x), len(y)
    ranks = pd.Series(np.concatenate([x, y])).rank(method="average").to_numpy()
    u1 = ranks[:n1].sum() - n1 * (n1 + 1) / 2
    u = max(u1, n1 * n2 - u1)
    _, ties = np.unique(np.concatenate([x, y]), return_counts=True)
    n = n1 + n2
    if ties.max() == 1 and max(n1, n2) <= 8:
        pytest.skip("exact branch is covered by the worked examples")
    var = n1 * n2 / 12 * ((n + 1) - (ties ** 3 - ties).sum() / (n * (n - 1)))
    if var <= 0:
        return u1, 1.0
    return u1, min(1.0, 2 * _upper((u - n1 * n2 / 2 - 0.5) / math.sqrt(var)))


def _bh(p: pd.Series) -> pd.Series:
    order = p.sort_values()
    m = len(order)
    raw = order.to_numpy() * m / np.arange(1, m + 1)
    q = np.minimum.accumulate(raw[::-1])[::-1]
    return pd.Series(np.minimum(q, 1.0), index=order.index)


@pytest.fixture(scope="module")
def screen(spark, data_dir):
    return Screen(spark, os.path.join(data_dir, "sf0.01"))


def test_assessment_matches_dense_model(screen):
    table = screen.trimmed_table.toPandas()
    genes = sorted(r["gene"] for r in screen.variable_genes.collect())
    assert len(genes) >= 2
    keys = ["condition", "target", "guide", "is_control"]
    cells = table[keys + ["sample", "cell"]].drop_duplicates()
    values = table[table["gene"].isin(genes)].drop_duplicates(keys + ["sample", "cell", "gene"])

    medians = {}
    for key, members in cells.groupby(keys):
        block = pd.DataFrame(0.0, index=pd.MultiIndex.from_frame(members[["sample", "cell"]]), columns=genes)
        mine = values.set_index(keys).loc[[key]] if key in values.set_index(keys).index else values.iloc[0:0]
        for row in mine.itertuples():
            block.loc[(row.sample, row.cell), row.gene] = row.value
        medians[key] = block.median(axis=0).to_numpy()

    control = {}
    for cond in cells["condition"].unique():
        ctrl = [m for k, m in medians.items() if k[0] == cond and k[3]]
        control[cond] = np.median(np.vstack(ctrl), axis=0)

    rows = []
    for (cond, target, guide, is_ctrl), med in medians.items():
        if is_ctrl or target is None:
            continue
        stat, p = _mann_whitney(med, control[cond])
        rows.append((cond, target, guide, stat, p))
    model = pd.DataFrame(rows, columns=["condition", "target", "guide", "stat", "p_value"])
    model["q_value"] = model.groupby("condition")["p_value"].transform(_bh)
    n_cells = cells.groupby(["condition", "target", "guide"]).size().rename("n_cells").reset_index()
    model = model.merge(n_cells, on=["condition", "target", "guide"])

    got = screen.assessment.toPandas()
    merged = model.merge(got, on=["condition", "target", "guide"], suffixes=("_model", ""))
    assert len(merged) == len(model) == len(got)
    for col in ["stat", "p_value", "q_value"]:
        assert merged[col].to_numpy() == pytest.approx(merged[f"{col}_model"].to_numpy(), rel=1e-9, abs=1e-12)
    assert (merged["n_cells"] == merged["n_cells_model"]).all()
    finite = merged["q_value"] > 0
    assert merged.loc[finite, "log_q_value"].to_numpy() == pytest.approx(-np.log10(merged.loc[finite, "q_value"]))


def test_chosen_genes_match_dense_pca(screen):
    means = screen.trimmed_means.toPandas().pivot_table(
        index="gene", columns=["condition", "target"], values="mean"
    )
    x = means.to_numpy()
    centred = x - x.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    scores = pd.Series(np.abs(centred @ vecs[:, -2]), index=means.index)
    limit = np.percentile(scores.to_numpy(), 99)
    expected = sorted(scores[scores > limit].index)
    got = sorted(r["gene"] for r in screen.variable_genes.collect())
    assert got == expected
