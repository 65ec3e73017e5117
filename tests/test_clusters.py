"""Cell clusters against a dense k-means with many starts, and on tables with few different cells."""

from __future__ import annotations

import os

import numpy as np
import pytest

from guidescope.operators.clusters import cluster_cells, filled_clusters
from guidescope.plans import jobs

CELL = ["sample", "cell"]


def explained(values: np.ndarray, cluster: np.ndarray) -> float:
    within = sum(((own - own.mean(axis=0)) ** 2).sum() for own in (values[cluster == c] for c in np.unique(cluster)))
    return 1 - within / ((values - values.mean(axis=0)) ** 2).sum()


def dense_clusters(values: np.ndarray, k: int, seed: int) -> np.ndarray:
    r = np.random.default_rng(seed)
    centres = values[[r.integers(len(values))]]
    for _ in range(k - 1):
        near = ((values[:, None] - centres) ** 2).sum(axis=2).min(axis=1) if len(values) < 400 else np.ones(len(values))
        centres = np.vstack([centres, values[r.choice(len(values), p=near / near.sum())]])
    for _ in range(50):
        cluster = ((centres**2).sum(axis=1) - 2 * values @ centres.T).argmin(axis=1)
        centres = np.array([values[cluster == c].mean(axis=0) if (cluster == c).any() else centres[c] for c in range(k)])
    return cluster


def test_clusters_are_about_as_tight_as_the_best_known(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    norm = jobs.normalize_log2(spark, folder).toPandas()
    shared = norm.groupby("gene")["sample"].nunique() == norm["sample"].nunique()
    dense = norm[norm["gene"].isin(shared[shared].index)].pivot(index=CELL, columns="gene", values="norm").fillna(0.0)
    runs = [jobs.cluster_cells(spark, folder).toPandas().set_index(CELL)["cluster"].sort_index() for _ in range(2)]
    assert runs[0].equals(runs[1]) and set(runs[0]) == set(range(10)) and len(runs[0]) == norm[CELL].drop_duplicates().shape[0]
    values = dense.to_numpy()
    best = max(explained(values, dense_clusters(values, 10, seed)) for seed in range(40))
    assert explained(values, runs[0].loc[dense.index].to_numpy()) >= 0.9 * best


@pytest.mark.parametrize("k", [2, 3, 5])
def test_few_different_cells(spark, k):
    rows = [(s, f"c{n}", gene, float(value)) for s in "ab" for n in range(6) for gene, value in (("g", n % 3), ("h", 1))]
    rows += [("a", "c9", "only in a", 4.0)]
    norm = spark.createDataFrame(rows, "sample string, cell string, gene string, norm double")
    got = {(r["sample"], r["cell"]): r["cluster"] for r in cluster_cells(norm, k=k, starts=2).collect()}
    assert len(got) == 13 and set(got.values()) == set(range(min(k, 4)))
    if k == 5:
        assert len({(c, n[1:] == "9" or int(n[1:]) % 3) for (_, n), c in got.items()}) == 4


def test_empty_clusters_are_filled(spark):
    placed = spark.createDataFrame([("a", f"c{n}", f"v{n % 4}", 2) for n in range(8)], "sample string, cell string, content string, cluster int")
    got = filled_clusters(placed, 3).collect()
    assert {r["cluster"] for r in got} == {0, 1, 2} and len(got) == 8
    assert len({(r["content"], r["cluster"]) for r in got}) == 4
