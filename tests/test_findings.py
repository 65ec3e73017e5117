"""Reports on hits, cells and targets against dense pandas and NumPy versions on the small and the odd tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from guidescope.operators.findings import signature_similarity
from guidescope.plans import jobs
from guidescope.plans.screen import Screen

PAIR, CELL = ["condition", "target"], ["sample", "cell"]


class Dense:
    """Every target's cells as rows of zero-filled values over all genes."""

    def __init__(self, screen: Screen):
        table = screen.perturbation_table.toPandas()
        self.genes = sorted(table["gene"].unique())
        self.groups = {
            pair: rows.drop_duplicates([*CELL, "gene"]).pivot(index=CELL, columns="gene", values="value").reindex(columns=self.genes).fillna(0.0)
            for pair, rows in table.groupby(PAIR)
        }
        self.targets = [pair for pair in self.groups if pair[1] != "Control" and (pair[0], "Control") in self.groups]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    screen = Screen(spark, folder)
    return spark, folder, screen, Dense(screen)


def test_confirmed_hits(case, monkeypatch):
    spark, folder, screen, dense = case
    monkeypatch.setattr(jobs, "_screen", lambda *_: screen)
    hits = {(h["condition"], h["target"], h["gene"]): h["q_value"] for h in screen.hits.collect()}
    got = {tuple(row)[:3]: tuple(row)[3:] for row in jobs.confirmed_hits(spark, folder).collect()}
    assert set(got) == set(hits) and hits
    for (condition, target, gene), (q, shift, n_samples, n_agreeing, confirmed) in got.items():
        own, control = dense.groups[condition, target][gene], dense.groups[condition, "Control"][gene]
        want = own.mean() - control.mean()
        both = pd.concat([own.groupby("sample").mean(), control.groupby("sample").mean()], axis=1, join="inner")
        agreeing = sum(np.sign(a - b) == np.sign(want) and abs(a - b) > 1e-12 for a, b in both.to_numpy())
        assert q == hits[condition, target, gene] and math.isclose(shift, want, abs_tol=1e-9)
        assert (n_samples, n_agreeing, confirmed) == (len(both), agreeing, len(both) >= 2 and agreeing == len(both))


def test_responding_cells(case, monkeypatch):
    spark, folder, screen, dense = case
    monkeypatch.setattr(jobs, "_screen", lambda *_: screen)
    hits = screen.hits.toPandas().groupby(PAIR)["gene"].agg(list)
    got = {(r["condition"], r["target"], r["sample"], r["cell"]): r for r in jobs.responding_cells(spark, folder).collect()}
    assert len(got) == sum(len(dense.groups[pair]) for pair in hits.index) > 0
    for pair, genes in hits.items():
        own, c = dense.groups[pair][genes], dense.groups[pair[0], "Control"][genes].mean().to_numpy()
        for k, cell in enumerate(own.index):
            x, rest = own.to_numpy()[k], np.delete(own.to_numpy(), k, axis=0)
            row = got[(*pair, *cell)]
            assert row["n_genes"] == len(genes)
            way = rest.mean(axis=0) - c if len(rest) else np.zeros(len(c))
            if not len(rest) or np.allclose(way, 0, atol=1e-12):
                assert row["score"] is None and row["responds"] is None
                continue
            score = ((x - c) * way).sum() / (way**2).sum()
            assert math.isclose(row["score"], score, rel_tol=1e-6, abs_tol=1e-7) and row["responds"] == (row["score"] > 0.5)


@pytest.mark.parametrize("block", [128, 3])
def test_signature_similarity(case, monkeypatch, block):
    _, _, screen, dense = case
    monkeypatch.setattr("guidescope.operators.findings.SIGNATURE_BLOCK", block)
    signatures = {pair: dense.groups[pair].mean().to_numpy() - dense.groups[pair[0], "Control"].mean().to_numpy() for pair in dense.targets}
    got = {(tuple(r)[:2], tuple(r)[2:4]): r["correlation"] for r in signature_similarity(screen.group_means).collect()}
    n = len(signatures)
    assert len(got) == n * (n - 1) // 2 > 0
    for (a, b), found in got.items():
        assert a < b and math.isclose(found, np.corrcoef(signatures[a], signatures[b])[0, 1], abs_tol=1e-9)


def test_constant_signatures_have_no_correlation(spark):
    means = {"Control": [1.0, 2.0], "A": [2.0, 3.0], "B": [1.0, 4.0], "C": [0.0, 5.0]}
    rows = [("x", target, gene, value) for target, values in means.items() for gene, value in zip("gh", values)]
    rows += [("without controls", "A", gene, 1.0) for gene in "gh"]
    got = signature_similarity(spark.createDataFrame(rows, "condition string, target string, gene string, mean double")).collect()
    assert {(r["target_a"], r["target_b"]): r["correlation"] for r in got} == {("A", "B"): None, ("A", "C"): None, ("B", "C"): pytest.approx(1.0)}


def test_target_survival(case):
    spark, folder, screen, _ = case
    cells = set(map(tuple, pd.read_parquet(f"{folder}/cell_barcodes.parquet")[CELL].to_numpy()))
    rows = screen.assignments.select("target", *CELL).distinct().toPandas().dropna(subset=["target"])
    rows = rows[[pair in cells for pair in zip(rows["sample"], rows["cell"])]]
    rows["condition"] = rows["sample"].str.split("_").str[1]
    counts = {t: (int((g == "iPSC").sum()), int((g == "neuron").sum())) for t, g in rows.groupby("target")["condition"]}
    c, d = (n + 0.5 for n in counts.pop("Control", (0, 0)))
    got = {r["target"]: r for r in jobs.target_survival(spark, folder).collect()}
    assert {t: (r["ipsc_cells"], r["neuron_cells"]) for t, r in got.items()} == {t: n for t, n in counts.items() if sum(n)}
    ps = {}
    for target, (a, b) in counts.items():
        if a + b:
            a, b = a + 0.5, b + 0.5
            log = math.log((b / d) / (a / c))
            ps[target] = math.erfc(abs(log) / math.sqrt(2 * (1 / a + 1 / b + 1 / c + 1 / d)))
            assert math.isclose(got[target]["log2_ratio"], log / math.log(2), abs_tol=1e-9)
            assert math.isclose(got[target]["p_value"], ps[target], rel_tol=1e-9)
    best = 1.0
    for rank, target in reversed(list(enumerate(sorted(ps, key=ps.get), 1))):
        best = min(best, ps[target] * len(ps) / rank)
        assert math.isclose(got[target]["q_value"], best, rel_tol=1e-9)
