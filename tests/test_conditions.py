"""Comparisons of two conditions against dense versions, on small made-up screens."""

from __future__ import annotations

import math

import numpy as np
import pytest

from guidescope.operators.conditions import condition_specific_effects, differentiation_shift, incomplete_beta

TABLE = "condition string, sample string, cell string, guide string, target string, gene string, value double"


@pytest.fixture(scope="module")
def case(spark):
    r = np.random.default_rng(6)
    values, groups, rows = {}, {}, []
    for condition, level in (("iPSC", [0, 2, 1, 1, 0, 1]), ("neuron", [2, 0, 1, 1, 0, 1]), ("other", [1] * 6)):
        for k in range(24):
            cell = (condition, f"{condition}-{k % 2}", f"c{k}")
            values[cell] = np.round(np.maximum(r.normal(level, 0.8), 0), 3) * np.array([1, 1, 1, 1, 0, 0]) + np.eye(6)[5] * 2.0
            targets = ["Control"] if k < 10 else ["A"] if k < 16 else ["B"] if k < 22 else ["Control", "A"] if k < 23 else ["C"]
            for target in targets:
                groups.setdefault((condition, target), []).append(cell)
                for guide in (f"{target}1", f"{target}2")[: 1 + k % 2]:
                    rows += [(*cell, guide, target, f"g{gene}", float(v)) for gene, v in enumerate(values[cell]) if v]
    return spark.createDataFrame(rows, TABLE), values, groups


def test_differentiation_shift(case):
    table, values, groups = case

    def position(cell):
        a, b = (np.mean([values[c] for c in groups[name, "Control"] if c != cell], axis=0) for name in ("iPSC", "neuron"))
        return ((values[cell] - a) * (b - a)).sum() / ((b - a) ** 2).sum()

    got = {(r["condition"], r["target"]): r for r in differentiation_shift(table).collect()}
    assert set(got) == {(c, t) for c in ("iPSC", "neuron") for t in "ABC"}
    for (condition, target), row in got.items():
        own, control = ([position(c) for c in groups[condition, t]] for t in (target, "Control"))
        assert row["n_cells"] == len(own) and math.isclose(row["shift"], np.mean(own) - np.mean(control), abs_tol=1e-9)
        u = sum((x > y) + 0.5 * (abs(x - y) < 1e-9) for x in own for y in control)
        n1, n2 = len(own), len(control)
        both = np.round([*own, *control], 9)
        ties = sum(int(n) ** 3 - int(n) for n in np.unique(both, return_counts=True)[1])
        sd = math.sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1))))
        assert math.isclose(row["p_value"], min(1, math.erfc((max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sd / math.sqrt(2))), rel_tol=1e-6)
    swapped = {(r["condition"], r["target"]): r for r in differentiation_shift(table, "neuron", "iPSC").collect()}
    assert all(math.isclose(swapped[k]["shift"], -got[k]["shift"], abs_tol=1e-9) and math.isclose(swapped[k]["p_value"], got[k]["p_value"]) for k in got)
    assert differentiation_shift(table.where("condition != 'neuron' or target != 'Control'")).count() == 0


def test_condition_specific_effects(case):
    table, values, groups = case
    got = {(r["target"], r["gene"]): r for r in condition_specific_effects(table).collect()}
    genes = [0, 1, 2, 3, 5]
    assert set(got) == {(t, f"g{g}") for t in "AB" for g in genes}
    for target in "AB":
        own = {(c, t): np.array([values[cell] for cell in groups[c, t]]) for c in ("iPSC", "neuron") for t in (target, "Control")}
        for gene in genes:
            row, x = got[target, f"g{gene}"], {k: v[:, gene] for k, v in own.items()}
            shifts = [x[c, target].mean() - x[c, "Control"].mean() for c in ("iPSC", "neuron")]
            assert np.allclose([row["shift_ipsc"], row["shift_neuron"], row["difference"]], [*shifts, shifts[1] - shifts[0]], atol=1e-9)
            v = np.array([s.var(ddof=1) / len(s) for s in x.values()])
            if gene == 5:
                assert row["p_value"] is None and row["q_value"] is None
                continue
            d = v.sum() ** 2 / (v**2 / [len(s) - 1 for s in x.values()]).sum()
            t = abs(row["difference"]) / math.sqrt(v.sum())
            # The tail of Student's t by summing its density.
            u = (np.arange(400_000) + 0.5) / 400_000 * math.atan2(math.sqrt(d), t)
            density = math.exp(math.lgamma((d + 1) / 2) - math.lgamma(d / 2)) / math.sqrt(math.pi)
            assert math.isclose(row["p_value"], 2 * density * (np.sin(u) ** (d - 1)).mean() * math.atan2(math.sqrt(d), t), rel_tol=1e-5)
            assert row["q_value"] >= row["p_value"]


def test_incomplete_beta():
    x = np.linspace(0, 1, 21)
    assert np.allclose(incomplete_beta(np.full(21, 0.5), 0.5, x), 2 / math.pi * np.arcsin(np.sqrt(x)), atol=1e-13)
    assert np.allclose(incomplete_beta(np.full(21, 3.0), 1.0, x), x**3, atol=1e-13)
    assert np.allclose(incomplete_beta(np.array([5e5]), 0.5, np.array([1e6 / (1e6 + 1.96**2)])), math.erfc(1.96 / math.sqrt(2)), rtol=1e-4)
