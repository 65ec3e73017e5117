"""Worked examples of the statistics, on small tables the tests build."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from guidescope.functions.columns import normal_upper_tail
from guidescope.operators import pca, stats
from guidescope.operators.perturbation import guide_median_profile


def _rank_test(spark, xs, ys):
    x = spark.createDataFrame([("g", float(v)) for v in xs], "grp string, v double")
    y = spark.createDataFrame([("c", float(v)) for v in ys], "ref string, v double")
    x = x.withColumn("ref", F.lit("c"))
    row = stats.mann_whitney(x, y, ["grp", "ref"], ["ref"]).collect()[0]
    return row["stat"], row["p_value"]


@pytest.mark.parametrize(
    "xs, ys, stat, p",
    [
        ([1, 2, 3], [4, 5, 6], 0.0, 0.1),
        ([1, 2, 2, 5], [2, 3, 6, 7], 3.0, 0.183150),
        (list(range(11, 21)), list(range(1, 11)), 100.0, 0.000182672),
        ([0, 0, 0], [0, 0, 0], 4.5, 1.0),
    ],
)
def test_mann_whitney_examples(spark, xs, ys, stat, p):
    got_stat, got_p = _rank_test(spark, xs, ys)
    assert got_stat == pytest.approx(stat)
    assert got_p == pytest.approx(p, rel=1e-5)


def test_rank_sum_law_u1_plus_u2(spark):
    rng = np.random.default_rng(3)
    xs, ys = rng.integers(0, 5, 12).tolist(), rng.integers(0, 5, 9).tolist()
    u1, p1 = _rank_test(spark, xs, ys)
    u2, p2 = _rank_test(spark, ys, xs)
    assert u1 + u2 == pytest.approx(len(xs) * len(ys))
    assert p1 == pytest.approx(p2)


def test_z_scores_example(spark):
    df = spark.createDataFrame([("a", i, float(v)) for i, v in enumerate([1, 2, 2, 5])], "k string, i int, x double")
    got = [r["z"] for r in stats.z_scores(df, ["k"]).orderBy("i").collect()]
    assert got == pytest.approx([-0.866025, -0.288675, -0.288675, 1.443376], rel=1e-5)


def test_z_scores_constant_profile_is_null(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 3.0)], "k string, x double")
    assert [r["z"] for r in stats.z_scores(df, ["k"]).collect()] == [None, None]


def test_fisher_example(spark):
    ps = [0.317311, 0.738883, 0.738883, 0.095581]
    df = spark.createDataFrame([("a", p) for p in ps], "k string, p double")
    row = stats.fisher_combine(df, ["k"]).collect()[0]
    assert row["estat"] == pytest.approx(8.201782, rel=1e-5)
    assert row["ep_value"] == pytest.approx(0.414012, rel=1e-5)


def test_fisher_null_p_gives_nulls(spark):
    df = spark.createDataFrame([("a", 0.5), ("a", None)], "k string, p double")
    row = stats.fisher_combine(df, ["k"]).collect()[0]
    assert row["estat"] is None and row["ep_value"] is None


def test_bh_example_and_laws(spark):
    ps = [0.005, 0.01, 0.03, 0.04, 0.04, 0.5, None]
    df = spark.createDataFrame([("c", i, p) for i, p in enumerate(ps)], "k string, i int, p_value double")
    rows = stats.bh_adjust(df, ["k"]).orderBy("i").collect()
    q = [r["q_value"] for r in rows]
    assert q[:6] == pytest.approx([0.03, 0.03, 0.048, 0.048, 0.048, 0.5])
    assert q[6] is None
    for r in rows[:6]:
        assert r["p_value"] <= r["q_value"] <= 1.0


def test_normal_tail_matches_erfc(spark):
    zs = [-8.0, -1.5, 0.0, 0.5, 1.959964, 2.99, 3.0, 6.0, 20.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(normal_upper_tail(F.col("z"))).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(0.5 * math.erfc(z / math.sqrt(2.0)), rel=1e-11)


def _profile(spark, genes):
    rows = [("iPSC", f"T{k}", f"gene{i}", float(v)) for i, vec in enumerate(genes) for k, v in enumerate(vec)]
    return spark.createDataFrame(rows, "condition string, target string, gene string, mean double")


PCA_GENES = [(1, 2, 3), (2, 4, 5), (3, 1, 0), (8, 9, 7), (0, 5, 1)]
PCA_SCORES = [0.283672, 1.100191, 2.759268, 0.608749, 1.984154]


def test_pca_second_component_example(spark):
    got = {r["gene"]: r["abs_score"] for r in pca.pca_gene_scores(_profile(spark, PCA_GENES)).collect()}
    assert [got[f"gene{i}"] for i in range(5)] == pytest.approx(PCA_SCORES, rel=1e-5)


def test_pca_iterative_agrees_with_exact(spark):
    got = {r["gene"]: r["abs_score"] for r in pca.pca_gene_scores_iterative(_profile(spark, PCA_GENES)).collect()}
    assert [got[f"gene{i}"] for i in range(5)] == pytest.approx(PCA_SCORES, rel=1e-4)


def test_pca_matches_numpy_on_random_profile(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(60, 6)) * np.array([5, 3, 2, 1, 0.5, 0.2])
    centred = data - data.mean(axis=0)
    _, vecs = np.linalg.eigh(np.cov(centred, rowvar=False))
    expected = np.abs(centred @ vecs[:, -2])
    got = {r["gene"]: r["abs_score"] for r in pca.pca_gene_scores(_profile(spark, data.tolist())).collect()}
    assert [got[f"gene{i}"] for i in range(60)] == pytest.approx(expected.tolist(), rel=1e-6)


def test_select_variable_genes_example(spark):
    scores = spark.createDataFrame([(f"gene{i}", s) for i, s in enumerate(PCA_SCORES)], "gene string, abs_score double")
    kept = pca.select_variable_genes(scores, 0.99).collect()
    assert [r["gene"] for r in kept] == ["gene2"]


def test_median_counts_missing_cells_as_zero(spark):
    rows = [("s", f"c{i}", "iPSC", "T1", "g1", False, "G", v) for i, v in [(0, 3.0), (1, 5.0)]]
    rows += [("s", "c2", "iPSC", "T1", "g1", False, "H", 1.0), ("s", "c3", "iPSC", "T1", "g1", False, "H", 1.0)]
    rows += [("s", "c1", "iPSC", "T1", "g1", False, "K", 9.0)]
    table = spark.createDataFrame(
        rows, "sample string, cell string, condition string, target string, guide string, is_control boolean, "
        "gene string, value double",
    )
    genes = spark.createDataFrame([("G",), ("H",), ("K",)], "gene string")
    got = {r["gene"]: r["median"] for r in guide_median_profile(table, genes).collect()}
    assert got == {"G": pytest.approx(1.5), "H": pytest.approx(0.5), "K": 0.0}
