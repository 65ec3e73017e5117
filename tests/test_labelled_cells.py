"""Profiles are taken from labelled cells as packed, with the results that the long table gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from guidescope.operators import counts, perturbation
from guidescope.operators.labelled_cells import label_cells
from guidescope.plans.screen import Screen
from guidescope.session import materialize


def rows(df) -> list[tuple]:
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_packed_and_long_tables_give_the_same_profiles(spark):
    # Gene C stands on another line in each sample; cell x has two guides for one target.
    lines = [(s, g, c, float((g * c + len(s)) % 4)) for s in ("s", "tt") for g in (1, 2, 3) for c in (1, 2, 3, 4)]
    axis = [("s", 1, "a", "A"), ("s", 2, "b", "B"), ("s", 3, "c", "C"), ("tt", 1, "c", "C"), ("tt", 2, "a", "A"), ("tt", 3, "d", "D")]
    genes = spark.createDataFrame(axis, "sample string, gene_idx long, gene_id string, gene string")
    cells = spark.createDataFrame([(s, i, c) for s in ("s", "tt") for i, c in enumerate("xyzw", 1)], "sample string, cell_idx long, cell string")
    marks = [(s, c, "k", "1", f"g{i}", t, t == "Control") for s in ("s", "tt") for i, (c, t) in enumerate([("x", "T"), ("x", "T"), ("y", "T"), ("y", "Control"), ("z", "Control")])]
    labels = spark.createDataFrame(marks, ", ".join(f"{c} {'boolean' if c == 'is_control' else 'string'}" for c in perturbation.LABEL_COLUMNS))
    packed = label_cells(
        counts.build_cell_rows(spark.createDataFrame(lines, "sample string, gene_idx long, cell_idx long, value double"), genes, cells),
        materialize(labels), materialize(spark.createDataFrame([("A",), ("C",)], "gene string")),
    ).stored()
    long = materialize(packed.rows())
    totals = {(s, c): sum(v for t, _, k, v in lines if (t, k) == (s, c)) for s in ("s", "tt") for c in (1, 2, 3, 4)}
    place = {(s, gene): i for s, i, _, gene in axis}
    value = {(s, g, c): v for s, g, c, v in lines}
    own = {(r["sample"], r["cell"], r["gene"]): r["value"] for r in long.collect()}
    for (s, cell, gene), found in own.items():
        c = "xyzw".index(cell) + 1
        assert 2**found - 1 == pytest.approx(value[s, place[s, gene], c] / totals[s, c] * 10_000)
    assert {gene for *_, gene in own} == {"A", "C"}
    chosen = spark.createDataFrame([("C",)], "gene string")
    for profile in (perturbation.cell_scores, perturbation.group_mean_profile, perturbation.drop_incomplete_genes, lambda t: perturbation.guide_median_profile(t, chosen)):
        assert rows(profile(packed)) == rows(profile(long)) != []


def test_profiles_of_a_screen_need_no_long_table(spark, data_dir):
    screen = Screen(spark, os.path.join(data_dir, "sf0.001"))
    assert screen.medians.where(F.col("median") > 0).count() > 0
    assert not {"perturbation_table", "trimmed_table"} & set(vars(screen))
