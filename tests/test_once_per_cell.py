"""A cell with several guides counts once for each group, with and without given labels."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from guidescope.operators import assessment, perturbation
from guidescope.session import materialize

LABELS = [("c0", "g1", "T"), ("c0", "g2", "T"), ("c0", "g3", "U"), ("c1", "g1", "T"), ("c2", "k1", "Control"), ("c2", "k2", "Control"), ("c3", "k1", "Control"), ("c3", "g3", None)]


@pytest.fixture(scope="module")
def table(spark):
    rows = [("s", c, "x", "rep1", g, t, t == "Control", f"gene{n}", float(1 + (n * int(c[1])) % 3)) for c, g, t in LABELS for n in range(5) if n != int(c[1])]
    return materialize(spark.createDataFrame(rows, "sample string, cell string, condition string, replicate string, guide string, target string, is_control boolean, gene string, value double"))


def test_rows_of_further_labels_go_without_a_shuffle(spark, table):
    labels = materialize(table.select(*perturbation.LABEL_COLUMNS).distinct())
    for keys in ([], ["condition", "target"], ["guide"]):
        found = perturbation.once_per_cell(table, keys, labels)
        assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        columns = [*keys, "sample", "cell", "gene", "value"]
        assert_same_rows([tuple(r) for r in found.select(*columns).collect()], [tuple(r) for r in perturbation.once_per_cell(table, keys).select(*columns).collect()])


def test_results_do_not_depend_on_given_labels(table):
    labels = table.select(*perturbation.LABEL_COLUMNS).distinct()
    genes = table.select("gene").distinct()
    for job in (
        perturbation.group_mean_profile, perturbation.cell_scores, perturbation.knockdown_efficiency, assessment.gene_rank_tests,
        lambda t, labels=None: perturbation.guide_median_profile(t, genes, labels),
    ):
        assert_same_rows([tuple(r) for r in job(table, labels=labels).collect()], [tuple(r) for r in job(table).collect()])
