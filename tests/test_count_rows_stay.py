"""Joins of count rows with small tables leave the count rows where they are."""

from __future__ import annotations

import pytest

from guidescope.operators import normalize, perturbation, qc
from guidescope.session import materialize

COUNTS = [("s", f"c{c}", f"g{g}", float(1 + (c * g) % 5)) for c in range(6) for g in range(8)]


@pytest.fixture
def estimates_off(spark):
    """Spark then broadcasts nothing by its own estimates, as with tables derived from very many rows."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_count_rows_are_not_shuffled(spark, estimates_off):
    table = materialize(spark.createDataFrame(COUNTS, "sample string, cell string, gene string, value double"))
    cells = materialize(table.select("sample", "cell").distinct())
    genes = materialize(qc.filter_genes_min_cells(table, 1))
    assert shuffles(normalize.normalize_log2(table)) == 0
    assert shuffles(qc.remove_doublets(table, cells.where("cell = 'c1'"))) == 0
    assert shuffles(qc.qc_filter_counts(table, cells.selectExpr("*", "8L n_genes_by_counts", "1D pct_counts_mt", "1D pct_counts_ribo"), min_cells=1, min_genes=1)[0]) <= 1
    selected = cells.selectExpr("sample", "cell", "'guide' guide", "'target' target", "false is_control")
    assert shuffles(perturbation.build_perturbation_table(table, genes, selected)) == 0
