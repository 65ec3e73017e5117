"""Properties: unique gene names against a brute-force walk, and the count-matrix laws."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from guidescope.operators import counts
from guidescope.sources.tables import ScreenInputs

from conftest import assert_same_rows


def _brute_force_names(symbols: list[str]) -> list[str]:
    originals, given_names, out = set(symbols), set(), []
    for sym in symbols:
        if sym not in given_names:
            name = sym
        else:
            k = 1
            while f"{sym}-{k}" in originals or f"{sym}-{k}" in given_names:
                k += 1
            name = f"{sym}-{k}"
        given_names.add(name)
        out.append(name)
    return out


SYMBOLS = st.lists(st.sampled_from(["A", "A-1", "A-2", "A-1-1", "B", "b", "B-1", "MT-1"]), min_size=1, max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(SYMBOLS)
def test_unique_names_match_brute_force(spark, symbols):
    genes = spark.createDataFrame(
        [("s", i + 1, f"ENSQ{i}", sym) for i, sym in enumerate(symbols)],
        "sample string, gene_idx long, gene_id string, gene string",
    )
    got = [r["unique_name"] for r in counts.make_unique_gene_names(genes).orderBy("gene_idx").collect()]
    assert got == _brute_force_names(symbols)
    assert len(set(got)) == len(got)


def test_count_matrix_laws(spark, data_dir):
    inputs = ScreenInputs(spark, os.path.join(data_dir, "odd"))
    built = counts.build_count_matrix(inputs.entries, inputs.genes, inputs.cells)
    per_sample = {r["sample"]: r["total"] for r in built.groupBy("sample").agg(F.sum("value").alias("total")).collect()}
    sizes = counts.axis_sizes(inputs.genes, inputs.cells)
    on_axes = (
        inputs.entries.join(sizes, "sample")
        .where(F.col("gene_idx").between(1, F.col("n_genes")) & F.col("cell_idx").between(1, F.col("n_cells")))
        .groupBy("sample").agg(F.sum("value").alias("total"))
    )
    for r in on_axes.collect():
        assert abs(per_sample.get(r["sample"], 0.0) - r["total"]) < 1e-6
    shuffled = counts.build_count_matrix(inputs.entries.repartition(7), inputs.genes.repartition(3), inputs.cells)
    assert_same_rows([tuple(r) for r in shuffled.collect()], [tuple(r) for r in built.collect()])
