"""Counts packed by cell give what long counts give, and the screen stays packed up to its labelled table."""

from __future__ import annotations

import os

from guidescope.operators import counts, qc
from guidescope.plans.screen import Screen
from guidescope.session import materialize


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_packed_and_long_counts_agree(spark):
    # Cell 3 has the barcode of cell 1; gene 4 and cell 9 are on no axis.
    lines = [("s", g, c, float((g * c) % 4)) for g in range(1, 5) for c in (1, 2, 3, 9)] + [("t", 1, 1, 2.0), ("t", 2, 1, -2.0), ("t", 1, 1, 1.0)]
    genes = spark.createDataFrame([(s, i, f"id{i}", name) for s in "st" for i, name in enumerate(("MT-A", "B", "B"), 1)], "sample string, gene_idx long, gene_id string, gene string")
    cells = spark.createDataFrame([("s", 1, "x"), ("s", 2, "y"), ("s", 3, "x"), ("t", 1, "x"), ("t", 2, "z")], "sample string, cell_idx long, cell string")
    packed = counts.build_cell_rows(spark.createDataFrame(lines, "sample string, gene_idx long, cell_idx long, value double"), genes, cells)
    long = materialize(packed.rows())
    assert ("s", "x", "B-1", "id3", 1.0) in rows(long)
    ribo = spark.createDataFrame([("s", "B"), ("t", "B-1")], "sample string, gene string")
    assert rows(qc.cell_qc_metrics(packed, cells, ribo)) == rows(qc.cell_qc_metrics(long, cells, ribo))
    kept = materialize(qc.filter_genes_min_cells(packed, 2))
    assert rows(kept) == rows(qc.filter_genes_min_cells(long, 2)) != []
    assert rows(qc.filter_cells_min_genes(packed, kept, 1)) == rows(qc.filter_cells_min_genes(long, kept, 1)) != []
    chosen = cells.where("cell = 'x'").select("sample", "cell").distinct()
    assert rows(qc.kept_counts(packed, chosen, kept).rows().drop("gene_id")) == rows(qc.kept_counts(long, chosen, kept)) != []


def test_labelled_table_needs_no_long_count_matrix(spark, data_dir):
    screen = Screen(spark, os.path.join(data_dir, "sf0.001"))
    assert not screen.perturbation_table.isEmpty()
    assert not {"counts", "qc_counts"} & set(vars(screen))
