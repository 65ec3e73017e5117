"""Count lines packed by cell."""

from __future__ import annotations

from guidescope.operators import counts


def test_lines_of_a_cell_are_packed_and_added_up(spark):
    lines = [("s", 1, 1, 2.0), ("s", 2, 1, 1.0), ("t", 1, 1, 5.0), ("s", 1, 2, 4.0), ("s", 1, 1, 3.0), ("s", 2, 2, 1.0), ("s", 2, 2, -1.0), ("s", 1, None, 1.0), ("s", 3, 1, None)]
    entries = spark.createDataFrame(lines, "sample string, gene_idx long, cell_idx long, value double")
    for parts in (1, 5):
        found = {(r["sample"], r["cell_idx"]): dict(zip(r["genes"], r["values"])) for r in counts.packed_cells(entries.repartition(parts)).collect()}
        assert found == {("s", 1): {1: 5.0, 2: 1.0}, ("s", 2): {1: 4.0, 2: 0.0}, ("t", 1): {1: 5.0}}
