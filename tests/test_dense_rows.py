"""Dense rows are filled block by block, with the same values for any block size."""

from __future__ import annotations

import pytest

from guidescope.operators import counts


@pytest.mark.parametrize("held", [1, 3, 1000])
def test_blocks_do_not_change_the_rows(spark, monkeypatch, held):
    monkeypatch.setattr(counts, "DENSE_VALUES", held)
    stored = spark.createDataFrame([("a", "c2", "g", 2.0), ("a", "c1", "h", 3.0), ("a", "c3", "g", 4.0)], "sample string, cell string, gene string, value double")
    genes = spark.createDataFrame([("a", "g"), ("b", "g"), ("a", "h"), ("a", "i")], "sample string, gene string").coalesce(1)
    wide, _ = counts.wide_matrix(stored, genes)
    assert {(r["sample"], r["gene"]): r["values"] for r in wide.collect()} == {
        ("a", "g"): [0.0, 2.0, 4.0], ("a", "h"): [3.0, 0.0, 0.0], ("a", "i"): [0.0, 0.0, 0.0], ("b", "g"): [],
    }
