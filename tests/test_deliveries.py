"""The count table after samples are delivered again, and after an interrupted delivery."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from guidescope.operators.perturbation import top_fraction_cells


def _delivery(spark, values):
    """Entries and axes of one-gene, one-cell samples."""
    return (
        spark.createDataFrame([(s, 1, 1, float(v)) for s, v in values.items()], "sample string, gene_idx long, cell_idx long, value double"),
        spark.createDataFrame([(s, 1, "e1", "A") for s in values], "sample string, gene_idx long, gene_id string, gene string"),
        spark.createDataFrame([(s, 1, "AC-1") for s in values], "sample string, cell_idx long, cell string"),
    )


def test_top_cells_among_many_equal_scores(spark):
    cells = spark.range(4000).select(
        F.lit("s").alias("sample"), F.format_string("c%05d", "id").alias("cell"), F.lit("A").alias("gene"),
        F.when(F.col("id") % 100 == 7, 3.0).otherwise(2.0).alias("value"),
    )
    kept = {r["cell"] for r in top_fraction_cells(cells).collect()}
    order = sorted(range(4000), key=lambda k: (k % 100 != 7, k))
    assert kept == {f"c{k:05d}" for k in order[:1000]}
