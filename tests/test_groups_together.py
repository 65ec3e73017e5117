"""Work on groups of cells is spread over tasks, and the rows of a group stand together."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from guidescope.operators import perturbation
from guidescope.plans.screen import Screen


def test_grid_of_groups_and_genes_is_made_by_many_tasks(spark):
    genes = spark.createDataFrame([(f"g{i}",) for i in range(64)], "gene string").distinct()
    groups = spark.createDataFrame([("a", "t", 3), ("b", "t", 2)], "condition string, target string, n_cells long")
    grid = perturbation._groups_by_genes(groups, genes, groups.columns)
    assert grid.count() == 128
    assert grid.select(F.spark_partition_id()).distinct().count() > 1


def test_rows_of_a_group_stand_together_in_the_labelled_table(spark, data_dir):
    table = Screen(spark, os.path.join(data_dir, "sf0.001")).perturbation_table
    places = table.select("condition", "target", F.input_file_name().alias("file")).distinct().collect()
    groups, files = {(p["condition"], p["target"]) for p in places}, {p["file"] for p in places}
    # Ranges cut a group only at their ends.
    assert len(files) > 1 and len(places) <= len(groups) + len(files) - 1
