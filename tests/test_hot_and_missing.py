"""Cases where a group is missing, a guide is long, or a table is a folder of files."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from guidescope.operators.counts import build_count_matrix
from guidescope.operators.genome import locate_guides
from guidescope.operators.guides import filter_guide_calls
from guidescope.operators.stats import bh_adjust, rank_sum_test
from guidescope.plans import jobs
from guidescope.streaming.guide_calls import CALL_SCHEMA

from conftest import assert_same_rows


def test_gene_in_every_cell_keeps_all_rows(spark):
    cells = spark.range(1, 501).select(F.lit("s").alias("sample"), F.col("id").alias("cell_idx"), F.concat(F.lit("c"), "id").alias("cell"))
    genes = spark.createDataFrame([("s", 1, "g1", "A"), ("s", 2, "g2", "B")], "sample string, gene_idx long, gene_id string, gene string")
    common = cells.select("sample", F.lit(1).cast("long").alias("gene_idx"), "cell_idx", F.lit(2.0).alias("value"))
    counts = build_count_matrix(common.union(common.where("cell_idx = 7")), genes, cells)
    assert counts.count() == 500
    assert counts.agg(F.sum("value")).first()[0] == 1002.0
    assert "BuildLeft" not in counts._jdf.queryExecution().executedPlan().toString()


def test_without_controls_nothing_is_tested(spark):
    rows = [("a", 1.0, 1, 0), ("a", 2.0, 1, 0), ("b", 1.0, 1, 0), ("b", 5.0, 0, 1)]
    tested = rank_sum_test(spark.createDataFrame(rows, "k string, v double, cx int, cy int"), ["k"])
    found = {r["k"]: (r["p_value"], r["q_value"]) for r in bh_adjust(tested.withColumn("all", F.lit(1)), ["all"]).collect()}
    assert found["a"] == (None, None)
    assert found["b"] == (1.0, 1.0)


def test_long_guides_and_several_blocks(spark):
    long = "ACGTTGCAAC" * 4
    sequence = "TTTT" + long + "GGGATCCATTACAGG"
    genome = spark.createDataFrame([("chr1", 0, sequence)], "chrom string, offset long, seq string")
    guides = spark.createDataFrame([(long,), (long[:39] + "T",), ("GATCCATTAC",)], "guide string")
    hits = [tuple(r) for r in locate_guides(guides, genome, block=1).select("guide", "start", "strand").collect()]
    assert_same_rows(hits, [(long, 4, "+"), ("GATCCATTAC", 46, "+")])


def test_call_stream_reads_a_table_of_several_files(spark):
    folder = tempfile.mkdtemp(prefix="calls-folder-")
    # Made-up call lines.
    calls = spark.createDataFrame([("s", k, f"c{k}", "ACGT", 90 + k, 3) for k in range(40)], CALL_SCHEMA)
    calls.repartition(3).write.parquet(os.path.join(folder, "guide_calls.parquet"))
    got = [tuple(r) for r in jobs.guide_calls_stream(spark, folder).collect()]
    assert_same_rows(got, [tuple(r) for r in filter_guide_calls(calls).collect()])
