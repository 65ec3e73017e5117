"""Hand-checked cases of the count, QC, guide and interval operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from guidescope.operators import counts, guides, qc
from guidescope.operators.intervals import overlap_join
from guidescope.operators.normalize import normalize_log1p, normalize_log2


def test_unique_names_skip_existing_suffixes(spark):
    genes = spark.createDataFrame(
        [("s", 1, "e1", "A"), ("s", 2, "e2", "A"), ("s", 3, "e3", "A-1"), ("s", 4, "e4", "B"), ("t", 1, "e1", "A")],
        "sample string, gene_idx long, gene_id string, gene string",
    )
    got = {(r["sample"], r["gene_idx"]): r["unique_name"] for r in counts.make_unique_gene_names(genes).collect()}
    assert got == {("s", 1): "A", ("s", 2): "A-2", ("s", 3): "A-1", ("s", 4): "B", ("t", 1): "A"}


def test_normalisation_examples(spark):
    df = spark.createDataFrame([("s", "c", f"g{v}", float(v)) for v in (1, 3, 6)],
                               "sample string, cell string, gene string, value double")
    log2 = [r["norm"] for r in normalize_log2(df).orderBy("gene").collect()]
    ln = [r["norm"] for r in normalize_log1p(df).orderBy("gene").collect()]
    assert log2 == pytest.approx([9.967226, 11.551228, 12.550987], rel=1e-6)
    assert ln == pytest.approx([6.908755, 8.006701, 8.699681], rel=1e-6)


def test_quantile_limit_example(spark):
    cells = [("s", f"c{i}", n) for i, n in enumerate([200, 300, 400, 500, 1000])]
    metrics = spark.createDataFrame(cells, "sample string, cell string, n_genes_by_counts long")
    rows = qc.gene_count_quantile_limit(metrics.select("sample", "cell"), metrics, 0.98).collect()
    assert all(r["limit"] == pytest.approx(960.0) for r in rows)
    assert sum(r["kept"] for r in rows) == 4


def test_quantile_limit_all_tied_drops_all(spark):
    metrics = spark.createDataFrame([("s", f"c{i}", 7) for i in range(3)], "sample string, cell string, n_genes_by_counts long")
    rows = qc.gene_count_quantile_limit(metrics.select("sample", "cell"), metrics, 0.98).collect()
    assert not any(r["kept"] for r in rows)


def test_guide_call_thresholds(spark):
    # Made-up guide calls: (reads, UMIs) at and around the limits, one NULL count.
    calls = spark.createDataFrame(
        [("s", 1, "c", "ACGT", 100, 3), ("s", 2, "c", "ACGT", 99, 3), ("s", 3, "c", "ACGT", 100, 2),
         ("s", 4, "c", "ACGT", None, 3), ("s", 5, "c", "unprocessed", 500, 9)],
        "sample string, line_no long, cell string, barcode string, read_count long, umi_count long",
    )
    kept = sorted(r["line_no"] for r in guides.filter_guide_calls(calls, 3, 100).collect())
    assert kept == [1, 4]


def test_overlap_half_open(spark):
    feats = spark.createDataFrame([("chr1", 100, 200)], "chrom string, lo long, hi long")
    probes = spark.createDataFrame(
        [(1, "chr1", 80, 100), (2, "chr1", 81, 101), (3, "chr1", 199, 219), (4, "chr1", 200, 220)],
        "id long, chrom string, start long, end long",
    )
    inner = sorted(r["id"] for r in overlap_join(probes, feats).collect())
    assert inner == [2, 3]
    left = overlap_join(probes, feats, left_key=["id"], how="left")
    assert left.count() == 4 and left.where(F.col("lo").isNull()).count() == 2


def test_binned_overlap_equals_plain_join(spark):
    import random

    rnd = random.Random(5)
    left = [(i, "chr1", s, s + rnd.randint(0, 300)) for i, s in ((i, rnd.randint(0, 5000)) for i in range(200))]
    right = [(j, "chr1", s, s + rnd.randint(1, 2000)) for j, s in ((j, rnd.randint(0, 5000)) for j in range(50))]
    ldf = spark.createDataFrame(left, "id long, chrom string, start long, end long")
    rdf = spark.createDataFrame(right, "rid long, chrom string, lo long, hi long")
    got = sorted((r["id"], r["rid"]) for r in overlap_join(ldf, rdf, bin_width=250).collect())
    want = sorted((i, j) for i, _, s, e in left for j, _, lo, hi in right if s < hi and lo < e)
    assert got == want


def test_common_genes_keeps_all_zero_gene(spark):
    names = spark.createDataFrame(
        [("a", "A"), ("a", "B"), ("a", "C"), ("b", "B"), ("b", "C"), ("b", "D")], "sample string, unique_name string"
    )
    assert sorted(r["gene"] for r in counts.common_genes(names).collect()) == ["B", "C"]


def _scored_table(spark, scores):
    rows = [("s", f"c{i}", "G", float(v)) for i, v in enumerate(scores)]
    return spark.createDataFrame(rows, "sample string, cell string, gene string, value double")


def test_top_fraction_hand_cases(spark):
    from guidescope.operators.perturbation import top_fraction_cells

    seven = top_fraction_cells(_scored_table(spark, [5, 1, 7, 3, 2, 6, 4])).collect()
    assert [(r["cell"], r["score"]) for r in seven] == [("c2", 7.0)]
    assert top_fraction_cells(_scored_table(spark, [1, 2, 3])).count() == 0


def test_top_fraction_all_tied_breaks_ties_by_cell(spark):
    from guidescope.operators.perturbation import top_fraction_cells

    kept = sorted(r["cell"] for r in top_fraction_cells(_scored_table(spark, [2.0] * 12)).collect())
    assert kept == ["c0", "c1", "c10"]
