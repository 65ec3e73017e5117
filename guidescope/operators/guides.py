"""Guide call tables: filtering, repeats, per-sample summaries.

A guide call is one line of a sample's caller output: (sample, line_no, cell,
barcode, read_count, umi_count), where ``barcode`` is the guide's sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNPROCESSED = "unprocessed"


def is_unprocessed(barcode: Column) -> Column:
    """Calls the caller could not resolve to a guide sequence."""
    return barcode.contains(UNPROCESSED)


def passes_count_limits(umi: Column, reads: Column, min_umi: int, min_reads: int) -> Column:
    """A missing count does not fail its test, so a NULL passes."""
    return (umi.isNull() | (umi >= min_umi)) & (reads.isNull() | (reads >= min_reads))


def filter_guide_calls(calls: DataFrame, min_umi: int = 3, min_reads: int = 100) -> DataFrame:
    """Keep calls with enough UMIs and reads, dropping unprocessed ones; repeats stay."""
    return calls.where(
        ~is_unprocessed(F.col("barcode"))
        & passes_count_limits(F.col("umi_count"), F.col("read_count"), min_umi, min_reads)
    )


def repeated_guide_calls(calls: DataFrame) -> DataFrame:
    """Second and later lines of each (sample, barcode), with their occurrence number."""
    w = Window.partitionBy("sample", "barcode").orderBy("line_no")
    return (
        calls.select("sample", "line_no", "barcode", "cell")
        .withColumn("occurrence", F.row_number().over(w).cast("long"))
        .where(F.col("occurrence") > 1)
    )


def head_guide_calls(calls: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` kept calls with the smallest ``line_no`` of each sample, for trial runs."""
    w = Window.partitionBy("sample").orderBy("line_no")
    kept = filter_guide_calls(calls)
    return kept.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= n).drop("__rank")


def guide_call_filter_report(calls: DataFrame, min_umi: int = 3, min_reads: int = 100) -> DataFrame:
    """Per sample, how many lines each filter removes, in the order they apply."""
    unprocessed = is_unprocessed(F.col("barcode"))
    low_umi = ~unprocessed & (F.col("umi_count") < min_umi)
    umi_ok = F.col("umi_count").isNull() | (F.col("umi_count") >= min_umi)
    low_reads = ~unprocessed & umi_ok & (F.col("read_count") < min_reads)
    kept = ~unprocessed & passes_count_limits(F.col("umi_count"), F.col("read_count"), min_umi, min_reads)
    null_counts = F.col("umi_count").isNull() | F.col("read_count").isNull()
    return calls.groupBy("sample").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unprocessed).alias("unprocessed"),
        F.count_if(F.coalesce(low_umi, F.lit(False))).alias("low_umi"),
        F.count_if(F.coalesce(low_reads, F.lit(False))).alias("low_reads"),
        F.count_if(kept).alias("kept"),
        F.count_if(null_counts).alias("null_counts"),
    )


def guides_per_cell(kept_calls: DataFrame) -> DataFrame:
    """Distribution of distinct guides per cell: (sample, n_guides, n_cells)."""
    per_cell = kept_calls.groupBy("sample", "cell").agg(F.countDistinct("barcode").alias("n_guides"))
    return per_cell.groupBy("sample", "n_guides").agg(F.count(F.lit(1)).alias("n_cells"))


def cells_per_guide_sample(kept_calls: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (sample, barcode): distinct cells, lines, reads and cells known to the matrix."""
    known = cells.select("sample", "cell").distinct().withColumn("__known", F.lit(True))
    tagged = kept_calls.join(known, ["sample", "cell"], "left")
    return tagged.groupBy("sample", "barcode").agg(
        F.countDistinct("cell").alias("n_cells"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("read_count").alias("reads"),
        F.countDistinct(F.when(F.col("__known"), F.col("cell"))).alias("matrix_cells"),
    )


def approx_cells_per_guide(kept_calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One-pass estimate of distinct cells per (sample, barcode).

    HyperLogLog sketches merge on the map side, so the shuffle carries one
    small sketch per key and task instead of every (key, cell) pair.  With
    ``lg_config_k = 14`` the relative standard error is about 0.8%, and small
    sets are held as exact lists of hashed coupons until they grow.
    """
    return kept_calls.groupBy("sample", "barcode").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cell", lg_config_k)).cast("long").alias("approx_cells")
    )
