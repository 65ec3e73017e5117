"""Cell and gene quality control on long count tables.

The order of the filters changes the result and follows the screen's recipe:
metrics are computed once on all genes; genes are filtered, then cells by a
fresh count over the kept genes; the gene-count quantile is taken over the
surviving cells but uses the all-gene metric, as do the percentage limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup
from guidescope.operators.annotation import MITO_PREFIX
from guidescope.operators.cell_rows import CellRows, Counts
from guidescope.operators.quantiles import exact_quantiles
from guidescope.session import materialize

QC_METRICS = ["n_genes_by_counts", "total_counts", "pct_counts_mt", "pct_counts_ribo"]


def ribo_genes_per_sample(unique_names: DataFrame, ribo_genes: DataFrame) -> DataFrame:
    """(sample, gene) of unique names whose original symbol is in the ribosomal set."""
    # The ribosomal set is a curated list of a few hundred symbols at most.
    ribo = F.broadcast(ribo_genes.select("gene").distinct())
    return unique_names.join(ribo, "gene", "left_semi").select("sample", F.col("unique_name").alias("gene"))


def cell_qc_metrics(counts: Counts, cells: DataFrame, ribo_by_sample: DataFrame) -> DataFrame:
    """Per cell of the barcode axis: genes detected, totals and mitochondrial / ribosomal shares.

    Cells with no counts get zero totals and NULL percentages.
    """
    if isinstance(counts, CellRows):
        sums = counts.by_cell(mt=counts.names.where(F.col("gene").startswith(MITO_PREFIX)), ribo=ribo_by_sample)
        return _cell_shares(sums.select(
            "sample", "cell", F.col("n").alias("n_genes_by_counts"), F.col("total").alias("total_counts"),
            F.col("total_mt").alias("total_counts_mt"), F.col("total_ribo").alias("total_counts_ribo"),
        ), cells)
    ribo = ribo_by_sample.withColumn("__ribo", F.lit(True))
    flagged = counts.join(lookup(ribo), ["sample", "gene"], "left")
    is_mt = F.col("gene").startswith(MITO_PREFIX)
    is_ribo = F.coalesce(F.col("__ribo"), F.lit(False))
    per_cell = flagged.groupBy("sample", "cell").agg(
        F.count_if(F.col("value") > 0).alias("n_genes_by_counts"),
        F.sum("value").alias("total_counts"),
        F.sum(F.when(is_mt, F.col("value")).otherwise(0.0)).alias("total_counts_mt"),
        F.sum(F.when(is_ribo, F.col("value")).otherwise(0.0)).alias("total_counts_ribo"),
    )
    return _cell_shares(per_cell, cells)


def _cell_shares(per_cell: DataFrame, cells: DataFrame) -> DataFrame:
    full = cells.select("sample", "cell").distinct().join(per_cell, ["sample", "cell"], "left")
    total = F.coalesce(F.col("total_counts"), F.lit(0.0))
    return full.select(
        "sample", "cell",
        F.coalesce(F.col("n_genes_by_counts"), F.lit(0)).cast("long").alias("n_genes_by_counts"),
        total.alias("total_counts"),
        F.coalesce(F.col("total_counts_mt"), F.lit(0.0)).alias("total_counts_mt"),
        F.try_divide(F.col("total_counts_mt") * 100.0, F.when(total != 0, total)).alias("pct_counts_mt"),
        F.coalesce(F.col("total_counts_ribo"), F.lit(0.0)).alias("total_counts_ribo"),
        F.try_divide(F.col("total_counts_ribo") * 100.0, F.when(total != 0, total)).alias("pct_counts_ribo"),
    )


def gene_qc_metrics(counts: DataFrame, unique_names: DataFrame, cells: DataFrame) -> DataFrame:
    """Per gene of the axis: detecting cells, total, mean over all cells, dropout percentage."""
    n_cells = cells.groupBy("sample").agg(F.countDistinct("cell").alias("__n"))
    per_gene = counts.groupBy("sample", "gene").agg(
        F.count_if(F.col("value") > 0).alias("n_cells_by_counts"),
        F.sum("value").alias("total_counts"),
    )
    axis = unique_names.select("sample", F.col("unique_name").alias("gene"))
    full = axis.join(per_gene, ["sample", "gene"], "left").join(F.broadcast(n_cells), "sample", "left")
    n_det = F.coalesce(F.col("n_cells_by_counts"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("total_counts"), F.lit(0.0))
    return full.select(
        "sample", "gene",
        n_det.alias("n_cells_by_counts"),
        total.alias("total_counts"),
        F.try_divide(total, F.col("__n").cast("double")).alias("mean_counts"),
        (F.lit(100.0) * (F.lit(1.0) - F.try_divide(n_det.cast("double"), F.col("__n").cast("double"))))
        .alias("pct_dropout_by_counts"),
    )


def filter_genes_min_cells(counts: Counts, min_cells: int = 4) -> DataFrame:
    """(sample, gene, n_cells) for genes with a positive value in at least ``min_cells`` cells."""
    if isinstance(counts, CellRows):
        per_gene = counts.by_gene()
    else:
        per_gene = counts.groupBy("sample", "gene").agg(F.count_if(F.col("value") > 0).alias("n_cells"))
    return per_gene.where(F.col("n_cells") >= min_cells)


def filter_cells_min_genes(counts: Counts, kept_genes: DataFrame, min_genes: int = 200) -> DataFrame:
    """(sample, cell, n_genes) for cells expressing at least ``min_genes`` of the kept genes."""
    if isinstance(counts, CellRows):
        return counts.by_cell(kept=kept_genes).select("sample", "cell", F.col("n_kept").alias("n_genes")).where(F.col("n_genes") >= min_genes)
    restricted = counts.join(lookup(kept_genes.select("sample", "gene")), ["sample", "gene"], "left_semi")
    return (
        restricted.groupBy("sample", "cell").agg(F.count_if(F.col("value") > 0).alias("n_genes"))
        .where(F.col("n_genes") >= min_genes)
    )


def gene_count_quantile_limit(survivors: DataFrame, metrics: DataFrame, q: float = 0.98) -> DataFrame:
    """Per sample, the ``q`` quantile of genes per cell over the survivors, and who is below it.

    ``percentile`` is exact with linear interpolation at position q*(n-1); its
    buffer is a map of distinct values, bounded here by the number of genes.
    """
    cells = survivors.select("sample", "cell").join(
        metrics.select("sample", "cell", "n_genes_by_counts"), ["sample", "cell"]
    )
    limits = cells.groupBy("sample").agg(F.percentile("n_genes_by_counts", q).alias("limit"))
    return cells.join(F.broadcast(limits), "sample").select(
        "sample", "cell", "n_genes_by_counts", "limit",
        (F.col("n_genes_by_counts") < F.col("limit")).alias("kept"),
    )


def qc_kept_cells(
    counts: Counts,
    metrics: DataFrame,
    kept_genes: DataFrame,
    *,
    min_genes: int = 200,
    quantile: float = 0.98,
    max_pct_mt: float = 30.0,
    max_pct_ribo: float = 35.0,
) -> DataFrame:
    """(sample, cell) of cells passing every cell filter, in the screen's order."""
    survivors = materialize(filter_cells_min_genes(counts, kept_genes, min_genes))
    below = gene_count_quantile_limit(survivors, metrics, quantile).where(F.col("kept")).select("sample", "cell")
    shares = metrics.where((F.col("pct_counts_mt") < max_pct_mt) & (F.col("pct_counts_ribo") < max_pct_ribo))
    return below.join(shares.select("sample", "cell"), ["sample", "cell"], "left_semi")


def qc_filter_counts(
    counts: DataFrame,
    metrics: DataFrame,
    *,
    min_cells: int = 4,
    min_genes: int = 200,
    quantile: float = 0.98,
    max_pct_mt: float = 30.0,
    max_pct_ribo: float = 35.0,
) -> tuple[DataFrame, DataFrame]:
    """Raw count rows of kept cells and kept genes, plus the kept genes per sample.

    Returns ``(rows, kept_genes)``; ``rows`` has (sample, cell, gene, value) and
    ``kept_genes`` has (sample, gene, n_cells).  A kept gene stays kept even if
    the cell filters leave it without counts.
    """
    kept_genes = filter_genes_min_cells(counts, min_cells)
    kept_cells = qc_kept_cells(
        counts, metrics, kept_genes,
        min_genes=min_genes, quantile=quantile, max_pct_mt=max_pct_mt, max_pct_ribo=max_pct_ribo,
    )
    return kept_counts(counts, kept_cells, kept_genes), kept_genes


def kept_counts(counts: Counts, kept_cells: DataFrame, kept_genes: DataFrame) -> Counts:
    """(sample, cell, gene, value) of the kept cells and genes; packed counts stay packed."""
    if isinstance(counts, CellRows):
        return counts.of_cells(materialize(kept_cells)).restricted(kept_genes)
    return (
        counts.select("sample", "cell", "gene", "value")
        .join(lookup(materialize(kept_cells)), ["sample", "cell"], "left_semi")
        .join(lookup(kept_genes.select("sample", "gene")), ["sample", "gene"], "left_semi")
        .select("sample", "cell", "gene", "value")
    )


def _metric_long(metrics: DataFrame) -> DataFrame:
    kept = metrics.where(F.col("total_counts") > 0).select(
        "sample", *[F.col(m).cast("double").alias(m) for m in QC_METRICS]
    )
    return kept.unpivot(["sample"], QC_METRICS, "metric", "x")


def qc_distribution(metrics: DataFrame) -> DataFrame:
    """Exact per-sample spread of the four QC metrics over cells with counts."""
    keys, rows = ["sample", "metric"], _metric_long(metrics)
    spread = rows.groupBy(*keys).agg(F.count("x").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"), F.avg("x").alias("mean"))
    quartiles = exact_quantiles(rows, keys, {"p25": 0.25, "median": 0.5, "p75": 0.75}, value="x")
    return spread.join(quartiles, keys, "left").select(*keys, "n", "min", "p25", "median", "p75", "max", "mean")


def qc_distribution_approx(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """One-pass version of :func:`qc_distribution`: quantiles within n/accuracy ranks.

    The quantile sketches merge on the map side and stay bounded whatever the
    number of cells, where the exact version keeps every distinct value.
    """
    return _metric_long(metrics).groupBy("sample", "metric").agg(
        F.count("x").alias("n"),
        F.min("x").alias("min"),
        F.percentile_approx("x", 0.25, accuracy).alias("p25"),
        F.percentile_approx("x", 0.5, accuracy).alias("median"),
        F.percentile_approx("x", 0.75, accuracy).alias("p75"),
        F.max("x").alias("max"),
        F.avg("x").alias("mean"),
    )


def remove_doublets(counts: DataFrame, doublets: DataFrame) -> DataFrame:
    """Counts without the called doublets' cells."""
    return counts.join(lookup(materialize(doublets.select("sample", "cell"))), ["sample", "cell"], "left_anti")
