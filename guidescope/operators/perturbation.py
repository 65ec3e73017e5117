"""The labelled expression table and the group profiles built on it.

The labelled table holds one row per (sample, cell, gene, guide, target) with a
nonzero normalised value.  A cell carrying several guides appears once per
guide; every per-cell quantity below first reduces to distinct cells so such a
cell counts once per group.  Zeros are implicit: means and medians take their
denominators from the number of cells in a group, never from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.columns import sample_condition, sample_replicate
from guidescope.functions.frames import lookup, spread, with_scalars
from guidescope.operators.assignment import CONTROL
from guidescope.operators.cell_rows import CELL, CellRows, Counts, distinct_cells
from guidescope.operators.embedding import sparse_cells
from guidescope.operators.labelled_cells import LABEL_COLUMNS, LabelledCells, label_cells
from guidescope.operators.normalize import normalize_log2
from guidescope.operators.quantiles import exact_quantiles
from guidescope.session import materialize

# What tells the labels of a cell apart; condition and replicate follow from the sample.
LABEL_KEYS = ["sample", "cell", "guide", "target", "is_control"]
TABLE_COLUMNS = [*LABEL_COLUMNS, "gene", "value"]
# One row per value, or packed by cell; then no barcode may stand twice in a sample.
LabelledTable = DataFrame | LabelledCells


def cell_labels(selected: DataFrame) -> DataFrame:
    """Distinct (sample, cell, guide, target) labels with condition and replicate."""
    return selected.select("sample", "cell", "guide", "target", "is_control").distinct().select(
        "sample", "cell",
        sample_condition("sample").alias("condition"),
        sample_replicate("sample").alias("replicate"),
        "guide", "target", "is_control",
    )


def shared_kept_genes(kept_genes: DataFrame, labelled_samples: DataFrame) -> DataFrame:
    """Genes kept by QC in every sample that has labelled cells."""
    relevant = kept_genes.select("sample", "gene").join(labelled_samples, "sample", "left_semi")
    n_samples = labelled_samples.agg(F.count(F.lit(1)).alias("__total"))
    per_gene = relevant.distinct().groupBy("gene").agg(F.count(F.lit(1)).alias("__n"))
    return with_scalars(per_gene, n_samples).where(F.col("__n") == F.col("__total")).select("gene")


def labelled_cells(qc_counts: CellRows, kept_genes: DataFrame, selected: DataFrame) -> LabelledCells:
    """The labelled table packed by cell."""
    return label_cells(qc_counts, *_labels_and_genes(qc_counts, kept_genes, selected))


def _labels_and_genes(qc_counts: Counts, kept_genes: DataFrame, selected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labels of the QC-passing cells, and the genes shared by all samples that have some; both stored."""
    labels = materialize(cell_labels(selected).join(distinct_cells(qc_counts), ["sample", "cell"], "left_semi"))
    return labels, materialize(shared_kept_genes(kept_genes, labels.select("sample").distinct()))


def build_perturbation_table(qc_counts: Counts, kept_genes: DataFrame, selected: DataFrame) -> DataFrame:
    """Normalised values of QC-passing labelled cells on the genes shared by all labelled samples."""
    if isinstance(qc_counts, CellRows):
        return labelled_cells(qc_counts, kept_genes, selected).rows()
    labels, genes = _labels_and_genes(qc_counts, kept_genes, selected)
    # A cell's total needs only its own rows, so unlabelled cells go first.
    labelled = qc_counts.join(lookup(labels.select("sample", "cell")), ["sample", "cell"], "left_semi")
    norm = normalize_log2(labelled).where(F.col("norm") != 0)
    return (
        norm.join(lookup(genes), "gene", "left_semi")
        .join(lookup(labels), ["sample", "cell"])
        .select(*TABLE_COLUMNS[:-1], F.col("norm").alias("value"))
    )


def once_per_cell(table: DataFrame, keys: list[str], labels: DataFrame | None = None) -> DataFrame:
    """One row of the labelled table for each of ``keys``, cell and gene.

    A cell has its rows once for each of its labels.  ``labels`` are the distinct labels of
    the table's cells.  They may be given if no cell has a gene twice under one label: then
    the rows of a cell's further labels are left out, and the others stay where they are.
    Without them all rows are compared.
    """
    if labels is None:
        return table.dropDuplicates([*keys, "sample", "cell", "gene"])
    order = Window.partitionBy(*dict.fromkeys([*keys, "sample", "cell"])).orderBy("guide", "target", "is_control")
    further = materialize(
        labels.withColumn("__nth", F.row_number().over(order)).where(F.col("__nth") > 1).select(*[F.col(k).alias(f"__{k}") for k in LABEL_KEYS])
    )
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in LABEL_KEYS]
    return table.join(lookup(further), same, "left_anti")


def cell_values(table: LabelledTable, labels: DataFrame | None = None) -> tuple[DataFrame, int]:
    """(sample, cell, genes, values) of every labelled cell once, and the number of genes; these are numbered by name."""
    if isinstance(table, LabelledCells):
        return once_per_cell(table.cells, [], table.labels()).select("sample", "cell", "genes", "values"), table.names.count()
    return sparse_cells(once_per_cell(table, [], labels).select("sample", "cell", "gene", F.col("value").alias("norm")), table.select("gene"))


def cell_scores(table: LabelledTable, labels: DataFrame | None = None) -> DataFrame:
    """Sum of a cell's normalised values, each gene counted once: (sample, cell, score)."""
    if isinstance(table, LabelledCells):
        return table.cells.groupBy("sample", "cell").agg(F.first("score").alias("score"))
    return once_per_cell(table, [], labels).groupBy("sample", "cell").agg(F.sum("value").alias("score"))


def top_fraction_cells(table: LabelledTable, fraction: float = 0.25, labels: DataFrame | None = None) -> DataFrame:
    """The floor(fraction * N) cells with the largest scores, ties by ascending sample then cell.

    Cells are spread over tasks by ranges of that order, so the sizes of the
    ranges tell which of them are kept whole.  Only the range that holds the cut
    is ranked, and cells of equal score fall into different ranges too.
    """
    order = [F.col("score").desc(), F.col("sample").asc(), F.col("cell").asc()]
    scores = materialize(cell_scores(table, labels).repartitionByRange(*order).withColumn("__range", F.spark_partition_id()))
    # One row per range: bounded by the number of tasks.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = scores.groupBy("__range").agg(F.count(F.lit(1)).alias("__n")).select(
        "__range", "__n",
        (F.floor(F.lit(fraction) * F.sum("__n").over(Window.partitionBy())) - F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .alias("__wanted"),
    )
    placed = scores.join(materialize(ranges), "__range")
    whole = placed.where(F.col("__wanted") >= F.col("__n"))
    cut = placed.where((F.col("__wanted") > 0) & (F.col("__wanted") < F.col("__n"))).withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    )
    columns = ["sample", "cell", "score"]
    return whole.select(*columns).unionByName(cut.where(F.col("__rank") <= F.col("__wanted")).select(*columns))


def _groups_by_genes(groups: DataFrame, genes: DataFrame, group_cols: list[str]) -> DataFrame:
    """Every group paired with every gene: the zero-filled profile grid.

    The grid is the output itself (groups x genes rows).  The group list is
    bounded by conditions x guides and is attached to each gene row from a
    broadcast one-row table.
    """
    packed = groups.agg(F.collect_list(F.struct(*groups.columns)).alias("__groups"))
    return (
        with_scalars(spread(genes.select("gene")), packed)
        .select("gene", F.explode("__groups").alias("__g"))
        .select(*[F.col(f"__g.{c}").alias(c) for c in groups.columns], "gene")
    )


def group_mean_profile(table: LabelledTable, labels: DataFrame | None = None) -> DataFrame:
    """Mean value per (condition, target, gene) over the group's distinct cells, zeros counted."""
    keys = ["condition", "target"]
    if isinstance(table, LabelledCells):
        once = LabelledCells(once_per_cell(table.cells, keys, table.labels()), table.names)
        sizes = materialize(once.cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells")))
        return once.group_sums(keys).join(lookup(sizes), keys).select(*keys, "gene", "n_cells", (F.col("total") / F.col("n_cells")).alias("mean"))
    cells = (labels or table).select(*keys, "sample", "cell").distinct()
    groups = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells"))
    sums = (
        once_per_cell(table, keys, labels)
        .groupBy(*keys, "gene").agg(F.sum("value").alias("__sum"))
    )
    grid = _groups_by_genes(groups, table.select("gene").distinct(), [*keys, "n_cells"])
    return grid.join(sums, [*keys, "gene"], "left").select(
        *keys, "gene", "n_cells", (F.coalesce(F.col("__sum"), F.lit(0.0)) / F.col("n_cells")).alias("mean")
    )


def guide_median_profile(table: LabelledTable, genes: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Median per (condition, target, guide, gene) over the group's distinct cells, zeros counted.

    Stored values enter with frequency 1 and the group's missing cells as one
    zero with frequency ``n_cells - n_stored``, so the zeros are never
    materialised.
    """
    keys = ["condition", "target", "guide", "is_control"]
    gene_set = genes.select("gene").distinct()
    if isinstance(table, LabelledCells):
        # On the chosen genes there are few values.
        table, labels = table.of_genes(gene_set).rows(), table.labels()
    groups = (labels or table).select(*keys, "sample", "cell").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells"))
    stored = (
        once_per_cell(table.join(gene_set, "gene", "left_semi"), keys, labels)
        .select(*keys, "gene", "value", F.lit(1).cast("long").alias("freq"))
    )
    n_stored = stored.groupBy(*keys, "gene").agg(F.count(F.lit(1)).alias("__stored"))
    grid = (
        _groups_by_genes(groups, gene_set, [*keys, "n_cells"])
        .join(n_stored, [*keys, "gene"], "left")
        .withColumn("__stored", F.coalesce(F.col("__stored"), F.lit(0)))
    )
    # Zeros sort first; when they are more than half the cells both middle
    # values are 0, so only the other pairs need their values in order.
    zero_major = (F.col("n_cells") - F.col("__stored")) * 2 > F.col("n_cells")
    zero_medians = grid.where(zero_major).select(*keys, "gene", F.lit(0.0).alias("median"))
    rest = grid.where(~zero_major)
    zeros = rest.select(
        *keys, "gene", F.lit(0.0).alias("value"), (F.col("n_cells") - F.col("__stored")).cast("long").alias("freq")
    )
    needed = stored.join(rest.select(*keys, "gene"), [*keys, "gene"], "left_semi")
    exact = exact_quantiles(needed.unionByName(zeros), [*keys, "gene"], {"median": 0.5}, freq="freq")
    return zero_medians.unionByName(exact).select("condition", "target", "guide", "is_control", "gene", "median")


def control_profile(medians: DataFrame) -> DataFrame:
    """Per (condition, gene), the median of the control guides' medians."""
    return medians.where(F.col("is_control")).groupBy("condition", "gene").agg(
        F.percentile("median", 0.5).alias("median")
    )


def cells_per_guide(table: DataFrame) -> DataFrame:
    """Distinct (sample, cell) behind each (condition, target, guide)."""
    return (
        table.select("condition", "target", "guide", "sample", "cell").distinct()
        .groupBy("condition", "target", "guide").agg(F.count(F.lit(1)).alias("n_cells"))
    )


def pseudobulk_counts(qc_counts: Counts, labels: DataFrame) -> DataFrame:
    """Raw counts summed per (sample, target, gene) over QC-passing labelled cells."""
    per_target = materialize(labels.select("sample", "cell", "target").distinct().join(distinct_cells(qc_counts), ["sample", "cell"], "left_semi"))
    n_cells = per_target.groupBy("sample", "target").agg(F.count(F.lit(1)).alias("n_cells"))
    if isinstance(qc_counts, CellRows):
        places = qc_counts.cells.join(lookup(per_target), CELL).select("sample", "target", "values", F.posexplode("genes").alias("__at", "gene_idx"))
        totals = places.groupBy("sample", "target", "gene_idx").agg(F.sum(F.get("values", F.col("__at"))).alias("counts"))
        sums = totals.join(lookup(qc_counts.names), ["sample", "gene_idx"])
    else:
        sums = qc_counts.join(lookup(per_target), CELL).groupBy("sample", "target", "gene").agg(F.sum("value").alias("counts"))
    sums = sums.where(F.col("counts") != 0)
    return sums.join(lookup(n_cells), ["sample", "target"]).select("sample", "target", "gene", "counts", "n_cells")


def knockdown_efficiency(table: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Mean of each target's own gene in its cells against control cells of the condition."""
    cells = (labels or table).select("condition", "target", "sample", "cell").distinct()
    n_target = cells.where(F.col("target") != CONTROL).groupBy("condition", "target").agg(
        F.count(F.lit(1)).alias("n_cells")
    )
    measured = table.select(F.col("gene").alias("target")).distinct()
    pairs = n_target.join(measured, "target", "left_semi")
    own = (
        table.where(F.col("gene") == F.col("target"))
        .dropDuplicates(["condition", "target", "sample", "cell"])
        .groupBy("condition", "target").agg(F.sum("value").alias("__own"))
    )
    n_ctrl = cells.where(F.col("target") == CONTROL).groupBy("condition").agg(F.count(F.lit(1)).alias("__n_ctrl"))
    ctrl_sum = (
        once_per_cell(table.where(F.col("target") == CONTROL), ["condition"], labels and labels.where(F.col("target") == CONTROL))
        .groupBy("condition", F.col("gene").alias("target")).agg(F.sum("value").alias("__ctrl"))
    )
    joined = (
        pairs.join(own, ["condition", "target"], "left")
        .join(n_ctrl, "condition", "left")
        .join(ctrl_sum, ["condition", "target"], "left")
    )
    target_mean = F.coalesce(F.col("__own"), F.lit(0.0)) / F.col("n_cells")
    control_mean = F.try_divide(F.coalesce(F.col("__ctrl"), F.lit(0.0)), F.col("__n_ctrl").cast("double"))
    return joined.select(
        "condition", "target", "n_cells",
        target_mean.alias("target_mean"),
        control_mean.alias("control_mean"),
        F.try_divide(target_mean, F.when(control_mean != 0, control_mean)).alias("ratio"),
    )


def drop_incomplete_genes(table: LabelledTable) -> DataFrame:
    """Genes none of whose rows is NULL or NaN, with their row count."""
    if isinstance(table, LabelledCells):
        return table.gene_rows().where("missing = 0").select("gene", "n_rows")
    bad = F.col("value").isNull() | F.isnan(F.col("value"))
    return (
        table.groupBy("gene").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(bad).alias("__bad"))
        .where(F.col("__bad") == 0).select("gene", "n_rows")
    )


def target_coverage(labels: DataFrame) -> DataFrame:
    """Per (condition, target): guides, QC-passing cells and replicates behind it, and its thinnest guide.

    A target whose guides carry few cells gives noisy profiles; this table is
    read before the rankings to see which targets are tested on enough cells.
    """
    per_guide = (
        labels.select("condition", "target", "guide", "sample", "cell").distinct()
        .groupBy("condition", "target", "guide").agg(F.count(F.lit(1)).alias("__cells"))
        .groupBy("condition", "target").agg(
            F.count(F.lit(1)).alias("n_guides"), F.min("__cells").alias("min_cells_per_guide")
        )
    )
    per_target = labels.groupBy("condition", "target").agg(
        F.count_distinct("sample", "cell").alias("n_cells"), F.count_distinct("replicate").alias("n_replicates")
    )
    return per_target.join(per_guide, ["condition", "target"]).select(
        "condition", "target", "n_guides", "n_cells", "n_replicates", "min_cells_per_guide"
    )
