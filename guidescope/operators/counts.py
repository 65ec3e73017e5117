"""Count matrix assembly: sparse triples plus axis files to a labelled long table.

A count matrix is held long and sparse: one row per (sample, cell, gene) with a
nonzero value; an absent row means zero.  A cell's key is (sample, cell) because
barcodes repeat across samples.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup, with_scalars
from guidescope.operators.cell_rows import CellRows
from guidescope.session import materialize

# Count lines that a task holds to put those of a cell together.
PACKED_LINES = 2_000_000
# Values of dense rows that a task holds at once.
DENSE_VALUES = 1_000_000


def axis_sizes(genes: DataFrame, cells: DataFrame) -> DataFrame:
    """Per sample: number of gene axis lines and of cell barcode lines."""
    g = genes.groupBy("sample").agg(F.countDistinct("gene_idx").alias("n_genes"))
    c = cells.groupBy("sample").agg(F.countDistinct("cell_idx").alias("n_cells"))
    return g.join(c, "sample", "full")


def sum_repeated_coordinates(entries: DataFrame, genes: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per distinct (sample, gene_idx, cell_idx) inside the sample's axes.

    Repeated lines of one coordinate add up (``n_lines`` counts them); sums of
    zero are kept.  Aggregation is partial on the map side, so a sample holding a
    large share of the lines is combined before the shuffle.
    """
    # One row per sample: bounded by the number of input files, safe to broadcast.
    sizes = F.broadcast(axis_sizes(genes, cells))
    summed = entries.groupBy("sample", "gene_idx", "cell_idx").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("n_lines")
    )
    return (
        summed.join(sizes, "sample")
        .where(
            (F.col("gene_idx") >= 1) & (F.col("gene_idx") <= F.col("n_genes"))
            & (F.col("cell_idx") >= 1) & (F.col("cell_idx") <= F.col("n_cells"))
        )
        .select("sample", "gene_idx", "cell_idx", "value", "n_lines")
    )


def make_unique_gene_names(genes: DataFrame) -> DataFrame:
    """Give every gene of a sample a unique name.

    Walking genes by ``gene_idx``, the first holder of a symbol keeps it; the
    r-th holder (r >= 2) gets ``symbol-k`` with k the (r-1)-th smallest positive
    integer for which ``symbol-k`` is not an original symbol of the sample.
    Names made from different symbols can never collide, because the part
    before the last ``-`` is the symbol itself.
    """
    w = Window.partitionBy("sample", "gene").orderBy("gene_idx")
    ranked = genes.select("sample", "gene_idx", "gene_id", "gene").withColumn("occurrence", F.row_number().over(w))
    repeats = ranked.where(F.col("occurrence") > 1)

    # Original symbols shaped like '<base>-<digits>', counted per base: an upper
    # bound on how many candidate suffixes a base can lose to existing names.
    taken = (
        genes.select("sample", "gene").distinct()
        .withColumn("base", F.regexp_extract("gene", r"^(.*)-[0-9]+$", 1))
        .where(F.col("gene").rlike(r"^.*-[0-9]+$"))
    )
    n_taken = taken.groupBy("sample", "base").agg(F.count(F.lit(1)).alias("n_taken"))
    n_repeats = repeats.groupBy("sample", "gene").agg(F.count(F.lit(1)).alias("n_repeats"))
    candidates = (
        n_repeats.join(n_taken.withColumnRenamed("base", "gene"), ["sample", "gene"], "left")
        .select(
            "sample", "gene",
            F.explode(F.sequence(F.lit(1), F.col("n_repeats") + F.coalesce(F.col("n_taken"), F.lit(0)))).alias("k"),
        )
        .withColumn("name", F.concat(F.col("gene"), F.lit("-"), F.col("k").cast("string")))
        .join(genes.select("sample", F.col("gene").alias("name")).distinct(), ["sample", "name"], "left_anti")
        .withColumn("slot", F.row_number().over(Window.partitionBy("sample", "gene").orderBy("k")) + 1)
    )
    renamed = repeats.join(
        candidates.select("sample", "gene", F.col("slot").alias("occurrence"), "name"),
        ["sample", "gene", "occurrence"],
    )
    firsts = ranked.where(F.col("occurrence") == 1).withColumn("name", F.col("gene"))
    cols = ["sample", "gene_idx", "gene_id", "gene", F.col("name").alias("unique_name")]
    return firsts.select(*cols).unionByName(renamed.select(*cols))


def packed_cells(entries: DataFrame) -> DataFrame:
    """(sample, cell_idx, genes, values): one row per cell, each of its gene indices once, repeated lines added up.

    Tasks put the lines of a cell together before they are shuffled, so a shuffled row
    is a stretch of a cell, not a line.  Lines with a missing field drop out.
    """
    keys, schema = ["sample", "cell_idx"], "sample string, cell_idx long, genes array<long>, values array<double>"

    def packed(lines: pa.Table) -> pa.RecordBatch:
        samples = lines.column("sample").combine_chunks().dictionary_encode()
        sample, cell = samples.indices.to_numpy(), lines.column("cell_idx").to_numpy()
        order = np.lexsort((cell, sample))
        sample, cell = sample[order], cell[order]
        starts = np.flatnonzero(np.r_[True, (sample[1:] != sample[:-1]) | (cell[1:] != cell[:-1])])
        ends = pa.array(np.r_[starts, len(order)], pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(lines.column(name).to_numpy()[order])) for name in ("gene_idx", "value")]
        return pa.RecordBatch.from_arrays([samples.dictionary.take(pa.array(sample[starts])), pa.array(cell[starts]), *lists], [*keys, "genes", "values"])

    def pack(batches):
        # Lines may be in any order, so many are held: the longer the stretches, the fewer rows are shuffled.
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= PACKED_LINES:
                yield packed(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            yield packed(pa.Table.from_batches(held))

    def add_up(batches):
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch.column("genes").value_lengths().to_numpy())
            genes, values = (batch.column(name).flatten().to_numpy() for name in ("genes", "values"))
            order = np.lexsort((genes, rows))
            rows, genes, values = rows[order], genes[order], values[order]
            starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (genes[1:] != genes[:-1])][: len(rows)])
            ends = pa.array(np.r_[0, np.cumsum(np.bincount(rows[starts], minlength=len(batch)))], pa.int32())
            sums = np.add.reduceat(values, starts) if len(starts) else values
            lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in (genes[starts], sums)]
            yield pa.RecordBatch.from_arrays([batch.column("sample"), batch.column("cell_idx"), *lists], [*keys, "genes", "values"])

    columns = {"sample": "string", "cell_idx": "long", "gene_idx": "long", "value": "double"}
    stretches = entries.select(*[F.col(name).cast(kind) for name, kind in columns.items()]).dropna().mapInArrow(pack, schema)
    # Packed lines are small but unfold again, so their partitions must not be merged for their size.
    dealt = stretches.repartition(int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    cells = dealt.groupBy(*keys).agg(F.collect_list("genes").alias("g"), F.collect_list("values").alias("v"))
    return cells.select(*keys, F.flatten("g").alias("genes"), F.flatten("v").alias("values")).mapInArrow(add_up, schema)


def build_cell_rows(entries: DataFrame, genes: DataFrame, cells: DataFrame) -> CellRows:
    """The count matrix packed by cell, stored: values other than zero of genes and cells on the axes."""
    names = materialize(make_unique_gene_names(genes).select("sample", "gene_idx", "gene_id", F.col("unique_name").alias("gene")))
    labelled = packed_cells(entries).join(lookup(cells.select("sample", "cell_idx", "cell")), ["sample", "cell_idx"])
    return CellRows(labelled.select("sample", "cell", "genes", "values"), names).restricted(names).stored()


def build_count_matrix(entries: DataFrame, genes: DataFrame, cells: DataFrame) -> DataFrame:
    """Labelled long counts: (sample, cell, gene, gene_id, value), zeros omitted.

    Triples whose index has no axis line drop out.  The triples are shuffled once, packed
    by cell, and the rows of a cell stay together.
    """
    return build_cell_rows(entries, genes, cells).rows()


def top_cells_by_total(counts: DataFrame, n: int = 1000) -> DataFrame:
    """Each sample's ``n`` cells with the largest total, ties by ascending barcode.

    Returns (sample, cell, total, rank).  Catalyst turns the rank filter into a
    per-partition group limit before the window shuffle, so each task sends at
    most ``n`` cells per sample and a large sample does not land whole in one
    task.
    """
    totals = counts.groupBy("sample", "cell").agg(F.sum("value").alias("total"))
    w = Window.partitionBy("sample").orderBy(F.col("total").desc(), F.col("cell").asc())
    return totals.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def common_genes(names: DataFrame) -> DataFrame:
    """Unique gene names present on the axis of every sample, with ``n_samples``."""
    n_samples = names.select("sample").distinct().agg(F.count(F.lit(1)).alias("total"))
    per_gene = names.select("sample", "unique_name").distinct().groupBy("unique_name").agg(
        F.count(F.lit(1)).alias("n_samples")
    )
    return (
        with_scalars(per_gene, n_samples)
        .where(F.col("n_samples") == F.col("total"))
        .select(F.col("unique_name").alias("gene"), "n_samples")
    )


def column_positions(columns: DataFrame, by: list[str]) -> DataFrame:
    """``columns`` with ``__pos``: each row's 0-based position in its sample, in the order of ``by``.

    The rows are range-partitioned and sorted by sample and ``by``, numbered in
    each partition, and shifted by the number of the sample's rows in earlier
    partitions (a small table with one row per partition and sample).  A
    sample with very many cells is therefore numbered by many tasks.
    """
    ordered = materialize(
        columns.repartitionByRange("sample", *by).sortWithinPartitions("sample", *by)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__id", F.monotonically_increasing_id())
    )
    parts = ordered.groupBy("sample", "__part").agg(F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first"))
    before = Window.partitionBy("sample").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    # One row per (partition, sample) boundary: bounded by partitions plus samples.
    return ordered.join(F.broadcast(offsets.select("sample", "__part", "__first", "__offset")), ["sample", "__part"]).select(
        *columns.columns, (F.col("__offset") + F.col("__id") - F.col("__first")).alias("__pos")
    )


def dense_rows(genes: DataFrame, stored: DataFrame, columns: DataFrame) -> DataFrame:
    """(sample, gene, values) for every row of ``genes``: one value per column of the sample, zeros filled in.

    ``stored`` has (sample, gene, __pos, value), ``columns`` one row per column.
    Missing values come out as NaN.  Without columns the arrays are empty.  Rows are filled
    in blocks of about ``DENSE_VALUES`` values, so memory does not grow with a sample's cells.
    """

    def fill(batches):
        for batch in batches:
            sizes = batch.column("__n").to_numpy()
            blocks = (np.cumsum(sizes) - 1) // DENSE_VALUES
            for start, end in itertools.pairwise(np.r_[np.flatnonzero(np.diff(blocks, prepend=-2)), len(sizes)]):
                part, ends = batch.slice(start, end - start), np.r_[0, np.cumsum(sizes[start:end])]
                stored = part.column("places")
                row = np.repeat(ends[:-1], stored.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                dense = np.zeros(ends[-1])
                dense[row + stored.flatten().to_numpy()] = part.column("own").flatten().to_numpy()
                values = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(dense))
                yield pa.RecordBatch.from_arrays([part.column("sample"), part.column("gene"), values], ["sample", "gene", "values"])

    sizes = columns.groupBy("sample").agg(F.count(F.lit(1)).alias("__n"))
    packed = stored.groupBy("sample", "gene").agg(F.collect_list(F.struct("__pos", F.coalesce("value", F.lit(math.nan)).alias("value"))).alias("__s"))
    rows = genes.select("sample", "gene").join(packed, ["sample", "gene"], "left").join(F.broadcast(sizes), "sample", "left")
    return rows.select(
        "sample", "gene", F.col("__s.__pos").alias("places"), F.col("__s.value").alias("own"), F.coalesce("__n", F.lit(0)).alias("__n")
    ).mapInArrow(fill, "sample string, gene string, values array<double>")


def wide_matrix(qc_counts: DataFrame, kept_genes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dense genes-by-cells rows per sample: ``(wide, header)``.

    ``wide`` has (sample, gene, values) with one value per kept cell of the
    sample in ascending barcode order, zeros filled in; ``header`` has
    (sample, cells), the barcodes in that order.  A sample without kept cells
    has empty arrays.  This is an export format for tools that need dense text;
    each row holds one value per cell of its sample.
    """
    pos = column_positions(qc_counts.select("sample", "cell").distinct(), ["cell"])
    barcodes = pos.groupBy("sample").agg(F.array_sort(F.collect_list(F.struct("__pos", "cell"))).alias("__s"))
    header = kept_genes.select("sample").distinct().join(barcodes, "sample", "left").select(
        "sample", F.coalesce(F.col("__s.cell"), F.array().cast("array<string>")).alias("cells")
    )
    return dense_rows(kept_genes, qc_counts.join(pos, ["sample", "cell"]), pos), header


def sample_summary(
    entries: DataFrame, genes: DataFrame, cells: DataFrame, qc_counts: DataFrame, kept_calls: DataFrame
) -> DataFrame:
    """Per sample of the barcode axis: input sizes, what QC kept and how many cells carry a guide call."""
    base = cells.groupBy("sample").agg(F.countDistinct("cell_idx").alias("cells"))
    axis = genes.groupBy("sample").agg(F.countDistinct("gene_idx").alias("genes"))
    lines = entries.groupBy("sample").agg(F.count(F.lit(1)).alias("entries"), F.sum("value").alias("total"))
    kept = qc_counts.groupBy("sample").agg(
        F.countDistinct("cell").alias("qc_cells"), F.countDistinct("gene").alias("qc_genes")
    )
    guided = (
        cells.select("sample", "cell").distinct()
        .join(kept_calls.select("sample", "cell").distinct(), ["sample", "cell"], "left_semi")
        .groupBy("sample").agg(F.count(F.lit(1)).alias("guided_cells"))
    )
    out = base
    for part in (axis, lines, kept, guided):
        out = out.join(part, "sample", "left")
    return out.select(
        "sample", "cells",
        F.coalesce("genes", F.lit(0)).cast("long").alias("genes"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce("qc_cells", F.lit(0)).cast("long").alias("qc_cells"),
        F.coalesce("qc_genes", F.lit(0)).cast("long").alias("qc_genes"),
        F.coalesce("guided_cells", F.lit(0)).cast("long").alias("guided_cells"),
    )
