"""The labelled table packed by cell.

A row is one label of a cell, with the cell's normalised values in two arrays.  Genes have one
number for all samples, in ascending order of their names, so sums over cells are sums of
arrays.  Profiles and cell scores work on these rows; ``rows`` gives the long table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup
from guidescope.operators.cell_rows import CELL, CellRows, _flat, _lists
from guidescope.operators.normalize import TARGET_SUM
from guidescope.session import materialize

LABEL_COLUMNS = [*CELL, "condition", "replicate", "guide", "target", "is_control"]
# Genes whose sums travel together, and sums that a task holds before it passes them on.
SLICE, HELD_SUMS = 1024, 10_000_000


@dataclass(frozen=True)
class LabelledCells:
    """``cells`` has the labels, ``genes``, ``values`` and ``score``, the sum of the values; ``names`` has (place, gene)."""

    cells: DataFrame
    names: DataFrame

    def stored(self) -> LabelledCells:
        return LabelledCells(materialize(self.cells), self.names)

    def labels(self) -> DataFrame:
        return self.cells.select(*LABEL_COLUMNS)

    def of_cells(self, cells: DataFrame) -> LabelledCells:
        """The rows of ``cells``, a stored table of (sample, cell)."""
        return LabelledCells(self.cells.join(lookup(cells.select(*CELL)), CELL, "left_semi"), self.names)

    def of_genes(self, genes: DataFrame) -> LabelledCells:
        """Only the values on ``genes``; cells without any drop out."""
        chosen = self.names.join(genes.select("gene"), "gene", "left_semi").select("place").toArrow().column("place").to_numpy()
        members = np.zeros(self.names.count(), dtype=bool)
        members[chosen] = True
        kept = self.cells.sparkSession.sparkContext.broadcast(members)
        others = [f for f in self.cells.schema if f.name not in ("genes", "values")]

        def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, places, values = _flat(batch)
                own = kept.value[places]
                lists = _lists(rows[own], len(batch), places[own], values[own])
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *lists], [*(f.name for f in others), "genes", "values"])

        schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
        return LabelledCells(self.cells.mapInArrow(restrict, f"{schema}genes array<int>, values array<double>").where(F.size("genes") > 0), self.names)

    def rows(self) -> DataFrame:
        """The labelled table with one row per value, the rows of a group together."""
        placed = by_group(self.cells).select(*LABEL_COLUMNS, "values", F.posexplode("genes").alias("__at", "place"))
        return placed.join(lookup(self.names), "place").select(*LABEL_COLUMNS, "gene", F.get("values", F.col("__at")).alias("value"))

    def gene_rows(self) -> DataFrame:
        """(gene, n_rows, missing) of every gene with values: its values, and how many of them are not a number."""
        n_genes = self.names.count()

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, n_genes), dtype=np.int64)
            for batch in batches:
                _, genes, values = _flat(batch)
                total += np.stack([np.bincount(own, minlength=n_genes) for own in (genes, genes[np.isnan(values)])])
            at = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), *map(pa.array, total[:, at])], ["place", "n_rows", "missing"])

        counted = self.cells.select("genes", "values").mapInArrow(count, "place int, n_rows long, missing long")
        sums = counted.groupBy("place").agg(F.sum("n_rows").alias("n_rows"), F.sum("missing").alias("missing"))
        return sums.join(lookup(self.names), "place").select("gene", "n_rows", "missing")

    def group_sums(self, keys: list[str]) -> DataFrame:
        """(keys, gene, total) for every group of rows and every gene with values in any of them; ``keys`` are texts.

        Tasks add up whole cells and pass on a group's sums in slices of genes.
        """
        n_genes = self.names.count()
        starts = range(0, n_genes, SLICE)
        schema = ", ".join(f"`{key}` string" for key in keys)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple, np.ndarray] = {}

            def passed_on() -> Iterator[pa.RecordBatch]:
                for group, sums in held.items():
                    parts = pa.array([sums[s : s + SLICE].tobytes() for s in starts], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(pa.array([key] * len(starts), pa.string()) for key in group), pa.array(starts, pa.int32()), parts], [*keys, "start", "part"])

            for batch in batches:
                ends = np.r_[0, np.cumsum(batch.column("genes").value_lengths().to_numpy())]
                genes, values = (batch.column(name).flatten().to_numpy() for name in ("genes", "values"))
                for k, group in enumerate(zip(*(batch.column(key).to_pylist() for key in keys))):
                    if group not in held:
                        if len(held) * n_genes > HELD_SUMS:
                            yield from passed_on()
                            held.clear()
                        held[group] = np.zeros(n_genes)
                    # A cell has each gene once.
                    held[group][genes[ends[k] : ends[k + 1]]] += values[ends[k] : ends[k + 1]]
            yield from passed_on()

        def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, (start, parts) in enumerate(zip(batch.column("start").to_pylist(), batch.column("parts").to_pylist())):
                    sums = np.sum([np.frombuffer(part) for part in parts], axis=0)
                    group = [batch.column(key)[k].as_py() for key in keys]
                    columns = [pa.DictionaryArray.from_arrays(np.zeros(len(sums), np.int32), pa.array([key], pa.string())).dictionary_decode() for key in group]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.arange(start, start + len(sums), dtype=np.int32)), pa.array(sums)], [*keys, "place", "total"])

        parts = self.cells.select(*keys, "genes", "values").mapInArrow(add, f"{schema}, start int, part binary")
        sums = parts.groupBy(*keys, "start").agg(F.collect_list("part").alias("parts")).mapInArrow(unfold, f"{schema}, place int, total double")
        present = materialize(self.gene_rows().select("gene").join(self.names, "gene"))
        return sums.join(lookup(present), "place").select(*keys, "gene", "total")


def by_group(cells: DataFrame) -> DataFrame:
    """Labelled cells with those of a group put together.

    Tasks can then add up most of a group before its sums are shuffled.  Ranges also split a
    group with very many cells.
    """
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartitionByRange(tasks, "condition", "target", "guide", *CELL)


def label_cells(counts: CellRows, labels: DataFrame, genes: DataFrame) -> LabelledCells:
    """Normalised values of the labelled cells on ``genes``, which every sample with a label has.

    ``labels`` and ``genes`` are stored.  A value is ``log2(1 + value / cell total * 10,000)``, the
    total being over all genes; what comes to zero is left out, and so are cells without values.
    """
    labelled = counts.of_cells(labels)
    totals = materialize(labelled.by_cell().where(F.col("total") > 0).select(*CELL, F.col("total").alias("__cell_total")))
    # One row per gene: small enough to be numbered in one task.
    names = materialize(genes.select((F.row_number().over(Window.orderBy("gene")) - 1).alias("place"), "gene"))
    # A number for each gene of each sample, as small as the axes.
    axes = labelled.names.join(lookup(names), "gene").where("gene_idx >= 0").select("sample", F.col("gene_idx").cast("long"), "place").toArrow()
    sample = axes.column("sample").combine_chunks().dictionary_encode()
    own, at, place = sample.indices.to_numpy(), axes.column("gene_idx").to_numpy(), axes.column("place").to_numpy()
    numbers = {}
    for code, name in enumerate(sample.dictionary.to_pylist()):
        numbers[name] = np.full(at[own == code].max() + 1, -1, dtype=np.int32)
        numbers[name][at[own == code]] = place[own == code]
    numbered = counts.cells.sparkSession.sparkContext.broadcast(numbers)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, genes, values = _flat(batch)
            samples = batch.column("sample").dictionary_encode()
            own = samples.indices.to_numpy()[rows]
            places = np.full(len(genes), -1, dtype=np.int32)
            for code, name in enumerate(samples.dictionary.to_pylist()):
                known = numbered.value.get(name, np.zeros(0, dtype=np.int32))
                here = (own == code) & (genes >= 0) & (genes < len(known))
                places[here] = known[genes[here]]
            share = values / batch.column("__cell_total").to_numpy()[rows] * TARGET_SUM
            with np.errstate(invalid="ignore", divide="ignore"):
                norm = np.log1p(share) / math.log(2.0)
            kept = (places >= 0) & (norm != 0) & ~(share <= -1)
            lists = _lists(rows[kept], len(batch), places[kept], norm[kept])
            score = pa.array(np.bincount(rows[kept], norm[kept], len(batch)).astype(float))
            yield pa.RecordBatch.from_arrays([*map(batch.column, LABEL_COLUMNS), *lists, score], [*LABEL_COLUMNS, "genes", "values", "score"])

    grouped = by_group(labelled.cells.join(lookup(totals), CELL).join(lookup(labels), CELL))
    texts = ", ".join(f"`{name}` {'boolean' if name == 'is_control' else labels.schema[name].dataType.simpleString()}" for name in LABEL_COLUMNS)
    cells = grouped.select(*LABEL_COLUMNS, "genes", "values", "__cell_total").mapInArrow(label, f"{texts}, genes array<int>, values array<double>, score double")
    return LabelledCells(cells.where(F.size("genes") > 0), names)
