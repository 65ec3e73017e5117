"""Count rows packed by cell.

A cell is one row with two arrays, its genes' places on the sample's axis and their values.
Passes over all counts then work on whole arrays, and names are only attached where a
result needs them.  Operators on counts take these packed tables as well as long ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup
from guidescope.session import materialize

CELL = ["sample", "cell"]


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row in the batch, gene and value of every stored value."""
    lists = batch.column("genes")
    rows = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
    return rows, lists.flatten().to_numpy(), batch.column("values").flatten().to_numpy()


def _marked(marks: pa.Array, rows: np.ndarray, genes: np.ndarray) -> np.ndarray:
    """Whether each value's gene is in its sample's set; ``marks`` has one bit per gene."""
    coded = marks.dictionary_encode()
    found = np.zeros(len(genes), dtype=bool)
    own = coded.indices.to_numpy(zero_copy_only=False)[rows]
    for code, bits in enumerate(coded.dictionary.to_pylist()):
        members = np.unpackbits(np.frombuffer(bits, dtype=np.uint8)).astype(bool)
        here = (own == code) & (genes >= 0) & (genes < len(members))
        found[here] = members[genes[here]]
    return found


def _lists(rows: np.ndarray, n_rows: int, *columns: np.ndarray) -> list[pa.Array]:
    """Flat columns, ordered by row, as one array per row."""
    ends = pa.array(np.r_[0, np.cumsum(np.bincount(rows, minlength=n_rows))], pa.int32())
    return [pa.ListArray.from_arrays(ends, pa.array(column)) for column in columns]


@dataclass(frozen=True)
class CellRows:
    """``cells`` has (sample, cell, genes, values), ``names`` (sample, gene_idx, gene_id, gene) for every gene of the axes."""

    cells: DataFrame
    names: DataFrame

    def with_marks(self, **sets: DataFrame) -> DataFrame:
        """``cells`` with a column of bits for each of ``sets``, tables of (sample, gene): one bit per gene of the cell's sample."""

        @F.pandas_udf("binary")
        def bits(genes: pd.Series) -> pd.Series:
            return genes.map(lambda own: np.packbits(np.bincount(own).astype(bool)).tobytes())

        out = self.cells
        for name, genes in sets.items():
            places = self.names.join(genes.select("sample", "gene"), ["sample", "gene"], "left_semi").where("gene_idx >= 0")
            # One row per sample.
            marks = materialize(places.groupBy("sample").agg(F.collect_list("gene_idx").alias("__genes")).select("sample", bits("__genes").alias(name)))
            out = out.join(F.broadcast(marks), "sample", "left").withColumn(name, F.coalesce(name, F.lit(b"")))
        return out

    def restricted(self, genes: DataFrame) -> CellRows:
        """Only the values other than zero on ``genes``, a table of (sample, gene); cells without any drop out."""

        others = [f for f in self.cells.schema if f.name not in ("genes", "values")]
        names = [f.name for f in others]

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, places, values = _flat(batch)
                kept = _marked(batch.column("kept"), rows, places) & (values != 0)
                lists = _lists(rows[kept], len(batch), places[kept], values[kept])
                yield pa.RecordBatch.from_arrays([*map(batch.column, names), *lists], [*names, "genes", "values"])

        schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)
        cells = self.with_marks(kept=genes).mapInArrow(keep, f"{schema}genes array<long>, values array<double>")
        return CellRows(cells.where(F.size("genes") > 0), self.names)

    def of_cells(self, cells: DataFrame, how: str = "left_semi") -> CellRows:
        """The rows of ``cells``, a stored table of (sample, cell)."""
        return CellRows(self.cells.join(lookup(cells.select(*CELL)), CELL, how), self.names)

    def stored(self) -> CellRows:
        return CellRows(materialize(self.cells), self.names)

    def by_gene(self) -> DataFrame:
        """(sample, gene, n_cells): in how many cells each gene with values is above zero."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[str, np.ndarray] = {}
            for batch in batches:
                rows, genes, values = _flat(batch)
                samples = batch.column("sample").dictionary_encode()
                own = samples.indices.to_numpy()[rows]
                for code, sample in enumerate(samples.dictionary.to_pylist()):
                    here = own == code
                    # Genes without a value above zero stay in the table, so they are told apart by one more.
                    found = np.bincount(genes[here], values[here] > 0) + 0.0
                    seen = np.bincount(genes[here]) > 0
                    both = np.stack([found, seen])
                    before = totals.get(sample, np.zeros((2, 0)))
                    width = max(before.shape[1], both.shape[1])
                    totals[sample] = np.pad(before, ((0, 0), (0, width - before.shape[1]))) + np.pad(both, ((0, 0), (0, width - both.shape[1])))
            for sample, (found, seen) in totals.items():
                at = np.flatnonzero(seen)
                yield pa.RecordBatch.from_arrays([pa.array([sample] * len(at), pa.string()), pa.array(at), pa.array(found[at].astype(np.int64))], ["sample", "gene_idx", "n"])

        counted = self.cells.mapInArrow(count, "sample string, gene_idx long, n long").groupBy("sample", "gene_idx").agg(F.sum("n").alias("n_cells"))
        return counted.join(lookup(self.names), ["sample", "gene_idx"]).select("sample", "gene", "n_cells")

    def by_cell(self, **sets: DataFrame) -> DataFrame:
        """(sample, cell, n, total) and for each of ``sets`` its ``n_`` and ``total_``: values above zero, and the sum of all."""
        chosen_by = [None, *sets]
        names = ["n", "total", *[f"{kind}_{name}" for name in sets for kind in ("n", "total")]]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, genes, values = _flat(batch)
                sums = []
                for name in chosen_by:
                    chosen = np.ones(len(rows), dtype=bool) if name is None else _marked(batch.column(name), rows, genes)
                    sums += [np.bincount(rows[chosen], weights, len(batch)).astype(float) for weights in (values[chosen] > 0, values[chosen])]
                yield pa.RecordBatch.from_arrays([batch.column("sample"), batch.column("cell"), *map(pa.array, sums)], [*CELL, *names])

        sums = self.with_marks(**sets).mapInArrow(add, f"sample string, cell string, {', '.join(f'{name} double' for name in names)}")
        # A barcode may stand for several rows of a sample.
        return sums.groupBy(*CELL).agg(*[F.sum(name).cast("long" if name.startswith("n") else "double").alias(name) for name in names])

    def rows(self, *columns: str) -> DataFrame:
        """One row per value: (sample, cell, gene, gene_id, value) and further ``columns`` of ``cells``."""
        placed = self.cells.select("*", F.posexplode("genes").alias("__at", "gene_idx")).select(*CELL, *columns, "gene_idx", F.get("values", F.col("__at")).alias("value"))
        return placed.join(lookup(self.names), ["sample", "gene_idx"]).select(*CELL, "gene", "gene_id", "value", *columns)


Counts = DataFrame | CellRows


def distinct_cells(counts: Counts) -> DataFrame:
    return (counts.cells if isinstance(counts, CellRows) else counts).select(*CELL).distinct()
