"""Parquet inputs of a screen, read with fixed column lists.

Each table is read from ``<folder>/<name>.parquet``.  Only the named columns
are selected, so Catalyst prunes the scan to them; every later filter is pushed
into the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in file order.
TABLE_COLUMNS = {
    "matrix_entries": ["sample", "gene_idx", "cell_idx", "value"],
    "gene_axis": ["sample", "gene_idx", "gene_id", "gene"],
    "cell_barcodes": ["sample", "cell_idx", "cell"],
    "guide_calls": ["sample", "line_no", "cell", "barcode", "read_count", "umi_count"],
    "genome_chunks": ["chrom", "offset", "seq"],
    "gene_annotation": ["chrom", "source", "feature", "start", "end", "score", "strand", "frame", "attribute"],
    "gene_names": ["gene_id", "gene_name"],
    "ribo_gene_set": ["line_no", "gene"],
    "target_genes": ["gene_name"],
    "input_files": ["path", "bytes"],
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table by name from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*TABLE_COLUMNS[name])


@dataclass
class ScreenInputs:
    """Lazy handles on the inputs of one screen."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def entries(self) -> DataFrame:
        return self.table("matrix_entries")

    # The axis files, the call files and the genome hold each line once, keyed
    # by its position, so they are read as they are: no deduplication shuffle.
    @property
    def genes(self) -> DataFrame:
        return self.table("gene_axis")

    @property
    def cells(self) -> DataFrame:
        return self.table("cell_barcodes")

    @property
    def calls(self) -> DataFrame:
        return self.table("guide_calls")

    @property
    def genome(self) -> DataFrame:
        return self.table("genome_chunks")

    @property
    def annotation(self) -> DataFrame:
        return self.table("gene_annotation")

    @property
    def gene_names(self) -> DataFrame:
        return self.table("gene_names")

    @property
    def ribo_file(self) -> DataFrame:
        return self.table("ribo_gene_set")

    @property
    def wanted_targets(self) -> DataFrame:
        return self.table("target_genes")

    @property
    def input_files(self) -> DataFrame:
        return self.table("input_files")
