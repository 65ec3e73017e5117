"""Gene annotation and gene lists: GTF features, ID lookup, ribosomal set, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.columns import gtf_attribute, gtf_last_value

MITO_PREFIX = "MT-"


def parse_gtf_features(annotation: DataFrame) -> DataFrame:
    """Annotation rows as 0-based half-open intervals with gene ID and name taken by key.

    Header rows (chrom starting with '#') are dropped; every other row is kept,
    repeats included.  ``last_value`` is the last quoted attribute value.
    """
    attr = F.col("attribute")
    return annotation.where(~F.col("chrom").startswith("#")).select(
        "chrom", "feature",
        (F.col("start") - 1).alias("lo"),
        F.col("end").alias("hi"),
        "strand",
        gtf_attribute(attr, "gene_id").alias("gene_id"),
        gtf_attribute(attr, "gene_name").alias("gene_name"),
        gtf_last_value(attr).alias("last_value"),
    )


def map_gene_names(features: DataFrame, lookup: DataFrame) -> DataFrame:
    """Looked-up symbols of the annotated gene IDs; unknown IDs drop out.

    ``annotation_name`` is the annotation's own name for the ID, and ``agrees``
    tells whether the lookup gives the same symbol.
    """
    ids = features.where(F.col("gene_id").isNotNull()).groupBy("gene_id").agg(
        F.max("gene_name").alias("annotation_name")
    )
    names = lookup.select("gene_id", "gene_name").distinct()
    return ids.join(names, "gene_id").select(
        "gene_id", "gene_name", "annotation_name",
        F.coalesce(F.col("annotation_name") == F.col("gene_name"), F.lit(False)).alias("agrees"),
    )


def ribosomal_gene_list(ribo_file: DataFrame, preamble_lines: int = 2) -> DataFrame:
    """Distinct symbols of the ribosomal gene file after its preamble, with ``n_lines``."""
    return (
        ribo_file.where(F.col("line_no") > preamble_lines)
        .groupBy("gene").agg(F.count(F.lit(1)).alias("n_lines"))
    )


def flag_gene_sets(unique_names: DataFrame, ribo_genes: DataFrame) -> DataFrame:
    """Per axis gene: ``mt`` from the unique name's prefix, ``ribo`` from set membership."""
    # The ribosomal set is a curated list of at most a few hundred symbols.
    ribo = F.broadcast(ribo_genes.select(F.col("gene").alias("__ribo_gene")).distinct())
    return unique_names.join(ribo, F.col("gene") == F.col("__ribo_gene"), "left").select(
        "sample", "gene_idx", "unique_name",
        F.col("unique_name").startswith(MITO_PREFIX).alias("mt"),
        F.col("__ribo_gene").isNotNull().alias("ribo"),
    )
