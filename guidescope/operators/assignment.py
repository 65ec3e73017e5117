"""Guide-to-gene assignment: locate guides, overlap them with genes, name the targets.

Controls are guides that cannot be placed uniquely in the genome.  Every
per-guide table here is bounded by the guide library, not by the number of
calls, so joining it back to the calls is cheap (adaptive execution broadcasts
it when its run-time size allows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.operators.intervals import overlap_join

CONTROL = "Control"


def overlap_guides_genes(resolved: DataFrame, features: DataFrame) -> DataFrame:
    """Uniquely placed guides joined to the annotation rows they overlap (left join)."""
    placed = resolved.where(F.col("n_hits") == 1).select("guide", "chrom", "start", "end")
    feats = features.select("chrom", "feature", "lo", "hi", "gene_id")
    joined = overlap_join(placed, feats, left_key=["guide"], how="left")
    return joined.select("guide", "chrom", "start", "end", "feature", "lo", "hi", "gene_id")


def guide_target_genes(overlaps: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct (guide, gene_id) pairs with the count of overlapping rows and the sorted names."""
    pairs = overlaps.where(F.col("gene_id").isNotNull()).groupBy("guide", "gene_id").agg(
        F.count(F.lit(1)).alias("n_features")
    )
    names = lookup.groupBy("gene_id").agg(F.array_sort(F.collect_set("gene_name")).alias("gene_names"))
    return pairs.join(names, "gene_id", "left").select(
        "guide", "gene_id", "n_features",
        F.coalesce(F.col("gene_names"), F.array().cast("array<string>")).alias("gene_names"),
    )


def split_targets_controls(kept_calls: DataFrame, resolved: DataFrame) -> DataFrame:
    """Kept calls with their guide's hit count and coordinates; no unique place means control."""
    loci = resolved.select(F.col("guide").alias("barcode"), "n_hits", "chrom", "start", "end")
    return kept_calls.join(loci, "barcode", "left").select(
        "sample", "line_no", "cell", "barcode", "read_count", "umi_count",
        "n_hits", "chrom", "start", "end", F.col("start").isNull().alias("is_control"),
    )


def assign_guides(
    split_calls: DataFrame, overlaps: DataFrame, lookup: DataFrame | None, *, repeated_as_controls: bool = True
) -> DataFrame:
    """One row per distinct (call, target name); controls are labelled 'Control'.

    A placed guide overlapping no gene keeps one row with NULL target; a gene
    ID missing from the lookup drops its row; an ID with several names fans out.
    Without a lookup the gene IDs themselves are the targets.  Guides with
    several places in the genome are controls, or left out on request.
    """
    if not repeated_as_controls:
        split_calls = split_calls.where(F.col("n_hits") <= 1)
    base = split_calls.select(
        "sample", "cell", F.col("barcode").alias("guide"), "read_count", "n_hits", "chrom", "start", "end",
        "is_control",
    )
    controls = base.where(F.col("is_control")).select(
        "*", F.lit(CONTROL).alias("target_id"), F.lit(CONTROL).alias("target")
    )
    guide_genes = overlaps.select("guide", F.col("gene_id").alias("target_id")).distinct()
    placed = base.where(~F.col("is_control")).join(guide_genes, "guide", "left")
    no_gene = placed.where(F.col("target_id").isNull()).withColumn("target", F.lit(None).cast("string"))
    named = placed.where(F.col("target_id").isNotNull())
    if lookup is None:
        named = named.withColumn("target", F.col("target_id"))
    else:
        names = lookup.select(F.col("gene_id").alias("target_id"), F.col("gene_name").alias("target")).distinct()
        named = named.join(names, "target_id")
    cols = ["sample", "cell", "guide", "read_count", "n_hits", "chrom", "start", "end", "target_id", "target",
            "is_control"]
    return controls.select(*cols).unionByName(no_gene.select(*cols)).unionByName(named.select(*cols)).distinct()


def select_target_assignments(assignments: DataFrame, wanted: DataFrame) -> DataFrame:
    """Assignments whose target is a wanted symbol (exact match), plus every control."""
    wanted_names = wanted.select(F.col("gene_name").alias("__wanted")).distinct()
    cols = ["sample", "cell", "guide", "read_count", "target_id", "target", "is_control"]
    # The wanted list names genes of interest: bounded by the genome's gene count.
    flagged = assignments.join(F.broadcast(wanted_names), F.col("target") == F.col("__wanted"), "left")
    return flagged.where(F.col("is_control") | F.col("__wanted").isNotNull()).select(*cols).distinct()
