"""One function per job of the screen, each taking (spark, input folder).

Each job reads the screen's Parquet inputs from the folder, builds its result
from the shared lazy plan in :mod:`guidescope.plans.screen` and returns the
result DataFrame with fixed column names; the caller decides whether to
collect, show or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guidescope.functions.columns import sample_accession, sample_condition, sample_replicate
from guidescope.operators import (
    annotation,
    assessment,
    assignment,
    calibration,
    clusters,
    conditions,
    counts,
    doublets,
    findings,
    genome,
    guides,
    off_targets,
    pca,
    perturbation,
    qc,
)
from guidescope.operators.normalize import normalize_log1p as _normalize_log1p
from guidescope.operators.normalize import normalize_log2 as _normalize_log2
from guidescope.operators.variable_genes import highly_variable_genes as _highly_variable_genes
from guidescope.plans.run import run_screen as _run_screen
from guidescope.plans.screen import GuideParams, Screen
from guidescope.session import materialize, workspace
from guidescope.sources.deliveries import DeliveredInputs
from guidescope.sources.listing import discover_samples as _discover_samples
from guidescope.sources.tables import ScreenInputs
from guidescope.sources.text_formats import read_labelled_matrix
from guidescope.streaming.guide_calls import ingest_guide_calls


def _screen(spark: SparkSession, folder: str) -> Screen:
    return Screen(spark, folder)


# ---- inputs and count matrix ------------------------------------------------
def discover_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Samples found in the input listing, with file counts per kind and completeness."""
    return _discover_samples(ScreenInputs(spark, folder).input_files)


def parse_sample_name(spark: SparkSession, folder: str) -> DataFrame:
    """Accession, condition and replicate of every sample of the barcode axis."""
    samples = ScreenInputs(spark, folder).cells.select("sample").distinct()
    return samples.select(
        "sample",
        sample_accession("sample").alias("accession"),
        sample_condition("sample").alias("condition"),
        sample_replicate("sample").alias("replicate"),
    )


def make_unique_gene_names(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample unique gene names."""
    return _screen(spark, folder).unique_names.select("sample", "gene_idx", "gene_id", "gene", "unique_name")


def sum_repeated_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse triples with repeated coordinates added up, restricted to the axes."""
    inp = ScreenInputs(spark, folder)
    return counts.sum_repeated_coordinates(inp.entries, inp.genes, inp.cells)


def build_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled long count table of all samples."""
    return _screen(spark, folder).cell_rows.rows().select("sample", "cell", "gene", "gene_id", "value")


def count_matrix_files(spark: SparkSession, delivery: str) -> DataFrame:
    """Labelled long count table from the matrix, gene and barcode files of a delivery folder."""
    s = _screen(spark, delivery)
    s.inputs = DeliveredInputs(spark, delivery)
    return s.cell_rows.rows().select("sample", "cell", "gene", "gene_id", "value")


def top_cells_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's 1,000 cells with the most counts."""
    return counts.top_cells_by_total(_screen(spark, folder).counts, 1000).select("sample", "cell", "total", "rank")


def common_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Unique gene names on the axis of every sample."""
    return counts.common_genes(_screen(spark, folder).unique_names)


def sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample sizes from raw input to QC."""
    s = _screen(spark, folder)
    return counts.sample_summary(s.inputs.entries, s.inputs.genes, s.inputs.cells, s.qc_counts, s.kept_calls)


def wide_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Dense genes-by-cells rows of each sample's QC'd counts."""
    s = _screen(spark, folder)
    wide, _ = counts.wide_matrix(s.qc_counts, s.kept_genes)
    return wide


# ---- annotation and gene lists ------------------------------------------------
def parse_gtf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation rows as half-open intervals with gene ID and name."""
    return _screen(spark, folder).features


def map_gene_names(spark: SparkSession, folder: str) -> DataFrame:
    """Looked-up symbols of the annotated gene IDs."""
    s = _screen(spark, folder)
    return annotation.map_gene_names(s.features, s.inputs.gene_names)


def ribosomal_gene_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ribosomal symbols of the gene-set file."""
    return _screen(spark, folder).ribo_genes


def flag_gene_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Mitochondrial and ribosomal flags of every axis gene."""
    s = _screen(spark, folder)
    return annotation.flag_gene_sets(s.unique_names, s.ribo_genes)


# ---- guide calls ----------------------------------------------------------
def filter_guide_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Guide calls passing the read and UMI limits."""
    return _screen(spark, folder).kept_calls


def repeated_guide_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Second and later lines of each guide in each sample's call file."""
    return guides.repeated_guide_calls(ScreenInputs(spark, folder).calls)


def head_guide_calls(spark: SparkSession, folder: str) -> DataFrame:
    """First 100 kept calls of each sample."""
    return guides.head_guide_calls(ScreenInputs(spark, folder).calls, 100)


def guide_call_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed by each call filter, per sample."""
    return guides.guide_call_filter_report(ScreenInputs(spark, folder).calls)


def guides_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of distinct guides per cell."""
    return guides.guides_per_cell(_screen(spark, folder).kept_calls)


def cells_per_guide_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Cells, lines and reads per guide and sample."""
    s = _screen(spark, folder)
    return guides.cells_per_guide_sample(s.kept_calls, s.inputs.cells)


def approx_cells_per_guide(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass estimate of distinct cells per guide and sample."""
    return guides.approx_cells_per_guide(_screen(spark, folder).kept_calls)


# ---- guide location and assignment -------------------------------------------
def locate_guides(spark: SparkSession, folder: str) -> DataFrame:
    """Exact genome hits of every distinct guide sequence."""
    s = _screen(spark, folder)
    return s.located(s.all_guides)


def guide_off_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Places that differ from a guide in at most 3 letters, and the genes there."""
    s = _screen(spark, folder)
    return off_targets.with_genes(materialize(off_targets.near_sites(s.all_guides, s.inputs.genome)), s.features)


def resolve_unique_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per guide, its hit count and coordinates when unique."""
    s = _screen(spark, folder)
    return genome.resolve_unique_hits(s.all_guides, s.located(s.all_guides))


def overlap_guides_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Uniquely placed guides joined to the features they overlap."""
    s = _screen(spark, folder)
    resolved = genome.resolve_unique_hits(s.all_guides, s.located(s.all_guides))
    return assignment.overlap_guides_genes(resolved, s.features)


def guide_target_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct genes each uniquely placed guide falls in, with their names."""
    s = _screen(spark, folder)
    resolved = genome.resolve_unique_hits(s.all_guides, s.located(s.all_guides))
    return assignment.guide_target_genes(assignment.overlap_guides_genes(resolved, s.features), s.inputs.gene_names)


def split_targets_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Kept calls with their guide's placement and control flag."""
    return _screen(spark, folder).split_calls


def assign_guides(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept call assigned to its target genes, or to the controls."""
    return _screen(spark, folder).assignments


def assign_guides_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept call assigned to the IDs of its genes; guides with several places in the genome are left out."""
    by_id = GuideParams(named_targets=False, repeated_as_controls=False)
    return Screen(spark, folder, guide_params=by_id).assignments


def assign_guide_files(spark: SparkSession, delivery: str) -> DataFrame:
    """Assignments to targets of interest plus all controls, from the text files of a delivery folder."""
    s = _screen(spark, delivery)
    s.inputs = DeliveredInputs(spark, delivery)
    return s.selected_assignments


def select_target_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assignments to targets of interest plus all controls."""
    return _screen(spark, folder).selected_assignments


# ---- quality control ------------------------------------------------------
def cell_qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-cell QC metrics over all genes."""
    return _screen(spark, folder).cell_metrics


def gene_qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-gene QC metrics over all cells."""
    s = _screen(spark, folder)
    return qc.gene_qc_metrics(s.counts, s.unique_names, s.inputs.cells)


def filter_genes_min_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Genes detected in at least 4 cells of their sample."""
    return _screen(spark, folder).kept_genes


def filter_cells_min_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Cells expressing at least 200 of the kept genes."""
    s = _screen(spark, folder)
    return qc.filter_cells_min_genes(s.cell_rows, s.kept_genes, s.qc_params.min_genes)


def gene_count_quantile_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample upper limit on genes per cell, and the cells below it."""
    s = _screen(spark, folder)
    survivors = qc.filter_cells_min_genes(s.cell_rows, s.kept_genes, s.qc_params.min_genes)
    return qc.gene_count_quantile_limit(survivors, s.cell_metrics, s.qc_params.quantile)


def qc_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw counts of the cells and genes passing QC."""
    return _screen(spark, folder).qc_counts


def qc_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Exact per-sample spread of the QC metrics."""
    return qc.qc_distribution(_screen(spark, folder).cell_metrics)


def qc_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass approximate per-sample spread of the QC metrics."""
    return qc.qc_distribution_approx(_screen(spark, folder).cell_metrics)


# ---- doublets -------------------------------------------------------------
def highly_variable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample variable-gene ranking on genes seen in at least 10 cells."""
    s = _screen(spark, folder)
    return _highly_variable_genes(s.counts, s.inputs.cells, n_top=2000, min_cells=10)


def score_doublets(spark: SparkSession, folder: str) -> DataFrame:
    """Doublet and singlet probabilities of every cell with counts."""
    s = _screen(spark, folder)
    return doublets.score_doublets(s.counts, s.inputs.cells)


def detect_doublets(spark: SparkSession, folder: str) -> DataFrame:
    """Doublet scores with predictions and calls."""
    return doublets.call_doublets(score_doublets(spark, folder))


def doublet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Singlet and doublet counts and the margin histogram per sample."""
    return doublets.doublet_report(detect_doublets(spark, folder))


def remove_doublets(spark: SparkSession, folder: str) -> DataFrame:
    """The count table without called doublets."""
    s = _screen(spark, folder)
    called = detect_doublets(spark, folder).where(F.col("called"))
    return qc.remove_doublets(s.counts, called)


# ---- normalisation and the labelled table -------------------------------------
def normalize_log2(spark: SparkSession, folder: str) -> DataFrame:
    """log2 normalisation of the QC'd counts."""
    return _normalize_log2(_screen(spark, folder).qc_counts)


def normalize_log1p(spark: SparkSession, folder: str) -> DataFrame:
    """Natural log1p normalisation of the full count table."""
    return _normalize_log1p(_screen(spark, folder).counts)


def cluster_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Ten clusters of QC-passing cells with similar expression, over all samples."""
    return clusters.cluster_cells(normalize_log2(spark, folder))


def build_perturbation_table(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised values of labelled QC-passing cells on the shared genes."""
    s = _screen(spark, folder)
    return s.labelled_cells.rows() if s.labelled_cells else s.perturbation_table


def drop_incomplete_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Genes without missing values in the labelled table."""
    return perturbation.drop_incomplete_genes(_screen(spark, folder).profiled)


def top_fraction_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of labelled cells with the largest expression sums."""
    return _screen(spark, folder).top_cells


def group_mean_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean profile per condition and target over all labelled cells."""
    return _screen(spark, folder).group_means


def pca_gene_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Second-component gene scores of the trimmed group means."""
    return _screen(spark, folder).gene_scores


def pca_gene_scores_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Second-component gene scores by subspace iteration."""
    return pca.pca_gene_scores_iterative(_screen(spark, folder).trimmed_means)


def select_variable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Genes above the 99th percentile of absolute scores."""
    s = _screen(spark, folder)
    return pca.select_variable_genes(s.gene_scores, s.selection.percentile)


def most_variable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """The genes chosen for testing."""
    return _screen(spark, folder).variable_genes


def guide_median_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median profile per guide on the chosen genes."""
    return _screen(spark, folder).medians


def control_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Median of the control guides' medians per condition and gene."""
    return _screen(spark, folder).control


def cells_per_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Cells behind each guide profile."""
    return _screen(spark, folder).guide_cells


def pseudobulk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw counts summed per sample, target and gene."""
    s = _screen(spark, folder)
    return perturbation.pseudobulk_counts(s.qc_cells, s.labels)


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Guides, cells and replicates behind each tested target, after QC."""
    return perturbation.target_coverage(_screen(spark, folder).labels)


def knockdown_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Each target's own expression against control cells."""
    s = _screen(spark, folder)
    return perturbation.knockdown_efficiency(s.perturbation_table, labels=s.table_labels)


# ---- tests --------------------------------------------------------------------
def mann_whitney_guides(spark: SparkSession, folder: str) -> DataFrame:
    """Rank test of every guide profile against the control profile."""
    s = _screen(spark, folder)
    return assessment.mann_whitney_guides(s.medians, s.control)


def z_score_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """z-scored guide and control profiles."""
    s = _screen(spark, folder)
    return assessment.z_score_profiles(s.medians, s.control)


def fisher_combined_p(spark: SparkSession, folder: str) -> DataFrame:
    """Fisher statistic per guide."""
    s = _screen(spark, folder)
    return assessment.fisher_combined_p(assessment.z_score_profiles(s.medians, s.control))


def bh_adjust(spark: SparkSession, folder: str) -> DataFrame:
    """Benjamini-Hochberg q-values of the non-control guides."""
    from guidescope.operators.stats import bh_adjust as _bh

    s = _screen(spark, folder)
    tests = assessment.mann_whitney_guides(s.medians, s.control).where(~F.col("is_control"))
    return _bh(tests, ["condition"]).select("condition", "target", "guide", "p_value", "q_value")


def assess_perturbations(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked non-control guides per condition."""
    return _screen(spark, folder).assessment


def significance_table(spark: SparkSession, folder: str) -> DataFrame:
    """Significance flags of the ranked guides."""
    return assessment.significance_table(_screen(spark, folder).assessment)


def gene_rank_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Per-gene rank tests of each target's cells against control cells."""
    return _screen(spark, folder).gene_tests


def assess_saved_matrix(spark: SparkSession, saved: str) -> DataFrame:
    """Ranked guides of a screen saved as labelled matrices, ``<saved>/<sample>.csv``."""
    s = _screen(spark, saved)
    s.perturbation_table = materialize(read_labelled_matrix(spark, f"{saved.rstrip('/')}/*.csv"))
    # Whether a barcode stands for several cells is not known here.
    s.labelled_cells, s.table_labels = None, None
    return s.assessment


def calibrated_guide_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Each guide against random groups of its own and the control cells."""
    s = _screen(spark, folder)
    return calibration.calibrated_guide_tests(s.profiled, labels=s.table_labels)


# ---- findings -----------------------------------------------------------------
def confirmed_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Genes that each target shifts, with size and direction, and whether all samples agree."""
    s = _screen(spark, folder)
    return findings.confirmed_hits(s.perturbation_table, s.hits, s.table_labels)


def responding_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Which cells of a target look like its other cells, and which like control cells."""
    s = _screen(spark, folder)
    return findings.responding_cells(s.perturbation_table, s.group_means, s.hits, s.table_labels)


def signature_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """How alike every two targets change expression."""
    return findings.signature_similarity(_screen(spark, folder).group_means)


def differentiation_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Targets whose cells stand nearer to stem cells, or to neurons, than control cells do."""
    s = _screen(spark, folder)
    return conditions.differentiation_shift(s.profiled, labels=s.table_labels)


def condition_specific_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Genes that a target shifts differently in stem cells and in neurons."""
    s = _screen(spark, folder)
    return conditions.condition_specific_effects(s.perturbation_table, labels=s.table_labels)


def target_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Targets whose cells are lost or enriched between stem cells and neurons."""
    s = _screen(spark, folder)
    return findings.target_survival(s.assignments, s.inputs.cells)


# ---- whole runs and incremental inputs ------------------------------------------
def run_screen(spark: SparkSession, folder: str) -> DataFrame:
    """The whole screen with doublet removal, every stage written under a fresh workspace folder."""
    return _run_screen(spark, folder, workspace(spark, "screen-run"))


def guide_calls_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Kept guide call lines, ingested from the files of the call table as a resumable stream."""
    out = workspace(spark, "guide-calls-stream")
    return ingest_guide_calls(spark, f"{folder}/guide_calls.parquet", f"{out}/table", f"{out}/checkpoint")
