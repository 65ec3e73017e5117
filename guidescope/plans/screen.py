"""The screen as one lazily built plan.

``Screen`` wires the operators together in the order the analysis needs them.
Every attribute is a DataFrame built on first use and shared afterwards, so a
report that needs the count matrix and the QC table plans the count matrix
once.  Nothing is collected to the driver except small scalars and the
coefficients of small models.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup
from guidescope.operators import annotation, assessment, assignment, counts, findings, genome, guides, pca, perturbation, qc
from guidescope.operators.cell_rows import CellRows, Counts, distinct_cells
from guidescope.operators.labelled_cells import LabelledCells
from guidescope.session import materialize
from guidescope.sources.tables import ScreenInputs


@dataclass(frozen=True)
class QcParams:
    """Quality-control limits of the screen."""

    min_cells: int = 4
    min_genes: int = 200
    quantile: float = 0.98
    max_pct_mt: float = 30.0
    max_pct_ribo: float = 35.0


@dataclass(frozen=True)
class GuideParams:
    """Guide-call limits, and how guides get their targets."""

    min_umi: int = 3
    min_reads: int = 100
    # Whether targets are named by the lookup or stay gene IDs.
    named_targets: bool = True
    # Whether guides with several places in the genome are controls or left out.
    repeated_as_controls: bool = True


@dataclass(frozen=True)
class SelectionParams:
    """Cell trimming and gene selection before the tests."""

    top_fraction: float = 0.25
    percentile: float = 0.99
    component: int = 2


@dataclass
class Screen:
    """All derived tables of one screen, built lazily from its inputs."""

    spark: SparkSession
    folder: str
    qc_params: QcParams = field(default_factory=QcParams)
    guide_params: GuideParams = field(default_factory=GuideParams)
    selection: SelectionParams = field(default_factory=SelectionParams)

    @cached_property
    def inputs(self) -> ScreenInputs:
        return ScreenInputs(self.spark, self.folder)

    # ---- count matrix -------------------------------------------------
    @cached_property
    def unique_names(self) -> DataFrame:
        return materialize(counts.make_unique_gene_names(self.inputs.genes))

    @cached_property
    def cell_rows(self) -> Counts:
        """The count matrix packed by cell, which feeds every QC step."""
        return counts.build_cell_rows(self.inputs.entries, self.inputs.genes, self.inputs.cells)

    @cached_property
    def counts(self) -> DataFrame:
        """The count matrix with one row per value; written once and read back."""
        return materialize(self.cell_rows.rows())

    # ---- guides -----------------------------------------------------
    @cached_property
    def kept_calls(self) -> DataFrame:
        p = self.guide_params
        return guides.filter_guide_calls(self.inputs.calls, p.min_umi, p.min_reads)

    @cached_property
    def features(self) -> DataFrame:
        return annotation.parse_gtf_features(self.inputs.annotation)

    @cached_property
    def ribo_genes(self) -> DataFrame:
        return annotation.ribosomal_gene_list(self.inputs.ribo_file)

    def located(self, guide_set: DataFrame) -> DataFrame:
        return genome.locate_guides(guide_set, self.inputs.genome)

    @cached_property
    def all_guides(self) -> DataFrame:
        return genome.distinct_guides(self.inputs.calls)

    @cached_property
    def kept_guides(self) -> DataFrame:
        return genome.distinct_guides(self.kept_calls)

    @cached_property
    def resolved_kept(self) -> DataFrame:
        return genome.resolve_unique_hits(self.kept_guides, self.located(self.kept_guides))

    @cached_property
    def split_calls(self) -> DataFrame:
        return assignment.split_targets_controls(self.kept_calls, self.resolved_kept)

    @cached_property
    def overlaps_kept(self) -> DataFrame:
        return assignment.overlap_guides_genes(self.resolved_kept, self.features)

    @cached_property
    def assignments(self) -> DataFrame:
        p = self.guide_params
        return materialize(assignment.assign_guides(
            self.split_calls, self.overlaps_kept, self.inputs.gene_names if p.named_targets else None,
            repeated_as_controls=p.repeated_as_controls,
        ))

    @cached_property
    def selected_assignments(self) -> DataFrame:
        return assignment.select_target_assignments(self.assignments, self.inputs.wanted_targets)

    # ---- quality control -------------------------------------------
    @cached_property
    def ribo_by_sample(self) -> DataFrame:
        return materialize(qc.ribo_genes_per_sample(self.unique_names, self.ribo_genes))

    @cached_property
    def cell_metrics(self) -> DataFrame:
        return materialize(qc.cell_qc_metrics(self.cell_rows, self.inputs.cells, self.ribo_by_sample))

    @cached_property
    def kept_genes(self) -> DataFrame:
        return materialize(qc.filter_genes_min_cells(self.cell_rows, self.qc_params.min_cells))

    @cached_property
    def qc_cells(self) -> Counts:
        """Counts of the cells and genes passing QC, packed as the count matrix is."""
        p = self.qc_params
        kept_cells = qc.qc_kept_cells(
            self.cell_rows, self.cell_metrics, self.kept_genes,
            min_genes=p.min_genes, quantile=p.quantile, max_pct_mt=p.max_pct_mt, max_pct_ribo=p.max_pct_ribo,
        )
        kept = qc.kept_counts(self.cell_rows, kept_cells, self.kept_genes)
        return kept.stored() if isinstance(kept, CellRows) else materialize(kept)

    @cached_property
    def qc_counts(self) -> DataFrame:
        """Counts passing QC with one row per value: (sample, cell, gene, value)."""
        kept = self.qc_cells
        return materialize(kept.rows().drop("gene_id")) if isinstance(kept, CellRows) else kept

    # ---- labelled table and profiles -----------------------------------
    @cached_property
    def labels(self) -> DataFrame:
        """Labels of QC-passing cells that carry a wanted target or a control guide."""
        return materialize(perturbation.cell_labels(self.selected_assignments).join(distinct_cells(self.qc_cells), ["sample", "cell"], "left_semi"))

    @cached_property
    def labelled_cells(self) -> LabelledCells | None:
        """The labelled table packed by cell; none for long counts, or if a barcode stands twice in a sample."""
        if not isinstance(self.qc_cells, CellRows) or not self.barcodes_once:
            return None
        return perturbation.labelled_cells(self.qc_cells, self.kept_genes, self.selected_assignments).stored()

    @cached_property
    def barcodes_once(self) -> bool:
        return self.inputs.cells.groupBy("sample", "cell").count().where("count > 1").isEmpty()

    @cached_property
    def perturbation_table(self) -> DataFrame:
        """The labelled table with one row per value, written once and read back."""
        packed = self.labelled_cells
        return materialize(packed.rows() if packed else perturbation.build_perturbation_table(self.qc_cells, self.kept_genes, self.selected_assignments))

    @cached_property
    def profiled(self) -> DataFrame | LabelledCells:
        """The labelled table in the form that profiles are taken from."""
        return self.labelled_cells or self.perturbation_table

    @cached_property
    def table_labels(self) -> DataFrame | None:
        """Labels of the labelled table's cells; none if a barcode stands twice in a sample, as such a cell can have a gene twice."""
        if not self.barcodes_once:
            return None
        return materialize(self.labelled_cells.labels() if self.labelled_cells else self.perturbation_table.select(*perturbation.LABEL_COLUMNS).distinct())

    @cached_property
    def group_means(self) -> DataFrame:
        return materialize(perturbation.group_mean_profile(self.profiled, self.table_labels))

    @cached_property
    def gene_tests(self) -> DataFrame:
        return assessment.gene_rank_tests(self.perturbation_table, self.table_labels)

    @cached_property
    def hits(self) -> DataFrame:
        """Genes that a target shifts; read by every report on them."""
        return materialize(findings.significant_genes(self.gene_tests))

    @cached_property
    def top_cells(self) -> DataFrame:
        return materialize(perturbation.top_fraction_cells(self.profiled, self.selection.top_fraction, self.table_labels))

    @cached_property
    def trimmed_table(self) -> DataFrame:
        return self.perturbation_table.join(lookup(self.top_cells.select("sample", "cell")), ["sample", "cell"], "left_semi")

    @cached_property
    def trimmed(self) -> DataFrame | LabelledCells:
        """The trimmed table in the form that profiles are taken from."""
        return self.labelled_cells.of_cells(self.top_cells).stored() if self.labelled_cells else self.trimmed_table

    @cached_property
    def trimmed_labels(self) -> DataFrame | None:
        return self.table_labels and self.table_labels.join(self.top_cells.select("sample", "cell"), ["sample", "cell"], "left_semi")

    @cached_property
    def trimmed_means(self) -> DataFrame:
        # Groups x genes rows, read by every pass of the PCA fit and projection.
        return materialize(perturbation.group_mean_profile(self.trimmed, self.trimmed_labels))

    @cached_property
    def gene_scores(self) -> DataFrame:
        return pca.pca_gene_scores(self.trimmed_means, component=self.selection.component)

    @cached_property
    def variable_genes(self) -> DataFrame:
        complete = perturbation.drop_incomplete_genes(self.trimmed).select("gene")
        chosen = pca.select_variable_genes(self.gene_scores, self.selection.percentile)
        return materialize(chosen.join(complete, "gene", "left_semi"))

    @cached_property
    def medians(self) -> DataFrame:
        return materialize(perturbation.guide_median_profile(self.trimmed, self.variable_genes, self.trimmed_labels))

    @cached_property
    def control(self) -> DataFrame:
        return perturbation.control_profile(self.medians)

    @cached_property
    def guide_cells(self) -> DataFrame:
        return perturbation.cells_per_guide(self.trimmed_labels or self.trimmed_table)

    @cached_property
    def assessment(self) -> DataFrame:
        return assessment.assess_guides(self.medians, self.control, self.guide_cells)

    def with_counts(self, new_counts: DataFrame) -> "Screen":
        """A copy of this screen whose count matrix is ``new_counts`` (for doublet removal)."""
        other = Screen(self.spark, self.folder, self.qc_params, self.guide_params, self.selection)
        other.__dict__.update(counts=new_counts, cell_rows=new_counts)
        return other


def sample_labels(df: DataFrame) -> DataFrame:
    """Distinct sample names of ``df`` with their condition and replicate."""
    from guidescope.functions.columns import sample_condition, sample_replicate

    return df.select("sample").distinct().select(
        "sample", sample_condition("sample").alias("condition"), sample_replicate("sample").alias("replicate")
    )


__all__ = ["Screen", "QcParams", "GuideParams", "SelectionParams", "sample_labels"]
