"""From rankings to findings: which hits hold, which cells respond, which targets act alike or cost cells.

All functions take the labelled table (see :mod:`guidescope.operators.perturbation`)
or what is derived from it.  Absent values are zeros and are never stored: sums
over a cell's stored values are completed by the sums that a cell without any
value would have.  A cell with several guides for a target counts once for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.columns import normal_upper_tail, sample_condition
from guidescope.functions.frames import with_scalars
from guidescope.operators.assignment import CONTROL
from guidescope.operators.perturbation import once_per_cell
from guidescope.operators.stats import bh_adjust

# Differences below this are rounding, not expression.
ROUNDING = 1e-12
# Signatures compared in one task: each two blocks of them.
SIGNATURE_BLOCK = 128
PAIR = ["condition", "target"]


def significant_genes(tests: DataFrame, alpha: float = 0.05) -> DataFrame:
    """(condition, target, gene, q_value) of the genes that a target shifts, from the per-gene rank tests."""
    return tests.where(F.col("q_value") < alpha).select(*PAIR, "gene", "q_value")


def confirmed_hits(table: DataFrame, hits: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Size and direction of every hit, and whether each of its samples agrees.

    ``mean_shift`` is the gene's mean over the target's cells minus that over the
    condition's control cells.  A sample can tell when it has cells of both; a hit is
    confirmed when at least two can and all of them shift the gene the same way.
    """
    n_cells = (labels or table).select(*PAIR, "sample", "cell").distinct().groupBy(*PAIR, "sample").agg(F.count("*").alias("n"))
    totals = (
        once_per_cell(table.join(hits.select("condition", "gene").distinct(), ["condition", "gene"], "left_semi"), PAIR, labels)
        .groupBy(*PAIR, "sample", "gene").agg(F.sum("value").alias("total"))
    )

    def side(df: DataFrame, control: bool, name: str) -> DataFrame:
        rows = df.where((F.col("target") == CONTROL) == control).withColumnRenamed(name, f"{name}_{'control' if control else 'target'}")
        return rows.drop("target") if control else rows

    def mean(total, n):
        return F.coalesce(total, F.lit(0.0)) / n

    # Every hit in every sample of its condition.
    by_sample = (
        hits.join(n_cells.select("condition", "sample").distinct(), "condition")
        .join(side(n_cells, False, "n"), [*PAIR, "sample"], "left")
        .join(side(n_cells, True, "n"), ["condition", "sample"], "left")
        .join(side(totals, False, "total"), [*PAIR, "sample", "gene"], "left")
        .join(side(totals, True, "total"), ["condition", "sample", "gene"], "left")
        .withColumn("shift", mean(F.col("total_target"), F.col("n_target")) - mean(F.col("total_control"), F.col("n_control")))
    )
    whole = mean(F.sum("total_target"), F.sum("n_target")) - mean(F.sum("total_control"), F.sum("n_control"))
    agrees = F.filter("shifts", lambda s: (F.abs(s) > ROUNDING) & (F.signum(s) == F.signum("mean_shift")))
    return (
        by_sample.groupBy(*PAIR, "gene", "q_value").agg(whole.alias("mean_shift"), F.collect_list("shift").alias("shifts"))
        .withColumn("n_samples", F.size("shifts").cast("long"))
        .withColumn("n_agreeing", F.size(agrees).cast("long"))
        .select(
            *PAIR, "gene", "q_value", "mean_shift", "n_samples", "n_agreeing",
            ((F.col("n_samples") >= 2) & (F.col("n_agreeing") == F.col("n_samples"))).alias("confirmed"),
        )
    )


def responding_cells(table: DataFrame, means: DataFrame, hits: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Where each cell of a target stands between the control cells (0) and the target's other cells (1).

    Over the genes that the target shifts, a cell is projected on the line from the
    controls' mean to the mean of the target's other cells.  That mean follows from the
    target's sum by taking the cell away, so no two cells are ever paired.  ``means`` are
    the group means of ``table``.  Without other cells, or where they look exactly like
    the controls, there is no score.
    """
    control = means.where(F.col("target") == CONTROL).select("condition", "gene", F.col("mean").alias("c"))
    others = F.nullif(F.col("n_cells") - 1, F.lit(0))
    genes = (
        hits.select(*PAIR, "gene").join(means, [*PAIR, "gene"]).join(control, ["condition", "gene"])
        .withColumn("share", 1 / others)
        # The way from the controls to the target's others, for a cell without the gene.
        .withColumn("way", F.col("mean") * F.col("n_cells") / others - F.col("c"))
    )
    empty_cell = genes.groupBy(*PAIR).agg(
        F.count("*").alias("n_genes"), F.sum(-F.col("c") * F.col("way")).alias("dot_0"), F.sum(F.col("way") ** 2).alias("length_0")
    )
    x, own = F.col("value"), F.col("value") * F.col("share")
    stored = (
        once_per_cell(table, PAIR, labels).join(genes, [*PAIR, "gene"])
        .groupBy(*PAIR, "sample", "cell").agg(
            F.sum(x * F.col("way") - (x - F.col("c")) * own).alias("dot"),
            F.sum(own * own - 2 * F.col("way") * own).alias("length"),
            F.sum(own * own).alias("size"),
        )
    )
    dot, length = (F.col(f"{name}_0") + F.coalesce(name, F.lit(0.0)) for name in ("dot", "length"))
    scale = F.col("length_0") + F.coalesce("size", F.lit(0.0))
    return (
        (labels or table).select(*PAIR, "sample", "cell").distinct().join(empty_cell, PAIR)
        .join(stored, [*PAIR, "sample", "cell"], "left")
        .withColumn("score", F.when(length > ROUNDING * scale, dot / length))
        .select(*PAIR, "sample", "cell", "n_genes", "score", (F.col("score") > 0.5).alias("responds"))
    )


def signature_similarity(means: DataFrame) -> DataFrame:
    """Pearson correlation of every two targets' signatures, within and across conditions.

    A signature is, gene by gene, the target's mean minus the control cells' mean in the
    same condition.  Signatures are dealt into blocks, and each two blocks are multiplied
    in a task of their own.  A constant signature has no correlation.
    """
    control = means.where(F.col("target") == CONTROL).select("condition", "gene", F.col("mean").alias("c"))
    signatures = (
        means.where(F.col("target") != CONTROL).join(control, ["condition", "gene"])
        .groupBy(*PAIR).agg(F.array_sort(F.collect_list(F.struct("gene", (F.col("mean") - F.col("c")).alias("shift")))).alias("s"))
        .select(*PAIR, F.col("s.shift").alias("signature"))
    )
    groups = means.select(*PAIR).distinct()
    dealt = (
        with_scalars(signatures, groups.agg(F.ceil(F.count("*") / SIGNATURE_BLOCK).alias("blocks")))
        .withColumn("own", F.pmod(F.xxhash64(*PAIR), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", *PAIR, "signature")
    )

    def correlate(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(PAIR, ignore_index=True)
        shifts = np.stack(tile["signature"].to_numpy())
        flat = np.ptp(shifts, axis=1) <= ROUNDING
        centred = shifts - shifts.mean(axis=1, keepdims=True)
        centred /= np.where(flat, 1.0, np.sqrt((centred**2).sum(axis=1)))[:, None]
        a, b = np.triu_indices(len(tile), 1)
        if tile["low"][0] != tile["high"][0]:
            own = tile["own"].to_numpy()
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        found = np.clip((centred @ centred.T)[a, b], -1.0, 1.0)
        names = {f"{name}_{end}": tile[name].to_numpy()[at] for end, at in (("a", a), ("b", b)) for name in PAIR}
        return pd.DataFrame({**names, "correlation": pd.Series(found).astype("object").where(~(flat[a] | flat[b]), None)})

    return dealt.groupBy("low", "high").applyInPandas(
        correlate, "condition_a string, target_a string, condition_b string, target_b string, correlation double"
    )


def target_survival(assignments: DataFrame, cells: DataFrame, before: str = "iPSC", after: str = "neuron") -> DataFrame:
    """Whether a target's cells are lost or enriched from one condition to the other, against the control guides.

    Counts distinct cells with an assignment, whatever their quality.  Half a cell is
    added to each count; the log ratio is tested by its normal approximation.
    """
    condition = sample_condition("sample")
    counted = (
        assignments.where(F.col("target").isNotNull()).join(cells, ["sample", "cell"], "left_semi")
        .select("target", "sample", "cell", condition.alias("condition")).where(F.col("condition").isin(before, after)).distinct()
        .groupBy("target").agg(*[F.count_if(F.col("condition") == name).alias(column) for name, column in ((before, "ipsc_cells"), (after, "neuron_cells"))])
    )
    control = [F.coalesce(F.sum(F.when(F.col("target") == CONTROL, F.col(name))), F.lit(0)).alias(f"control_{name}") for name in ("ipsc_cells", "neuron_cells")]
    a, b, c, d = (F.col(name) + 0.5 for name in ("ipsc_cells", "neuron_cells", "control_ipsc_cells", "control_neuron_cells"))
    ratio = (b / d) / (a / c)
    tested = with_scalars(counted.where(F.col("target") != CONTROL), counted.agg(*control)).select(
        "target", "ipsc_cells", "neuron_cells", F.log2(ratio).alias("log2_ratio"),
        (2 * normal_upper_tail(F.abs(F.ln(ratio)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))).alias("p_value"),
    )
    return bh_adjust(tested, [])
