"""Ranking guides and genes against control cells.

``assess_guides`` tests each guide's vector of per-gene medians against its
condition's control profile (one rank test per guide), adds the Fisher
statistic of z-scored profiles, and corrects for multiple testing within each
condition.  ``gene_rank_tests`` tests every gene, cell by cell, for each target
against the condition's control cells.

The guide-level test treats genes as independent observations, which they are
not; read its q-values as a ranking, not as calibrated error rates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.columns import normal_upper_tail
from guidescope.functions.frames import spread, with_scalars
from guidescope.operators.assignment import CONTROL
from guidescope.operators.perturbation import once_per_cell
from guidescope.operators.stats import RANK_DECIMALS, _p_values, bh_adjust, fisher_combine, mann_whitney, z_scores

CONTROL_PROFILE = "Control-profile"
# Width of the value buckets that split each gene's running sums (log2 scale).
RANK_BUCKETS_PER_UNIT = 64
GUIDE_KEYS = ["condition", "target", "guide"]


def mann_whitney_guides(medians: DataFrame, control: DataFrame) -> DataFrame:
    """Rank test of every guide's median profile against its condition's control profile."""
    x = medians.select(*GUIDE_KEYS, "is_control", F.col("median").alias("v"))
    y = control.select("condition", F.col("median").alias("v"))
    tested = mann_whitney(x, y, [*GUIDE_KEYS, "is_control"], ["condition"])
    return tested.select(*GUIDE_KEYS, "is_control", "stat", "p_value")


def z_score_profiles(medians: DataFrame, control: DataFrame) -> DataFrame:
    """z-scores of each guide profile and of each condition's control profile over their genes."""
    guides = medians.select(*GUIDE_KEYS, "gene", F.col("median").alias("x"))
    ctrl = control.select(
        "condition", F.lit(CONTROL).alias("target"), F.lit(CONTROL_PROFILE).alias("guide"), "gene",
        F.col("median").alias("x"),
    )
    return z_scores(guides.unionByName(ctrl), GUIDE_KEYS).select(*GUIDE_KEYS, "gene", "z")


def fisher_combined_p(zs: DataFrame) -> DataFrame:
    """Fisher statistic per guide of the two-sided normal p-values of its z-scores.

    The normal is fitted (mean, population sd) to the control profile's
    z-scores of the same condition.
    """
    is_ctrl_profile = F.col("guide") == CONTROL_PROFILE
    fit = zs.where(is_ctrl_profile).groupBy("condition").agg(
        F.avg("z").alias("__mu"), F.stddev_pop("z").alias("__sigma"),
        F.count_if(F.col("z").isNull()).alias("__ctrl_missing"),
    )
    guides = zs.where(~is_ctrl_profile).join(F.broadcast(fit), "condition", "left")
    scaled = F.try_divide(F.abs(F.col("z")) - F.col("__mu"), F.col("__sigma"))
    p = F.when(F.col("__ctrl_missing") == 0, 2.0 * normal_upper_tail(scaled))
    return fisher_combine(guides.withColumn("p", p), GUIDE_KEYS, "p")


def assess_guides(medians: DataFrame, control: DataFrame, n_cells: DataFrame) -> DataFrame:
    """Ranked non-control guides: rank test, cell count, Fisher statistic, q-value and -log10 q."""
    tests = mann_whitney_guides(medians, control)
    fisher = fisher_combined_p(z_score_profiles(medians, control))
    joined = (
        tests.where(~F.col("is_control") & F.col("target").isNotNull())
        .join(n_cells, GUIDE_KEYS, "left")
        .join(fisher, GUIDE_KEYS, "left")
    )
    adjusted = bh_adjust(joined, ["condition"])
    log_q = F.when(F.col("q_value") == 0, F.lit(math.inf)).otherwise(F.lit(0.0) - F.log10(F.col("q_value")))
    return adjusted.select(
        *GUIDE_KEYS, "stat", "p_value", "n_cells", "estat", "ep_value", "q_value", log_q.alias("log_q_value")
    )


def significance_table(results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Each tested guide's -log10 q-value and whether ``q_value < alpha``."""
    return results.select(
        *GUIDE_KEYS, "log_q_value",
        F.coalesce(F.col("q_value") < alpha, F.lit(False)).alias("significant"),
    )


def gene_rank_tests(table: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Per (condition, target, gene): rank test of the target's cells against control cells.

    Missing values are zeros and stored values are positive, so every zero
    ranks below every stored value.  U of the target sample is the sum, over
    its stored values, of the number of control values below each plus half
    the number equal to it, plus the zero-zero ties.  The counts below and
    equal come from one running sum per (condition, gene) over the stored
    values of all targets and controls together, so control cells are never
    repeated per target and no pairs are formed.  For ``labels`` see ``once_per_cell``.
    """
    cells = (labels or table).select("condition", "target", "sample", "cell").distinct()
    n_target = cells.where(F.col("target") != CONTROL).groupBy("condition", "target").agg(
        F.count(F.lit(1)).alias("n1")
    )
    n_control = cells.where(F.col("target") == CONTROL).groupBy("condition").agg(F.count(F.lit(1)).alias("n2"))
    stored = (
        once_per_cell(table, ["condition", "target"], labels)
        .select("condition", "target", "gene", F.round("value", RANK_DECIMALS).alias("v"))
    )
    is_ctrl = F.col("target") == CONTROL
    per_value = (
        stored.groupBy("condition", "gene", "v", "target").agg(F.count(F.lit(1)).alias("c"))
        .withColumn("__b", F.floor(F.col("v") * RANK_BUCKETS_PER_UNIT).cast("long"))
    )
    cy = F.when(is_ctrl, F.col("c")).otherwise(0)
    # Control values below each value bucket, from a small (condition, gene,
    # bucket) table; the running sums then only span one bucket, so a gene
    # expressed in every cell is spread over many tasks.
    before = Window.partitionBy("condition", "gene").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        per_value.groupBy("condition", "gene", "__b").agg(F.sum(cy).alias("__nb"))
        .withColumn("__off", F.coalesce(F.sum("__nb").over(before), F.lit(0)))
        .drop("__nb")
    )
    w_le = Window.partitionBy("condition", "gene", "__b").orderBy("v").rangeBetween(Window.unboundedPreceding, 0)
    w_eq = Window.partitionBy("condition", "gene", "__b").orderBy("v").rangeBetween(0, 0)
    placed = (
        per_value.join(offsets, ["condition", "gene", "__b"])
        .withColumn("__le", F.col("__off") + F.sum(cy).over(w_le))
        .withColumn("__eq", F.sum(cy).over(w_eq))
    )

    ctrl = placed.where(is_ctrl).groupBy("condition", "gene").agg(
        F.sum("c").alias("stored_y"), F.sum(F.col("c") ** 3 - F.col("c")).alias("ties_y")
    )
    x = placed.where(~is_ctrl)
    tx, eq = F.col("c"), F.col("__eq")
    target = x.groupBy("condition", "target", "gene").agg(
        F.sum(tx).alias("stored_x"),
        F.sum(tx * (F.col("__le") - eq + 0.5 * eq)).alias("sx"),
        F.sum((tx + eq) ** 3 - (tx + eq) - (eq ** 3 - eq)).alias("ties_x"),
    )

    genes = table.select("gene").distinct()
    pairs = n_target.join(n_control, "condition")
    grid = with_scalars(
        spread(genes), pairs.agg(F.collect_list(F.struct("condition", "target", "n1", "n2")).alias("__pairs"))
    ).select("gene", F.explode("__pairs").alias("__p")).select(
        "__p.condition", "__p.target", "__p.n1", "__p.n2", "gene"
    )
    full = (
        grid.join(target, ["condition", "target", "gene"], "left")
        .join(ctrl, ["condition", "gene"], "left")
        .fillna(0, subset=["stored_x", "sx", "ties_x", "stored_y", "ties_y"])
    )
    zx = F.col("n1") - F.col("stored_x")
    zy = F.col("n2") - F.col("stored_y")
    zt = zx + zy
    sums = full.select(
        "condition", "target", "gene", "n1", "n2",
        (F.col("sx") + F.col("stored_x") * zy + 0.5 * zx * zy + F.col("n1") * (F.col("n1") + 1) / 2.0).alias("r1"),
        (F.col("ties_y") + F.col("ties_x") + zt ** 3 - zt).alias("ties"),
        F.lit(2).alias("max_tie"),
    )
    tested = _p_values(sums, ["condition", "target", "gene"], table.sparkSession)
    return bh_adjust(tested, ["condition", "target"]).select(
        "condition", "target", "gene", "n1", "n2", "stat", "p_value", "q_value"
    )
