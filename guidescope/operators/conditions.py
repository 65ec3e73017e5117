"""What a perturbation does in one condition and not in the other.

Both reports take the labelled table; absent values are zeros and are never stored.
``before`` and ``after`` name the two conditions, here stem cells and neurons.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup, spread, with_scalars
from guidescope.operators.assessment import gene_rank_tests
from guidescope.operators.assignment import CONTROL
from guidescope.operators.labelled_cells import LabelledCells
from guidescope.operators.perturbation import LabelledTable, cell_values, once_per_cell
from guidescope.operators.stats import bh_adjust
from guidescope.session import materialize

BEFORE, AFTER = "iPSC", "neuron"
PAIR, CELL = ["condition", "target"], ["sample", "cell"]


def differentiation_shift(table: LabelledTable, before: str = BEFORE, after: str = AFTER, labels: DataFrame | None = None) -> DataFrame:
    """Whether a target's cells stand nearer to stem cells or to neurons than the control cells of their condition.

    A cell's position is its place on the line from the mean stem cell (0) to the mean
    neuron (1), both taken over control cells without the cell itself.  The targets'
    positions are rank-tested against those of the control cells.  With fewer than two
    control cells in either condition there are no rows.
    """
    marks = table.labels() if isinstance(table, LabelledCells) else labels or table
    cells = materialize(marks.where(F.col("condition").isin(before, after)).select(*PAIR, *CELL).distinct())
    known = cells.groupBy("condition", *CELL).agg(F.max(F.col("target") == CONTROL).alias("is_control"))
    values, n_genes = cell_values(table, labels)
    stored = values.join(lookup(materialize(known)), CELL)
    controls = stored.where("is_control").select("condition", F.explode(F.arrays_zip("genes", "values")).alias("s"))
    # One row per condition and gene.
    totals = controls.groupBy("condition", "s.genes").agg(F.sum("s.values").alias("total")).toArrow().to_pandas()
    sizes = {row["condition"]: row["count"] for row in known.where("is_control").groupBy("condition").count().collect()}
    n, sums = {}, {}
    for end, name in (("a", before), ("b", after)):
        own = totals[totals["condition"] == name]
        n[end], sums[end] = sizes.get(name, 0), np.zeros(n_genes)
        sums[end][own["genes"]] = own["total"]
    measured = min(n.values()) >= 2

    def parts(x, genes, role: str) -> tuple[np.ndarray, np.ndarray]:
        """The genes' shares of the dot product and of the squared length, for cells with values x.

        ``role`` is the end whose controls the cells belong to; each is left out of them.
        """
        a, b = ((sums[end][genes] - (x if role == end else 0)) / (n[end] - (role == end)) for end in "ab")
        return (x - a) * (b - a), (b - a) ** 2

    def place(batches):
        empty = {role: [part.sum() for part in parts(0.0, slice(None), role)] for role in ("", "a", "b")}
        for batch in batches:
            roles = np.where(batch["is_control"], np.where(batch["condition"] == before, "a", "b"), "")
            position = np.full(len(batch), np.nan)
            for k, (role, genes, own) in enumerate(zip(roles, batch["genes"], batch["values"])):
                dot, length = (
                    whole + (part - zero).sum()
                    for whole, part, zero in zip(empty[role], parts(own, genes, role), parts(0.0, genes, role))
                )
                position[k] = dot / length if length else np.nan
            yield batch[["condition", *CELL]].assign(value=position)[~np.isnan(position)]

    placed = stored.where(F.lit(measured)).select("condition", *CELL, "is_control", "genes", "values").mapInPandas(
        place, "condition string, sample string, cell string, value double"
    )
    # A few numbers per cell, read by each step of the test.
    positions = materialize(placed.join(cells, ["condition", *CELL]).withColumn("gene", F.lit("position")))
    means = positions.groupBy(*PAIR).agg(F.count("*").alias("n_cells"), F.avg("value").alias("mean"))
    control = means.where(F.col("target") == CONTROL).select("condition", F.col("mean").alias("control"))
    tests = gene_rank_tests(positions).select(*PAIR, "p_value")
    found = means.join(control, "condition").join(tests, PAIR).select(*PAIR, "n_cells", (F.col("mean") - F.col("control")).alias("shift"), "p_value")
    return bh_adjust(found, ["condition"])


def incomplete_beta(a: np.ndarray, b: float, x: np.ndarray) -> np.ndarray:
    """The regularised incomplete beta function, by its continued fraction."""
    gamma = np.frompyfunc(math.lgamma, 1, 1)
    a, x = (np.asarray(v, dtype=float) for v in (a, x))
    # The fraction settles fast on one side of the mean; the other side is its complement.
    swap = x > (a + 1) / (a + b + 2)
    p, q, y = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    front = np.exp((gamma(p + q) - gamma(p) - gamma(q)).astype(float) + p * np.log(np.maximum(y, 1e-300)) + q * np.log1p(-y)) / p
    tiny = 1e-300
    c, d = np.ones_like(y), 1 - (p + q) * y / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    value = d.copy()
    for m in range(1, 300):
        for step in (m * (q - m) * y / ((p + 2 * m - 1) * (p + 2 * m)), -(p + m) * (p + q + m) * y / ((p + 2 * m) * (p + 2 * m + 1))):
            d, c = 1 + step * d, 1 + step / c
            d, c = 1 / np.where(np.abs(d) < tiny, tiny, d), np.where(np.abs(c) < tiny, tiny, c)
            value *= c * d
        if np.all(np.abs(c * d - 1) < 1e-15):
            break
    return np.where(swap, 1 - front * value, front * value)


def condition_specific_effects(table: DataFrame, before: str = BEFORE, after: str = AFTER, labels: DataFrame | None = None) -> DataFrame:
    """Genes that a target shifts differently in stem cells and in neurons.

    A shift is the mean over the target's cells minus that over the condition's control
    cells.  The difference of both shifts is tested by Student's t with unequal variances.
    Targets need at least two cells, and two control cells, in each condition.
    """
    rows = table.where(F.col("condition").isin(before, after))
    n = (labels or table).where(F.col("condition").isin(before, after)).select(*PAIR, *CELL).distinct().groupBy(*PAIR).agg(F.count("*").alias("n")).where("n >= 2")
    sums = once_per_cell(rows, PAIR, labels).groupBy(*PAIR, "gene").agg(F.sum("value").alias("s1"), F.sum(F.col("value") ** 2).alias("s2"))

    def side(df: DataFrame, name: str, control: bool, end: str) -> DataFrame:
        own = df.where((F.col("condition") == name) & ((F.col("target") == CONTROL) == control)).drop("condition", *(["target"] if control else []))
        return own.withColumnsRenamed({c: f"{c}_{end}" for c in ("n", "s1", "s2")})

    ends = [(before, False, "ta"), (before, True, "ca"), (after, False, "tb"), (after, True, "cb")]
    t_a, c_a, t_b, c_b = (side(n, *end) for end in ends)
    targets = with_scalars(with_scalars(t_a.join(t_b, "target"), c_a.agg(F.max("n_ca").alias("n_ca"))), c_b.agg(F.max("n_cb").alias("n_cb")))
    listed = targets.where("n_ca is not null and n_cb is not null").agg(F.collect_list(F.struct("target", *[f"n_{end}" for *_, end in ends])).alias("t"))
    # The grid of targets and genes is the result itself; the list of targets is short.
    grid = with_scalars(spread(table.select("gene").distinct()), listed).select("gene", F.explode("t").alias("t")).select("gene", "t.*")
    for end in ends:
        grid = grid.join(side(sums, *end), ["gene"] if end[1] else ["gene", "target"], "left")
    mean, var = {}, {}
    for *_, end in ends:
        size, s1, s2 = F.col(f"n_{end}"), F.coalesce(f"s1_{end}", F.lit(0.0)), F.coalesce(f"s2_{end}", F.lit(0.0))
        mean[end] = s1 / size
        squares = s2 - s1 * s1 / size
        # Equal values leave only rounding.
        var[end] = F.when(squares > 1e-12 * s2, squares / (size - 1) / size).otherwise(0.0)

    @F.pandas_udf("double")
    def two_sided(t: pd.Series, degrees: pd.Series) -> pd.Series:
        known = (t.notna() & degrees.notna()).to_numpy()
        out = np.full(len(t), np.nan)
        d = degrees[known].to_numpy()
        out[known] = incomplete_beta(d / 2, 0.5, d / (d + t[known].to_numpy() ** 2))
        return pd.Series(out).astype(object).where(known, None)

    total = sum(var.values(), F.lit(0.0))
    degrees = F.try_divide(total * total, sum((v * v / (F.col(f"n_{end}") - 1) for end, v in var.items()), F.lit(0.0)))
    shift = [mean[f"t{end}"] - mean[f"c{end}"] for end in "ab"]
    found = grid.select("target", "gene", shift[0].alias("shift_ipsc"), shift[1].alias("shift_neuron"), (shift[1] - shift[0]).alias("difference"), total.alias("v"), degrees.alias("d"))
    tested = found.withColumn("p_value", two_sided(F.try_divide(F.col("difference"), F.sqrt("v")), F.col("d")))
    return bh_adjust(tested.drop("v", "d"), ["target"])
