"""Per-cell library-size normalisation.

Cell totals are a (sample, cell) aggregate joined back to the rows.  The totals
table has one row per cell and is stored first, so that it can be broadcast and
the count rows stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guidescope.functions.frames import lookup
from guidescope.session import materialize

TARGET_SUM = 10_000.0


def _with_cell_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("sample", "cell").agg(F.sum("value").alias("__cell_total"))
    return counts.join(lookup(materialize(totals.where(F.col("__cell_total") > 0))), ["sample", "cell"])


def log2_share(value: str, total: str, target_sum: float = TARGET_SUM) -> Column:
    """``log2(1 + value / total * target_sum)``."""
    return F.log1p(F.col(value) / F.col(total) * F.lit(target_sum)) / F.lit(math.log(2.0))


def normalize_log2(counts: DataFrame, target_sum: float = TARGET_SUM) -> DataFrame:
    """``log2(1 + value / cell_total * target_sum)`` per row; cells with total 0 drop out."""
    return _with_cell_totals(counts).select("sample", "cell", "gene", log2_share("value", "__cell_total", target_sum).alias("norm"))


def normalize_log1p(counts: DataFrame, target_sum: float = TARGET_SUM) -> DataFrame:
    """``ln(1 + target_sum * value / cell_total)`` per row; cells with total 0 drop out."""
    scaled = F.lit(target_sum) * F.col("value") / F.col("__cell_total")
    return _with_cell_totals(counts).select("sample", "cell", "gene", F.log1p(scaled).alias("norm"))
