"""Interval overlap join on half-open coordinates.

Catalyst plans a range predicate as a hash join on the chromosome alone, which
is quadratic per chromosome.  Here both sides are exploded to fixed-width bins
and joined on (chrom, bin); a matching pair is kept only in the bin holding the
later of the two starts, so every pair appears once without a deduplication
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BIN_WIDTH = 100_000


def _bins(start: Column, end: Column, width: int) -> Column:
    # Bins from the start's bin to the last covered base's bin; an empty or
    # inverted interval keeps the start's bin so the predicate stays exact.
    first = F.floor(start / width).cast("long")
    last = F.floor(F.greatest(start, end - 1) / width).cast("long")
    return F.explode(F.sequence(first, last))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_cols: tuple[str, str, str] = ("chrom", "start", "end"),
    right_cols: tuple[str, str, str] = ("chrom", "lo", "hi"),
    left_key: list[str] | None = None,
    how: str = "inner",
    bin_width: int = DEFAULT_BIN_WIDTH,
) -> DataFrame:
    """Pairs with equal chromosome and ``l.start < r.hi AND r.lo < l.end``; strand is ignored.

    Column names of the two sides must not clash except for the chromosome,
    which is taken from the left.  With ``how='left'`` every left row without a
    match is added once with NULL right columns; ``left_key`` names the columns
    that identify a left row.
    """
    lc, ls, le = left_cols
    rc, rs, re_ = right_cols
    lb = left.withColumn("__bin", _bins(F.col(ls), F.col(le), bin_width))
    rb = right.withColumnRenamed(rc, "__rchrom").withColumn("__rbin", _bins(F.col(rs), F.col(re_), bin_width))
    cond = (
        (F.col(lc) == F.col("__rchrom"))
        & (F.col("__bin") == F.col("__rbin"))
        & (F.col(ls) < F.col(re_))
        & (F.col(rs) < F.col(le))
        & (F.col("__bin") == F.floor(F.greatest(F.col(ls), F.col(rs)) / bin_width).cast("long"))
    )
    pairs = lb.join(rb, cond).drop("__bin", "__rbin", "__rchrom")
    if how == "inner":
        return pairs
    if how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    key = left_key or left.columns
    unmatched = left.join(pairs.select(*key).distinct(), key, "left_anti")
    for name in right.columns:
        if name != rc:
            unmatched = unmatched.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    return pairs.unionByName(unmatched)
