"""Rank tests, z-scores, Fisher's combined p-value and Benjamini-Hochberg correction.

Every statistic is computed per group with windows and aggregations, never by
pairing observations: a rank-sum needs only each value's mid-rank in the pooled
sample, and the exact null distribution for small samples is a constant table
built once from the usual recurrence and broadcast.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from guidescope.functions.columns import normal_upper_tail

# Samples of at most this size on both sides, without ties, use the exact null.
EXACT_LIMIT = 8
# Decimals kept before ranking, so last-bit differences do not break ties.
RANK_DECIMALS = 9


@lru_cache(maxsize=None)
def _u_counts(n1: int, n2: int) -> tuple[int, ...]:
    """Number of orderings giving each U in 0..n1*n2 (recurrence on the largest value)."""
    if n1 == 0 or n2 == 0:
        return (1,)
    with_x = _u_counts(n1 - 1, n2)  # largest value from x: it beats all n2 values of y
    with_y = _u_counts(n1, n2 - 1)
    out = [0] * (n1 * n2 + 1)
    for u, c in enumerate(with_x):
        out[u + n2] += c
    for u, c in enumerate(with_y):
        out[u] += c
    return tuple(out)


def exact_u_table(spark: SparkSession, limit: int = EXACT_LIMIT) -> DataFrame:
    """(n1, n2, u, sf) with sf = P(U >= u) under the null, for sample sizes up to ``limit``."""
    rows = []
    for n1 in range(1, limit + 1):
        for n2 in range(1, limit + 1):
            counts = _u_counts(n1, n2)
            total = math.comb(n1 + n2, n1)
            tail = 0
            tails = [0] * len(counts)
            for u in range(len(counts) - 1, -1, -1):
                tail += counts[u]
                tails[u] = tail
            rows.extend((n1, n2, float(u), tails[u] / total) for u in range(len(counts)))
    return spark.createDataFrame(rows, "n1 long, n2 long, u double, sf double")


def rank_sum_test(pooled: DataFrame, keys: list[str]) -> DataFrame:
    """Two-sided Mann-Whitney test per group of ``keys`` from weighted pooled rows.

    ``pooled`` has the group keys, a value ``v`` and the counts ``cx`` and ``cy``
    of that value in the two samples (several rows may share a value).  Returns
    keys, n1, n2, stat (U of the first sample) and p_value.  Exact null without
    ties and with both sizes up to 8; otherwise the normal approximation with tie
    correction and continuity 0.5; all values tied gives p = 1, and without a
    value on either side there is nothing to test, so p is NULL.
    """
    spark = pooled.sparkSession
    per_value = pooled.withColumn("v", F.round("v", RANK_DECIMALS)).groupBy(*keys, "v").agg(
        F.sum("cx").alias("cx"), F.sum("cy").alias("cy")
    )
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("cx") + F.col("cy")
    ranked = per_value.withColumn("__before", F.coalesce(F.sum(t).over(w), F.lit(0)))
    midrank = F.col("__before") + (t + 1) / 2.0
    sums = ranked.groupBy(*keys).agg(
        F.sum("cx").alias("n1"), F.sum("cy").alias("n2"),
        F.sum(F.col("cx") * midrank).alias("r1"),
        F.sum(t * t * t - t).alias("ties"),
        F.max(t).alias("max_tie"),
    )
    return _p_values(sums, keys, spark)


def _p_values(sums: DataFrame, keys: list[str], spark: SparkSession) -> DataFrame:
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    stat = F.col("r1") - n1 * (n1 + 1) / 2.0
    scored = sums.withColumn("stat", stat).withColumn(
        "__u", F.greatest(F.col("stat"), n1 * n2 - F.col("stat"))
    )
    n = n1 + n2
    var = n1 * n2 / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    z = F.try_divide(F.col("__u") - n1 * n2 / 2.0 - 0.5, F.when(var > 0, F.sqrt(var)))
    normal_p = F.least(F.lit(1.0), 2.0 * normal_upper_tail(z))
    exact = F.broadcast(exact_u_table(spark).withColumnRenamed("u", "__u").withColumnRenamed("sf", "__sf"))
    joined = scored.join(exact, ["n1", "n2", "__u"], "left")
    use_exact = (
        (F.col("n1") <= EXACT_LIMIT) & (F.col("n2") <= EXACT_LIMIT) & (F.col("max_tie") == 1)
        & F.col("__sf").isNotNull()
    )
    p = (
        F.when((F.col("n1") == 0) | (F.col("n2") == 0), F.lit(None).cast("double"))
        .when(use_exact, F.least(F.lit(1.0), 2.0 * F.col("__sf")))
        .when(F.coalesce(var, F.lit(0.0)) <= 0, F.lit(1.0))
        .otherwise(normal_p)
    )
    return joined.select(*keys, "n1", "n2", "stat", p.alias("p_value"))


def mann_whitney(x: DataFrame, y: DataFrame, keys: list[str], join_keys: list[str]) -> DataFrame:
    """Rank test of each ``keys`` group's values ``x.v`` against its reference ``y.v``.

    ``y`` holds one reference sample per ``join_keys`` (a subset of ``keys``);
    each group of ``x`` is tested against the reference of its join keys.  The
    reference rows are attached to every group, which makes each pooled sample
    exactly n1 + n2 rows.
    """
    groups = x.select(*keys).distinct()
    xs = x.select(*keys, "v", F.lit(1).alias("cx"), F.lit(0).alias("cy"))
    ys = groups.join(y.select(*join_keys, "v"), join_keys).select(
        *keys, "v", F.lit(0).alias("cx"), F.lit(1).alias("cy")
    )
    return rank_sum_test(xs.unionByName(ys), keys)


def z_scores(df: DataFrame, keys: list[str], value: str = "x") -> DataFrame:
    """``(x - mean) / sd`` within each group, sample standard deviation; NULL when sd is 0 or undefined."""
    w = Window.partitionBy(*keys)
    sd = F.stddev_samp(value).over(w)
    return df.withColumn("z", F.try_divide(F.col(value) - F.avg(value).over(w), F.when(sd != 0, sd)))


def chi2_sf_even(statistic: Column, n_terms: Column) -> Column:
    """Upper tail of a chi-square with ``2 * n_terms`` degrees of freedom at ``statistic``.

    Equals ``exp(-h) * sum_{i < n} h^i / i!`` with ``h = statistic / 2``; the sum
    runs in log space with a running scale so large ``h`` and ``n`` neither
    overflow nor underflow.
    """
    h = statistic / 2.0
    init = F.struct(F.lit(0.0).alias("lt"), F.lit(0.0).alias("ls"), F.lit(1.0).alias("s"))

    def step(acc: Column, i: Column) -> Column:
        lt = acc["lt"] + F.log(h) - F.log(i.cast("double"))
        ls = F.greatest(acc["ls"], lt)
        s = acc["s"] * F.exp(acc["ls"] - ls) + F.exp(lt - ls)
        return F.struct(lt.alias("lt"), ls.alias("ls"), s.alias("s"))

    acc = F.aggregate(F.sequence(F.lit(1), F.greatest(n_terms - 1, F.lit(1))), init, step)
    summed = F.exp(-h + acc["ls"] + F.log(acc["s"]))
    return (
        F.when(n_terms.isNull() | (n_terms < 1), F.lit(None).cast("double"))
        .when(h <= 0, F.lit(1.0))
        .when(F.isnan(statistic) | (statistic == math.inf), F.lit(0.0))
        .when(n_terms == 1, F.exp(-h))
        .otherwise(summed)
    )


def fisher_combine(p_values: DataFrame, keys: list[str], p: str = "p") -> DataFrame:
    """Fisher's method per group: ``estat = -2 sum ln p`` and its chi-square tail ``ep_value``.

    Both are NULL when any p-value of the group is NULL; a p-value of 0 gives an
    infinite statistic and a tail of 0.
    """
    agg = p_values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col(p).isNull()).alias("__missing"),
        F.count_if(F.col(p) == 0).alias("__zeros"),
        F.sum(F.when(F.col(p) > 0, F.log(F.col(p)))).alias("__log_sum"),
    )
    complete = F.col("__missing") == 0
    estat = F.when(F.col("__zeros") > 0, F.lit(math.inf)).otherwise(-2.0 * F.col("__log_sum"))
    return agg.select(
        *keys,
        F.when(complete, estat).alias("estat"),
        F.when(complete, chi2_sf_even(estat, F.col("__n"))).alias("ep_value"),
    )


def bh_adjust(df: DataFrame, keys: list[str], p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Benjamini-Hochberg q-values within each group of ``keys``; NULL p gives NULL q.

    ``q_i = min_{j >= i} p_(j) * m / j`` capped at 1, with ``m`` the number of
    non-NULL p-values in the group.  Tied p-values get equal q-values.
    """
    by_p = Window.partitionBy(*keys).orderBy(F.col(p).asc_nulls_last())
    ranked = df.withColumn("__i", F.row_number().over(by_p)).withColumn(
        "__m", F.count(F.col(p)).over(Window.partitionBy(*keys))
    )
    raw = F.col(p) * F.col("__m") / F.col("__i")
    tail = Window.partitionBy(*keys).orderBy(F.col("__i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    q_value = F.when(F.col(p).isNotNull(), F.least(F.lit(1.0), F.min(raw).over(tail)))
    return ranked.withColumn(q, q_value).drop("__i", "__m")
