"""Exact quantiles of groups of any size.

Spark's own exact percentile gathers all values of a group in one task.  Here the values of
a group are first counted in equal ranges between its least and greatest one, by all tasks.
The counts tell in which ranges the wanted ranks lie; only the values of these ranges are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.session import materialize

# Ranges between a group's least and greatest value.
RANGES = 1024


def exact_quantiles(rows: DataFrame, keys: list[str], fractions: dict[str, float], value: str = "value", freq: str | None = None) -> DataFrame:
    """One row per group with the quantiles named in ``fractions``, interpolated between neighbouring ranks.

    ``freq`` names a column telling how often each value counts.  Missing values do not count;
    a group without others has no row.  Keys must not be NULL.
    """
    times = F.sum(freq) if freq else F.count(F.lit(1))
    counts = materialize(rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("__v")).agg(times.alias("__n")).where("__n > 0"))
    spans = counts.groupBy(*keys).agg(F.min("__v").alias("__min"), F.max("__v").alias("__max"), F.sum("__n").alias("__total"))
    place = {name: (F.col("__total") - 1) * F.lit(float(q)) for name, q in fractions.items()}
    ranks = F.array_distinct(F.array(*[side(p) for p in place.values() for side in (F.floor, F.ceil)]))
    share = F.try_divide(F.col("__v") - F.col("__min"), F.col("__max") - F.col("__min"))
    placed = counts.join(spans.withColumn("__ranks", ranks), keys).withColumn("__range", F.floor(F.coalesce(share, F.lit(0.0)) * (RANGES - 1)))

    def holds(start, size):
        """The wanted ranks among ``size`` values from rank ``start`` on."""
        return F.filter("__ranks", lambda r: (r >= start) & (r < start + size))

    sizes = placed.groupBy(*keys, "__range").agg(F.sum("__n").alias("__size"), F.first("__ranks").alias("__ranks"))
    before = F.sum("__size").over(Window.partitionBy(*keys).orderBy("__range")) - F.col("__size")
    chosen = sizes.withColumn("__before", before).withColumn("__ranks", holds(F.col("__before"), F.col("__size"))).where(F.size("__ranks") > 0)
    start = F.col("__before") + F.sum("__n").over(Window.partitionBy(*keys, "__range").orderBy("__v")) - F.col("__n")
    found = (
        placed.drop("__ranks").join(chosen.select(*keys, "__range", "__before", "__ranks"), [*keys, "__range"])
        .withColumn("__start", start).withColumn("__rank", F.explode(holds(F.col("__start"), F.col("__n"))))
        .groupBy(*keys, "__total").agg(F.map_from_entries(F.collect_list(F.struct("__rank", "__v"))).alias("__at"))
    )

    def quantile(p):
        low, high = (F.element_at("__at", side(p)) for side in (F.floor, F.ceil))
        return low + (high - low) * (p - F.floor(p))

    return found.select(*keys, *[quantile(p).alias(name) for name, p in place.items()])
