"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Rows of a table that every task can hold: its hash table takes about 150 bytes a row.
SMALL_ROWS = 2_000_000


def lookup(table: DataFrame) -> DataFrame:
    """``table`` as the small side of a join with count rows.

    The table is counted, so it should be stored.  A small one is broadcast, and the count
    rows stay where they are; with a larger one Spark shuffles both.  Spark itself would go
    by estimates, which are far too high for tables derived from the count rows.
    """
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def spread(table: DataFrame) -> DataFrame:
    """``table``, whose rows unfold into very many, dealt to all tasks; Spark would leave a small one to a single task."""
    return table.repartition(int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``scalars`` must be a global aggregate (exactly one row); it is broadcast
    and joined on a constant key, so ``df`` is not shuffled.
    """
    key = "__scalar_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(scalars.withColumn(key, F.lit(1))), key).drop(key)
