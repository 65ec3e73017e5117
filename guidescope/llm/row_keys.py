"""A key that tells all rows of a table apart, also where its own is missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guidescope.session import materialize

ROW = "__row"


def with_row_key(docs: DataFrame, key: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that is different in every row and never null.

    This is ``key`` where it can serve.  Otherwise the rows are numbered and
    written once, so that all later reads see the same numbers.
    """
    shared = docs.groupBy(key).agg(F.count("*").alias("__rows")).where((F.col("__rows") > 1) | F.col(key).isNull())
    if shared.isEmpty():
        return docs, key
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id())), ROW
