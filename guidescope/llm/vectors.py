"""What the vector searches share: usable vectors, blocks of queries against blocks of all rows, ranks."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def usable(vectors: DataFrame, key: str, vector: str, zero: bool) -> DataFrame:
    """(id, vector as doubles) of rows without null or non-finite components; ``zero`` keeps all-zero vectors."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
    kept = vectors.where(F.col(vector).isNotNull() & (F.size(values) > 0) & finite)
    if not zero:
        kept = kept.where(F.exists(values, lambda x: x != 0))
    return kept.select(F.col(key).cast("long").alias("id"), values.alias("vector"))


def in_blocks(rows: DataFrame, own: str, other: str, blocks: int, others: int) -> DataFrame:
    """Rows dealt to ``blocks`` blocks by their id, repeated for each of the ``others`` blocks they meet."""
    placed = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))


def matrix(column) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    return np.stack(column.to_numpy()) if len(column) else np.zeros((0, 0))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        enough = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= enough)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) of every query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
