"""Exact largest inner products, with rows grouped by their length.

An inner product is at most the product of both lengths, so a query that
already knows k good products can pass over short rows.  Rows of similar length
form a bucket.  For every query and bucket, the score still to be beaten gives
the least cosine that a row there must have.  If it is low, rows are left out by
their length alone; if it is high, by their value at the query's largest
coordinate, which a small angle fixes within narrow limits.  What remains is
multiplied out, in whole numbers.

Vectors that are null or hold null or non-finite components take no part; zero
vectors do.  All vectors have the same length.  Fewer rows than k give all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guidescope.llm.vectors import best, in_blocks, matrix, ranked, usable

QUERY_BLOCK, BUCKET = 2048, 16384
# The longest rows, which give every query its first k products; their number is fixed.
FIRST_ROWS = 2048
# From this cosine on, the largest coordinate tells more than the length.
COORDINATE_FROM = 0.4


def top_products(vectors: DataFrame, queries: Column, k: int, scale: float, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest products of floor(scale * component)."""

    def whole(rows: DataFrame) -> DataFrame:
        numbers = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
        return usable(rows, key, vector, zero=True).select("id", numbers.alias("vector")).withColumn(
            "length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        )

    rows, asked = whole(vectors), whole(vectors.where(queries))
    first = rows.orderBy(F.desc("length"), "id").limit(FIRST_ROWS).toPandas()
    longest = rows.sparkSession.sparkContext.broadcast((first["id"].to_numpy(), matrix(first["vector"])))

    # Buckets of similar length; where one length is very common, its rows are dealt to several.
    n = rows.count()
    bands = max(1, n // BUCKET)
    limits = rows.approxQuantile("length", [b / bands for b in range(1, bands)], 0.01) if bands > 1 else []
    band = sum((F.when(F.col("length") > limit, 1).otherwise(0) for limit in sorted(set(limits))), F.lit(0))
    rows = rows.withColumn("band", band)
    sizes = {r["band"]: r["count"] for r in rows.groupBy("band").count().collect()}
    bucket, buckets = F.lit(0), 0
    for b, size in sorted(sizes.items()):
        parts = -(-size // BUCKET)
        bucket = F.when(F.col("band") == b, buckets + F.pmod(F.xxhash64("id"), F.lit(parts))).otherwise(bucket)
        buckets += parts
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            right = right.sort_values("length", ascending=False)
            base, ids, lengths = matrix(right["vector"]), right["id"].to_numpy(), right["length"].to_numpy()
            unit = np.ascontiguousarray((base / np.maximum(lengths, 1e-300)[:, None]).T)
            first_ids, first_rows = longest.value
            for query_id, query, length in zip(left["id"].tolist(), left["vector"], left["length"].tolist()):
                known = (first_rows @ query)[first_ids != query_id]
                to_beat = np.partition(known, len(known) - k)[len(known) - k] if len(known) >= k else -np.inf
                long, near = len(ids), None
                if to_beat > 0:
                    # Rounding of the lengths must not shut out a row that just reaches the score.
                    long = int(np.searchsorted(-lengths, -(to_beat / length) * (1 - 1e-9), side="right"))
                    cosine = to_beat / (length * lengths[0]) * (1 - 1e-9) if lengths[0] else 2.0
                    if long and COORDINATE_FROM <= cosine <= 1:
                        at = int(np.abs(query).argmax())
                        value = query[at] / length
                        # The angle between row and query is at most arccos(cosine).
                        spread, middle = np.arccos(cosine), np.arccos(np.clip(value, -1, 1))
                        low, high = np.cos(min(np.pi, middle + spread)), np.cos(max(0.0, middle - spread))
                        value_there = unit[at, :long]
                        near = np.flatnonzero((value_there >= low - 1e-9) & (value_there <= high + 1e-9))
                # Rows side by side are multiplied in place; picking out many would cost more.
                if near is None or 4 * len(near) > long:
                    near, scores = np.arange(long), base[:long] @ query
                else:
                    scores = base[near] @ query
                enough = (scores >= to_beat) & (ids[near] != query_id)
                near, scores = near[enough], scores[enough]
                top = best(scores, ids[near], k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[top]], "score": scores[top].astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")

    left = in_blocks(asked, "query_block", "bucket", query_blocks, max(1, buckets))
    right = rows.withColumn("bucket", bucket.cast("int")).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    met = left.groupBy("query_block", "bucket").cogroup(right.groupBy("query_block", "bucket"))
    return ranked(met.applyInPandas(search, "query_id long, vec_id long, score long"), k)
