"""Nearest neighbours by a block matrix join with small integers.

Queries and rows are dealt into blocks, and every block of queries meets every
block of rows in one task.  Both are rounded to 8-bit integers with a scale per
vector, whose matrix product gives every inner product up to a known error.
Only rows whose upper bound reaches the k-th best lower bound are computed again
from the original vectors, and the best of each block go through a heap.  No
neighbour is lost to the rounding.

Vectors that are null, zero, or hold null or non-finite components take no part.
All vectors have the same length.  Fewer rows than k give all of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from guidescope.llm.vectors import in_blocks, matrix, ranked, usable

QUERY_BLOCK, ROW_BLOCK = 2048, 16384
# Queries multiplied at once, which bounds the product's memory.
SLICE = 128


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, each vector's scale, and the sum of its absolute components."""
    scale = np.abs(vectors).max(axis=1) / 127
    return np.rint(vectors / scale[:, None]).astype(np.int8), scale, np.abs(vectors).sum(axis=1)


def nearest(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of the rows where ``queries`` holds."""
    rows, asked = usable(vectors, key, vector, zero=False), usable(vectors.where(queries), key, vector, zero=False)
    row_blocks, query_blocks = -(-rows.count() // ROW_BLOCK) or 1, -(-asked.count() // QUERY_BLOCK) or 1

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            base, ids = matrix(right["vector"]), right["id"].to_numpy()
            codes, scale, total = rounded(base)
            codes = codes.astype(np.float32)  # products of 8-bit codes stay exact in single precision
            for start in range(0, len(left), SLICE):
                part = left.iloc[start : start + SLICE]
                asked_for = matrix(part["vector"])
                own, own_scale, own_total = rounded(asked_for)
                close = (own.astype(np.float32) @ codes.T) * own_scale[:, None] * scale
                # Each component is off by half a scale at most, on either side.
                error = 0.5 * (own_scale[:, None] * total + own_total[:, None] * scale) + base.shape[1] * own_scale[:, None] * scale / 4 + 1e-9 * np.abs(close)
                close[part["id"].to_numpy()[:, None] == ids] = -np.inf
                lower, upper = close - error, close + error
                place = max(0, len(ids) - k)
                least = np.partition(lower, place, axis=1)[:, place]
                for q, query_id, query in zip(range(len(part)), part["id"].tolist(), asked_for):
                    near = np.flatnonzero((upper[q] >= least[q]) & (upper[q] > -np.inf))
                    scores = (base[near] * query).sum(axis=1)
                    top = heapq.nsmallest(k, zip((-scores).tolist(), ids[near].tolist()))
                    out += [(query_id, i, -s) for s, i in top]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    left = in_blocks(asked, "query_block", "row_block", query_blocks, row_blocks)
    right = in_blocks(rows, "row_block", "query_block", row_blocks, query_blocks)
    met = left.groupBy("query_block", "row_block").cogroup(right.groupBy("query_block", "row_block"))
    return ranked(met.applyInPandas(search, "query_id long, vec_id long, score double"), k)
