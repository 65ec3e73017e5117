"""Clusters of cells with similar expression.

Single-cell values are noisy: over thousands of genes all cells are about equally far from
each other, and k-means gets stuck.  It is therefore run on the cells' main components,
where the clusters differ, from several seeds, and the tightest clustering is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.frames import with_scalars
from guidescope.operators.embedding import CELL, coordinates, principal_axes, sparse_cells
from guidescope.session import materialize


def genes_of_all_samples(norm: DataFrame) -> DataFrame:
    """(gene) of the genes with rows in every sample of the table."""
    samples = norm.select("sample").distinct().agg(F.count("*").alias("n_samples"))
    return with_scalars(norm.groupBy("gene").agg(F.count_distinct("sample").alias("n")), samples).where("n = n_samples").select("gene")


def cluster_cells(norm: DataFrame, k: int = 10, starts: int = 8, seed: int = 17, steps: int = 60) -> DataFrame:
    """(sample, cell, cluster) with clusters 0 to k - 1, none of them empty.

    ``norm`` has (sample, cell, gene, norm); genes that some sample lacks do not count.
    With fewer than ``k`` different cells there are as many clusters as different cells.
    """
    cells, n_genes = sparse_cells(norm, genes_of_all_samples(norm))
    cells = cells.withColumn("content", F.sha2(F.to_json(F.struct("genes", "values")), 256))
    if cells.select("content").distinct().limit(k).count() < k:
        firsts = cells.groupBy("content").agg(F.min(F.struct(*CELL)).alias("first"))
        # Fewer than k rows.
        numbers = firsts.select("content", (F.row_number().over(Window.orderBy("first")) - 1).alias("cluster"))
        return cells.join(F.broadcast(numbers), "content").select(*CELL, "cluster")
    # The centres of k clusters span k - 1 dimensions.
    placed = coordinates(cells, *principal_axes(cells, n_genes, min(k - 1, n_genes), seed=seed))
    points = materialize(placed.select(*CELL, "content", array_to_vector("point").alias("features")))
    fits = [KMeans(k=k, seed=seed + start, maxIter=steps, initMode="random").fit(points) for start in range(starts)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    found = materialize(best.transform(points).select(*CELL, "content", F.col("prediction").alias("cluster")))
    return filled_clusters(found, k).select(*CELL, "cluster")


def filled_clusters(placed: DataFrame, k: int) -> DataFrame:
    """Give every empty cluster the cells of one vector from a cluster that holds several different ones.

    Cells that leave a cluster for one of their own never add to the sum of squared distances.
    """
    used = {row["cluster"] for row in placed.select("cluster").distinct().collect()}
    empty = sorted(set(range(k)) - used)
    if not empty:
        return placed
    in_cluster = Window.partitionBy("cluster").orderBy("content")
    spare = placed.select("cluster", "content").distinct().withColumn("rank", F.row_number().over(in_cluster)).where("rank > 1")
    moved = spare.orderBy("rank", "cluster").limit(len(empty)).withColumn("at", F.row_number().over(Window.orderBy("rank", "cluster")))
    own = F.element_at(F.array(*map(F.lit, empty)), F.col("at")).alias("own")
    return placed.join(F.broadcast(moved.select("content", own)), "content", "left").withColumn("cluster", F.coalesce("own", "cluster")).drop("own")
