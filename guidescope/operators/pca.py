"""Gene scores on the second principal component of group profiles.

Genes are the observations and (condition, target) groups the features; each
feature is centred over genes and not scaled.  The group count is small (it is
bounded by conditions x targets), so the covariance is a small matrix: only
it, or a few vectors of its size, ever reach the driver.  The per-gene work
(centring, projection, scoring) stays in Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from guidescope.functions.frames import with_scalars
from guidescope.session import materialize


def _indexed(profile: DataFrame, feature_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Number the features 0..K-1 in key order; returns (features, long profile with ``k``)."""
    features = profile.select(*feature_cols).distinct().withColumn(
        "k", F.row_number().over(Window.orderBy(*feature_cols)) - 1
    )
    # One row per feature (group): bounded by the number of groups.
    long = profile.join(F.broadcast(features), feature_cols).select("gene", "k", F.col("mean").alias("x"))
    return features, long


def _centred(long: DataFrame) -> DataFrame:
    mu = long.groupBy("k").agg(F.avg("x").alias("mu"))
    return long.join(F.broadcast(mu), "k").select("gene", "k", (F.col("x") - F.col("mu")).alias("xc"))


def _project(centred: DataFrame, component: np.ndarray) -> DataFrame:
    spark = centred.sparkSession
    weights = spark.createDataFrame([(int(k), float(w)) for k, w in enumerate(component)], "k long, w double")
    return (
        centred.join(F.broadcast(weights), "k")
        .groupBy("gene").agg(F.abs(F.sum(F.col("xc") * F.col("w"))).alias("abs_score"))
    )


def pca_gene_scores(profile: DataFrame, feature_cols: list[str] | None = None, component: int = 2) -> DataFrame:
    """|projection| of each gene on the ``component``-th principal axis (1-based).

    ``profile`` has the feature columns, ``gene`` and ``mean`` with one row per
    feature and gene.  MLlib's PCA fits the covariance of the gene vectors in a
    distributed tree aggregation; its transform does not centre, so the
    projection is done here on centred values.
    """
    feature_cols = feature_cols or ["condition", "target"]
    features, long = _indexed(profile, feature_cols)
    n_features = features.count()
    if n_features < component:
        raise ValueError(f"principal component {component} needs at least {component} groups, got {n_features}")
    vectors = long.groupBy("gene").agg(
        array_to_vector(
            F.transform(F.array_sort(F.collect_list(F.struct("k", "x"))), lambda s: s["x"])
        ).alias("features")
    )
    model = PCA(k=component, inputCol="features").fit(vectors)
    axis = model.pc.toArray()[:, component - 1]
    return _project(_centred(long), axis)


def _partial_products(batches, basis):
    """Per partition: ``X^T (X V)`` of its gene vectors ``X`` for the broadcast block ``V``."""
    import pandas as pd

    v = basis.value
    acc = np.zeros_like(v)
    for pdf in batches:
        if len(pdf):
            x = np.vstack(pdf["xc"].to_numpy())
            acc += x.T @ (x @ v)
    yield pd.DataFrame({"part": [acc.ravel().tolist()]})


def pca_gene_scores_iterative(
    profile: DataFrame,
    feature_cols: list[str] | None = None,
    component: int = 2,
    *,
    block: int = 16,
    tol: float = 1e-9,
    max_iter: int = 500,
    seed: int = 0,
) -> DataFrame:
    """The same scores by subspace iteration, never forming the covariance matrix.

    Genes are held as centred vectors over the features.  Each step is one
    pass: every partition multiplies its genes by the broadcast block of
    ``block`` feature directions and back (``X^T X V``), and only one small
    features x block partial per partition reaches the driver, where the
    block is orthonormalised.  The loop stops when the block stops turning; a
    final Rayleigh-Ritz step orders the converged directions by eigenvalue.
    """
    feature_cols = feature_cols or ["condition", "target"]
    features, long = _indexed(profile, feature_cols)
    n_features = features.count()
    if n_features < component:
        raise ValueError(f"principal component {component} needs at least {component} groups, got {n_features}")
    spark = profile.sparkSession
    centred = materialize(_centred(long))
    # Dense centred vector per gene; a feature without a row for the gene counts 0.
    vectors = materialize(
        centred.groupBy("gene").agg(F.map_from_entries(F.collect_list(F.struct("k", "xc"))).alias("__m")).select(
            F.transform(
                F.sequence(F.lit(0), F.lit(n_features - 1)),
                lambda i: F.coalesce(F.element_at(F.col("__m"), i.cast("long")), F.lit(0.0)),
            ).alias("xc")
        )
    )
    b = min(n_features, max(block, component))
    rng = np.random.default_rng(seed)
    basis, _ = np.linalg.qr(rng.standard_normal((n_features, b)))

    def apply_cov(v: np.ndarray) -> np.ndarray:
        shared = spark.sparkContext.broadcast(v)
        parts = vectors.mapInPandas(lambda it: _partial_products(it, shared), "part array<double>").collect()
        shared.unpersist()
        out = np.zeros_like(v)
        for row in parts:
            out += np.asarray(row["part"]).reshape(v.shape)
        return out

    for _ in range(max_iter):
        new_basis, _ = np.linalg.qr(apply_cov(basis))
        # Converged when the new block spans the old one.
        overlap = np.linalg.svd(basis.T @ new_basis, compute_uv=False)
        basis = new_basis
        if 1.0 - overlap.min() < tol:
            break
    else:
        raise RuntimeError(f"the principal directions did not converge in {max_iter} steps")
    small = basis.T @ apply_cov(basis)
    values, vecs = np.linalg.eigh((small + small.T) / 2.0)
    order = np.argsort(values)[::-1]
    axis = basis @ vecs[:, order[component - 1]]
    return _project(centred, axis)


def select_variable_genes(scores: DataFrame, percentile: float = 0.99) -> DataFrame:
    """Genes whose ``abs_score`` is strictly above the given percentile of all scores.

    ``percentile`` interpolates linearly between order statistics; its buffer
    holds the distinct scores, bounded by the number of genes.
    """
    limit = scores.agg(F.percentile("abs_score", percentile).alias("__limit"))
    return with_scalars(scores, limit).where(F.col("abs_score") > F.col("__limit")).select("gene", "abs_score")
