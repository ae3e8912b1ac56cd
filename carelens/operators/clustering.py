"""Clustering of projected patient vectors and agreement with known classes.

K-means and Gaussian mixtures come from MLlib. The streaming k-means update is a
single distributed aggregate per batch: nearest-centre assignment is a column
expression over the (k x d, model-sized) centres, and per-centre sums and counts
come back to the driver to form the next centres.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.models import dense_vectors

SEED = 6250
MAX_ITER = 20


def kmeans_assign(points: DataFrame, k: int = 3, max_iter: int = MAX_ITER, seed: int = SEED,
                  key_col: str = "patient_id", vec_col: str = "projection") -> DataFrame:
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec").fit(dense_vectors(points, vec_col))
    return model.transform(dense_vectors(points, vec_col)).select(key_col, F.col("prediction").cast("int").alias("cluster"))


def gmm_assign(points: DataFrame, k: int = 3, max_iter: int = MAX_ITER, seed: int = SEED,
               key_col: str = "patient_id", vec_col: str = "projection") -> DataFrame:
    model = GaussianMixture(k=k, maxIter=max_iter, seed=seed, featuresCol="vec").fit(dense_vectors(points, vec_col))
    return model.transform(dense_vectors(points, vec_col)).select(key_col, F.col("prediction").cast("int").alias("cluster"))


def nearest_centre(centres: np.ndarray, vec_col: str = "projection") -> Column:
    """Index of the nearest centre (squared Euclidean distance; ties to the lower index)."""
    distances = F.array(*[
        F.aggregate(F.zip_with(F.col(vec_col), F.array(*[F.lit(float(x)) for x in c]), lambda a, b: (a - b) * (a - b)),
                    F.lit(0.0), lambda acc, x: acc + x) for c in centres])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def centre_sums(points: DataFrame, centres: np.ndarray, vec_col: str = "projection") -> tuple[np.ndarray, np.ndarray]:
    """Per nearest centre: the vector sum and the count of the points (one aggregate)."""
    k, d = centres.shape
    assigned = points.select(nearest_centre(centres, vec_col).alias("c"), F.col(vec_col).alias("v"))
    rows = assigned.groupBy("c").agg(F.count(F.lit(1)).alias("m"),
                                     *[F.sum(F.col("v")[j]).alias(f"s{j}") for j in range(d)]).collect()
    sums, counts = np.zeros((k, d)), np.zeros(k)
    for r in rows:
        counts[r["c"]] = r["m"]
        sums[r["c"]] = [r[f"s{j}"] for j in range(d)]
    return sums, counts


def nearest_sums(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``centre_sums`` of the rows of an array."""
    nearest = np.stack([((x - c) ** 2).sum(1) for c in centres]).argmin(0)
    sums = np.zeros(centres.shape)
    np.add.at(sums, nearest, x)
    return sums, np.bincount(nearest, minlength=len(centres)).astype(float)


def streaming_update(centres: np.ndarray, weights: np.ndarray, sums: np.ndarray, counts: np.ndarray,
                     decay: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """c' = (c n d + s) / (n d + m), n' = n d + m for every centre."""
    discounted = weights * decay
    new_w = discounted + counts
    safe = np.where(new_w > 0, new_w, 1.0)
    new_c = np.where((new_w > 0)[:, None], (centres * discounted[:, None] + sums) / safe[:, None], centres)
    return new_c, new_w


def split_dying(centres: np.ndarray, weights: np.ndarray, least: float = 1e-8, step: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Replace a centre that has lost its weight: when the lightest weighs under ``least`` of the heaviest, both
    take half of their joint weight and places just below and above the heaviest's."""
    light, heavy = int(np.argmin(weights)), int(np.argmax(weights))
    if light == heavy or weights[light] >= least * weights[heavy]:
        return centres, weights
    centres, weights = centres.copy(), weights.copy()
    centres[light], centres[heavy] = centres[heavy] - step, centres[heavy] + step
    weights[[light, heavy]] = (weights[light] + weights[heavy]) / 2
    return centres, weights


def assign(points: DataFrame, centres: np.ndarray, key_col: str = "patient_id",
           vec_col: str = "projection") -> DataFrame:
    return points.select(key_col, nearest_centre(centres, vec_col).cast("int").alias("cluster"))


def purity(assignments: DataFrame, cluster_col: str = "cluster", class_col: str = "class") -> DataFrame:
    """Sum over clusters of the largest class count, over the number of rows; null on empty input."""
    cells = assignments.groupBy(cluster_col, class_col).agg(F.count(F.lit(1)).alias("n"))
    best = cells.groupBy(cluster_col).agg(F.max("n").alias("best"), F.sum("n").alias("rows"))
    return best.agg((F.sum("best") / F.sum("rows")).cast("double").alias("purity"))


def cluster_distribution(assignments: DataFrame, cluster_col: str = "cluster", class_col: str = "class") -> DataFrame:
    """(cluster, class, n, pct) with pct = 100 n / rows of that class."""
    cells = assignments.groupBy(F.col(cluster_col).cast("int").alias("cluster"),
                                F.col(class_col).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("n"))
    per_class = F.sum("n").over(Window.partitionBy("class"))
    return cells.select("cluster", "class", "n", (F.lit(100.0) * F.col("n") / per_class).alias("pct"))
