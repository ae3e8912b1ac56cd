"""Distributed full-batch logistic regression by gradient steps, bagging and ensemble scoring.

Samples are rows ``(model_id, patient_id, label, features array<struct<idx, value>>)``.
Each step broadcasts the current weight vectors (one dense array per model; the
model itself, so its size is known on the driver). Every task adds up the gradients
of its samples in NumPy, and only those sums leave it: the samples never shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import draw, sigmoid
from carelens.functions.ordering import spread_for_iteration
from carelens.functions.sums import flat_pairs, pass_tasks, task_sum

MAX_BROADCAST_WEIGHTS = 50_000_000


def _weights_frame(spark, weights: np.ndarray, model_ids: list[int]) -> DataFrame:
    rows = [(int(m), [float(x) for x in weights[i]]) for i, m in enumerate(model_ids)]
    return spark.createDataFrame(rows, "model_id int, w array<double>")


def dot_product(features_col: str = "features", weights_col: str = "w"):
    return F.aggregate(F.col(features_col), F.lit(0.0),
                       lambda acc, f: acc + f["value"] * F.coalesce(F.element_at(F.col(weights_col), f["idx"] + 1),
                                                                    F.lit(0.0)))


def with_weights(samples: DataFrame, weights: np.ndarray, model_ids: list[int]) -> DataFrame:
    """Attach each model's dense weight array by a join on model_id, broadcast while the weights are few."""
    w = _weights_frame(samples.sparkSession, weights, model_ids)
    return samples.join(F.broadcast(w) if weights.size <= MAX_BROADCAST_WEIGHTS else w, "model_id", "inner")


def single_model(samples: DataFrame, model_id: int = 1) -> DataFrame:
    """Tag every row with one model id. The id comes from an explode over the model set, so
    joins on it stay equi-joins instead of being folded into a constant."""
    return samples.select("*", F.explode(F.array(F.lit(int(model_id)))).alias("model_id"))


def gradient_logistic(samples: DataFrame, size: int, eta: float = 0.01, mu: float = 0.0, steps: int = 20,
                      model_ids: list[int] | None = None, init: np.ndarray | None = None) -> np.ndarray:
    """Fit one weight vector per model_id: w <- w - eta (mean((sigmoid(w.x) - y) x) + 2 mu w), from zero
    (or from ``init``).

    Returns an array of shape (len(model_ids), size). Models with no samples keep zeros.
    """
    samples = spread_for_iteration(samples.select("model_id", "label", "features"))
    counts = {r["model_id"]: r["n"] for r in samples.groupBy("model_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    if model_ids is None:
        model_ids = sorted(counts)
    n = np.array([counts.get(m, 0) for m in model_ids], dtype=float)[:, None]
    weights = np.zeros((len(model_ids), size)) if init is None else np.array(init, dtype=float)
    order = np.argsort(model_ids)
    sorted_ids = np.array(model_ids)[order]
    tasks = pass_tasks(samples.sparkSession)
    rows = samples.where(F.col("model_id").isin([int(m) for m in model_ids])).coalesce(tasks)
    for _ in range(steps):
        shared = samples.sparkSession.sparkContext.broadcast(weights.ravel())

        def gradient(batches) -> np.ndarray:
            total = np.zeros(len(shared.value))
            for batch in batches:
                idx, val, starts = flat_pairs(batch.column("features"))
                model = order[np.searchsorted(sorted_ids, np.asarray(batch.column("model_id")))]
                row = np.repeat(np.arange(batch.num_rows), np.diff(starts))
                at = model[row] * size + idx
                z = np.bincount(row, val * shared.value[at], batch.num_rows)
                error = np.exp(-np.logaddexp(0.0, -z)) - np.asarray(batch.column("label"), float)
                total += np.bincount(at, val * error[row], len(total))
            return total

        grad = task_sum(rows, gradient, tasks).reshape(weights.shape)
        shared.unpersist()
        weights = weights - eta * (grad / np.where(n > 0, n, 1.0) + 2.0 * mu * weights) * (n > 0)
    samples.unpersist()
    return weights


def weights_table(spark, weights: np.ndarray, model_ids: list[int]) -> DataFrame:
    """Long table (model_id, idx, weight), one row per model and vocabulary index (zeros included)."""
    rows = [(int(m), int(j), float(weights[i, j])) for i, m in enumerate(model_ids) for j in range(weights.shape[1])]
    return spark.createDataFrame(rows, "model_id int, idx int, weight double")


def score_linear(samples: DataFrame, weights: np.ndarray, model_ids: list[int]) -> DataFrame:
    """Per (model_id, patient): probability = sigmoid(w.x); prediction 1 only when > 0.5."""
    return (with_weights(samples, weights, model_ids)
            .select("model_id", "patient_id", sigmoid(dot_product()).alias("probability"))
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int")))


def bagging_samples(train: DataFrame, n_models: int = 5, ratio: float = 0.4, seed: int = 6505) -> DataFrame:
    """Bag memberships: patient joins bag m when draw(seed, m, patient_id) < ratio, independently per bag."""
    return (train.select("*", F.explode(F.sequence(F.lit(1), F.lit(n_models))).alias("model_id"))
            .where(draw(seed, F.col("model_id"), F.col("patient_id")) < ratio))


def ensemble_scores(samples: DataFrame, weights: np.ndarray, model_ids: list[int]) -> DataFrame:
    """Mean of member probabilities per patient (every model counts, also those with empty bags)."""
    replicated = samples.select("*", F.explode(F.array(*[F.lit(int(m)) for m in model_ids])).alias("model_id"))
    scored = score_linear(replicated, weights, model_ids)
    return scored.groupBy("patient_id").agg((F.sum("probability") / F.lit(len(model_ids))).alias("probability"))
