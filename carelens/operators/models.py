"""Supervised models and projections at the MLlib boundary.

Features travel as ``array<struct<idx, value>>`` and become MLlib sparse vectors
only here. Projections (SVD, PCA) find the leading eigenvectors of A^T A (or of
the standardised covariance) by subspace iteration: every pass multiplies a
width x l block by A^T A in the tasks and sums the partial blocks with a grouped
aggregate, so the driver only ever holds width x l values, never width x width.
Applying a projection is a per-partition NumPy product with the components
broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from carelens.functions.ordering import spread_for_iteration
from carelens.functions.sums import flat_pairs, pass_tasks, task_sum
from carelens.operators.linear import dot_product, single_model, with_weights
from carelens.session import scratch_dir


def to_ml_vectors(samples: DataFrame, size: int, features_col: str = "features",
                  out_col: str = "vec") -> DataFrame:
    """Add an MLlib sparse vector column of width ``size`` built from (idx, value) pairs.

    The rows are written with the fields that a sparse vector is stored as, and read back as vectors, so no
    row passes through Python.
    """
    pairs = F.array_sort(F.coalesce(F.col(features_col), F.array().cast(samples.schema[features_col].dataType)))
    fields = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(int(size)).alias("size"),
                      F.transform(pairs, lambda p: p["idx"].cast("int")).alias("indices"),
                      F.transform(pairs, lambda p: p["value"].cast("double")).alias("values"))
    path = scratch_dir(samples.sparkSession, "vectors")
    samples.withColumn(out_col, fields).write.parquet(path)
    schema = StructType([*(f for f in samples.schema if f.name != out_col), StructField(out_col, VectorUDT())])
    return samples.sparkSession.read.schema(schema).parquet(path)


def fit_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 1000, tol: float = 1e-8,
                 features_col: str = "vec", spread: bool = True):
    """L2 logistic regression minimising C * sum(log-loss) + ||w||^2 / 2, intercept unpenalised.

    MLlib minimises mean(log-loss) + regParam * ||w||^2 / 2, so regParam = 1 / (C n). Rows that already lie evenly
    over the task slots, such as a part of rows shared by several fits, needn't be ``spread`` again.
    """
    n = train.count()
    lr = LogisticRegression(featuresCol=features_col, labelCol="label", regParam=1.0 / (c * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    return _fit(lr, train, spread)


def _fit(estimator, train: DataFrame, spread: bool = True):
    data = train.withColumn("label", F.col("label").cast("double"))
    if not spread:
        return estimator.fit(data)
    data = spread_for_iteration(data)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


class SquaredHingeSvm:
    """A fitted linear separator; ``transform`` adds prediction 1.0 or 0.0 from the (idx, value) pairs."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights, intercept

    def transform(self, rows: DataFrame) -> DataFrame:
        scored = with_weights(single_model(rows), self.weights[None, :], [1])
        return scored.withColumn("prediction", (dot_product() + self.intercept > 0).cast("double")).drop("model_id", "w")


def fit_svm(train: DataFrame, size: int, c: float = 1.0, tol: float = 1e-5, task_rows: int = 20_000) -> SquaredHingeSvm:
    """Linear SVM: the minimum of ||w||^2 / 2 + C * sum(max(0, 1 - y (w.x + b))^2), intercept unpenalised.

    First every task solves the problem on its own rows, and the mean of the solutions is the starting point; up to
    ``task_rows`` rows fit one task, whose solution is the optimum. Quasi-Newton steps over all rows, one pass each,
    do the rest, until the gradient has shrunk to ``tol`` of its norm at zero weights.
    """
    tasks = max(1, -(-train.count() // task_rows))
    rows = train.select("label", "features").repartition(tasks).persist()
    zero = np.zeros(size + 1)

    def over_all_rows(theta: np.ndarray) -> tuple[float, np.ndarray]:
        shared = rows.sparkSession.sparkContext.broadcast(theta)
        out = task_sum(rows, lambda batches: np.append(*reversed(_HingeRows(batches).loss(shared.value, c * tasks))), tasks) / tasks
        shared.unpersist()
        return float(out[-1]), out[:-1]

    def own_optimum(batches) -> np.ndarray:
        own = _HingeRows(batches)
        return minimise(lambda theta: own.loss(theta, c * tasks), zero, 0.5 * tol)

    try:
        target = tol * np.linalg.norm(over_all_rows(zero)[1])
        theta = minimise(over_all_rows, task_sum(rows, own_optimum, tasks) / tasks, tol, target)
    finally:
        rows.unpersist()
    return SquaredHingeSvm(theta[:-1], float(theta[-1]))


class _HingeRows:
    """A task's rows with the squared hinge loss summed over them; the intercept comes last."""

    def __init__(self, batches):
        parts = [(*flat_pairs(b.column("features")), np.asarray(b.column("label"), float)) for b in batches]
        self.y = 2 * np.concatenate([np.zeros(0), *(p[3] for p in parts)]) - 1
        self.idx = np.concatenate([np.zeros(0, np.int64), *(p[0] for p in parts)])
        self.val = np.concatenate([np.zeros(0), *(p[1] for p in parts)])
        self.row = np.repeat(np.arange(len(self.y)), np.concatenate([np.zeros(0, np.int64), *(np.diff(p[2]) for p in parts)]))

    def loss(self, theta: np.ndarray, c: float) -> tuple[float, np.ndarray]:
        """The whole objective, as if these were all rows with weight c, and its gradient."""
        short = np.maximum(0.0, 1 - self.y * (np.bincount(self.row, self.val * theta[self.idx], len(self.y)) + theta[-1]))
        slope = -2 * c * short * self.y
        grad = np.bincount(self.idx, self.val * slope[self.row], len(theta)) + theta
        grad[-1] = slope.sum()
        return c * (short @ short) + 0.5 * (theta[:-1] @ theta[:-1]), grad


def minimise(value_and_gradient, start: np.ndarray, tol: float, target: float | None = None, memory: int = 20) -> np.ndarray:
    """Minimum of a smooth convex function by limited-memory quasi-Newton steps with halving line search.

    It ends at a gradient norm of ``target``, or of ``tol`` times the first one, and raises if it gets stuck before.
    """
    x, steps = start, []
    value, grad = value_and_gradient(x)
    target = target or tol * max(np.linalg.norm(grad), 1e-12)
    while np.linalg.norm(grad) > target:
        direction, used = -grad, []
        for s, g in reversed(steps):
            used.append((s @ direction) / (s @ g))
            direction = direction - used[-1] * g
        if steps:
            s, g = steps[-1]
            direction = direction * ((s @ g) / (g @ g))
        else:
            direction = direction / max(1.0, np.linalg.norm(grad))
        for (s, g), a in zip(steps, reversed(used)):
            direction = direction + s * (a - (g @ direction) / (s @ g))
        rate = 1.0
        while True:
            new_value, new_grad = value_and_gradient(x + rate * direction)
            if new_value <= value + 1e-4 * rate * (grad @ direction):
                break
            rate /= 2
            if rate < 1e-12:
                raise RuntimeError(f"no smaller value found at a gradient of {np.linalg.norm(grad):.3g}, wanted {target:.3g}")
        step, change = rate * direction, new_grad - grad
        if step @ change > 0:
            steps = [*steps, (step, change)][-memory:]
        x, value, grad = x + step, new_value, new_grad
    return x


def fit_tree(train: DataFrame, max_depth: int = 5, features_col: str = "vec", seed: int = 6505):
    tree = DecisionTreeClassifier(featuresCol=features_col, labelCol="label", maxDepth=max_depth, seed=seed)
    return _fit(tree, train)


def positive_probability(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("probability", vector_to_array("probability")[1])


def predict_binary(model, rows: DataFrame) -> DataFrame:
    """(patient_id, prediction int[, probability]) of a fitted MLlib classifier."""
    out = model.transform(rows)
    cols = [F.col("patient_id"), F.col("prediction").cast("int").alias("prediction")]
    if "probability" in out.columns:
        cols.append(vector_to_array("probability")[1].alias("probability"))
    return out.select(*cols)


# --- projections -------------------------------------------------------------------------

def _dense_runs(idx: np.ndarray, val: np.ndarray, first: np.ndarray, most: int = 30_000, rows: int = 256):
    """Runs of whole rows as dense arrays of the features that occur in them: first row, last row, features, values.

    A run has up to ``rows`` rows and about ``most`` pairs, which bounds its array however wide the features are.
    """
    low = 0
    while low < len(first) - 1:
        high = min(low + rows, max(low + 1, int(np.searchsorted(first, first[low] + most, "right")) - 1), len(first) - 1)
        a, b = first[low], first[high]
        used, column = np.unique(idx[a:b], return_inverse=True)
        place = np.repeat(np.arange(high - low) * len(used), np.diff(first[low:high + 1])) + column
        yield low, high, used, np.bincount(place, val[a:b], (high - low) * len(used)).reshape(high - low, len(used))
        low = high


def gram_product(samples: DataFrame, m: np.ndarray, features_col: str = "features") -> np.ndarray:
    """A^T A m for the sparse rows A of ``samples`` and a dense (width x l) matrix ``m``.

    One pass: every task adds up a^T (a m) over its rows in NumPy and emits the non-zero rows of that width x l
    block as arrays, which are added per feature index. The number of tasks doesn't grow with the rows, so neither do
    the blocks. Only width x l values reach the driver.
    """
    spark = samples.sparkSession
    width, l = m.shape
    bc = spark.sparkContext.broadcast(m)

    def run(batches):
        mm = bc.value
        acc = np.zeros(mm.shape)
        for batch in batches:
            idx, val, first = flat_pairs(batch.column(0))
            for _, _, used, x in _dense_runs(idx, val, first):
                acc[used] += x.T @ (x @ mm[used])
        rows = np.flatnonzero(acc.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(list(acc[rows]), pa.list_(pa.float64()))], ["idx", "v"])

    partial = samples.select(features_col).coalesce(pass_tasks(spark)).mapInArrow(run, "idx int, v array<double>")
    summed = partial.groupBy("idx").agg(F.collect_list("v").alias("vs")).select("idx", F.aggregate(
        "vs", F.array_repeat(F.lit(0.0), l), lambda a, x: F.zip_with(a, x, lambda p, q: p + q)).alias("v")).toPandas()
    result = np.zeros((width, l))
    if len(summed):
        result[summed["idx"].to_numpy()] = np.stack(summed["v"].to_numpy())
    bc.unpersist()
    return result


def column_moments(samples: DataFrame, width: int, features_col: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """Per-feature means and sample deviations (absent entries are 0) and the row count.

    Spark merges the centred moments of the present entries; the absent ones are added here. So a constant feature
    has deviation 0 exactly, and large values don't cancel.
    """
    n = samples.count()
    agg = (samples.select(F.explode(features_col).alias("f")).groupBy(F.col("f.idx").alias("idx"))
           .agg(F.count("f.value").alias("m"), F.avg("f.value").alias("mean"), F.var_pop("f.value").alias("var")).toPandas())
    mean, sd = np.zeros(width), np.zeros(width)
    if len(agg):
        idx, m, own = agg["idx"].to_numpy(), agg["m"].to_numpy(float), agg["mean"].to_numpy()
        mean[idx] = own * (m / n)
        sd[idx] = np.sqrt((m * agg["var"].to_numpy() + m * (n - m) / n * own * own) / max(n - 1, 1))
    return mean, sd, int(n)


def sign_fix(vecs: np.ndarray) -> np.ndarray:
    """Sign each column so that its largest-magnitude entry is positive."""
    vecs = vecs.copy()
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vecs


def _new_directions(z: np.ndarray, basis: np.ndarray | None, rel: float = 1e-10) -> np.ndarray:
    """Orthonormal columns spanning z with the basis projected out (twice, for stability)."""
    if basis is not None and basis.shape[1]:
        z = z - basis @ (basis.T @ z)
        z = z - basis @ (basis.T @ z)
    if z.size == 0:
        return z
    u, s, _ = np.linalg.svd(z, full_matrices=False)
    keep = s > rel * max(s[0], 1e-300) if s.size else np.zeros(0, dtype=bool)
    return u[:, keep]


def top_eigenvectors(apply_g, width: int, k: int, seed: int = 6250, tol: float = 1e-8,
                     max_iter: int = 100, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Leading k eigenpairs of a symmetric positive semi-definite operator by block Krylov iteration.

    ``apply_g`` multiplies the operator with a width x b block (one distributed pass).
    Every product is kept, so the Rayleigh-Ritz step after each pass works on the whole
    Krylov basis without extra passes. Iteration stops when every wanted Ritz pair's
    residual ||G v - w v|| is below ``tol`` times the largest eigenvalue, or when the
    basis spans an invariant subspace; the result is exact up to that tolerance.
    """
    k = min(k, width)
    b = min(width, k + 10)
    rng = np.random.default_rng(seed)
    block = _new_directions(rng.standard_normal((width, b)), None)
    basis = np.zeros((width, 0))
    products = np.zeros((width, 0))
    vals, vecs = np.zeros(k), None
    for _ in range(max_iter):
        z = apply_g(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, z])
        h = basis.T @ products
        w, u = np.linalg.eigh((h + h.T) / 2)
        order = np.argsort(w)[::-1][:k]
        w, u = w[order], u[:, order]
        vecs = basis @ u
        vals = w
        resid = np.linalg.norm(products @ u - vecs * w, axis=0)
        scale = max(abs(w[0]) if w.size else 0.0, 1e-300)
        if trace is not None:
            trace.append(float(np.max(resid) / scale) if resid.size else 0.0)
        if np.all(resid <= tol * scale):
            break
        block = _new_directions(z, basis)
        if block.shape[1] == 0 or basis.shape[1] >= width:
            break
    else:
        raise RuntimeError(f"eigenvectors haven't converged after {max_iter} passes")
    return vals, sign_fix(vecs)


def svd_components(samples: DataFrame, size: int, k: int = 175) -> np.ndarray:
    """Top-k right singular vectors (uncentred) of the patient-by-feature matrix, shape (size, k)."""
    rows = spread_for_iteration(samples.select("features"))
    try:
        _, vecs = top_eigenvectors(lambda m: gram_product(rows, m), size, min(k, size))
    finally:
        rows.unpersist()
    return vecs


def pca_components(samples: DataFrame, size: int, k: int = 10) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Principal components of the standardised features (absent = 0, sample deviation, constant -> 0).

    Returns (components (size, k), means, deviations). The covariance of standardised
    data is D^-1 (A^T A - n mu mu^T) D^-1 / (n - 1); products with it need only A^T A
    times a block, so the data is never densified or centred.
    """
    samples = spread_for_iteration(samples.select("features"))
    mean, sd, n = column_moments(samples, size)
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)

    def apply_cov(m):
        dm = inv[:, None] * m
        out = gram_product(samples, dm) - n * np.outer(mean, mean @ dm)
        return inv[:, None] * out / max(n - 1, 1)

    try:
        _, vecs = top_eigenvectors(apply_cov, size, min(k, size))
    finally:
        samples.unpersist()
    return vecs, mean, sd


def project(samples: DataFrame, components: np.ndarray, mean: np.ndarray | None = None,
            sd: np.ndarray | None = None, key_col: str = "patient_id", features_col: str = "features",
            out_col: str = "projection") -> DataFrame:
    """Dot products of every row with the component columns, optionally after standardising.

    Runs per partition in NumPy with the components broadcast (size x k, model-sized).
    For standardised input, x'_j = (x_j - mean_j) / sd_j (0 where sd_j = 0) for all j,
    so the projection is the sparse product with scaled components minus a constant.
    """
    spark = samples.sparkSession
    comps = np.asarray(components, dtype=float)
    if mean is not None:
        inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
        scaled = comps * inv[:, None]
        offset = (mean * inv) @ comps
    else:
        scaled, offset = comps, np.zeros(comps.shape[1])
    bc = spark.sparkContext.broadcast((scaled, offset))
    key_type = samples.schema[key_col].dataType.simpleString()

    def run(batches):
        m, off = bc.value
        for batch in batches:
            for low, high, used, x in _dense_runs(*flat_pairs(batch.column(1))):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, high - low),
                                                  pa.array(list(x @ m[used] - off), pa.list_(pa.float64()))], [key_col, out_col])

    return samples.select(key_col, features_col).mapInArrow(run, f"{key_col} {key_type}, {out_col} array<double>")


def dense_vectors(df: DataFrame, col: str = "projection", out_col: str = "vec") -> DataFrame:
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out_col, array_to_vector(F.col(col)))


# --- multilayer perceptron ------------------------------------------------------------------

def fit_mlp(train: DataFrame, layers: list[int], seed: int = 6250, max_iter: int = 100,
            features_col: str = "vec", start=None):
    """Feed-forward classifier (sigmoid hidden layers, softmax output, L-BFGS), from random weights or from ``start``."""
    mlp = MultilayerPerceptronClassifier(featuresCol=features_col, labelCol="label", layers=layers,
                                         seed=seed, maxIter=max_iter, blockSize=128)
    if start is not None:
        mlp.setInitialWeights(start)
    return _fit(mlp, train)


def mlp_layers(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Unpack MLlib's flat weight vector into (W (out x in), b) per layer (W stored column-major)."""
    out, offset = [], 0
    for n_in, n_out in zip(layers[:-1], layers[1:]):
        w = weights[offset: offset + n_in * n_out].reshape(n_in, n_out).T
        offset += n_in * n_out
        b = weights[offset: offset + n_out]
        offset += n_out
        out.append((w, b))
    return out


def mlp_forward(params: list[tuple[np.ndarray, np.ndarray]], x: np.ndarray) -> np.ndarray:
    """Softmax class probabilities of a batch (rows) through sigmoid hidden layers."""
    h = x
    for i, (w, b) in enumerate(params):
        z = h @ w.T + b
        if i < len(params) - 1:
            h = np.exp(-np.logaddexp(0.0, -z))
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            h = e / e.sum(axis=1, keepdims=True)
    return h


def batch_score(df: DataFrame, forward, input_col: str, key_col: str,
                key_type: str = "bigint") -> DataFrame:
    """Apply a caller's trained network to every row, batch by batch inside the tasks.

    ``forward`` maps inputs to class probabilities (rows x classes): a (rows x inputs) array where the column
    holds arrays of numbers, and a list of ragged inputs where it holds arrays of arrays. Returns (key,
    probabilities, prediction) with prediction the first index of the largest probability.
    """
    ragged = isinstance(df.schema[input_col].dataType.elementType, ArrayType)

    def run(batches):
        for pdf in batches:
            x = list(pdf[input_col])
            if not ragged and x:
                x = np.stack([np.asarray(v, dtype=float) for v in x])
            probs = np.asarray(forward(x)) if len(pdf) else np.zeros((0, 1))
            yield pd.DataFrame({key_col: pdf[key_col], "probabilities": [p.tolist() for p in probs],
                                "prediction": probs.argmax(axis=1).astype("int32") if len(pdf) else []})

    schema = f"{key_col} {key_type}, probabilities array<double>, prediction int"
    return df.select(key_col, input_col).mapInPandas(run, schema)
