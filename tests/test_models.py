"""Linear models and projections against NumPy brute force on small built samples."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import linear
from carelens.operators import models as md

SCHEMA = "model_id int, patient_id long, label int, features array<struct<idx:int,value:double>>"


def make_samples(spark, n=60, width=8, seed=3):
    rng = np.random.default_rng(seed)
    x = (rng.random((n, width)) < 0.4) * rng.random((n, width))
    y = (x[:, 0] + x[:, 1] > 0.5).astype(int)
    rows = [(1, i, int(y[i]), [(j, float(x[i, j])) for j in range(width) if x[i, j] != 0]) for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA), x, y


def test_gradient_steps_match_numpy(spark):
    df, x, y = make_samples(spark)
    w = linear.gradient_logistic(df, x.shape[1], eta=0.5, mu=0.01, steps=7, model_ids=[1])[0]
    ref = np.zeros(x.shape[1])
    for _ in range(7):
        p = 1 / (1 + np.exp(-x @ ref))
        ref = ref - 0.5 * (x.T @ (p - y) / len(y) + 2 * 0.01 * ref)
    assert np.allclose(w, ref, atol=1e-12)


def test_empty_bag_keeps_zeros_and_ensemble_mean(spark):
    df, x, y = make_samples(spark)
    w = linear.gradient_logistic(df, x.shape[1], 0.1, 0.0, 3, model_ids=[1, 2])
    assert np.all(w[1] == 0)
    scores = {r["patient_id"]: r["probability"] for r in linear.ensemble_scores(df.drop("model_id"), w, [1, 2]).collect()}
    p1 = 1 / (1 + np.exp(-x @ w[0]))
    assert all(abs(scores[i] - (p1[i] + 0.5) / 2) < 1e-12 for i in range(len(y)))


def test_prediction_threshold_is_strict(spark):
    df, x, _ = make_samples(spark)
    scored = linear.score_linear(df, np.zeros((1, x.shape[1])), [1])
    assert scored.where(F.col("prediction") == 1).count() == 0


def test_logistic_matches_newton_optimum(spark):
    df, x, y = make_samples(spark, n=80, width=5)
    vec = md.to_ml_vectors(df, 5)
    model = md.fit_logistic(vec)
    probs = {r["patient_id"]: r["probability"] for r in md.predict_binary(model, vec).collect()}
    xa = np.hstack([x, np.ones((len(y), 1))])
    theta = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-xa @ theta))
        reg = np.r_[theta[:5], 0.0]
        grad = xa.T @ (p - y) + reg
        hess = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag([1.0] * 5 + [0.0])
        theta -= np.linalg.solve(hess, grad)
    p = 1 / (1 + np.exp(-xa @ theta))
    assert max(abs(probs[i] - p[i]) for i in range(len(y))) < 1e-3


def test_svd_components_match_numpy(spark):
    df, x, _ = make_samples(spark, n=50, width=9)
    comps = md.svd_components(df, 9, 4)
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    for j in range(4):
        v = vt[j] * np.sign(vt[j][np.argmax(np.abs(vt[j]))])
        assert np.allclose(comps[:, j], v, atol=1e-6)
    proj = np.array([r["projection"] for r in md.project(df, comps).orderBy("patient_id").collect()])
    gram = proj.T @ proj
    assert np.allclose(gram - np.diag(np.diag(gram)), 0, atol=1e-6)


def test_pca_components_match_numpy(spark):
    df, x, _ = make_samples(spark, n=50, width=6)
    comps, mean, sd = md.pca_components(df, 6, 3)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1][:3]
    for k, j in enumerate(order):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(comps[:, k], v, atol=1e-6)
    proj = np.array([r["projection"] for r in md.project(df, comps, mean, sd).orderBy("patient_id").collect()])
    assert np.allclose(proj, z @ comps, atol=1e-9)


def test_mlp_forward_matches_mllib(spark):
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import Vectors
    rng = np.random.default_rng(0)
    rows = [(i, Vectors.dense(rng.random(4).tolist()), float(i % 3)) for i in range(60)]
    df = spark.createDataFrame(rows, ["signal_id", "vec", "label"])
    model = md.fit_mlp(df, [4, 5, 3], seed=1, max_iter=20)
    params = md.mlp_layers(np.asarray(model.weights.toArray()), [4, 5, 3])
    got = model.transform(df).select(vector_to_array("probability").alias("p"), "vec").collect()
    mine = md.mlp_forward(params, np.array([r["vec"].toArray() for r in got]))
    assert np.allclose(mine, np.array([r["p"] for r in got]), atol=1e-9)


def test_svm_matches_the_squared_hinge_optimum(spark):
    df, x, y = make_samples(spark, n=80, width=5)
    model = md.fit_svm(df, 5, tol=1e-8)
    xa, sign, theta = np.hstack([x, np.ones((80, 1))]), 2 * y - 1, np.zeros(6)
    for _ in range(100):  # Newton's method on the active rows
        active = sign * (xa @ theta) < 1
        grad = np.r_[theta[:5], 0] + 2 * xa[active].T @ (xa[active] @ theta - sign[active])
        theta = theta - np.linalg.solve(2 * xa[active].T @ xa[active] + np.diag([1.0] * 5 + [1e-9]), grad)
    assert np.allclose(np.append(model.weights, model.intercept), theta, atol=1e-5)
    got = {r["patient_id"]: r["prediction"] for r in model.transform(df.drop("model_id")).collect()}
    assert [got[i] for i in range(80)] == (xa @ theta > 0).astype(float).tolist()


def test_vectors_hold_missing_and_unsorted_pairs(spark):
    rows = spark.createDataFrame([(1, [(3, 2.0), (0, 1.0)]), (2, []), (3, None)], "patient_id long, features array<struct<idx:int,value:double>>")
    got = {r["patient_id"]: r["vec"].toArray().tolist() for r in md.to_ml_vectors(rows, 4).collect()}
    assert got == {1: [1.0, 0, 0, 2.0], 2: [0.0] * 4, 3: [0.0] * 4}


def test_eigenvectors_that_do_not_converge_raise():
    matrix = np.diag(np.linspace(1, 1.1, 60))
    with pytest.raises(RuntimeError):
        md.top_eigenvectors(lambda m: matrix @ m, 60, 3, max_iter=1)


def test_svm_optimum_is_the_same_for_one_task_and_for_many(spark):
    """Made-up samples; every tenth row is on the wrong side."""
    rng = np.random.default_rng(21)
    x = (rng.random((1200, 30)) < 0.3) * rng.random((1200, 30))
    y = ((x[:, 0] + x[:, 1] - x[:, 2] > 0.1) ^ (rng.random(1200) < 0.1)).astype(int)
    rows = [(i, int(y[i]), [(int(j), float(x[i, j])) for j in np.flatnonzero(x[i])]) for i in range(len(x))]
    train = spark.createDataFrame(rows, "patient_id long, label int, features array<struct<idx:int,value:double>>")
    signs = 2 * y - 1

    def gradient(model):
        short = np.maximum(0, 1 - signs * (x @ model.weights + model.intercept))
        return np.append(model.weights - 2 * x.T @ (short * signs), -2 * (short * signs).sum())

    one, many = md.fit_svm(train, 30), md.fit_svm(train, 30, task_rows=300)
    start = np.linalg.norm(np.append(2 * x.T @ signs, 2 * signs.sum()))
    assert max(np.linalg.norm(gradient(m)) for m in (one, many)) <= 1.0001e-5 * start
    assert np.allclose(one.weights, many.weights, atol=1e-3) and abs(one.intercept - many.intercept) < 1e-3


def test_moments_of_constant_and_large_features(spark):
    """Made-up samples: a constant, a value far from 0 that hardly varies, and a rare one."""
    x = np.array([[0.1, 1e9 + i % 3, 5.0 * (i == 4)] for i in range(30)])
    rows = spark.createDataFrame([(i, [(j, float(v)) for j, v in enumerate(r) if v]) for i, r in enumerate(x)],
                                 "patient_id long, features array<struct<idx:int,value:double>>").repartition(7)
    mean, sd, n = md.column_moments(rows, 4)
    assert n == 30 and sd[0] == 0 and sd[3] == mean[3] == 0
    assert np.allclose(mean[:3], x.mean(0), rtol=1e-12) and np.allclose(sd[1:3], x.std(0, ddof=1)[1:], rtol=1e-6)


def in_many_partitions(spark):
    return spark.range(0, 600, 1, 300).select(
        F.lit(1).alias("model_id"), (F.col("id") % 2).cast("int").alias("label"),
        F.array(F.struct((F.col("id") % 3).cast("int").alias("idx"), F.lit(2.0).alias("value"))).alias("features"))


def jobs_of(spark, group, work):
    spark.sparkContext.setJobGroup(group, group)
    result = work()
    spark.sparkContext.setJobGroup("other", "other")
    tracker = spark.sparkContext.statusTracker()
    return result, [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup(group)]


def test_a_projection_pass_over_many_partitions_takes_few_tasks(spark):
    """Every task sends an array as large as the model, so their number must not follow the data's."""
    product, jobs = jobs_of(spark, "gram", lambda: md.gram_product(in_many_partitions(spark), np.eye(3)))
    stages = [spark.sparkContext.statusTracker().getStageInfo(s) for j in jobs for s in j.stageIds]
    assert np.allclose(product, 800 * np.eye(3)) and max(s.numTasks for s in stages if s) < 100


def test_a_gradient_step_is_one_job(spark):
    weights, jobs = jobs_of(spark, "steps", lambda: linear.gradient_logistic(in_many_partitions(spark), 3, steps=10))
    assert np.allclose(weights, 0) and len(jobs) < 20


def test_wide_rows_become_dense_in_bounded_runs():
    """Made-up rows: some empty, one longer than a run, and each with features of its own."""
    lengths = np.array([0, 3, 0, 40, *[2] * 700, 0])
    first = np.append(0, np.cumsum(lengths))
    idx, val = np.arange(first[-1]) * 1000, np.arange(first[-1]) + 1.0
    runs = list(md._dense_runs(idx, val, first, most=30, rows=256))
    assert [r[0] for r in runs[1:]] == [r[1] for r in runs[:-1]] and (runs[0][0], runs[-1][1]) == (0, len(lengths))
    assert max(x.size for *_, x in runs) <= 30 * 30 + 40
    for low, high, used, x in runs:
        rows, columns = np.nonzero(x)
        assert (np.bincount(rows, minlength=high - low) == lengths[low:high]).all()
        assert (used[columns] == idx[first[low]:first[high]]).all() and (x[rows, columns] == val[first[low]:first[high]]).all()
