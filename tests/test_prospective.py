"""Scoring later patients with a saved model."""

import numpy as np
from pyspark.sql import functions as F

from carelens.operators import models as md
from carelens.plans.models import prospective_risk_scoring, score_with_saved_model, train_risk_model
from carelens.sources.artifacts import load_model, save_model


def optimum(x, y, c=1.0):
    """L2 logistic regression by Newton steps, intercept last and unpenalised."""
    a = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(a.shape[1]), np.diag(np.append(np.ones(x.shape[1]), 0))
    for _ in range(60):
        p = 1 / (1 + np.exp(-a @ w))
        w = w - np.linalg.solve(c * (a.T * (p * (1 - p))) @ a + ridge, c * a.T @ (p - y) + ridge @ w)
    return w


def test_scores_are_those_of_the_optimum_and_of_the_saved_model_alone(spark, small_dir, tmp_path):
    out = str(tmp_path / "risk")
    rows = {r.patient_id: r for r in prospective_risk_scoring(spark, small_dir, out).collect()}
    assert rows and all(str(r.index_date) >= "2010-01-01" for r in rows.values())
    again = score_with_saved_model(spark, small_dir, out).collect()
    assert {r.patient_id: r for r in again} == rows

    counts = spark.read.parquet(f"{out}/training_counts").toPandas()
    maxima = counts.groupby("event_id")["value"].max()
    table = counts.pivot_table(index="patient_id", columns="event_id", values="value", fill_value=0.0)[maxima.index] / maxima
    dead = {r[0] for r in spark.read.parquet(f"{small_dir}/mortality.parquet").select("patient_id").collect()}
    w = optimum(table.to_numpy(), np.array([i in dead for i in table.index], float))
    width = load_model(spark, f"{out}/model")
    assert width.numFeatures == len(maxima)
    assert np.allclose(np.append(width.coefficients.toArray(), width.intercept), w, atol=1e-3)


def test_one_label_is_every_probability(spark, small_dir, tmp_path):
    """Tables of made-up outcomes: nobody is listed as dead, then everybody is."""
    events = spark.read.parquet(f"{small_dir}/event_log.parquet")
    ids = events.select("patient_id").distinct()
    for label, listed in ((0, ids.limit(0)), (1, ids)):
        folder = str(tmp_path / f"all-{label}")
        events.write.parquet(f"{folder}/event_log.parquet")
        last = events.groupBy("patient_id").agg(F.date_add(F.max("event_date"), 30).alias("death_date"))
        last.join(listed, "patient_id").withColumn("label", F.lit(1)).write.parquet(f"{folder}/mortality.parquet")
        scored = prospective_risk_scoring(spark, folder).select("probability", "label").distinct().collect()
        assert [tuple(r) for r in scored] == [(float(label), label)]


def test_without_past_patients_nobody_is_scored(spark, small_dir, tmp_path):
    train_risk_model(spark, small_dir, str(tmp_path / "m"), before="1900-01-01")
    assert score_with_saved_model(spark, small_dir, str(tmp_path / "m"), since="1900-01-01").count() == 0


def test_other_kinds_of_model_load_too(spark, tmp_path):
    """Made-up samples: the second feature decides."""
    rng = np.random.default_rng(8)
    data = [(i, int(b > 0.5), [(0, float(a)), (1, float(b))]) for i, (a, b) in enumerate(rng.random((80, 2)))]
    vectors = md.to_ml_vectors(spark.createDataFrame(data, "patient_id long, label int, features array<struct<idx:int,value:double>>"), 2)
    for number, model in enumerate((md.fit_tree(vectors), md.fit_mlp(vectors, [2, 3, 2], max_iter=20))):
        save_model(model, str(tmp_path / str(number)))
        scores = [m.transform(vectors).select("patient_id", "probability").collect() for m in (model, load_model(spark, str(tmp_path / str(number))))]
        assert sorted(scores[0]) == sorted(scores[1])
