"""Seizure-signal jobs: standardised arrays, a 178-64-16-5 perceptron, held-out evaluation."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import draw
from carelens.operators import evaluation as ev
from carelens.operators import models as md
from carelens.plans.visits import score_visit_sequences, train_visit_network
from carelens.session import scratch_dir
from carelens.sources.signals import load_signals
from carelens.sources.tables import read_table

LAYERS = [178, 64, 16, 5]
HOLDOUT_SEED = 6250
HOLDOUT_SHARE = 0.2
CURVE_STEPS = (1, 2, 5, 10, 20, 50, 100)


def signal_load(spark: SparkSession, data_dir: str, layout: str = "flat") -> DataFrame:
    """Signals packed into standardised arrays with zero-based labels."""
    return load_signals(read_table(spark, data_dir, "signals"), layout)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    sig = signal_load(spark, data_dir)
    return (sig.withColumn("vec", array_to_vector("signal"))
            .withColumn("held_out", draw(HOLDOUT_SEED, F.col("signal_id")) < HOLDOUT_SHARE))


def _fit(data: DataFrame, max_iter: int = 100, start=None):
    return md.fit_mlp(data.where(~F.col("held_out")), LAYERS, seed=HOLDOUT_SEED, max_iter=max_iter, start=start)


def _predict(model, rows: DataFrame) -> DataFrame:
    probs = vector_to_array("probability")
    out = model.transform(rows).select("signal_id", "label", probs.alias("probabilities"))
    return out.withColumn("prediction", (F.array_position("probabilities", F.array_max("probabilities")) - 1).cast("int"))


def signal_mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out signals with five class probabilities and the arg-max class."""
    data = _split(spark, data_dir)
    return _predict(_fit(data), data.where(F.col("held_out"))).select("signal_id", "probabilities", "prediction")


def seizure_signal_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the perceptron, write the model and held-out predictions, return the normalised confusion matrix."""
    out = out_dir or scratch_dir(spark, "seizure")
    data = _split(spark, data_dir)
    model = _fit(data)
    model.write().overwrite().save(f"{out}/model")
    _predict(model, data.where(F.col("held_out"))).write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    return ev.confusion_matrix(pred, LAYERS[-1])


def batch_model_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the trained signal network to every signal and the visit network to every visit sequence.

    Both run batch by batch inside the tasks. ``input`` says what ``id`` names: a 'signal' or a patient's 'visits'.
    """
    out = out_dir or scratch_dir(spark, "batch-scores")
    data = _split(spark, data_dir)
    model = _fit(data)
    params = md.mlp_layers(np.asarray(model.weights.toArray()), LAYERS)
    signals = md.batch_score(data, lambda x: md.mlp_forward(params, x), "signal", "signal_id")
    patients = score_visit_sequences(spark, train_visit_network(spark, data_dir, out), f"{out}/model")
    return (signals.select(F.lit("signal").alias("input"), F.col("signal_id").alias("id"), "probabilities", "prediction")
            .unionByName(patients.select(F.lit("visits").alias("input"), F.col("patient_id").alias("id"), "probabilities", "prediction")))


def best_model_selection(spark: SparkSession, data_dir: str, steps: tuple[int, ...] = CURVE_STEPS) -> DataFrame:
    """Learning curve of loss and accuracy at some steps of one training run, which goes on from the last
    weights; the earliest step with the best validation accuracy is marked."""
    data = _split(spark, data_dir)
    out = scratch_dir(spark, "learning-curve")
    data.write.mode("overwrite").parquet(f"{out}/data")
    data = spark.read.parquet(f"{out}/data")
    rows, done, weights = [], 0, None
    for step in steps:
        model = _fit(data, step - done, weights)
        done, weights = step, model.weights
        pred = _predict(model, data).join(data.select("signal_id", "held_out"), "signal_id")
        for split, cond in (("train", ~F.col("held_out")), ("validation", F.col("held_out"))):
            m = ev.loss_and_accuracy(pred.where(cond), eps=1e-15).first()
            rows.append((step, split, float(m["loss"]), float(m["accuracy"])))
    val = [(r[3], -r[0]) for r in rows if r[1] == "validation"]
    best_step = -max(val)[1] if val else None
    return spark.createDataFrame(
        [(s, sp, lo, ac, s == best_step) for s, sp, lo, ac in rows],
        "step int, split string, loss double, accuracy double, is_best boolean")
