"""Mortality model jobs: gradient-step logistic models, bagged ensembles, MLlib classifiers,
projections and cross-validation over the labelled feature vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import draw
from carelens.functions.ordering import global_index, spread_for_iteration
from carelens.operators import evaluation as ev
from carelens.operators import features as fx
from carelens.operators import linear
from carelens.operators import models as md
from carelens.plans.common import event_tables, run_concurrently
from carelens.plans.mortality import build_mortality_features
from carelens.session import scratch_dir
from carelens.sources.artifacts import load_feature_artifacts, load_model, save_feature_artifacts, save_model

ETA = 0.01
MU = 0.0
STEPS = 20
N_MODELS = 5
BAG_RATIO = 0.4
SVD_COMPONENTS = 175
CV_SEED = 545510477
#: Patients whose index date lies before this day train the prospective model; later ones are scored.
FIRST_SCORED_DAY = "2010-01-01"


def labelled_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, int, str]:
    """Written (patient_id, label, split, features) vectors of every featured patient, and the width."""
    out = out_dir or scratch_dir(spark, "samples")
    stages = build_mortality_features(spark, data_dir, out, svmlight=False)
    size = stages["vocabulary"].count()
    vectors = stages["vectors"].withColumn("split", fx.split_column())
    vectors.write.mode("overwrite").parquet(f"{out}/samples")
    return spark.read.parquet(f"{out}/samples"), int(size), out


def _train_test(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    return samples.where(F.col("split") == "train"), samples.where(F.col("split") == "test")


def _single(df: DataFrame) -> DataFrame:
    return linear.single_model(df, 1)


def gradient_logistic_weights(spark: SparkSession, data_dir: str, eta: float = ETA, mu: float = MU,
                              steps: int = STEPS) -> DataFrame:
    """Weights after ``steps`` full-batch gradient steps on training patients, one row per vocabulary idx."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, _ = _train_test(samples)
    w = linear.gradient_logistic(_single(train), size, eta, mu, steps, [1])
    return linear.weights_table(spark, w, [1]).select("idx", "weight")


def linear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test patients scored with the gradient-step weights: sigmoid(w.x), prediction when > 0.5."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, test = _train_test(samples)
    w = linear.gradient_logistic(_single(train), size, ETA, MU, STEPS, [1])
    return linear.score_linear(_single(test), w, [1]).select("patient_id", "probability", "prediction")


def bagging_samples(spark: SparkSession, data_dir: str, n_models: int = N_MODELS, ratio: float = BAG_RATIO,
                    seed: int = fx.SPLIT_SEED) -> DataFrame:
    """Bag memberships (model_id, patient_id) drawn from training patients."""
    samples, _, _ = labelled_samples(spark, data_dir)
    train, _ = _train_test(samples)
    return linear.bagging_samples(train, n_models, ratio, seed).select(F.col("model_id").cast("int"), "patient_id")


def _ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    samples, size, out = labelled_samples(spark, data_dir, out_dir)
    train, test = _train_test(samples)
    model_ids = list(range(1, N_MODELS + 1))
    bags = linear.bagging_samples(train, N_MODELS, BAG_RATIO, fx.SPLIT_SEED)
    w = linear.gradient_logistic(bags, size, ETA, MU, STEPS, model_ids)
    return samples, train, test, w, model_ids, out


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gradient-step logistic weight vector per bag, as (model_id, idx, weight)."""
    _, _, _, w, ids, _ = _ensemble(spark, data_dir)
    return linear.weights_table(spark, w, ids)


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out patients scored by the mean probability of the bagged models."""
    _, _, test, w, ids, _ = _ensemble(spark, data_dir)
    return linear.ensemble_scores(test, w, ids)


def ensemble_mortality_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split, train five bagged gradient-step models and score held-out patients by mean probability.

    Writes the split, the weights table and the ensemble's test ROC AUC.
    """
    samples, _, test, w, ids, out = _ensemble(spark, data_dir, out_dir)
    samples.select("patient_id", "label", "split").write.mode("overwrite").parquet(f"{out}/split")
    linear.weights_table(spark, w, ids).write.mode("overwrite").parquet(f"{out}/weights")
    scores = linear.ensemble_scores(test, w, ids).join(test.select("patient_id", "label"), "patient_id")
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    ev.roc_auc(scores).write.mode("overwrite").parquet(f"{out}/test_auc")
    return scores.select("patient_id", "label", "probability")


# --- MLlib classifiers -----------------------------------------------------------------------

def _vectors(samples: DataFrame, size: int) -> DataFrame:
    return md.to_ml_vectors(samples, size)


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities and predictions of L2 logistic regression (C = 1)."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, test = _train_test(_vectors(samples, size))
    model = md.fit_logistic(train)
    scored = md.predict_binary(model, test)
    return scored.select("patient_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a linear SVM fitted on training patients."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, test = _train_test(samples)
    return md.fit_svm(train, size).transform(test).select("patient_id", F.col("prediction").cast("int"))


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 decision tree fitted on training patients."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, test = _train_test(_vectors(samples, size))
    return md.predict_binary(md.fit_tree(train), test).select("patient_id", "prediction")


def _grouped_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """classification_metrics per group in one aggregate."""
    y, p = F.col("label"), F.col("prediction")
    counts = scored.groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).cast("double").alias("tp"), F.count_if((y == 0) & (p == 1)).cast("double").alias("fp"),
        F.count_if((y == 0) & (p == 0)).cast("double").alias("tn"), F.count_if((y == 1) & (p == 0)).cast("double").alias("fn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return counts.select(*keys, ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
                         ((rec + ratio(tn, tn + fp)) / 2).alias("auc"), prec.alias("precision"), rec.alias("recall"),
                         ratio(2 * prec * rec, prec + rec).alias("f1"))


def mortality_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic, linear SVM and depth-5 tree: hard-label metrics on training and validation patients."""
    samples, size, _ = labelled_samples(spark, data_dir)
    vec = _vectors(samples, size).withColumn(
        "eval_split", F.when(F.col("split") == "test", F.lit("validation")).otherwise(F.lit("train")))
    train = vec.where(F.col("eval_split") == "train")
    names = ["logistic", "svm", "tree"]
    models = run_concurrently([lambda: md.fit_logistic(train), lambda: md.fit_svm(train, size),
                               lambda: md.fit_tree(train)])
    scored = None
    for name, model in zip(names, models):
        pred = model.transform(vec).select(F.lit(name).alias("model"), F.col("eval_split").alias("split"), "label",
                                           F.col("prediction").cast("int").alias("prediction"))
        scored = pred if scored is None else scored.unionByName(pred)
    return _grouped_metrics(scored, ["model", "split"])


# --- projections -----------------------------------------------------------------------------

def svd_projection(spark: SparkSession, data_dir: str, k: int = SVD_COMPONENTS) -> DataFrame:
    """Uncentred projection of every patient's vector on the top-k right singular vectors."""
    samples, size, _ = labelled_samples(spark, data_dir)
    comps = md.svd_components(samples, size, k)
    return md.project(samples, comps)


def _svd_logistic(train: DataFrame, score: DataFrame, size: int, k: int = SVD_COMPONENTS) -> DataFrame:
    comps = md.svd_components(train, size, k)
    labels = train.select("patient_id", "label")
    path = scratch_dir(train.sparkSession, "projected")
    md.dense_vectors(md.project(train, comps).join(labels, "patient_id")).write.parquet(path)
    proj_train = train.sparkSession.read.parquet(path)
    model = md.fit_logistic(proj_train, max_iter=200, tol=1e-6)
    proj = md.dense_vectors(md.project(score, comps))
    return md.predict_binary(model, proj).select("patient_id", "probability")


def svd_logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out probabilities of logistic regression on a 175-component projection fitted on training rows."""
    samples, size, _ = labelled_samples(spark, data_dir)
    train, test = _train_test(samples)
    return _svd_logistic(train, test, size)


def risk_score_submission(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mortality probabilities for held-out patients from a projected logistic model fitted on training
    patients only (vocabulary, maxima, projection and weights); writes patient_id,probability as CSV."""
    events, mortality = event_tables(spark, data_dir)
    out = out_dir or scratch_dir(spark, "risk-scores")
    fx.windowed_counts(events, mortality).withColumn("split", fx.split_column()) \
        .write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    train_counts = counts.where(F.col("split") == "train")
    fx.build_vocabulary(train_counts).write.mode("overwrite").parquet(f"{out}/vocabulary")
    vocab = spark.read.parquet(f"{out}/vocabulary")
    size = vocab.count()
    maxima = fx.feature_maxima(fx.encode(train_counts, vocab))
    scaled = fx.labelled_features(fx.max_scale(fx.encode(counts, vocab), maxima), mortality) \
        .withColumn("split", fx.split_column())
    vectors = fx.sparse_vectors(scaled, size, extra_cols=("label", "split"))
    vectors.write.mode("overwrite").parquet(f"{out}/samples")
    samples = spark.read.parquet(f"{out}/samples")
    train, test = _train_test(samples)
    scores = _svd_logistic(train, test, size)
    scores.write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    scores.orderBy("patient_id").write.mode("overwrite").option("header", True).csv(f"{out}/submission")
    return scores


# --- train now, score later ---------------------------------------------------------------------

def _counted_patients(spark: SparkSession, data_dir: str, condition: str) -> tuple[DataFrame, DataFrame]:
    """Index dates with labels, and windowed counts, of the patients whose index date meets a condition."""
    events, mortality = event_tables(spark, data_dir)
    path = scratch_dir(spark, "prediction-dates")
    fx.prediction_dates(events, mortality).where(condition).write.parquet(path)
    dates = spark.read.parquet(path)
    return dates, fx.count_aggregate(fx.windowed_rows(events, dates.select("patient_id", "index_date")))


def train_risk_model(spark: SparkSession, data_dir: str, model_dir: str, before: str = FIRST_SCORED_DAY) -> None:
    """Fit the mortality model on patients whose index date lies before a day, and save all that scoring needs:
    the vocabulary, the largest count per code and the fitted model. Without such patients there is no model."""
    dates, counts = _counted_patients(spark, data_dir, f"index_date < date '{before}'")
    counts.write.mode("overwrite").parquet(f"{model_dir}/training_counts")
    counts = spark.read.parquet(f"{model_dir}/training_counts")
    vocabulary = fx.build_vocabulary(counts)
    save_feature_artifacts(vocabulary, fx.feature_maxima(fx.encode(counts, vocabulary)), model_dir)
    vocabulary, maxima = load_feature_artifacts(spark, model_dir)
    if size := vocabulary.count():
        samples = fx.sparse_vectors(fx.max_scale(fx.encode(counts, vocabulary), maxima), size).join(dates, "patient_id")
        save_model(md.fit_logistic(_vectors(samples.select("patient_id", "label", "features"), size)), f"{model_dir}/model")


def score_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str, since: str = FIRST_SCORED_DAY) -> DataFrame:
    """Probability of death for patients whose index date is a given day or later, from saved artifacts alone.

    Codes that the vocabulary lacks are dropped; patients without any known code are not scored.
    """
    dates, counts = _counted_patients(spark, data_dir, f"index_date >= date '{since}'")
    vocabulary, maxima = load_feature_artifacts(spark, model_dir)
    size = vocabulary.count()
    if not size:
        return dates.select("patient_id", "index_date", "label", F.lit(0.0).alias("probability")).limit(0)
    samples = fx.sparse_vectors(fx.max_scale(fx.encode(counts, vocabulary), maxima), size)
    scored = md.predict_binary(load_model(spark, f"{model_dir}/model"), _vectors(samples, size))
    return dates.join(scored, "patient_id").select("patient_id", "index_date", "label", "probability")


def prospective_risk_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on past patients and save the model; then score later patients in a run that only loads it."""
    out = out_dir or scratch_dir(spark, "prospective")
    train_risk_model(spark, data_dir, out)
    return score_with_saved_model(spark, data_dir, out)


# --- cross-validation ------------------------------------------------------------------------

def _fit_predict(train: DataFrame, held: DataFrame) -> DataFrame:
    """Labels and predictions of held-out rows; both inputs are parts of rows that lie evenly over the task slots."""
    classes = [r[0] for r in train.select("label").distinct().collect()]
    if len(classes) == 1:
        return held.select("label", F.lit(int(classes[0])).alias("prediction"))
    model = md.fit_logistic(train, spread=False)
    return md.predict_binary(model, held).join(held.select("patient_id", "label"), "patient_id") \
        .select("label", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def _mean_metrics(spark: SparkSession, rows: list) -> DataFrame:
    acc = float(np.mean([r["accuracy"] for r in rows])) if rows else None
    auc = float(np.mean([r["auc"] for r in rows])) if rows else None
    return spark.createDataFrame([(acc, auc)], "accuracy double, auc double")


def kfold_cv_metrics(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean accuracy and hard-label AUC of logistic regression over k contiguous folds by patient id."""
    samples, size, _ = labelled_samples(spark, data_dir)
    n = samples.count()
    numbered = ev.contiguous_folds(global_index(samples, ["patient_id"], "pos"), n, k)
    vec = spread_for_iteration(_vectors(numbered, size))
    def one(fold):
        return lambda: ev.classification_metrics(
            _fit_predict(vec.where(F.col("fold") != fold), vec.where(F.col("fold") == fold))).first()
    try:
        return _mean_metrics(spark, run_concurrently([one(f) for f in range(min(k, n))]))
    finally:
        vec.unpersist()


def held_out(patients: DataFrame, held_n: int, *seeds: int) -> Column:
    """A condition that holds for the ``held_n`` patients with the smallest seeded draws.

    Only draws and ids are put in order, to find the first key that is not held out, so callers filter their rows
    where they lie.
    """
    key = [draw(*seeds, F.col("patient_id")).alias("d"), F.col("patient_id")]
    first = global_index(patients.select(*key), ["d", "patient_id"], "rk").where(F.col("rk") == held_n).first()
    if first is None:
        return F.lit(True)
    return F.struct(*key) < F.struct(F.lit(first["d"]).alias("d"), F.lit(first["patient_id"]).cast("long").alias("patient_id"))


def shuffle_cv_metrics(spark: SparkSession, data_dir: str, repeats: int = 5, test: float = 0.2,
                       seed: int = CV_SEED) -> DataFrame:
    """Mean accuracy and hard-label AUC over repeated seeded hold-outs of ceil(test * n) patients."""
    samples, size, _ = labelled_samples(spark, data_dir)
    n = samples.count()
    held_n = math.ceil(test * n)
    vec = spread_for_iteration(_vectors(samples, size))
    def one(r):
        def run():
            held = held_out(samples, held_n, seed, r)
            return ev.classification_metrics(_fit_predict(vec.where(~held), vec.where(held))).first()
        return run
    try:
        return _mean_metrics(spark, run_concurrently([one(r) for r in range(1, repeats + 1)]))
    finally:
        vec.unpersist()
