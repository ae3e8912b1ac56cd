"""Laws that every model job keeps, on the smallest tables and on the odd ones."""

import hashlib

import pytest
from pyspark.sql import functions as F

from carelens.plans import clustering, models, mortality, phenotyping, signals, visits


@pytest.fixture(scope="module")
def test_patients(spark, small_dir):
    rows = mortality.train_test_split(spark, small_dir).where("split = 'test'").collect()
    return {r["patient_id"]: r["label"] for r in rows}


@pytest.mark.parametrize("job", [models.logistic_predictions, models.svm_predictions, models.tree_predictions,
                                 models.svd_logistic_predictions, models.risk_score_submission, models.ensemble_scores])
def test_every_held_out_patient_once(spark, small_dir, test_patients, job):
    rows = job(spark, small_dir).collect()
    assert sorted(r["patient_id"] for r in rows) == sorted(test_patients)
    for r in rows:
        assert 0 <= (r["probability"] if "probability" in r else r["prediction"]) <= 1


def test_models_beat_the_majority_on_training_patients(spark, small_dir):
    labels = [r["label"] for r in mortality.train_test_split(spark, small_dir).where("split = 'train'").collect()]
    share = max(labels.count(0), labels.count(1)) / len(labels)
    rows = {(r["model"], r["split"]): r for r in models.mortality_model_comparison(spark, small_dir).collect()}
    assert len(rows) == 6
    assert all(rows[m, "train"]["accuracy"] >= share for m in ("logistic", "svm", "tree"))


@pytest.mark.parametrize("job", [models.kfold_cv_metrics, models.shuffle_cv_metrics])
def test_cross_validation_does_better_than_a_coin(spark, small_dir, job):
    row = job(spark, small_dir).first()
    assert 0.5 < row["accuracy"] <= 1 and 0.4 < row["auc"] <= 1


@pytest.mark.parametrize("job", [clustering.kmeans_assignments, clustering.gmm_assignments])
def test_every_patient_has_a_cluster(spark, small_dir, job):
    rows = job(spark, small_dir).collect()
    patients = clustering.clinical_feature_tuples(spark, small_dir).select("patient_id").distinct().count()
    assert len({r["patient_id"] for r in rows}) == len(rows) == patients
    assert {r["cluster"] for r in rows} <= {0, 1, 2} and len({r["cluster"] for r in rows}) > 1


def test_cluster_purity_lies_between_the_largest_class_and_one(spark, small_dir):
    rows = clustering.phenotype_cluster_evaluation(spark, small_dir, ks=(2, 3)).collect()
    classes = [r["phenotype"] for r in phenotyping.t2dm_phenotype(spark, small_dir).collect()]
    assert len(rows) == 10 and len({(r["feature_set"], r["algorithm"], r["k"]) for r in rows}) == 10
    largest = max(map(classes.count, set(classes))) / len(classes)
    assert all(largest - 1e-9 <= r["purity"] <= 1 for r in rows if r["feature_set"] == "all")
    assert all(1 / 3 <= r["purity"] <= 1 for r in rows)


def test_learning_curve_goes_on_from_the_last_weights(spark, small_dir, monkeypatch):
    spent, fit = [], signals.md.fit_mlp

    def counted(*args, max_iter, **rest):
        spent.append(max_iter)
        return fit(*args, max_iter=max_iter, **rest)

    monkeypatch.setattr(signals.md, "fit_mlp", counted)
    rows = signals.best_model_selection(spark, small_dir).collect()
    assert sum(spent) == 100 and len(rows) == 14
    loss = [r["loss"] for r in sorted(rows) if r["split"] == "train"]
    assert loss == sorted(loss, reverse=True)
    validation = sorted((-r["accuracy"], r["step"]) for r in rows if r["split"] == "validation")
    assert {r["step"] for r in rows if r["is_best"]} == {validation[0][1]}


def test_signal_jobs_take_missing_samples(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/signals.parquet")
    assert table.where(F.col("x1").isNull()).count() > 0
    scored = signals.batch_model_scoring(spark, odd_dir).collect()
    patients = visits.visit_sequence_dataset(spark, odd_dir).count()
    assert [sum(r["input"] == kind for r in scored) for kind in ("signal", "visits")] == [table.count(), patients]
    assert all(abs(sum(r["probabilities"]) - 1) < 1e-6 for r in scored)
    matrix = signals.seizure_signal_classifier(spark, odd_dir).collect()
    assert len(matrix) == 25


def test_survival_by_hand(spark, small_dir):
    rows = phenotyping.phenotype_survival(spark, small_dir).orderBy("phenotype", "day").collect()
    last = {}
    for r in rows:
        before = last.get(r["phenotype"], 1.0)
        assert abs(r["survival"] - before * (1 - r["deaths"] / r["at_risk"])) < 1e-9
        last[r["phenotype"]] = r["survival"]
    assert rows


def test_hold_outs_take_the_smallest_draws_and_leave_rows_where_they_lie(spark):
    """Made-up patient ids."""
    ids = [7 * i + 3 for i in range(50)]
    patients = spark.createDataFrame([(i,) for i in ids], "patient_id long")
    drawn = {i: int(hashlib.md5(f"5:2:{i}".encode()).hexdigest()[:8], 16) for i in ids}
    for held_n in (0, 1, 10, 50):
        held = patients.where(models.held_out(patients, held_n, 5, 2))
        assert {r[0] for r in held.collect()} == set(sorted(ids, key=lambda i: (drawn[i], i))[:held_n])
        assert "Exchange" not in held._jdf.queryExecution().executedPlan().toString()
