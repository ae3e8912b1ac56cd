"""Evaluation operators against brute force, with ties and one-class edge cases."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import itertools
import math

import numpy as np
import pytest

from carelens.operators import clustering as cl
from carelens.operators import evaluation as ev

SCORED = "patient_id long, label int, probability double, prediction int"


def scored(spark, n=200, seed=1):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, 2, n)
    p = np.round(np.clip(0.3 * y + rng.random(n) * 0.7, 0, 1), 1)  # rounding makes many ties
    rows = [(i, int(y[i]), float(p[i]), int(p[i] > 0.5)) for i in range(n)]
    return spark.createDataFrame(rows, SCORED), y, p


def test_metrics_brute_force(spark):
    df, y, p = scored(spark)
    pred = (p > 0.5).astype(int)
    tp = int(((y == 1) & (pred == 1)).sum()); fp = int(((y == 0) & (pred == 1)).sum())
    tn = int(((y == 0) & (pred == 0)).sum()); fn = int(((y == 1) & (pred == 0)).sum())
    prec, rec = tp / (tp + fp), tp / (tp + fn)
    r = ev.classification_metrics(df).first()
    assert r["accuracy"] == pytest.approx((tp + tn) / len(y))
    assert r["auc"] == pytest.approx((rec + tn / (tn + fp)) / 2)
    assert r["f1"] == pytest.approx(2 * prec * rec / (prec + rec))


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(1, 0, 0.1, 0), (2, 0, 0.2, 0)], SCORED)
    r = ev.classification_metrics(df).first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 1.0)


def test_roc_and_auc_brute_force(spark):
    df, y, p = scored(spark)
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in ev.roc_curve(df).collect()}
    P, N = (y == 1).sum(), (y == 0).sum()
    for t in sorted(set(p)):
        assert pts[t] == pytest.approx((((p >= t) & (y == 0)).sum() / N, ((p >= t) & (y == 1)).sum() / P))
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0
               for a, b in itertools.product(p[y == 1], p[y == 0]))
    assert ev.roc_auc(df).first()["auc"] == pytest.approx(wins / (P * N))


def test_roc_one_class_gives_nothing(spark):
    df = spark.createDataFrame([(1, 1, 0.3, 0), (2, 1, 0.9, 1)], SCORED)
    assert ev.roc_curve(df).count() == 0
    assert ev.roc_auc(df).first()["auc"] is None


def test_confusion_matrix_full_grid(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label int, prediction int")
    cells = {(r["label"], r["prediction"]): (r["n"], r["share"]) for r in ev.confusion_matrix(df, 3).collect()}
    assert len(cells) == 9
    assert cells[(0, 0)] == (1, 0.5) and cells[(1, 1)] == (2, 1.0) and cells[(2, 2)] == (0, 0.0)


def test_loss_and_accuracy(spark):
    df = spark.createDataFrame([(0, [0.6, 0.4]), (1, [0.7, 0.3])], "label int, probabilities array<double>")
    r = ev.loss_and_accuracy(df).first()
    assert r["loss"] == pytest.approx((-math.log(0.6) - math.log(0.3)) / 2)
    assert r["accuracy"] == pytest.approx(50.0)


@pytest.mark.parametrize("cells,expected", [
    ([(0, 1, 0), (1, 1, 1), (5, 1, 2), (1, 2, 0), (4, 2, 1), (1, 2, 2), (3, 3, 0), (0, 3, 1), (2, 3, 2)], 12 / 17),
    ([(0, 1, 0), (53, 1, 1), (10, 1, 2), (0, 2, 0), (1, 2, 1), (60, 2, 2), (0, 3, 0), (16, 3, 1), (0, 3, 2)], 129 / 140),
])
def test_purity_examples(spark, cells, expected):
    rows = [(cluster, klass) for n, cluster, klass in cells for _ in range(n)]
    df = spark.createDataFrame(rows, "cluster int, class int")
    assert cl.purity(df).first()["purity"] == pytest.approx(expected)
    dist = cl.cluster_distribution(df).collect()
    per_class = {}
    for r in dist:
        per_class[r["class"]] = per_class.get(r["class"], 0) + r["pct"]
    assert all(v == pytest.approx(100.0) for v in per_class.values())


def test_contiguous_folds(spark):
    from carelens.functions.ordering import global_index
    df = spark.range(100, 113).withColumnRenamed("id", "patient_id")
    folds = ev.contiguous_folds(global_index(df, ["patient_id"], "pos"), 13, 5)
    sizes = [r["count"] for r in folds.groupBy("fold").count().orderBy("fold").collect()]
    assert sizes == [3, 3, 3, 2, 2]
    first = [r["patient_id"] for r in folds.where("fold = 0").orderBy("patient_id").collect()]
    assert first == [100, 101, 102]
