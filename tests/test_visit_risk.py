"""Risk scores from visit sequences: the saved model, its learning curve and the laws of the scores."""

from pyspark.sql import functions as F

from carelens.plans.visits import score_visit_sequences, visit_sequence_risk_scores


def test_scores_come_from_the_saved_best_model(spark, tables_root, tmp_path):
    out = str(tmp_path / "risk")
    scores = {r.patient_id: r for r in visit_sequence_risk_scores(spark, f"{tables_root}/sf0.01", out).collect()}
    sequences = spark.read.parquet(f"{out}/datasets").withColumn("visits", F.transform("visits", F.array_distinct))
    rows = {r.patient_id: r for r in sequences.collect()}
    assert set(scores) == {i for i, r in rows.items() if r.split != "train"}
    assert all(0 <= r.probability <= 1 and r.split == rows[i].split for i, r in scores.items())

    few = sequences.where("patient_id % 7 = 0 and split <> 'train'").repartition(5)
    again = {r.patient_id: r.probabilities[1] for r in score_visit_sequences(spark, few, f"{out}/model").collect()}
    assert again and all(scores[i].probability == p for i, p in again.items())  # whatever else is scored with them

    curve = spark.read.parquet(f"{out}/learning_curve").collect()
    best = [r for r in curve if r.is_best and r.split == "validation"]
    known = [(rows[i].label, r.probability) for i, r in scores.items() if r.split == "validation"]
    right = sum((p > 0.5) == (y == 1) for y, p in known) / len(known)
    assert len(curve) == 20 and len(best) == 1 and abs(best[0].accuracy - 100 * right) < 1e-9
    share = sum(y for y, _ in known) / len(known)
    assert right >= max(share, 1 - share) - 0.05

    written = spark.read.option("header", True).csv(f"{out}/submission").collect()
    assert {(int(r.SUBJECT_ID), float(r.MORTALITY)) for r in written} == {(i, r.probability) for i, r in scores.items() if r.split == "test"}
