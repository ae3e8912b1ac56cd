"""Visit-sequence jobs over admissions, admission diagnoses and stay outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import sequences as sq
from carelens.operators.models import batch_score
from carelens.operators.sequence_network import VisitNetwork, train_network
from carelens.session import scratch_dir
from carelens.sources.artifacts import load_network, save_network
from carelens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "admission_dx"),
            read_table(spark, data_dir, "stay_outcomes"))


def _stages(spark: SparkSession, data_dir: str) -> dict:
    adm, dx, outcomes = _inputs(spark, data_dir)
    cats = sq.rollup_icd9(dx)
    codemap = sq.build_codemap(cats, outcomes)
    visits = sq.daily_visits(cats, adm, codemap)
    return {"categories": cats, "codemap": codemap, "visits": visits,
            "sequences": sq.visit_sequences(visits, outcomes)}


def icd9_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission diagnosis codes cut to their ICD-9 category."""
    return sq.rollup_icd9(read_table(spark, data_dir, "admission_dx"))


def visit_codemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories of training subjects in byte order numbered from 0."""
    return _stages(spark, data_dir)["codemap"]


def daily_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known category ids of each patient grouped per UTC admission day."""
    return _stages(spark, data_dir)["visits"]


def visit_sequence_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-patient visit sequences with labels; writes the code map and one dataset folder per split."""
    stages = _stages(spark, data_dir)
    out = out_dir or scratch_dir(spark, "visit-sequences")
    stages["codemap"].write.mode("overwrite").parquet(f"{out}/codemap")
    codemap = spark.read.parquet(f"{out}/codemap")
    adm, dx, outcomes = _inputs(spark, data_dir)
    seqs = sq.visit_sequences(sq.daily_visits(sq.rollup_icd9(dx), adm, codemap), outcomes)
    seqs.write.mode("overwrite").partitionBy("split").parquet(f"{out}/datasets")
    return spark.read.parquet(f"{out}/datasets").select("split", "patient_id", "label", "visits")


def multi_hot_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's visits as a visits x categories 0/1 matrix."""
    stages = _stages(spark, data_dir)
    width = stages["codemap"].agg(F.count(F.lit(1))).first()[0]
    return sq.multi_hot(stages["sequences"], int(width))


def padded_visit_batches(spark: SparkSession, data_dir: str, batch_size: int = sq.BATCH_SIZE) -> DataFrame:
    """Batches of 64 sequences per split, longest first, padded to the batch's longest."""
    return sq.padded_batches(visit_sequence_dataset(spark, data_dir), batch_size)


def diagnosis_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis categories that occur in the same patients, and how much more often than chance."""
    _, dx, _ = _inputs(spark, data_dir)
    return sq.comorbidity(sq.rollup_icd9(dx))


def train_visit_network(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train the recurrent network on the visit sequences and return these, with repeated codes collapsed.

    Writes the sequences, the model that did best on the validation patients (``model``), and loss and accuracy
    after every pass (``learning_curve``).
    """
    sequences = visit_sequence_dataset(spark, data_dir, out_dir)
    sequences = sequences.withColumn("visits", F.transform("visits", F.array_distinct))
    network = VisitNetwork(spark.read.parquet(f"{out_dir}/codemap").count())
    weights, curve = train_network(sequences, network)
    save_network(spark, network, weights, f"{out_dir}/model")
    spark.createDataFrame(curve, "pass int, split string, loss double, accuracy double, is_best boolean") \
        .write.mode("overwrite").parquet(f"{out_dir}/learning_curve")
    return sequences


def score_visit_sequences(spark: SparkSession, sequences: DataFrame, model_path: str) -> DataFrame:
    """Class probabilities of visit sequences by a saved network: patient_id, probabilities, prediction."""
    network, weights = load_network(spark, model_path)
    shared = spark.sparkContext.broadcast(weights)
    return batch_score(sequences, lambda x: network.score(shared.value, x), "visits", "patient_id")


def visit_sequence_risk_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mortality probabilities of validation and test patients by a recurrent network over their visits.

    The best model by validation accuracy is saved and loaded again for scoring. Test patients are also written as
    CSV (``submission``).
    """
    out = out_dir or scratch_dir(spark, "visit-risk")
    asked = train_visit_network(spark, data_dir, out).where(F.col("split").isin("validation", "test"))
    scored = score_visit_sequences(spark, asked, f"{out}/model").select("patient_id", F.col("probabilities")[1].alias("probability"))
    asked.select("patient_id", "split").join(scored, "patient_id").write.mode("overwrite").parquet(f"{out}/scores")
    scores = spark.read.parquet(f"{out}/scores")
    scores.where(F.col("split") == "test").orderBy("patient_id").select(F.col("patient_id").alias("SUBJECT_ID"), F.col("probability").alias("MORTALITY")) \
        .write.mode("overwrite").option("header", True).csv(f"{out}/submission")
    return scores
