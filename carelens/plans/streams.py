"""Streaming jobs: patient rows replayed in ascending id, 1000 per micro-batch."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import event_kind
from carelens.operators import clinical_features as cf
from carelens.operators import clustering as cl
from carelens.plans.clustering import _records, projected
from carelens.plans.common import event_tables
from carelens.plans.models import labelled_samples
from carelens.session import scratch_dir
from carelens.streaming.learners import BATCHES_A_JOB, centre_history, final_centres, run_online_logistic, run_streaming_kmeans
from carelens.streaming.replay import BATCH, read_batches, stage_ordered_batches

BATCH_SIZE = 1000
#: Where the centres of care profiles start, the same in every coordinate.
PROFILE_STARTS = (0.0, 1.0, -1.0)
PROFILE_HALF_LIFE = 300


def streaming_kmeans(spark: SparkSession, data_dir: str, k: int = 3, decay: float = 1.0,
                     batch_size: int = BATCH_SIZE, out_dir: str | None = None) -> DataFrame:
    """Update k-means centres batch by batch over projected clinical features, then assign everyone."""
    out = out_dir or scratch_dir(spark, "streaming-kmeans")
    points = projected(spark, cf.feature_tuples(*_records(spark, data_dir)), out, "all")
    stage_ordered_batches(points, "patient_id", batch_size, f"{out}/input", BATCHES_A_JOB)
    schema = points.schema
    run_streaming_kmeans(spark, f"{out}/input", f"{out}/state", schema, k, decay, together=BATCHES_A_JOB)
    return cl.assign(points, final_centres(spark, f"{out}/state"))


def online_logistic_stream(spark: SparkSession, data_dir: str, eta: float = 0.01, mu: float = 0.0,
                           batch_size: int = BATCH_SIZE, out_dir: str | None = None) -> DataFrame:
    """Score arriving labelled vectors with the current weights, then learn one step from the batch."""
    samples, size, out = labelled_samples(spark, data_dir, out_dir)
    rows = samples.select("patient_id", "label", "features")
    stage_ordered_batches(rows, "patient_id", batch_size, f"{out}/input", BATCHES_A_JOB)
    run_online_logistic(spark, f"{out}/input", f"{out}/state", rows.schema, size, eta, mu, together=BATCHES_A_JOB)
    return spark.read.parquet(f"{out}/state/scores/*").select("patient_id", "label", "probability")


def yearly_profiles(events: DataFrame) -> DataFrame:
    """One point per patient and calendar year with diagnoses, drugs or labs: the log of one plus each count."""
    kind = event_kind("event_id")
    daily = events.where(kind.isNotNull()).groupBy("patient_id", F.year("event_date").alias("year"), kind.alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    counts = [F.log1p(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).cast("double")) for k in ("DIAG", "DRUG", "LAB")]
    return daily.groupBy("year", "patient_id").agg(F.array(*counts).alias("profile"))


def care_profile_drift(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE, out_dir: str | None = None,
                       half_life: float = PROFILE_HALF_LIFE) -> DataFrame:
    """How groups of patients with similar care intensity shift over the years.

    Yearly profiles stream in by year. Old ones lose half their weight with every ``half_life`` points, and a group that dies
    out is replaced by half of the largest. One row per batch and group, as it was after the batch. A run on the
    same ``out_dir`` resumes behind the last finished batch.
    """
    out = out_dir or scratch_dir(spark, "care-profiles")
    events, _ = event_tables(spark, data_dir)
    yearly_profiles(events).write.mode("overwrite").parquet(f"{out}/profiles")
    points = spark.read.parquet(f"{out}/profiles")
    batches = stage_ordered_batches(points, ["year", "patient_id"], batch_size, f"{out}/input", BATCHES_A_JOB)
    columns = [F.col("v")[i].alias(name) for i, name in enumerate(("diagnoses", "drugs", "labs"))]
    if not batches:
        return spark.createDataFrame([], "batch int, cluster int, last_year int, points long, weight double, diagnoses double, drugs double, labs double")
    run_streaming_kmeans(spark, f"{out}/input", f"{out}/state", points.schema, vec_col="profile", initial=np.outer(PROFILE_STARTS, np.ones(3)),
                         half_life=half_life, replace_dying=True, together=BATCHES_A_JOB)
    last = read_batches(spark, f"{out}/input", points.schema).groupBy(F.col(BATCH).cast("int").alias("batch")).agg(F.max("year").alias("last_year"))
    return centre_history(spark, f"{out}/state").join(last, "batch").select(
        "batch", F.col("i").alias("cluster"), "last_year", "points", F.col("w").alias("weight"), *columns)
