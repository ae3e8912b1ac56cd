"""One patient with most of the event log must not bring all their rows to one task."""

# The events are made up for these tests.

import pytest
from pyspark.sql import functions as F

from carelens.operators import cohorts
from carelens.operators import features as fx
from carelens.session import scratch_dir

SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
HOT = 60_000


@pytest.fixture
def log(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    days = F.date_add(F.lit("2010-01-01").cast("date"), (F.col("id") % 50).cast("int"))
    rows = spark.range(0, HOT + 4000, 1, 8).select(
        F.when(F.col("id") < HOT, 1).otherwise(F.col("id")).alias("patient_id"), F.concat(F.lit("LAB"), F.col("id") % 7).alias("event_id"),
        days.alias("event_date"), F.rand(3).alias("value"))
    path = scratch_dir(spark, "hot-log")
    rows.write.parquet(path)
    yield spark.read.parquet(path), spark.createDataFrame([(1, None, 1)], "patient_id long, death_date date, label int")
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def most_in_a_task(spark, df):
    tasks = stored(spark, df.withColumn("task", F.spark_partition_id()))
    return tasks.where("patient_id = 1").groupBy("task").count().agg(F.max("count")).first()[0]


def stored(spark, df):
    path = scratch_dir(spark, "dates")
    df.write.parquet(path)
    return spark.read.parquet(path)


def test_joins_of_the_log_are_split(spark, log):
    events, mortality = log
    offsets = fx.event_offsets(events, stored(spark, fx.prediction_dates(events, mortality)))
    assert offsets.count() == HOT + 4000 and most_in_a_task(spark, offsets) < HOT / 2
    assert most_in_a_task(spark, cohorts.cohort_events(events, stored(spark, cohorts.deceased(mortality)))) < HOT / 2


def test_features_meet_the_index_dates_as_daily_counts(log):
    events, mortality = log
    rows = fx.windowed_rows(events, fx.index_dates(events, mortality)).where("patient_id = 1")
    assert rows.agg(F.count("*"), F.sum("n")).first() == (350, HOT)


def test_the_log_is_dealt_out_once(spark, log):
    events, mortality = log
    dates = stored(spark, fx.index_dates(events, mortality))
    plan = fx.count_aggregate(fx.windowed_rows(events, dates))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the log and the dates
