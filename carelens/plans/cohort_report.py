"""Cohort comparison jobs over the event log and mortality list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import cohorts
from carelens.plans.common import event_tables
from carelens.session import scratch_dir
from carelens.sources.text import read_delimited, write_delimited


def register_event_views(spark: SparkSession, events: DataFrame, mortality: DataFrame) -> None:
    """Views for SQL users: ``events``, ``mortality`` and the cohort views ``dead_events``, ``alive_events``."""
    events.createOrReplaceTempView("events")
    mortality.createOrReplaceTempView("mortality")
    tagged = cohorts.cohort_events(events, cohorts.deceased(mortality))
    tagged.where(F.col("cohort") == "dead").drop("cohort").createOrReplaceTempView("dead_events")
    tagged.where(F.col("cohort") == "alive").drop("cohort").createOrReplaceTempView("alive_events")


def cohort_statistics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events, distinct event days and record length per patient, summarised per cohort.

    Registers the event and cohort views, writes each cohort-metric report to its own
    folder (overwriting) and returns the combined summary.
    """
    events, mortality = event_tables(spark, data_dir)
    register_event_views(spark, events, mortality)
    out = out_dir or scratch_dir(spark, "cohort-report")
    report = cohorts.cohort_statistics(events, mortality)
    write_delimited(report, f"{out}/reports", sep="\t", partition_by=["cohort", "metric"])
    return read_delimited(spark, f"{out}/reports", "avg double, median double, min bigint, max bigint, "
                          "cohort string, metric string", sep="\t").select(
        "cohort", "metric", "avg", "median", "min", "max")


def event_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each event code in the whole log."""
    events, _ = event_tables(spark, data_dir)
    return cohorts.event_frequency(events)


def cohort_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event tagged with its patient's cohort."""
    events, mortality = event_tables(spark, data_dir)
    path = scratch_dir(spark, "deceased")
    cohorts.deceased(mortality).write.parquet(path)
    return cohorts.cohort_events(events, spark.read.parquet(path))


def top_codes_by_cohort(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k commonest diagnosis, lab and drug codes per cohort."""
    events, mortality = event_tables(spark, data_dir)
    return cohorts.top_codes(events, mortality, k)


def cohort_code_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deceased and of surviving patients who have each event code."""
    events, mortality = event_tables(spark, data_dir)
    return cohorts.code_prevalence(events, mortality)


COHORT_ACTIVITY_QUERY = """
SELECT cohort, year(event_date) AS year, count(*) AS events, count(DISTINCT patient_id) AS patients
FROM (SELECT 'alive' AS cohort, patient_id, event_date FROM {schema}.alive_events
      UNION ALL SELECT 'dead', patient_id, event_date FROM {schema}.dead_events)
GROUP BY cohort, year(event_date)"""


def cohort_activity_by_year(spark: SparkSession, schema: str = "default") -> DataFrame:
    """Events and patients per cohort and calendar year, from the registered text tables as they are now."""
    return spark.sql(COHORT_ACTIVITY_QUERY.format(schema=schema))
