"""Cohort statistics: how do deceased and surviving patients differ?

A patient is deceased when listed in the mortality table with any label; null
ids are ignored and a patient listed twice takes the earliest death date.
Every other patient with events is alive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import event_kind


def deceased(mortality: DataFrame) -> DataFrame:
    """One row per listed patient: (patient_id, death_date) with the earliest death date."""
    return (mortality.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(F.min("death_date").alias("death_date")))


def with_cohort(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Tag each row with 'dead' or 'alive' by one left join on the (patient-sized) deceased list."""
    dead = deceased(mortality).select("patient_id", F.lit(True).alias("__dead"))
    return (events.join(dead, "patient_id", "left")
            .withColumn("cohort", F.when(F.col("__dead"), F.lit("dead")).otherwise(F.lit("alive")))
            .drop("__dead"))


def cohort_events(events: DataFrame, dead: DataFrame) -> DataFrame:
    """Every event row, repeated rows kept, with its patient's cohort.

    ``dead`` is a written table of ``deceased``: one plain join, which the planner can split for a patient
    with much of the log.
    """
    listed = dead.select("patient_id", F.lit("dead").alias("cohort"))
    return (events.join(listed, "patient_id", "left")
            .select("patient_id", "event_id", "event_date", "value", F.coalesce("cohort", F.lit("alive")).alias("cohort")))


def event_frequency(events: DataFrame) -> DataFrame:
    """Rows per non-null event code; partial counts combine map-side before the shuffle."""
    return (events.where(F.col("event_id").isNotNull())
            .groupBy("event_id").agg(F.count(F.lit(1)).alias("n")))


def patient_activity(events: DataFrame) -> DataFrame:
    """Per patient: event_count (rows), encounter_count (distinct days) and record_days (last - first).

    Two-level aggregation: rows collapse to (patient, day) first, so a patient with
    a tenth of the log never sits in one task as raw rows.
    """
    daily = (events.where(F.col("event_id").isNotNull())
             .groupBy("patient_id", "event_date").agg(F.count(F.lit(1)).alias("n")))
    return daily.groupBy("patient_id").agg(
        F.sum("n").alias("event_count"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.datediff(F.max("event_date"), F.min("event_date")).cast("long").alias("record_days"),
    )


def cohort_statistics(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """avg, exact median, min and max of each activity metric per cohort."""
    per_patient = with_cohort(patient_activity(events), mortality)
    long = per_patient.select(
        "cohort",
        F.explode(F.array(
            F.struct(F.lit("event_count").alias("metric"), F.col("event_count").alias("x")),
            F.struct(F.lit("encounter_count").alias("metric"), F.col("encounter_count").alias("x")),
            F.struct(F.lit("record_days").alias("metric"), F.col("record_days").alias("x")),
        )).alias("m"),
    ).select("cohort", "m.metric", "m.x")
    return long.groupBy("cohort", "metric").agg(
        F.avg("x").alias("avg"),
        F.percentile(F.col("x"), F.lit(0.5)).cast("double").alias("median"),
        F.min("x").cast("long").alias("min"),
        F.max("x").cast("long").alias("max"),
    )


def top_codes(events: DataFrame, mortality: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest diagnosis, lab and drug codes per cohort, by occurrences, ties by code.

    Occurrences are counted per patient and code before patients meet their cohort.
    """
    kinds = (events.groupBy("patient_id", "event_id").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("kind", event_kind("event_id")).where(F.col("kind").isNotNull()))
    counts = with_cohort(kinds, mortality).groupBy("cohort", "kind", "event_id").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("cohort", "kind").orderBy(F.col("n").desc(), F.col("event_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("cohort", "kind", F.col("rank").cast("int"), "event_id", "n"))


def code_prevalence(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """Share of each cohort's patients who have a code, for every code of the log and every cohort with patients.

    Rows collapse to patients and codes first. Counts of both cohorts stand side by side per code, so codes
    that one cohort lacks need no product of codes and cohorts.
    """
    pairs = with_cohort(events.where(F.col("event_id").isNotNull()).select("patient_id", "event_id").distinct(), mortality)
    cohorts = ("dead", "alive")
    sizes = {r["cohort"]: r["n"] for r in pairs.groupBy("cohort").agg(F.count_distinct("patient_id").alias("n")).collect()}
    counts = pairs.groupBy("event_id").agg(*(F.count_if(F.col("cohort") == c).alias(c) for c in cohorts))
    rows = [F.struct(F.lit(c).alias("cohort"), F.col(c).alias("patients"), F.lit(sizes[c]).cast("long").alias("cohort_patients"))
            for c in cohorts if c in sizes]
    if not rows:
        return counts.limit(0).selectExpr("'' cohort", "event_id", "0L patients", "0L cohort_patients", "0D share")
    return (counts.select("event_id", F.explode(F.array(*rows)).alias("r"))
            .select("r.cohort", "event_id", "r.patients", "r.cohort_patients", (F.col("r.patients") / F.col("r.cohort_patients")).alias("share")))


# Reference SQL (DuckDB) over views named after the tables.
DECEASED_CTE = """dead AS (
  SELECT patient_id, min(death_date) AS death_date FROM mortality
  WHERE patient_id IS NOT NULL GROUP BY patient_id)"""

EVENT_FREQUENCY_SQL = """
SELECT event_id, count(*)::BIGINT AS n FROM event_log WHERE event_id IS NOT NULL GROUP BY event_id
"""

COHORT_EVENTS_SQL = f"""
WITH {DECEASED_CTE}
SELECT e.patient_id, e.event_id, e.event_date, e.value,
       CASE WHEN d.patient_id IS NOT NULL THEN 'dead' ELSE 'alive' END AS cohort
FROM event_log e LEFT JOIN dead d ON e.patient_id = d.patient_id
"""

COHORT_STATISTICS_SQL = f"""
WITH {DECEASED_CTE},
pp AS (
  SELECT patient_id, count(*)::BIGINT AS event_count, count(DISTINCT event_date)::BIGINT AS encounter_count,
         (max(event_date) - min(event_date))::BIGINT AS record_days
  FROM event_log WHERE event_id IS NOT NULL GROUP BY patient_id),
c AS (
  SELECT pp.*, CASE WHEN d.patient_id IS NOT NULL THEN 'dead' ELSE 'alive' END AS cohort
  FROM pp LEFT JOIN dead d ON pp.patient_id = d.patient_id),
l AS (
  SELECT cohort, 'event_count' AS metric, event_count AS x FROM c
  UNION ALL SELECT cohort, 'encounter_count', encounter_count FROM c
  UNION ALL SELECT cohort, 'record_days', record_days FROM c)
SELECT cohort, metric, avg(x)::DOUBLE AS avg, quantile_cont(x, 0.5)::DOUBLE AS median,
       min(x)::BIGINT AS min, max(x)::BIGINT AS max
FROM l GROUP BY cohort, metric
"""

TOP_CODES_SQL = f"""
WITH {DECEASED_CTE},
k AS (
  SELECT e.event_id,
         CASE WHEN starts_with(e.event_id, 'DIAG') THEN 'DIAG' WHEN starts_with(e.event_id, 'DRUG') THEN 'DRUG'
              WHEN starts_with(e.event_id, 'LAB') THEN 'LAB' END AS kind,
         CASE WHEN d.patient_id IS NOT NULL THEN 'dead' ELSE 'alive' END AS cohort
  FROM event_log e LEFT JOIN dead d ON e.patient_id = d.patient_id),
n AS (SELECT cohort, kind, event_id, count(*)::BIGINT AS n FROM k WHERE kind IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort, kind ORDER BY n DESC, event_id) AS rank FROM n)
SELECT cohort, kind, rank::INTEGER AS rank, event_id, n FROM r WHERE rank <= 5
"""

CODE_PREVALENCE_SQL = f"""WITH {DECEASED_CTE},
pairs AS (SELECT DISTINCT e.patient_id, event_id, CASE WHEN d.patient_id IS NULL THEN 'alive' ELSE 'dead' END AS cohort
          FROM event_log e LEFT JOIN dead d ON e.patient_id = d.patient_id WHERE event_id IS NOT NULL),
sizes AS (SELECT cohort, count(DISTINCT patient_id) AS n FROM pairs GROUP BY cohort)
SELECT s.cohort, c.event_id, count(p.patient_id)::BIGINT AS patients, s.n::BIGINT AS cohort_patients,
       count(p.patient_id) / s.n AS share
FROM sizes s CROSS JOIN (SELECT DISTINCT event_id FROM pairs) c
LEFT JOIN pairs p ON p.cohort = s.cohort AND p.event_id = c.event_id GROUP BY s.cohort, c.event_id, s.n"""

COHORT_ACTIVITY_SQL = """
SELECT CASE WHEN patient_id IN (SELECT patient_id FROM mortality WHERE patient_id IS NOT NULL) THEN 'dead' ELSE 'alive' END AS cohort,
       year(event_date)::INTEGER AS year, count(*)::BIGINT AS events, count(DISTINCT patient_id)::BIGINT AS patients
FROM event_log GROUP BY ALL"""
