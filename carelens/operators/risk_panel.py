"""Recent history of each patient at every month start, for models that watch risk continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import event_kind
from carelens.operators.cohorts import deceased

KINDS = {"diagnoses": "DIAG", "drugs": "DRUG", "labs": "LAB"}


def monthly_panel(events: DataFrame, mortality: DataFrame, days: int = 2000, horizon: int = 30) -> DataFrame:
    """One row per patient and month start between the first event and death (or the last event).

    diagnoses, drugs, labs and event_days count rows and dates of the ``days`` days before the month start, rows
    without code or value left out. label is 1 if death follows within ``horizon`` days. The log is summed up per
    day first, and one window sums both: no event is copied to the months that see it.
    """
    valid = F.col("event_id").isNotNull() & F.col("value").isNotNull()
    kind = event_kind("event_id")
    daily = events.groupBy("patient_id", F.col("event_date").alias("date")).agg(
        *(F.count(F.when(valid & (kind == prefix), 1)).alias(name) for name, prefix in KINDS.items()),
        F.max(valid.cast("long")).alias("event_days"))
    span = daily.groupBy("patient_id").agg(F.min("date").alias("first"), F.max("date").alias("last")).join(
        deceased(mortality), "patient_id", "left")
    start = F.add_months(F.trunc("first", "month"), 1)
    end = F.coalesce(F.date_sub("death_date", 1), F.col("last"))
    months = span.where(start <= end).select(
        "patient_id", "death_date", F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("date"))

    zero = F.lit(0).cast("long")
    rows = daily.select("*", F.lit(None).cast("date").alias("death_date"), F.lit(False).alias("landmark")).unionByName(
        months.select("*", *(zero.alias(c) for c in (*KINDS, "event_days")), F.lit(True).alias("landmark")))
    before = Window.partitionBy("patient_id").orderBy("day").rangeBetween(-days, -1)
    seen = rows.withColumn("day", F.unix_date("date")).select(
        "patient_id", "date", "day", "death_date", "landmark",
        *(F.coalesce(F.sum(c).over(before), zero).alias(c) for c in (*KINDS, "event_days")),
        F.max(F.when(F.col("event_days") > 0, F.col("day"))).over(before).alias("last_day"))
    label = F.coalesce((F.datediff("death_date", "date") <= horizon).cast("int"), F.lit(0))
    return seen.where("landmark").select("patient_id", F.col("date").alias("landmark"), *KINDS, "event_days",
                                         (F.col("day") - F.col("last_day")).alias("days_since_last"), label.alias("label"))


MONTHLY_PANEL_SQL = """WITH
span AS (
  SELECT e.patient_id, min(event_date) AS first, max(event_date) AS last, min(m.death_date) AS death_date
  FROM event_log e LEFT JOIN (SELECT patient_id, min(death_date) AS death_date FROM mortality GROUP BY patient_id) m
  ON e.patient_id = m.patient_id GROUP BY e.patient_id),
months AS (
  SELECT patient_id, death_date, unnest(generate_series(date_trunc('month', first) + INTERVAL 1 MONTH,
         coalesce(death_date - 1, last)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS landmark FROM span)
SELECT m.patient_id, m.landmark, count(*) FILTER (WHERE event_id LIKE 'DIAG%') AS diagnoses,
       count(*) FILTER (WHERE event_id LIKE 'DRUG%') AS drugs, count(*) FILTER (WHERE event_id LIKE 'LAB%') AS labs,
       count(DISTINCT event_date) AS event_days, (m.landmark - max(event_date))::INT AS days_since_last,
       coalesce((any_value(m.death_date) - m.landmark <= 30)::INT, 0) AS label
FROM months m LEFT JOIN event_log e ON e.patient_id = m.patient_id AND event_id IS NOT NULL AND value IS NOT NULL
 AND m.landmark - event_date BETWEEN 1 AND 2000
GROUP BY m.patient_id, m.landmark"""
