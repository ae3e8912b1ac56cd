"""Checks of the clinical tables for broken or contradictory records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.columns import iso_instant, parse_us_number
from carelens.operators.features import CODE_PARTS
from carelens.sources.clinical import instant_sql, number_sql

#: Each check and the table whose rows it judges.
CHECKS = {
    "event_code": "event_log", "event_after_death": "event_log", "event_repeated": "event_log",
    "death_patient": "mortality", "death_conflict": "mortality",
    "encounter_time": "encounters", "diagnosis_encounter": "encounter_dx",
    "lab_time": "lab_results", "lab_value": "lab_results", "order_time": "medication_orders",
    "admission_patient": "admission_dx",
}


def failing_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per check, the rows that fail it, with their table's columns and ``copies``, how many such rows there are.

    Of repeated events one copy passes. Ids compare exactly; a null id matches nothing. The event log is dealt out once,
    by patient and part of the codes, for both checks that need it so.
    """
    events, deaths, labs = tables["event_log"], tables["mortality"], tables["lab_results"]
    dates = (deaths.where(F.col("patient_id").isNotNull()).groupBy("patient_id")
             .agg(F.min("death_date").alias("first_death"), F.max("death_date").alias("last_death")))
    place = F.xxhash64("patient_id", F.pmod(F.xxhash64("event_id"), F.lit(CODE_PARTS)))
    dealt = events.withColumn("place", place).repartition("place")
    places = dates.select(F.col("patient_id").alias("dead"), "first_death", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(CODE_PARTS - 1).cast("long"))).alias("part")).withColumn("place", F.xxhash64("dead", "part")).drop("part")
    # never null, so that no filter differs below the shuffle that both checks read
    after = F.coalesce((F.col("patient_id") == F.col("dead")) & (F.col("event_date") > F.col("first_death")), F.lit(False))
    number = parse_us_number("numeric_result")
    usable = number.isNotNull() & ~F.isnan(number) & (F.abs(number) != F.lit(float("inf")))
    found = {
        "event_code": events.where(F.col("event_id").isNull()),
        "event_after_death": dealt.join(places, "place").where(after).select(events.columns),
        "death_patient": deaths.join(tables["patients"].select("patient_id"), "patient_id", "left_anti"),
        "death_conflict": deaths.join(dates.where("first_death < last_death"), "patient_id", "left_semi"),
        "encounter_time": tables["encounters"].where(iso_instant("encounter_time").isNull()),
        "diagnosis_encounter": tables["encounter_dx"].join(tables["encounters"].select("encounter_id"), "encounter_id", "left_anti"),
        "lab_time": labs.where(iso_instant("date_resulted").isNull()),
        "lab_value": labs.where(~usable),
        "order_time": tables["medication_orders"].where(iso_instant("order_date").isNull()),
        "admission_patient": tables["admission_dx"].join(
            tables["admissions"].select("hadm_id", "subject_id"), ["hadm_id", "subject_id"], "left_anti"),
    }
    found = {name: rows.withColumn("copies", F.lit(1).cast("long")) for name, rows in found.items()}
    found["event_repeated"] = (dealt.groupBy(dealt.columns).agg((F.count(F.lit(1)) - 1).alias("copies"))
                               .where("copies > 0").drop("place"))
    return found


def _failed_sql() -> str:
    conditions = {
        "event_code": "event_id IS NULL",
        "event_after_death": "event_date > (SELECT min(death_date) FROM mortality m WHERE m.patient_id = t.patient_id)",
        "death_patient": "NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = t.patient_id)",
        "death_conflict": "(SELECT count(DISTINCT death_date) FROM mortality m WHERE m.patient_id = t.patient_id) > 1",
        "encounter_time": f"({instant_sql('encounter_time')}) IS NULL",
        "diagnosis_encounter": "NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = t.encounter_id)",
        "lab_time": f"({instant_sql('date_resulted')}) IS NULL",
        "lab_value": f"NOT coalesce(isfinite({number_sql('numeric_result')}), false)",
        "order_time": f"({instant_sql('order_date')}) IS NULL",
        "admission_patient": "NOT EXISTS (SELECT 1 FROM admissions a WHERE a.hadm_id = t.hadm_id AND a.subject_id = t.subject_id)",
    }
    parts = [f"SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER (WHERE {test}) AS failed FROM {CHECKS[name]} t"
             for name, test in conditions.items()]
    parts.append("SELECT 'event_repeated', (SELECT count(*) FROM event_log), "
                 "(SELECT count(*) FROM event_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_log))")
    return "\nUNION ALL ".join(parts)


RECORD_AUDIT_SQL = f"""
SELECT check_name, checked, failed, CASE WHEN checked = 0 THEN 0.0 ELSE failed::DOUBLE / checked END AS share
FROM ({_failed_sql()})"""
