"""Loaders for the encounter-record tables: typed, cleaned clinical records.

Instants are ISO-8601 text with an explicit offset, read as UTC; any other form
becomes null. Lab values are US-formatted numbers; rows whose value does not
parse as a finite number are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import iso_instant, parse_us_number
from carelens.sources.tables import read_table


def load_diagnoses(encounters: DataFrame, encounter_dx: DataFrame) -> DataFrame:
    """(patient_id, ts, code): each diagnosis code with its encounter's patient and time.

    Inner join on the exact encounter id, so codes naming no encounter vanish; codes
    are kept as stored.
    """
    enc = encounters.select("encounter_id", F.col("member_id").alias("patient_id"),
                            iso_instant("encounter_time").alias("ts"))
    return encounter_dx.select("encounter_id", "code").join(enc, "encounter_id", "inner") \
        .select("patient_id", "ts", "code")


def load_labs(lab_results: DataFrame) -> DataFrame:
    """(patient_id, ts, name, value): lower-cased test names and parsed finite values."""
    value = parse_us_number("numeric_result")
    return (lab_results.select(F.col("member_id").alias("patient_id"),
                               iso_instant("date_resulted").alias("ts"),
                               F.lower("result_name").alias("name"),
                               value.alias("value"))
            .where(F.col("value").isNotNull() & ~F.isnan("value")
                   & (F.abs("value") != F.lit(float("inf")))))


def load_medications(medication_orders: DataFrame) -> DataFrame:
    """(patient_id, ts, drug): order instant and lower-cased drug name, spaces kept."""
    return medication_orders.select(F.col("member_id").alias("patient_id"),
                                    iso_instant("order_date").alias("ts"),
                                    F.lower("drug_name").alias("drug"))


def clinical_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Diagnoses, labs and medications loaded from a data folder."""
    diagnoses = load_diagnoses(read_table(spark, data_dir, "encounters"),
                               read_table(spark, data_dir, "encounter_dx"))
    labs = load_labs(read_table(spark, data_dir, "lab_results"))
    meds = load_medications(read_table(spark, data_dir, "medication_orders"))
    return diagnoses, labs, meds


def load_graph_records(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Inputs of the patient graph with integer patient ids and stored text.

    patients: (patient_id, sex, dob, dod) with a null dod as ''. labs keep rows whose
    numeric_result is neither null nor empty; diagnoses are codes joined to
    encounters; medications are kept whole. Record times stay raw text here.
    """
    patients = read_table(spark, data_dir, "patients").select(
        "patient_id", "sex", "dob", F.coalesce(F.col("dod"), F.lit("")).alias("dod"))
    labs = (read_table(spark, data_dir, "lab_results")
            .where(F.col("numeric_result").isNotNull() & (F.col("numeric_result") != ""))
            .select(F.col("member_id").try_cast("long").alias("patient_id"),
                    F.col("date_resulted").alias("time_text"),
                    F.col("result_name").alias("name"), F.col("numeric_result").alias("value")))
    enc = read_table(spark, data_dir, "encounters")
    dx = read_table(spark, data_dir, "encounter_dx")
    diagnoses = (dx.join(enc, "encounter_id", "inner")
                 .select(F.col("member_id").try_cast("long").alias("patient_id"),
                         F.col("encounter_time").alias("time_text"), F.col("code").alias("name")))
    meds = (read_table(spark, data_dir, "medication_orders")
            .select(F.col("member_id").try_cast("long").alias("patient_id"),
                    F.col("order_date").alias("time_text"), F.col("drug_name").alias("name")))
    return {"patients": patients, "labs": labs, "diagnoses": diagnoses, "medications": meds}


# Reference SQL (DuckDB) for the loaders; '{ts}' wraps a text column into a UTC instant.
def instant_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), "
            r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$') "
            f"THEN TRY_CAST(trim({col}) AS TIMESTAMPTZ) END")


def number_sql(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim(replace({col}, ',', '')), "
            r"'^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') "
            f"THEN TRY_CAST(trim(replace({col}, ',', '')) AS DOUBLE) END")


DIAGNOSIS_LOAD_SQL = f"""
SELECT e.member_id AS patient_id, {instant_sql('e.encounter_time')} AS ts, d.code
FROM encounter_dx d JOIN encounters e ON d.encounter_id = e.encounter_id"""

LAB_LOAD_SQL = f"""
SELECT patient_id, ts, name, value FROM (
  SELECT member_id AS patient_id, {instant_sql('date_resulted')} AS ts, lower(result_name) AS name,
         {number_sql('numeric_result')} AS value FROM lab_results)
WHERE value IS NOT NULL AND isfinite(value)"""

MEDICATION_LOAD_SQL = f"""
SELECT member_id AS patient_id, {instant_sql('order_date')} AS ts, lower(drug_name) AS drug
FROM medication_orders"""

GRAPH_INPUT_LOAD_SQL = """
SELECT patient_id, sex, dob, coalesce(dod, '') AS dod FROM patients"""
