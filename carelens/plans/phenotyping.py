"""Phenotyping jobs over the encounter-record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import phenotype as ph
from carelens.operators.cohorts import deceased
from carelens.plans.common import event_tables
from carelens.session import scratch_dir
from carelens.sources import clinical
from carelens.sources.tables import read_table


def _criteria(spark: SparkSession, data_dir: str) -> ph.Criteria:
    return ph.read_criteria(read_table(spark, data_dir, "criteria"))


def flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient criteria flags computed from the clinical records of a data folder."""
    dx, labs, meds = clinical.clinical_records(spark, data_dir)
    return ph.criteria_flags(dx, labs, meds, _criteria(spark, data_dir))


def t2dm_phenotype(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every patient of the encounter records 1 (case), 2 (control) or 3 (unknown); writes the table."""
    out = out_dir or scratch_dir(spark, "phenotype")
    ph.phenotype_labels(flags(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/phenotype")
    return spark.read.parquet(f"{out}/phenotype")


def patient_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (trimmed) patient seen in diagnoses, valid labs or medication orders."""
    return ph.patient_universe(*clinical.clinical_records(spark, data_dir))


def criteria_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes code-set membership, first drug instants, glucose testing and abnormal labs per patient."""
    return flags(spark, data_dir)


def phenotype_case_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 diabetes cases with the rule path (1, 2 or 3) that made each a case."""
    f = flags(spark, data_dir)
    return f.select("patient_id", ph.case_path().cast("int").alias("path")).where(F.col("path").isNotNull())


def phenotype_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glucose-tested patients with no abnormal lab and no diabetes-related diagnosis."""
    return flags(spark, data_dir).where(ph.control()).select("patient_id")


def abnormal_lab_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with at least one lab value beyond the criteria thresholds."""
    labs = clinical.load_labs(read_table(spark, data_dir, "lab_results"))
    return ph.abnormal_lab_patients(labs, _criteria(spark, data_dir))


def diagnosis_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounter diagnosis codes with their patient and encounter instant."""
    return clinical.load_diagnoses(read_table(spark, data_dir, "encounters"),
                                   read_table(spark, data_dir, "encounter_dx"))


def lab_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab results with lower-cased names and parsed finite values."""
    return clinical.load_labs(read_table(spark, data_dir, "lab_results"))


def medication_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medication orders with order instant and lower-cased drug name."""
    return clinical.load_medications(read_table(spark, data_dir, "medication_orders"))


def graph_input_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Patients of the graph inputs; the lab, diagnosis and medication records are written beside them."""
    out = out_dir or scratch_dir(spark, "graph-inputs")
    for name, table in clinical.load_graph_records(spark, data_dir).items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/patients")


def phenotype_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival of diabetes cases, controls and unknown patients from their first record on."""
    _, mortality = event_tables(spark, data_dir)
    records = ph.unified_records(*clinical.clinical_records(spark, data_dir))
    return ph.survival(records, t2dm_phenotype(spark, data_dir), deceased(mortality))
