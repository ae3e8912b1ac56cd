"""Typed scans of the clinical tables with schema validation.

Every reader selects only the columns a job needs, so Parquet scans prune
columns and receive pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, dict[str, str]] = {
    "event_log": {"patient_id": "bigint", "event_id": "string", "event_description": "string",
                  "event_date": "date", "value": "double"},
    "mortality": {"patient_id": "bigint", "death_date": "date", "label": "int"},
    "patients": {"patient_id": "bigint", "sex": "string", "dob": "string", "dod": "string"},
    "encounters": {"encounter_id": "string", "member_id": "string", "encounter_time": "string"},
    "encounter_dx": {"encounter_id": "string", "code": "string"},
    "lab_results": {"member_id": "string", "date_resulted": "string", "result_name": "string",
                    "numeric_result": "string"},
    "medication_orders": {"member_id": "string", "order_date": "string", "drug_name": "string"},
    "criteria": {"code_set": "string", "code": "string", "comparator": "string", "threshold": "double"},
    "admissions": {"hadm_id": "bigint", "subject_id": "bigint", "admit_time": "timestamp"},
    "admission_dx": {"subject_id": "bigint", "hadm_id": "bigint", "seq_num": "int", "icd9_code": "string"},
    "stay_outcomes": {"subject_id": "bigint", "split": "string", "mortality": "int"},
}

SIGNAL_LENGTH = 178


def signal_schema() -> dict[str, str]:
    cols = {"signal_id": "bigint"}
    cols.update({f"x{i}": "float" for i in range(1, SIGNAL_LENGTH + 1)})
    cols["y"] = "int"
    return cols


SCHEMAS["signals"] = signal_schema()


class SchemaError(ValueError):
    """A table lacks a column a job needs, or stores it with an incompatible type."""


def validate(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Check that ``df`` carries the named table's columns (all, or ``columns``) with the declared types."""
    expected = SCHEMAS[name]
    wanted = columns or list(expected)
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for c in wanted:
        if c not in have:
            raise SchemaError(f"{name}: missing column {c!r}")
        want = expected[c]
        got = have[c]
        if got != want and not (want == "timestamp" and got in ("timestamp", "timestamp_ntz")):
            raise SchemaError(f"{name}.{c}: expected {want}, found {got}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``, validate it and keep only ``columns``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    validate(df, name, columns)
    cols = columns or list(SCHEMAS[name])
    return df.select(*cols)


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string, for readers of untyped text."""
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS[name].items())
