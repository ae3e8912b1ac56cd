"""Audit of the clinical tables before features are built on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.record_audit import CHECKS, failing_rows
from carelens.session import scratch_dir
from carelens.sources.tables import read_table

TABLES = ["event_log", "mortality", "patients", "encounters", "encounter_dx", "lab_results", "medication_orders",
          "admissions", "admission_dx"]


def record_quality_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many rows of each table fail each check: check_name, checked, failed, share.

    Every failing row is written to ``quarantine`` in out_dir, a folder per check, as JSON text in ``record`` with
    the number of its ``copies``. Checks that nothing fails are listed too.
    """
    out = out_dir or scratch_dir(spark, "record-audit")
    tables = {name: read_table(spark, data_dir, name) for name in TABLES}
    records = [rows.select(F.lit(name).alias("check_name"), "copies",
                           F.to_json(F.struct(*(c for c in rows.columns if c != "copies")), {"ignoreNullFields": "false"}).alias("record"))
               for name, rows in failing_rows(tables).items()]
    reduce(DataFrame.unionByName, records).write.mode("overwrite").partitionBy("check_name").parquet(f"{out}/quarantine")
    quarantine = spark.read.schema("copies long, record string, check_name string").parquet(f"{out}/quarantine")

    failed = quarantine.groupBy("check_name").agg(F.sum("copies").alias("failed"))
    sizes = reduce(DataFrame.unionByName, [
        tables[table].agg(F.count(F.lit(1)).alias("checked")).select(
            F.explode(F.array(*(F.lit(c) for c, t in CHECKS.items() if t == table))).alias("check_name"), "checked")
        for table in dict.fromkeys(CHECKS.values())])
    rows = sizes.join(failed, "check_name", "left").withColumn("failed", F.coalesce("failed", F.lit(0).cast("long")))
    share = F.when(F.col("checked") > 0, F.col("failed") / F.col("checked")).otherwise(0.0)
    return rows.select("check_name", "checked", "failed", share.alias("share"))
