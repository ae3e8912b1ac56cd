"""SVMLight text as a distributed source and sink.

Line layout: ``[patient_id ]label idx:value idx:value ...`` with indices ascending.
Writing formats every pair with JVM built-ins and sorts only at the sink; reading
splits on any run of white space, so lines with trailing spaces, labels written
as ``1.0``, index 0 and label-only lines all parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def svmlight_lines(samples: DataFrame, with_id: bool = False, with_label: bool = True,
                   decimals: int = 6) -> DataFrame:
    """(patient_id, line) from rows (patient_id, label, features array<struct<idx, value>>)."""
    pairs = F.array_join(F.transform(F.array_sort("features"),
                                     lambda p: F.format_string(f"%d:%.{decimals}f", p["idx"], p["value"])), " ")
    head = []
    if with_id:
        head.append(F.col("patient_id").cast("string"))
    if with_label:
        head.append(F.col("label").cast("int").cast("string"))
    parts = head + [F.when(F.size("features") > 0, pairs)]
    return samples.select("patient_id", F.concat_ws(" ", *parts).alias("line"))


def write_svmlight(samples: DataFrame, path: str, with_id: bool = False, with_label: bool = True) -> DataFrame:
    """Write one line per patient in ascending patient_id, overwriting ``path``; returns the lines."""
    lines = svmlight_lines(samples, with_id, with_label)
    lines.orderBy("patient_id").select("line").write.mode("overwrite").text(path)
    return lines


def parse_svmlight(lines: DataFrame, with_id: bool = True, col: str = "value") -> DataFrame:
    """Parse text lines into (patient_id?, label, features); blank lines are skipped."""
    text = F.btrim(F.col(col), F.lit(" \t\r\n\v\f"))
    fields = F.split(text, r"\s+")
    first = 2 if with_id else 1
    parsed = lines.where(text != "").select(fields.alias("f"))
    pairs = F.transform(
        F.slice("f", first + 1, 1 << 30),
        lambda t: F.struct(F.split(t, ":")[0].cast("int").alias("idx"),
                           F.split(t, ":")[1].cast("double").alias("value")))
    cols = []
    if with_id:
        cols.append(F.col("f")[0].cast("long").alias("patient_id"))
    cols.append(F.col("f")[first - 1].cast("double").cast("int").alias("label"))
    cols.append(F.array_sort(F.coalesce(pairs, F.array())).alias("features"))
    return parsed.select(*cols)


def read_svmlight(spark: SparkSession, path: str, with_id: bool = True) -> DataFrame:
    return parse_svmlight(spark.read.text(path), with_id)
