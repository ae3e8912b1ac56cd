"""Clinical feature tuples: diagnosis counts, medication counts and lab means per patient.

Features are a long table keyed by (patient_id, kind, name), so a lab and a drug
that share a name stay separate features.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import trimmed_lower
from carelens.functions.sums import flat_pairs
from carelens.operators.models import column_moments
from carelens.operators.phenotype import Criteria
from carelens.session import scratch_dir


def diagnosis_features(diagnoses: DataFrame) -> DataFrame:
    """Records per patient and exact code, as a double."""
    return diagnoses.groupBy("patient_id", "code").agg(F.count(F.lit(1)).cast("double").alias("value"))


def medication_features(medications: DataFrame) -> DataFrame:
    return medications.groupBy("patient_id", "drug").agg(F.count(F.lit(1)).cast("double").alias("value"))


def lab_features(labs: DataFrame) -> DataFrame:
    return labs.groupBy("patient_id", "name").agg(F.avg("value").alias("value"))


def feature_tuples(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame) -> DataFrame:
    """(patient_id, kind, name, value) for kinds 'diagnostic', 'medication' and 'lab'."""
    dx = diagnosis_features(diagnoses).select("patient_id", F.lit("diagnostic").alias("kind"),
                                              F.col("code").alias("name"), "value")
    med = medication_features(medications).select("patient_id", F.lit("medication").alias("kind"),
                                                  F.col("drug").alias("name"), "value")
    lab = lab_features(labs).select("patient_id", F.lit("lab").alias("kind"), "name", "value")
    return dx.unionByName(med).unionByName(lab)


def candidate_tuples(diagnoses: DataFrame, labs: DataFrame, medications: DataFrame,
                     criteria: Criteria) -> DataFrame:
    """Feature tuples over records whose name matches any criteria code (trimmed, lower-cased,
    '*' codes by prefix); filtering happens before aggregation."""
    exact = set()
    prefixes = set()
    for cs in criteria.sets.values():
        exact |= cs.exact
        prefixes |= cs.prefixes
    exact |= {name for name, _, _ in criteria.lab_rules}

    def keep(col):
        key = trimmed_lower(col)
        cond = key.isin(sorted(exact)) if exact else F.lit(False)
        for p in sorted(prefixes):
            cond = cond | key.startswith(p)
        return cond

    return feature_tuples(diagnoses.where(keep("code")), labs.where(keep("name")), medications.where(keep("drug")))


def feature_index(tuples: DataFrame) -> DataFrame:
    """(kind, name) in order numbered from 0; bounded by the number of distinct features."""
    distinct = tuples.select("kind", "name").distinct()
    return distinct.select((F.row_number().over(Window.orderBy("kind", "name")) - 1).cast("int").alias("idx"),
                           "kind", "name")


def feature_vectors(tuples: DataFrame, index: DataFrame) -> DataFrame:
    """(patient_id, features array<struct<idx, value>>) per patient, ascending idx."""
    enc = tuples.join(index, ["kind", "name"], "inner")
    return enc.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"),
                                             F.col("value").cast("double").alias("value")))).alias("features"))


def standardize(tuples: DataFrame, index: DataFrame) -> DataFrame:
    """Dense z-scores: every patient gets every feature (absent = 0), sample deviation, constant -> 0.

    The result is patients x features by definition. It is built from each patient's present values where they lie,
    with the features' names, means and deviations broadcast (their number is bounded by the code system), so only
    present values are shuffled.
    """
    names = index.orderBy("idx").toArrow()
    path = scratch_dir(tuples.sparkSession, "feature-vectors")
    feature_vectors(tuples, index).write.parquet(path)
    vectors = tuples.sparkSession.read.parquet(path)
    mean, sd, _ = column_moments(vectors, len(names))
    shared = tuples.sparkSession.sparkContext.broadcast((names, mean, np.where(sd > 0, sd, np.inf)))

    def run(batches):
        features, centre, scale = shared.value
        width, rows = len(features), max(1, 100_000 // max(len(features), 1))
        for batch in (b.slice(i, rows) for b in batches for i in range(0, len(b), rows)):
            idx, val, first = flat_pairs(batch.column("features"))
            x = np.zeros((len(batch), width))
            x[np.repeat(np.arange(len(batch)), np.diff(first)), idx] = val
            column = pa.array(np.tile(np.arange(width), len(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("patient_id").take(pa.array(np.repeat(np.arange(len(batch)), width))),
                 *(features[c].combine_chunks().take(column) for c in ("kind", "name")), pa.array(((x - centre) / scale).ravel())],
                ["patient_id", "kind", "name", "value"])

    return vectors.select("patient_id", "features").mapInArrow(run, "patient_id string, kind string, name string, value double")


# Reference SQL (DuckDB) over views named after the tables.
def _tuples_sql() -> str:
    from carelens.sources.clinical import DIAGNOSIS_LOAD_SQL, LAB_LOAD_SQL, MEDICATION_LOAD_SQL
    return f"""
dxl AS ({DIAGNOSIS_LOAD_SQL}),
labl AS ({LAB_LOAD_SQL}),
medl AS ({MEDICATION_LOAD_SQL}),
dxf AS (SELECT patient_id, code, count(*)::DOUBLE AS value FROM dxl GROUP BY ALL),
medf AS (SELECT patient_id, drug, count(*)::DOUBLE AS value FROM medl GROUP BY ALL),
labf AS (SELECT patient_id, name, avg(value)::DOUBLE AS value FROM labl GROUP BY ALL),
tup AS (SELECT patient_id, 'diagnostic' AS kind, code AS name, value FROM dxf
        UNION ALL SELECT patient_id, 'medication', drug, value FROM medf
        UNION ALL SELECT patient_id, 'lab', name, value FROM labf)"""


DIAGNOSIS_FEATURES_SQL = f"WITH {_tuples_sql()} SELECT patient_id, code, value FROM dxf"
MEDICATION_FEATURES_SQL = f"WITH {_tuples_sql()} SELECT patient_id, drug, value FROM medf"
LAB_FEATURES_SQL = f"WITH {_tuples_sql()} SELECT patient_id, name, value FROM labf"
FEATURE_TUPLES_SQL = f"WITH {_tuples_sql()} SELECT patient_id, kind, name, value FROM tup"
CANDIDATE_FEATURES_SQL = f"""WITH {_tuples_sql()},
crit AS (SELECT DISTINCT lower(trim(code)) AS code FROM criteria),
keep_dx AS (SELECT * FROM dxl WHERE EXISTS (SELECT 1 FROM crit WHERE lower(trim(dxl.code)) = crit.code
            OR (suffix(crit.code, '*') AND starts_with(lower(trim(dxl.code)), rtrim(crit.code, '*'))))),
keep_med AS (SELECT * FROM medl WHERE EXISTS (SELECT 1 FROM crit WHERE lower(trim(medl.drug)) = crit.code
             OR (suffix(crit.code, '*') AND starts_with(lower(trim(medl.drug)), rtrim(crit.code, '*'))))),
keep_lab AS (SELECT * FROM labl WHERE EXISTS (SELECT 1 FROM crit WHERE lower(trim(labl.name)) = crit.code
             OR (suffix(crit.code, '*') AND starts_with(lower(trim(labl.name)), rtrim(crit.code, '*')))))
SELECT patient_id, 'diagnostic' AS kind, code AS name, count(*)::DOUBLE AS value FROM keep_dx GROUP BY ALL
UNION ALL SELECT patient_id, 'medication', drug, count(*)::DOUBLE FROM keep_med GROUP BY ALL
UNION ALL SELECT patient_id, 'lab', name, avg(value)::DOUBLE FROM keep_lab GROUP BY ALL"""
STANDARDIZED_FEATURES_SQL = f"""WITH {_tuples_sql()},
pts AS (SELECT DISTINCT patient_id FROM tup),
feat AS (SELECT DISTINCT kind, name FROM tup),
n AS (SELECT count(*) AS n FROM pts),
st AS (SELECT f.kind, f.name, coalesce(sum(t.value), 0) / n.n AS mean,
              sqrt(greatest((coalesce(sum(t.value * t.value), 0) - n.n * pow(coalesce(sum(t.value), 0) / n.n, 2))
                            / greatest(n.n - 1, 1), 0)) AS sd
       FROM feat f CROSS JOIN n LEFT JOIN tup t ON t.kind = f.kind AND t.name = f.name GROUP BY f.kind, f.name, n.n)
SELECT p.patient_id, st.kind, st.name,
       CASE WHEN st.sd > 0 THEN (coalesce(t.value, 0) - st.mean) / st.sd ELSE 0.0 END AS value
FROM pts p CROSS JOIN st LEFT JOIN tup t ON t.patient_id = p.patient_id AND t.kind = st.kind AND t.name = st.name"""
