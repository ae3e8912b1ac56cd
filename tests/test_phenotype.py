"""Phenotype rules: thresholds, drug ordering paths and code normalisation."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import datetime as dt

from carelens.operators import phenotype as ph

CRIT = "code_set string, code string, comparator string, threshold double"
DX = "patient_id string, ts timestamp, code string"
LAB = "patient_id string, ts timestamp, name string, value double"
MED = "patient_id string, ts timestamp, drug string"
T = dt.datetime


def criteria(spark):
    return ph.read_criteria(spark.createDataFrame([
        ("t1dm_dx", "250.01", None, None), ("t2dm_dx", "250.02", None, None), ("dm_related_dx", "250.*", None, None),
        ("dm_related_dx", "v77.1", None, None), ("t1dm_med", "insulin reg", None, None),
        ("t2dm_med", "glucatrin ", None, None), ("abnormal_lab", "glucose", ">", 110.0),
        ("abnormal_lab", "fasting glucose", ">=", 110.0)], CRIT))


def test_case_paths_and_controls(spark):
    c = criteria(spark)
    dx = spark.createDataFrame([
        ("1", T(2010, 1, 1), "250.02"),                       # path 1: no type-1 drug
        ("2", T(2010, 1, 1), " 250.02"), ("3", T(2010, 1, 1), "250.02"), ("4", T(2010, 1, 1), "250.02"),
        ("5", T(2010, 1, 1), "250.02"), ("6", T(2010, 1, 1), "250.01"), ("8", T(2010, 1, 1), "V77.1"),
    ], DX)
    med = spark.createDataFrame([
        ("2", T(2011, 1, 1), "INSULIN REG"),                  # path 2: type-1 drug only
        ("3", T(2011, 1, 1), "insulin reg"), ("3", T(2010, 6, 1), "Glucatrin"),   # path 3: type-2 first
        ("4", T(2011, 1, 1), "insulin reg"), ("4", T(2011, 1, 1), "glucatrin"),   # same instant: not a case
        ("5", T(2010, 1, 1), "insulin reg"), ("5", T(2012, 1, 1), "glucatrin"),   # type-1 first: not a case
    ], MED)
    lab = spark.createDataFrame([
        ("7", T(2010, 1, 1), "glucose", 110.0),               # exactly 110 under '>' is normal -> control
        ("9", T(2010, 1, 1), "fasting glucose", 110.0),       # exactly 110 under '>=' is abnormal
        ("8", T(2010, 1, 1), "glucose", 90.0),                # related diagnosis blocks control
    ], LAB)
    flags = ph.criteria_flags(dx, lab, med, c)
    labels = {r["patient_id"]: r["phenotype"] for r in ph.phenotype_labels(flags).collect()}
    assert labels == {"1": 1, "2": 1, "3": 1, "4": 3, "5": 3, "6": 3, "7": 2, "8": 3, "9": 3}
    paths = {r["patient_id"]: r["p"] for r in flags.select("patient_id", ph.case_path().alias("p")).collect()}
    assert paths["1"] == 1 and paths["2"] == 2 and paths["3"] == 3 and paths["4"] is None
    abnormal = {r["patient_id"] for r in ph.abnormal_lab_patients(lab, c).collect()}
    assert abnormal == {"9"}


def test_prefix_and_trim_rules(spark):
    c = criteria(spark)
    assert c.sets["dm_related_dx"].prefixes == {"250."}
    assert "glucatrin" in c.sets["t2dm_med"].exact
