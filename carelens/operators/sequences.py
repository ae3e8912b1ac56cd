"""Visit sequences: each patient's date-ordered history of diagnosis categories.

Codes roll up to ICD-9 categories, a code map is fitted on training patients
only, diagnoses group into one visit per calendar day, and visits order into a
sequence per patient; multi-hot matrices and padded batches feed sequence models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.ordering import global_index

BATCH_SIZE = 64


def icd9_category(code) -> Column:
    """First four characters of codes starting with upper-case 'E', otherwise the first three."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.startswith("E"), F.substring(c, 1, 4)).otherwise(F.substring(c, 1, 3))


def rollup_icd9(admission_dx: DataFrame) -> DataFrame:
    """(subject_id, hadm_id, seq_num, category) for every diagnosis with a code; null codes dropped."""
    return (admission_dx.where(F.col("icd9_code").isNotNull())
            .select("subject_id", "hadm_id", "seq_num", icd9_category("icd9_code").alias("category")))


def build_codemap(categories: DataFrame, outcomes: DataFrame, split: str = "train") -> DataFrame:
    """Distinct categories of ``split`` subjects in byte order, idx from 0 (bounded by the code system)."""
    subjects = outcomes.where(F.col("split") == split).select("subject_id")
    cats = categories.join(subjects, "subject_id", "left_semi").select(F.col("category").alias("code")).distinct()
    return cats.select((F.row_number().over(Window.orderBy("code")) - 1).cast("int").alias("idx"), "code")


def daily_visits(categories: DataFrame, admissions: DataFrame, codemap: DataFrame) -> DataFrame:
    """One row per (patient, UTC admission day): the code ids of that day's diagnoses, repeats kept, ascending."""
    coded = categories.join(codemap.withColumnRenamed("code", "category"), "category", "inner")
    adm = admissions.select("hadm_id", F.to_date(F.col("admit_time")).alias("visit_date"))
    return (coded.join(adm, "hadm_id", "inner")
            .groupBy(F.col("subject_id").alias("patient_id"), "visit_date")
            .agg(F.array_sort(F.collect_list("idx")).alias("codes")))


def visit_sequences(visits: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(split, patient_id, label, visits) for subjects with an outcome row and at least one visit.

    A patient's visits are bounded by its distinct admission days, so the per-patient
    collect stays bounded.
    """
    seq = visits.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct("visit_date", "codes"))).alias("v"))
    out = outcomes.select(F.col("subject_id").alias("patient_id"), "split", F.col("mortality").alias("label"))
    return seq.join(out, "patient_id", "inner").select(
        "split", "patient_id", F.col("label").cast("int"), F.transform("v", lambda x: x["codes"]).alias("visits"))


def comorbidity(categories: DataFrame) -> DataFrame:
    """Pairs of diagnosis categories that patients have together, with lift over chance.

    Rows collapse to patients and categories first; a patient's pairs are bounded by the code system.
    """
    own = categories.select("subject_id", "category").distinct()
    per_patient = own.groupBy("subject_id").agg(F.array_sort(F.collect_set("category")).alias("c"))
    total = per_patient.count()
    pairs = (per_patient.select("c", F.posexplode("c").alias("i", "code_a"))
             .select("code_a", F.explode(F.slice("c", F.col("i") + 2, F.size("c"))).alias("code_b"))
             .groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("patients")))
    held = own.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.join(held.toDF("code_a", "patients_a"), "code_a").join(held.toDF("code_b", "patients_b"), "code_b")
            .select("code_a", "code_b", "patients", "patients_a", "patients_b",
                    (F.col("patients") * F.lit(float(total)) / (F.col("patients_a") * F.col("patients_b"))).alias("lift")))


def multi_hot(sequences: DataFrame, n_features: int) -> DataFrame:
    """Visits x categories matrix of 0/1 per patient; repeated codes collapse."""
    grid = F.sequence(F.lit(0), F.lit(n_features - 1)) if n_features > 0 else F.array().cast("array<int>")
    matrix = F.transform("visits", lambda v: F.transform(grid, lambda i: F.when(F.array_contains(v, i), 1).otherwise(0)))
    return sequences.select("patient_id", "label", matrix.alias("matrix"))


def padded_batches(sequences: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``batch_size`` patients (ascending id) per split, longest sequence first,
    each padded with empty visits to its batch's longest length."""
    starts, position = F.lit(0), 0
    for r in sequences.groupBy("split").agg(F.count(F.lit(1)).alias("n")).orderBy("split").collect():
        starts = F.when(F.col("split") == r.split, position).otherwise(starts)
        position += r.n
    numbered = global_index(sequences, ["split", "patient_id"], "pos").withColumn("batch_id", ((F.col("pos") - starts) / batch_size).cast("int"))
    numbered = numbered.withColumn("length", F.size("visits"))
    in_batch = Window.partitionBy("split", "batch_id")
    order = in_batch.orderBy(F.col("length").desc(), "patient_id")
    longest = F.max("length").over(in_batch)
    pad = F.array_repeat(F.array().cast("array<int>"), longest - F.col("length"))
    return numbered.select("split", "batch_id", (F.row_number().over(order) - 1).cast("int").alias("position"),
                           "patient_id", F.col("length").cast("int"), F.concat("visits", pad).alias("visits"), "label")


# Reference SQL (DuckDB) over views named after the tables.
_SEQ_CTES = """
cat AS (SELECT subject_id, hadm_id, seq_num,
               CASE WHEN starts_with(icd9_code, 'E') THEN substr(icd9_code, 1, 4) ELSE substr(icd9_code, 1, 3) END
               AS category FROM admission_dx WHERE icd9_code IS NOT NULL),
cm AS (SELECT (row_number() OVER (ORDER BY code) - 1)::INTEGER AS idx, code FROM (
         SELECT DISTINCT category AS code FROM cat
         WHERE subject_id IN (SELECT subject_id FROM stay_outcomes WHERE split = 'train'))),
dv AS (SELECT c.subject_id AS patient_id, CAST(timezone('UTC', a.admit_time) AS DATE) AS visit_date,
              list_sort(list(m.idx)) AS codes
       FROM cat c JOIN cm m ON c.category = m.code JOIN admissions a ON c.hadm_id = a.hadm_id GROUP BY ALL),
sq AS (SELECT o.split, d.patient_id, o.mortality::INTEGER AS label,
              list(d.codes ORDER BY d.visit_date) AS visits
       FROM dv d JOIN stay_outcomes o ON d.patient_id = o.subject_id GROUP BY ALL)"""

ICD9_ROLLUP_SQL = f"WITH {_SEQ_CTES} SELECT subject_id, hadm_id, seq_num, category FROM cat"
VISIT_CODEMAP_SQL = f"WITH {_SEQ_CTES} SELECT idx, code FROM cm"
DAILY_VISITS_SQL = f"WITH {_SEQ_CTES} SELECT patient_id, visit_date, codes FROM dv"
VISIT_SEQUENCES_SQL = f"WITH {_SEQ_CTES} SELECT split, patient_id, label, visits FROM sq"
MULTI_HOT_SQL = f"""WITH {_SEQ_CTES},
w AS (SELECT count(*) AS n FROM cm)
SELECT patient_id, label,
       [[CASE WHEN list_contains(v, i) THEN 1 ELSE 0 END::INTEGER FOR i IN range(n)] FOR v IN visits] AS matrix
FROM sq CROSS JOIN w"""
PADDED_BATCHES_SQL = f"""WITH {_SEQ_CTES},
b AS (SELECT *, ((row_number() OVER (PARTITION BY split ORDER BY patient_id) - 1) // 64)::INTEGER AS batch_id,
             len(visits)::INTEGER AS length FROM sq),
p AS (SELECT *, (row_number() OVER (PARTITION BY split, batch_id ORDER BY length DESC, patient_id) - 1)::INTEGER
             AS position, max(length) OVER (PARTITION BY split, batch_id) AS longest FROM b)
SELECT split, batch_id, position, patient_id, length,
       list_concat(visits, [[]::INTEGER[] FOR x IN range(longest - length)]) AS visits, label
FROM p"""

COMORBIDITY_SQL = """
WITH own AS (SELECT DISTINCT subject_id, CASE WHEN icd9_code LIKE 'E%' THEN substr(icd9_code, 1, 4) ELSE substr(icd9_code, 1, 3) END AS c
             FROM admission_dx WHERE icd9_code IS NOT NULL),
held AS (SELECT c, count(*) AS n FROM own GROUP BY c)
SELECT a.c AS code_a, b.c AS code_b, count(*)::BIGINT AS patients, ha.n::BIGINT AS patients_a, hb.n::BIGINT AS patients_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT subject_id) FROM own) / (ha.n * hb.n) AS lift
FROM own a JOIN own b ON a.subject_id = b.subject_id AND a.c < b.c JOIN held ha ON ha.c = a.c JOIN held hb ON hb.c = b.c
GROUP BY a.c, b.c, ha.n, hb.n"""
