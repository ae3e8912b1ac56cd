"""Mortality feature engineering: what did each record look like before its prediction date?

The pipeline is index dates -> observation window -> per-code aggregate ->
vocabulary -> encoding -> max scaling -> labelled sparse vectors, all one lazy
plan. Features are a long table ``(patient_id, idx, value)``; arrays appear only
at the edges (sparse vectors, SVMLight, MLlib).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import draw, event_kind
from carelens.operators.cohorts import deceased

PREDICTION_DAYS = 30
WINDOW_DAYS = 2000
SPLIT_SEED = 6505
TEST_SHARE = 0.2
#: Parts into which codes are dealt, so that no task gets all rows of one patient.
CODE_PARTS = 4


def index_dates(events: DataFrame, mortality: DataFrame, prediction_days: int = PREDICTION_DAYS) -> DataFrame:
    """Prediction date per patient: death day minus ``prediction_days`` for the deceased (with or
    without events), else the latest event date, rows with null values included."""
    last = events.groupBy("patient_id").agg(F.max("event_date").alias("last_date"))
    dead = deceased(mortality)
    return (dead.join(last, "patient_id", "full")
            .select("patient_id",
                    F.coalesce(F.date_sub("death_date", prediction_days), F.col("last_date")).alias("index_date")))


def prediction_dates(events: DataFrame, mortality: DataFrame) -> DataFrame:
    """index_dates with each patient's label: 1 when listed as deceased, else 0."""
    dead = deceased(mortality).select("patient_id", F.lit(1).alias("label"))
    return (index_dates(events, mortality).join(dead, "patient_id", "left")
            .select("patient_id", "index_date", F.coalesce("label", F.lit(0)).cast("int").alias("label")))


def event_offsets(events: DataFrame, dates: DataFrame) -> DataFrame:
    """Every event with its patient's label and days_before = index date - event date.

    ``dates`` is a written table of ``prediction_dates``: the log then meets it in one plain join, whose
    partitions the planner can split when one patient holds much of the log.
    """
    return (events.select("patient_id", "event_id", "event_date", "value")
            .join(dates, "patient_id", "inner")
            .select("patient_id", "event_id", "event_date", "value", "label",
                    F.datediff("index_date", "event_date").alias("days_before")))


def in_window(days_before, days: int = WINDOW_DAYS):
    return (days_before >= 0) & (days_before <= days)


def observation_window(events: DataFrame, index: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows with 0 <= index date - event date <= days, both ends inclusive; nulls and repeats stay."""
    return (events.select("patient_id", "event_id", "event_date", "value")
            .join(index, "patient_id", "inner")
            .where(in_window(F.datediff("index_date", "event_date"), days))
            .select("patient_id", "event_id", "event_date", "value"))


def windowed_rows(events: DataFrame, index: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows with a code and a value inside each patient's observation window, added up per day, as
    (patient_id, part, event_id, n, value_sum).

    The log is dealt out once, by patient and part of the codes, and meets the index dates there. All later counts
    per patient, part and code stay in the same tasks, and a patient with much of the log is spread over several.
    """
    part = F.pmod(F.xxhash64("event_id"), F.lit(CODE_PARTS)).cast("int").alias("part")
    rows = (events.where(F.col("event_id").isNotNull() & F.col("value").isNotNull())
            .select("patient_id", part, "event_id", "event_date", "value"))
    dates = index.select("patient_id", "index_date", F.explode(F.sequence(F.lit(0), F.lit(CODE_PARTS - 1))).alias("part"))
    return (rows.join(dates.hint("shuffle_hash"), ["patient_id", "part"])
            .where(in_window(F.datediff("index_date", "event_date"), days))
            .groupBy("patient_id", "part", "event_id", "event_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("value_sum"))
            .select("patient_id", "part", "event_id", "n", "value_sum"))


def _windowed(events: DataFrame, mortality: DataFrame, days: int) -> DataFrame:
    return windowed_rows(events, index_dates(events, mortality), days)


def count_aggregate(windowed: DataFrame) -> DataFrame:
    """Per (patient, code): the number of windowed rows; partial counts combine map-side."""
    return (windowed.groupBy("patient_id", "part", "event_id").agg(F.sum("n").cast("double").alias("value"))
            .select("patient_id", "event_id", "value"))


def typed_aggregate(windowed: DataFrame) -> DataFrame:
    kind = event_kind("event_id")
    return (windowed.where(kind.isNotNull())
            .groupBy("patient_id", "part", "event_id")
            .agg(F.sum(F.when(kind == "LAB", F.col("n").cast("double")).otherwise(F.col("value_sum")))
                 .alias("value"))
            .select("patient_id", "event_id", "value"))


def windowed_counts(events: DataFrame, mortality: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Count of non-null windowed rows per patient and code, every kind of code."""
    return count_aggregate(_windowed(events, mortality, days))


def typed_aggregates(events: DataFrame, mortality: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Windowed aggregate per patient and code: LAB row counts, DIAG and DRUG value sums; other kinds dropped."""
    return typed_aggregate(_windowed(events, mortality, days))


def build_vocabulary(features: DataFrame, code_col: str = "event_id") -> DataFrame:
    """Distinct codes in byte order numbered from 0 without gaps.

    The global window runs over distinct codes only, whose number is bounded by the
    code system rather than by the data volume.
    """
    codes = features.select(code_col).distinct()
    w = Window.orderBy(F.col(code_col))
    return codes.select((F.row_number().over(w) - 1).cast("int").alias("idx"), code_col)


def encode(features: DataFrame, vocabulary: DataFrame, code_col: str = "event_id") -> DataFrame:
    """Replace codes by vocabulary indices; codes the vocabulary lacks are dropped."""
    return features.join(vocabulary, code_col, "inner").select("patient_id", "idx", "value")


def feature_maxima(encoded: DataFrame) -> DataFrame:
    return encoded.groupBy("idx").agg(F.max("value").alias("max_value"))


def max_scale(encoded: DataFrame, maxima: DataFrame | None = None) -> DataFrame:
    """Divide by the per-feature maximum (fitted on ``encoded`` unless given); zero or missing gives 0."""
    if maxima is None:
        maxima = feature_maxima(encoded)
    m = F.col("max_value")
    return (encoded.join(maxima, "idx", "left")
            .select("patient_id", "idx",
                    F.when(m.isNull() | (m == 0), F.lit(0.0)).otherwise(F.col("value") / m).alias("value")))


def outcome_labels(encoded: DataFrame, mortality: DataFrame) -> DataFrame:
    """1 for listed (dead) patients, 0 otherwise, for patients with at least one feature."""
    dead = deceased(mortality).select("patient_id", F.lit(1).alias("__dead"))
    return (encoded.select("patient_id").distinct().join(dead, "patient_id", "left")
            .select("patient_id", F.coalesce("__dead", F.lit(0)).cast("int").alias("label")))


def labelled_features(scaled: DataFrame, mortality: DataFrame) -> DataFrame:
    dead = deceased(mortality).select("patient_id", F.lit(1).alias("__dead"))
    return (scaled.join(dead, "patient_id", "left")
            .select("patient_id", F.coalesce("__dead", F.lit(0)).cast("int").alias("label"),
                    F.col("idx").cast("int"), "value"))


def sparse_vectors(triples: DataFrame, size, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per patient with its (idx, value) pairs in ascending idx and the vector width ``size``.

    A patient's pair list is bounded by the vocabulary width, so the per-patient
    collect is bounded no matter how many raw events the patient has.
    """
    size_col = size if not isinstance(size, int) else F.lit(size)
    grouped = triples.groupBy("patient_id", *extra_cols).agg(
        F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("idx"),
                                             F.col("value").cast("double").alias("value")))).alias("features"))
    return grouped.select("patient_id", *extra_cols, size_col.cast("int").alias("size"), "features")


def split_column(seed: int = SPLIT_SEED, test: float = TEST_SHARE):
    return F.when(draw(seed, F.col("patient_id")) < test, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(labels: DataFrame, seed: int = SPLIT_SEED, test: float = TEST_SHARE) -> DataFrame:
    """Independent md5 draw per patient: 'test' below ``test``, else 'train'."""
    return labels.withColumn("split", split_column(seed, test))


def mortality_features(events: DataFrame, mortality: DataFrame, typed: bool = False,
                       days: int = WINDOW_DAYS) -> dict[str, DataFrame]:
    """The whole labelled feature plan; returns its named stages (all lazy)."""
    agg = typed_aggregates(events, mortality, days) if typed else windowed_counts(events, mortality, days)
    vocab = build_vocabulary(agg)
    encoded = encode(agg, vocab)
    maxima = feature_maxima(encoded)
    scaled = max_scale(encoded, maxima)
    return {"aggregates": agg, "vocabulary": vocab, "encoded": encoded, "maxima": maxima,
            "features": labelled_features(scaled, mortality)}


# Reference SQL (DuckDB) over views named after the tables.
INDEX_CTES = """dead AS (
  SELECT patient_id, min(death_date) AS death_date FROM mortality WHERE patient_id IS NOT NULL GROUP BY patient_id),
last AS (SELECT patient_id, max(event_date) AS last_date FROM event_log GROUP BY patient_id),
idx AS (
  SELECT coalesce(d.patient_id, l.patient_id) AS patient_id,
         coalesce(CAST(d.death_date - INTERVAL 30 DAY AS DATE), l.last_date) AS index_date
  FROM dead d FULL OUTER JOIN last l ON d.patient_id = l.patient_id)"""

WINDOW_CTES = INDEX_CTES + """,
win AS (
  SELECT e.* FROM event_log e JOIN idx i ON e.patient_id = i.patient_id
  WHERE (i.index_date - e.event_date) BETWEEN 0 AND 2000),
cnt AS (
  SELECT patient_id, event_id, count(*)::DOUBLE AS value FROM win
  WHERE event_id IS NOT NULL AND value IS NOT NULL GROUP BY patient_id, event_id)"""

INDEX_DATES_SQL = f"WITH {INDEX_CTES} SELECT patient_id, index_date FROM idx"

EVENT_OFFSETS_SQL = f"""WITH {INDEX_CTES}
SELECT e.patient_id, e.event_id, e.event_date, e.value,
       CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label,
       (i.index_date - e.event_date)::INTEGER AS days_before
FROM event_log e JOIN idx i ON e.patient_id = i.patient_id LEFT JOIN dead d ON e.patient_id = d.patient_id
"""

OBSERVATION_WINDOW_SQL = f"WITH {WINDOW_CTES} SELECT patient_id, event_id, event_date, value FROM win"

WINDOWED_COUNTS_SQL = f"WITH {WINDOW_CTES} SELECT patient_id, event_id, value FROM cnt"

TYPED_AGGREGATES_SQL = f"""WITH {WINDOW_CTES},
typed AS (
  SELECT patient_id, event_id,
         sum(CASE WHEN starts_with(event_id, 'LAB') THEN 1.0 ELSE value END)::DOUBLE AS value
  FROM win WHERE event_id IS NOT NULL AND value IS NOT NULL
    AND (starts_with(event_id, 'LAB') OR starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG'))
  GROUP BY patient_id, event_id)
SELECT patient_id, event_id, value FROM typed"""

FEATURE_VOCABULARY_SQL = f"""WITH {WINDOW_CTES}
SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
FROM (SELECT DISTINCT event_id FROM cnt)"""

MORTALITY_FEATURES_SQL = f"""WITH {WINDOW_CTES},
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM cnt)),
enc AS (SELECT c.patient_id, v.idx, c.value FROM cnt c JOIN voc v ON c.event_id = v.event_id),
mx AS (SELECT idx, max(value) AS m FROM enc GROUP BY idx)
SELECT e.patient_id, CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label, e.idx,
       CASE WHEN mx.m IS NULL OR mx.m = 0 THEN 0.0 ELSE e.value / mx.m END AS value
FROM enc e JOIN mx ON e.idx = mx.idx LEFT JOIN dead d ON e.patient_id = d.patient_id"""

TYPED_MORTALITY_FEATURES_SQL = f"""WITH {WINDOW_CTES},
typed AS (
  SELECT patient_id, event_id,
         sum(CASE WHEN starts_with(event_id, 'LAB') THEN 1.0 ELSE value END)::DOUBLE AS value
  FROM win WHERE event_id IS NOT NULL AND value IS NOT NULL
    AND (starts_with(event_id, 'LAB') OR starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG'))
  GROUP BY patient_id, event_id),
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM typed)),
enc AS (SELECT c.patient_id, v.idx, c.value FROM typed c JOIN voc v ON c.event_id = v.event_id),
mx AS (SELECT idx, max(value) AS m FROM enc GROUP BY idx)
SELECT e.patient_id, CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label, e.idx,
       CASE WHEN mx.m IS NULL OR mx.m = 0 THEN 0.0 ELSE e.value / mx.m END AS value
FROM enc e JOIN mx ON e.idx = mx.idx LEFT JOIN dead d ON e.patient_id = d.patient_id"""

# md5 draw of "a:b" in DuckDB, matching ``draw``.
def draw_sql(*parts: str) -> str:
    text = " || ':' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)
    return f"(('0x' || substr(md5({text}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


_DRAW_PID = draw_sql("6505", "patient_id")

ENCODED_FEATURES_SQL = f"""WITH {WINDOW_CTES},
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM cnt WHERE {_DRAW_PID} >= 0.2))
SELECT c.patient_id, v.idx, c.value FROM cnt c JOIN voc v ON c.event_id = v.event_id"""

MAX_SCALED_FEATURES_SQL = f"""WITH {WINDOW_CTES},
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM cnt WHERE {_DRAW_PID} >= 0.2)),
enc AS (SELECT c.patient_id, v.idx, c.value FROM cnt c JOIN voc v ON c.event_id = v.event_id),
mx AS (SELECT idx, max(value) AS m FROM enc GROUP BY idx)
SELECT e.patient_id, e.idx, CASE WHEN mx.m IS NULL OR mx.m = 0 THEN 0.0 ELSE e.value / mx.m END AS value
FROM enc e JOIN mx ON e.idx = mx.idx"""

OUTCOME_LABELS_SQL = f"""WITH {WINDOW_CTES}
SELECT DISTINCT c.patient_id, CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label
FROM cnt c LEFT JOIN dead d ON c.patient_id = d.patient_id"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {WINDOW_CTES},
lab AS (SELECT DISTINCT c.patient_id, CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS label
        FROM cnt c LEFT JOIN dead d ON c.patient_id = d.patient_id)
SELECT patient_id, label, CASE WHEN {_DRAW_PID} < 0.2 THEN 'test' ELSE 'train' END AS split FROM lab"""

BAGGING_SAMPLES_SQL = f"""WITH {WINDOW_CTES},
tr AS (SELECT DISTINCT patient_id FROM cnt WHERE {_DRAW_PID} >= 0.2)
SELECT m.m::INTEGER AS model_id, tr.patient_id FROM tr, range(1, 6) m(m)
WHERE {draw_sql("6505", "m.m", "tr.patient_id")} < 0.4"""

MODEL_ARTIFACT_SQL = f"""WITH {WINDOW_CTES},
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM cnt))
SELECT v.idx, v.event_id, max(c.value)::BIGINT AS max_count FROM voc v JOIN cnt c ON c.event_id = v.event_id
GROUP BY v.idx, v.event_id"""

PATIENT_SPARSE_VECTORS_SQL = f"""WITH f AS ({MORTALITY_FEATURES_SQL}),
w AS (SELECT count(DISTINCT idx) AS size FROM f)
SELECT patient_id, label, (SELECT size FROM w)::INTEGER AS size,
       list({{'idx': idx, 'value': value}} ORDER BY idx) AS features
FROM f GROUP BY patient_id, label"""

SCORING_FEATURES_SQL = f"""WITH {WINDOW_CTES},
typed AS (
  SELECT patient_id, event_id,
         sum(CASE WHEN starts_with(event_id, 'LAB') THEN 1.0 ELSE value END)::DOUBLE AS value
  FROM win WHERE event_id IS NOT NULL AND value IS NOT NULL
    AND (starts_with(event_id, 'LAB') OR starts_with(event_id, 'DIAG') OR starts_with(event_id, 'DRUG'))
  GROUP BY patient_id, event_id),
tr AS (SELECT * FROM typed WHERE {_DRAW_PID} >= 0.2),
te AS (SELECT * FROM typed WHERE {_DRAW_PID} < 0.2),
voc AS (SELECT (row_number() OVER (ORDER BY event_id) - 1)::INTEGER AS idx, event_id
        FROM (SELECT DISTINCT event_id FROM tr)),
mx AS (SELECT v.idx, max(t.value) AS m FROM tr t JOIN voc v ON t.event_id = v.event_id GROUP BY v.idx)
SELECT te.patient_id,
       list({{'idx': v.idx, 'value': CASE WHEN mx.m IS NULL OR mx.m = 0 THEN 0.0 ELSE te.value / mx.m END}}
            ORDER BY v.idx) AS features
FROM te JOIN voc v ON te.event_id = v.event_id LEFT JOIN mx ON mx.idx = v.idx GROUP BY te.patient_id"""
