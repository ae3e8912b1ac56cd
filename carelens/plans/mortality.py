"""Mortality feature jobs: windowed, encoded, scaled, labelled patient features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import features as fx
from carelens.operators.risk_panel import monthly_panel
from carelens.plans.common import event_tables
from carelens.session import scratch_dir
from carelens.sources.artifacts import load_feature_artifacts, save_feature_artifacts
from carelens.sources.svmlight import write_svmlight
from carelens.sources.text import read_event_text, read_vocabulary_text


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a stage as Parquet and continue from the written table, cutting lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_mortality_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             typed: bool = False, days: int = fx.WINDOW_DAYS,
                             write_window_events: bool = False, svmlight: bool = True) -> dict[str, DataFrame]:
    """Run the whole feature pipeline once, writing its stages under ``out_dir``.

    Stages written: index dates, (optionally) the window's events, the vocabulary,
    the scaled triples and SVMLight text. Index dates come from a patient-level
    partial aggregate; the log then meets the patient-sized index table once and is
    reduced to (patient, code) aggregates with map-side combining.
    """
    events, mortality = event_tables(spark, data_dir)
    out = out_dir or scratch_dir(spark, "typed-features" if typed else "mortality-features")
    index = _materialize(spark, fx.index_dates(events, mortality), f"{out}/index_dates")
    if write_window_events:
        events = _materialize(spark, fx.observation_window(events, index, days), f"{out}/window_events")
    windowed = fx.windowed_rows(events, index, days)
    agg = fx.typed_aggregate(windowed) if typed else fx.count_aggregate(windowed)
    agg = _materialize(spark, agg, f"{out}/aggregates")
    vocab = _materialize(spark, fx.build_vocabulary(agg), f"{out}/vocabulary")
    encoded = fx.encode(agg, vocab)
    maxima = fx.feature_maxima(encoded)
    feats = _materialize(spark, fx.labelled_features(fx.max_scale(encoded, maxima), mortality),
                         f"{out}/features")
    vectors = fx.sparse_vectors(feats, vocab.count(), extra_cols=("label",))
    if svmlight:
        write_svmlight(vectors, f"{out}/svmlight")
    return {"index_dates": index, "aggregates": agg, "vocabulary": vocab, "features": feats,
            "vectors": vectors, "out": out}


def mortality_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled, max-scaled event-count features per patient over the 2000 days before the index date.

    Returns (patient_id, label, idx, value), one row per patient and kept code.
    """
    return build_mortality_features(spark, data_dir, out_dir)["features"]


def typed_mortality_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``mortality_feature_build`` with lab counts and diagnosis/drug value sums, writing the
    window's events too."""
    return build_mortality_features(spark, data_dir, out_dir, typed=True, write_window_events=True)["features"]


def index_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction date per patient: death day minus 30 days, or the last event date."""
    events, mortality = event_tables(spark, data_dir)
    return fx.index_dates(events, mortality)


def event_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its patient's label and days between the event and the index date."""
    events, mortality = event_tables(spark, data_dir)
    dates = _materialize(spark, fx.prediction_dates(events, mortality), f"{scratch_dir(spark, 'event-offsets')}/dates")
    return fx.event_offsets(events, dates)


def observation_window_events(spark: SparkSession, data_dir: str, days: int = fx.WINDOW_DAYS) -> DataFrame:
    """Events inside the observation window ending at each patient's index date."""
    events, mortality = event_tables(spark, data_dir)
    return fx.observation_window(events, fx.index_dates(events, mortality), days)


def windowed_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null windowed events counted per patient and code."""
    events, mortality = event_tables(spark, data_dir)
    return fx.windowed_counts(events, mortality)


def typed_aggregate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed lab counts and diagnosis/drug value sums per patient and code."""
    events, mortality = event_tables(spark, data_dir)
    return fx.typed_aggregates(events, mortality)


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct windowed codes in byte order numbered from 0."""
    events, mortality = event_tables(spark, data_dir)
    return fx.build_vocabulary(fx.windowed_counts(events, mortality))


def _train_only(df: DataFrame) -> DataFrame:
    return df.where(fx.split_column() == "train")


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every patient's windowed counts encoded with a vocabulary fitted on training patients only."""
    events, mortality = event_tables(spark, data_dir)
    counts = fx.windowed_counts(events, mortality)
    vocab = fx.build_vocabulary(_train_only(counts))
    return fx.encode(counts, vocab)


def max_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded counts divided by the largest value of their index."""
    return fx.max_scale(encoded_features(spark, data_dir))


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality label (1 dead, 0 alive) of every featured patient."""
    events, mortality = event_tables(spark, data_dir)
    return fx.outcome_labels(fx.windowed_counts(events, mortality), mortality)


def labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(patient_id, label, size, features) for every featured patient."""
    return build_mortality_features(spark, data_dir, svmlight=False)["vectors"]


def patient_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One index-ordered sparse vector of scaled features per patient, with width and label."""
    return labelled_vectors(spark, data_dir).select("patient_id", "label", "size", "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable md5-draw assignment of featured patients to train or test."""
    return fx.train_test_split(outcome_labels(spark, data_dir)).select("patient_id", "label", "split")


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out patients' typed aggregates encoded and scaled with training-fitted artifacts."""
    events, mortality = event_tables(spark, data_dir)
    agg = fx.typed_aggregates(events, mortality).withColumn("split", fx.split_column())
    train = agg.where(F.col("split") == "train")
    vocab = fx.build_vocabulary(train)
    maxima = fx.feature_maxima(fx.encode(train, vocab))
    test = fx.encode(agg.where(F.col("split") == "test"), vocab)
    scaled = fx.max_scale(test, maxima)
    return fx.sparse_vectors(scaled, 0).select("patient_id", "features")


def svmlight_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    with_id: bool = False, with_label: bool = True) -> DataFrame:
    """Write labelled feature vectors as SVMLight lines; returns (patient_id, line)."""
    out = out_dir or scratch_dir(spark, "svmlight")
    vectors = labelled_vectors(spark, data_dir)
    return write_svmlight(vectors, f"{out}/lines", with_id, with_label)


def model_artifact_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit vocabulary and per-feature maxima, save both as tables and load them back."""
    events, mortality = event_tables(spark, data_dir)
    out = out_dir or scratch_dir(spark, "artifacts")
    counts = _materialize(spark, fx.windowed_counts(events, mortality), f"{out}/counts")
    vocab = fx.build_vocabulary(counts)
    maxima = fx.feature_maxima(fx.encode(counts, vocab))
    save_feature_artifacts(vocab, maxima, out)
    vocab2, maxima2 = load_feature_artifacts(spark, out)
    return (vocab2.join(maxima2, "idx", "left")
            .select(F.col("idx").cast("int"), "event_id", F.col("max_value").cast("long").alias("max_count")))


def event_file_features(spark: SparkSession, events_path: str, mortality_path: str, map_path: str, out_dir: str | None = None) -> DataFrame:
    """Labelled features from delimited event and mortality files on a supplied feature map.

    Indices come from the map alone: codes that it lacks are dropped, and new codes at its end change no
    existing row. Also writes the features as SVMLight lines.
    """
    events, mortality = read_event_text(spark, events_path, mortality_path)
    vocabulary = read_vocabulary_text(spark, map_path)
    out = out_dir or scratch_dir(spark, "file-features")
    encoded = _materialize(spark, fx.encode(fx.typed_aggregates(events, mortality), vocabulary), f"{out}/encoded")
    features = _materialize(spark, fx.labelled_features(fx.max_scale(encoded), mortality), f"{out}/features")
    size = (vocabulary.agg(F.max("idx")).first()[0] or 0) + 1
    write_svmlight(fx.sparse_vectors(features, size, extra_cols=("label",)), f"{out}/svmlight")
    return features


def monthly_risk_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's recent history at every month start, and whether death followed within 30 days."""
    return monthly_panel(*event_tables(spark, data_dir))
