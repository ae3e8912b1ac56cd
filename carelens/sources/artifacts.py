"""Fitted artifacts: vocabularies, per-feature maxima and network weights as Parquet tables, and MLlib models."""

from __future__ import annotations

import numpy as np
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from carelens.operators.sequence_network import VisitNetwork


def save_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_feature_artifacts(vocabulary: DataFrame, maxima: DataFrame, path: str) -> None:
    """Store the vocabulary (idx, event_id) and maxima (idx, max_value) side by side under ``path``."""
    save_table(vocabulary, f"{path}/vocabulary")
    save_table(maxima, f"{path}/maxima")


def load_feature_artifacts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, f"{path}/vocabulary"), load_table(spark, f"{path}/maxima")


def save_network(spark: SparkSession, network: VisitNetwork, weights: np.ndarray, path: str) -> None:
    """Store a visit network: its shape and its weights in one row."""
    row = (network.width, network.units, network.cells, network.layers, network.classes, weights.tolist())
    save_table(spark.createDataFrame([row], "width int, units int, cells int, layers int, classes int, weights array<double>"), path)


def load_network(spark: SparkSession, path: str) -> tuple[VisitNetwork, np.ndarray]:
    *shape, weights = load_table(spark, path).first()
    return VisitNetwork(*shape), np.array(weights)


def save_model(model, path: str) -> None:
    """Store a fitted MLlib model of any kind."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str):
    """The model that ``save_model`` stored, of whichever kind it is."""
    return DefaultParamsReader.loadParamsInstance(path, spark.sparkContext)
