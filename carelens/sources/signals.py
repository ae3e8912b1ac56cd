"""Fixed-length recordings packed into arrays for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.tables import SIGNAL_LENGTH

LAYOUTS = ("flat", "channel", "sequence")


def sample_columns(length: int = SIGNAL_LENGTH) -> list[str]:
    return [f"x{i}" for i in range(1, length + 1)]


def position_stats(signals: DataFrame, length: int = SIGNAL_LENGTH) -> list[tuple[float, float]]:
    """(mean, population deviation) of every sample position: one aggregate, 2 x length values."""
    cols = sample_columns(length)
    row = signals.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return [(row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i in range(length)]


def load_signals(signals: DataFrame, layout: str = "flat", length: int = SIGNAL_LENGTH,
                 stats: list[tuple[float, float]] | None = None) -> DataFrame:
    """(signal_id, signal, label) with label = y - 1.

    'flat': standardised array of ``length`` floats; 'channel': the same values as one
    1 x length row; 'sequence': raw values as length rows of one value. A missing sample
    takes its position's mean, which standardises to 0.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; expected one of {LAYOUTS}")
    cols = sample_columns(length)
    label = (F.col("y") - 1).cast("int").alias("label")
    if layout == "sequence":
        means = [m for m, _ in stats or position_stats(signals, length)]
        seq = F.array(*[F.array(F.coalesce(F.col(c), F.lit(m)).cast("float")) for c, m in zip(cols, means)])
        return signals.select("signal_id", seq.alias("signal"), label)
    stats = stats or position_stats(signals, length)
    z = [F.when(F.lit(sd) > 0, F.coalesce((F.col(c) - F.lit(m)) / F.lit(sd), F.lit(0.0))).otherwise(F.lit(0.0)).cast("float")
         for c, (m, sd) in zip(cols, stats)]
    flat = F.array(*z)
    sig = F.array(flat) if layout == "channel" else flat
    return signals.select("signal_id", sig.alias("signal"), label)


