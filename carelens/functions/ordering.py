"""Distributed global ordering.

A window with ``orderBy`` and no ``partitionBy`` funnels every row through one
task. ``global_index`` instead cuts the sort key into ranges at sampled keys,
numbers rows inside each range in parallel and adds the row counts of the ranges
before it, so patient-sized orderings stay distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys sampled for each range.
SAMPLED = 50


def range_number(df: DataFrame, order_cols: list[str], buckets: int) -> tuple[Column, int]:
    """A column that numbers ``buckets`` ranges of similar size in the order of the whole key, and the last number.

    The bounds are keys of rows whose hashes are smallest: always the same ones, and spread like all rows where
    keys are mostly distinct.
    """
    sample = df.select(*order_cols).orderBy(F.xxhash64(*order_cols)).limit(buckets * SAMPLED)
    keys = sample.distinct().orderBy(*order_cols).collect()
    bounds = [keys[len(keys) * i // buckets] for i in range(1, buckets)] if len(keys) >= buckets else keys
    if not bounds:
        return F.lit(0), 0
    types = [df.schema[c].dataType for c in order_cols]
    values = F.array(*[F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(b, types, order_cols)]) for b in bounds])
    return F.size(F.filter(values, lambda b: b <= F.struct(*order_cols))), len(bounds)


def global_index(df: DataFrame, order_cols: list[str], name: str = "pos", buckets: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending order of ``order_cols``.

    Ties on all columns are numbered in an arbitrary but complete way, so callers pass
    a unique key as the last column.
    """
    if buckets is None:
        buckets = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    number, last = range_number(df, order_cols, buckets)
    keyed = df.withColumn("__bucket", number)
    counts = {r["__bucket"]: r["n"] for r in keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for b in range(last + 1):
        offsets.append(running)
        running += counts.get(b, 0)
    offset_arr = F.array(*[F.lit(int(o)) for o in offsets])
    w = Window.partitionBy("__bucket").orderBy(*[F.col(c) for c in order_cols])
    return (keyed
            .withColumn(name, (F.row_number().over(w) - 1 + F.element_at(offset_arr, F.col("__bucket") + 1))
                        .cast("long"))
            .drop("__bucket"))


def spread_for_iteration(df: DataFrame) -> DataFrame:
    """Persist an input that an iterative algorithm scans many times, dealt evenly over all task slots so
    that every pass uses them."""
    from pyspark import StorageLevel
    spark = df.sparkSession
    parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
