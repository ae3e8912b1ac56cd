"""Sums of arrays over all tasks of an iterative fit: one small Spark job per pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Arrays added up in one place; with more tasks they are added in groups first.
TOGETHER = 64


def pass_tasks(spark: SparkSession) -> int:
    """Tasks for one pass of an iterative fit: enough for all cores, however many partitions the rows have, as each
    sends an array as large as the model."""
    return max(TOGETHER // 2, spark.sparkContext.defaultParallelism)


def flat_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Indices and values of a batch's (idx, value) pairs end to end, and where each row's begin."""
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0), np.int64)
    pairs = column.flatten()
    return (np.asarray(pc.struct_field(pairs, "idx"), np.int64), np.asarray(pc.struct_field(pairs, "value"), float),
            np.append(0, np.cumsum(lengths)))


def task_sum(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], tasks: int) -> np.ndarray:
    """The sum of the arrays that ``compute`` makes of each task's batches (zeros where there are none).

    ``tasks`` is the number of partitions of ``rows``. The driver receives one array for every 64 tasks.
    """
    def run(batches):
        yield pa.RecordBatch.from_arrays([pa.array([np.asarray(compute(batches), float).tobytes()], pa.binary())], ["v"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"v": pa.array([total(table["v"].to_pylist()).tobytes()], pa.binary())})

    def total(arrays: list[bytes]) -> np.ndarray:
        out = np.frombuffer(arrays[0]).copy()
        for a in arrays[1:]:
            out += np.frombuffer(a)
        return out

    sums = rows.mapInArrow(run, "v binary")
    if tasks > TOGETHER:
        sums = sums.groupBy((F.spark_partition_id() / TOGETHER).cast("int")).applyInArrow(add, "v binary")
    return total([bytes(r.v) for r in sums.collect()])
