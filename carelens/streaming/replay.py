"""Stage a table as an ordered file stream: Parquet folders of one or more consecutive micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from carelens.functions.ordering import global_index

#: The column that tells a row's batch.
BATCH = "stream_batch"
#: Consecutive batches that arrive together lie in one folder, named after this column.
DELIVERY = "delivery"


def delivery_path(path: str, number: int) -> str:
    return f"{path}/stream/{DELIVERY}={number}"


def read_batches(spark, path: str, schema: StructType, numbers: range | None = None) -> DataFrame:
    """The rows of some deliveries (default: all that are there), with their batch numbers."""
    paths = [f"{path}/stream/*"] if numbers is None else [delivery_path(path, n) for n in numbers]
    return spark.read.schema(StructType([*schema.fields]).add(BATCH, LongType())).parquet(*paths)


def stage_ordered_batches(df: DataFrame, order_cols: str | list[str], batch_size: int, path: str, together: int = 1) -> int:
    """Write rows in ascending order of ``order_cols`` as consecutive batches of ``batch_size``, ``together`` to a folder.

    One job writes all folders, and many small ones take longer than the rows in them. Learners take batches by number, so neither the order of arrival nor file times
    matter. Returns the number of batches.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else order_cols
    numbered = global_index(df, order_cols, "__pos").withColumn(BATCH, (F.col("__pos") / batch_size).cast("long")).drop("__pos") \
        .withColumn(DELIVERY, F.floor(F.col(BATCH) / together))
    (numbered.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(DELIVERY).parquet(f"{path}/stream"))
    last = df.sparkSession.read.schema(f"{BATCH} long").parquet(f"{path}/stream").agg(F.max(BATCH)).first()[0]
    return 0 if last is None else int(last) + 1
