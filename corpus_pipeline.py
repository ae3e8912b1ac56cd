"""From raw documents to packed training sequences: the stages of the corpus pipeline, in order.

Each stage takes the session, the documents that the stage before kept, and the data folder. All but the last
return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructField, StructType

from carelens.llm import decontamination, near_duplicates, packing, quality, suffix_dedup
from carelens.llm.text import written


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    judged = quality.judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.filter("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur in more than one place; documents of which nothing is left go."""
    others = [f.name for f in docs.schema if f.name not in ("doc_id", "text")]
    # The other columns travel as one, so that none clashes with an added one; each may hold nulls, as in Parquet.
    row = StructType([StructField(c, docs.schema[c].dataType) for c in others])
    packed = docs.select("doc_id", "text", F.struct(*others).cast(row).alias("others"))
    cut = suffix_dedup.remove_repeated_bytes(packed, readable=True).filter("n_removed = 0 or length(kept) > 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    values = {c: F.col("others")[c] for c in others} | {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in others:
        n_chars = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(values["n_chars"])
        values["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return cut.select(*(values[c].alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; fewer than eight equal words can be there by chance."""
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("row_key"))
    found = decontamination.find_overlaps(keyed.select(F.col("row_key").alias("doc_id"), "document.text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    contaminated = written(found.filter("matched >= 8").select(F.col("doc_id").alias("row_key")).distinct(), "contaminated")
    return keyed.join(contaminated, "row_key", "left_anti").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written, and the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
