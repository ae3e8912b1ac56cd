"""Delimited text sources: header CSV tables, code lists and offset event lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import scratch_dir

CORRUPT = "_corrupt_record"


def read_csv_table(spark: SparkSession, path: str, view_name: str | None = None) -> DataFrame:
    """A header CSV file as an all-text table; lines whose field count differs from the header's are
    dropped, and empty fields read as null. Registers a temp view named after the file stem.

    The field count is checked through the corrupt-record column on a written copy of
    the parsed lines, so the result does not depend on which columns a later query
    happens to read.
    """
    header = spark.read.option("header", True).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + f", `{CORRUPT}` string"
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).schema(schema).csv(path))
    parsed_path = scratch_dir(spark, "csv-parsed")
    raw.write.mode("overwrite").parquet(parsed_path)
    table = spark.read.parquet(parsed_path).where(F.col(CORRUPT).isNull()).select(
        *[F.when(F.col(f"`{c}`") == "", F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c) for c in header])
    stem = path.rstrip("/").rsplit("/", 1)[-1].split(".", 1)[0]
    table.createOrReplaceTempView(view_name or stem)
    return table


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """One code per line (LF, CR or CRLF endings), trimmed and lower-cased; blank lines dropped; distinct."""
    codes = spark.read.text(path).select(F.lower(F.trim("value")).alias("code"))
    return codes.where(F.col("code") != "").distinct()


def offset_event_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Occurrences of each event name (second field) over lines with exactly four comma-separated fields."""
    fields = F.split(F.col(col), ",", -1)
    return (lines.where(F.size(fields) == 4)
            .groupBy(fields[1].alias("event_name")).agg(F.count(F.lit(1)).alias("n")))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    partition_by: list[str] | None = None) -> None:
    """Store a report or pipeline stage as delimited text, overwriting; one folder per partition value."""
    writer = df.write.mode("overwrite").option("sep", sep).option("header", header)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = False) -> DataFrame:
    return spark.read.option("sep", sep).option("header", header).schema(schema).csv(path)


EVENT_TEXT_SCHEMA = "patient_id long, event_id string, event_description string, event_date date, value double"
MORTALITY_TEXT_SCHEMA = "patient_id long, death_date date, label int"
VOCABULARY_TEXT_SCHEMA = "idx int, event_id string"


def read_checked(spark: SparkSession, path: str, schema: str, header: bool = True, sep: str = ",") -> DataFrame:
    """A typed scan of delimited text without its malformed lines: those with another number of fields, or
    a value that doesn't parse. Empty fields are null and fine.

    The parsed lines are written once with their mark, so the rows kept don't depend on the columns that a
    later query reads. The malformed lines stay beside them under ``_corrupt_record``.
    """
    raw = (spark.read.option("header", header).option("sep", sep).option("dateFormat", "yyyy-MM-dd").option("enforceSchema", True)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).schema(f"{schema}, {CORRUPT} string").csv(path))
    parsed_path = scratch_dir(spark, "text-parsed")
    raw.write.parquet(parsed_path)
    return spark.read.parquet(parsed_path).where(F.col(CORRUPT).isNull()).drop(CORRUPT)


def read_event_text(spark: SparkSession, events_path: str, mortality_path: str, header: bool = True,
                    sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Delimited event-log and mortality files (dates as yyyy-MM-dd), with or without a header line, giving
    the same columns as the Parquet tables."""
    return (read_checked(spark, events_path, EVENT_TEXT_SCHEMA, header, sep),
            read_checked(spark, mortality_path, MORTALITY_TEXT_SCHEMA, header, sep))


def read_vocabulary_text(spark: SparkSession, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """A supplied feature vocabulary (idx, event_id), comma- or space-separated."""
    return read_checked(spark, path, VOCABULARY_TEXT_SCHEMA, header, sep)


#: How delivered event text is written: quotes doubled, every field quoted, line breaks allowed, null as \\N.
DELIVERY_OPTIONS = {"lineSep": "\n", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false"}


def deliver_text(df: DataFrame, path: str) -> None:
    """Add rows to a folder of comma-separated text without header, as further files. They are compressed and bounded
    in length, as each is read by one task."""
    df.write.mode("append").options(**DELIVERY_OPTIONS, quoteAll="true", emptyValue="", compression="gzip", maxRecordsPerFile=1_000_000).csv(path)


def register_event_tables(spark: SparkSession, events_path: str, mortality_path: str, schema: str = "default") -> None:
    """SQL tables ``events`` and ``mortality`` over two folders of text, and views ``alive_events`` and ``dead_events``.

    The tables are views that list their folder whenever they are queried, so files delivered later show at once;
    a table with a location would keep the list of its first query. A patient listed in ``mortality`` is dead.
    Registering again replaces all four by the same.
    """
    options = ", ".join(f"'{k}' = '{v}'".replace("\\", "\\\\") for k, v in DELIVERY_OPTIONS.items())
    for name, path, columns in (("events", events_path, EVENT_TEXT_SCHEMA), ("mortality", mortality_path, MORTALITY_TEXT_SCHEMA)):
        typed = ", ".join(f"CAST(_c{i} AS {kind}) AS {column}" for i, (column, kind) in enumerate(c.split() for c in columns.split(", ")))
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT {typed} FROM csv.`{path}` WITH ({options})")
    for name, kind in (("dead_events", "SEMI"), ("alive_events", "ANTI")):
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT e.* FROM {schema}.events e LEFT {kind} JOIN {schema}.mortality m "
                  "ON e.patient_id = m.patient_id")
