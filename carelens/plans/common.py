"""Shared table loading for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.sources.tables import read_table

EVENT_COLUMNS = ["patient_id", "event_id", "event_date", "value"]
MORTALITY_COLUMNS = ["patient_id", "death_date", "label"]


def event_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The event log (the columns the jobs use) and the mortality list, both validated."""
    return (read_table(spark, data_dir, "event_log", EVENT_COLUMNS),
            read_table(spark, data_dir, "mortality", MORTALITY_COLUMNS))


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent zero-argument callables from a few driver threads; results in input order.

    Each callable submits its own Spark jobs; overlapping them keeps the cluster busy
    while another job's driver-side step (an optimiser update, a model collect) runs.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
