"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "carelens",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes: UTC instants and AQE."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; only when unset (as in tests) make one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_uuid_dir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="carelens-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_uuid_dir(path: str) -> bool:
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def scratch_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder under the shared checkpoint root for one job's written tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/carelens-{name}-{uuid.uuid4().hex[:12]}"
