import json

from pyspark.sql import functions as F

from carelens.operators.record_audit import CHECKS, RECORD_AUDIT_SQL, failing_rows
from carelens.plans.audit import TABLES, record_quality_audit
from carelens.sources.tables import read_table
from oracle import compare


def test_counts_match_reference_sql_on_odd_tables(spark, odd_dir):
    ok, msg = compare(record_quality_audit(spark, odd_dir), RECORD_AUDIT_SQL, odd_dir)
    assert ok, msg


def test_quarantine_holds_every_failing_row(spark, small_dir, tmp_path):
    audit = record_quality_audit(spark, small_dir, str(tmp_path))
    ok, msg = compare(audit, RECORD_AUDIT_SQL, small_dir)
    assert ok, msg
    counts = {r.check_name: r.failed for r in audit.collect()}
    assert set(counts) == set(CHECKS)
    rows = spark.read.parquet(f"{tmp_path}/quarantine")
    held = {r.check_name: r.n for r in rows.groupBy("check_name").agg(F.sum("copies").alias("n")).collect()}
    assert held == {c: n for c, n in counts.items() if n}
    assert all(json.loads(r.record)["event_id"] is None for r in rows.where("check_name = 'event_code'").collect())


def test_the_event_log_is_shuffled_once(spark, small_dir):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        found = failing_rows({name: read_table(spark, small_dir, name) for name in TABLES})
        both = found["event_after_death"].unionByName(found["event_repeated"])
        assert "ReusedExchange" in both._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
