"""Feature pipeline edges on hand-built rows."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import datetime as dt

from pyspark.sql import functions as F

from carelens.operators import features as fx

EV = "patient_id long, event_id string, event_date date, value double"
MORT = "patient_id long, death_date date, label int"
D = dt.date


def test_index_dates_dead_without_events_and_alive_last_event(spark):
    events = spark.createDataFrame([(1, "DIAG1", D(2010, 1, 1), 1.0), (1, "LAB1", D(2011, 5, 5), None),
                                    (2, "DIAG1", D(2012, 1, 1), 1.0)], EV)
    # patient 3 died without any event; patient 2 is listed twice, earliest date wins; null id ignored
    mort = spark.createDataFrame([(3, D(2014, 3, 4), 1), (2, D(2013, 1, 10), 1), (2, D(2013, 6, 1), 0),
                                  (None, D(2000, 1, 1), 1)], MORT)
    got = {r["patient_id"]: r["index_date"] for r in fx.index_dates(events, mort).collect()}
    assert got == {1: D(2011, 5, 5), 2: D(2012, 12, 11), 3: D(2014, 2, 2)}


def test_window_edges_inclusive(spark):
    death = D(2010, 7, 2)
    idx = death - dt.timedelta(days=30)
    rows = [(1, "DIAG1", idx - dt.timedelta(days=d), 1.0) for d in (-1, 0, 1000, 2000, 2001)]
    events = spark.createDataFrame(rows, EV)
    mort = spark.createDataFrame([(1, death, 1)], MORT)
    kept = sorted(r["event_date"] for r in fx.observation_window(events, fx.index_dates(events, mort)).collect())
    assert kept == sorted([idx, idx - dt.timedelta(days=1000), idx - dt.timedelta(days=2000)])


def test_counts_and_typed_aggregates(spark):
    base = D(2012, 1, 1)
    rows = [(1, "DIAG1", base, 1.0), (1, "DIAG2", base, 1.0), (1, "DRUG1", base, 1.0), (1, "DRUG1", base, 1.0)]
    rows += [(1, "LAB1", base, 5.0)] * 4 + [(1, "LAB1", base, None), (1, None, base, 1.0), (1, "PROC1", base, 1.0)]
    events = spark.createDataFrame(rows, EV)
    mort = spark.createDataFrame([], MORT)
    counts = {r["event_id"]: r["value"] for r in fx.windowed_counts(events, mort).collect()}
    assert counts == {"DIAG1": 1.0, "DIAG2": 1.0, "DRUG1": 2.0, "LAB1": 4.0, "PROC1": 1.0}
    typed = {r["event_id"]: r["value"] for r in fx.typed_aggregates(events, mort).collect()}
    assert typed == {"DIAG1": 1.0, "DIAG2": 1.0, "DRUG1": 2.0, "LAB1": 4.0}


def test_max_scaling_and_zero_maximum(spark):
    enc = spark.createDataFrame([(1, 0, 2.0), (2, 0, 5.0), (1, 1, 2.0), (2, 1, 4.0), (3, 2, 0.0)],
                                "patient_id long, idx int, value double")
    got = {(r["patient_id"], r["idx"]): r["value"] for r in fx.max_scale(enc).collect()}
    assert got == {(1, 0): 0.4, (2, 0): 1.0, (1, 1): 0.5, (2, 1): 1.0, (3, 2): 0.0}


def test_vocabulary_byte_order_and_independent_of_repeats(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), ("a",), ("DIAG10",), ("DIAG9",)], "event_id string")
    vocab = [r["event_id"] for r in fx.build_vocabulary(df).orderBy("idx").collect()]
    assert vocab == sorted({"b", "B", "a", "DIAG10", "DIAG9"}, key=lambda s: s.encode())


def test_sparse_vectors_width(spark):
    triples = spark.createDataFrame([(1, 2, 0.5), (1, 0, 1.0), (2, 1, 1.0)], "patient_id long, idx int, value double")
    rows = {r["patient_id"]: r for r in fx.sparse_vectors(triples, 3).collect()}
    assert rows[1]["size"] == 3 and [p["idx"] for p in rows[1]["features"]] == [0, 2]
    assert [p["idx"] for p in rows[2]["features"]] == [1]


def test_split_draw_is_md5_based_and_row_independent(spark):
    import hashlib
    df = spark.range(1, 200).select(F.col("id").alias("patient_id"))
    got = {r["patient_id"]: r["split"] for r in fx.train_test_split(df).collect()}
    for pid, split in got.items():
        d = int(hashlib.md5(f"6505:{pid}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert split == ("test" if d < 0.2 else "train")


def test_vectors_come_from_written_features(spark, small_dir):
    """Each use of the vectors would otherwise count the whole event log again."""
    from carelens.plans.mortality import labelled_vectors
    assert "event_log" not in labelled_vectors(spark, small_dir)._jdf.queryExecution().toString()
