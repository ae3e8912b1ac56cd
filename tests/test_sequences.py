"""Visit sequences and distributed ordering."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from carelens.functions.ordering import global_index, range_number
from carelens.operators import sequences as sq


def test_icd9_rollup_examples(spark):
    codes = ["V1046", "V090", "135", "1890", "19889", "E9352", "E935", "38"]
    df = spark.createDataFrame([(1, 1, i, c) for i, c in enumerate(codes)] + [(1, 1, 99, None)],
                               "subject_id long, hadm_id long, seq_num int, icd9_code string")
    got = [r["category"] for r in sq.rollup_icd9(df).orderBy("seq_num").collect()]
    assert got == ["V10", "V09", "135", "189", "198", "E935", "E935", "38"]


def test_codemap_visits_and_batches(spark):
    dx = spark.createDataFrame([(1, 10, 1, "4019"), (1, 11, 1, "4019"), (1, 11, 2, "25000"), (2, 12, 1, "0389"),
                                (3, 13, 1, "9999")], "subject_id long, hadm_id long, seq_num int, icd9_code string")
    adm = spark.createDataFrame([(10, 1, dt.datetime(2010, 1, 1, 1)), (11, 1, dt.datetime(2010, 1, 1, 23)),
                                 (12, 2, dt.datetime(2011, 1, 1)), (13, 3, dt.datetime(2011, 1, 1))],
                                "hadm_id long, subject_id long, admit_time timestamp")
    out = spark.createDataFrame([(1, "train", 1), (2, "train", 0), (3, "test", -1)],
                                "subject_id long, split string, mortality int")
    cats = sq.rollup_icd9(dx)
    codemap = {r["code"]: r["idx"] for r in sq.build_codemap(cats, out).collect()}
    assert codemap == {"038": 0, "250": 1, "401": 2}
    visits = sq.daily_visits(cats, adm, sq.build_codemap(cats, out)).collect()
    assert {(r["patient_id"], tuple(r["codes"])) for r in visits} == {(1, (1, 2, 2)), (2, (0,))}
    seqs = sq.visit_sequences(sq.daily_visits(cats, adm, sq.build_codemap(cats, out)), out)
    mh = {r["patient_id"]: r["matrix"] for r in sq.multi_hot(seqs, 3).collect()}
    assert mh[1] == [[0, 1, 1]]
    batches = sq.padded_batches(seqs, 1).collect()
    assert sorted((r["batch_id"], r["position"], r["patient_id"]) for r in batches) == [(0, 0, 1), (1, 0, 2)]


def test_padding_to_batch_longest(spark):
    seqs = spark.createDataFrame([("train", 1, 0, [[1]]), ("train", 2, 0, [[1], [2], [3]]), ("train", 3, 0, [[4], [5]])],
                                 "split string, patient_id long, label int, visits array<array<int>>")
    rows = sorted(sq.padded_batches(seqs, 2).collect(), key=lambda r: (r["batch_id"], r["position"]))
    assert [(r["batch_id"], r["position"], r["patient_id"], r["length"]) for r in rows] == \
        [(0, 0, 2, 3), (0, 1, 1, 1), (1, 0, 3, 2)]
    assert rows[1]["visits"] == [[1], [], []]


def test_global_index_matches_sort(spark):
    rng = np.random.default_rng(5)
    vals = rng.permutation(500).tolist()
    df = spark.createDataFrame([(int(v), f"id{v:05d}") for v in vals], "k long, s string")
    got = {r["k"]: r["pos"] for r in global_index(df, ["k"], "pos", buckets=7).collect()}
    assert got == {v: v for v in range(500)}
    got_s = {r["s"]: r["pos"] for r in global_index(df, ["s"], "pos", buckets=5).collect()}
    assert got_s == {s: i for i, s in enumerate(sorted(got_s))}


def test_global_index_with_a_hot_leading_value(spark):
    rows = [(7 if i % 3 == 0 else i, i) for i in range(600)]
    df = spark.createDataFrame(rows, "k long, id long")
    got = {r["id"]: r["pos"] for r in global_index(df, ["k", "id"], "pos", buckets=6).collect()}
    want = {rid: pos for pos, (_, rid) in enumerate(sorted(rows))}
    assert got == want


def test_long_common_starts_and_equal_leading_keys_spread_over_the_ranges(spark):
    rows = spark.range(5000).select(F.concat(F.lit("patient-number-"), F.lpad(F.col("id").cast("string"), 9, "0")).alias("s"),
                                    F.lit(2001).alias("year"), (F.col("id") * 7919 % 5003).alias("id"))
    for keys in (["s"], ["year", "id"]):
        number, last = range_number(rows, keys, 8)
        sizes = [r["count"] for r in rows.groupBy(number.alias("b")).count().collect()]
        assert last == 7 and len(sizes) == 8 and max(sizes) < 2 * 5000 / 8
        got = [r.pos for r in global_index(rows, keys, "pos", 8).orderBy(*keys).collect()]
        assert got == list(range(5000))
