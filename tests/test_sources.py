"""Sources and sinks: round trips and malformed input on files made for the test."""

# Every patient, code, record and text line below is made up for these tests; malformed lines are malformed on purpose.

import os
import tempfile

import pytest

from carelens.sources import svmlight, text
from carelens.sources.signals import load_signals


def test_svmlight_round_trip_and_odd_lines(spark):
    samples = spark.createDataFrame([(2, 1, [(3, 0.125), (0, 1.0)]), (1, 0, []), (3, 0, [(1, 1 / 3)])],
                                    "patient_id long, label int, features array<struct<idx:int,value:double>>")
    out = tempfile.mkdtemp(prefix="svm-")
    lines = {r["patient_id"]: r["line"] for r in svmlight.write_svmlight(samples, out, with_id=True).collect()}
    assert lines[2] == "2 1 0:1.000000 3:0.125000" and lines[1] == "1 0" and lines[3] == "3 0 1:0.333333"
    back = {r["patient_id"]: r for r in svmlight.read_svmlight(spark, out, with_id=True).collect()}
    assert back[2]["label"] == 1 and [(p["idx"], p["value"]) for p in back[2]["features"]] == [(0, 1.0), (3, 0.125)]
    assert back[1]["features"] == []
    odd = spark.createDataFrame([("7 1.0 4:2 0:1 ",), ("",), ("8\t0\t",), ("\t ",)], "value string")
    rows = {r["patient_id"]: r for r in svmlight.parse_svmlight(odd).collect()}
    assert set(rows) == {7, 8}
    assert rows[7]["label"] == 1 and [p["idx"] for p in rows[7]["features"]] == [0, 4]
    no_id = svmlight.parse_svmlight(spark.createDataFrame([("1 2:0.5",)], "value string"), with_id=False).first()
    assert no_id["label"] == 1 and no_id["features"][0]["idx"] == 2


def test_csv_table_drops_malformed_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "labs.csv")
    with open(path, "w") as f:
        f.write('member_id,name,value\n1,"Glucose, Serum",5\n2,x\n3,a,b,c\n4,,\n 5 ,Y,"1,2"\n')
    rows = text.read_csv_table(spark, path).collect()
    assert [tuple(r) for r in rows] == [("1", "Glucose, Serum", "5"), ("4", None, None), (" 5 ", "Y", "1,2")]
    assert spark.sql("select count(*) from labs").first()[0] == 3


def test_code_list_mixed_line_ends(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    with open(os.path.join(folder, "codes.txt"), "wb") as f:
        f.write(b"Metforal \r\n\r\n  ACARBOR\rglucatrin \nmetforal\n\n")
    codes = sorted(r["code"] for r in text.read_code_list(spark, folder).collect())
    assert codes == ["acarbor", "glucatrin", "metforal"]


def test_offset_lines_need_four_fields(spark):
    lines = spark.createDataFrame([("1,DIAG1,3,1.0",), ("1,DIAG1,4,",), ("2,,5,1",), ("3,DIAG1,5",),
                                   ("4,LAB2,1,2,9",)], "value string")
    got = {r["event_name"]: r["n"] for r in text.offset_event_counts(lines).collect()}
    assert got == {"DIAG1": 2, "": 1}


def test_signal_layouts(spark):
    cols = ", ".join(f"x{i} float" for i in range(1, 179))
    rows = [tuple([i, 3.0] + [float(i * j % 7) for j in range(2, 179)] + [1 + i % 5]) for i in range(3)]
    df = spark.createDataFrame(rows, f"signal_id long, {cols}, y int")
    flat = load_signals(df).orderBy("signal_id").collect()
    assert len(flat[0]["signal"]) == 178 and flat[1]["label"] == 1
    col0 = [r["signal"][0] for r in flat]
    assert col0 == [0.0, 0.0, 0.0]
    assert abs(sum(r["signal"][1] for r in flat)) < 1e-5
    assert len(load_signals(df, "channel").first()["signal"]) == 1
    seq = load_signals(df, "sequence").orderBy("signal_id").collect()
    assert len(seq[2]["signal"]) == 178 and seq[2]["signal"][1] == [4.0]
    with pytest.raises(ValueError):
        load_signals(df, "square")


def test_event_text_reader_with_and_without_header(spark):
    import datetime as dt
    from carelens.operators import features as fx
    folder = tempfile.mkdtemp(prefix="events-")
    with open(os.path.join(folder, "events.csv"), "w") as f:
        f.write("patient_id,event_id,event_description,timestamp,value\n"
                "1,DIAG1,Some text,2014-01-01,1.0\nx,DIAG1,bad id,2014-01-01,1\n1,DIAG1,bad day,soon,1\n"
                "1,DIAG1,short,2014-01-01\n1,DIAG1,long,2014-01-01,1,2\n1,DIAG1,bad number,2014-01-01,1..2\n1,LAB2,\"Glucose, serum\",2014-01-05,\n")
    with open(os.path.join(folder, "mortality.csv"), "w") as f:
        f.write("patient_id,timestamp,label\n1,2014-03-04,1\n")
    events, mortality = text.read_event_text(spark, os.path.join(folder, "events.csv"),
                                             os.path.join(folder, "mortality.csv"))
    assert events.count() == len(events.collect()) == events.select("event_id").count() == 2
    assert events.where("value is null").count() == 1
    idx = fx.index_dates(events, mortality).first()
    assert idx["index_date"] == dt.date(2014, 2, 2)
    with open(os.path.join(folder, "vocab.txt"), "w") as f:
        f.write("0 DIAG1\n1 LAB2\n")
    voc = text.read_vocabulary_text(spark, os.path.join(folder, "vocab.txt"), header=False, sep=" ")
    assert [tuple(r) for r in voc.orderBy("idx").collect()] == [(0, "DIAG1"), (1, "LAB2")]
