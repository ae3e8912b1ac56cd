"""SQL tables over text folders: values survive, and later files show without registering anew."""

import datetime as dt

from carelens.plans.cohort_report import cohort_activity_by_year
from carelens.sources.text import EVENT_TEXT_SCHEMA, MORTALITY_TEXT_SCHEMA, deliver_text, register_event_tables

# Made-up events with text that is awkward on purpose.
TEXTS = ['a "quoted", word', "two\nlines", "back\\slash\\", " spaced ", "", None, "\r\n", '"', "é,'漢", "\\\"", "#x", "NULL"]


def test_later_deliveries_show_and_values_survive(spark, tmp_path):
    day = dt.date(2005, 3, 1)
    first = [(i, f"DIAG{i}", t, day, [None, 0.1, -1e300][i % 3]) for i, t in enumerate(TEXTS)] + [(0, None, None, day, None)] * 2
    second = [(1, "LAB1", "x", dt.date(3105, 1, 1), 1.0), (2, "LAB1", "x", dt.date(2005, 1, 1), 1.0)]
    dead = [(1, day, 1), (None, day, 1), (1, day, 0)]
    events, mortality = str(tmp_path / "events"), str(tmp_path / "mortality")
    deliver_text(spark.createDataFrame(first, EVENT_TEXT_SCHEMA), events)
    deliver_text(spark.createDataFrame(dead, MORTALITY_TEXT_SCHEMA), mortality)
    for _ in range(2):
        register_event_tables(spark, events, mortality)
    assert sorted(map(tuple, spark.sql("SELECT * FROM default.events").collect()), key=str) == sorted(first, key=str)
    assert sorted(map(tuple, spark.sql("SELECT * FROM default.mortality").collect()), key=str) == sorted(dead, key=str)
    assert sorted(map(tuple, cohort_activity_by_year(spark).collect())) == [("alive", 2005, 13, 11), ("dead", 2005, 1, 1)]
    deliver_text(spark.createDataFrame(second, EVENT_TEXT_SCHEMA), events)
    assert sorted(map(tuple, cohort_activity_by_year(spark).collect())) == \
        [("alive", 2005, 14, 11), ("dead", 2005, 1, 1), ("dead", 3105, 1, 1)]


def test_deliveries_are_compressed(spark, tmp_path):
    deliver_text(spark.range(5), str(tmp_path / "ids"))
    assert list((tmp_path / "ids").glob("*.csv.gz")) and not list((tmp_path / "ids").glob("*.csv"))
