"""Column functions on small hand-made rows, including malformed ones."""

import datetime as dt

from paddock.functions.columns import (
    combine_date_time,
    duration_text_ms,
    full_name,
    lap_time_ms,
    position_score,
    stop_duration_ms,
)

MISSING = "\\N"


def test_full_name_is_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("Ana", "Lopez"), (None, "Lopez"), ("Ana", None)], "f string, s string")
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == ["Ana Lopez", None, None]


def test_combine_date_time_never_fails(spark):
    rows = [(dt.date(2021, 3, 28), "15:10:00"), (dt.date(2021, 3, 28), "25:61:00"), (dt.date(2021, 3, 28), MISSING),
            (None, "15:10:00"), (dt.date(2021, 3, 28), None)]
    df = spark.createDataFrame(rows, "d date, t string")
    out = [r[0] for r in df.select(combine_date_time("d", "t")).collect()]
    assert out[0] == dt.datetime(2021, 3, 28, 15, 10)
    assert out[1:] == [None, None, None, None]


def test_lap_time_ms(spark):
    texts = ["1:47.109", " 1:05.002 ", "", MISSING, None, "1:5.002", "47.109", "10:00.000x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(lap_time_ms("t")).collect()] == [107109, 65002, None, None, None, None, None, None]


def test_stop_duration(spark):
    rows = [(None, "23.4"), (None, "23"), (None, "1:02.5"), (None, "junk"), (None, None), (30866, "30.866"),
            (None, "0.0005")]
    df = spark.createDataFrame(rows, "ms int, d string")
    out = [r[0] for r in df.select(stop_duration_ms("ms", "d")).collect()]
    assert out == [23400, 23000, 62500, None, None, 30866, 1]
    assert df.select(duration_text_ms("d")).collect()[2][0] == 62500


def test_position_score(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p int")
    assert [r[0] for r in df.select(position_score("p")).collect()] == [10, 1, None]
