"""Edge cases of the dirty-text parsers, on small rows built here."""

from pyspark.sql import functions as F

from occurlab.functions import parsing as P


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_event_dates(spark):
    got = _one(spark, ["2011-02-28", " 1999-12-31 ", "05/09/1977 00:00:00", "2011-02-30",
                       "19xx-01-01", "00/00/0000", "unknown", "", None, "2011-2-3"], P.event_date)
    assert [str(d) if d else None for d in got] == [
        "2011-02-28", "1999-12-31", "1977-05-09", None, None, None, None, None, None, None]


def test_impossible_days_and_times_give_no_date(spark):
    got = _one(spark, ["12/31/1999 23:59:59", "02/30/2011 00:00:00", "13/09/1977 00:00:00", "05/09/1977 24:00:00",
                       "05/09/1977 23:59:60", "05/09/0000 00:00:00", "0000-01-01", "0001-01-01"], P.event_date)
    assert [str(d) if d else None for d in got] == ["1999-12-31", *[None] * 6, "0001-01-01"]


def test_hhmm_minutes(spark):
    got = _one(spark, ["5", "930.7", "2400", "0930", " 815", "2401", "1260", "abc", "12005",
                       "-5", "", None, "2359", "2460"], P.hhmm_minutes)
    assert got == [5, 570, 0, 570, 495, None, None, None, None, None, None, None, 1439, None]


def test_minutes_format(spark):
    got = _one(spark, [0, 5, 570, 1439, None], P.minutes_to_hhmm, "int")
    assert got == ["00:00", "00:05", "09:30", "23:59", None]


def test_latitudes(spark):
    got = _one(spark, ["403000N", "403000s", "-12.5S", "40300N", "x", " 403000N", "UNK", "",
                       None, "12.5", "1e1"], P.latitude)
    assert got == [40.5, -40.5, 12.5, 40300.0, None, 40.5, None, None, None, 12.5, 10.0]


def test_longitudes(spark):
    got = _one(spark, ["1221500W", "0100000E", "-73.5", "0100000e", "12215W", "200.0"],
               P.longitude)
    assert got == [-122.25, 10.0, -73.5, 10.0, -12215.0, 200.0]


def test_place_missing(spark):
    got = _one(spark, [None, "", " ", "NaN", "None", "NA", " na ", "Nashua", "N/A", "\t"],
               P.place_missing)
    assert got == [True, True, True, True, True, True, False, False, False, True]


def test_count_text(spark):
    got = _one(spark, ["0", "2", "2.0", " 3", None, "", "UNK", "N/A", "?", "two", "300", "-2.7"],
               P.count_text)
    assert got == [0, 2, 2, 3, 0, 0, 0, 0, 0, 0, 300, -2]
