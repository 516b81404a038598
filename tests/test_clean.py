"""Row-level cleaning operators and CSV reading options, on small rows built here."""

import datetime as dt
import tempfile

import pytest

from occurlab.operators import clean as K
from occurlab.sources.csv_io import read_csv, write_csv


def test_select_existing(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert K.select_existing(df, ["c", "x", "a"]).columns == ["c", "a"]
    with pytest.raises(ValueError):
        K.select_existing(df, ["a"], required=["x"])


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(" 3.5",), ("x",), (None,), ("-2",), ("12D",)], "v string")
    got = [r[0] for r in K.coerce_numeric(df, ["v"]).collect()]
    assert got == [3.5, None, None, -2.0, None]
    got = [r[0] for r in K.coerce_numeric(df, ["v"], fill=0, dtype="bigint").collect()]
    assert got == [3, 0, 0, -2, 0]


def test_drop_missing_text_and_bounds(spark):
    rows = [("Nashua", 10.0, 20.0), (" na ", 0.0, 0.0), ("NA", 1.0, 1.0), ("x", 91.0, 0.0),
            ("y", None, 5.0), ("z", -90.0, 180.0)]
    df = spark.createDataFrame(rows, "city string, latitude double, longitude double")
    kept = K.filter_geo_bounds(K.drop_missing_text(df, ["city"]))
    assert sorted(r["city"] for r in kept.collect()) == [" na ", "Nashua", "z"]


def test_dates_times_and_age(spark):
    df = spark.createDataFrame([("2010-05-01", "930", 2000.0), ("1979-12-31", "2460", 2011.0),
                                ("bad", None, None)], "d string, t string, y double")
    out = K.derive_age(K.normalize_hhmm(K.parse_dates(df, "d", "yr"), "t"), "d", "y", "age")
    rows = out.collect()
    assert rows[0]["d"] == dt.date(2010, 5, 1) and rows[0]["yr"] == 2010
    assert rows[0]["t"] == "09:30" and rows[1]["t"] is None
    assert rows[0]["age"] == 10.0 and rows[1]["age"] is None and rows[2]["age"] is None
    assert K.filter_since(K.parse_dates(df, "d"), "d").count() == 1


def test_impute_mean_time(spark):
    df = spark.createDataFrame([("0002",), ("0003",), (None,)], "t string")
    assert [r[0] for r in K.impute_mean_time(df, "t").collect()] == ["00:02", "00:03", "00:02"]
    df = spark.createDataFrame([("2300",), ("0100",), ("abc",)], "t string")
    assert [r[0] for r in K.impute_mean_time(df, "t").collect()] == ["23:00", "01:00", "12:00"]


def test_read_csv_modes(spark):
    df = spark.createDataFrame([(1, "2011-02-28", "NA", "NONE"), (2, "2011-02-30", "x", None)],
                               "id int, d string, s string, u string")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    write_csv(df, path)
    inferred = {r["id"]: r for r in read_csv(spark, path, date_cols=("d",)).collect()}
    assert inferred[1]["d"] == dt.date(2011, 2, 28) and inferred[2]["d"] is None
    assert inferred[1]["s"] is None and inferred[1]["u"] == "NONE"
    text = read_csv(spark, path, all_string=True)
    assert dict(text.dtypes)["id"] == "string"
