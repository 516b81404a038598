"""Imputation rules and line reductions on small rows built here."""

from pyspark.sql import functions as F

from occurlab.operators import impute as I
from occurlab.operators.reduce import first_non_null, latest_by
from occurlab.plans.master import RawTables, build_stages
from occurlab.session import materialize
from occurlab.sources.raw import AIRCRAFT, INJURY, NARRATIVES, OCCURRENCES


def test_first_non_null_mixes_lines(spark):
    df = spark.createDataFrame([(1, "e", None, "X"), (2, "e", "B", "Y"), (3, "f", None, None)],
                               "row_id int, k string, a string, b string")
    got = {r["k"]: (r["a"], r["b"]) for r in first_non_null(df, "k", ["a", "b"], "row_id").collect()}
    assert got == {"e": ("B", "X"), "f": (None, None)}


def test_latest_by_breaks_ties_on_line_number(spark):
    df = spark.createDataFrame([(1, "e", 5, "old"), (2, "e", 7, "new"), (3, "e", 7, "newest"),
                                (4, "f", 1, "only")], "row_id int, k string, t int, v string")
    got = {r["k"]: r["v"] for r in latest_by(df, "k", ["t", "row_id"]).collect()}
    assert got == {"e": "newest", "f": "only"}


def test_group_mode_smallest_on_ties_and_default(spark):
    df = spark.createDataFrame([(1, "A", 2.0), (2, "A", 2.0), (3, "A", 1.0), (4, "A", 1.0),
                                (5, "A", None), (6, "B", None)], "i int, g string, v double")
    got = dict(I.impute_group_mode(df, "v", "g", 1.0).where(F.col("i") >= 5)
               .select("i", "v").collect())
    assert got == {5: 1.0, 6: 1.0}


def test_group_median_then_global(spark):
    df = spark.createDataFrame([(1, "A", 2.0), (2, "A", 4.0), (3, "A", None), (4, "B", None),
                                (5, "C", 10.0)], "i int, g string, v double")
    got = dict(I.impute_group_median(df, "v", "g").select("i", "v").collect())
    assert got[3] == 3.0 and got[4] == 4.0  # global median of 2, 4, 10


def test_bounded_median(spark):
    rows = [(1, "M", 1990.0, 2000), (2, "M", 1995.0, 2000), (3, "M", 2010.0, 2012),
            (4, "M", None, 2000), (5, "M", 2005.0, 2000), (6, "N", None, 1985),
            (7, "N", 2000.0, 1985)]
    df = spark.createDataFrame(rows, "i int, g string, v double, y int")
    got = dict(I.impute_bounded_median(df, "v", "g", F.col("y")).select("i", "v").collect())
    # donors at or under 2000 for model M: 1990, 1995 -> 1992.5 (2010 and 2005 exceed the bound)
    assert got[4] == 1992.5 and got[5] == 1992.5
    # no donor of N at or under 1985: min(1985, global median of 1990, 1995, 2010, 2005, 2000)
    assert got[6] == 1985.0 and got[7] == 1985.0
    assert got[1] == 1990.0 and got[3] == 2010.0


def test_light_from_time(spark):
    times = ["03:59", "04:00", "06:00", "17:59", "18:00", "20:00", None]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(times)],
                               "i int, ev_time string, light_cond string")
    got = [r[0] for r in I.impute_by_time_band(df, "light_cond", "ev_time").orderBy("i")
           .select("light_cond").collect()]
    assert got == ["NITE", "DUSK", "DAYL", "DAYL", "DUSK", "NITE", None]


def test_small_group_tables_spare_the_rows_a_shuffle(spark):
    rows = materialize(spark.range(50000).select(
        "id", F.concat(F.lit("m"), F.col("id") % 5).alias("g"),
        F.when(F.col("id") % 3 > 0, (F.col("id") % 7).cast("double")).alias("v"), (F.col("id") % 9).alias("y")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        for fill in (lambda keep: I.impute_group_mode(rows, "v", "g", 1.0, keep),
                     lambda keep: I.impute_group_median(rows, "v", "g", keep),
                     lambda keep: I.impute_bounded_median(rows, "v", "g", F.col("y"), keep)):
            kept, lazy = fill(materialize), fill(I.lazily)
            assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
            assert kept.exceptAll(lazy).isEmpty() and lazy.exceptAll(kept).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_written_stages_give_the_rows_of_the_lazy_ones(spark):
    events = [  # time, city, latitude, longitude
        ("0830", "Reno", "393000N", "1194800W"), ("2400", "Reno", "39.5", "-119.8"), ("bad", "Elko", "40.8", "-115.7"),
        (None, "none", "40.8", "-115.7"), ("1215", None, "40.8", "-115.7"), ("1745", "Elko", "95.0", "0.0"), ("0100", "Elko", None, "0.0")]
    lines = spark.createDataFrame(
        [(i, f"e{i}", "2001-02-03", time, city, None, "USA", lat, lon, "ACC", None, None if i % 2 else 5.0, 3.0, 20.0,
          None, None, None) for i, (time, city, lat, lon) in enumerate(events)], OCCURRENCES)
    aircraft = spark.createDataFrame([(i, f"e{i}", 1, "Make", "m1", None, None, 1990.0 if i else None, 4.0 if i else None)
                                      for i in range(len(events))], AIRCRAFT)
    raw = RawTables(lines, aircraft, spark.createDataFrame([], INJURY), spark.createDataFrame([], NARRATIVES))
    written, lazy = build_stages(raw, checkpoint=True), build_stages(raw)
    assert sorted(written.master.collect()) == sorted(lazy.master.collect())
    assert [r["ev_id"] for r in written.master.orderBy("ev_id").collect()] == ["e0", "e1", "e2"]
    times = {r["ev_id"]: r["ev_time"] for r in written["timed_events"].collect()}
    assert times["e1"] == "00:00" and times["e2"] == times["e3"] == "07:54"  # the mean of five valid times
    assert "ev_state" in written["dated_events"].columns and "row_id" not in written["dated_events"].columns
