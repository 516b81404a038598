"""Analysis jobs over the master table: each is a function of ``(spark, data_dir)`` that reads
the raw exports in ``data_dir``, builds the master table, and returns one result DataFrame.

The master table is written once per version of the raw exports and read by every analysis,
so each reads a short lineage; jobs that also save files write them under a new run folder in
the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.operators import profile as PR
from occurlab.operators.clean import coerce_numeric
from occurlab.operators.change_points import rate_changes
from occurlab.operators.hypothesis import screen_variables
from occurlab.operators.nowcast import expected_counts
from occurlab.operators.regression import (backtest, forecast, history_with_forecast, ols_fit,
                                           ols_metrics, ols_predict, trend_by_group, trend_fit,
                                           trend_tests)
from occurlab.plans.master import (RawTables, build_stages, current_occurrences, dated_events,
                                   impute_engines_mode, master_rows)
from occurlab.session import materialize, new_run_folder
from occurlab.sources.csv_io import write_csv
from occurlab.sources.raw import read_table

KEY = ("ev_id", "narr_row_id")

# Numeric columns of the master table, in profile order.
NUMERIC_COLUMNS = ("latitude", "longitude", "vis_sm", "wind_vel_kts", "wx_temp", "inj_tot_t",
                   "num_eng", "acft_year", "total_seats", "inj_total")
# The variables screened for group differences, in report order.
SCREENING_VARIABLES = ("vis_sm", "wind_vel_kts", "wx_temp", "latitude", "longitude", "num_eng",
                       "acft_year", "total_seats", "inj_total", "inj_tot_t")
# Regression features and target.
REGRESSION_FEATURES = ("vis_sm", "wind_vel_kts", "wx_temp", "num_eng", "total_seats",
                       "acft_year")
REGRESSION_TARGET = "inj_total"
REGRESSION_CAPS = {"vis_sm": 100.0, "total_seats": 600.0, "wind_vel_kts": 120.0, "wx_temp": 100.0}
FORECAST_HORIZON = 20


# ---- profiles and chart data -----------------------------------------------------------------

def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per calendar year of the event date."""
    return PR.counts_by_year(master_rows(spark, data_dir), "ev_date")


def position_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per one-degree latitude/longitude cell."""
    return PR.grid_density(master_rows(spark, data_dir), "latitude", "longitude", 1.0)


def weather_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per distinct (visibility, wind speed) pair."""
    return PR.pair_counts(master_rows(spark, data_dir), "vis_sm", "wind_vel_kts")


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent aircraft makes."""
    return PR.top_values(master_rows(spark, data_dir), "acft_make", 10)


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of the eight most frequent event types plus a remainder row."""
    return PR.top_with_other(master_rows(spark, data_dir), "ev_type", 8)


def top_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows of the eight most frequent countries (key, country, injured)."""
    rows = PR.keep_top_groups(master_rows(spark, data_dir), "ev_country", "inj_total", 8)
    return rows.select(*KEY, "ev_country", "inj_total")


def bubble_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marker size per master row, scaled from injured persons to [10, 110]."""
    scaled = PR.scale_minmax(master_rows(spark, data_dir), "inj_total")
    return scaled.select(*KEY, "latitude", "longitude", "bubble")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly event counts and injured totals, empty months filled with 0."""
    return PR.monthly_series(master_rows(spark, data_dir), "ev_date", "ev_id", "inj_total")


def detect_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the raw occurrence export are numeric."""
    return PR.detect_numeric_columns(read_table(spark, data_dir, "occurrences"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments and exact quartiles of every numeric master column."""
    return PR.describe_numeric(master_rows(spark, data_dir), NUMERIC_COLUMNS, exact=True)


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_numeric with sketch-based quartiles (rank error well under 1%)."""
    return PR.describe_numeric(master_rows(spark, data_dir), NUMERIC_COLUMNS, exact=False,
                               accuracy=10000)


def summary_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean of injured persons per event type."""
    return PR.group_summary(master_rows(spark, data_dir), "ev_type", "inj_total")


def summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean of injured persons per country."""
    return PR.group_summary(master_rows(spark, data_dir), "ev_country", "inj_total")


def summary_by_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (non-null ids), injured total and mean per aircraft make and model."""
    out = PR.group_summary(master_rows(spark, data_dir), ["acft_make", "acft_model"],
                           "inj_total", drop_null_keys=False, count_col="ev_id")
    return out.select("acft_make", "acft_model", F.col("inj_count").alias("id_count"),
                      "inj_sum", "inj_mean")


def valid_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null counts of the screening variables per event type."""
    return PR.group_valid_counts(master_rows(spark, data_dir), "ev_type", SCREENING_VARIABLES)


def with_aircraft_age(master: DataFrame) -> DataFrame:
    """Event year minus build year; null when either is missing or the result is negative."""
    from occurlab.operators.clean import derive_age

    return derive_age(master, "ev_date", "acft_year", "aircraft_age")


def aircraft_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft age at the event for each master row."""
    return with_aircraft_age(master_rows(spark, data_dir)).select(*KEY, "aircraft_age")


def completeness(df: DataFrame, cols) -> DataFrame:
    """Total rows, non-null rows per column, complete rows and rows dropped."""
    complete = None
    for c in cols:
        complete = F.col(c).isNotNull() if complete is None else complete & F.col(c).isNotNull()
    out = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count(c).alias(f"valid_{c}") for c in cols],
                 F.count_if(complete).alias("complete_rows"))
    out = out.withColumn("dropped_rows", F.col("total_rows") - F.col("complete_rows"))
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


def clustering_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many master rows have position and aircraft age for clustering."""
    df = with_aircraft_age(master_rows(spark, data_dir))
    out = completeness(df, ["latitude", "longitude", "aircraft_age"])
    return out.withColumnRenamed("valid_aircraft_age", "valid_age").select(
        "total_rows", "valid_latitude", "valid_longitude", "valid_age", "complete_rows",
        "dropped_rows")


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins per numeric master column, empty bins included."""
    return PR.histogram(master_rows(spark, data_dir), NUMERIC_COLUMNS, 30)


def box_stats_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per screening variable and event type."""
    return PR.box_stats(master_rows(spark, data_dir), SCREENING_VARIABLES, "ev_type")


def approx_model_seat_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median seat count per aircraft model, over the rows the seat imputation
    sees (before seats are filled)."""
    rows = build_stages(RawTables.load(spark, data_dir), checkpoint=True)["impute_engines_mode"]
    seats = rows.where(F.col("total_seats").isNotNull())
    return seats.groupBy("acft_model").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("total_seats", 0.5, 10000).cast("double").alias("median_seats"))


# ---- group-difference tests ------------------------------------------------------------------

def kruskal_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis screening of ten variables across event types, with Holm correction."""
    return screen_variables(master_rows(spark, data_dir), SCREENING_VARIABLES, "ev_type")


def kruskal_screening_by_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same screening across light conditions."""
    return screen_variables(master_rows(spark, data_dir), SCREENING_VARIABLES, "light_cond")


# ---- injury regression -----------------------------------------------------------------------

def regression_rows(master: DataFrame) -> DataFrame:
    cond = None
    for c, limit in REGRESSION_CAPS.items():
        term = F.col(c) <= limit
        cond = term if cond is None else cond & term
    return master.where(cond)


def injury_regression_fit(spark: SparkSession, data_dir: str, save: bool = True) -> DataFrame:
    """Least-squares coefficients of injured persons on six weather and aircraft features."""
    rows = regression_rows(master_rows(spark, data_dir))
    model = materialize(ols_fit(rows, REGRESSION_FEATURES, REGRESSION_TARGET))
    if save:
        write_csv(model.coalesce(1), f"{new_run_folder(spark, 'regression')}/coefficients")
    return model


def injury_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample predictions beside the actual injured totals (also written as CSV)."""
    rows = regression_rows(master_rows(spark, data_dir))
    model = ols_fit(rows, REGRESSION_FEATURES, REGRESSION_TARGET)
    pred = ols_predict(rows, model, REGRESSION_FEATURES, REGRESSION_TARGET).select(
        *KEY, "inj_total", "pred_inj_total")
    out = f"{new_run_folder(spark, 'regression')}/predictions"
    write_csv(pred, out)
    return spark.read.parquet(_parquet_copy(pred, out + "_parquet"))


def _parquet_copy(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per cell of predicted injuries against the actual ones, visibility, wind and seats: one
    panel each, with cells 1 unit wide and a tenth of a person high."""
    rows = regression_rows(master_rows(spark, data_dir))
    model = ols_fit(rows, REGRESSION_FEATURES, REGRESSION_TARGET)
    panels = F.array(*[F.struct(F.lit(c).alias("panel"), F.floor(F.col(c)).cast("bigint").alias("x_cell"))
                       for c in (REGRESSION_TARGET, "vis_sm", "wind_vel_kts", "total_seats")])
    cells = ols_predict(rows, model, REGRESSION_FEATURES, REGRESSION_TARGET).select(
        F.inline(panels), F.floor(10 * F.col("pred_inj_total")).cast("bigint").alias("pred_cell"))
    return cells.groupBy("panel", "x_cell", "pred_cell").agg(F.count(F.lit(1)).alias("rows"))


def injury_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R squared, adjusted R squared and observations of the injury regression."""
    rows = regression_rows(master_rows(spark, data_dir))
    model = ols_fit(rows, REGRESSION_FEATURES, REGRESSION_TARGET)
    pred = ols_predict(rows, model, REGRESSION_FEATURES, REGRESSION_TARGET)
    return ols_metrics(pred, REGRESSION_TARGET, len(REGRESSION_FEATURES))


# ---- monthly trend and forecast --------------------------------------------------------------

def _series(spark, data_dir) -> DataFrame:
    return materialize(PR.monthly_series(master_rows(spark, data_dir), "ev_date", "ev_id",
                                         "inj_total"))


def monthly_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear trend of monthly event counts with inference (also written as CSV)."""
    fit = materialize(trend_fit(_series(spark, data_dir), "t", "events"))
    write_csv(fit.coalesce(1), f"{new_run_folder(spark, 'trend')}/coefficients")
    return fit


def monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts for the next twenty months from the trend (also written as CSV)."""
    fc = materialize(forecast(_series(spark, data_dir), horizon=FORECAST_HORIZON)
                     .select("month_end", "t", "pred_events"))
    write_csv(fc.coalesce(1), f"{new_run_folder(spark, 'trend')}/forecast")
    return fc


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and observation intervals of every forecast month."""
    return forecast(_series(spark, data_dir), horizon=FORECAST_HORIZON)


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """History with fitted values followed by the forecast with its band."""
    series = _series(spark, data_dir)
    return history_with_forecast(series, forecast(series, horizon=FORECAST_HORIZON))


def _country_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.monthly_series(master_rows(spark, data_dir), "ev_date", "ev_id", "inj_total",
                             by=["ev_country"])


def monthly_trend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trend line per country, each over its own gap-filled month range."""
    return trend_by_group(_country_series(spark, data_dir), ["ev_country"])


def country_trend_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which countries monthly accident numbers really rise or fall, corrected for testing many."""
    return trend_tests(_country_series(spark, data_dir), "ev_country")


def rate_changes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country's monthly accident rate changed, and the rate of every stretch between."""
    return rate_changes(_country_series(spark, data_dir), "ev_country", least=12)


def nowcast_monthly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per month as reported so far, and as expected once all reports are in. An event counts as
    reported on the first day on which any of its lines was exported."""
    lines = read_table(spark, data_dir, "occurrences")
    day = F.to_date("exported_at")
    first, cutoff = lines.agg(F.min(day), F.max(day)).first()
    reports = lines.groupBy("ev_id").agg(F.min(day).alias("report"))
    events = dated_events(current_occurrences(lines)).select("ev_id", F.col("ev_date").alias("date")).where(
        F.col("date").between(F.lit(first), F.lit(cutoff))).join(reports, "ev_id")
    return expected_counts(events.select(
        "date", F.date_diff(F.lit(cutoff), "date").alias("age"),
        F.greatest(F.date_diff("report", "date"), F.lit(0)).alias("delay")))


def forecast_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts of each country for the twenty months after its last one, with intervals.
    Countries with fewer than three months have no interval and are left out."""
    return forecast(_country_series(spark, data_dir), horizon=FORECAST_HORIZON,
                    by=["ev_country"]).where(F.col("mean_lo").isNotNull())


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far forecasts made from every past month (with two years of history at least) were off,
    by months ahead."""
    return backtest(_series(spark, data_dir), least=24, horizon=FORECAST_HORIZON)


def seats_before_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the engine-count stage: the input of the seat imputation."""
    return impute_engines_mode(build_stages(RawTables.load(spark, data_dir))["impute_damage"])


# ---- severity and injury breakdowns ----------------------------------------------------------

def severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per calendar year and highest injury level, with each level's share of the
    year's rows (the yearly severity mix)."""
    from pyspark.sql import Window

    master = master_rows(spark, data_dir)
    counts = master.where(F.col("ev_date").isNotNull()).groupBy(
        F.year("ev_date").alias("year"), "ev_highest_injury").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    per_year = Window.partitionBy("year")  # one small partition per year (levels of that year)
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_year))


def injury_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injured persons per person category and injury level from the injury lines, leaving out
    the 'TOTL' lines that restate the others; counts parse as in the injury totals."""
    lines = coerce_numeric(read_table(spark, data_dir, "injury"), ["inj_person_count"], fill=0, dtype="bigint").where(
        (F.coalesce(F.col("inj_person_category"), F.lit("")) != "TOTL")
        & (F.col("injury_level") != "TOTL"))
    return lines.groupBy(
        F.coalesce(F.col("inj_person_category"), F.lit("<NA>")).alias("inj_person_category"),
        "injury_level").agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                            F.sum("inj_person_count").alias("persons"))


def damage_by_light_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows per light condition and aircraft damage, with each damage level's share of
    its light condition's rows (the cross-tab behind the light/damage group scatter)."""
    from pyspark.sql import Window

    master = master_rows(spark, data_dir).where(
        F.col("light_cond").isNotNull() & F.col("damage").isNotNull())
    counts = master.groupBy("light_cond", "damage").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    per_light = Window.partitionBy("light_cond")  # one small partition per light condition
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_light))


def fatal_share_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft make: master rows, rows whose highest injury is fatal, and the fatal share.
    Shares of makes with few rows say little; readers can filter by ``rows``."""
    master = master_rows(spark, data_dir)
    out = master.groupBy("acft_make").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("ev_highest_injury") == "FATL").cast("bigint").alias("fatal_rows"))
    return out.withColumn(
        "fatal_share", F.col("fatal_rows") / F.col("rows"))
