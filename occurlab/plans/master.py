"""The master-table build: from the four raw exports to one cleaned, joined, imputed table.

The stages run in a fixed order and each sees only the rows that survive the stage before, so
every statistic (mean time, weather medians, engine modes, seat and build-year medians) is taken
at its own stage, outliers included; the caps come last.

    current_occurrences -> dated_events -> timed_events -> located_events -> filled_events
    -> joined_events (with aircraft_first_values, injury_totals, narratives) -> master_prefill
    -> impute_damage -> impute_engines_mode -> impute_seats_median -> impute_build_year -> caps

Each stage is a function of DataFrames; ``build_stages`` runs them all lazily. The line
reductions (latest revision, first aircraft values, injury totals) are partial aggregations keyed
by ``ev_id``, so the joins that follow reuse their hash partitioning; global statistics are
scalar subqueries; per-model statistics are small tables joined back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from occurlab.functions import parsing as P
from occurlab.operators import clean as K
from occurlab.operators import impute as I
from occurlab.operators.reduce import first_non_null, latest_by, total_by_key
from occurlab.session import materialize, new_run_folder, state_folder
from occurlab.sources.raw import OCCURRENCE_MEASURES, RawTables, fingerprint, read_csv_exports

START_DATE = "1980-01-01"

# Upper limits applied last; a null never passes.
CAPS = {"vis_sm": 100.0, "total_seats": 600.0, "wind_vel_kts": 120.0, "wx_temp": 100.0}

AIRCRAFT_FIELDS = ("acft_make", "acft_model", "damage", "num_eng", "acft_year", "total_seats")

EVENT_COLUMNS = ("ev_id", "ev_date", "ev_time", "ev_city", "ev_state", "ev_country", "latitude",
                 "longitude", "ev_type", "light_cond", "vis_sm", "wind_vel_kts", "wx_temp",
                 "ev_highest_injury", "inj_tot_t")

JOINED_COLUMNS = EVENT_COLUMNS + AIRCRAFT_FIELDS + ("inj_total", "narr_cause", "narr_row_id")

# Column order of the written master table.
MASTER_COLUMNS = ("ev_id", "ev_date", "ev_time", "ev_type", "ev_city", "ev_country", "latitude",
                  "longitude", "light_cond", "vis_sm", "wind_vel_kts", "wx_temp",
                  "ev_highest_injury", "inj_tot_t", "acft_make", "acft_model", "damage",
                  "num_eng", "acft_year", "total_seats", "inj_total", "narr_cause", "narr_row_id")

STAGE_ORDER = ("current_occurrences", "dated_events", "timed_events", "located_events",
               "filled_events", "joined_events", "master_prefill", "impute_damage",
               "impute_engines_mode", "impute_seats_median", "impute_build_year", "caps")


# ---- line reductions -------------------------------------------------------------------------

def current_occurrences(occurrences: DataFrame) -> DataFrame:
    """Latest revision per event: greatest ``exported_at``, ties to the greatest ``row_id``.

    NaN measures become null. Idempotent: applying it to its own output plus any input lines
    gives the same rows.
    """
    clean = occurrences.withColumns({c: P.nan_to_null(c) for c in OCCURRENCE_MEASURES})
    return latest_by(clean, "ev_id", ["exported_at", "row_id"]).select(*occurrences.columns)


def aircraft_first_values(aircraft: DataFrame) -> DataFrame:
    """One row per event; each aircraft field is its first non-null value in line order."""
    return first_non_null(aircraft, "ev_id", AIRCRAFT_FIELDS, "row_id")


def injury_totals(injury: DataFrame) -> DataFrame:
    """Injured persons per event: the sum of the parsed counts of all its injury lines."""
    return total_by_key(injury, "ev_id", P.count_text("inj_person_count"), "inj_total")


# ---- event stages ----------------------------------------------------------------------------

def dated_events(current: DataFrame) -> DataFrame:
    """Parse the event date; keep events dated on or after 1980-01-01."""
    return K.filter_since(K.parse_dates(current, "ev_date"), "ev_date", START_DATE)


def timed_events(dated: DataFrame) -> DataFrame:
    """Normalise times to ``HH:MM``; invalid or missing times get the mean valid minute of day
    (rounded half to even)."""
    return K.impute_mean_time(dated, "ev_time")


def located_events(timed: DataFrame) -> DataFrame:
    """Drop events without a place; parse coordinates; keep positions inside the globe."""
    out = K.drop_missing_text(timed, ["ev_city", "ev_country"])
    return K.filter_geo_bounds(K.parse_coordinates(out, "latitude", "longitude"))


def parsed_events(dated: DataFrame) -> DataFrame:
    """Dated events with the text work of the next two stages done: times as ``HH:MM`` (null if
    invalid) and coordinates in degrees, null also where the place is missing. Written once, this
    table serves the mean time, the weather statistics and the joins."""
    out = K.parse_coordinates(K.normalize_hhmm(dated.select(*EVENT_COLUMNS), "ev_time"))
    missing = P.place_missing("ev_city") | P.place_missing("ev_country")
    return out.withColumn("latitude", F.when(~missing, F.col("latitude")))


def filled_events(located: DataFrame) -> DataFrame:
    """Fill light from the time of day, visibility and wind with medians, temperature with the
    mean (all over this stage's input), and the injury fields with constants."""
    out = I.impute_by_time_band(located, "light_cond", "ev_time")
    out = I.impute_global_from(out, located, {"vis_sm": "median", "wind_vel_kts": "median",
                                              "wx_temp": "mean"})
    return I.fill_constants(out, {"ev_highest_injury": "NONE", "inj_tot_t": 0.0})


def joined_events(filled: DataFrame, aircraft_first: DataFrame, injuries: DataFrame,
                  narratives: DataFrame) -> DataFrame:
    """Attach first aircraft values, injury totals and every matching narrative line.

    The narrative join is not reduced: an event gets one row per narrative line, or one row with
    the text 'missing' when it has none.
    """
    narr = narratives.select("ev_id", F.col("row_id").alias("narr_row_id"),
                             F.col("narr_cause").alias("_narr_text"))
    out = (filled.join(aircraft_first, "ev_id", "left")
                 .join(injuries, "ev_id", "left")
                 .join(narr, "ev_id", "left"))
    out = out.withColumns({
        "inj_total": F.coalesce(F.col("inj_total"), F.lit(0).cast("bigint")),
        "narr_cause": F.coalesce(F.col("_narr_text"), F.lit("missing")),
    })
    return out.select(*JOINED_COLUMNS)


def master_prefill(joined: DataFrame) -> DataFrame:
    """Drop rows without aircraft make or model; upper-case both (no trimming)."""
    out = K.drop_nulls(joined, ["acft_make", "acft_model"])
    return K.standardize_strings(out, upper=["acft_make", "acft_model"])


def impute_damage(prefill: DataFrame) -> DataFrame:
    """Null damage becomes MINR when nobody was injured, otherwise SUBS."""
    rule = F.when(F.col("inj_total") == 0, "MINR").otherwise("SUBS")
    return prefill.withColumn("damage", F.coalesce(F.col("damage"), rule))


def impute_engines_mode(df: DataFrame, keep: I.Keep = I.lazily) -> DataFrame:
    """Null engine count becomes the model's most common count (smallest on ties), else 1."""
    return I.impute_group_mode(df, "num_eng", "acft_model", 1.0, keep)


def impute_seats_median(df: DataFrame, keep: I.Keep = I.lazily) -> DataFrame:
    """Null seat count becomes the model's exact median, else the overall median."""
    return I.impute_group_median(df, "total_seats", "acft_model", keep)


def impute_build_year(df: DataFrame, keep: I.Keep = I.lazily) -> DataFrame:
    """Missing or future build years become the model's median among years not after the event."""
    return I.impute_bounded_median(df, "acft_year", "acft_model", F.year("ev_date"), keep)


def apply_caps(df: DataFrame, caps: dict[str, float] = CAPS) -> DataFrame:
    """Keep rows at or under every cap; nulls drop out."""
    return K.filter_caps(df, caps)


# ---- the whole build -------------------------------------------------------------------------

@dataclass
class MasterStages:
    """Every stage's output, in build order (lazy DataFrames)."""
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.frames[name]

    @property
    def master(self) -> DataFrame:
        return self.frames["caps"].select(*MASTER_COLUMNS)


def build_stages(raw: RawTables, checkpoint: bool = False) -> MasterStages:
    """Run every stage lazily. With ``checkpoint``, the dated events, the output of the prefill stage
    and the statistics per model are written to the work folder, which cuts the lineage and keeps
    the raw-line reductions from running twice."""
    return build_stages_from(current_occurrences(raw.occurrences),
                             aircraft_first_values(raw.aircraft), injury_totals(raw.injury),
                             raw.narratives, checkpoint)


def build_stages_from(current: DataFrame, aircraft_first: DataFrame, injuries: DataFrame,
                      narratives: DataFrame, checkpoint: bool = False) -> MasterStages:
    """The stages after the line reductions, from already-reduced inputs (one current line per
    event, first aircraft values and injury totals per event) and the narrative lines."""
    keep = materialize if checkpoint else I.lazily
    s: dict[str, DataFrame] = {}
    s["current_occurrences"] = current
    if checkpoint:
        s["dated_events"] = keep(parsed_events(dated_events(current)))
        s["timed_events"] = K.fill_mean_time(s["dated_events"], "ev_time")
        s["located_events"] = K.filter_geo_bounds(s["timed_events"])
    else:
        s["dated_events"] = dated_events(current)
        s["timed_events"] = timed_events(s["dated_events"])
        s["located_events"] = located_events(s["timed_events"])
    s["filled_events"] = filled_events(s["located_events"])
    s["aircraft_first_values"] = aircraft_first
    s["injury_totals"] = injuries
    s["joined_events"] = joined_events(s["filled_events"], s["aircraft_first_values"],
                                       s["injury_totals"], narratives)
    s["master_prefill"] = keep(master_prefill(s["joined_events"]))
    s["impute_damage"] = impute_damage(s["master_prefill"])
    s["impute_engines_mode"] = impute_engines_mode(s["impute_damage"], keep)
    s["impute_seats_median"] = impute_seats_median(s["impute_engines_mode"], keep)
    s["impute_build_year"] = impute_build_year(s["impute_seats_median"], keep)
    s["caps"] = apply_caps(s["impute_build_year"])
    return MasterStages(s)


def build_master(raw: RawTables, checkpoint: bool = False) -> DataFrame:
    """The master table (lazy), 23 columns keyed by ``(ev_id, narr_row_id)``."""
    return build_master_from(current_occurrences(raw.occurrences),
                             aircraft_first_values(raw.aircraft), injury_totals(raw.injury),
                             raw.narratives, checkpoint)


def build_master_from(current: DataFrame, aircraft_first: DataFrame, injuries: DataFrame,
                      narratives: DataFrame, checkpoint: bool = False) -> DataFrame:
    """The master table from already-reduced inputs."""
    return with_texts(master_rows_from(current, aircraft_first, injuries, narratives, checkpoint), narratives)


def master_rows_from(current: DataFrame, aircraft_first: DataFrame, injuries: DataFrame,
                     narratives: DataFrame, checkpoint: bool = False) -> DataFrame:
    """The master rows without their texts. The stages run on narrative line numbers alone, so no
    join or imputation moves the texts, which are most of the data."""
    without_text = narratives.withColumn("narr_cause", F.lit(None).cast("string"))
    return build_stages_from(current, aircraft_first, injuries, without_text, checkpoint).master.drop("narr_cause")


def with_texts(rows: DataFrame, narratives: DataFrame) -> DataFrame:
    """Master rows with the text of their narrative line, 'missing' where there is none."""
    text = narratives.select("ev_id", F.col("row_id").alias("narr_row_id"), "narr_cause")
    # With the event in the key, rows without a narrative don't meet in one task. The short rows are
    # hashed and the texts stream past them, so that no text is sorted.
    return (rows.hint("shuffle_hash").join(text, ["ev_id", "narr_row_id"], "left")
            .withColumn("narr_cause", F.coalesce("narr_cause", F.lit("missing")))
            .select(*[c for c in MASTER_COLUMNS if c in rows.columns or c == "narr_cause"]))


_BUILT_MASTERS: dict[tuple, str] = {}
_BUILT_ROWS: dict[tuple, str] = {}


def _master_key(spark: SparkSession, data_dir: str) -> tuple:
    from occurlab.session import work_root

    return (id(spark), work_root(spark), data_dir.rstrip("/"), fingerprint(spark, data_dir))


_DERIVED: dict[tuple, object] = {}


def derived_once(spark: SparkSession, data_dir: str, name: str, build: Callable[[], object],
                 also: tuple[str, ...] = ()):
    """What ``build`` makes of the master table, made once per version of the raw exports (and of the
    tables ``also`` read) and shared by all analyses of the session that start from it."""
    key = (name, *_master_key(spark, data_dir), fingerprint(spark, data_dir, also))
    if key not in _DERIVED:
        _DERIVED[key] = build()
    return _DERIVED[key]


def master_table(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """The master table for analysis jobs, built from the raw exports in ``data_dir`` and
    written to the shared work folder, so every analysis reads a short, reliable lineage.

    As with a cleaning job whose output all analyses read, the table is built once per version
    of the raw exports (see :func:`fingerprint`) and reused by later jobs of the same session.
    """
    from occurlab.session import work_root

    key = _master_key(spark, data_dir)
    if reuse and key in _BUILT_MASTERS:
        return spark.read.parquet(_BUILT_MASTERS[key])
    path = f"{work_root(spark)}/tables/master-{uuid.uuid4().hex}"
    with_texts(master_rows(spark, data_dir, reuse), RawTables.load(spark, data_dir).narratives).write.parquet(path)
    _BUILT_MASTERS[key] = path
    return spark.read.parquet(path)


def master_rows(spark: SparkSession, data_dir: str, reuse: bool = True) -> DataFrame:
    """Every row of :func:`master_table` with all columns but the text, for analyses that don't read
    texts. Built and reused in the same way; where the whole table exists already, read from it."""
    from occurlab.session import work_root

    key = _master_key(spark, data_dir)
    if reuse and key in _BUILT_MASTERS:
        return spark.read.parquet(_BUILT_MASTERS[key]).drop("narr_cause")
    if reuse and key in _BUILT_ROWS:
        return spark.read.parquet(_BUILT_ROWS[key])
    path = f"{work_root(spark)}/tables/master-rows-{uuid.uuid4().hex}"
    raw = RawTables.load(spark, data_dir)
    master_rows_from(current_occurrences(raw.occurrences), aircraft_first_values(raw.aircraft),
                     injury_totals(raw.injury), raw.narratives, checkpoint=True).write.parquet(path)
    _BUILT_ROWS[key] = path
    return spark.read.parquet(path)


def write_master(master: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the master table as Parquet and as CSV with a header; returns both paths."""
    from occurlab.sources.csv_io import write_csv

    parquet_path, csv_path = f"{out_dir}/master.parquet", f"{out_dir}/master_csv"
    master.write.mode("overwrite").parquet(parquet_path)
    write_csv(master.sparkSession.read.parquet(parquet_path), csv_path)
    return {"parquet": parquet_path, "csv": csv_path}


def stage_row_counts(stages: MasterStages, raw: RawTables) -> DataFrame:
    """Rows entering and leaving each stage of the build, in order.

    All counts come from one aggregation over the union of the stages (tagged with their step),
    so the stages run in one job and share the parts of their plans they have in common.
    """
    from functools import reduce

    tagged = [raw.occurrences.select(F.lit(0).alias("step"))]
    tagged += [stages[name].select(F.lit(i + 1).alias("step"))
               for i, name in enumerate(STAGE_ORDER)]
    counts = reduce(DataFrame.unionByName, tagged).groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"))
    spark = raw.occurrences.sparkSession
    steps = spark.createDataFrame([(name, i + 1) for i, name in enumerate(STAGE_ORDER)],
                                  "stage string, step int")
    rows_in = counts.select((F.col("step") + 1).alias("step"), F.col("rows").alias("rows_in"))
    rows_out = counts.select("step", F.col("rows").alias("rows_out"))
    out = steps.join(rows_in, "step", "left").join(rows_out, "step", "left")
    return out.select("stage", "step",
                      F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                      F.coalesce(F.col("rows_out"), F.lit(0)).cast("bigint").alias("rows_out")
                      ).orderBy("step")


# ---- jobs of (spark, data_dir) ---------------------------------------------------------------

def _stage_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build_stages(RawTables.load(spark, data_dir))[name]
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` stage of the master build over the raw exports in ``data_dir``."
    return job


current_occurrences_job = _stage_job("current_occurrences")
dated_events_job = _stage_job("dated_events")
timed_events_job = _stage_job("timed_events")
located_events_job = _stage_job("located_events")
filled_events_job = _stage_job("filled_events")
aircraft_first_values_job = _stage_job("aircraft_first_values")
injury_totals_job = _stage_job("injury_totals")
joined_events_job = _stage_job("joined_events")
master_prefill_job = _stage_job("master_prefill")
impute_damage_job = _stage_job("impute_damage")
impute_engines_mode_job = _stage_job("impute_engines_mode")
impute_seats_median_job = _stage_job("impute_seats_median")


def impute_build_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The build-year stage (the last imputation) over the raw exports in ``data_dir``."""
    return build_stages(RawTables.load(spark, data_dir))["impute_build_year"].select(
        *[c for c in JOINED_COLUMNS])


def build_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master table, write it as Parquet and CSV under a new run folder, and return
    the written Parquet table. Later analyses of the same exports read that table."""
    key = _master_key(spark, data_dir)
    master = build_master(RawTables.load(spark, data_dir), checkpoint=True)
    paths = write_master(master, new_run_folder(spark, "master"))
    _BUILT_MASTERS[key] = paths["parquet"]
    return spark.read.parquet(paths["parquet"])


def master_from_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Build the master table from the CSV exports in ``export_dir`` and write it as Parquet and as
    CSV with a header; returns the written table."""
    master = build_master(read_csv_exports(spark, export_dir), checkpoint=True)
    return spark.read.parquet(write_master(master, new_run_folder(spark, "master"))["parquet"])


def current_occurrences_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every occurrence line into a current-state table keyed by ``ev_id`` and return it.

    Running it again over the same lines changes nothing."""
    from occurlab.sources.versioned import upsert

    raw = RawTables.load(spark, data_dir)
    return upsert(raw.occurrences, state_folder(spark, "current_occurrences", data_dir),
                  current_occurrences)


def stage_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit table of the master build, also written beside the master table."""
    raw = RawTables.load(spark, data_dir)
    stages = build_stages(raw, checkpoint=True)
    audit = materialize(stage_row_counts(stages, raw))
    out = new_run_folder(spark, "master")
    stages.master.write.mode("overwrite").parquet(f"{out}/master.parquet")
    audit.coalesce(1).write.mode("overwrite").parquet(f"{out}/stage_row_counts.parquet")
    return spark.read.parquet(f"{out}/stage_row_counts.parquet")
