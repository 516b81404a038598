"""Declared schemas of the four raw exports and the stop-term list, and their reader."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from occurlab.operators.clean import select_existing
from occurlab.sources.csv_io import READ_OPTIONS, read_csv

OCCURRENCES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ev_id", T.StringType()),
    T.StructField("ev_date", T.StringType()),
    T.StructField("ev_time", T.StringType()),
    T.StructField("ev_city", T.StringType()),
    T.StructField("ev_state", T.StringType()),
    T.StructField("ev_country", T.StringType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("ev_type", T.StringType()),
    T.StructField("light_cond", T.StringType()),
    T.StructField("vis_sm", T.DoubleType()),
    T.StructField("wind_vel_kts", T.DoubleType()),
    T.StructField("wx_temp", T.DoubleType()),
    T.StructField("ev_highest_injury", T.StringType()),
    T.StructField("inj_tot_t", T.DoubleType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

AIRCRAFT = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ev_id", T.StringType()),
    T.StructField("aircraft_key", T.IntegerType()),
    T.StructField("acft_make", T.StringType()),
    T.StructField("acft_model", T.StringType()),
    T.StructField("damage", T.StringType()),
    T.StructField("num_eng", T.DoubleType()),
    T.StructField("acft_year", T.DoubleType()),
    T.StructField("total_seats", T.DoubleType()),
])

INJURY = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ev_id", T.StringType()),
    T.StructField("aircraft_key", T.IntegerType()),
    T.StructField("inj_person_category", T.StringType()),
    T.StructField("injury_level", T.StringType()),
    T.StructField("inj_person_count", T.StringType()),
])

NARRATIVES = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("ev_id", T.StringType()),
    T.StructField("aircraft_key", T.IntegerType()),
    T.StructField("narr_cause", T.StringType()),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("origin", T.StringType()),
])

SCHEMAS = {
    "occurrences": OCCURRENCES,
    "aircraft": AIRCRAFT,
    "injury": INJURY,
    "narratives": NARRATIVES,
    "stop_terms": STOP_TERMS,
}

# Weather and injury measures where the export writes NaN for "not recorded".
OCCURRENCE_MEASURES = ("vis_sm", "wind_vel_kts", "wx_temp", "inj_tot_t")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RawTables:
    occurrences: DataFrame
    aircraft: DataFrame
    injury: DataFrame
    narratives: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(*(read_table(spark, data_dir, n)
                     for n in ("occurrences", "aircraft", "injury", "narratives")))


# Names of the CSV exports, and the columns without which no line can be placed.
CSV_EXPORTS = {"occurrences": "events", "aircraft": "aircraft", "injury": "injury",
               "narratives": "narratives"}
REQUIRED = ("row_id", "ev_id")


def read_csv_exports(spark: SparkSession, folder: str) -> RawTables:
    """The raw tables from CSV exports with header lines. Columns are found by name and get their
    declared types; further ones are ignored, and missing ones are null, except that an export
    without ``ev_id`` or ``row_id`` is an error."""
    tables = []
    for name, export in CSV_EXPORTS.items():
        path, declared = f"{folder}/{export}", SCHEMAS[name]
        types = {f.name: f.dataType for f in declared}
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
        lines = read_csv(spark, path, T.StructType(
            [T.StructField(c, types.get(c, T.StringType())) for c in header]))
        found = select_existing(lines, declared.names, REQUIRED)
        tables.append(found.withColumns({c: F.lit(None).cast(types[c]) for c in declared.names
                                         if c not in found.columns}).select(*declared.names))
    return RawTables(*tables)


def fingerprint(spark: SparkSession, data_dir: str,
                names=("occurrences", "aircraft", "injury", "narratives")) -> tuple:
    """A cheap version stamp of the raw exports: per table, its files with their length and time of
    change, so new files and files rewritten in place both change it. It costs one listing."""
    stamp = []
    for n in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, n))
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        listing, files = store.listFiles(path, True), []
        while listing.hasNext():
            file = listing.next()
            files.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
        stamp.append((n, tuple(sorted(files))))
    return tuple(stamp)
