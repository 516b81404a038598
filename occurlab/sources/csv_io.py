"""CSV export and import that round-trips text exactly.

Quotes are doubled (RFC 4180), white space is never trimmed, and an empty string is written as
``""`` while null is written as an empty unquoted field. The reader maps only the unquoted empty
field to null (its null marker is a character that never occurs in text), so reading back with
the declared schema restores null and empty text, embedded quotes, commas, tabs and CR/LF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}


# Text read as missing when the schema is not declared (an upper-case NONE is a real value).
MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as UTF-8 CSV with a header line and no index column."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             all_string: bool = False, date_cols: tuple[str, ...] = ()) -> DataFrame:
    """Read header CSV (as written by :func:`write_csv`).

    With a ``schema`` nothing is inferred; with ``all_string`` every column is text; otherwise
    types are inferred. ``date_cols`` are then parsed to DATE (invalid dates become null).
    Besides the unquoted empty field, the tokens NA, N/A, NaN, null and None read as missing.
    A missing path is an error.
    """
    from pyspark.sql import functions as F

    from occurlab.functions.parsing import event_date

    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    elif not all_string:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if schema is None:
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        df = df.withColumns({c: F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in text})
    return df.withColumns({c: event_date(c) for c in date_cols}) if date_cols else df


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to its own CSV folder and return a manifest ``(table_name, rows, status)``.

    A failure on one table is recorded as ``'error: <message>'`` and the others still run.
    ``rows`` counts the data lines read back from the written folder.
    """
    manifest = []
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        try:
            write_csv(df, path)
            rows = read_csv(spark, path, df.schema).count()
            manifest.append((name, rows, "ok"))
        except Exception as exc:  # one failed table must not stop the export
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            manifest.append((name, None, f"error: {message}"))
    return spark.createDataFrame(manifest, "table_name string, rows bigint, status string")


def export_catalog(spark: SparkSession, out_dir: str, database: str | None = None) -> DataFrame:
    """Export every base table (not views) of a catalog database to CSV folders; returns the
    manifest of :func:`export_tables`."""
    names = [t.name for t in spark.catalog.listTables(database)
             if not t.isTemporary and (t.tableType or "").upper() not in ("VIEW", "MATERIALIZED_VIEW")]
    prefix = f"{database}." if database else ""
    return export_tables(spark, {n: spark.table(prefix + n) for n in names}, out_dir)
