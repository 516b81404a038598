"""Row-level cleaning operators: projections, filters and whole-column normalisation.

Each takes a DataFrame and column names and returns a DataFrame; all work is column
expressions, so filters reach the scan where they can and everything runs in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occurlab.functions import parsing as P


def select_existing(df: DataFrame, cols: Sequence[str], required: Sequence[str] = ()
                    ) -> DataFrame:
    """Keep the listed columns that exist, in list order; a missing required column is an error."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required columns missing: {missing}")
    return df.select(*[c for c in cols if c in df.columns])


def parse_dates(df: DataFrame, col: str, year_col: str | None = None) -> DataFrame:
    """Parse a text date (``yyyy-MM-dd`` or ``MM/dd/yyyy HH:mm:ss``) to DATE; invalid is null.
    Optionally add the calendar year as ``year_col``."""
    out = df.withColumn(col, P.event_date(col))
    return out.withColumn(year_col, F.year(col)) if year_col else out


def filter_since(df: DataFrame, col: str, start: str = "1980-01-01") -> DataFrame:
    """Keep rows whose DATE column is on or after ``start``; null dates drop out."""
    return df.where(F.col(col) >= F.lit(start).cast("date"))


def drop_missing_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is null, blank, or a 'not recorded' token."""
    cond = None
    for c in cols:
        term = ~P.place_missing(c)
        cond = term if cond is None else cond & term
    return df.where(cond)


def drop_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows complete on ``cols``."""
    return df.na.drop(subset=list(cols))


def filter_geo_bounds(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Keep latitude in [-90, 90] and longitude in [-180, 180]; nulls drop out."""
    return df.where(F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0))


def filter_caps(df: DataFrame, caps: dict[str, float]) -> DataFrame:
    """Keep rows at or under every cap; a null never passes."""
    cond = None
    for c, limit in caps.items():
        term = F.col(c) <= F.lit(limit)
        cond = term if cond is None else cond & term
    return df.where(cond)


def coerce_numeric(df: DataFrame, cols: Sequence[str], fill=None, dtype: str = "double"
                   ) -> DataFrame:
    """Text to number (trimmed decimal text); anything else becomes null, or ``fill``. Integer
    types keep the integer part (toward zero)."""
    out = {}
    for c in cols:
        value = (P.integer_part(c) if dtype in ("int", "bigint", "long") else P.numeric_text(c))
        value = value.cast(dtype)
        out[c] = F.coalesce(value, F.lit(fill).cast(dtype)) if fill is not None else value
    return df.withColumns(out)


def standardize_strings(df: DataFrame, keys: Sequence[str] = (), upper: Sequence[str] = ()
                        ) -> DataFrame:
    """Cast join keys to text; upper-case category names without trimming."""
    out = {c: F.col(c).cast("string") for c in keys}
    out.update({c: F.upper(F.col(c).cast("string")) for c in upper})
    return df.withColumns(out)


def normalize_hhmm(df: DataFrame, col: str) -> DataFrame:
    """``HHMM`` time numbers in text to ``HH:MM`` text; invalid times become null."""
    return df.withColumn(col, P.minutes_to_hhmm(P.hhmm_minutes(col)))


def time_to_minutes(df: DataFrame, col: str, out: str) -> DataFrame:
    """``HH:MM`` text to minute of day (``24:00`` is 0); anything else is null."""
    return df.withColumn(out, P.hhmm_text_minutes(col))


def impute_mean_time(df: DataFrame, col: str) -> DataFrame:
    """Normalise ``HHMM`` times and give every invalid or missing one the mean valid minute of
    day (arithmetic mean, rounded half to even); with no valid time they stay null."""
    minutes = P.hhmm_minutes(col)
    mean_minute = df.select(F.bround(F.avg(minutes), 0).cast("int")).scalar()
    return df.withColumn(col, F.coalesce(P.minutes_to_hhmm(minutes),
                                         P.minutes_to_hhmm(mean_minute)))


def fill_mean_time(df: DataFrame, col: str) -> DataFrame:
    """The second half of :func:`impute_mean_time`, for times that are ``HH:MM`` or null already."""
    mean_minute = df.select(F.bround(F.avg(P.hhmm_text_minutes(col)), 0).cast("int")).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), P.minutes_to_hhmm(mean_minute)))


def parse_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude"
                      ) -> DataFrame:
    """Packed degrees-minutes-seconds with a hemisphere letter, or signed decimal text, to
    DOUBLE degrees; anything else is null."""
    return df.withColumns({lat: P.latitude(lat), lon: P.longitude(lon)})


def derive_age(df: DataFrame, date_col: str, year_col: str, out: str) -> DataFrame:
    """Calendar year of ``date_col`` minus ``year_col``; negative or missing gives null."""
    age = F.year(date_col).cast("double") - F.col(year_col)
    return df.withColumn(out, F.when(age >= 0, age))
