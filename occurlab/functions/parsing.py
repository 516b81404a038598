"""Parsers for the dirty text fields of the exports, written as Spark column expressions.

Every parser is lenient: a value that does not follow the rule becomes null instead of failing
the job (Spark runs in ANSI mode, so plain casts would raise).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same with an optional exponent, as coordinates may carry one.
DECIMAL_EXP = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# There is no year 0.
DATE_ISO = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_US_WITH_TIME = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Place values that mean "not recorded" (compared case-insensitively, without trimming).
MISSING_PLACE_TOKENS = ("nan", "none", "na")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once a row, however often ``use`` names it. Written out in
    full, nested parsers grow so large that the JVM no longer compiles them."""
    return F.transform(F.array(value), use)[0]


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too, unlike ``trim``)."""
    return F.trim(_col(c), F.lit(" \t\n\x0b\f\r"))


def numeric_text(c) -> Column:
    """Text to DOUBLE when, trimmed, it is a plain decimal number; otherwise null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL), s.try_cast("double"))


def integer_part(c) -> Column:
    """Integer part (toward zero) of a decimal number in text, as BIGINT; otherwise null."""
    s = F.trim(_col(c))
    return F.when(s.rlike(DECIMAL), F.substring_index(s, ".", 1).try_cast("bigint"))


def count_text(c) -> Column:
    """A person count written as text: integer part of a decimal number, anything else 0."""
    return F.coalesce(integer_part(c), F.lit(0).cast("bigint"))


def event_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` or ``MM/dd/yyyy HH:mm:ss`` (trimmed) to DATE; impossible days are null."""
    s = F.trim(_col(c))
    # Casts read ISO text several times as fast as a date pattern does.
    us = F.concat(s.substr(7, 4), F.lit("-"), s.substr(1, 2), F.lit("-"), s.substr(4, 2), s.substr(11, 9))
    return (F.when(s.rlike(DATE_ISO), s.try_cast("date"))
             .when(s.rlike(DATE_US_WITH_TIME), us.try_cast("timestamp_ntz").cast("date")))


def hhmm_minutes(c) -> Column:
    """Minute of day (0..1439) of an ``HHMM`` time number in text; invalid times are null.

    Valid means the integer part v is 2400 (midnight, minute 0) or lies in 0..2359 with
    v mod 100 <= 59.
    """
    def minutes(v: Column) -> Column:
        valid = (v == 2400) | (v.between(0, 2359) & ((v % 100) <= 59))
        return F.when(valid, F.when(v == 2400, F.lit(0)).otherwise((v / 100).cast("int") * 60 + v % 100)
                      ).cast("int")

    return _with(integer_part(c), minutes)


def minutes_to_hhmm(m) -> Column:
    """Minute of day to ``HH:MM`` text; null stays null."""
    m = _col(m)
    hours, minutes = (F.lpad(part.cast("string"), 2, "0") for part in ((m / 60).cast("int"), m % 60))
    return F.concat(hours, F.lit(":"), minutes)


def hhmm_text_minutes(c) -> Column:
    """``HH:MM`` text to minute of day; ``24:00`` is 0; anything else that is not a time is null."""
    s = _col(c)
    ok = s.rlike(r"^[0-9]{2}:[0-9]{2}\z")
    h = F.substring(s, 1, 2).try_cast("int")
    mi = F.substring(s, 4, 2).try_cast("int")
    return F.when(ok & (h == 24) & (mi == 0), F.lit(0)).when(
        ok & h.between(0, 23) & mi.between(0, 59), h * 60 + mi)


def place_missing(c) -> Column:
    """True when a place value is null, blank, or one of the 'not recorded' tokens."""
    c = _col(c)
    return (c.isNull() | c.rlike(r"^\s*$")
            | F.lower(c).isin(*MISSING_PLACE_TOKENS)).cast("boolean")


def _coordinate(c, positive: str, negative: str, dms_digits: int) -> Column:
    deg = dms_digits - 4

    def degrees(body: Column) -> Column:
        packed = (F.substring(body, 1, deg).cast("double")
                  + F.substring(body, deg + 1, 2).cast("double") / 60.0
                  + F.substring(body, deg + 3, 2).cast("double") / 3600.0)
        return (F.when(body.rlike(rf"^[0-9]{{{dms_digits}}}\z"), packed)
                 .when(body.rlike(DECIMAL_EXP), body.try_cast("double")))

    def signed(s: Column) -> Column:
        last = F.substring(s, -1, 1)
        body = F.when(last.isin(positive, negative), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)
        return _with(body, degrees) * F.when(last == negative, F.lit(-1.0)).otherwise(F.lit(1.0))

    return _with(F.upper(strip_ws(c)), signed)


def latitude(c) -> Column:
    """Latitude from packed ``DDMMSS`` plus N/S, or signed decimal text; otherwise null."""
    return _coordinate(c, "N", "S", 6)


def longitude(c) -> Column:
    """Longitude from packed ``DDDMMSS`` plus E/W, or signed decimal text; otherwise null."""
    return _coordinate(c, "E", "W", 7)


def nan_to_null(c) -> Column:
    """NaN becomes null, so that every 'not recorded' is one value."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
