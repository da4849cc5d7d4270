"""Column expressions shared by the jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what a JVM String.trim() removes from both ends.
_CONTROL_OR_SPACE = r"[\x00-\x20]"
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_PLUS_DIGITS = r"^[+]?[0-9]+\z"
_DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The valid rating values: whole stars 1 to 5.
VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

# Parts of the day by UTC hour: night 0-5, morning 6-11, afternoon 12-17, evening 18-23.
DAY_PARTS = (("night", 0, 5), ("morning", 6, 11), ("afternoon", 12, 17), ("evening", 18, 23))

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: str | Column, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields.

    A line made only of separators (or empty) gives an empty array.
    """
    esc = re.escape(sep)
    stripped = F.regexp_replace(col(line), rf"({esc})+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, esc, -1)
    )


def field(fields: Column, index: int) -> Column:
    """Zero-based field of a split line, null when the line is shorter."""
    return F.get(fields, index)


def trim_control(s: str | Column) -> Column:
    """Remove characters up to U+0020 from both ends (spaces, tabs, CR, ...)."""
    return F.regexp_replace(col(s), rf"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+\z", "")


def parse_int32(s: str | Column) -> Column:
    """Optional sign and ASCII digits that fit a signed 32-bit integer, else null."""
    c = col(s)
    return F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))


def parse_digits_long(s: str | Column) -> Column:
    """ASCII digits only (no sign) that fit a signed 64-bit integer, else null."""
    c = col(s)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def parse_finite_double(s: str | Column) -> Column:
    """A finite decimal number: optional sign, fraction and exponent; else null."""
    c = col(s)
    d = c.try_cast("double")
    return F.when(c.rlike(_DECIMAL_NUMBER) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def release_year(release_date: str | Column) -> Column:
    """The year written as the third '-'-separated token of a release date.

    The token must be ASCII digits with an optional leading '+', fitting a
    32-bit integer.  Nothing is trimmed and day and month are not checked,
    so '1995-01-07' gives 7 and '01-Jan- 1995' gives null.
    """
    token = F.get(F.split(col(release_date), "-", -1), 2)
    return F.when(token.rlike(_PLUS_DIGITS), token.try_cast("int"))


def known_year(year: str | Column, sentinel: int | None = 1900) -> Column:
    """True for a parsed year that is not the 'unknown' sentinel."""
    c = col(year)
    cond = c.isNotNull()
    if sentinel is not None:
        cond = cond & (c != F.lit(sentinel))
    return cond


def is_valid_rating(rating: str | Column) -> Column:
    """True for a whole-star rating 1 to 5 (null or other values are false)."""
    return F.coalesce(col(rating).isin(*VALID_RATINGS), F.lit(False))


def valid_rating_filter(rating: str | Column) -> Column:
    """Filter form of ``is_valid_rating``: a plain IN list, which Parquet scans can push down."""
    return col(rating).isin(*VALID_RATINGS)


def valid_rating_or_null(rating: str | Column) -> Column:
    return F.when(is_valid_rating(rating), col(rating))


def epoch_to_utc(ts: str | Column) -> Column:
    """Unix seconds as a UTC wall-clock TIMESTAMP_NTZ (independent of the session zone)."""
    return F.timestamp_add("SECOND", col(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of Unix seconds, rounding toward the past."""
    return F.floor(col(ts) / SECONDS_PER_DAY).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(epoch_day(ts))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of Unix seconds."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: str | Column) -> Column:
    return (F.pmod(col(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(ts: str | Column) -> Column:
    """1 (Monday) to 7 (Sunday) in UTC; 1970-01-01 was a Thursday."""
    return (F.pmod(epoch_day(ts) + F.lit(3), F.lit(7)) + 1).cast("int")


def day_part(hour: str | Column) -> Column:
    h = col(hour)
    expr = None
    for name, lo, hi in DAY_PARTS:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def leading_token(line: str | Column) -> Column:
    """First run of non-white-space characters after leading white space; '' if none."""
    return F.regexp_extract(col(line), r"^\s*(\S+)", 1)


def normalized_text(s: str | Column) -> Column:
    """Trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(col(s), r"^\s+|\s+$", ""))


def upper_trimmed(s: str | Column) -> Column:
    return F.upper(F.regexp_replace(col(s), r"^\s+|\s+$", ""))
