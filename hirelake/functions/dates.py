"""Hire-time text: sentinels for missing dates and a strict parser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel written at load time for a blank or missing hire date.
LOAD_DATE_SENTINEL = "1910-01-01T00:00:00Z"
# Sentinel read at report time for a hire date that is missing in the warehouse.
REPORT_DATE_SENTINEL = "1920-01-01T00:00:00Z"

# year-month-day 'T' hour:minute:second 'Z'; every field but the year may be
# written with one or two digits. The Z is a literal, not a zone.
HIRE_TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z\z"


def load_date_text(c: Column) -> Column:
    """Blank or missing date text becomes LOAD_DATE_SENTINEL; other text is kept."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(LOAD_DATE_SENTINEL)).otherwise(c)


def report_date_text(c: Column) -> Column:
    """Missing (NULL) date text becomes REPORT_DATE_SENTINEL; blank stays blank."""
    return F.coalesce(c, F.lit(REPORT_DATE_SENTINEL))


# Parser patterns for text that already matched HIRE_TIME_PATTERN. Single-letter
# fields accept one or two digits; impossible dates and times give NULL.
_WALL_CLOCK = "yyyy-M-d'T'H:m:s'Z'"
_UTC_INSTANT = "yyyy-M-d'T'H:m:sX"


def hire_time(c: Column) -> Column:
    """Parse hire-time text to a wall-clock ``timestamp_ntz``; NULL when it is not valid.

    Valid text matches HIRE_TIME_PATTERN exactly (no surrounding blanks, no
    fraction, no offset) and names a real calendar date and time of day. The
    text is parsed and turned back into wall-clock time in the same session
    time zone (UTC under ``hirelake.session.configure``), so no shift applies.
    """
    parsed = F.try_to_timestamp(c, F.lit(_WALL_CLOCK))
    return F.when(c.rlike(HIRE_TIME_PATTERN), parsed.cast("timestamp_ntz"))


def hire_instant(c: Column) -> Column:
    """Like ``hire_time`` but as a ``timestamp`` instant, reading the text as UTC."""
    return F.when(c.rlike(HIRE_TIME_PATTERN), F.try_to_timestamp(c, F.lit(_UTC_INSTANT)))


def year_prefilter(raw: Column, year: int, missing_as: str | None = REPORT_DATE_SENTINEL) -> Column:
    """A scan-level predicate implied by "the parsed hire time falls in ``year``".

    Parseable text starts with its four-digit year, so the text must start with
    ``'YYYY-'``; Parquet evaluates this prefix test against row-group
    statistics. When missing text is read as a sentinel of that year, NULL also
    passes. Used only to prune; the exact year test is applied after parsing.
    """
    if not 0 <= year <= 9999:
        return F.lit(False)
    keep = raw.startswith(f"{year:04d}-")
    if missing_as is not None and missing_as.startswith(f"{year:04d}-"):
        keep = keep | raw.isNull()
    return keep
