"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# An ISO instant must carry its own offset (Z or +hh:mm / -hh:mm); text without
# one is not an instant and must not be read in the session's zone.
_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def instant(text: Column) -> Column:
    """Parse ISO-8601 text with an explicit offset into an instant.

    Nine fraction digits are truncated to microseconds.  Null, malformed or
    offset-less text and impossible dates give null instead of failing.
    """
    return F.when(text.rlike(_OFFSET_SUFFIX), text.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone is."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def date_of_utc_text(text: Column) -> Column:
    """The date of a UTC stamp written as ``yyyy-MM-ddTHH:mm:ss[.f]`` text."""
    return F.substring(text, 1, 10).try_cast("date")


def int_text(text: Column) -> Column:
    """Trimmed text as an integer, or null when it is not a whole number."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from three numeric text or integer columns.

    Impossible dates such as 31 April, and non-numeric parts, give null.
    """
    y, m, d = (int_text(c.cast("string")) for c in (year, month, day))
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = (
        y.isNotNull() & m.isNotNull() & d.isNotNull()
        & y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    )
    parsed = text.try_cast("date")
    # A cast of 2023-02-30 may roll over or fail; keep only exact round trips.
    return F.when(ok & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def local_timestamp(date: Column, hour: Column, minute: Column) -> Column:
    """A local (zone-less) timestamp from a date, an hour and a minute."""
    ok = (
        date.isNotNull() & hour.between(0, 23) & minute.between(0, 59)
    )
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.year(date), F.month(date), F.dayofmonth(date), hour, minute, F.lit(0)
        ),
    )
