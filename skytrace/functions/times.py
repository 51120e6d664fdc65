"""Timestamp parsing from the separate date and clock-time fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: dates yyyy-MM-dd or MM/dd/yyyy, clock times HH:mm:ss with an
# optional fraction of 1 to 6 digits.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(date) -> Column:
    """The date text in yyyy-MM-dd form, or null when it has neither accepted form."""
    d = _col(date)
    return (
        F.when(d.rlike(ISO_DATE), d)
        .when(d.rlike(US_DATE), F.concat(F.substring(d, 7, 4), F.lit("-"), F.substring(d, 1, 2), F.lit("-"), F.substring(d, 4, 2)))
    )


def report_timestamp(date, time) -> Column:
    """Local date-time (timestamp_ntz) of a report; null unless both parts are
    well-formed and name a real date and time."""
    t = _col(time)
    d = iso_date(date)
    text = F.when(t.rlike(CLOCK_TIME), F.concat(d, F.lit(" "), t))
    return text.try_cast("timestamp_ntz")


def time_only_timestamp(time, base_date) -> Column:
    """Timestamp from the clock-time field alone, for tracks without a date column.

    A time that carries its own date (``yyyy-MM-dd HH:mm:ss[.f]``) is used as it is;
    a bare clock time is placed on ``base_date`` (a date column or literal).
    """
    t = _col(time)
    full = F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"),
        F.regexp_replace(t, "T", " "),
    )
    bare = F.when(t.rlike(CLOCK_TIME), F.concat(F.date_format(_col(base_date), "yyyy-MM-dd"), F.lit(" "), t))
    return F.coalesce(full, bare).try_cast("timestamp_ntz")


def utc_naive(instant) -> Column:
    """The UTC date-time (timestamp_ntz) of a timestamp, whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_of(ts) -> Column:
    """A zone-less date-time cut to its hour, as text; it sorts as the time does."""
    return F.substring(_col(ts).cast("string"), 1, 13)


def start_of(ts, unit: str) -> Column:
    """The start of a zone-less date-time's "hour" or "minute"."""
    length, rest = {"hour": (13, ":00:00"), "minute": (16, ":00")}[unit]
    return F.concat(F.substring(_col(ts).cast("string"), 1, length), F.lit(rest)).cast("timestamp_ntz")
