"""Column expressions for dates and times.

Epoch values are converted arithmetically so that a date or hour never depends on the
session time zone; all of them stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros_to_ts(col) -> Column:
    """Epoch microseconds to a timestamp (null stays null)."""
    return F.timestamp_micros(_c(col))


def millis_to_ts(col) -> Column:
    """Epoch milliseconds to a timestamp (null stays null)."""
    return F.timestamp_millis(_c(col))


def micros_to_utc_date(col) -> Column:
    """The UTC calendar date of an epoch-microsecond value."""
    days = F.floor(_c(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def micros_to_utc_hour(col) -> Column:
    """The UTC hour of day (0-23) of an epoch-microsecond value."""
    return F.floor(F.pmod(_c(col), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def parse_day_first(col) -> Column:
    """Strict ``dd/MM/yyyy`` text to a date; null, empty or impossible dates give null."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "dd/MM/yyyy"))


def day_name(col) -> Column:
    """English weekday name in full, e.g. ``Sunday``."""
    return F.date_format(_c(col), "EEEE")


def wall_clock(moment) -> Column:
    """A Python datetime as the instant it names in UTC, whatever zone the driver runs in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp")


def days_until(expiry_date, as_of) -> Column:
    """Whole days from an instant until a date's midnight, floored (negative once passed).

    ``floor((expiry 00:00:00 - as_of) / 86400 s)``: one second after midnight the value is
    one less than the calendar day difference.
    """
    start = F.unix_micros(_c(expiry_date).cast("timestamp"))
    now = F.unix_micros(_c(as_of).cast("timestamp"))
    return F.floor((start - now) / F.lit(MICROS_PER_DAY)).cast("int")


# Anchored date moves: each always moves, even from the boundary itself.
def next_month_end(d) -> Column:
    return F.last_day(F.date_add(_c(d), 1))


def prev_month_end(d) -> Column:
    return F.date_sub(F.trunc(_c(d), "month"), 1)


def next_quarter_end(d) -> Column:
    return F.date_sub(F.add_months(F.trunc(F.date_add(_c(d), 1), "quarter"), 3), 1)


def prev_quarter_end(d) -> Column:
    return F.date_sub(F.trunc(_c(d), "quarter"), 1)


def next_quarter_begin(d) -> Column:
    return F.add_months(F.trunc(_c(d), "quarter"), 3)


def prev_quarter_begin(d) -> Column:
    return F.trunc(F.date_sub(_c(d), 1), "quarter")


def next_year_end(d) -> Column:
    return F.make_date(F.year(F.date_add(_c(d), 1)), F.lit(12), F.lit(31))


def next_year_begin(d) -> Column:
    return F.make_date(F.year(_c(d)) + 1, F.lit(1), F.lit(1))


def plus_months(d, n: int) -> Column:
    """Calendar-month offset clamped to the month end (31 Jan + 1 month = 28/29 Feb)."""
    return F.add_months(_c(d), n)


def parse_short_year_date(col, fmt: str = "M/d/yy") -> Column:
    """Parse a date with a two-digit year, mapping 69-99 to the 1900s and 00-68 to the
    2000s (Spark's own rule puts every two-digit year in 2000-2099)."""
    d = F.try_to_date(_c(col), fmt)
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def clock_seconds(col, fmt: str = "h:mm a") -> Column:
    """Seconds since midnight of a clock-time text such as ``1:30 PM``."""
    t = F.try_to_timestamp(_c(col), F.lit(fmt))
    return (F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)).cast("int")


def time_of_day_seconds(col) -> Column:
    """Seconds since midnight of a timestamp."""
    c = _c(col)
    return (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("int")


def is_month_start(d) -> Column:
    return F.dayofmonth(_c(d)) == 1


def is_month_end(d) -> Column:
    return _c(d) == F.last_day(_c(d))


def is_quarter_start(d) -> Column:
    return _c(d) == F.trunc(_c(d), "quarter")


def date_range(spark, start, end=None, periods: int | None = None, freq: str = "D"):
    """A one-column (``d``) DataFrame of dates from two of start, end and periods.

    ``freq``: ``D`` or ``nD`` (every n days), ``W`` (Sundays), ``W-MON`` .. ``W-SUN``,
    ``M`` (month ends), ``MS`` (month starts), ``A`` (year ends), ``B`` (Monday to Friday).
    Anchored frequencies keep the matching days of the daily range.
    """
    import datetime as dt
    import re

    start = dt.date.fromisoformat(str(start)) if start is not None else None
    end = dt.date.fromisoformat(str(end)) if end is not None else None
    step = int(m.group(1) or 1) if (m := re.fullmatch(r"(\d*)D", freq)) else None
    if step is not None:
        if end is None:
            end = start + dt.timedelta(days=step * (periods - 1))
        if start is None:
            start = end - dt.timedelta(days=step * (periods - 1))
        days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end),
                                                          F.expr(f"INTERVAL {step} DAYS"))).alias("d"))
        return days
    if start is None or end is None:
        raise ValueError("anchored frequencies need both start and end")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    d = F.col("d")
    weekdays = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}
    if freq == "W" or freq.startswith("W-"):
        cond = F.dayofweek(d) == weekdays[freq[2:] if freq.startswith("W-") else "SUN"]
    elif freq == "M":
        cond = is_month_end(d)
    elif freq == "MS":
        cond = is_month_start(d)
    elif freq == "A":
        cond = (F.month(d) == 12) & (F.dayofmonth(d) == 31)
    elif freq == "B":
        cond = F.dayofweek(d).between(2, 6)
    else:
        raise ValueError(f"unknown frequency {freq}")
    out = days.filter(cond)
    return out.orderBy("d").limit(periods) if periods is not None else out
