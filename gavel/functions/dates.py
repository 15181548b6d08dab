"""Date rules: reading day-first statement dates and the report's date styles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first forms that staff key statement dates in: each date layout with
# the shape of the texts it reads. Each may carry a trailing " HH:mm:ss",
# which is ignored.
_TIME_SUFFIX = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
_SHAPES = {
    "d/M/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "d MMM yyyy": r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}",
    "d MMMM yyyy": r"^[0-9]{1,2} [A-Za-z]+ [0-9]{4}",
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
DATE_LAYOUTS = tuple(_SHAPES)


def parse_uk_date(text: Column, layouts: tuple[str, ...] = DATE_LAYOUTS,
                  strict: bool = False) -> Column:
    """Read day-first date text as a date; NULL when it cannot be read.

    Accepts d/M/yyyy, d MMM yyyy and d MMMM yyyy (English month names, any
    case) and yyyy-MM-dd, each optionally followed by " HH:mm:ss", after
    trimming spaces. Impossible dates, two-digit years and other text give
    NULL. A layout is tried only on text of its shape: a two-digit year is
    never read as year 26, and few texts fail in Spark's date parser, where a
    failure takes many times as long as a success.
    ``layouts`` narrows the accepted layouts; with ``strict``, text that is
    not blank but cannot be read fails the job instead of giving NULL.
    """
    keyed = F.trim(text)

    def read(layout: str) -> Column:
        date_part = F.substring_index(keyed, " ", layout.count(" ") + 1)
        return F.when(keyed.rlike(_SHAPES[layout] + _TIME_SUFFIX), F.try_to_date(date_part, layout))

    result = F.coalesce(*[read(layout) for layout in layouts])
    if strict:
        unreadable = result.isNull() & text.isNotNull() & (F.trim(text) != F.lit(""))
        fail = F.raise_error(F.concat(F.lit("unreadable statement date: "), text)).cast("date")
        result = F.when(unreadable, fail).otherwise(result)
    return result


def format_day(date: Column) -> Column:
    """A date as two-digit day, English month abbreviation and year: 03 Jun 2025."""
    return F.date_format(date, "dd MMM yyyy")


def format_payment_date(ts: Column) -> Column:
    """A date-time in the legacy report style: 'Jun  5 2025 12:00AM'.

    Month abbreviation, day padded with a space to two characters, year,
    then the 12-hour clock hour padded with a space, minutes and AM/PM.
    """
    # The fields of the zone-free value: a clock change in the session's zone must not move them.
    local = ts.cast("timestamp_ntz")
    date, hour = F.to_date(local), F.hour(local)
    return F.concat(F.date_format(date, "MMM"), F.lit(" "), F.lpad(F.dayofmonth(date).cast("string"), 2, " "),
                    F.lit(" "), F.date_format(date, "yyyy"), F.lit(" "),
                    F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, " "), F.lit(":"),
                    F.lpad(F.minute(local).cast("string"), 2, "0"), F.when(hour < 12, "AM").otherwise("PM"))


def format_timestamp(ts: Column) -> Column:
    """A date-time as yyyy-MM-dd HH:mm:ss."""
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19)


def timestamp_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp constant, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def lookback_cutoff(run_at: Column, days: int = 180) -> Column:
    """The statement-date cutoff of a run: its date minus ``days`` days (not months)."""
    return F.date_sub(F.to_date(run_at), days)


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a run moment given as datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def cutoff_date(as_of: dt.datetime | dt.date | str, days: int = 180) -> dt.date:
    """The cutoff as a Python date, for binding into parameterised SQL."""
    return as_datetime(as_of).date() - dt.timedelta(days=days)
