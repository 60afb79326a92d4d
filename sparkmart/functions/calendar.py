"""Calendar and business-day column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# 1970-01-05 was a Monday; day numbers are counted from it so that weekday = day mod 7 (Monday 0).
_MONDAY_EPOCH_OFFSET = 4


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _weekdays_before(day: Column) -> Column:
    """Number of Monday-to-Friday dates from the Monday epoch up to, not including, ``day``."""
    n = F.unix_date(day) - F.lit(_MONDAY_EPOCH_OFFSET)
    return F.floor(n / F.lit(7)) * F.lit(5) + F.least(F.pmod(n, F.lit(7)), F.lit(5))


def business_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Weekdays d with date(start) <= d < date(end); negated count when end is earlier.

    NULL if either side is NULL. Time of day is ignored and there is no holiday calendar.
    Friday to Monday is 1, Saturday to Sunday 0, Monday to the previous Friday -1.
    """
    a = F.to_date(_col(start))
    b = F.to_date(_col(end))
    return (_weekdays_before(b) - _weekdays_before(a)).cast("int")


def day_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Calendar midnights crossed from start to end."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date, as a date (dayofweek: Sunday 1 ... Saturday 7)."""
    d = F.to_date(_col(c))
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def week_label(c: ColumnOrName) -> Column:
    """The Monday on or before the date, as 'yyyy-MM-dd' (NULL for NULL)."""
    return F.date_format(week_start(c), "yyyy-MM-dd")


def year_month(c: ColumnOrName) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def calendar_columns(c: ColumnOrName) -> dict[str, Column]:
    """year, month, year_month, quarter, week_ISO (Monday as text) and ISO week_number."""
    d = F.to_date(_col(c))
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "year_month": F.date_format(d, "yyyy-MM"),
        "quarter": F.quarter(d),
        "week_ISO": week_label(d),
        "week_number": F.weekofyear(d),
    }


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons with bare columns push down to the scan."""
    if isinstance(value, str):
        value = parse_as_of(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date | dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = parse_as_of(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def parse_as_of(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Run date as a datetime; ``None`` means the start of today in UTC."""
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)
