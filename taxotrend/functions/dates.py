"""Expressions for sitting dates and arrival times, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxotrend.functions.columns import ColumnOrName, as_column

# The only accepted month abbreviations, in calendar order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def sitting_date(
    year: ColumnOrName = "year", mon: ColumnOrName = "mon", day: ColumnOrName = "day"
) -> Column:
    """Build a date from its parts, or return null if it is invalid or outside years 1 to 9999.

    The parts are validated up front because ``try_`` functions incur an exception per invalid row.
    """
    year, day = as_column(year), as_column(day)
    month_numbers = F.map_from_arrays(
        F.lit(list(MONTHS)), F.sequence(F.lit(1), F.lit(len(MONTHS)))
    )
    month = F.try_element_at(month_numbers, mon)
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    is_valid_day = (day > 0) & ((day <= 28) | (day <= days_in_month))
    return F.when(
        year.between(1, 9999), F.when(is_valid_day, F.make_date(year, month, day))
    )


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(date, "EEEE")


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` value to the hour."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def delay_days(timestamp: ColumnOrName, date: ColumnOrName) -> Column:
    """Return the number of calendar days from ``date`` to the date of ``timestamp``."""
    return F.datediff(as_column(timestamp).cast("date"), date)
