"""Calendar arithmetic on dates and zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Sunday used as the origin of Sunday-starting weeks.
SUNDAY_ORIGIN = "1970-01-04"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end`` (negative when start is later)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def week_diff(start: Column | str, end: Column | str, week_start: str = SUNDAY_ORIGIN) -> Column:
    """Week boundaries crossed between two dates, weeks starting on ``week_start``'s weekday.

    Saturday to the next Sunday is 1; Sunday to the following Saturday is 0.
    """
    origin = F.lit(week_start).cast("date")
    return (F.floor(F.datediff(F.to_date(_col(end)), origin) / 7)
            - F.floor(F.datediff(F.to_date(_col(start)), origin) / 7))


def local_date(ts: Column | str, zone: str = "America/New_York") -> Column:
    """Calendar date in ``zone`` of a zone-less timestamp stored as UTC wall clock."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts)))


def weekday_name(d: Column | str) -> Column:
    """English weekday name, capitalised and unpadded ('Tuesday')."""
    return F.date_format(_col(d), "EEEE")
