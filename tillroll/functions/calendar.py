"""Calendar parts used by the date dimension and every monthly report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(when: dt.datetime) -> Column:
    """A time without a zone as a literal, the same whatever zone the driver runs in."""
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def year_month(d: Column) -> Column:
    """'YYYY-MM' label of a date (calendar year, zero-padded month)."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(d, "month")


def iso_weekday(d: Column) -> Column:
    """ISO weekday: Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + F.lit(1)
