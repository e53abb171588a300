"""Report periods and calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def report_period(report_date: str | dt.date) -> tuple[dt.date, dt.date]:
    """Form 101 period of a report date: first day of the previous month to the day before.

    A mid-month report date therefore gives a period longer than a month.
    """
    r = as_date(report_date)
    first_of_month = r.replace(day=1)
    prev_month_end = first_of_month - dt.timedelta(days=1)
    return prev_month_end.replace(day=1), r - dt.timedelta(days=1)


def day_before(d: str | dt.date) -> dt.date:
    return as_date(d) - dt.timedelta(days=1)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date,
               name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(name))
