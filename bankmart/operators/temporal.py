"""Operators on versioned (type-2) dimensions and calendars.

A version is valid from its start to its end date, both inclusive. A version whose end comes
before its start is valid on no day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.periods import as_date


def valid_at(df: DataFrame, day: str | dt.date, start: str = "data_actual_date",
             end: str = "data_actual_end_date") -> DataFrame:
    """Versions valid on ``day``: ``start <= day <= end``."""
    d = F.lit(as_date(day))
    return df.filter((F.col(start) <= d) & (F.col(end) >= d))


def valid_during(df: DataFrame, lo: str | dt.date, hi: str | dt.date,
                 start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """Versions overlapping ``[lo, hi]``: ``start <= hi AND end >= lo``."""
    return df.filter((F.col(start) <= F.lit(as_date(hi))) & (F.col(end) >= F.lit(as_date(lo))))


def date_slice(df: DataFrame, col: str, lo: str | dt.date, hi: str | dt.date | None = None
               ) -> DataFrame:
    """Rows whose ``col`` is the day ``lo`` or lies in ``[lo, hi]``."""
    hi = lo if hi is None else hi
    return df.filter(F.col(col).between(F.lit(as_date(lo)), F.lit(as_date(hi))))


def version_changes(versions: DataFrame, key: str, columns: Sequence[str], start: str, end: str) -> DataFrame:
    """The days on which another version of a key comes to apply: ``(key, day, version, delta)``.

    Of several valid versions the one that started last applies. So one applies from its start, and
    on the day after one ends, the last older one that is still valid comes back; ``version`` (a
    struct of ``start`` and ``columns``) is NULL if there is none. ``delta`` is the change in the
    number of valid versions. Only ends inside another version produce joined rows.
    """
    valid = versions.filter(F.col(start) <= F.col(end)).select(
        F.col(key).alias("key"), F.col(start).alias("_from"), F.col(end).alias("_to"),
        F.struct(F.col(start).alias(start), *[F.col(c).alias(c) for c in columns]).alias("version"))
    # Versions with the same start: the one that ends last stands for them.
    starts = valid.groupBy("key", "_from").agg(F.max(F.struct("_to", "version")).alias("_v"), F.count(F.lit(1)).alias("delta"))
    starts = starts.select("key", F.col("_from").alias("day"), "_v._to", "_v.version", "delta")
    ends = valid.groupBy("key", F.date_add("_to", 1).alias("day")).agg((-F.count(F.lit(1))).alias("delta"))
    older = starts.select(F.col("key").alias("_k"), F.col("day").alias("_from"), "_to", "version")
    back = (ends.join(older, (F.col("key") == F.col("_k")) & (F.col("_from") < F.col("day")) & (F.col("_to") >= F.col("day")), "left")
            .groupBy("key", "day").agg(F.max_by("version", "_from").alias("version"), F.first("delta").alias("delta")))
    both = starts.select("key", "day", "version", "delta", F.lit(True).alias("_starts")).unionByName(
        back.withColumn("_starts", F.lit(False)))
    return both.groupBy("key", "day").agg(F.max_by("version", "_starts").alias("version"), F.sum("delta").alias("delta"))


def point_in_time_lookup(keys: DataFrame, versions: DataFrame, key: str, day: str,
                         columns: Sequence[str], start: str = "data_actual_date",
                         end: str = "data_actual_end_date", count_as: str | None = None,
                         carry: Sequence[str] = ()) -> DataFrame:
    """For each distinct ``(key, day)`` row of ``keys``, the version valid on that day.

    Several valid versions: the latest start wins. None: the version columns are NULL and the
    row stays. ``count_as`` names an extra column counting all valid versions. ``carry``
    columns of ``keys`` pass through (``keys`` must be distinct on ``(key, day)``).

    The days to look up and the days on which the valid version changes are stacked and sorted once
    by key and day; each looked-up day takes the last change before it. However many versions a key
    has, no row meets more than one.
    """
    changes = version_changes(versions, key, columns, start, end)
    asked = keys.select(F.col(key).alias("key"), F.col(day).alias("day"), F.struct(F.lit(True).alias("_"), *carry).alias("asked"))
    stacked = (changes.select("key", "day", F.struct("version").alias("change"), "delta", F.lit(None).cast(asked.schema["asked"].dataType).alias("asked"))
               .unionByName(asked, allowMissingColumns=True))
    # A change on the same day comes before the days that ask for it.
    until_now = Window.partitionBy("key").orderBy("day", F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = stacked.select("key", "day", "asked", F.last("change", ignorenulls=True).over(until_now)["version"].alias("found"),
                           F.coalesce(F.sum("delta").over(until_now), F.lit(0)).alias("count")).filter(F.col("asked").isNotNull())
    return found.select(F.col("key").alias(key), F.col("day").alias(day), *[F.col(f"found.{c}").alias(c) for c in [start, *columns]],
                        *[F.col(f"asked.{c}").alias(c) for c in carry], *([F.col("count").alias(count_as)] if count_as else []))


def without_overlaps(versions: DataFrame, key: str, columns: Sequence[str], start: str = "data_actual_date",
                     end: str = "data_actual_end_date") -> DataFrame:
    """Versions of which at most one is valid on any day, and the same one as before.

    Of several valid versions the one that started last applies; an older one comes back where it
    ends first. Returns ``start``, ``end``, ``key`` and ``columns``: one row per longest run of days
    on which some version applies and ``columns`` stay the same. Versions that end before they start
    are never valid.
    """
    of_key = Window.partitionBy("key").orderBy("day")
    spans = (version_changes(versions, key, columns, start, end)
             .select("key", "day", F.date_sub(F.lead("day").over(of_key), 1).alias("until"),
                     F.when(F.col("version").isNotNull(), F.struct(*[F.col("version")[c].alias(c) for c in columns])).alias("values"))
             .filter(F.col("values").isNotNull()))
    goes_on = (F.date_add(F.lag("until").over(of_key), 1) == F.col("day")) & F.lag("values").over(of_key).eqNullSafe(F.col("values"))
    runs = spans.withColumn("run", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)).withColumn("run", F.sum("run").over(of_key))
    return (runs.groupBy("key", "run").agg(F.min("day").alias(start), F.max("until").alias(end), F.first("values").alias("values"))
            .select(start, end, F.col("key").alias(key), *[F.col("values")[c].alias(c) for c in columns]))


def clip_to_range(versions: DataFrame, lo: str | dt.date, hi: str | dt.date,
                  start: str = "data_actual_date", end: str = "data_actual_end_date"
                  ) -> tuple[Column, Column]:
    """Start and end of each version clipped to ``[lo, hi]``."""
    return (F.greatest(F.col(start), F.lit(as_date(lo))),
            F.least(F.col(end), F.lit(as_date(hi))))


def version_spans(versions: DataFrame, lo: str | dt.date, hi: str | dt.date, columns: list[str],
                  key: str = "account_rk", start: str = "data_actual_date",
                  end: str = "data_actual_end_date") -> DataFrame:
    """The versions valid on some day of ``[lo, hi]``, with the first and last such day as ``first_day``
    and ``last_day``."""
    s, e = clip_to_range(versions, lo, hi, start, end)
    return (versions.select(key, start, *columns, s.alias("first_day"), e.alias("last_day"))
            .filter(F.col("first_day") <= F.col("last_day")))


def version_days(versions: DataFrame, lo: str | dt.date, hi: str | dt.date, columns: list[str],
                 key: str = "account_rk", start: str = "data_actual_date",
                 end: str = "data_actual_end_date", day: str = "on_date") -> DataFrame:
    """One row per version and day of ``[lo, hi]`` on which it is valid.

    Versions are clipped to the range before the days are generated, and empty clipped ranges
    are dropped, since ``sequence`` would count down for them.
    """
    return version_spans(versions, lo, hi, columns, key, start, end).select(
        key, start, *columns, F.explode(F.sequence("first_day", "last_day")).alias(day))


def missing_dates(spine: DataFrame, facts: DataFrame, col: str, day: str = "day"
                  ) -> DataFrame:
    """Days of ``spine`` on which ``facts`` has no ``col``; NULL dates are ignored."""
    present = facts.select(F.col(col).alias(day)).filter(F.col(day).isNotNull()).distinct()
    return spine.join(present, day, "left_anti")
