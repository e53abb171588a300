"""Stored marts: backfill of the turnover and balance marts, publishing Form 101 and the
month close.

A backfill computes a whole date range as one plan, not one job per day: turnovers for the
range, then the balance recurrence over the range as a running sum. Each requested day is a
partition that is replaced whole, so reruns are idempotent and a day that lost its rows ends
up empty. A run that starts after the seed day continues from the stored balances of the day
before, so a stopped backfill resumes without recomputing earlier days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.functions.periods import as_date, day_before, report_period
from bankmart.operators import ledger as ops
from bankmart.operators.temporal import date_slice
from bankmart.plans.ledger import (
    RANGE_END, RANGE_START, REPORT_DATE, SEED_DAY, LedgerSources, ledger_sources,
)
from bankmart.plans.loading import new_store
from bankmart.sources.runlog import RunLog
from bankmart.sources.store import TableStore

TURNOVER = "dm_account_turnover_f"
BALANCE = "dm_account_balance_f"
REPORT = "dm_f101_round_f"


def days_of(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def declare_marts(store: TableStore) -> None:
    for spec in (S.DM_ACCOUNT_TURNOVER_F, S.DM_ACCOUNT_BALANCE_F, S.DM_F101_ROUND_F):
        store.declare(spec)


def write_turnover(store: TableStore, log: RunLog, s: LedgerSources, start: str | dt.date,
                   end: str | dt.date) -> int:
    """Replaces each day of ``[start, end]`` in the turnover mart."""
    declare_marts(store)
    with log.run(TURNOVER) as run:
        t = ops.account_turnover(s.postings, s.accounts, s.rates, start, end)
        run.rows = store.replace_slices(TURNOVER, t, days_of(start, end))
    return run.rows


def write_balances(store: TableStore, log: RunLog, s: LedgerSources, start: str | dt.date,
                   end: str | dt.date, seed_day: str | dt.date = SEED_DAY,
                   unknown_side: str = "zero") -> int:
    """Replaces each day of ``[start, end]`` in the balance mart from the stored turnovers.

    When the day before ``start`` is the seed day, the seed rows are computed from the opening
    balances and written too; otherwise the stored balances of that day are the start.
    """
    declare_marts(store)
    prev = day_before(start)
    with log.run(BALANCE) as run:
        slices = days_of(start, end)
        if prev == as_date(seed_day):
            seed = ops.opening_balance(s.balances, s.rates, prev)
            slices = [prev] + slices
        else:
            seed = date_slice(store.read(BALANCE), "on_date", prev)
            if seed.isEmpty():
                raise ValueError(f"no stored balances of {prev} to start from; backfill that day first")
        turnover = date_slice(store.read(TURNOVER), "on_date", start, end)
        daily = ops.account_balance(s.accounts, turnover, seed.select(
            "account_rk", "balance_out", "balance_out_rub"), start, end, unknown_side)
        # Daily balances come dealt by account. With the seed rows dealt alike, the key check needs no shuffle.
        rows = seed.repartition("account_rk").unionByName(daily) if prev == as_date(seed_day) else daily
        run.rows = store.replace_slices(BALANCE, rows, slices)
    return run.rows


def backfill_marts_in(store: TableStore, log: RunLog, s: LedgerSources,
                      start: str | dt.date = RANGE_START, end: str | dt.date = RANGE_END,
                      seed_day: str | dt.date = SEED_DAY) -> DataFrame:
    """Turnovers, then balances, for ``[start, end]``; returns the stored balance mart."""
    write_turnover(store, log, s, start, end)
    write_balances(store, log, s, start, end, seed_day)
    return store.read(BALANCE)


def rerun_day_in(store: TableStore, log: RunLog, s: LedgerSources, day: str | dt.date,
                 seed_day: str | dt.date = SEED_DAY) -> DataFrame:
    """Recomputes a past day whose postings have changed; returns the stored balance mart.

    Only that day's turnovers are replaced. Each balance starts from the day before, so a changed
    turnover moves the account's balances on all later stored days. They are computed again for the
    accounts whose turnover changed, and carried over as stored for all others.
    """
    declare_marts(store)
    last = store.read(BALANCE).agg(F.max("on_date")).first()[0]
    if last is None or last < as_date(day):  # the day itself has no balances yet
        write_turnover(store, log, s, day, day)
        write_balances(store, log, s, day, day, seed_day)
        return store.read(BALANCE)
    before = f"{TURNOVER}_before"
    store.replace(before, date_slice(store.read(TURNOVER), "on_date", day, day))  # the rerun overwrites the day's files
    write_turnover(store, log, s, day, day)
    now, was = date_slice(store.read(TURNOVER), "on_date", day, day), store.read(before)
    changed = now.exceptAll(was).union(was.exceptAll(now)).select("account_rk").distinct()
    with log.run(BALANCE) as run:
        stored = store.read(BALANCE)
        later = date_slice(stored, "on_date", day, last)

        def of_changed(df: DataFrame) -> DataFrame:
            return df.join(changed, "account_rk", "left_semi")

        daily = ops.account_balance(
            of_changed(s.accounts), of_changed(date_slice(store.read(TURNOVER), "on_date", day, last)),
            of_changed(date_slice(stored, "on_date", day_before(day))).select("account_rk", "balance_out", "balance_out_rub"),
            day, last)
        run.rows = store.replace_slices(BALANCE, later.join(changed, "account_rk", "left_anti").unionByName(daily), days_of(day, last))
    return store.read(BALANCE)


def backfill_marts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Seed the balance mart, then compute and store turnovers and balances for the range."""
    store, log = new_store(spark, root)
    return backfill_marts_in(store, log, ledger_sources(spark, folder))


def resume_balance_backfill(spark: SparkSession, folder: str, root: str | None = None
                            ) -> DataFrame:
    """A first run backfills January and stops; a second run continues February and March
    from the stored balances of January 31."""
    store, log = new_store(spark, root)
    s = ledger_sources(spark, folder)
    backfill_marts_in(store, log, s, RANGE_START, "2018-01-31")
    backfill_marts_in(store, log, s, "2018-02-01", RANGE_END)
    return store.read(BALANCE)


def balance_profile(balances: DataFrame, start: str | dt.date, end: str | dt.date
                    ) -> DataFrame:
    """Size and date range of a balance mart, with the least and greatest rows per day over
    ``[start, end]`` (a day without rows counts 0)."""
    spark = balances.sparkSession
    from bankmart.functions.periods import date_spine
    per_day = (date_spine(spark, start, end, "on_date")
               .join(date_slice(balances, "on_date", start, end).groupBy("on_date").count(),
                     "on_date", "left")
               .agg(F.min(F.coalesce("count", F.lit(0))).alias("min_rows_per_day"),
                    F.max(F.coalesce("count", F.lit(0))).alias("max_rows_per_day")))
    totals = balances.agg(F.count(F.lit(1)).alias("n_rows"), F.min("on_date").alias("first_date"),
                          F.max("on_date").alias("last_date"),
                          F.count_distinct("on_date").alias("n_dates"),
                          F.count_distinct("account_rk").alias("n_accounts"))
    # Both parts are single rows; stacking them and taking the maximum joins them into one.
    cols = totals.columns + per_day.columns
    stacked = totals.select(*totals.columns, *[F.lit(None).cast("bigint").alias(c)
                                               for c in per_day.columns]).unionByName(
        per_day.select(*[F.lit(None).cast(totals.schema[c].dataType).alias(c)
                         for c in totals.columns], *per_day.columns))
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def balance_mart_profile(spark: SparkSession, folder: str, root: str | None = None
                         ) -> DataFrame:
    """Profile of the balance mart after a backfill of the range."""
    return balance_profile(backfill_marts(spark, folder, root), RANGE_START, RANGE_END)


def publish_trial_balance_in(store: TableStore, log: RunLog, accounts: DataFrame,
                             ledger: DataFrame, report_date: str | dt.date = REPORT_DATE
                             ) -> DataFrame:
    """Computes Form 101 from the stored marts and replaces its period in the report table after
    the key and not-null check. The whole table's row count and date range are stored as
    ``<report>_profile``. Returns the period's rows."""
    declare_marts(store)
    lo, hi = report_period(report_date)
    with log.run(REPORT) as run:
        report = ops.trial_balance(accounts, ledger, store.read(BALANCE), store.read(TURNOVER),
                                   [report_date])
        run.rows = store.replace_slices(REPORT, report, [(lo, hi)])
    table = store.read(REPORT)
    store.replace(f"{REPORT}_profile", table.agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("from_date").alias("first_date"), F.max("from_date").alias("last_date")))
    return table.filter((F.col("from_date") == F.lit(lo)) & (F.col("to_date") == F.lit(hi)))


def publish_trial_balance(spark: SparkSession, folder: str, root: str | None = None
                          ) -> DataFrame:
    """Backfill the marts, then publish Form 101 for the report date from them."""
    store, log = new_store(spark, root)
    s = ledger_sources(spark, folder)
    lo, hi = report_period(REPORT_DATE)
    backfill_marts_in(store, log, s, RANGE_START, hi)
    written = publish_trial_balance_in(store, log, s.accounts, s.ledger, REPORT_DATE)
    return written.select("from_date", "to_date", "chapter", "ledger_account", "characteristic",
                          "balance_in_rub", "balance_in_total", "turn_deb_total",
                          "turn_cre_total", "balance_out_rub", "balance_out_total")
