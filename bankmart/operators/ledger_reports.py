"""Reports on the ledger marts: correspondence of accounts, the balance sheet, revaluation of foreign
currency and balances on the wrong side."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import MONEY, RATE, at_rate, money_sum, to_money, to_rate, zero
from bankmart.functions.periods import as_date
from bankmart.operators.ledger import ACTIVE, PASSIVE, ROUBLE_CODES, rate_table
from bankmart.operators.temporal import date_slice, point_in_time_lookup


def ledger_correspondence(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                          lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Monthly turnover in roubles between each pair of debited and credited ledger accounts.

    Every posting counts, repeated ones each time. An account's ledger account and rate are those
    of its version on the posting's day; without one, the ledger account is NULL and the rate 1.
    Each amount is converted and rounded by itself, a NULL amount is 0.

    Versions are looked up once per account and day, not per posting. A settlement account that
    takes part in very many postings is spread over the days by the join's key.
    """
    posted = date_slice(postings, "oper_date", lo, hi)
    days = posted.select(F.col("oper_date").alias("on_date"),
                         F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk")).distinct()
    known = (point_in_time_lookup(days, accounts, "account_rk", "on_date", ["account_number", "currency_rk"])
             .join(rate_table(rates), (F.col("currency_rk") == F.col("_rate_cur")) & (F.col("on_date") == F.col("_rate_day")), "left"))
    for side in ("debet", "credit"):
        of_side = known.select(F.col("account_rk").alias(f"{side}_account_rk"), F.col("on_date").alias("oper_date"),
                               F.substring("account_number", 1, 5).alias(f"{side}_ledger"), to_rate("_rate").alias(f"{side}_rate"))
        posted = posted.join(of_side, [f"{side}_account_rk", "oper_date"])
    sums = posted.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger", "credit_ledger").agg(
        F.count(F.lit(1)).alias("n_postings"),
        *[money_sum(at_rate(f"{side}_amount", f"{side}_rate")).alias(f"{side}_amount_rub") for side in ("debet", "credit")])
    return sums.withColumn("difference_rub", (F.col("debet_amount_rub") - F.col("credit_amount_rub")).cast(MONEY))


SHEET_COLUMNS = ("section_number", "ledger1_account", "ledger_account")
SHEET_LEVELS = ("total", "section", "ledger1", "ledger")  # by how many of SHEET_COLUMNS they group


def balance_sheet(balances: DataFrame, accounts: DataFrame, chart: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Assets and liabilities in roubles at each month end along the chart of accounts, with subtotals.

    ``balances`` are daily balances. An account takes its section from the chart's row that is valid
    at the month end, its ledger account read as a whole number; without one, the section is NULL, a
    group of its own. Active accounts are assets, passive ones liabilities, others neither.
    """
    at_end = point_in_time_lookup(balances.filter(F.col("on_date").isin(*month_ends)), accounts, "account_rk", "on_date",
                                  ["account_number", "char_type"], carry=("balance_out_rub",))
    named = at_end.withColumn("ledger_account", F.substring("account_number", 1, 5)).withColumn(
        "number", F.col("ledger_account").try_cast("int"))
    open_chart = chart.withColumn("end_date", F.coalesce("end_date", F.lit(dt.date(9999, 12, 30))))
    sections = point_in_time_lookup(named.select("number", "on_date").distinct(),
                                    open_chart.withColumnRenamed("ledger_account", "number"), "number", "on_date",
                                    list(SHEET_COLUMNS[:2]), "start_date", "end_date")
    placed = named.join(sections, ["number", "on_date"], "left").withColumnRenamed("on_date", "month_end")
    columns = ["month_end", *SHEET_COLUMNS]
    of_side = lambda side: money_sum(F.when(F.col("char_type") == side, F.col("balance_out_rub")))
    # One bit per column that a row is summed over.
    level = F.array(*map(F.lit, SHEET_LEVELS))[F.lit(3) - F.bit_count(F.grouping_id())]
    return (placed.groupingSets([[F.col(c) for c in columns[:k]] for k in range(1, 5)], *columns)
            .agg(level.alias("level"), F.count(F.lit(1)).alias("n_accounts"), of_side(ACTIVE).alias("assets_rub"),
                 of_side(PASSIVE).alias("liabilities_rub"))
            .select("month_end", "level", *SHEET_COLUMNS, "n_accounts", "assets_rub", "liabilities_rub",
                    (F.col("assets_rub") - F.col("liabilities_rub")).cast(MONEY).alias("difference_rub")))


def currency_revaluation(balances: DataFrame, accounts: DataFrame, rates: DataFrame,
                         month_ends: Sequence[dt.date]) -> DataFrame:
    """What foreign-currency balances are worth at the latest official rate of each month end,
    against the roubles at which they are carried.

    ``balances`` are daily balances. ``result_rub`` is the gain: a higher value of an active account
    is one, of a passive account a loss; accounts of an unknown side have none. Without any rate so
    far, the rate and all that follows from it are NULL.
    """
    at_end = balances.filter(F.col("on_date").isin(*month_ends))
    foreign = (point_in_time_lookup(at_end, accounts, "account_rk", "on_date", ["char_type", "currency_rk", "currency_code"],
                                    carry=("balance_out", "balance_out_rub"))
               .filter(~F.col("currency_code").isin(*ROUBLE_CODES)))
    # A rate stands until the next one, whatever end date it was given.
    standing = rates.filter(F.col("reduced_cource").isNotNull()).select(
        "currency_rk", F.col("data_actual_date").alias("rate_date"), F.col("reduced_cource").cast(RATE).alias("rate"),
        F.lit(dt.date(9999, 12, 30)).alias("until"))
    latest = point_in_time_lookup(foreign.select("currency_rk", "on_date").distinct(), standing, "currency_rk", "on_date",
                                  ["rate"], "rate_date", "until")
    value = F.round(to_money("balance_out") * F.col("rate"), 8).cast(MONEY)
    difference = F.col("difference_rub")
    return (foreign.join(latest, ["currency_rk", "on_date"], "left").withColumn("value_rub", value)
            .withColumn("difference_rub", (F.col("value_rub") - F.col("balance_out_rub")).cast(MONEY))
            .select(F.col("on_date").alias("month_end"), "account_rk", "currency_rk", "balance_out", "balance_out_rub",
                    "rate_date", "rate", "value_rub", "difference_rub",
                    F.when(difference.isNull() | (F.col("char_type") == ACTIVE), difference)
                    .when(F.col("char_type") == PASSIVE, -difference).otherwise(zero()).cast(MONEY).alias("result_rub")))


def wrong_side_balances(balances: DataFrame, accounts: DataFrame, until: str | dt.date) -> DataFrame:
    """Longest runs of consecutive days on which an account's balance was negative.

    Balances are signed by the account's side, so a negative one is on the wrong side. A day
    without a balance ends a run. The ledger account and side are those of the run's first day;
    ``still_open`` tells whether the run lasts up to ``until``.
    """
    in_order = Window.partitionBy("account_rk").orderBy("on_date")
    negative = balances.filter("balance_out < 0").withColumn("run", F.date_sub("on_date", F.row_number().over(in_order)))
    runs = negative.groupBy("account_rk", "run").agg(
        F.min("on_date").alias("from_date"), F.max("on_date").alias("to_date"), F.count(F.lit(1)).alias("n_days"),
        F.min(F.struct("balance_out", "on_date", "balance_out_rub")).alias("worst"))
    named = point_in_time_lookup(runs, accounts, "account_rk", "from_date", ["account_number", "char_type"],
                                 carry=("to_date", "n_days", "worst"))
    return named.select(
        "account_rk", "from_date", "to_date", "n_days", F.substring("account_number", 1, 5).alias("ledger_account"), "char_type",
        F.col("worst.on_date").alias("worst_date"), F.col("worst.balance_out").alias("worst_balance"),
        F.col("worst.balance_out_rub").alias("worst_balance_rub"), (F.col("to_date") == F.lit(as_date(until))).alias("still_open"))
