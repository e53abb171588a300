"""Ledger marts: daily turnovers, opening and daily balances, and the Form 101 trial balance.

Inputs use the column names of the detail tables: postings ``ft_posting_f``, account versions
``md_account_d``, rates ``md_exchange_rate_d``, typed opening balances ``ft_balance_f`` and the
chart of accounts ``md_ledger_account_s``.

Sides: ``А`` (Cyrillic, an active account) grows by debit, ``П`` (Cyrillic, passive) grows by
credit. Any other value, a Latin ``A`` included, is unknown.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import MONEY, RATE, at_rate, money_sum, to_money, to_rate, zero
from bankmart.functions.periods import as_date, day_before, report_period
from bankmart.operators.temporal import (
    date_slice, point_in_time_lookup, valid_during, version_changes,
)
from bankmart.schemas import F101_MEASURE_COLUMNS, F101_MEASURES, F101_SPLITS

ACTIVE = "А"   # Cyrillic capital A (U+0410): active account
PASSIVE = "П"  # Cyrillic capital Pe (U+041F): passive account
ROUBLE_CODES = ("810", "643")  # currency codes of the rouble

ACCOUNT_VARIANT_COLUMNS = ("account_rk", "ledger_account", "characteristic", "currency_code",
                           "is_rub", "chapter")
VARIANT_COLUMNS_WITHOUT_CURRENCY = ("account_rk", "ledger_account", "characteristic", "is_rub",
                                    "chapter")


def side_sign(char_type: Column, unknown_side: str = "zero") -> Column:
    """+1 for an active account, -1 for a passive one; an unknown side gives 0, or counts as
    passive with ``unknown_side='passive'``."""
    unknown = F.lit(-1) if unknown_side == "passive" else F.lit(0)
    return (F.when(char_type == ACTIVE, F.lit(1))
            .when(char_type == PASSIVE, F.lit(-1)).otherwise(unknown))


# --- currency conversion --------------------------------------------------------------------

def rate_table(rates: DataFrame) -> DataFrame:
    """Rates keyed by currency and exact day, ready for a broadcast equi-join."""
    return rates.select(
        F.col("currency_rk").alias("_rate_cur"), F.col("data_actual_date").alias("_rate_day"),
        F.col("reduced_cource").alias("_rate"))


def convert_currency(df: DataFrame, rates: DataFrame, currency: str, day: str,
                     amounts: dict[str, str]) -> DataFrame:
    """Adds ``out = in * rate`` for each ``out: in`` of ``amounts``.

    The rate is the one whose start date equals ``day`` exactly; without one, the factor is 1.
    """
    r = rate_table(rates)
    joined = df.join(r, (F.col(currency) == F.col("_rate_cur")) & (F.col(day) == F.col("_rate_day")),
                     "left")
    return joined.select(*df.columns, *[at_rate(src, "_rate").alias(out)
                                        for out, src in amounts.items()])


def account_day_rates(account_days: DataFrame, accounts: DataFrame, rates: DataFrame,
                      carry: Sequence[str] = ()) -> DataFrame:
    """Rate of each distinct ``(account_rk, on_date)``: the exact-day rate of the currency of
    the latest valid account version, or 1. ``carry`` columns pass through unchanged."""
    cur = point_in_time_lookup(account_days, accounts, "account_rk", "on_date", ["currency_rk"],
                               carry=carry)
    r = rate_table(rates)
    return (cur.join(r, (F.col("currency_rk") == F.col("_rate_cur"))
                     & (F.col("on_date") == F.col("_rate_day")), "left")
            .select("account_rk", "on_date", *carry, to_rate("_rate").alias("rate")))


# --- turnovers --------------------------------------------------------------------------------

def posting_legs(postings: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Two legs per posting dated in ``[lo, hi]``: the credit amount on the credit account and
    the debit amount on the debit account. Both come from one scan."""
    legs = F.explode(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 to_money("credit_amount").alias("credit_amount"),
                 F.lit(None).cast(MONEY).alias("debet_amount"), F.lit(True).alias("is_credit")),
        F.struct(F.col("debet_account_rk").alias("account_rk"),
                 F.lit(None).cast(MONEY).alias("credit_amount"),
                 to_money("debet_amount").alias("debet_amount"), F.lit(False).alias("is_credit"))))
    return (date_slice(postings, "oper_date", lo, hi)
            .select(F.col("oper_date").alias("on_date"), legs.alias("_leg"))
            .select("on_date", "_leg.*"))


def account_day_sums(postings: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Credit and debit amounts per account-day, in the account's currency."""
    return (posting_legs(postings, lo, hi).groupBy("on_date", "account_rk")
            .agg(money_sum("credit_amount").alias("credit_amount"),
                 money_sum("debet_amount").alias("debet_amount")))


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                     lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Daily debit and credit turnover per account, in its currency and in roubles.

    One row per account-day with at least one leg; a side without legs or with only NULL
    amounts is 0. Each side's sum is converted at the account-day rate and rounded once.
    Accounts without a valid version still appear, at rate 1.

    The legs are summed before anything else (partial aggregation absorbs hot accounts), so
    the version lookup and the rate join run on one row per account-day.
    """
    rated = account_day_rates(account_day_sums(postings, lo, hi), accounts, rates,
                              carry=("credit_amount", "debet_amount"))
    return rated.select(
        "on_date", "account_rk",
        "credit_amount", at_rate("credit_amount", "rate").alias("credit_amount_rub"),
        "debet_amount", at_rate("debet_amount", "rate").alias("debet_amount_rub"))


def side_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                  lo: str | dt.date, hi: str | dt.date, side: str = "credit") -> DataFrame:
    """Turnover of one side (``credit`` or ``debet``) per day and account.

    ``amount`` is the sum of that side's amounts with NULLs skipped, NULL when all are NULL;
    ``amount_rub`` converts it at the account-day rate.
    """
    acc, amt = f"{side}_account_rk", f"{side}_amount"
    sums = (date_slice(postings, "oper_date", lo, hi)
            .groupBy(F.col("oper_date").alias("on_date"), F.col(acc).alias("account_rk"))
            .agg(F.sum(to_money(amt)).cast(MONEY).alias("amount")))
    rated = account_day_rates(sums, accounts, rates, carry=("amount",))
    return rated.select("on_date", "account_rk", "amount",
                        at_rate("amount", "rate").alias("amount_rub"))


def unconverted_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame,
                         lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Foreign-currency turnover that has no rate on its own day, per day and currency.

    ``account_turnover`` takes such amounts over at factor 1. The gaps are the roubles that
    this leaves out, by the currency's latest earlier rate: ``amount * (last_rate - 1)``,
    rounded half-up to 8 decimals. Without an earlier rate they are NULL. Accounts without a
    valid version have no currency and are left out.
    """
    amounts = ("credit_amount", "debet_amount")
    known = rates.filter(F.col("reduced_cource").isNotNull()).select(
        F.col("currency_rk").alias("_rate_cur"), F.col("data_actual_date").alias("_rate_day"),
        F.col("reduced_cource").cast(RATE).alias("_rate"))
    same_currency = F.col("currency_rk") == F.col("_rate_cur")
    foreign = (point_in_time_lookup(account_day_sums(postings, lo, hi), accounts, "account_rk", "on_date",
                                    ["currency_rk", "currency_code"], carry=amounts)
               .filter(~F.col("currency_code").isin(*ROUBLE_CODES)))
    per_day = (foreign.join(known, same_currency & (F.col("on_date") == F.col("_rate_day")), "left_anti")
               .groupBy("on_date", "currency_rk")
               .agg(F.count(F.lit(1)).alias("n_accounts"), *[money_sum(c).alias(c) for c in amounts]))
    # A rate stands until the next one; none of these days has one of its own.
    standing = known.select(F.col("_rate_cur").alias("currency_rk"), F.col("_rate_day").alias("last_rate_date"),
                            F.col("_rate").alias("last_rate"), F.lit(dt.date(9999, 12, 30)).alias("until"))
    last = point_in_time_lookup(per_day, standing, "currency_rk", "on_date", ["last_rate"], "last_rate_date", "until",
                                carry=("n_accounts", *amounts))
    missing = (F.col("last_rate") - F.lit(1)).cast(RATE)
    return last.select(
        "on_date", "currency_rk", "n_accounts", *amounts, "last_rate_date", "last_rate",
        F.round(F.col("credit_amount") * missing, 8).cast(MONEY).alias("credit_gap_rub"),
        F.round(F.col("debet_amount") * missing, 8).cast(MONEY).alias("debet_gap_rub"))


def period_turnover(turnover: DataFrame, lo: str | dt.date, hi: str | dt.date) -> DataFrame:
    """Rouble debit and credit totals per account over ``[lo, hi]``."""
    return (date_slice(turnover, "on_date", lo, hi).groupBy("account_rk")
            .agg(money_sum("debet_amount_rub").alias("turn_deb_rub"),
                 money_sum("credit_amount_rub").alias("turn_cre_rub")))


# --- balances ---------------------------------------------------------------------------------

def opening_balance(balances: DataFrame, rates: DataFrame, day: str | dt.date) -> DataFrame:
    """Seed rows of the balance mart: the typed opening balances of ``day`` in currency and
    roubles, converted at the exact-day rate of the balance row's own currency (else 1).
    Accounts absent from the account dimension are kept."""
    d = as_date(day)
    b = balances.filter(F.col("on_date") == F.lit(d)).select(
        F.lit(d).alias("on_date"), "account_rk", "currency_rk", "balance_out")
    conv = convert_currency(b, rates.filter(F.col("data_actual_date") == F.lit(d)),
                            "currency_rk", "on_date", {"balance_out_rub": "balance_out"})
    return conv.select("on_date", "account_rk", to_money("balance_out").alias("balance_out"),
                       "balance_out_rub")


def account_balance(accounts: DataFrame, turnover: DataFrame, seed: DataFrame,
                    lo: str | dt.date, hi: str | dt.date, unknown_side: str = "zero"
                    ) -> DataFrame:
    """Closing balance of every valid account on every day of ``[lo, hi]``, signed by side.

    ``seed`` (``account_rk, balance_out, balance_out_rub``) is the balance of day ``lo - 1``.
    The day-by-day recurrence ``prev + sign * (debit - credit)`` is a running sum: a new
    segment starts at an account's first day, after a day with no valid version, and after a
    day of unknown side (whose balance is 0). The seed enters only on day ``lo``. The rouble
    balance runs the same sum on rouble turnovers and is never revalued.

    A balance moves only on days with a turnover or another account version. These are shuffled once
    by account and summed up; each result then stands for every day until the next one.
    """
    lo_d, hi_d = as_date(lo), as_date(hi)
    side = F.when(F.col("char_type").isNotNull(), side_sign(F.col("char_type"), unknown_side))
    changes = version_changes(valid_during(accounts, lo_d, hi_d).withColumn("sign", side), "account_rk", ["sign"],
                              "data_actual_date", "data_actual_end_date")

    def debit_less_credit(suffix: str) -> Column:
        debit, credit = (F.coalesce(to_money(f"{side}_amount{suffix}"), zero()) for side in ("debet", "credit"))
        return (debit - credit).cast(MONEY)

    # ``side`` is set where the valid version changes; its sign is NULL from the day on which none is valid.
    sides = changes.filter(F.col("day") <= F.lit(hi_d)).select(
        F.col("key").alias("account_rk"), F.col("day").alias("on_date"),
        F.struct(F.col("version")["sign"].alias("sign")).alias("side"))
    turned = date_slice(turnover, "on_date", lo_d, hi_d).select(
        "account_rk", "on_date", F.lit(False).alias("is_seed"),
        debit_less_credit("").alias("moved"), debit_less_credit("_rub").alias("moved_rub"))
    opened = seed.select("account_rk", F.lit(lo_d).alias("on_date"), F.lit(True).alias("is_seed"),
                         to_money("balance_out").alias("moved"), to_money("balance_out_rub").alias("moved_rub"))
    moves = turned.unionByName(opened).unionByName(sides, allowMissingColumns=True).repartition("account_rk")

    # A day's version comes before its turnovers.
    w = Window.partitionBy("account_rk").orderBy("on_date", F.col("side").isNull())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    signed = moves.select("*", F.last("side", ignorenulls=True).over(run)["sign"].alias("sign"),
                          F.lead("on_date").over(w).alias("next_date"))

    def total(moved: str) -> Column:
        return F.sum(F.when(F.col("is_seed") | (F.col("sign") > 0), F.col(moved))
                     .when(F.col("sign") < 0, (-F.col(moved)).cast(MONEY))).over(run)

    summed = signed.select("account_rk", "on_date", "side", "sign", "next_date",
                           total("moved").alias("cum"), total("moved_rub").alias("cum_rub"))
    # What had been summed up when the account last had no side or no version doesn't count.
    off = F.coalesce(F.col("sign") == 0, F.lit(True))
    based = summed.select("account_rk", "on_date", "sign", "next_date", "cum", "cum_rub", *[
        F.last(F.when(off, F.col(c)), ignorenulls=True).over(run).alias(f"{c}_before") for c in ("cum", "cum_rub")])

    def balance(cum: str) -> Column:
        return (F.coalesce(F.col(cum), zero()) - F.coalesce(F.col(f"{cum}_before"), zero())).cast(MONEY)

    first_day = F.greatest("on_date", F.lit(lo_d))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.lit(hi_d))
    return (based.filter(F.col("sign").isNotNull() & (first_day <= last_day))
            .select("account_rk", balance("cum").alias("balance_out"), balance("cum_rub").alias("balance_out_rub"),
                    F.explode(F.sequence(first_day, last_day)).alias("on_date"))
            .select("on_date", "account_rk", "balance_out", "balance_out_rub"))


# --- accounts for reporting -------------------------------------------------------------------

def classify_accounts(accounts: DataFrame) -> DataFrame:
    """Adds ``ledger_account`` (first five characters of the account number), ``characteristic``
    (the account's side) and ``is_rub`` (1 for rouble codes, else 0)."""
    return accounts.select(
        "*", F.substring("account_number", 1, 5).alias("ledger_account"),
        F.col("char_type").alias("characteristic"),
        F.when(F.col("currency_code").isin(*ROUBLE_CODES), F.lit(1)).otherwise(F.lit(0))
        .alias("is_rub"))


def attach_chapter(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join to every chart row whose ``ledger_account`` equals the account's 5-digit prefix
    read as an integer; ledger dates are ignored. No match leaves ``chapter`` NULL."""
    chart = ledger.select(F.col("ledger_account").alias("_ledger_int"),
                                            "chapter")
    return accounts.join(chart, F.col("ledger_account").try_cast("int") == F.col("_ledger_int"),
                         "left").drop("_ledger_int")


def reporting_variants(accounts: DataFrame, ledger: DataFrame, lo: str | dt.date,
                       hi: str | dt.date, columns: Sequence[str] = ACCOUNT_VARIANT_COLUMNS
                       ) -> DataFrame:
    """Distinct reporting variants of account versions overlapping ``[lo, hi]``."""
    v = attach_chapter(classify_accounts(valid_during(accounts, lo, hi)), ledger)
    return v.select(*columns).distinct()


# --- trial balance ----------------------------------------------------------------------------

def _periods(spark, report_dates: Sequence[str | dt.date]) -> DataFrame:
    rows = []
    for r in report_dates:
        lo, hi = report_period(r)
        rows.append((lo, hi))
    df = spark.createDataFrame(rows, "from_date date, to_date date")
    return F.broadcast(df)  # one row per requested report date


def trial_balance(accounts: DataFrame, ledger: DataFrame, balances: DataFrame,
                  turnover: DataFrame, report_dates: Sequence[str | dt.date],
                  variant_columns: Sequence[str] = ACCOUNT_VARIANT_COLUMNS,
                  mirror: bool = True) -> DataFrame:
    """Form 101 for one or more report dates, each over its own period.

    For a report date R the period runs from the first day of the previous month to R - 1.
    Every distinct reporting variant of the accounts valid during the period contributes its
    account's rouble balance on the day before the period (``balances`` must include the seed
    day), on the period's last day, and its rouble turnovers over the period; missing is 0.
    Rows are ``(chapter, ledger_account, characteristic)``; ``_rub`` sums rouble variants,
    ``_val`` the others and ``_total`` both. ``mirror`` adds the ``r_`` twin of each measure.

    Measures are gathered per account with one stacked aggregation instead of a chain of
    joins; the final grouping has few keys and collapses in the partial aggregate.
    """
    spark = accounts.sparkSession
    periods = _periods(spark, report_dates)
    bounds = [report_period(r) for r in report_dates]
    lo_all, hi_all = min(lo for lo, _ in bounds), max(hi for _, hi in bounds)

    versions = attach_chapter(classify_accounts(
        valid_during(accounts, lo_all, hi_all)), ledger)
    variants = (versions.join(periods, (F.col("data_actual_date") <= F.col("to_date"))
                              & (F.col("data_actual_end_date") >= F.col("from_date")))
                .select("from_date", "to_date", *variant_columns).distinct())
    if "currency_code" not in variant_columns:
        variants = variants.withColumn("currency_code", F.lit(None).cast("string"))

    # Opening and closing balances come from one pass over ``balances``, which may be a plan
    # that computes them.
    ends = spark.createDataFrame(
        [row for lo, hi in bounds for row in ((day_before(lo), lo, hi, True), (hi, lo, hi, False))],
        "on_date date, from_date date, to_date date, opens boolean")
    nul = F.lit(None).cast(MONEY)
    amount = to_money("balance_out_rub")
    ends = (balances.filter(F.col("on_date").isin({day_before(lo) for lo, _ in bounds} | {hi for _, hi in bounds}))
            .join(F.broadcast(ends), "on_date")  # two rows per report date
            .select("from_date", "to_date", "account_rk", F.when(F.col("opens"), amount).alias("balance_in"),
                    nul.alias("turn_deb"), nul.alias("turn_cre"), F.when(~F.col("opens"), amount).alias("balance_out")))
    turns = (date_slice(turnover, "on_date", lo_all, hi_all)
             .join(periods, F.col("on_date").between(F.col("from_date"), F.col("to_date")))
             .select("from_date", "to_date", "account_rk", nul.alias("balance_in"),
                     to_money("debet_amount_rub").alias("turn_deb"),
                     to_money("credit_amount_rub").alias("turn_cre"), nul.alias("balance_out")))
    measures = (ends.unionByName(turns)
                .groupBy("from_date", "to_date", "account_rk")
                .agg(*[money_sum(m).alias(m) for m in F101_MEASURES]))

    rows = variants.join(measures, ["from_date", "to_date", "account_rk"], "left")
    is_rub = F.col("is_rub") == 1
    aggs = []
    for m in F101_MEASURES:
        x = F.coalesce(F.col(m), zero())
        aggs += [money_sum(F.when(is_rub, x).otherwise(zero())).alias(f"{m}_rub"),
                 money_sum(F.when(is_rub, zero()).otherwise(x)).alias(f"{m}_val"),
                 money_sum(x).alias(f"{m}_total")]
    report = rows.groupBy("from_date", "to_date", "chapter", "ledger_account",
                          "characteristic").agg(*aggs)
    keys = ["from_date", "to_date", "chapter", "ledger_account", "characteristic"]
    if mirror:
        return mirror_measures(report).select(
            *keys, *[c for m in F101_MEASURE_COLUMNS for c in (m, f"r_{m}")])
    return report.select(*keys, *F101_MEASURE_COLUMNS)


def mirror_measures(report: DataFrame, measures: Sequence[str] = F101_MEASURE_COLUMNS
                    ) -> DataFrame:
    """Adds the ``r_`` twin of each report measure, an exact copy."""
    return report.withColumns({f"r_{m}": F.col(m) for m in measures})


__all__ = [
    "ACTIVE", "PASSIVE", "ROUBLE_CODES", "account_balance", "account_day_rates",
    "account_turnover", "attach_chapter", "classify_accounts", "convert_currency",
    "mirror_measures", "opening_balance", "period_turnover", "posting_legs",
    "reporting_variants", "side_sign", "side_turnover", "trial_balance", "unconverted_turnover", "F101_SPLITS",
]
