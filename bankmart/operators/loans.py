"""Loan-side marts: the loan-holiday information mart and the balance-turnover mart."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from bankmart.functions.money import MONEY, money_sum
from bankmart.operators.quality import repair_openings
from bankmart.operators.temporal import valid_at

MISSING_NAME = "-1"  # currency name given to accounts without a dictionary entry

LOAN_HOLIDAY_COLUMNS = ("loan_holiday_type_cd", "loan_holiday_start_date",
                        "loan_holiday_finish_date", "loan_holiday_fact_finish_date",
                        "loan_holiday_finish_flg", "loan_holiday_last_possible_date")


def lookup_with_default(df: DataFrame, dictionary: DataFrame, key: str, name: str,
                        default: str = MISSING_NAME) -> DataFrame:
    """Left join to a dictionary on exact ``key``, dates ignored, so a code with two versions
    gives two rows. A missing code, a NULL code or a NULL name gives ``default``."""
    d = dictionary.select(F.col(key).alias("_dk"), F.col(name).alias("_dn"))
    j = df.join(d, F.col(key) == F.col("_dk"), "left")
    return j.select(*df.columns, F.coalesce(F.col("_dn"), F.lit(default)).alias(name))


def loan_holiday_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Deal versions with their loan-holiday terms and product name.

    Deals are left-joined to holidays on ``deal_rk`` and to products on ``product_rk``, each
    with an equal ``effective_from_date``; extra matches repeat the deal row. Both effective
    dates come from the deal and ``account_rk`` is dropped. No calendar gaps are filled.
    """
    h = holidays.select(F.col("deal_rk").alias("_h_deal"),
                        F.col("effective_from_date").alias("_h_from"), *LOAN_HOLIDAY_COLUMNS)
    p = products.select(F.col("product_rk").alias("_p_prod"),
                        F.col("effective_from_date").alias("_p_from"), "product_name")
    j = (deals.join(h, (F.col("deal_rk") == F.col("_h_deal"))
                    & (F.col("effective_from_date") == F.col("_h_from")), "left")
         .join(p, (F.col("product_rk") == F.col("_p_prod"))
               & (F.col("effective_from_date") == F.col("_p_from")), "left"))
    return j.select("deal_rk", "effective_from_date", "effective_to_date", "agreement_rk",
                    "client_rk", "department_rk", "product_rk", "product_name", "deal_type_cd",
                    "deal_start_date", "deal_name", F.col("deal_num").alias("deal_number"),
                    "deal_sum", *LOAN_HOLIDAY_COLUMNS)


def holiday_portfolio(mart: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Deals on a running payment holiday at each month end, by product and holiday type.

    ``mart`` is a ``loan_holiday_mart``. A deal counts with the version valid at the month end
    that started last, whether or not that one has a holiday. A holiday runs from its start to
    its actual or else planned end. A deal counts once per row of the result, a NULL sum as 0.
    """
    valid = F.filter(F.array(*[F.lit(m) for m in month_ends]),
                     lambda m: (F.col("effective_from_date") <= m) & (m <= F.col("effective_to_date")))
    at_month_end = mart.select("*", F.explode(valid).alias("month_end"))
    end = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    # The version's start is reduced before the holidays join it, so repeated rows stay apart.
    current = (at_month_end.groupBy("month_end", "deal_rk")
               .agg(F.max("effective_from_date").alias("effective_from_date")))
    running = at_month_end.filter(F.col("month_end").between(F.col("loan_holiday_start_date"), end))
    deals = (running.join(current, ["month_end", "deal_rk", "effective_from_date"], "left_semi")
             .select("month_end", "product_rk", "loan_holiday_type_cd", "deal_rk", "deal_sum").distinct())
    return (deals.groupBy("month_end", "product_rk", "loan_holiday_type_cd")
            .agg(F.count(F.lit(1)).alias("n_deals"), money_sum("deal_sum").alias("deal_sum")))


def account_currency_names(accounts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Currency name of each loan-side account, ``'-1'`` without one."""
    return lookup_with_default(accounts.select("account_rk", "currency_cd", "department_rk"),
                               dictionary, "currency_cd", "currency_name")


def balance_turnover_mart(accounts: DataFrame, balances: DataFrame, dictionary: DataFrame,
                          repaired: DataFrame | None = None) -> DataFrame:
    """Repaired daily balances with department and currency name.

    Accounts join their repaired balance rows (accounts without balances drop out) and the
    currency-name rows of their code, so repeated accounts or codes repeat rows.
    """
    rep = repair_openings(balances) if repaired is None else repaired
    named = account_currency_names(accounts, dictionary)
    j = named.join(rep, "account_rk")
    return j.select("account_rk", "currency_name", "department_rk", "effective_date",
                    "account_in_sum", "account_out_sum")


def average_balances(accounts: DataFrame, balances: DataFrame, year: int) -> DataFrame:
    """Average and closing balances per month of a year, department and currency.

    An account's balance stands until its next row; rows without a closing sum are passed over, and
    before its first row the balance is 0. An account counts from the month of its first row on,
    once in each group that lists it. The days' sum of a group is divided and rounded once.

    Balances are weighted by the days they stand in a month, so no row per day is made.
    """
    first, last = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))
    of_account = Window.partitionBy("account_rk").orderBy("effective_date")
    standing = (balances.filter(F.col("account_out_sum").isNotNull() & (F.col("effective_date") <= last))
                .select("account_rk", "effective_date", "account_out_sum").distinct()
                .withColumn("until", F.coalesce(F.date_sub(F.lead("effective_date").over(of_account), 1), last))
                .withColumn("since", F.greatest("effective_date", first)).filter("since <= until"))
    monthly = standing.select("account_rk", "account_out_sum", "since", "until", F.explode(
        F.sequence(F.trunc("since", "month").cast("date"), F.col("until"), F.expr("interval 1 month"))).alias("month"))
    month_end = F.last_day("month")
    days = F.datediff(F.least("until", month_end), F.greatest("since", "month")) + 1
    per_account = monthly.groupBy("account_rk", "month").agg(
        F.sum((F.col("account_out_sum") * days).cast(DecimalType(27, 8))).alias("day_sum"),
        money_sum(F.when(F.col("until") >= month_end, F.col("account_out_sum"))).alias("closing"))
    listed = accounts.select("account_rk", "department_rk", "currency_cd").distinct()
    in_month = F.day(month_end).cast(DecimalType(2, 0))
    return (per_account.join(listed, "account_rk").groupBy("month", "department_rk", "currency_cd")
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.sum("day_sum").cast(DecimalType(27, 8)).alias("day_sum"),
                 money_sum("closing").alias("closing_balance"))
            .select("month", "department_rk", "currency_cd", "n_accounts",
                    F.round(F.col("day_sum") / in_month, 8).cast(MONEY).alias("average_balance"), "closing_balance"))


def current_versions(versions: DataFrame, key: str, day: dt.date, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``columns`` of the version valid on ``day``; of several, the one that started last."""
    start = "effective_from_date"
    return (valid_at(versions, day, start, "effective_to_date").groupBy(key)
            .agg(F.max_by(F.struct(*columns), start).alias("version")).select(key, "version.*"))


REGISTER_COLUMNS = ("deal_num", "deal_sum", "deal_start_date", "department_rk", "product_rk", "client_rk", "account_rk")


def loan_register(deals: DataFrame, products: DataFrame, clients: DataFrame, balances: DataFrame,
                  holidays: DataFrame, day: dt.date) -> DataFrame:
    """Every deal valid on ``day`` with its product, client, latest account balance and whether a
    payment holiday is running.

    Versions hold one row per key and start date and have no open ends. Whatever is missing is
    NULL and the deal stays. Each side is reduced to one row per key first, so none repeats a deal.
    """
    current = current_versions(deals, "deal_rk", day, [*REGISTER_COLUMNS, "effective_from_date"])
    latest = (balances.filter(F.col("effective_date") <= F.lit(day)).groupBy("account_rk")
              .agg(F.max("effective_date").alias("balance_date"), F.max_by("account_out_sum", "effective_date").alias("balance")))
    end = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    running = (holidays.filter(F.lit(day).between(F.col("loan_holiday_start_date"), end))
               .select("deal_rk", "effective_from_date", F.lit(True).alias("running")).distinct())
    return (current.join(current_versions(products, "product_rk", day, ["product_name"]), "product_rk", "left")
            .join(current_versions(clients, "client_rk", day, ["client_id", "black_list_flag"]), "client_rk", "left")
            .join(latest, "account_rk", "left").join(running, ["deal_rk", "effective_from_date"], "left")
            .select("deal_rk", *REGISTER_COLUMNS[:5], "product_name", "client_rk", "client_id", "black_list_flag", "account_rk",
                    "balance_date", "balance", F.coalesce("running", F.lit(False)).alias("on_holiday")))
