"""The payment-holiday portfolio at month ends."""

import calendar
import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

import brute_force as bf
from bankmart.operators.loans import average_balances, holiday_portfolio
from bankmart.plans.loans import average_daily_balances

JAN, FEB = dt.date(2023, 1, 31), dt.date(2023, 2, 28)
SCHEMA = ("deal_rk long, effective_from_date date, effective_to_date date, product_rk long, "
          "deal_sum decimal(23,8), loan_holiday_type_cd string, loan_holiday_start_date date, "
          "loan_holiday_finish_date date, loan_holiday_fact_finish_date date")


def test_portfolio_counts_each_deal_once_by_its_latest_version(spark):
    day, end = dt.date(2023, 1, 1), dt.date(2099, 12, 31)
    holiday = (day, dt.date(2023, 6, 30), None)
    rows = [
        (1, day, end, 7, Decimal(100), "A", *holiday),
        (1, day, end, 7, Decimal(100), "A", *holiday),                        # repeated row
        (1, day, end, 7, Decimal(100), "B", day, end, JAN),                   # ended on Jan 31
        (2, day, end, 7, None, "A", *holiday),                                # NULL sum
        (2, dt.date(2023, 2, 1), end, 7, Decimal(5), None, None, None, None), # later version, no holiday
        (3, day, JAN, None, Decimal(9), None, *holiday),                      # NULL groups
    ]
    got = {tuple(r) for r in holiday_portfolio(spark.createDataFrame(rows, SCHEMA), [JAN, FEB]).collect()}
    assert got == {(JAN, 7, "A", 2, Decimal(100)), (JAN, 7, "B", 1, Decimal(100)),
                   (JAN, None, None, 1, Decimal(9)), (FEB, 7, "A", 1, Decimal(100))}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_average_balances_equal_a_sum_over_days(spark, data_dir, name):
    folder, sums, groups, expected = f"{data_dir}/{name}", defaultdict(dict), defaultdict(set), {}
    for r in bf.table(folder, "account_balance"):
        if r["account_out_sum"] is not None:
            sums[r["account_rk"]][r["effective_date"]] = r["account_out_sum"]
    for r in bf.table(folder, "rd_account"):
        groups[r["department_rk"], r["currency_cd"]].add(r["account_rk"])
    daily = {}
    for account, dated in sums.items():
        now = dated[max(before)] if (before := [d for d in dated if d < dt.date(2023, 1, 1)]) else None
        for day in (dt.date(2023, 1, 1) + dt.timedelta(k) for k in range(365)):
            daily[account, day] = now = dated.get(day, now)
    for key, accounts in groups.items():
        for month in range(1, 13):
            days = [dt.date(2023, month, k + 1) for k in range(calendar.monthrange(2023, month)[1])]
            known = [a for a in accounts if daily.get((a, days[-1])) is not None]
            if known:
                total = sum((daily[a, d] or Decimal(0) for a in known for d in days), Decimal(0))
                expected[(days[0], *key)] = (len(known), bf.rnd(total / len(days)), sum(daily[a, days[-1]] for a in known))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in average_daily_balances(spark, folder).collect()}
    assert got == expected and expected


def test_average_balances_carry_over_and_skip_missing_sums(spark):
    day = dt.date
    balances = spark.createDataFrame([(1, day(2022, 12, 1), Decimal(31)), (1, day(2023, 1, 31), Decimal(62)), (1, day(2023, 1, 31), Decimal(62)),
                                      (1, day(2023, 2, 1), None), (2, day(2024, 1, 1), Decimal(5))],
                                     "account_rk long, effective_date date, account_out_sum decimal(23,8)")
    accounts = spark.createDataFrame([(1, None, "810"), (1, None, "810"), (2, 7, "810")], "account_rk long, department_rk long, currency_cd string")
    got = {tuple(r) for r in average_balances(accounts, balances, 2023).filter("month < '2023-03-01'").collect()}
    assert got == {(day(2023, 1, 1), None, "810", 1, Decimal(32), Decimal(62)), (day(2023, 2, 1), None, "810", 1, Decimal(62), Decimal(62))}
