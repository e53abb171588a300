"""Reports on the ledger over a folder of source tables, by default for the first quarter of 2018."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from bankmart.operators import ledger_reports as ops
from bankmart.plans.ledger import RANGE_END, RANGE_START, balances_with_seed, ledger_sources

MONTH_ENDS = (dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31))


def ledger_correspondence(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Monthly turnover between each pair of debited and credited ledger accounts."""
    s = ledger_sources(spark, folder)
    return ops.ledger_correspondence(s.postings, s.accounts, s.rates, start, end)


def balance_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Assets and liabilities at each month end along the chart of accounts, with subtotals."""
    s = ledger_sources(spark, folder)
    return ops.balance_sheet(balances_with_seed(s, RANGE_START, RANGE_END)[1], s.accounts, s.ledger, MONTH_ENDS)


def currency_revaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-currency balances at each month end, revalued at the official rate."""
    s = ledger_sources(spark, folder)
    return ops.currency_revaluation(balances_with_seed(s, RANGE_START, RANGE_END)[1], s.accounts, s.rates, MONTH_ENDS)


def wrong_side_balances(spark: SparkSession, folder: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Periods in which an account's balance stood on the wrong side."""
    s = ledger_sources(spark, folder)
    return ops.wrong_side_balances(balances_with_seed(s, start, end)[1], s.accounts, end)
