"""Ledger queries over a folder of source tables.

The defaults are the sample quarter of the ledger sources: postings for 2018-01-01 to
2018-03-31, opening balances on 2017-12-31, and the January report (report date 2018-02-01).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.functions.money import MONEY
from bankmart.functions.periods import as_date, day_before, report_period
from bankmart.operators import ledger as ops
from bankmart.operators.cleaning import dedup_keep_last, parse_balance_extract
from bankmart.operators.temporal import point_in_time_lookup, valid_at, valid_during
from bankmart.sources.extracts import drop_position, read_positioned, read_source

RANGE_START = "2018-01-01"
RANGE_END = "2018-03-31"
SEED_DAY = "2017-12-31"
REPORT_DATE = "2018-02-01"
QUARTER_REPORT_DATES = ("2018-02-01", "2018-03-01", "2018-04-01")


@dataclass
class LedgerSources:
    postings: DataFrame
    accounts: DataFrame
    rates: DataFrame
    balances: DataFrame
    ledger: DataFrame


def typed_opening_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The opening-balance extract parsed and reduced to the last row per (day, account)."""
    parsed = parse_balance_extract(read_positioned(spark, folder, "ft_balance_f"))
    return drop_position(dedup_keep_last(parsed, ["on_date", "account_rk"]))


def ledger_sources(spark: SparkSession, folder: str) -> LedgerSources:
    return LedgerSources(
        postings=read_source(spark, folder, "ft_posting_f"),
        accounts=read_source(spark, folder, "md_account_d"),
        rates=read_source(spark, folder, "md_exchange_rate_d"),
        balances=typed_opening_balances(spark, folder),
        ledger=read_source(spark, folder, "md_ledger_account_s"))


def account_turnover(spark: SparkSession, folder: str, start: str = RANGE_START,
                     end: str = RANGE_END) -> DataFrame:
    """Daily debit and credit turnover per account, in currency and roubles."""
    s = ledger_sources(spark, folder)
    return ops.account_turnover(s.postings, s.accounts, s.rates, start, end)


def unconverted_turnover(spark: SparkSession, folder: str, start: str = RANGE_START,
                         end: str = RANGE_END) -> DataFrame:
    """Foreign-currency turnover without a rate on its day, and the roubles that are missing."""
    s = ledger_sources(spark, folder)
    return ops.unconverted_turnover(s.postings, s.accounts, s.rates, start, end)


def opening_balance(spark: SparkSession, folder: str, day: str = SEED_DAY) -> DataFrame:
    """Seed rows of the balance mart on ``day``."""
    s = ledger_sources(spark, folder)
    return ops.opening_balance(s.balances, s.rates, day)


def balances_with_seed(s: LedgerSources, start: str | dt.date, end: str | dt.date,
                       unknown_side: str = "zero") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(seed rows, daily balances, turnovers) for ``[start, end]``, seeded the day before."""
    seed = ops.opening_balance(s.balances, s.rates, day_before(start))
    turnover = ops.account_turnover(s.postings, s.accounts, s.rates, start, end)
    daily = ops.account_balance(s.accounts, turnover, seed, start, end, unknown_side)
    return seed, daily, turnover


def account_balance_daily(spark: SparkSession, folder: str, start: str = RANGE_START,
                          end: str = RANGE_END, unknown_side: str = "zero") -> DataFrame:
    """Closing balance of every valid account on every day of the range."""
    _, daily, _ = balances_with_seed(ledger_sources(spark, folder), start, end, unknown_side)
    return daily


def account_balance_unknown_passive(spark: SparkSession, folder: str) -> DataFrame:
    """Daily balances where an unknown account side counts as passive."""
    return account_balance_daily(spark, folder, unknown_side="passive")


def staged(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder under the session's checkpoint folder and read back."""
    import uuid
    from bankmart.sources.store import checkpoint_root
    path = f"{checkpoint_root(spark)}/staged-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def trial_balances(spark: SparkSession, folder: str, report_dates: Sequence[str],
                   start: str = RANGE_START, variant_columns=ops.ACCOUNT_VARIANT_COLUMNS,
                   mirror: bool = True) -> DataFrame:
    """Form 101 for several report dates from marts computed in memory from ``start``."""
    s = ledger_sources(spark, folder)
    end = max(report_period(r)[1] for r in report_dates)
    seed = ops.opening_balance(s.balances, s.rates, day_before(start))
    # The turnovers feed both the balance recurrence and the period sums. They are written
    # once to the shared checkpoint folder, so the postings, the largest table, are scanned once.
    turnover = staged(spark, ops.account_turnover(s.postings, s.accounts, s.rates, start, end))
    daily = ops.account_balance(s.accounts, turnover, seed, start, end)
    balances = seed.unionByName(daily)
    return ops.trial_balance(s.accounts, s.ledger, balances, turnover, report_dates,
                             variant_columns, mirror)


def trial_balance(spark: SparkSession, folder: str, report_date: str = REPORT_DATE
                  ) -> DataFrame:
    """Monthly trial balance (Form 101) for one report date, with the ``r_`` twins."""
    return trial_balances(spark, folder, [report_date])


def trial_balance_quarter(spark: SparkSession, folder: str,
                          report_dates: Sequence[str] = QUARTER_REPORT_DATES) -> DataFrame:
    """Trial balances for several report dates, stacked, from one computation of the marts."""
    return trial_balances(spark, folder, list(report_dates), mirror=False)


def trial_balance_without_currency_variant(spark: SparkSession, folder: str,
                                           report_date: str = REPORT_DATE) -> DataFrame:
    """Trial balance counting account variants without the currency code."""
    return trial_balances(spark, folder, [report_date],
                          variant_columns=ops.VARIANT_COLUMNS_WITHOUT_CURRENCY, mirror=False)


def posting_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """For each account leg of a posting, the account version valid on the posting date."""
    s = ledger_sources(spark, folder)
    legs = s.postings.select(
        F.col("oper_date"),
        F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")
    ).distinct()
    out = point_in_time_lookup(legs, s.accounts, "account_rk", "oper_date",
                               ["char_type", "currency_rk", "currency_code"], count_as="n_valid")
    return out.select("oper_date", "account_rk", "data_actual_date", "char_type", "currency_rk",
                      "currency_code", "n_valid")


def side_turnover(spark: SparkSession, folder: str, side: str = "credit",
                  start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Turnover of one posting side per day and account."""
    s = ledger_sources(spark, folder)
    return ops.side_turnover(s.postings, s.accounts, s.rates, start, end, side)


def period_turnover(spark: SparkSession, folder: str, lo: str = "2018-01-01",
                    hi: str = "2018-01-31") -> DataFrame:
    """Rouble debit and credit turnover per account over a period."""
    return ops.period_turnover(account_turnover(spark, folder, lo, hi), lo, hi)


def accounts_valid_on_day(spark: SparkSession, folder: str, day: str = "2018-01-31"
                          ) -> DataFrame:
    """Account versions valid on a day."""
    return valid_at(read_source(spark, folder, "md_account_d"), day)


def accounts_valid_in_period(spark: SparkSession, folder: str, lo: str = "2018-02-01",
                             hi: str = "2018-02-28") -> DataFrame:
    """Account versions whose validity overlaps a period."""
    return valid_during(read_source(spark, folder, "md_account_d"), lo, hi)


def classify_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger account, rouble flag and chapter for every account version."""
    s = ledger_sources(spark, folder)
    out = ops.attach_chapter(ops.classify_accounts(s.accounts), s.ledger)
    return out.select("account_rk", "data_actual_date", "ledger_account", "characteristic",
                      "currency_code", "is_rub", "chapter")


def reporting_account_variants(spark: SparkSession, folder: str, lo: str = "2018-01-01",
                               hi: str = "2018-01-31") -> DataFrame:
    """Distinct reporting variants of accounts valid during a period, with their number per
    account."""
    from pyspark.sql import Window
    s = ledger_sources(spark, folder)
    v = ops.reporting_variants(s.accounts, s.ledger, lo, hi)
    return v.withColumn("n_variants", F.count(F.lit(1)).over(Window.partitionBy("account_rk")))


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------------

ACCOUNT_DAY_RATE_SQL = """
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         CAST(credit_amount AS DECIMAL(23,8)) AS c, CAST(NULL AS DECIMAL(23,8)) AS d
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '{lo}' AND DATE '{hi}'
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, CAST(debet_amount AS DECIMAL(23,8))
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '{lo}' AND DATE '{hi}'
),
sums AS (
  SELECT on_date, account_rk, CAST(COALESCE(SUM(c), 0) AS DECIMAL(23,8)) AS credit_amount,
         CAST(COALESCE(SUM(d), 0) AS DECIMAL(23,8)) AS debet_amount
  FROM legs GROUP BY on_date, account_rk
),
ver AS (
  SELECT s.on_date, s.account_rk, arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
  FROM sums s JOIN md_account_d a ON a.account_rk = s.account_rk
   AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  GROUP BY s.on_date, s.account_rk
),
rated AS (
  SELECT s.*, COALESCE(CAST(r.reduced_cource AS DECIMAL(14,8)), CAST(1 AS DECIMAL(14,8))) AS rate
  FROM sums s LEFT JOIN ver v ON v.on_date = s.on_date AND v.account_rk = s.account_rk
  LEFT JOIN md_exchange_rate_d r ON r.currency_rk = v.currency_rk AND r.data_actual_date = s.on_date
)"""

# Daily turnover per account for 2018-01-01..2018-03-31, as account_turnover computes it.
ACCOUNT_TURNOVER_SQL = "WITH " + ACCOUNT_DAY_RATE_SQL.format(lo=RANGE_START, hi=RANGE_END) + """
SELECT on_date, account_rk, credit_amount,
       CAST(ROUND(credit_amount * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
       debet_amount, CAST(ROUND(debet_amount * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub
FROM rated"""

# Rouble turnover per account over January 2018, as period_turnover computes it.
PERIOD_TURNOVER_SQL = "WITH " + ACCOUNT_DAY_RATE_SQL.format(lo="2018-01-01", hi="2018-01-31") + """
SELECT account_rk,
       CAST(SUM(CAST(ROUND(debet_amount * rate, 8) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS turn_deb_rub,
       CAST(SUM(CAST(ROUND(credit_amount * rate, 8) AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS turn_cre_rub
FROM rated GROUP BY account_rk"""

# Turnover of foreign-currency accounts on days without a rate, and the roubles missing by the
# latest earlier rate.
UNCONVERTED_TURNOVER_SQL = f"""
WITH legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         CAST(credit_amount AS DECIMAL(23,8)) AS c, CAST(0 AS DECIMAL(23,8)) AS d FROM ft_posting_f
  UNION ALL SELECT oper_date, debet_account_rk, 0, CAST(debet_amount AS DECIMAL(23,8)) FROM ft_posting_f
), ver AS (
  SELECT l.on_date, l.account_rk, arg_max(a.currency_rk, a.data_actual_date) AS currency_rk,
         arg_max(a.currency_code, a.data_actual_date) AS currency_code
  FROM (SELECT DISTINCT on_date, account_rk FROM legs) l JOIN md_account_d a
    ON a.account_rk = l.account_rk AND l.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  GROUP BY 1, 2
), days AS (
  SELECT l.on_date, v.currency_rk, COUNT(DISTINCT l.account_rk) AS n_accounts,
         CAST(COALESCE(SUM(c), 0) AS DECIMAL(23,8)) AS c, CAST(COALESCE(SUM(d), 0) AS DECIMAL(23,8)) AS d
  FROM legs l JOIN ver v ON v.on_date = l.on_date AND v.account_rk = l.account_rk
  WHERE l.on_date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}' AND v.currency_code NOT IN ('810', '643')
    AND NOT EXISTS (SELECT 1 FROM md_exchange_rate_d r WHERE r.currency_rk = v.currency_rk
                    AND r.data_actual_date = l.on_date AND r.reduced_cource IS NOT NULL)
  GROUP BY 1, 2
), rated AS (
  SELECT days.on_date, days.currency_rk, n_accounts, c, d, MAX(r.data_actual_date) AS last_rate_date,
         CAST(arg_max(r.reduced_cource, r.data_actual_date) AS DECIMAL(14,8)) AS last_rate
  FROM days LEFT JOIN md_exchange_rate_d r ON r.currency_rk = days.currency_rk
   AND r.data_actual_date < days.on_date AND r.reduced_cource IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, CAST(ROUND(c * CAST(last_rate - 1 AS DECIMAL(14,8)), 8) AS DECIMAL(23,8)) AS credit_gap_rub,
       CAST(ROUND(d * CAST(last_rate - 1 AS DECIMAL(14,8)), 8) AS DECIMAL(23,8)) AS debet_gap_rub
FROM rated"""

# Credit-side turnover per day and account, as side_turnover computes it.
SIDE_TURNOVER_SQL = f"""
WITH sums AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         CAST(SUM(CAST(credit_amount AS DECIMAL(23,8))) AS DECIMAL(23,8)) AS amount
  FROM ft_posting_f WHERE oper_date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'
  GROUP BY 1, 2
), ver AS (
  SELECT s.on_date, s.account_rk, arg_max(a.currency_rk, a.data_actual_date) AS currency_rk
  FROM sums s JOIN md_account_d a ON a.account_rk = s.account_rk
   AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  GROUP BY 1, 2
)
SELECT s.on_date, s.account_rk, s.amount,
       CAST(ROUND(s.amount * COALESCE(CAST(r.reduced_cource AS DECIMAL(14,8)), 1), 8) AS DECIMAL(23,8)) AS amount_rub
FROM sums s LEFT JOIN ver v ON v.on_date = s.on_date AND v.account_rk = s.account_rk
LEFT JOIN md_exchange_rate_d r ON r.currency_rk = v.currency_rk AND r.data_actual_date = s.on_date"""

# Account version valid on each posting leg's date, latest start winning.
POSTING_ACCOUNT_VERSIONS_SQL = """
WITH legs AS (
  SELECT DISTINCT oper_date, account_rk FROM (
    SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting_f
    UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting_f)
), m AS (
  SELECT l.oper_date, l.account_rk, a.data_actual_date, a.char_type, a.currency_rk,
         a.currency_code,
         COUNT(a.data_actual_date) OVER (PARTITION BY l.oper_date, l.account_rk) AS n_valid,
         ROW_NUMBER() OVER (PARTITION BY l.oper_date, l.account_rk
                            ORDER BY a.data_actual_date DESC NULLS LAST) AS rn
  FROM legs l LEFT JOIN md_account_d a ON a.account_rk = l.account_rk
   AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
)
SELECT oper_date, account_rk, data_actual_date, char_type, currency_rk, currency_code, n_valid
FROM m WHERE rn = 1"""

# Account versions valid on 2018-01-31.
ACCOUNTS_VALID_ON_DAY_SQL = """
SELECT * FROM md_account_d
WHERE data_actual_date <= DATE '2018-01-31' AND data_actual_end_date >= DATE '2018-01-31'"""

# Account versions overlapping February 2018.
ACCOUNTS_VALID_IN_PERIOD_SQL = """
SELECT * FROM md_account_d
WHERE data_actual_date <= DATE '2018-02-28' AND data_actual_end_date >= DATE '2018-02-01'"""

# Ledger account, rouble flag and chapter of every account version.
CLASSIFY_ACCOUNTS_SQL = """
SELECT a.account_rk, a.data_actual_date, substr(a.account_number, 1, 5) AS ledger_account,
       a.char_type AS characteristic, a.currency_code,
       CAST(CASE WHEN a.currency_code IN ('810', '643') THEN 1 ELSE 0 END AS INTEGER) AS is_rub,
       l.chapter
FROM md_account_d a LEFT JOIN md_ledger_account_s l
  ON l.ledger_account = TRY_CAST(substr(a.account_number, 1, 5) AS INTEGER)"""


def trial_balance_mid_month(spark: SparkSession, folder: str) -> DataFrame:
    """Form 101 for report date 2018-03-15: six weeks, from the start of February."""
    return trial_balances(spark, folder, ["2018-03-15"], mirror=False)


def trial_balance_control(spark: SparkSession, folder: str) -> DataFrame:
    """Three months of Form 101 with the closing balance that opening and turnovers lead to.

    Accounts of an unknown side carry no balance, so 0 is expected of them.
    """
    turned = F.col("turn_deb_total") - F.col("turn_cre_total")
    expected = (F.when(F.col("characteristic") == ops.ACTIVE, F.col("balance_in_total") + turned)
                .when(F.col("characteristic") == ops.PASSIVE, F.col("balance_in_total") - turned)
                .otherwise(F.lit(0)).cast(MONEY))
    return trial_balance_quarter(spark, folder).select(
        "from_date", "to_date", "chapter", "ledger_account", "characteristic", "balance_in_total",
        "turn_deb_total", "turn_cre_total", "balance_out_total", expected.alias("expected_out_total"),
        (F.col("balance_out_total") - expected).cast(MONEY).alias("difference"))
