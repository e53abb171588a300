"""Loan-side jobs: the loan-holiday mart and its restore, the balance-turnover mart and its
repair, and the audits behind them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.functions.periods import date_spine, day_before
from bankmart.operators import loans as ops
from bankmart.operators import quality as q
from bankmart.operators.cleaning import OPEN_END, dedup_keep_last, fill_missing
from bankmart.operators.temporal import missing_dates
from bankmart.plans.clients import clean_client_versions_in
from bankmart.plans.loading import new_store, reload_into
from bankmart.sources.extracts import drop_position, read_positioned, read_source
from bankmart.sources.runlog import RunLog
from bankmart.sources.store import TableStore

YEAR_START, YEAR_END = "2023-01-01", "2023-12-31"
MART = "loan_holiday_info"
BALANCE_MART = "account_balance_turnover"


def reloaded(spark: SparkSession, folder: str, spec: S.TableSpec) -> DataFrame:
    """A deal or product extract as the full reload writes it: blank text NULL, open end dates
    2099-12-31, the last row per key in stored order."""
    text = [f.name for f in spec.schema.fields if f.dataType.typeName() == "string"]
    df = fill_missing(read_positioned(spark, folder, spec.name), text,
                      {"effective_to_date": OPEN_END})
    return drop_position(dedup_keep_last(df, spec.key))


def loan_holiday_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Deal versions with their loan-holiday terms and product name."""
    return ops.loan_holiday_mart(reloaded(spark, folder, S.DEAL_INFO),
                                 read_source(spark, folder, "loan_holiday"),
                                 reloaded(spark, folder, S.PRODUCT))


def loan_holiday_portfolio(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Deals on a payment holiday at each month end of a year, with their sums, by product and
    holiday type."""
    month_ends = [day_before(dt.date(year + m // 12, m % 12 + 1, 1)) for m in range(1, 13)]
    return ops.holiday_portfolio(loan_holiday_mart(spark, folder), month_ends)


def loan_register(spark: SparkSession, folder: str, day: str = YEAR_END) -> DataFrame:
    """Every deal current on a day with its product, client, account balance and holiday state."""
    clients = q.dedup_latest_version(read_source(spark, folder, "client"), S.CLIENT.key, "effective_to_date")
    return ops.loan_register(
        reloaded(spark, folder, S.DEAL_INFO), reloaded(spark, folder, S.PRODUCT),
        clients.withColumn("effective_to_date", F.coalesce("effective_to_date", F.lit(dt.date(9999, 12, 31)))),
        read_source(spark, folder, "account_balance"), read_source(spark, folder, "loan_holiday"), dt.date.fromisoformat(day))


def mart_missing_dates(mart: DataFrame, start: str = YEAR_START, end: str = YEAR_END
                       ) -> DataFrame:
    spine = date_spine(mart.sparkSession, start, end, "missing_date")
    return missing_dates(spine, mart, "effective_from_date", "missing_date")


def missing_mart_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days of 2023 on which the loan-holiday mart has no version starting."""
    return mart_missing_dates(loan_holiday_mart(spark, folder))


def sources_coverage(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    return q.source_coverage({"deal_info": deals, "loan_holiday": holidays, "product": products})


def source_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Effective-from date coverage of each loan-mart source."""
    return sources_coverage(*(read_source(spark, folder, n)
                              for n in ("deal_info", "loan_holiday", "product")))


def mart_profile(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("effective_from_date").alias("min_date"),
        F.max("effective_from_date").alias("max_date"),
        F.count_distinct("effective_from_date").alias("n_dates"),
        F.count_distinct("deal_rk").alias("n_deals"),
        F.count_if(F.col("loan_holiday_type_cd").isNotNull()).alias("n_with_holiday"),
        F.count_if(F.col("product_name").isNull()).alias("n_without_product"))


def loan_mart_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and date range of the loan-holiday mart."""
    return mart_profile(loan_holiday_mart(spark, folder))


def restore_loan_holiday_mart_in(store: TableStore, log: RunLog, folder: str) -> None:
    """Reloads deals and products and rebuilds the mart in full.

    Coverage is stored beside the mart, for the time before and after: ``<mart>_sources`` and
    ``<mart>_profile``, each with a column ``moment``, and ``<mart>_missing_days``.
    """
    spark = store.spark
    store.declare(S.LOAN_HOLIDAY_INFO, MART)
    holidays = read_source(spark, folder, "loan_holiday")

    def measured(moment: str, deals: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
        return tuple(spark.createDataFrame(df.collect(), df.schema).withColumn("moment", F.lit(moment))  # few rows, as they are now
                     for df in (sources_coverage(deals, holidays, products), mart_profile(store.read(MART))))

    before = measured("before", *(read_source(spark, folder, n) for n in ("deal_info", "product")))
    for name, report in zip(("sources", "profile"), before):
        store.replace(f"{MART}_{name}", report)
    deals = reload_into(store, log, S.DEAL_INFO, read_positioned(spark, folder, "deal_info"))
    products = reload_into(store, log, S.PRODUCT, read_positioned(spark, folder, "product"))
    with log.run(MART) as run:
        run.rows = store.replace(MART, ops.loan_holiday_mart(deals, holidays, products))
    for name, first, report in zip(("sources", "profile"), before, measured("after", deals, products)):
        store.replace(f"{MART}_{name}", first.unionByName(report))
    store.replace(f"{MART}_missing_days", mart_missing_dates(store.read(MART)))


def restore_loan_holiday_mart(spark: SparkSession, folder: str, root: str | None = None
                              ) -> DataFrame:
    """Reload deals and products, rebuild the loan-holiday mart and report coverage."""
    store, log = new_store(spark, root)
    restore_loan_holiday_mart_in(store, log, folder)
    return store.read(MART).select(
        "deal_rk", "effective_from_date", "effective_to_date", "product_rk", "product_name",
        "deal_number", "deal_sum", "loan_holiday_type_cd", "loan_holiday_start_date",
        "loan_holiday_finish_flg")


# --- balance side -----------------------------------------------------------------------------

def balance_currency_names(spark: SparkSession, folder: str) -> DataFrame:
    """Currency name for every loan-side account, '-1' without one."""
    return ops.account_currency_names(read_source(spark, folder, "rd_account"),
                                      read_source(spark, folder, "dict_currency"))


def balance_turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired daily balances with department and currency name."""
    return ops.balance_turnover_mart(read_source(spark, folder, "rd_account"),
                                     read_source(spark, folder, "account_balance"),
                                     read_source(spark, folder, "dict_currency"))


def average_daily_balances(spark: SparkSession, folder: str, year: int = 2023) -> DataFrame:
    """Average and closing balances of loan-side accounts per month, by department and currency."""
    return ops.average_balances(read_source(spark, folder, "rd_account"), read_source(spark, folder, "account_balance"), year)


def balance_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Balance rows whose opening differs from the previous row's closing."""
    return q.continuity_breaks(read_source(spark, folder, "account_balance"))


def balance_break_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of chain breaks and of accounts affected."""
    return q.continuity_summary(read_source(spark, folder, "account_balance"))


def opening_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed openings that trust the previous closing."""
    return q.opening_corrections(read_source(spark, folder, "account_balance"))


def top_opening_corrections(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` proposed opening corrections in account and date order."""
    return q.first_rows(opening_corrections(spark, folder), ["account_rk", "effective_date"], n)


def closing_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Proposed closings that trust the next opening; reported, never applied."""
    return q.closing_corrections(read_source(spark, folder, "account_balance"))


def balances_in(store: TableStore, balances: DataFrame) -> None:
    """Takes the source balances into the store as they come, repeated rows included."""
    store.declare(S.TableSpec("account_balance", S.ACCOUNT_BALANCE.columns))
    store.replace("account_balance", balances)


def repair_openings_in(store: TableStore, log: RunLog) -> int:
    """Sets every broken opening of the stored ``account_balance`` to the previous closing, in place.
    Returns the number of rows changed."""
    with log.run("account_balance") as run:
        run.rows = store.update_from("account_balance", q.repair_openings(store.read("account_balance")),
                                     list(q.BALANCE_KEY), ["account_in_sum"])
    return run.rows


def repair_openings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The whole balance table, each row once, after its broken openings were replaced in place."""
    store, log = new_store(spark, root)
    balances_in(store, read_source(spark, folder, "account_balance"))
    repair_openings_in(store, log)
    return store.read("account_balance").distinct()


def repair_balance_mart_in(store: TableStore, log: RunLog, accounts: DataFrame,
                           dictionary: DataFrame) -> dict:
    """Stores the corrections that the stored ``account_balance`` calls for, repairs its openings in
    place, always rebuilds the balance-turnover mart and counts the breaks left in it.

    The corrections are tables ``opening_corrections`` and ``closing_corrections``; the latter are
    never applied. Returns the numbers of breaks and accounts before and after.
    """
    store.declare(S.ACCOUNT_BALANCE_TURNOVER, BALANCE_MART)
    src = store.read("account_balance")
    store.replace("opening_corrections", q.opening_corrections(src))
    store.replace("closing_corrections", q.closing_corrections(src))
    before = store.read("opening_corrections").agg(
        F.count("*").alias("n_breaks"), F.count_distinct("account_rk").alias("n_accounts")).first().asDict()
    repair_openings_in(store, log)
    with log.run(BALANCE_MART) as run:
        mart = ops.balance_turnover_mart(accounts, store.read("account_balance"), dictionary)
        run.rows = store.replace(BALANCE_MART, mart)
    return {"before": before, "after": q.continuity_summary(store.read(BALANCE_MART)).first().asDict()}


def repair_balance_mart(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Measure chain breaks, repair the source balances, rebuild the mart and verify it."""
    store, log = new_store(spark, root)
    balances_in(store, read_source(spark, folder, "account_balance"))
    repair_balance_mart_in(store, log, read_source(spark, folder, "rd_account"),
                           read_source(spark, folder, "dict_currency"))
    return store.read(BALANCE_MART)


# --- the nightly refresh of both sides ---------------------------------------------------------

REFRESHED = {"deal_info": "effective_from_date", "product": "effective_from_date", "client": "effective_from_date",
             "account_balance": "effective_date", MART: "effective_from_date", BALANCE_MART: "effective_date"}


def refresh_control(store: TableStore, stage: str) -> DataFrame:
    """One row per table of the loan side: its rows (of ``account_balance``, distinct ones), the dates
    they cover, the days of 2023 without any and, for balances, the breaks in their chains."""
    out = None
    first, last = (F.lit(dt.date.fromisoformat(day)) for day in (YEAR_START, YEAR_END))
    for name, day in REFRESHED.items():
        rows, n_breaks = store.read(name), F.lit(None).cast("long")
        if day == "effective_date":
            n_breaks = F.lit(q.continuity_summary(rows).first()["n_breaks"])
        if name == "account_balance":
            rows = rows.distinct()
        in_year = F.when(F.col(day).between(first, last), F.col(day))
        row = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(day).alias("n_dates"),
                       (F.datediff(last, first) + 1 - F.count_distinct(in_year)).alias("n_missing_days")).select(
            F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "n_rows", "n_dates", "n_missing_days",
            n_breaks.alias("n_breaks"))
        out = row if out is None else out.unionByName(row)
    return out


def refresh_warehouse_in(store: TableStore, log: RunLog, folder: str) -> DataFrame:
    """Reloads deals and products, cleans the stored clients, repairs the stored balances in place and
    rebuilds both marts. Returns the control report of the time before and after, which is stored as
    ``loan_refresh_control``.

    A step that fails stops the refresh; the tables of later steps keep their rows.
    """
    spark, report = store.spark, "loan_refresh_control"
    store.replace(report, refresh_control(store, "before"))
    restore_loan_holiday_mart_in(store, log, folder)
    clean_client_versions_in(store, log, store.read("client"))
    repair_balance_mart_in(store, log, read_source(spark, folder, "rd_account"), read_source(spark, folder, "dict_currency"))
    with log.run(report) as run:
        run.rows = store.replace(report, store.read(report).unionByName(refresh_control(store, "after")))
    return store.read(report)


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------------

_CHAIN_SQL = """
WITH b AS (SELECT DISTINCT account_rk, effective_date, account_in_sum, account_out_sum
           FROM account_balance),
c AS (SELECT *, LAG(account_out_sum) OVER w AS prev_out_sum,
             LEAD(account_in_sum) OVER w AS next_in_sum
      FROM b WINDOW w AS (PARTITION BY account_rk ORDER BY effective_date))"""

# Rows whose opening differs from the previous row's closing.
BALANCE_BREAKS_SQL = _CHAIN_SQL + """
SELECT account_rk, effective_date, account_in_sum, prev_out_sum,
       CAST(account_in_sum - prev_out_sum AS DECIMAL(24,8)) AS difference
FROM c WHERE account_in_sum <> prev_out_sum"""

# Number of breaks and of accounts affected.
BALANCE_BREAK_SUMMARY_SQL = _CHAIN_SQL + """
SELECT COUNT(*) AS n_breaks, COUNT(DISTINCT account_rk) AS n_accounts
FROM c WHERE account_in_sum <> prev_out_sum"""

# Openings corrected to the previous closing.
OPENING_CORRECTIONS_SQL = _CHAIN_SQL + """
SELECT account_rk, effective_date, account_in_sum AS original_in_sum,
       prev_out_sum AS corrected_in_sum, account_out_sum
FROM c WHERE account_in_sum <> prev_out_sum"""

# First 20 opening corrections in account and date order.
TOP_OPENING_CORRECTIONS_SQL = OPENING_CORRECTIONS_SQL + """
ORDER BY account_rk, effective_date LIMIT 20"""

# Closings corrected to the next opening.
CLOSING_CORRECTIONS_SQL = _CHAIN_SQL + """
SELECT account_rk, effective_date, account_in_sum, account_out_sum AS original_out_sum,
       next_in_sum AS corrected_out_sum
FROM c WHERE account_out_sum <> next_in_sum"""

# The balance table with broken openings replaced.
REPAIR_OPENINGS_SQL = _CHAIN_SQL + """
SELECT account_rk, effective_date,
       CASE WHEN account_in_sum <> prev_out_sum THEN prev_out_sum ELSE account_in_sum END
         AS account_in_sum,
       account_out_sum
FROM c"""

# Currency name per loan-side account, '-1' without one.
BALANCE_CURRENCY_NAMES_SQL = """
SELECT a.account_rk, a.currency_cd, a.department_rk, COALESCE(d.currency_name, '-1') AS currency_name
FROM rd_account a LEFT JOIN dict_currency d ON d.currency_cd = a.currency_cd"""

# Repaired balances with department and currency name.
BALANCE_TURNOVER_MART_SQL = _CHAIN_SQL + """,
r AS (SELECT account_rk, effective_date,
             CASE WHEN account_in_sum <> prev_out_sum THEN prev_out_sum ELSE account_in_sum END
               AS account_in_sum, account_out_sum FROM c)
SELECT a.account_rk, COALESCE(d.currency_name, '-1') AS currency_name, a.department_rk,
       r.effective_date, r.account_in_sum, r.account_out_sum
FROM rd_account a LEFT JOIN dict_currency d ON d.currency_cd = a.currency_cd
JOIN r ON r.account_rk = a.account_rk"""

# Effective-from coverage of each loan-mart source.
SOURCE_DATE_COVERAGE_SQL = """
SELECT 'deal_info' AS table_name, MIN(effective_from_date) AS min_date,
       MAX(effective_from_date) AS max_date, COUNT(DISTINCT effective_from_date) AS unique_dates
FROM deal_info
UNION ALL
SELECT 'loan_holiday', MIN(effective_from_date), MAX(effective_from_date),
       COUNT(DISTINCT effective_from_date) FROM loan_holiday
UNION ALL
SELECT 'product', MIN(effective_from_date), MAX(effective_from_date),
       COUNT(DISTINCT effective_from_date) FROM product"""
