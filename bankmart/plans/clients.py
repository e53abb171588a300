"""Client version cleanup and key audits of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas as S
from bankmart.operators import quality as q
from bankmart.operators.temporal import without_overlaps
from bankmart.plans.loading import new_store
from bankmart.sources.extracts import read_source
from bankmart.sources.runlog import RunLog
from bankmart.sources.store import ConstraintViolation, TableStore

CLIENT_KEY = ("client_rk", "effective_from_date")

# Keyed source tables and their keys, as the constraint audit checks them.
SOURCE_KEYS = {
    "md_account_d": ("data_actual_date", "account_rk"),
    "md_exchange_rate_d": ("data_actual_date", "currency_rk"),
    "md_ledger_account_s": ("ledger_account", "start_date"),
    "dict_currency": ("currency_cd", "effective_from_date"),
    "product": ("product_rk", "effective_from_date"),
    "deal_info": ("deal_rk", "effective_from_date"),
    "client": ("client_rk", "effective_from_date"),
    "account_balance": ("account_rk", "effective_date"),
}


def duplicate_client_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Client keys that occur more than once, with their row counts."""
    return q.duplicate_keys(read_source(spark, folder, "client"), CLIENT_KEY)


def duplicate_client_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All client rows whose key repeats."""
    return q.duplicate_rows(read_source(spark, folder, "client"), CLIENT_KEY)


def dedup_client_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One client row per key: the latest end date, an open end counting as latest."""
    return q.dedup_latest_version(read_source(spark, folder, "client"), CLIENT_KEY,
                                  "effective_to_date")


def clean_client_versions_in(store: TableStore, log: RunLog, clients: DataFrame) -> dict:
    """Stores the keys that repeat as table ``client_duplicate_keys``, replaces the client mart with
    one row per key, verifies that no key repeats and declares the key, so later writes that repeat
    it are rejected."""
    before = store.replace("client_duplicate_keys", q.duplicate_keys(clients, CLIENT_KEY))
    store.declare(S.CLIENT)  # the declared key makes every later write check it
    with log.run("client") as run:
        # The write itself counts repeated keys and is refused if there are any.
        run.rows = store.replace("client", q.dedup_latest_version(clients, CLIENT_KEY, "effective_to_date"))
    return {"duplicate_keys_before": before, "duplicate_keys_after": 0}


def clean_client_versions(spark: SparkSession, folder: str, root: str | None = None
                          ) -> DataFrame:
    """Find client duplicates, remove them, prove the key unique and protect it."""
    store, log = new_store(spark, root)
    clean_client_versions_in(store, log, read_source(spark, folder, "client"))
    return store.read("client")


def check_table_constraints(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Takes each keyed source table into the store if no key repeats or is NULL, and reports what
    was found. A table that is not ``ok`` is refused."""
    store, log = new_store(spark, root)
    report = []
    for name, key in SOURCE_KEYS.items():
        store.declare(S.TableSpec(name, S.SOURCE_SPECS[name].columns, key))
        found = store.offer(name, read_source(spark, folder, name))
        report.append((name, *(found[c] for c in ("n_rows", "n_duplicate_keys", "n_duplicate_rows", "n_null_key_rows", "ok"))))
        if not found["ok"]:
            log.skipped(name, f"refused: {found}")
    return spark.createDataFrame(report, "table_name string, n_rows long, n_duplicate_keys long, n_duplicate_rows long, "
                                         "n_null_key_rows long, ok boolean")


def overlapping_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of versions of one account whose validity ranges overlap."""
    return q.overlapping_versions(read_source(spark, folder, "md_account_d"))


ACCOUNT_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def clean_account_versions_in(store: TableStore, log: RunLog, versions: DataFrame) -> None:
    """Replaces the account dimension by one in which each account has at most one version a day.

    The overlaps found are stored as ``md_account_d_overlaps``. The new versions are written beside
    the dimension first; if any still overlap, ``ConstraintViolation`` is raised and it stays.
    """
    store.replace("md_account_d_overlaps", q.overlapping_versions(versions))
    store.declare(S.MD_ACCOUNT_D)
    with log.run("md_account_d") as run:
        store.replace("md_account_d_cleaned", without_overlaps(versions, "account_rk", ACCOUNT_ATTRIBUTES))
        cleaned = store.read("md_account_d_cleaned")
        if not q.overlapping_versions(cleaned).isEmpty():
            raise ConstraintViolation("md_account_d: versions still overlap")
        run.rows = store.replace("md_account_d", cleaned)


def clean_account_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The account dimension without overlaps, each day's attributes as before."""
    store, log = new_store(spark, root)
    clean_account_versions_in(store, log, read_source(spark, folder, "md_account_d"))
    return store.read("md_account_d")


# --- reference SQL (DuckDB, tables as views under their names) ---------------------------------

# Client keys occurring more than once.
DUPLICATE_CLIENT_KEYS_SQL = """
SELECT client_rk, effective_from_date, COUNT(*) AS n_rows FROM client
WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

# Client rows whose key repeats.
DUPLICATE_CLIENT_ROWS_SQL = """
SELECT * FROM client WHERE (client_rk, effective_from_date) IN (
  SELECT (client_rk, effective_from_date) FROM client
  WHERE client_rk IS NOT NULL AND effective_from_date IS NOT NULL
  GROUP BY 1 HAVING COUNT(*) > 1)"""

# One client row per key: latest end date, open end first, other columns ascending.
DEDUP_CLIENT_VERSIONS_SQL = """
SELECT client_rk, effective_from_date, effective_to_date, account_rk, department_rk, client_id,
       counterparty_type_cd, black_list_flag, client_open_dttm
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY client_rk, effective_from_date
        ORDER BY effective_to_date DESC NULLS FIRST, account_rk ASC NULLS LAST,
                 department_rk ASC NULLS LAST, client_id ASC NULLS LAST,
                 counterparty_type_cd ASC NULLS LAST, black_list_flag ASC NULLS LAST,
                 client_open_dttm ASC NULLS LAST) AS rn
      FROM client) WHERE rn = 1"""

# Overlapping version pairs of one account.
OVERLAPPING_ACCOUNT_VERSIONS_SQL = """
SELECT a.account_rk, a.data_actual_date AS first_start, b.data_actual_date AS second_start,
       b.data_actual_date AS overlap_from,
       LEAST(a.data_actual_end_date, b.data_actual_end_date) AS overlap_to,
       CAST(date_diff('day', b.data_actual_date,
                      LEAST(a.data_actual_end_date, b.data_actual_end_date)) + 1 AS INTEGER) AS n_days
FROM md_account_d a JOIN md_account_d b ON a.account_rk = b.account_rk
 AND a.data_actual_date < b.data_actual_date AND b.data_actual_date <= a.data_actual_end_date
WHERE a.data_actual_date <= a.data_actual_end_date AND b.data_actual_date <= b.data_actual_end_date"""
