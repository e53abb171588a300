"""Loading extracts into the detail tables.

A load reads an extract, binds columns by lower-cased name, parses and validates it, keeps the
last row per key in stored order and writes it in the table's load mode:

* ``upsert`` merges by key: new keys are inserted, existing keys take the supplied columns;
* ``reload`` empties the table and loads it again, in one step;
* ``append`` adds rows by column name.

Every load is logged. A load that fails validation raises ``LoadError``, logs ``FAILED`` and
leaves the table as it was.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from bankmart import schemas as S
from bankmart.functions.parsing import blank_to_null, parse_date_text, parse_number
from bankmart.operators.cleaning import (
    OPEN_END, balance_extract_failures, dedup_keep_last, fill_missing, parse_balance_extract,
)
from bankmart.sources import csv_files as csv
from bankmart.sources.extracts import (
    POSITION, drop_position, read_positioned, row_numbers,
)
from bankmart.sources.files import SharedFiles
from bankmart.sources.runlog import RunLog
from bankmart.sources.store import ConstraintViolation, TableStore, create_tables, default_root


class LoadError(ValueError):
    """An extract failed validation; nothing was written."""


def lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c if c in POSITION else c.lower() for c in df.columns])


def require_not_null(df: DataFrame, cols: Sequence[str], table: str) -> None:
    """Raises ``LoadError`` if any of ``cols`` is NULL in some row."""
    if not cols:
        return
    bad = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    nulls = {c: bad[c] for c in cols if bad[c]}
    if nulls:
        raise LoadError(f"{table}: NULL values in required columns {nulls}")


def load_table(store: TableStore, log: RunLog, spec: S.TableSpec, extract: DataFrame,
               mode: str, required: Sequence[str] = (),
               prepare: Callable[[DataFrame], DataFrame] | None = None,
               validate: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Loads one extract into ``spec.name``; returns the table as written.

    ``extract`` may carry stored-position columns (see ``read_positioned``); they decide which
    row of a repeated key is kept and are not written.
    """
    store.declare(spec)
    with log.run(spec.name) as run:
        df = lower_names(extract)
        if validate is not None:
            validate(df)
        if prepare is not None:
            df = prepare(df)
        require_not_null(df, required, spec.name)
        if spec.key and mode in ("upsert", "reload") and all(c in df.columns for c in POSITION):
            df = dedup_keep_last(df, spec.key)
        df = drop_position(df)
        if mode == "upsert":
            run.rows = store.upsert(spec.name, df, spec.key)
        elif mode == "reload":
            run.rows = store.replace(spec.name, df)
        elif mode == "append":
            run.rows = store.append(spec.name, df)
        else:
            raise ValueError(f"unknown load mode {mode}")
    return store.read(spec.name)


def _validate_balances(store: TableStore, df: DataFrame) -> None:
    """Stores the values that can't be read as table ``ft_balance_f_failures`` and stops the load."""
    bad = balance_extract_failures(row_numbers(df))
    if not bad.isEmpty():
        n = store.replace("ft_balance_f_failures", bad)
        raise LoadError(f"ft_balance_f: {n} unparseable values, listed in ft_balance_f_failures")


def load_opening_balances_into(store: TableStore, log: RunLog, extract: DataFrame) -> DataFrame:
    """Opening balances: text parsed per value, validated, keyed by (day, account), upserted."""
    return load_table(store, log, S.FT_BALANCE_F, extract, "upsert",
                      validate=lambda df: _validate_balances(store, df), prepare=parse_balance_extract)


def load_postings_into(store: TableStore, log: RunLog, extract: DataFrame) -> DataFrame:
    """Postings: keyless, every row kept; the table is replaced in one step."""
    return load_table(store, log, S.FT_POSTING_F, extract, "reload",
                      required=S.FT_POSTING_F.not_null)


def load_account_versions_into(store: TableStore, log: RunLog, extract: DataFrame) -> DataFrame:
    return load_table(store, log, S.MD_ACCOUNT_D, extract, "upsert",
                      required=S.MD_ACCOUNT_D.not_null)


def load_exchange_rates_into(store: TableStore, log: RunLog, extract: DataFrame) -> DataFrame:
    return load_table(store, log, S.MD_EXCHANGE_RATE_D, extract, "upsert",
                      required=S.MD_EXCHANGE_RATE_D.key)


def load_ledger_accounts_into(store: TableStore, log: RunLog, extract: DataFrame) -> DataFrame:
    """Chart of accounts: the columns the extract has are merged; the others keep their value
    for existing keys and are NULL for new ones. Long text is cut to the column's length."""
    spec = S.MD_LEDGER_ACCOUNT_S

    def cut(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.substring(c, 1, n) for c, n in spec.lengths.items()
                               if c in df.columns})
    return load_table(store, log, spec, extract, "upsert", required=spec.key, prepare=cut)


def typed_extract(raw: DataFrame, spec: S.TableSpec, text: Callable[[str], Column] = blank_to_null) -> DataFrame:
    """Text columns read by the types of ``spec``; columns that it lacks are dropped.

    Dates and numbers may be in any layout that the extracts use. ``text`` says how a text column is
    taken over; by default, blank text is NULL. A value that does not convert fails the job that
    reads it.
    """
    def typed(name: str) -> Column:
        kind = spec.type_of(name)
        if isinstance(kind, StringType):
            return text(name)
        value = parse_date_text(name) if isinstance(kind, DateType) else parse_number(name, kind.simpleString())
        wrong = F.concat(F.lit(f"{spec.name}.{name} is no {kind.simpleString()}: "), F.col(name))
        return F.coalesce(value, F.when(blank_to_null(name).isNotNull(), F.raise_error(wrong)))
    return raw.select(*[typed(c).alias(c) for c in spec.names if c in raw.columns],
                      *[c for c in POSITION if c in raw.columns])


def column_profile(table: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Rows, non-NULL values and distinct values of each column, one row per column.

    Each column is read and counted by itself. Counting the distinct values of several columns at once
    would copy every row for each of them.
    """
    return functools.reduce(DataFrame.unionByName, [
        table.agg(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("n_rows"),
                  F.count(c).alias("n_filled"), F.count_distinct(c).alias("n_distinct")) for c in columns])


def load_ledger_files(store: TableStore, log: RunLog, files: dict[str, Sequence[str]]) -> DataFrame:
    """Loads headed CSV extracts into the ledger's tables; see ``load_files``."""
    # Opening balances come as raw text and have a load that parses and quarantines it.
    return load_files(store, log, files, {
        name: (spec, load, (lambda raw: raw) if spec is S.FT_BALANCE_F else functools.partial(typed_extract, spec=spec))
        for name, (spec, load) in LEDGER_LOADS.items()})


def load_loan_files(store: TableStore, log: RunLog, files: dict[str, Sequence[str]]) -> DataFrame:
    """Loads headed CSV extracts of deals, products and currencies by their keys; see ``load_files``.

    Names are free text: they may hold line breaks, separators and quotes, and stay as they are,
    blanks included. Only empty text is NULL.
    """
    def text(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(""))
    return load_files(store, log, files, {
        spec.name: (spec, functools.partial(_upsert_extract, spec=spec), functools.partial(typed_extract, spec=spec, text=text))
        for spec in (S.DEAL_INFO, S.PRODUCT, S.DICT_CURRENCY)})


def _upsert_extract(store: TableStore, log: RunLog, extract: DataFrame, spec: S.TableSpec) -> DataFrame:
    return upsert_into(store, log, spec, extract)


def load_files(store: TableStore, log: RunLog, files: dict[str, Sequence[str]],
               loads: dict[str, tuple[S.TableSpec, Callable, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Loads headed CSV extracts and profiles the loaded columns.

    ``loads`` gives each table its spec, its load and how its text becomes the load's input.

    ``files`` lists each table's files, or folders of them, earliest first. Missing tables are
    created and existing ones kept. A missing file is logged and skipped. A table whose load
    fails keeps its old rows; the other tables are still loaded before ``LoadError`` is raised.
    """
    create_tables(store, [spec for spec, _, _ in loads.values()])
    spark, shared, profiles, failed = store.spark, SharedFiles(store.spark), [], []
    for name, paths in files.items():
        spec, load, typed = loads[name]
        found = []
        for path in paths:
            parts = shared.data_files(path)
            found += parts
            if not parts:
                log.skipped(name, f"no file {path}")
        if not found:
            continue
        raw = csv.read_extract(spark, csv.profile_csv_files(spark, found), positions=True).drop("file_name")
        columns = [c for c in spec.names if c in raw.columns]
        try:
            table = load(store, log, typed(raw))
        except (LoadError, ConstraintViolation, PySparkException) as e:
            failed.append(f"{name}: {e}")
            continue
        profiles.append(column_profile(table, name, columns))
    if failed:
        raise LoadError("; ".join(failed))
    empty = spark.createDataFrame([], "table_name string, column_name string, n_rows long, n_filled long, n_distinct long")
    return functools.reduce(DataFrame.unionByName, profiles, empty)


LEDGER_LOADS = {
    "ft_posting_f": (S.FT_POSTING_F, load_postings_into),
    "md_account_d": (S.MD_ACCOUNT_D, load_account_versions_into),
    "md_exchange_rate_d": (S.MD_EXCHANGE_RATE_D, load_exchange_rates_into),
    "ft_balance_f": (S.FT_BALANCE_F, load_opening_balances_into),
    "md_ledger_account_s": (S.MD_LEDGER_ACCOUNT_S, load_ledger_accounts_into),
}


def upsert_into(store: TableStore, log: RunLog, spec: S.TableSpec, extract: DataFrame
                ) -> DataFrame:
    """Upsert by the spec's key, the last row per key in stored order winning."""
    return load_table(store, log, spec, extract, "upsert", required=spec.key)


def reload_into(store: TableStore, log: RunLog, spec: S.TableSpec, extract: DataFrame
                ) -> DataFrame:
    """Full reload: blank text becomes NULL and an open end date becomes 2099-12-31."""
    text = [f.name for f in spec.schema.fields if f.dataType.typeName() == "string"]

    def prep(df: DataFrame) -> DataFrame:
        return fill_missing(df, [c for c in text if c in df.columns],
                            {"effective_to_date": OPEN_END})
    return load_table(store, log, spec, extract, "reload", required=spec.key, prepare=prep)


# --- jobs over a folder of extracts -----------------------------------------------------------

def new_store(spark: SparkSession, root: str | None = None) -> tuple[TableStore, RunLog]:
    store = TableStore(spark, root or default_root(spark))
    return store, RunLog(store)


def load_opening_balances(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the raw opening-balance extract into the typed, keyed detail table."""
    store, log = new_store(spark, root)
    return load_opening_balances_into(store, log, read_positioned(spark, folder, "ft_balance_f"))


def load_postings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the postings table with the full extract, validated and logged."""
    store, log = new_store(spark, root)
    return load_postings_into(store, log, read_positioned(spark, folder, "ft_posting_f"))


def load_account_versions(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge account versions into the account dimension by (start date, account)."""
    store, log = new_store(spark, root)
    return load_account_versions_into(store, log, read_positioned(spark, folder, "md_account_d"))


def load_exchange_rates(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge daily exchange rates by (day, currency)."""
    store, log = new_store(spark, root)
    return load_exchange_rates_into(store, log,
                                    read_positioned(spark, folder, "md_exchange_rate_d"))


def load_ledger_accounts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the 12-column chart extract into the 28-column ledger table; returns the 12
    supplied columns."""
    store, log = new_store(spark, root)
    raw = read_positioned(spark, folder, "md_ledger_account_s")
    out = load_ledger_accounts_into(store, log, raw)
    return out.select(*[c for c in lower_names(raw).columns if c not in POSITION])


def upsert_deals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the deal extract by (deal, effective-from date); the later line wins."""
    store, log = new_store(spark, root)
    return upsert_into(store, log, S.DEAL_INFO, read_positioned(spark, folder, "deal_info"))


def upsert_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge product versions by (product, effective-from date)."""
    store, log = new_store(spark, root)
    return upsert_into(store, log, S.PRODUCT, read_positioned(spark, folder, "product"))


def upsert_currency_dictionary(spark: SparkSession, folder: str, root: str | None = None
                               ) -> DataFrame:
    """Merge the loan-side currency dictionary by (code, effective-from date)."""
    store, log = new_store(spark, root)
    return upsert_into(store, log, S.DICT_CURRENCY, read_positioned(spark, folder, "dict_currency"))


def reload_deals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Empty and reload the deal table, filling open end dates."""
    store, log = new_store(spark, root)
    return reload_into(store, log, S.DEAL_INFO, read_positioned(spark, folder, "deal_info"))


def reload_products(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Empty and reload the product table, filling open end dates."""
    store, log = new_store(spark, root)
    return reload_into(store, log, S.PRODUCT, read_positioned(spark, folder, "product"))


def validate_balance_extract(spark: SparkSession, folder: str, root: str | None = None
                             ) -> DataFrame:
    """Quarantine list of opening-balance extract rows that would fail the load, with the
    reason; written to a side table, nothing is loaded."""
    store, log = new_store(spark, root)
    raw = row_numbers(lower_names(read_positioned(spark, folder, "ft_balance_f")))
    with log.run("ft_balance_f_quarantine") as run:
        run.rows = store.replace("ft_balance_f_quarantine", balance_extract_failures(raw))
    return store.read("ft_balance_f_quarantine")


def load_failure_keeps_table(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The opening-balance table after the extract and its redelivery. A load with a value that
    can't be read is logged as failed and leaves the table as it was."""
    store, log = new_store(spark, root)
    load_opening_balances_into(store, log, read_positioned(spark, folder, "ft_balance_f"))
    try:
        load_opening_balances_into(store, log, read_positioned(spark, folder, "ft_balance_redelivery"))
    except LoadError:
        pass  # the run log has it
    return store.read(S.FT_BALANCE_F.name)
