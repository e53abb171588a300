"""Keys that a table uses but the table it refers to lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.sources.extracts import read_source

#: Referring table and column, and the table and column that should hold the key.
REFERENCES = (
    ("ft_posting_f", "credit_account_rk", "md_account_d", "account_rk"),
    ("ft_posting_f", "debet_account_rk", "md_account_d", "account_rk"),
    ("ft_balance_f", "account_rk", "md_account_d", "account_rk"),
    ("md_account_d", "account_number", "md_ledger_account_s", "ledger_account"),
    ("deal_info", "product_rk", "product", "product_rk"),
    ("loan_holiday", "deal_rk", "deal_info", "deal_rk"),
    ("account_balance", "account_rk", "rd_account", "account_rk"),
    ("rd_account", "currency_cd", "dict_currency", "currency_cd"),
)


def _key(table: str, column: str) -> tuple[Column, Column | None]:
    """The key in the type of the column it refers to and, where that can't hold every key, the text to
    report. Numbers stay numbers: grouped and joined as text they take several times the memory."""
    if (table, column) == ("md_account_d", "account_number"):
        # The chart holds whole numbers, so 01020 refers to 1020.
        text = F.left(F.col(column), F.lit(5))
        return text.try_cast("int"), text
    if (table, column) == ("ft_balance_f", "account_rk"):
        text = F.nullif(F.trim(F.col(column)), F.lit(""))
        number = text.try_cast("long")
        return number, F.coalesce(number.cast("string"), text)
    return F.col(column), None


def missing_references(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reference and missing key, with the number of rows that use it.

    Rows are counted by key before the join, so a key that very many rows share costs one row.
    """
    out = None
    for table, column, target, target_column in REFERENCES:
        key, text = _key(table, column)
        columns = [key.alias("key")] if text is None else [key.alias("key"), text.alias("missing_key")]
        used = read_source(spark, folder, table).select(*columns)
        used = used.where(F.col(used.columns[-1]).isNotNull()).groupBy(*used.columns).agg(F.count("*").alias("n_rows"))
        known = read_source(spark, folder, target).select(F.col(target_column).alias("key")).distinct()
        missing = used.join(known, "key", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            (F.col("key").cast("string") if text is None else F.col("missing_key")).alias("missing_key"), "n_rows")
        out = missing if out is None else out.union(missing)
    return out
