"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import math
from decimal import Decimal

import duckdb
import pytest

from bankmart.plans import clients, ledger, loans
from bankmart.plans.reference_sql import QUERIES

FUNCTIONS = {
    "account_turnover": ledger.account_turnover,
    "period_turnover": ledger.period_turnover,
    "side_turnover": ledger.side_turnover,
    "posting_account_versions": ledger.posting_account_versions,
    "accounts_valid_on_day": ledger.accounts_valid_on_day,
    "accounts_valid_in_period": ledger.accounts_valid_in_period,
    "classify_accounts": ledger.classify_accounts,
    "unconverted_turnover": ledger.unconverted_turnover,
    "balance_breaks": loans.balance_breaks,
    "balance_break_summary": loans.balance_break_summary,
    "opening_corrections": loans.opening_corrections,
    "top_opening_corrections": loans.top_opening_corrections,
    "closing_corrections": loans.closing_corrections,
    "repair_openings": loans.repair_openings,
    "balance_currency_names": loans.balance_currency_names,
    "balance_turnover_mart": loans.balance_turnover_mart,
    "source_date_coverage": loans.source_date_coverage,
    "duplicate_client_keys": clients.duplicate_client_keys,
    "duplicate_client_rows": clients.duplicate_client_rows,
    "dedup_client_versions": clients.dedup_client_versions,
    "overlapping_account_versions": clients.overlapping_account_versions,
}

TABLES = ["ft_posting_f", "md_account_d", "md_exchange_rate_d", "md_ledger_account_s",
          "account_balance", "rd_account", "dict_currency", "client", "deal_info",
          "loan_holiday", "product"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, folder, name):
    d = f"{data_dir}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(QUERIES[name]).fetchall()
    df = FUNCTIONS[name](spark, d)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
