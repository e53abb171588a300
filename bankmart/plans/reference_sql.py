"""Reference SQL by query name: DuckDB statements over the source tables registered as views
under their own names. Tests compare each query with its statement."""

from bankmart.plans import clients, ledger, loans

QUERIES = {
    "account_turnover": ledger.ACCOUNT_TURNOVER_SQL,
    "unconverted_turnover": ledger.UNCONVERTED_TURNOVER_SQL,
    "period_turnover": ledger.PERIOD_TURNOVER_SQL,
    "side_turnover": ledger.SIDE_TURNOVER_SQL,
    "posting_account_versions": ledger.POSTING_ACCOUNT_VERSIONS_SQL,
    "accounts_valid_on_day": ledger.ACCOUNTS_VALID_ON_DAY_SQL,
    "accounts_valid_in_period": ledger.ACCOUNTS_VALID_IN_PERIOD_SQL,
    "classify_accounts": ledger.CLASSIFY_ACCOUNTS_SQL,
    "balance_breaks": loans.BALANCE_BREAKS_SQL,
    "balance_break_summary": loans.BALANCE_BREAK_SUMMARY_SQL,
    "opening_corrections": loans.OPENING_CORRECTIONS_SQL,
    "top_opening_corrections": loans.TOP_OPENING_CORRECTIONS_SQL,
    "closing_corrections": loans.CLOSING_CORRECTIONS_SQL,
    "repair_openings": loans.REPAIR_OPENINGS_SQL,
    "balance_currency_names": loans.BALANCE_CURRENCY_NAMES_SQL,
    "balance_turnover_mart": loans.BALANCE_TURNOVER_MART_SQL,
    "source_date_coverage": loans.SOURCE_DATE_COVERAGE_SQL,
    "duplicate_client_keys": clients.DUPLICATE_CLIENT_KEYS_SQL,
    "duplicate_client_rows": clients.DUPLICATE_CLIENT_ROWS_SQL,
    "dedup_client_versions": clients.DEDUP_CLIENT_VERSIONS_SQL,
    "overlapping_account_versions": clients.OVERLAPPING_ACCOUNT_VERSIONS_SQL,
}
