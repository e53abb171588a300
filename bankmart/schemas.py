"""Table specs: columns and types, key, not-null columns, text lengths and partitioning.

One spec per stored table. Loaders cast extracts to the spec, constraint checks read the key
and not-null lists from it, and the table store partitions by its ``partition_by``.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType, TimestampType,
)

MONEY = DecimalType(23, 8)

_TYPES = {
    "date": DateType(), "long": LongType(), "int": IntegerType(), "double": DoubleType(),
    "string": StringType(), "money": MONEY, "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(), "timestamp": TimestampType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t], n not in self.not_null and n not in self.key)
                           for n, t in self.columns])

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        d = json.loads(text)
        return cls(d["name"], tuple(map(tuple, d["columns"])), tuple(d["key"]), tuple(d["not_null"]),
                   d["lengths"], tuple(d["partition_by"]))

    def type_of(self, name: str):
        return _TYPES[dict(self.columns)[name]]


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    return tuple((name, kind) for name, kind in (part.split() for part in text.split(",")))


FT_BALANCE_F = TableSpec(
    "ft_balance_f",
    _cols("on_date date, account_rk long, currency_rk long, balance_out double"),
    key=("on_date", "account_rk"), partition_by=("on_date",))

FT_POSTING_F = TableSpec(
    "ft_posting_f",
    _cols("oper_date date, credit_account_rk long, debet_account_rk long, "
          "credit_amount double, debet_amount double"),
    not_null=("oper_date", "credit_account_rk", "debet_account_rk"), partition_by=("oper_date",))

MD_ACCOUNT_D = TableSpec(
    "md_account_d",
    _cols("data_actual_date date, data_actual_end_date date, account_rk long, "
          "account_number string, char_type string, currency_rk long, currency_code string"),
    key=("data_actual_date", "account_rk"),
    not_null=("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
              "char_type", "currency_rk", "currency_code"),
    lengths={"account_number": 20, "char_type": 1, "currency_code": 3})

MD_EXCHANGE_RATE_D = TableSpec(
    "md_exchange_rate_d",
    _cols("data_actual_date date, data_actual_end_date date, currency_rk long, "
          "reduced_cource double, code_iso_num string"),
    key=("data_actual_date", "currency_rk"),
    lengths={"code_iso_num": 3})

MD_CURRENCY_D = TableSpec(
    "md_currency_d",
    _cols("currency_rk long, data_actual_date date, data_actual_end_date date, "
          "currency_code string, code_iso_char string"),
    key=("currency_rk", "data_actual_date"),
    lengths={"currency_code": 3, "code_iso_char": 3})

# The chart of accounts has 28 columns; extracts usually carry the first 12 of them.
MD_LEDGER_ACCOUNT_S = TableSpec(
    "md_ledger_account_s",
    _cols("chapter string, chapter_name string, section_number int, section_name string, "
          "subsection_name string, ledger1_account int, ledger1_account_name string, "
          "ledger_account int, ledger_account_name string, characteristic string, "
          "is_resident int, is_reserve int, is_reserved int, is_loan int, "
          "is_reserved_assets int, is_overdue int, is_interest int, pair_account string, "
          "start_date date, end_date date, is_rub_only int, min_term string, "
          "min_term_measure string, max_term string, max_term_measure string, "
          "ledger_acc_full_name_translit string, is_revaluation string, is_correct string"),
    key=("ledger_account", "start_date"),
    lengths={"chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21,
             "ledger1_account_name": 47, "ledger_account_name": 153, "characteristic": 1,
             "pair_account": 5, "min_term": 1, "min_term_measure": 1, "max_term": 1,
             "max_term_measure": 1, "ledger_acc_full_name_translit": 1, "is_revaluation": 1,
             "is_correct": 1})

DEAL_INFO = TableSpec(
    "deal_info",
    _cols("deal_rk long, deal_num string, deal_name string, deal_sum money, client_rk long, "
          "account_rk long, agreement_rk long, deal_start_date date, department_rk long, "
          "product_rk long, deal_type_cd string, effective_from_date date, "
          "effective_to_date date"),
    key=("deal_rk", "effective_from_date"))

PRODUCT = TableSpec(
    "product",
    _cols("product_rk long, product_name string, effective_from_date date, "
          "effective_to_date date"),
    key=("product_rk", "effective_from_date"))

DICT_CURRENCY = TableSpec(
    "dict_currency",
    _cols("currency_cd string, currency_name string, effective_from_date date, "
          "effective_to_date date"),
    key=("currency_cd", "effective_from_date"))

LOAN_HOLIDAY = TableSpec(
    "loan_holiday",
    _cols("deal_rk long, loan_holiday_type_cd string, loan_holiday_start_date date, "
          "loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
          "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date, "
          "effective_from_date date, effective_to_date date"))

CLIENT = TableSpec(
    "client",
    _cols("client_rk long, effective_from_date date, effective_to_date date, account_rk long, "
          "department_rk long, client_id string, counterparty_type_cd string, "
          "black_list_flag boolean, client_open_dttm timestamp_ntz"),
    key=("client_rk", "effective_from_date"))

RD_ACCOUNT = TableSpec(
    "rd_account", _cols("account_rk long, currency_cd string, department_rk long"))

ACCOUNT_BALANCE = TableSpec(
    "account_balance",
    _cols("account_rk long, effective_date date, account_in_sum money, account_out_sum money"),
    key=("account_rk", "effective_date"))

# Marts.
DM_ACCOUNT_TURNOVER_F = TableSpec(
    "dm_account_turnover_f",
    _cols("on_date date, account_rk long, credit_amount money, credit_amount_rub money, "
          "debet_amount money, debet_amount_rub money"),
    key=("on_date", "account_rk"), partition_by=("on_date",))

# Turnovers with the number of postings on each side of the account.
ACCOUNT_TURNOVER_COUNTED = TableSpec(
    "account_turnover_counted",
    DM_ACCOUNT_TURNOVER_F.columns + _cols("n_credit long, n_debet long"),
    key=("on_date", "account_rk"), partition_by=("on_date",))

DM_ACCOUNT_BALANCE_F = TableSpec(
    "dm_account_balance_f",
    _cols("on_date date, account_rk long, balance_out money, balance_out_rub money"),
    key=("on_date", "account_rk"), partition_by=("on_date",))

F101_MEASURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_SPLITS = ("rub", "val", "total")
F101_MEASURE_COLUMNS = tuple(f"{m}_{s}" for m in F101_MEASURES for s in F101_SPLITS)

DM_F101_ROUND_F = TableSpec(
    "dm_f101_round_f",
    _cols("from_date date, to_date date, chapter string, ledger_account string, "
          "characteristic string, "
          + ", ".join(f"{c} money, r_{c} money" for c in F101_MEASURE_COLUMNS)),
    key=("from_date", "to_date", "ledger_account", "characteristic"),
    not_null=("from_date", "to_date", "ledger_account", "characteristic"),
    lengths={"chapter": 1, "ledger_account": 5, "characteristic": 1},
    partition_by=("from_date", "to_date"))

LOAN_HOLIDAY_INFO = TableSpec(
    "loan_holiday_info",
    _cols("deal_rk long, effective_from_date date, effective_to_date date, agreement_rk long, "
          "client_rk long, department_rk long, product_rk long, product_name string, "
          "deal_type_cd string, deal_start_date date, deal_name string, deal_number string, "
          "deal_sum money, loan_holiday_type_cd string, loan_holiday_start_date date, "
          "loan_holiday_finish_date date, loan_holiday_fact_finish_date date, "
          "loan_holiday_finish_flg boolean, loan_holiday_last_possible_date date"))

ACCOUNT_BALANCE_TURNOVER = TableSpec(
    "account_balance_turnover",
    _cols("account_rk long, currency_name string, department_rk long, effective_date date, "
          "account_in_sum money, account_out_sum money"))

ETL_LOG = TableSpec(
    "etl_log",
    _cols("log_id string, table_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
          "status string, rows_processed long, error_message string, event_time timestamp_ntz"),
    key=("log_id",), not_null=("log_id", "table_name", "start_time"),
    lengths={"status": 20})

SOURCE_SPECS = {s.name: s for s in (
    FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, MD_CURRENCY_D,
    MD_LEDGER_ACCOUNT_S, DEAL_INFO, PRODUCT, DICT_CURRENCY, LOAN_HOLIDAY, CLIENT, RD_ACCOUNT,
    ACCOUNT_BALANCE)}

MART_SPECS = {s.name: s for s in (
    DM_ACCOUNT_TURNOVER_F, DM_ACCOUNT_BALANCE_F, DM_F101_ROUND_F, LOAN_HOLIDAY_INFO,
    ACCOUNT_BALANCE_TURNOVER, ETL_LOG)}
