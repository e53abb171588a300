"""Balances keep every decimal, and copies of tables keep their rules. Amounts are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from bankmart import schemas as S
from bankmart.operators.ledger import account_balance
from bankmart.sources.store import ConstraintViolation, TableStore


def test_balances_keep_eight_decimals(spark):
    first, unit = dt.date(2018, 1, 1), Decimal("0.00000001")
    accounts = spark.createDataFrame([(1, first, dt.date(2018, 12, 31), "А"), (2, first, dt.date(2018, 12, 31), "П")],
                                     "account_rk long, data_actual_date date, data_actual_end_date date, char_type string")
    large = Decimal("12345678901.00000003")
    turnover = [(first + dt.timedelta(k), account, unit * (k + 1), large, 3 * unit, unit) for k in range(4) for account in (1, 2)]
    turnover = spark.createDataFrame(turnover, "on_date date, account_rk long, " + ", ".join(
        f"{c} decimal(23,8)" for c in ("debet_amount", "debet_amount_rub", "credit_amount", "credit_amount_rub")))
    seed = spark.createDataFrame([(1, large, unit), (2, 7 * unit, large)], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    found = {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub)
             for r in account_balance(accounts, turnover, seed, first, first + dt.timedelta(3)).collect()}
    balance, roubles = {1: large, 2: 7 * unit}, {1: unit, 2: large}
    for k in range(4):
        for account, sign in ((1, 1), (2, -1)):
            balance[account] += sign * (unit * (k + 1) - 3 * unit)
            roubles[account] += sign * (large - unit)
            assert found.pop((account, first + dt.timedelta(k))) == (balance[account], roubles[account])
    assert not found


def test_a_cloned_table_is_empty_and_keeps_the_rules(spark, store_root):
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("t", (("k", "long"), ("a", "string")), ("k",), ("a",)))
    store.replace("t", spark.createDataFrame([(1, "x")], "k long, a string"))
    store.clone_schema("t", "copy")
    assert store.read("copy").count() == 0 and store.read("copy").schema == store.read("t").schema
    for rows in ([(1, "x"), (1, "y")], [(1, None)]):
        with pytest.raises(ConstraintViolation):
            store.replace("copy", spark.createDataFrame(rows, "k long, a string"))
    assert store.read("t").count() == 1
