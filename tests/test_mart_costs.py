"""Stored marts and their balances do each step once."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.functions.money import MONEY
from bankmart.operators.ledger import ACTIVE, account_balance
from bankmart.operators.quality import watched_keys
from bankmart.sources.store import ConstraintViolation, TableStore

DAY = dt.date(2018, 1, 1)
NEXT = DAY + dt.timedelta(1)
ROWS = "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slices_of_an_existing_table_are_written_once(spark, tmp_path):
    store, name = TableStore(spark, str(tmp_path / "s")), S.DM_ACCOUNT_BALANCE_F.name
    store.declare(S.DM_ACCOUNT_BALANCE_F)
    first = spark.createDataFrame([(d, k, k, k) for d in (DAY, NEXT) for k in (1, 2)], "on_date date, account_rk long, b long, r long")
    first = first.select("on_date", "account_rk", F.col("b").cast(MONEY).alias("balance_out"), F.col("r").cast(MONEY).alias("balance_out_rub"))
    store.replace_slices(name, first, [DAY, NEXT])
    raised = store.read(name).where(F.col("on_date") == F.lit(NEXT)).withColumn("balance_out", (F.col("balance_out") + 5).cast(MONEY))
    assert store.replace_slices(name, raised, [NEXT]) == 2
    assert not (tmp_path / "s" / "_staging").exists()
    want = {(DAY, 1, 1), (DAY, 2, 2), (NEXT, 1, 6), (NEXT, 2, 7)}
    assert {(r.on_date, r.account_rk, int(r.balance_out)) for r in store.read(name).collect()} == want
    day = store.read(name).where(F.col("on_date") == F.lit(NEXT))
    with pytest.raises(ConstraintViolation, match="2 repeated keys"):
        store.replace_slices(name, day.union(day), [NEXT])
    assert {(r.on_date, r.account_rk, int(r.balance_out)) for r in store.read(name).collect()} == want


def test_balances_are_summed_up_before_their_days_are_made(spark):
    accounts = spark.createDataFrame([(DAY, dt.date(2050, 1, 1), 1, ACTIVE)], "data_actual_date date, data_actual_end_date date, account_rk long, char_type string")
    turnover = spark.createDataFrame([], "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    seed = spark.createDataFrame([(DAY, 1, None, None)], ROWS)
    plan = _plan(account_balance(accounts, turnover, seed, DAY, NEXT))
    assert "Generate explode(sequence" in plan
    assert plan.index("Generate explode(sequence") < plan.index("Window [")


def test_keys_sorted_by_account_and_day_are_not_sorted_again(spark):
    rows = spark.range(9).select((F.col("id") % 2).alias("account_rk"), F.date_add(F.lit(DAY), (F.col("id") % 3).cast("int")).alias("on_date"))
    plan = _plan(watched_keys(rows.repartition("account_rk").sortWithinPartitions("account_rk", "on_date"), ["on_date", "account_rk"], ["on_date"]))
    assert len(re.findall(r"\bSort \[", plan)) == 1
    copies = watched_keys(rows, ["on_date", "account_rk"], ["on_date"]).groupBy("_copy").count().collect()
    assert {r["_copy"]: r["count"] for r in copies} == {1: 6, 2: 3}
