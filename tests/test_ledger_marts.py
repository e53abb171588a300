"""Ledger marts against row-by-row and day-by-day Python versions."""

import datetime as dt

import pytest

import brute_force as bf
from bankmart.plans import ledger

LO, HI = dt.date(2018, 1, 1), dt.date(2018, 3, 31)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_account_turnover_matches_row_by_row(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    expected = bf.turnover(d, LO, HI)
    got = {(r.on_date, r.account_rk): (r.credit_amount, r.credit_amount_rub, r.debet_amount,
                                       r.debet_amount_rub)
           for r in ledger.account_turnover(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_opening_balance_matches_row_by_row(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    expected = bf.seed(d, dt.date(2017, 12, 31))
    rows = ledger.opening_balance(spark, d).collect()
    assert {r.account_rk: (r.balance_out, r.balance_out_rub) for r in rows} == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("side", ["zero", "passive"])
def test_daily_balance_matches_day_by_day_loop(spark, data_dir, folder, side):
    d = f"{data_dir}/{folder}"
    expected = bf.daily_balances(d, LO, HI, side)
    rows = ledger.account_balance_daily(spark, d, unknown_side=side).collect()
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in rows}
    assert len(rows) == len(got)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trial_balance_totals_and_twins(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    rows = ledger.trial_balance(spark, d).collect()
    assert rows
    for r in rows:
        for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
            assert r[f"{m}_total"] == r[f"{m}_rub"] + r[f"{m}_val"]
            for s in ("rub", "val", "total"):
                assert r[f"r_{m}_{s}"] == r[f"{m}_{s}"]
        assert (r.from_date, r.to_date) == (dt.date(2018, 1, 1), dt.date(2018, 1, 31))


def test_trial_balance_matches_brute_force(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    expected = bf.trial_balance(d, dt.date(2018, 1, 1), dt.date(2018, 1, 31))
    got = {(r.chapter, r.ledger_account, r.characteristic):
           [r.balance_in_rub, r.turn_deb_rub, r.turn_cre_rub, r.balance_out_rub,
            r.balance_in_val, r.turn_deb_val, r.turn_cre_val, r.balance_out_val]
           for r in ledger.trial_balance(spark, d).collect()}
    assert got == expected


def test_quarter_contains_january_report(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    q = ledger.trial_balance_quarter(spark, d)
    jan = {tuple(r) for r in q.filter("from_date = DATE'2018-01-01'").collect()}
    single = ledger.trial_balance(spark, d).select(*q.columns)
    assert jan == {tuple(r) for r in single.collect()}
    assert q.select("from_date").distinct().count() == 3
