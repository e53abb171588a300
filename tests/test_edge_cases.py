"""Hand-computed cases for the operators' documented behaviours."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankmart.functions.parsing import parse_date_text, parse_number
from bankmart.functions.periods import date_spine, report_period
from bankmart.operators import ledger as L
from bankmart.operators import quality as q
from bankmart.operators.loans import lookup_with_default
from bankmart.operators.temporal import missing_dates

D = dt.date
ACC = "data_actual_date date, data_actual_end_date date, account_rk long, account_number string, char_type string, currency_rk long, currency_code string"
POST = "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"
RATE = "data_actual_date date, data_actual_end_date date, currency_rk long, reduced_cource double, code_iso_num string"


def _hand_case(spark):
    accounts = spark.createDataFrame([
        (D(2017, 1, 1), D(2050, 1, 1), 1, "30114840000000000001", "А", 3, "840"),
        (D(2017, 1, 1), D(2050, 1, 1), 2, "30111643000000000002", "П", 1, "643")], ACC)
    postings = spark.createDataFrame([
        (D(2018, 1, 1), 2, 1, 600.0, 10.0),
        (D(2018, 1, 2), 1, 2, 4.0, 240.0)], POST)
    rates = spark.createDataFrame([
        (D(2017, 12, 31), D(2017, 12, 31), 3, 50.0, "840"),
        (D(2018, 1, 1), D(2018, 1, 31), 3, 60.0, "840")], RATE)
    balances = spark.createDataFrame([(D(2017, 12, 31), 1, 3, 100.0), (D(2017, 12, 31), 2, 1, 1000.0)],
                                     "on_date date, account_rk long, currency_rk long, balance_out double")
    chart = spark.createDataFrame([("А", 30114), ("А", 30111)], "chapter string, ledger_account int")
    return accounts, postings, rates, balances, chart


def test_hand_computed_marts_and_report(spark):
    accounts, postings, rates, balances, chart = _hand_case(spark)
    lo, hi = D(2018, 1, 1), D(2018, 1, 31)
    seed = L.opening_balance(balances, rates, D(2017, 12, 31))
    turn = L.account_turnover(postings, accounts, rates, lo, hi)
    daily = L.account_balance(accounts, turn, seed, lo, hi)
    b = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in daily.collect()}
    assert b[(D(2018, 1, 1), 1)] == (Decimal("110"), Decimal("5600"))
    assert b[(D(2018, 1, 2), 1)] == (Decimal("106"), Decimal("5596"))  # rate only on its start day
    assert b[(D(2018, 1, 31), 1)] == (Decimal("106"), Decimal("5596"))
    assert b[(D(2018, 1, 31), 2)][0] == Decimal("1360")
    rep = {r.ledger_account: r for r in L.trial_balance(
        accounts, chart, seed.unionByName(daily), turn, ["2018-02-01"]).collect()}
    a1, a2 = rep["30114"], rep["30111"]
    assert (a1.balance_in_val, a1.turn_deb_val, a1.turn_cre_val, a1.balance_out_val) == \
        (Decimal("5000"), Decimal("600"), Decimal("4"), Decimal("5596"))
    assert a1.balance_in_rub == 0
    assert (a2.balance_in_rub, a2.turn_deb_rub, a2.turn_cre_rub, a2.balance_out_rub) == \
        (Decimal("1000"), Decimal("240"), Decimal("600"), Decimal("1360"))


def test_unknown_side_and_gap(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 1), 1, "30114000", "А", 1, "810"),
        (D(2018, 1, 3), D(2018, 1, 3), 1, "30114000", "А", 1, "810"),
        (D(2017, 1, 1), D(2050, 1, 1), 2, "30114000", "A", 1, "810")], ACC)  # Latin A
    turn = spark.createDataFrame(
        [(D(2018, 1, d), a, Decimal(0), Decimal(0), Decimal(10), Decimal(10))
         for d in (1, 2, 3) for a in (1, 2)],
        "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    seed = spark.createDataFrame([(1, Decimal(100), Decimal(100)), (2, Decimal(100), Decimal(100))],
                                 "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    got = {(r.on_date.day, r.account_rk): r.balance_out for r in
           L.account_balance(accounts, turn, seed, D(2018, 1, 1), D(2018, 1, 3)).collect()}
    assert got[(1, 1)] == 110 and (2, 1) not in got and got[(3, 1)] == 10
    assert got[(1, 2)] == 0
    passive = {(r.on_date.day, r.account_rk): r.balance_out for r in L.account_balance(
        accounts, turn, seed, D(2018, 1, 1), D(2018, 1, 3), "passive").collect()}
    assert passive[(1, 2)] == 90


def test_parsing_rules(spark):
    df = spark.createDataFrame([("31.12.2017", "1 234,50"), ("2018-01-05", "036"),
                                ("2999-12-31", " 12.5 "), ("31.02.2018", "")], "d string, n string")
    rows = df.select(parse_date_text("d").alias("d"), parse_number("n", "decimal(23,8)").alias("n")).collect()
    assert [r.d for r in rows] == [D(2017, 12, 31), D(2018, 1, 5), D(2999, 12, 31), None]
    assert [r.n for r in rows] == [Decimal("1234.5"), Decimal("36"), Decimal("12.5"), None]


def test_report_period_mid_month():
    assert report_period("2018-02-15") == (D(2018, 1, 1), D(2018, 2, 14))
    assert report_period("2018-01-01") == (D(2017, 12, 1), D(2017, 12, 31))


def test_open_version_wins_dedup(spark):
    df = spark.createDataFrame([(1, D(2023, 1, 1), D(2023, 6, 30), "a"),
                                (1, D(2023, 1, 1), D(2999, 12, 31), "b"),
                                (1, D(2023, 1, 1), None, "c"), (1, D(2023, 1, 1), None, "c")],
                               "client_rk long, effective_from_date date, effective_to_date date, x string")
    out = q.dedup_latest_version(df, ["client_rk", "effective_from_date"], "effective_to_date")
    assert [tuple(r) for r in out.collect()] == [(1, D(2023, 1, 1), None, "c")]


def test_chain_breaks_null_and_gap(spark):
    df = spark.createDataFrame([(1, D(2023, 1, d), Decimal(i) if i is not None else None, Decimal(o))
                                for d, i, o in ((1, 0, 10), (5, 12, 20), (6, None, 30), (7, 30, 40))],
                               "account_rk long, effective_date date, account_in_sum decimal(23,8), account_out_sum decimal(23,8)")
    br = q.continuity_breaks(df).collect()
    assert [(r.effective_date.day, r.difference) for r in br] == [(5, Decimal(2))]
    fix = {r.effective_date.day: r.account_in_sum for r in q.repair_openings(df).collect()}
    assert fix[5] == 10 and fix[6] is None
    cc = q.closing_corrections(df).collect()
    assert [(r.effective_date.day, r.corrected_out_sum) for r in cc] == [(1, Decimal(12))]


def test_missing_dates_ignores_null(spark):
    facts = spark.createDataFrame([(D(2023, 1, 1),), (None,)], "effective_from_date date")
    spine = date_spine(spark, "2023-01-01", "2023-01-03", "day")
    got = sorted(r.day for r in missing_dates(spine, facts, "effective_from_date").collect())
    assert got == [D(2023, 1, 2), D(2023, 1, 3)]


def test_lookup_doubles_versions_and_defaults(spark):
    acc = spark.createDataFrame([(1, "840"), (2, "999"), (3, None)], "account_rk long, currency_cd string")
    dic = spark.createDataFrame([("840", "USD"), ("840", "USD2")], "currency_cd string, currency_name string")
    got = sorted((r.account_rk, r.currency_name) for r in
                 lookup_with_default(acc, dic, "currency_cd", "currency_name").collect())
    assert got == [(1, "USD"), (1, "USD2"), (2, "-1"), (3, "-1")]


def test_diff_is_null_safe(spark):
    a = spark.createDataFrame([(1, None), (2, None), (3, Decimal(1))], "k long, v decimal(23,8)")
    b = spark.createDataFrame([(1, Decimal(5)), (2, None), (4, Decimal(1))], "k long, v decimal(23,8)")
    got = sorted((r.k, r.in_original, r.in_modified) for r in q.diff_tables(a, b, ["k"], {"v": "v"}).collect())
    assert got == [(1, True, True), (3, True, False), (4, False, True)]
