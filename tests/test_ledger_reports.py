"""Ledger reports against plain Python that goes through postings and balances one by one."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

import brute_force as bf
from bankmart.plans import ledger_reports as reports

LO, HI = dt.date(2018, 1, 1), dt.date(2018, 3, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def by_account(folder):
    out = defaultdict(dict)
    for (day, account), balance in bf.daily_balances(folder, LO, HI).items():
        out[account][day] = balance
    return out


def test_correspondence(spark, folder):
    versions, rates = bf.versions(folder), bf.rates(folder)
    expected = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for p in bf.table(folder, "ft_posting_f"):
        day = p["oper_date"]
        if LO <= day <= HI:
            v = {side: bf.valid_version(versions.get(p[f"{side}_account_rk"], []), day) for side in ("debet", "credit")}
            row = expected[(day.replace(day=1), *(x and x["account_number"][:5] for x in v.values()))]
            row[0] += 1
            for k, (side, x) in enumerate(v.items(), 1):
                rate = bf.rate_dec(rates.get((x["currency_rk"], day)) if x else None)
                row[k] += bf.rnd((bf.dec(p[f"{side}_amount"]) or Decimal(0)) * rate)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.ledger_correspondence(spark, folder).collect()}
    assert got == {k: (n, d, c, d - c) for k, (n, d, c) in expected.items()}


def test_balance_sheet(spark, folder, by_account):
    versions, chart, expected = bf.versions(folder), defaultdict(list), defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for r in bf.table(folder, "md_ledger_account_s"):
        chart[r["ledger_account"]].append(r)
    for account, days in by_account.items():
        for day in (d for d in reports.MONTH_ENDS if d in days):
            v = bf.valid_version(versions[account], day)
            ledger = v["account_number"][:5]
            valid = [r for r in chart[int(ledger) if ledger.isdigit() else None]
                     if r["start_date"] <= day and (r["end_date"] is None or day <= r["end_date"])]
            place = max(valid, key=lambda r: r["start_date"]) if valid else defaultdict(lambda: None)
            group = (place["section_number"], place["ledger1_account"], ledger)
            for k, level in enumerate(("total", "section", "ledger1", "ledger")):
                row = expected[(day, level, *group[:k], *[None] * (3 - k))]
                row[0] += 1
                if v["char_type"] in (bf.ACTIVE, bf.PASSIVE):
                    row[1 + (v["char_type"] == bf.PASSIVE)] += days[day][1]
    got = [tuple(r) for r in reports.balance_sheet(spark, folder).collect()]
    assert {r[:5]: r[5:] for r in got} == {k: (n, a, p, a - p) for k, (n, a, p) in expected.items()} and len(got) == len(expected)


def test_revaluation(spark, folder, by_account):
    versions, rates, expected = bf.versions(folder), bf.rates(folder), {}
    for account, days in by_account.items():
        for day in (d for d in reports.MONTH_ENDS if d in days):
            v, (balance, carried) = bf.valid_version(versions[account], day), days[day]
            if v["currency_code"] in ("810", "643"):
                continue
            dated = max(((d, r) for (c, d), r in rates.items() if c == v["currency_rk"] and d <= day and r is not None), default=None)
            row = (v["currency_rk"], balance, carried, *[None] * 5)
            if dated:
                value = bf.rnd(balance * bf.rate_dec(dated[1]))
                gain = {bf.ACTIVE: 1, bf.PASSIVE: -1}.get(v["char_type"], 0) * (value - carried)
                row = (*row[:3], dated[0], bf.rate_dec(dated[1]), value, value - carried, gain)
            expected[day, account] = row
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.currency_revaluation(spark, folder).collect()}
    assert got == expected and expected


def test_wrong_side(spark, folder, by_account):
    versions, expected = bf.versions(folder), {}
    for account, days in by_account.items():
        run = []
        for day in (LO + dt.timedelta(k) for k in range((HI - LO).days + 2)):
            if day in days and days[day][0] < 0:
                run.append(day)
            elif run:
                worst, v = min(run, key=lambda d: (days[d][0], d)), bf.valid_version(versions[account], run[0])
                expected[account, run[0]] = (run[-1], len(run), v["account_number"][:5], v["char_type"], worst, *days[worst], run[-1] == HI)
                run = []
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.wrong_side_balances(spark, folder).collect()}
    assert got == expected and expected
