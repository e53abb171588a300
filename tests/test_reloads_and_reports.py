"""Full reloads, the loan-holiday mart and published reports against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from bankmart.plans import ledger, loading, loans

KEYS = {"deal_info": ("deal_rk", "effective_from_date"), "product": ("product_rk", "effective_from_date")}
HOLIDAY = ("loan_holiday_type_cd", "loan_holiday_start_date", "loan_holiday_finish_date",
           "loan_holiday_fact_finish_date", "loan_holiday_finish_flg", "loan_holiday_last_possible_date")


def last_rows(folder, name):
    """The last row of each key, blank text as None and open end dates filled."""
    rows = {}
    for r in bf.table(folder, name):
        r = {c: None if isinstance(v, str) and not v.strip(" ") else v for c, v in r.items()}
        rows[tuple(r[k] for k in KEYS[name])] = r | {
            "effective_to_date": r["effective_to_date"] or dt.date(2099, 12, 31)}
    return list(rows.values())


def holiday_mart(folder):
    """Every deal row with each holiday and each product version that starts on its day."""
    holidays, products = defaultdict(list), defaultdict(list)
    for r in bf.table(folder, "loan_holiday"):
        holidays[r["deal_rk"], r["effective_from_date"]].append(r)
    for r in last_rows(folder, "product"):
        products[r["product_rk"], r["effective_from_date"]].append(r)
    for d in last_rows(folder, "deal_info"):
        start = d["effective_from_date"]
        own = lambda rows, key: (rows.get((key, start)) if None not in (key, start) else None) or [{}]
        for h in own(holidays, d["deal_rk"]):
            for p in own(products, d["product_rk"]):
                yield (d | {c: h.get(c) for c in HOLIDAY}
                       | {"product_name": p.get("product_name"), "deal_number": d["deal_num"]})


def same_rows(df, expected):
    return Counter(tuple(r) for r in df.collect()) == Counter(tuple(r[c] for c in df.columns) for r in expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reloads_keep_the_last_row_of_each_key(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    for name in KEYS:
        spec = {"deal_info": loans.S.DEAL_INFO, "product": loans.S.PRODUCT}[name]
        assert same_rows(loans.reloaded(spark, d, spec), last_rows(d, name))
    usable = all(None not in (r["deal_rk"], r["effective_from_date"]) for r in last_rows(d, "deal_info"))
    if usable:
        assert same_rows(loading.reload_deals(spark, d), last_rows(d, "deal_info"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holiday_mart_repeats_a_deal_for_each_match(spark, data_dir, folder):
    d = f"{data_dir}/{folder}"
    expected = list(holiday_mart(d))
    assert same_rows(loans.loan_holiday_mart(spark, d), expected)
    starts = {r["effective_from_date"] for r in expected}
    year = {dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(365)}
    assert {r.missing_date for r in loans.missing_mart_dates(spark, d).collect()} == year - starts
    profile = loans.loan_mart_profile(spark, d).first()
    assert (profile.n_rows, profile.n_with_holiday, profile.n_without_product) == (
        len(expected), sum(r["loan_holiday_type_cd"] is not None for r in expected),
        sum(r["product_name"] is None for r in expected))
