"""The loan register against plain Python that looks each deal up by itself."""

import datetime as dt

import pytest

import brute_force as bf
from bankmart.plans.loans import loan_register

DAY, OPEN = dt.date(2023, 12, 31), dt.date(2099, 12, 31)


def current(rows, key):
    """The last valid version to start, by key."""
    found = {}
    for r in sorted(rows, key=lambda r: r["effective_from_date"]):
        if r["effective_from_date"] <= DAY <= (r["effective_to_date"] or OPEN):
            found[r[key]] = r
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_register(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    last = lambda table, key: {(r[key], r["effective_from_date"]): r for r in bf.table(folder, table)}.values()
    deals, products = current(last("deal_info", "deal_rk"), "deal_rk"), current(last("product", "product_rk"), "product_rk")
    clients = {}
    for r in bf.table(folder, "client"):
        rank = (-(r["effective_to_date"] or dt.date.max).toordinal(), *[(v is None, v) for k, v in r.items() if k != "effective_to_date"])
        key = (r["client_rk"], r["effective_from_date"])
        clients[key] = min(clients.get(key, (rank, r)), (rank, r), key=lambda x: x[0])
    clients = current([r for _, r in clients.values()], "client_rk")
    balances = {}
    for r in sorted(bf.table(folder, "account_balance"), key=lambda r: r["effective_date"]):
        if r["effective_date"] <= DAY:
            balances[r["account_rk"]] = (r["effective_date"], r["account_out_sum"])
    running = {(r["deal_rk"], r["effective_from_date"]) for r in bf.table(folder, "loan_holiday")
               if r["loan_holiday_start_date"] and r["loan_holiday_start_date"] <= DAY
               <= (r["loan_holiday_fact_finish_date"] or r["loan_holiday_finish_date"] or dt.date.min)}
    expected = {}
    for k, d in deals.items():
        product, client = products.get(d["product_rk"], {}), clients.get(d["client_rk"], {})
        expected[k] = ((d["deal_num"] or "").strip() and d["deal_num"] or None, d["deal_sum"], d["deal_start_date"], d["department_rk"], d["product_rk"],
                       product.get("product_name"), d["client_rk"], client.get("client_id"), client.get("black_list_flag"), d["account_rk"],
                       *balances.get(d["account_rk"], (None, None)), (k, d["effective_from_date"]) in running)
    got = [tuple(r) for r in loan_register(spark, folder).collect()]
    assert {r[0]: r[1:] for r in got} == expected and len(got) == len(expected) > 0
