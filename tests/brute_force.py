"""Plain-Python versions of the ledger marts, computed row by row and day by day, used to
check the Spark plans."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

Q8 = Decimal("0.00000001")
ACTIVE, PASSIVE = "А", "П"


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(repr(float(x))).quantize(Q8, ROUND_HALF_UP)


def rnd(x: Decimal) -> Decimal:
    return x.quantize(Q8, ROUND_HALF_UP)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_date(s):
    if s is None or not s.strip():
        return None
    s = s.strip()
    for fmt in ("%Y-%m-%d", "%d.%m.%Y", "%d-%m-%Y", "%d/%m/%Y"):
        try:
            d = dt.datetime.strptime(s, fmt).date()
        except ValueError:
            continue
        if fmt == "%Y-%m-%d" and len(s) != 10:
            continue
        return d
    return None


def parse_num(s, kind):
    if s is None:
        return None
    t = "".join(ch for ch in s if not ch.isspace()).replace(",", ".")
    if not t:
        return None
    try:
        return int(t) if kind == "int" else float(t)
    except ValueError:
        return None


def opening_balances(folder):
    last = {}
    for r in table(folder, "ft_balance_f"):
        d, a = parse_date(r["on_date"]), parse_num(r["account_rk"], "int")
        last[(d, a)] = (parse_num(r["currency_rk"], "int"), parse_num(r["balance_out"], "float"))
    return last


def rates(folder):
    return {(r["currency_rk"], r["data_actual_date"]): r["reduced_cource"]
            for r in table(folder, "md_exchange_rate_d")}


def rate_dec(x):
    return Decimal(1) if x is None else Decimal(repr(float(x))).quantize(Q8, ROUND_HALF_UP)


def seed(folder, day):
    rt = rates(folder)
    out = {}
    for (d, a), (cur, bal) in opening_balances(folder).items():
        if d != day:
            continue
        b = dec(bal)
        out[a] = (b, None if b is None else rnd(b * rate_dec(rt.get((cur, day)))))
    return out


def versions(folder):
    by = defaultdict(list)
    for r in table(folder, "md_account_d"):
        by[r["account_rk"]].append(r)
    return by


def valid_version(vs, day):
    ok = [v for v in vs if v["data_actual_date"] <= day <= v["data_actual_end_date"]]
    return max(ok, key=lambda v: v["data_actual_date"]) if ok else None


def turnover(folder, lo, hi):
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for p in table(folder, "ft_posting_f"):
        d = p["oper_date"]
        if not lo <= d <= hi:
            continue
        sums[(d, p["credit_account_rk"])][0] += dec(p["credit_amount"]) or Decimal(0)
        sums[(d, p["debet_account_rk"])][1] += dec(p["debet_amount"]) or Decimal(0)
    vers, rt = versions(folder), rates(folder)
    out = {}
    for (d, a), (c, db) in sums.items():
        v = valid_version(vers.get(a, []), d)
        r = rate_dec(rt.get((v["currency_rk"], d)) if v else None)
        out[(d, a)] = (c, rnd(c * r), db, rnd(db * r))
    return out


def daily_balances(folder, lo, hi, unknown_side="zero"):
    s = seed(folder, lo - dt.timedelta(days=1))
    t = turnover(folder, lo, hi)
    vers = versions(folder)
    out, prev = {}, {}
    day = lo
    while day <= hi:
        cur = {}
        for a, vs in vers.items():
            v = valid_version(vs, day)
            if v is None:
                continue
            if day == lo:
                p = s.get(a, (None, None))
                p = (p[0] or Decimal(0), p[1] or Decimal(0))
            else:
                p = prev.get(a, (Decimal(0), Decimal(0)))
            c, cr, db, dbr = t.get((day, a), (0, 0, 0, 0))
            side = v["char_type"]
            if side == ACTIVE:
                b = (p[0] + db - c, p[1] + dbr - cr)
            elif side == PASSIVE or unknown_side == "passive":
                b = (p[0] - db + c, p[1] - dbr + cr)
            else:
                b = (Decimal(0), Decimal(0))
            cur[a] = b
            out[(day, a)] = b
        prev = cur
        day += dt.timedelta(days=1)
    return out


def trial_balance(folder, lo, hi):
    """By chapter, ledger account and side: opening, debit, credit and closing in roubles, of rouble
    accounts and then of the others."""
    bal = daily_balances(folder, lo, hi)
    opening = seed(folder, lo - dt.timedelta(days=1))
    turn = turnover(folder, lo, hi)
    chart = {}
    for r in table(folder, "md_ledger_account_s"):
        chart.setdefault(r["ledger_account"], set()).add(r["chapter"])
    variants = set()
    for r in table(folder, "md_account_d"):
        if r["data_actual_date"] <= hi and r["data_actual_end_date"] >= lo:
            prefix = r["account_number"][:5]
            key = int(prefix) if prefix.isdigit() else None
            for ch in chart.get(key, {None}):
                variants.add((r["account_rk"], prefix, r["char_type"], r["currency_code"],
                              1 if r["currency_code"] in ("810", "643") else 0, ch))
    z = Decimal(0)
    agg = {}
    for acc, led, side, _, is_rub, ch in variants:
        vin = (opening.get(acc, (None, None))[1]) or z
        vout = bal.get((hi, acc), (z, z))[1]
        deb = sum((v[3] for (day, a), v in turn.items() if a == acc), z)
        cre = sum((v[1] for (day, a), v in turn.items() if a == acc), z)
        g = agg.setdefault((ch, led, side), [z] * 8)
        off = 0 if is_rub else 4
        for i, x in enumerate((vin, deb, cre, vout)):
            g[off + i] += x
    return agg
