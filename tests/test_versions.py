"""Lookups in versioned dimensions against plain Python, day by day, on made-up versions."""

import datetime as dt
import random

from bankmart.operators.temporal import point_in_time_lookup, without_overlaps
from bankmart.plans import clients
from bankmart.sources.store import TableStore

DAY = dt.date(2018, 1, 1)
VERSIONS = "account_rk long, data_actual_date date, data_actual_end_date date, char_type string"


def made_up_versions():
    numbers, rows = random.Random(6), []
    for account in range(60):
        for start in numbers.sample(range(40), numbers.randrange(1, 7)):
            rows.append((account, DAY + dt.timedelta(start), DAY + dt.timedelta(start + numbers.randrange(-2, 15)), numbers.choice("AB")))
    return rows + [(90, DAY, dt.date(9999, 12, 30), None)]


def valid(rows, account, day):
    found = sorted((r[1], r[3]) for r in rows if r[0] == account and r[1] <= day <= r[2])
    return (*(found[-1] if found else (None, None)), len(found))


def test_lookup_takes_the_valid_version_that_started_last(spark):
    rows = made_up_versions()
    days = [(a, DAY + dt.timedelta(k), a * k) for a in (*range(61), 90) for k in range(-1, 60, 2)]
    found = point_in_time_lookup(spark.createDataFrame(days, "account_rk long, on_date date, n long"), spark.createDataFrame(rows, VERSIONS),
                                 "account_rk", "on_date", ["char_type"], count_as="n_valid", carry=["n"]).collect()
    assert sorted((r.account_rk, r.on_date, r.n) for r in found) == sorted(days)
    for r in found:
        assert (r.data_actual_date, r.char_type, r.n_valid) == valid(rows, r.account_rk, r.on_date), r


def test_cleaned_versions_say_the_same_for_every_day(spark):
    rows = made_up_versions()
    frame = spark.createDataFrame(rows, VERSIONS)
    once = without_overlaps(frame.union(frame.limit(5)), "account_rk", ["char_type"])
    cleaned = [(r.account_rk, r.data_actual_date, r.data_actual_end_date, r.char_type) for r in once.collect()]
    for account in (*range(60), 90):
        own = sorted(r for r in cleaned if r[0] == account)
        assert all(a[2] < b[1] and (a[3] != b[3] or b[1] - a[2] > dt.timedelta(1)) for a, b in zip(own, own[1:]))
        for k in range(-1, 60):
            day = DAY + dt.timedelta(k)
            before, after = valid(rows, account, day), valid(cleaned, account, day)
            assert (before[1], before[2] > 0) == (after[1], after[2] > 0)
    again = without_overlaps(once, "account_rk", ["char_type"]).select(*once.columns)
    assert set(map(tuple, again.collect())) == set(map(tuple, once.collect()))


def test_account_dimension_is_replaced(spark, data_dir, store_root):
    cleaned = clients.clean_account_versions(spark, f"{data_dir}/odd", store_root)
    store = TableStore(spark, store_root)
    assert store.read("md_account_d_overlaps").count() > 0 and cleaned.count() > 0
    assert cleaned.columns[:2] == ["data_actual_date", "data_actual_end_date"]


def test_upsert_leaves_files_of_other_partitions_alone(spark, store_root):
    from bankmart import schemas as S
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("t", (("day", "date"), ("k", "long"), ("a", "string")), ("day", "k"), partition_by=("day",)))
    fresh = lambda rows: spark.createDataFrame([(DAY + dt.timedelta(d), *r) for d, *r in rows], "day date, k long, a string")
    store.upsert("t", fresh([(0, 1, "x"), (0, 2, "y"), (1, 1, "z")]), ["day", "k"])
    files = lambda day: {r[0] for r in store.read("t").where(f"day = '{day}'").selectExpr("_metadata.file_path").collect()}
    second = DAY + dt.timedelta(1)
    kept, before = files(second), files(DAY)
    assert store.upsert("t", fresh([(0, 2, "new"), (2, 5, "more")]), ["day", "k"]) == 4
    assert files(second) == kept and files(DAY).isdisjoint(before)
    assert {tuple(r)[1:] for r in store.read("t").collect()} == {(1, "x"), (2, "new"), (1, "z"), (5, "more")}
