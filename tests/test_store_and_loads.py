"""Table store writes, loads and run log."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.operators import quality as q
from bankmart.plans import loading as ld
from bankmart.plans import marts
from bankmart.sources.files import SharedFiles
from bankmart.sources.runlog import RunLog
from bankmart.sources.store import ConstraintViolation, TableStore


def test_upsert_overwrites_supplied_columns_with_nulls(spark, store_root):
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("t", (("k", "long"), ("a", "string"), ("b", "string")), ("k",)))
    store.replace("t", spark.createDataFrame([(1, "a", "b")], "k long, a string, b string"))
    store.upsert("t", spark.createDataFrame([(1, None), (2, "x")], "k long, a string"), ["k"])
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, None, "b"), (2, "x", None)]


def test_replace_slices_clears_emptied_slice_and_keeps_others(spark, store_root):
    store = TableStore(spark, store_root)
    spec = S.TableSpec("p", (("on_date", "date"), ("k", "long")), ("on_date", "k"),
                       partition_by=("on_date",))
    store.declare(spec)
    d1, d2, d3 = dt.date(2018, 1, 1), dt.date(2018, 1, 2), dt.date(2018, 1, 3)
    rows = spark.createDataFrame([(d1, 1), (d2, 2), (d3, 3)], "on_date date, k long")
    store.replace_slices("p", rows, [d1, d2, d3])
    for _ in range(2):  # idempotent rerun
        store.replace_slices("p", spark.createDataFrame([], "on_date date, k long"), [d2])
        assert sorted(tuple(r) for r in store.read("p").collect()) == [(d1, 1), (d3, 3)]


def test_failed_check_keeps_old_contents(spark, store_root):
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("t", (("k", "long"), ("a", "string")), ("k",)))
    store.replace("t", spark.createDataFrame([(1, "a")], "k long, a string"))
    with pytest.raises(ConstraintViolation):
        store.replace("t", spark.createDataFrame([(2, "a"), (2, "b")], "k long, a string"))
    assert [tuple(r) for r in store.read("t").collect()] == [(1, "a")]


def test_failed_load_logs_failed_and_keeps_data(spark, store_root, tmp_path):
    store, log = ld.new_store(spark, store_root)
    good = spark.createDataFrame([("31.12.2017", "1", "810", "1 234,50")],
                                 "on_date string, account_rk string, currency_rk string, "
                                 "balance_out string")
    from bankmart.sources.extracts import with_position
    path = str(tmp_path / "good")
    good.write.parquet(path)
    ld.load_opening_balances_into(store, log, with_position(spark.read.parquet(path)))
    bad_path = str(tmp_path / "bad")
    good.withColumn("balance_out", F.lit("12x")).write.parquet(bad_path)
    with pytest.raises(ld.LoadError):
        ld.load_opening_balances_into(store, log, with_position(spark.read.parquet(bad_path)))
    assert [r.balance_out for r in store.read("ft_balance_f").collect()] == [1234.5]
    runs = log.runs().collect()
    assert sorted(r.status for r in runs) == ["COMPLETED", "FAILED"]
    assert [r.rows_processed for r in runs if r.status == "COMPLETED"] == [1]


def test_keep_last_in_stored_order(spark, data_dir, store_root):
    store, log = ld.new_store(spark, store_root)
    out = ld.upsert_deals(spark, f"{data_dir}/odd", store_root)
    raw = spark.read.parquet(f"{data_dir}/odd/deal_info.parquet").toPandas()
    expected = raw.drop_duplicates(["deal_rk", "effective_from_date"], keep="last")
    assert out.count() == len(expected)
    got = {(r.deal_rk, r.effective_from_date): r.deal_sum for r in out.collect()}
    for _, r in expected.iterrows():
        assert got[(r.deal_rk, r.effective_from_date)] == r.deal_sum


def test_backfill_equals_in_memory_and_resume(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    from bankmart.plans import ledger
    full = {tuple(r) for r in marts.backfill_marts(spark, d).collect()}
    seed = ledger.opening_balance(spark, d)
    daily = ledger.account_balance_daily(spark, d)
    assert full == {tuple(r) for r in seed.unionByName(daily).collect()}
    assert {tuple(r) for r in marts.resume_balance_backfill(spark, d).collect()} == full


def test_repair_leaves_no_breaks(spark, data_dir):
    from bankmart.plans import loans
    d = f"{data_dir}/odd"
    repaired = loans.repair_openings(spark, d)
    assert q.continuity_summary(repaired).first().n_breaks == 0
    mart = loans.repair_balance_mart(spark, d)
    assert {tuple(r) for r in mart.collect()} == \
        {tuple(r) for r in loans.balance_turnover_mart(spark, d).collect()}


def test_clean_client_versions_declares_key(spark, data_dir, store_root):
    from bankmart.plans import clients
    store, log = ld.new_store(spark, store_root)
    clients.clean_client_versions_in(store, log,
                                     spark.read.parquet(f"{data_dir}/odd/client.parquet"))
    assert q.duplicate_keys(store.read("client"), clients.CLIENT_KEY).count() == 0
    dup = store.read("client").limit(1)
    with pytest.raises(ConstraintViolation):
        store.replace("client", store.read("client").unionByName(dup))


def test_append_rejects_repeated_keys_also_from_a_new_store(spark, store_root):
    first = TableStore(spark, store_root)
    first.declare(S.TableSpec("t", (("k", "long"), ("a", "string")), ("k",)))
    first.replace("t", spark.createDataFrame([(1, "a")], "k long, a string"))
    later = TableStore(spark, store_root)
    for rows in ([(1, "b")], [(2, "b"), (2, "c")], [(None, "b")]):
        with pytest.raises(ConstraintViolation):
            later.append("t", spark.createDataFrame(rows, "k long, a string"))
    later.append("t", spark.createDataFrame([(2, "b")], "k long, a string"))
    assert sorted(tuple(r) for r in later.read("t").collect()) == [(1, "a"), (2, "b")]


def test_a_first_backfill_writes_its_rows_once(spark, store_root):
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("p", (("on_date", "date"), ("k", "long")), ("on_date", "k"), partition_by=("on_date",)))
    days = [dt.date(2018, 1, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(days[0], 1), (days[1], 1)], "on_date date, k long")
    assert store.replace_slices("p", rows, days) == 2
    assert not SharedFiles(spark).exists(f"{store_root}/_staging")
    with pytest.raises(ConstraintViolation, match="1 keys outside the requested slices"):
        store.replace_slices("p", rows, days[:1])
    with pytest.raises(ConstraintViolation, match="2 repeated keys"):
        store.replace_slices("p", rows.union(rows), days)
    assert sorted(map(tuple, store.read("p").collect())) == [(days[0], 1), (days[1], 1)]
