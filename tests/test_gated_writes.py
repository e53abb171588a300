"""What is written is checked on the way, and jobs leave their reports behind."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.plans import clients, loading as ld, loans, references
from bankmart.sources.store import TableStore

SPEC = S.TableSpec("t", (("k", "long"), ("day", "date"), ("a", "string")), ("k", "day"), ("a",))
DAY = dt.date(2023, 1, 1)


@pytest.mark.parametrize("partition_by", [(), ("day",)])
def test_findings_are_counted_while_writing(spark, store_root, partition_by):
    store = TableStore(spark, store_root)
    store.declare(S.TableSpec("t", SPEC.columns, SPEC.key, SPEC.not_null, partition_by=partition_by))
    fresh = lambda rows: spark.createDataFrame(rows, "k long, day date, a string")
    good = {"n_rows": 2, "n_duplicate_keys": 0, "n_duplicate_rows": 0, "n_null_key_rows": 0, "null_a": 0, "ok": True}
    assert store.offer("t", fresh([(1, DAY, "x"), (2, DAY, "y")])) == good
    bad = [(1, DAY, "x")] * 3 + [(2, DAY, None)] * 2 + [(None, DAY, "x")] * 4 + [(3, DAY, "x")]
    assert store.offer("t", fresh(bad)) == {
        "n_rows": 10, "n_duplicate_keys": 2, "n_duplicate_rows": 3, "n_null_key_rows": 4, "null_a": 2, "ok": False}
    assert store.read("t").count() == 2
    assert store.offer("t", fresh([])) == good | {"n_rows": 0} and store.read("t").count() == 0


def test_sources_with_repeated_keys_are_refused(spark, data_dir, store_root):
    folder = f"{data_dir}/odd"
    report = {r.table_name: r.asDict() for r in clients.check_table_constraints(spark, folder, store_root).collect()}
    store = TableStore(spark, store_root)
    for name, key in clients.SOURCE_KEYS.items():
        rows = spark.read.parquet(f"{folder}/{name}.parquet").select(*key).toPandas()
        whole = rows.dropna()
        repeated = whole.value_counts()
        repeated = repeated[repeated > 1]
        expected = (len(rows), len(repeated), int((repeated - 1).sum()), len(rows) - len(whole))
        found = report[name]
        assert tuple(found[c] for c in ("n_rows", "n_duplicate_keys", "n_duplicate_rows", "n_null_key_rows")) == expected, name
        assert found["ok"] == store.exists(name) == (not any(expected[1:])), name
    assert {r["ok"] for r in report.values()} == {True, False}


def test_balances_are_repaired_in_place_and_corrections_kept(spark, store_root):
    store, log = ld.new_store(spark, store_root)
    days = [DAY + dt.timedelta(k) for k in range(3)]
    rows = [(1, days[0], 0, 5), (1, days[0], 0, 5), (1, days[1], 7, 8), (1, days[2], 8, 9), (2, days[0], 1, 1), (2, days[2], None, 3)]
    loans.balances_in(store, spark.createDataFrame(rows, "account_rk long, effective_date date, account_in_sum int, account_out_sum int"))
    accounts = spark.createDataFrame([(1, "RUB", 1)], "account_rk long, currency_cd string, department_rk long")
    names = spark.createDataFrame([("RUB", "rouble")], "currency_cd string, currency_name string")
    found = loans.repair_balance_mart_in(store, log, accounts, names)
    assert found == {"before": {"n_breaks": 1, "n_accounts": 1}, "after": {"n_breaks": 0, "n_accounts": 0}}
    whole = lambda name: sorted(tuple(None if x is None else x if isinstance(x, dt.date) else int(x) for x in r) for r in store.read(name).collect())
    assert whole("opening_corrections") == [(1, days[1], 7, 5, 8)]
    assert whole("closing_corrections") == [(1, days[0], 0, 5, 7)]
    assert store.read("account_balance").count() == 6 and (1, days[1], 5, 8) in whole("account_balance")


def test_rebuilt_mart_leaves_its_coverage(spark, data_dir, store_root):
    mart = loans.restore_loan_holiday_mart(spark, f"{data_dir}/sf0.001", store_root)
    store = TableStore(spark, store_root)
    profile = {r.moment: r.n_rows for r in store.read("loan_holiday_info_profile").collect()}
    assert profile == {"before": 0, "after": mart.count()}
    assert {tuple(r) for r in store.read("loan_holiday_info_sources").groupBy("moment").count().collect()} == {("before", 3), ("after", 3)}
    missing = {r[0] for r in store.read("loan_holiday_info_missing_days").collect()}
    starts = {r[0] for r in store.read("loan_holiday_info").select("effective_from_date").collect()}
    assert missing == {dt.date(2023, 1, 1) + dt.timedelta(k) for k in range(365)} - starts


def test_duplicate_clients_are_listed_before_they_go(spark, data_dir, store_root):
    clients.clean_client_versions(spark, f"{data_dir}/odd", store_root)
    listed = TableStore(spark, store_root).read("client_duplicate_keys")
    assert listed.count() > 0 and set(map(tuple, listed.collect())) == set(map(tuple, clients.duplicate_client_keys(spark, f"{data_dir}/odd").collect()))


def test_account_prefixes_compare_as_whole_numbers(spark, tmp_path):
    empty = {"ft_posting_f": "credit_account_rk long, debet_account_rk long", "ft_balance_f": "account_rk string",
             "deal_info": "deal_rk long, product_rk long", "product": "product_rk long", "loan_holiday": "deal_rk long",
             "account_balance": "account_rk long", "rd_account": "account_rk long, currency_cd string", "dict_currency": "currency_cd string"}
    for name, columns in empty.items():
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    numbers = ["01020810", "01021810", "x", "01021643"]
    spark.createDataFrame(list(enumerate(numbers)), "account_rk long, account_number string").write.parquet(f"{tmp_path}/md_account_d.parquet")
    spark.createDataFrame([(1020,)], "ledger_account int").write.parquet(f"{tmp_path}/md_ledger_account_s.parquet")
    found = references.missing_references(spark, str(tmp_path)).select("missing_key", F.col("n_rows").cast("int"))
    assert set(map(tuple, found.collect())) == {("01021", 2), ("x", 1)}
