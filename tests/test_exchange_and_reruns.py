"""Exported files, imports that refuse a file, and reruns of one day."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bankmart import schemas as S
from bankmart.plans import loading as ld, marts
from bankmart.plans.ledger import ledger_sources


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _report(spark, months):
    """Made-up report rows: two per month."""
    rows = [(dt.date(2018, m, 1), dt.date(2018, m, 28), str(a), "А", Decimal(a)) for m in months for a in (10101, 10102)]
    return spark.createDataFrame(rows, "from_date date, to_date date, ledger_account string, characteristic string, balance_out_total decimal(23,8)")


def test_a_rerun_computes_only_accounts_whose_turnover_changed(spark, store_root, data_dir):
    store, log = ld.new_store(spark, store_root)
    s, day, end = ledger_sources(spark, f"{data_dir}/sf0.001"), dt.date(2018, 1, 15), dt.date(2018, 1, 31)
    everything = s.postings
    one = everything.where(F.col("oper_date") == F.lit(day)).select("debet_account_rk").first()[0]
    s.postings = everything.where(~((F.col("oper_date") == F.lit(day)) & (F.col("debet_account_rk") == one)))
    marts.backfill_marts_in(store, log, s, "2018-01-01", end)
    # A mark on a balance that the rerun must carry over as stored.
    touched = {r[0] for r in everything.where(F.col("oper_date") == F.lit(day)).where(F.col("debet_account_rk") == one)
               .selectExpr("explode(array(debet_account_rk, credit_account_rk))").collect()}
    later = store.read(marts.BALANCE).where(F.col("on_date") == F.lit(end))
    other = later.where(~F.col("account_rk").isin(touched)).first()["account_rk"]
    marked = later.withColumn("balance_out", F.when(F.col("account_rk") == other, F.lit(Decimal("-77"))).otherwise(F.col("balance_out")))
    store.replace_slices(marts.BALANCE, marked, [end])
    s.postings = everything
    got = marts.rerun_day_in(store, log, s, day)
    fresh, fresh_log = ld.new_store(spark)
    full = marts.backfill_marts_in(fresh, fresh_log, s, "2018-01-01", end)
    assert [(r.account_rk, r.on_date, r.balance_out) for r in got.exceptAll(full).collect()] == [(other, end, Decimal("-77"))]
    assert got.count() == full.count()
