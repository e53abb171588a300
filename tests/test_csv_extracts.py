"""CSV extracts: columns bind by each file's header, and values load by the table's types."""

import datetime as dt

import pytest

from bankmart.plans import loading as ld

RATE = "data_actual_date;data_actual_end_date;currency_rk;reduced_cource;code_iso_num"


def test_last_line_of_a_key_wins_and_bad_values_keep_the_table(spark, store_root, tmp_path):
    store, log = ld.new_store(spark, store_root)
    good, bad = tmp_path / "1.csv", tmp_path / "2.csv"
    good.write_text(f"{RATE}\n01.01.2018;;1;57,5;036\n01.01.2018;;1;58,25;036\n")
    bad.write_text(f"{RATE}\n2018-01-01;;1;12x;036\n")
    ld.load_ledger_files(store, log, {"md_exchange_rate_d": [str(good), f"{tmp_path}/missing.csv"]})
    expected = [(dt.date(2018, 1, 1), None, 1, 58.25, "036")]
    assert [tuple(r) for r in store.read("md_exchange_rate_d").collect()] == expected
    with pytest.raises(ld.LoadError, match="12x"):
        ld.load_ledger_files(store, log, {"md_exchange_rate_d": [str(bad)]})
    assert [tuple(r) for r in store.read("md_exchange_rate_d").collect()] == expected
    assert {r.status for r in log.runs().collect()} >= {"COMPLETED", "SKIPPED", "FAILED"}


def test_quoted_line_breaks_load_and_the_last_record_wins(spark, store_root, tmp_path):
    """Names are made up to hold what parts fields and records."""
    store, log = ld.new_store(spark, store_root)
    names = ['first\nline', 'two\n\nbreaks; "quoted"', "last\r\nof its key", " blanks "]
    quoted = ['"' + x.replace('"', '""') + '"' for x in names]
    lines = ["PRODUCT_RK;PRODUCT_NAME;EFFECTIVE_FROM_DATE;EFFECTIVE_TO_DATE", f"1;{quoted[0]};01.01.2023;",
             f"2;{quoted[1]};2023-01-01;31.12.2999", f"1;{quoted[2]};01.01.2023;02.01.2023", f"3;{quoted[3]};01.01.2023;"]
    (tmp_path / "products.csv").write_bytes(("\n".join(lines) + "\n").encode())
    profile = ld.load_loan_files(store, log, {"product": [f"{tmp_path}/products.csv"]}).where("column_name = 'effective_to_date'").first()
    day = dt.date(2023, 1, 1)
    assert sorted(map(tuple, store.read("product").collect())) == [
        (1, names[2], day, dt.date(2023, 1, 2)), (2, names[1], day, dt.date(2999, 12, 31)), (3, names[3], day, None)]
    assert (profile.n_rows, profile.n_filled) == (3, 2)
