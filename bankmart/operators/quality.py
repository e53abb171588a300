"""Data-quality operators: duplicate keys, version cleanup, balance-chain audits and repairs,
table profiles, coverage and report comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.money import MONEY


# --- duplicate keys ---------------------------------------------------------------------------

def _key_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_as: str = "n_rows") -> DataFrame:
    """Keys without NULLs that occur more than once, with their row counts."""
    return (df.filter(_key_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(count_as))
            .filter(F.col(count_as) > 1))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key (without NULLs) occurs more than once; a semi join keeps each
    physical row once."""
    return df.join(duplicate_keys(df, keys).select(*keys), list(keys), "left_semi")


def dedup_latest_version(df: DataFrame, keys: Sequence[str], end_col: str) -> DataFrame:
    """One row per key: the greatest ``end_col``, where NULL (an open version) ranks above every
    date; ties are broken by the remaining columns in table order, ascending, NULLs last.

    A grouped ``min_by`` over a total sort key reduces hot keys map-side.
    """
    others = [c for c in df.columns if c not in keys and c != end_col]
    # Sort key, smallest wins: open end first, then later ends, then the other columns.
    rank = F.struct(F.col(end_col).isNotNull().alias("_closed"),
                    F.date_diff(F.lit("9999-12-31").cast("date"), F.col(end_col)).alias("_age"),
                    *[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"_o{i}")
                      for i, c in enumerate(others)])
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*df.columns))


# --- balance chains ---------------------------------------------------------------------------

BALANCE_KEY = ("account_rk", "effective_date")


def _chain(balances: DataFrame) -> DataFrame:
    """Distinct balance rows with the previous closing and next opening of the same account.

    Identical repeated rows count once. One shuffle by account feeds both ``lag`` and ``lead``.
    """
    w = Window.partitionBy("account_rk").orderBy("effective_date")
    return balances.select("account_rk", "effective_date", "account_in_sum",
                           "account_out_sum").distinct().select(
        "*", F.lag("account_out_sum").over(w).alias("prev_out_sum"),
        F.lead("account_in_sum").over(w).alias("next_in_sum"))


def _broken_opening() -> Column:
    return F.coalesce(F.col("account_in_sum") != F.col("prev_out_sum"), F.lit(False))


def _broken_closing() -> Column:
    return F.coalesce(F.col("account_out_sum") != F.col("next_in_sum"), F.lit(False))


def _breaks(chain: DataFrame) -> DataFrame:
    return chain.filter(_broken_opening())


def continuity_breaks(balances: DataFrame) -> DataFrame:
    """Rows whose opening differs from the previous row's closing, across gaps."""
    return _breaks(_chain(balances)).select(
        "account_rk", "effective_date", "account_in_sum", "prev_out_sum",
        (F.col("account_in_sum") - F.col("prev_out_sum")).alias("difference"))


def continuity_summary(balances: DataFrame) -> DataFrame:
    """Number of chain breaks and of accounts affected."""
    return continuity_breaks(balances).agg(
        F.count(F.lit(1)).alias("n_breaks"), F.count_distinct("account_rk").alias("n_accounts"))


def opening_corrections(balances: DataFrame) -> DataFrame:
    """Proposed openings that trust the previous day's closing."""
    return _breaks(_chain(balances)).select(
        "account_rk", "effective_date", F.col("account_in_sum").alias("original_in_sum"),
        F.col("prev_out_sum").alias("corrected_in_sum"), "account_out_sum")


def closing_corrections(balances: DataFrame) -> DataFrame:
    """Proposed closings that trust the next day's opening; reported, never applied."""
    return _chain(balances).filter(_broken_closing()).select(
        "account_rk", "effective_date", "account_in_sum",
        F.col("account_out_sum").alias("original_out_sum"),
        F.col("next_in_sum").alias("corrected_out_sum"))


def repair_openings(balances: DataFrame) -> DataFrame:
    """The whole balance table, one row per distinct row, with each broken opening replaced
    by the previous closing. Closings never move, so one pass leaves no break."""
    return _chain(balances).select(
        "account_rk", "effective_date",
        F.when(_broken_opening(), F.col("prev_out_sum")).otherwise(F.col("account_in_sum"))
        .cast(MONEY).alias("account_in_sum"), "account_out_sum")


# --- ordering ---------------------------------------------------------------------------------

def ordered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort with NULLs last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def first_rows(df: DataFrame, cols: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows in ascending order of ``cols`` (NULLs last); a top-k, not a sort
    of the whole input."""
    return ordered(df, cols).limit(n)


# --- profiles and coverage --------------------------------------------------------------------

def table_profile(df: DataFrame, date_col: str, key: str) -> DataFrame:
    """Row count, first and last date, distinct dates and distinct keys."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(date_col).alias("first_date"),
                  F.max(date_col).alias("last_date"),
                  F.count_distinct(date_col).alias("n_dates"),
                  F.count_distinct(key).alias(f"n_{key.removesuffix('_rk')}s"))


def source_coverage(tables: dict[str, DataFrame], date_col: str = "effective_from_date"
                    ) -> DataFrame:
    """One labelled row per table: least and greatest non-NULL date and distinct dates.
    An empty table gives NULL, NULL, 0."""
    parts = [df.agg(F.lit(name).alias("table_name"), F.min(date_col).alias("min_date"),
                    F.max(date_col).alias("max_date"),
                    F.count_distinct(date_col).alias("unique_dates"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_counts(a: DataFrame, b: DataFrame, a_name: str = "original_rows",
                   b_name: str = "copy_rows") -> DataFrame:
    """Row counts of two tables, whether they agree and their absolute difference."""
    tagged = (a.select(F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(F.lit(0).alias("_a"), F.lit(1).alias("_b"))))
    both = tagged.agg(F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias(a_name),
                      F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias(b_name))
    return both.select(
        a_name, b_name, (F.col(a_name) == F.col(b_name)).alias("equal"),
        F.abs(F.col(a_name) - F.col(b_name)).alias("difference"))


def watched_keys(df: DataFrame, key: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Adds ``_copy``, which numbers the rows of each key from 1, and ``_keyed``, false where a key
    column is NULL. ``key_findings`` counts them.

    Rows that are partitioned by the key already, as after a join or grouping by it, stay where they
    are. Rows with a NULL key are spread by their contents, as there may be very many. ``within`` names
    key columns, such as a day, in whose order the rows of the other key columns are visited: rows that
    a window over an account's days has just sorted are not sorted again.
    """
    if not key:
        return df
    df = df.withColumn("_keyed", _key_not_null(key))
    others = [k for k in key if k not in within]
    if within and others:
        in_order = Window.partitionBy(*others).orderBy(*within)
        return df.withColumn("_copy", F.row_number().over(in_order) - F.rank().over(in_order) + 1)
    spread = df.withColumn("_spread", F.when(~F.col("_keyed"), F.xxhash64(*df.columns)))
    return spread.withColumn("_copy", F.row_number().over(Window.partitionBy(*key, "_spread").orderBy(F.lit(1)))).drop("_spread")


def key_findings(key: Sequence[str]) -> list[Column]:
    """Aggregates over ``watched_keys``: rows, keys that repeat, rows beyond the first of such a key,
    and rows with a NULL in the key."""
    copy, keyed = (F.col("_copy"), F.col("_keyed")) if key else (F.lit(1), F.lit(True))
    return [F.count(F.lit(1)).alias("n_rows"), F.count_if(keyed & (copy == 2)).alias("n_duplicate_keys"),
            F.count_if(keyed & (copy > 1)).alias("n_duplicate_rows"), F.count_if(~keyed).alias("n_null_key_rows")]


def diff_tables(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: dict[str, str],
                a_prefix: str = "orig_", b_prefix: str = "mod_") -> DataFrame:
    """Rows of two tables matched null-safely on ``keys`` that differ in any of ``cols`` (NULL
    against a value differs, NULL against NULL does not) or exist on one side only.

    ``cols`` maps each compared column to its output suffix.
    """
    sa = a.select(*keys, *[F.col(c).alias(f"{a_prefix}{n}") for c, n in cols.items()],
                  F.lit(True).alias("in_original"))
    sb = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                  *[F.col(c).alias(f"{b_prefix}{n}") for c, n in cols.items()],
                  F.lit(True).alias("in_modified"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = c if cond is None else cond & c
    j = sa.join(sb, cond, "full")
    changed = F.lit(False)
    for n in cols.values():
        changed = changed | ~F.col(f"{a_prefix}{n}").eqNullSafe(F.col(f"{b_prefix}{n}"))
    in_a = F.coalesce(F.col("in_original"), F.lit(False))
    in_b = F.coalesce(F.col("in_modified"), F.lit(False))
    return j.filter(changed | ~in_a | ~in_b).select(
        *[F.when(in_a, F.col(k)).otherwise(F.col(f"_b_{k}")).alias(k) for k in keys],
        *[x for n in cols.values() for x in (f"{a_prefix}{n}", f"{b_prefix}{n}")],
        in_a.alias("in_original"), in_b.alias("in_modified"))


def overlapping_versions(versions: DataFrame, key: str = "account_rk",
                         start: str = "data_actual_date", end: str = "data_actual_end_date"
                         ) -> DataFrame:
    """Pairs of versions of one key with different starts whose inclusive ranges intersect.

    Versions of a key are ranked by start. A later version overlaps an earlier one exactly when
    it starts no later than the earlier one ends, so the partners of version ``r`` are the ranks
    ``r+1 .. m`` where ``m`` counts the versions starting on or before its end. ``m`` comes from
    one running count over starts and end probes per key; the pairs are then generated from the
    rank range and fetched by an equi-join on ``(key, rank)``. Only overlapping pairs are ever
    produced, however many versions a key has.
    """
    v = versions.filter(F.col(start) <= F.col(end)).select(key, start, end).distinct()
    ranked = v.withColumn("_r", F.row_number().over(
        Window.partitionBy(key).orderBy(start, end)))
    # Starts sort before end probes on the same day, so the running count includes them.
    events = (ranked.select(key, F.col(start).alias("_d"), F.lit(0).alias("_kind"),
                            F.lit(None).cast("long").alias("_probe"))
              .unionByName(ranked.select(key, F.col(end).alias("_d"), F.lit(1).alias("_kind"),
                                         F.col("_r").cast("long").alias("_probe"))))
    w = (Window.partitionBy(key).orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = (events.select(F.col(key).alias("_kr"), "_probe",
                           F.sum(1 - F.col("_kind")).over(w).alias("_m"))
             .filter(F.col("_probe").isNotNull()))
    first = (ranked.join(reach, (F.col(key) == F.col("_kr")) & (F.col("_r") == F.col("_probe")))
             .select(key, F.col(start).alias("first_start"), F.col(end).alias("_e1"), "_r", "_m")
             .filter(F.col("_m") > F.col("_r"))
             .select(key, "first_start", "_e1",
                     F.explode(F.sequence(F.col("_r") + 1, F.col("_m").cast("int"))).alias("_r2")))
    second = ranked.select(F.col(key).alias("_k2"), F.col("_r").alias("_r2b"),
                           F.col(start).alias("second_start"), F.col(end).alias("_e2"))
    j = first.join(second, (F.col(key) == F.col("_k2")) & (F.col("_r2") == F.col("_r2b")))
    lo = F.col("second_start")
    hi = F.least(F.col("_e1"), F.col("_e2"))
    return j.filter(F.col("first_start") < F.col("second_start")).select(
        key, "first_start", "second_start", lo.alias("overlap_from"), hi.alias("overlap_to"),
        (F.date_diff(hi, lo) + 1).cast("int").alias("n_days"))
