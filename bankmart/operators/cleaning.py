"""Cleaning of extracts: typed parsing, text normalisation and keep-last deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.functions.parsing import (
    blank_to_null, is_bad_number, number_text, parse_date_text, parse_number,
)
from bankmart.sources.extracts import FILE_COL, POSITION, ROW_COL

OPEN_END = "2099-12-31"  # end date given to open versions by the full-reload loaders


def dedup_keep_last(df: DataFrame, keys: Sequence[str],
                    order: Sequence[str] = POSITION) -> DataFrame:
    """Keeps, for each key, the row that comes last by ``order`` (by default the stored
    position). Rows whose key holds a NULL are kept as their own group.

    Written as a grouped ``max_by`` rather than a ranking window, so a key repeated millions
    of times is reduced in the map-side partial aggregate instead of one task.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by(F.struct(*[F.col(c) for c in others]),
                    F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(pick.alias("_last")).select(
        *keys, *[F.col(f"_last.{c}").alias(c) for c in others]).select(*df.columns)


def parse_dates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Parses text date columns per value (ISO or day-first with ``.``, ``-`` or ``/``).

    Without ``cols``, columns whose name contains ``date`` or ``data`` are parsed.
    """
    cols = [c for c in df.columns if "date" in c or "data" in c] if cols is None else cols
    return df.withColumns({c: parse_date_text(c) for c in cols})


def normalize_numbers(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Parses numeric text columns after dropping spaces and turning a decimal comma into a
    point; a value that does not convert becomes NULL (use ``number_failures`` to find them)."""
    return df.withColumns({c: parse_number(c, t) for c, t in types.items()})


def fill_missing(df: DataFrame, text_cols: Sequence[str] = (),
                 defaults: dict[str, object] | None = None) -> DataFrame:
    """Blank text becomes NULL; then NULLs in ``defaults`` columns take the default value."""
    out = df.withColumns({c: blank_to_null(c) for c in text_cols}) if text_cols else df
    if defaults:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(out.schema[c].dataType))
                               for c, v in defaults.items()})
    return out


def number_failures(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per row and numeric column whose non-blank value does not convert."""
    checks = [F.when(is_bad_number(c, t), F.struct(F.lit(c).alias("column_name"),
                                                   F.col(c).alias("raw_value")))
              for c, t in types.items()]
    return (df.select("*", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull()))
                      .alias("_bad")).select("*", "_bad.*").drop("_bad"))


# Types of the opening-balance extract's columns after parsing.
BALANCE_NUMBERS = {"account_rk": "bigint", "currency_rk": "bigint", "balance_out": "double"}


def parse_balance_extract(raw: DataFrame) -> DataFrame:
    """Typed opening balances from the raw text extract; stored position columns pass through."""
    extra = [c for c in raw.columns if c in (FILE_COL, ROW_COL)]
    return raw.select(parse_date_text("on_date").alias("on_date"),
                      parse_number("account_rk", "bigint").alias("account_rk"),
                      parse_number("currency_rk", "bigint").alias("currency_rk"),
                      parse_number("balance_out", "double").alias("balance_out"), *extra)


def balance_extract_failures(raw: DataFrame) -> DataFrame:
    """Quarantine list of the opening-balance extract: one row per row and failed rule.

    Rules: ``bad_date`` (non-blank date in no accepted layout), ``null_key`` (date or account
    NULL after parsing) and ``bad_number`` (a non-blank number that does not convert). ``raw``
    needs a ``row_no`` column.
    """
    d = parse_date_text("on_date")
    a = parse_number("account_rk", "bigint")
    date_text = blank_to_null("on_date")
    rules = [
        F.when(date_text.isNotNull() & d.isNull(),
               F.struct(F.lit("bad_date").alias("reason"), F.lit("on_date").alias("column_name"),
                        F.col("on_date").alias("raw_value"))),
        F.when(d.isNull(), F.struct(F.lit("null_key").alias("reason"),
                                    F.lit("on_date").alias("column_name"),
                                    F.col("on_date").alias("raw_value"))),
        F.when(a.isNull(), F.struct(F.lit("null_key").alias("reason"),
                                    F.lit("account_rk").alias("column_name"),
                                    F.col("account_rk").alias("raw_value"))),
    ] + [
        F.when(is_bad_number(c, t), F.struct(F.lit("bad_number").alias("reason"),
                                             F.lit(c).alias("column_name"),
                                             F.col(c).alias("raw_value")))
        for c, t in BALANCE_NUMBERS.items()
    ]
    return (raw.select("row_no", F.explode(F.filter(F.array(*rules), lambda x: x.isNotNull()))
                       .alias("_r")).select("row_no", "_r.*"))


__all__ = ["OPEN_END", "balance_extract_failures", "dedup_keep_last", "fill_missing",
           "normalize_numbers", "number_failures", "number_text", "parse_balance_extract",
           "parse_dates"]
