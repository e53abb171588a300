"""Parsing of text extracts: dates in several layouts, numbers with spaces and decimal commas,
and blank text.

Each value is parsed on its own, so one column may mix layouts; a value that fits no layout
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts of the extracts.
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd-MM-yyyy", "dd/MM/yyyy")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """The text as it is, or NULL if it is blank."""
    return F.when(F.trim(_c(c)) != "", _c(c))


def parse_date_text(c: str | Column) -> Column:
    """The trimmed value read by the layout of ``DATE_FORMATS`` that it has; NULL if it has none.

    The third character tells the layouts apart. Trying one after the other would be slow, since each
    layout that fails costs an exception.
    """
    t = F.trim(_c(c))
    value = F.try_to_date(t, DATE_FORMATS[0])
    for layout in DATE_FORMATS[1:]:
        value = F.when(F.substring(t, 3, 1) == layout[2], F.try_to_date(t, layout)).otherwise(value)
    return F.when(t != "", value)


def _joined_digits(c: str | Column) -> Column:
    return F.translate(F.regexp_replace(_c(c), r"[\s\u00a0]", ""), ",", ".")


def number_text(c: str | Column) -> Column:
    """Text of a number with spaces removed and a decimal comma turned into a point."""
    return F.nullif(_joined_digits(c), F.lit(""))


def parse_number(c: str | Column, type_name: str) -> Column:
    """``number_text`` cast to ``type_name``; NULL where it is not such a number.

    Only an optional sign and digits with at most one point make a number. A cast alone would
    also take type suffixes and words such as ``12d`` or ``NaN``.
    """
    plain = F.regexp_extract(_joined_digits(c), r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$", 0)  # else empty
    return plain.try_cast(type_name)


def is_bad_number(c: str | Column, type_name: str) -> Column:
    """True where a non-blank value does not convert to ``type_name``."""
    return number_text(c).isNotNull() & parse_number(c, type_name).isNull()
