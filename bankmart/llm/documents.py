"""What all jobs on documents share: how a row is named and how words are counted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Columns that name a document where its text stays behind.
DOC = ["doc", "text_key"]


def document_key() -> list[Column]:
    """The ``DOC`` columns from ``doc_id`` and ``text``, never null.

    Rows that are equal in both are one document. Rows without a doc_id sort last.
    """
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64("text").alias("text_key")]


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
