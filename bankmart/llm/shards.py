"""Cutting a corpus into contiguous shards of equal size.

Documents stand in the order of their ids. Each range of them adds up its own bytes, and the
ranges' totals give every document its place in the whole corpus, measured in bytes. The corpus is
cut where that place passes an equal share, so a shard is one unbroken run of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.prefix_sums import prefix_sums

SHARDS = 16


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Which shard each document of ``docs`` ``(doc_id, text)`` belongs to, and its slot there.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text and one more,
    as for a line end; 1 for null), ``text_crc32`` (of these bytes), ``shard`` (from 0) and ``slot``
    (from 0, without gaps). A document goes where its middle byte falls. Shards therefore differ by
    less than two documents' sizes. Documents larger than a share can leave a neighbour empty.

    Rows without a doc_id come first; rows with the same one stand in the order of their texts'
    checksums, so repeated rows are shared out like others. An empty table gives an empty result.
    Texts are read twice, first to find the ranges of ids, and not shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = prefix_sums(rows, ["doc_id", "text_crc32", "size"], {"start": F.col("size"), "number": F.lit(1)})
    middle = 2 * F.col("start") + F.col("size")
    placed = placed.withColumn("shard", F.call_function("div", middle * shards, 2 * F.col("start_total")).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Writes ``docs`` as Parquet below ``path``, one folder ``shard=k`` per shard, and returns
    ``balanced_shards``. ``doc_id`` must be unique and not null. Within a file, rows stand in the
    order of their slots. Only this step moves texts between tasks."""
    assigned = balanced_shards(docs, shards)
    places = assigned.select("doc_id", "shard", "slot")
    # A shard may be larger than a task should write, so it is cut into ranges of slots.
    (docs.join(places, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return assigned
