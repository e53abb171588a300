"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)``, one row ``(node, component)`` per node that has a link to another
    node; ``component`` is the smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest one (large star), then its smaller ones (small star). Every step is a minimum per
    node and a join, so a node with very many links needs no task of its own, and the number of
    rounds grows with the logarithm of a component's size.
    """
    now = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    before = None
    while (state := _state(now)) != before:
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("m").alias("b"))
        small = small.union(least.select("a", F.col("m").alias("b")))
        now = staged(small.where("a <> b").distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
