"""Mixing document sources to target weights by systematic sampling.

Every document of a source is expected in the mix equally often. The expected copies are summed
along the source, in order of size, from one random offset; a document is taken once for every
whole number that its own share of the sum crosses. So each source's words come close to its
target, and a document is taken the expected number of times, rounded up or down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
#: Documents of one size class of a source are summed in this many lots, so that no task has to
#: order a whole source.
LOTS = 1024
#: Copies are counted in millionths, as whole numbers: sums stay exact however long a source is.
UNIT = 1_000_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5,
                   most_copies: int = 2) -> DataFrame:
    """Words to take from each source: adds ``target`` to a table ``(source, source_size)``.

    The sources, in code point order with null last, get ``weights`` in turn and share ``budget``
    times all words by weight. No source gives more than ``most_copies`` times its own words;
    what it can't give is shared out again among the others. Works on one row per source.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    ranked = sizes.select("*", weight.alias("weight"),
                          (F.lit(float(most_copies)) * F.col("source_size")).alias("most"),
                          (F.lit(float(budget)) * F.sum("source_size").over(everything)).alias("words"))
    # Sources reach their limits in the order of limit by weight. One is at its limit if its share
    # of the words that are left, when its turn comes, is as much as it can give. The first that is
    # not sets the level for all others; theirs, reckoned as if it were, are lower.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ranked = ranked.withColumn("level", (F.col("words") - given) / rest)
    ranked = ranked.withColumn("at_limit", F.col("most") <= F.col("level") * F.col("weight"))
    level = F.max(F.when(~F.col("at_limit"), F.col("level"))).over(everything)
    return ranked.withColumn("target", F.when(F.col("at_limit"), F.col("most")).otherwise(level * F.col("weight"))
                             ).select(*sizes.columns, "target")


def mix_sources(rows: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5,
                most_copies: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of a table ``(doc, source, size)``.

    ``doc`` identifies or holds the document, in any type that can be hashed; ``size`` is its
    number of words. Adds ``source_size`` (words of its source), ``target`` (words wanted of the
    source) and ``copies`` (0 to ``most_copies``). The same rows and ``seed`` give the same mix.

    Rows with a null source are a source of their own. A source without words has target 0 and
    gives nothing. Equal rows are taken each for itself. An empty table gives an empty result.
    """
    # Lots of similar size, in order of size: eight classes for each doubling.
    rows = rows.select(
        "*", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.floor(8 * F.log2(F.col("size") + 1)).alias("size_class"),
        F.xxhash64(F.lit(seed), "doc").alias("order_key")).withColumn("lot", F.pmod("order_key", F.lit(LOTS)))
    lot = ["source_key", "size_class", "lot"]
    counts = rows.groupBy(*lot).agg(F.count("*").alias("n"), F.sum("size").alias("words"), F.min("source").alias("source"))
    targets = source_targets(counts.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.min("source").alias("source")), weights, budget, most_copies).drop("source")
    before = Window.partitionBy("source_key").orderBy("size_class", "lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = counts.select(*lot, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).join(targets, "source_key")

    place = F.col("before") + F.row_number().over(Window.partitionBy(*lot).orderBy("size", "order_key"))
    rate = F.coalesce(F.round(F.col("target") / F.nullif("source_size", F.lit(0)) * UNIT), F.lit(0)).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(UNIT))
    reached = lambda n: F.call_function("div", n * F.col("rate") + F.col("offset"), F.lit(UNIT))
    return (rows.join(lots, lot).withColumns({"place": place, "rate": rate, "offset": offset})
            .withColumn("copies", (reached(F.col("place")) - reached(F.col("place") - 1)).cast("int"))
            .select("doc", "source", "size", "source_size", "target", "copies"))
