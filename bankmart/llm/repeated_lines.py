"""Deleting passages that repeat, as runs of whole lines, across or within documents.

The documents' lines, in order, are sequences of line identities. Their suffixes are sorted by
prefix doubling: the order by the first ``k`` lines and the order of what follows after ``k``
lines give the order by the first ``2k``. In that order, the suffixes that agree in their first
``n`` lines stand together, as an interval whose longest common prefixes are at least ``n``. Every
run of lines that is just long enough to count is looked up as such an interval. The copy that
comes first stays, and the lines of all later ones go; together these runs cover every maximal
repeated run.

Lines that occur once can't be part of a repeated run. They leave before anything is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.documents import DOC, document_key, word_count
from bankmart.llm.staging import staged


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, where ``min_words`` or more of their words are in a row.

    ``island`` numbers the unbroken runs of such lines in a document, ``at`` their lines, and
    ``line_no`` all lines of the text. Lines without words are passed over.
    """
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda x, k: F.struct(
            k.alias("line_no"), F.unhex(F.md5(x)).alias("line"), word_count(x).alias("words"))),
        lambda x: x["words"] > 0)
    lines = (docs.select(*document_key(), F.posexplode(lines).alias("at", "x"))
             .select(*DOC, "at", "x.*"))
    again = lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1").select("line")
    in_doc, island = Window.partitionBy(*DOC).orderBy("at"), Window.partitionBy(*DOC, "island")
    return (lines.join(again, "line")
            # Rows that are equal in doc_id and text are one document: each of its lines counts once.
            .withColumns({"island": F.col("at") - F.dense_rank().over(in_doc), "before": F.lag("at").over(in_doc)})
            .where("before is null or before < at").drop("before")
            .withColumn("in_a_row", F.sum("words").over(island)).where(F.col("in_a_row") >= min_words)
            .drop("in_a_row"))


def _sorted_suffixes(lines: DataFrame, longest: int) -> DataFrame:
    """Adds ``rank_k`` for k = 1, 2, 4 ... up to ``longest``: among the suffixes that start with
    the same line, how many come before this one in the order by the first k lines. Equal ranks
    mean equal lines."""
    following = Window.partitionBy(*DOC, "island").orderBy("at")
    lines, k = lines.withColumn("rank_1", F.lit(0).cast("long")), 1
    while 2 * k <= longest:
        now, then = f"rank_{k}", f"rank_{2 * k}"
        lines = staged(lines.withColumns({
            "next_line": F.coalesce(F.lead("line", k).over(following), F.lit(b"")),
            "next_rank": F.coalesce(F.lead(now, k).over(following), F.lit(-1))}), "suffixes")
        group = ["line", now, "next_line", "next_rank"]
        smaller = (Window.partitionBy("line", now).orderBy("next_line", "next_rank")
                   .rowsBetween(Window.unboundedPreceding, -1))
        ranks = lines.groupBy(*group).count().select(
            *group, (F.col(now) + F.coalesce(F.sum("count").over(smaller), F.lit(0))).alias(then))
        lines, k = lines.join(ranks, group).drop("next_line", "next_rank"), 2 * k
    return staged(lines, "suffixes")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Deletes later copies of every run of lines that repeats and has at least ``min_words`` words.

    ``docs`` needs ``doc_id`` and ``text``. Returns every row as ``doc`` (a struct of its columns)
    with ``text`` (what is left, null if it was null) and ``removed`` (the numbers of the deleted
    lines, from 0, in order). The first copy is the one in the smallest doc_id, rows without one
    coming last, then the one nearest the start. Where a run overlaps its own first copy, only the
    lines after that copy go. Rows that are equal in doc_id and text are one document: they lose
    the same lines. Lines without words don't break a run and go with it if they lie inside.
    """
    lines = _repeated_lines(docs, min_words)
    island = Window.partitionBy(*DOC, "island")
    start, end = island.orderBy("start_word"), island.orderBy("end_word")
    ahead, back = start.rangeBetween(0, min_words - 1), end.rangeBetween(1 - min_words, 0)
    lines = staged(
        lines.withColumn("end_word", F.sum("words").over(island.orderBy("at")))
        .withColumn("start_word", F.col("end_word") - F.col("words"))
        # The shortest runs with enough words that start with this line and that end with it.
        .withColumns({"ahead": F.when(F.sum("words").over(ahead) >= min_words, F.struct(
            F.col("at").alias("first"), F.count("*").over(ahead).cast("int").alias("n"),
            F.col("line_no").alias("from_line"), F.last("line_no").over(ahead).alias("to_line"))),
            "back": F.when(F.sum("words").over(back) >= min_words, F.struct(
                F.first("at").over(back).alias("first"), F.count("*").over(back).cast("int").alias("n"),
                F.first("line_no").over(back).alias("from_line"), F.col("line_no").alias("to_line")))}), "lines")
    longest = lines.agg(F.max(F.greatest("ahead.n", "back.n"))).first()[0] or 1
    runs = (lines.select(*DOC, F.explode(F.array("ahead", "back")).alias("run")).where("run is not null")
            .select(*DOC, "run.*").distinct())
    suffixes = _sorted_suffixes(lines.select(*DOC, "island", "at", "line"), longest)

    # Runs of n lines are equal if their first and their last 2**k lines are, for 2**k <= n < 2**(k+1).
    powers = [1 << k for k in range(longest.bit_length())]
    power = F.greatest(*(F.when(F.col("n") >= p, p) for p in powers), F.lit(1))
    ranks = F.create_map(*(x for p in powers for x in (F.lit(p), F.col(f"rank_{p}"))))

    def place(name: str) -> DataFrame:
        return suffixes.select(*DOC, F.col("at").alias(name), F.col("line").alias(f"{name}_line"), ranks.alias(f"{name}_ranks"))

    runs = (runs.withColumn("power", power).withColumn("last", F.col("first") + F.col("n") - F.col("power"))
            .join(place("first"), [*DOC, "first"]).join(place("last"), [*DOC, "last"])
            .withColumns({f"{x}_rank": F.col(f"{x}_ranks")[F.col("power")] for x in ("first", "last")}))
    interval = ["n", "first_line", "first_rank", "last_line", "last_rank"]
    runs = staged(runs.select(*DOC, "from_line", "to_line", *interval), "runs")
    firsts = (runs.groupBy(*interval).agg(F.count("*").alias("copies"), F.min(F.struct(*DOC, "from_line", "to_line")).alias("kept"))
              .where("copies > 1"))
    same_doc = (F.col("doc") == F.col("kept.doc")) & (F.col("text_key") == F.col("kept.text_key"))
    later = (runs.join(firsts, interval)
             .withColumn("from_line", F.when(same_doc, F.greatest("from_line", F.col("kept.to_line") + 1)).otherwise(F.col("from_line")))
             .where("from_line <= to_line"))
    removed = (later.select(*DOC, F.explode(F.sequence("from_line", "to_line")).alias("line_no"))
               .groupBy(*DOC).agg(F.array_sort(F.collect_set("line_no")).alias("removed")))

    rows = docs.select(F.struct("*").alias("doc_row"), *document_key())
    lines_left = lambda all_lines: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "removed"), lambda k: all_lines[k])
    return rows.join(removed, DOC, "left").select(
        F.col("doc_row").alias("doc"),
        F.when(F.col("removed").isNull(), F.col("doc_row.text")).otherwise(
            F.array_join(lines_left(F.split("doc_row.text", "\n")), "\n")).alias("text"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
