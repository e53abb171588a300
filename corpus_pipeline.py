"""From raw documents to training tokens, in five stages.

Toxic documents leave; passages that repeat are cut down to their first copy; one document of
each group of near-duplicates stays; the sources are mixed to their target weights; the texts
become token ids. Each stage is written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.byte_bpe import ByteBpe
from bankmart.llm.documents import word_count
from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.queries import TOXIC, learning_rows
from bankmart.llm.repeated_lines import drop_repeated_lines
from bankmart.llm.source_mix import mix_sources
from bankmart.llm.staging import staged
from bankmart.llm.toxicity import ToxicityModel
from bankmart.sources.extracts import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, fitted on the folder's labels, doesn't take for toxic.

    Documents without text stay.
    """
    model = ToxicityModel(docs, learning_rows(read_source(spark, folder, "labels")))
    return docs.where(model.score(F.col("text")) < TOXIC)


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of repeated passages.

    ``n_chars`` follows the text. Documents of which nothing is left leave the corpus.
    """
    rows = drop_repeated_lines(docs).where((F.size("removed") == 0) | (word_count(F.col("text")) > 0))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words.

    It is one with the smallest doc_id, rows without one coming last. Documents without words are
    in no group and stay.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (rows.select("row", "doc.doc_id").join(groups, "row")
            .groupBy("component_id").agg(F.min_by("row", order).alias("row")).select("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    return (mix_sources(rows).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers, and whether they decode to
    its text."""
    rows = docs.select("doc_id", "source", ByteBpe(spark).encode_and_check(F.col("text")).alias("x"))
    return rows.select("doc_id", "source", (F.length("x.ids") / 4).cast("long").alias("n_tokens"), "x.ids", "x.exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeats),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of the folder's documents after all stages."""
    docs = read_source(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
