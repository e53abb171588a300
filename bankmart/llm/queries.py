"""The corpus operators over a folder of tables, each with the settings of production use."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bankmart.llm.byte_bpe import ByteBpe
from bankmart.llm.documents import word_count
from bankmart.llm.embedding_duplicates import near_vectors
from bankmart.llm.licences import find_licences
from bankmart.llm.merkle import folded, merkle_manifest, row_digest
from bankmart.llm.near_duplicates import near_duplicates
from bankmart.llm.periodic_runs import periodic_runs, strongest
from bankmart.llm.personal_data import KINDS, find_personal_data
from bankmart.llm.repeated_lines import drop_repeated_lines
from bankmart.llm.shards import balanced_shards
from bankmart.llm.source_mix import mix_sources
from bankmart.llm.top_k_search import top_products
from bankmart.llm.toxicity import ToxicityModel
from bankmart.llm.url_filter import filter_urls
from bankmart.sources.extracts import read_source

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]

#: Scores from which a document counts as toxic.
TOXIC = 0.7


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by runs of two words."""
    return near_duplicates(read_source(spark, folder, "documents"), shingle_words=2)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules let in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(read_source(spark, folder, "pages"), rules)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = read_source(spark, folder, "documents").select(
        F.col("doc_id").alias("doc"), "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal size, each a run of documents in the order of their ids.

    ``law`` names what is equal. ``grown_shard`` is null: one more shard would move every cut.
    """
    return balanced_shards(read_source(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in ``docs`` ``(doc_id, text)``: how many, the strongest, and digests of
    them all and of the text without their repeats."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("x")).select("doc_id", "x.*").withColumn("best", strongest(F.col("runs")))
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.call_function("div", 1000 * F.col("best.length"), F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))


#: What a document's entry in the manifest vouches for.
MANIFEST_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def verified_documents(docs: DataFrame, received: Mapping[str, Column]) -> DataFrame:
    """Checks documents against the manifest of a corpus, one tree for each language.

    ``docs`` are the documents of the manifest; ``received`` holds the columns that may have changed
    since, as expressions over ``docs``. ``folded_root`` is where what was received leads.
    """
    leaf, again = row_digest(MANIFEST_COLUMNS), row_digest([received.get(c, F.col(c)).alias(c) for c in MANIFEST_COLUMNS])
    rows = merkle_manifest(docs.select("doc_id", "lang", leaf.alias("leaf"), again.alias("received")), ["doc_id"], "lang")
    neighbours = F.array_join(F.transform("path", lambda step: F.substring(step, 2, 64)), "")
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(neighbours, 256).alias("proof_sha256"),
                        folded(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of passages of 50 words or more."""
    return drop_repeated_lines(read_source(spark, folder, "documents")).select(
        "doc.doc_id", F.size(F.split("doc.text", "\n")).alias("n_lines"),
        F.size("removed").alias("n_removed"), "removed", "text")


def learning_rows(labels: DataFrame) -> DataFrame:
    """The labels that may be learnt from; a third, by crc32 of doc_id, is held out for tests."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_source(spark, folder, "documents")
    model = ToxicityModel(docs, learning_rows(read_source(spark, folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, as digests, and the digest of what they decode to."""
    bpe = ByteBpe(spark)
    ids = read_source(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts inside the documents."""
    found = find_licences(read_source(spark, folder, "documents"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), F.array_join(F.array_sort(F.array_distinct("licences.licence")), ",").alias("names"), "licences")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents: counts by kind, and the spans."""
    found = find_personal_data(read_source(spark, folder, "documents"))
    of = lambda kind: F.filter("spans", lambda x: x["kind"] == kind)
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(joined(F.filter("spans", lambda x: x["kind"] != "term")), 256).alias("base_sha256"),
        joined("spans").alias("spans"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(read_source(spark, folder, "embeddings"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding."""
    return top_products(read_source(spark, folder, "embeddings"))
