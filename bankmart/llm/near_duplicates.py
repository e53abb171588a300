"""Near-duplicate documents by word shingles: MinHash bands propose, odd sketches estimate,
whole shingle sets decide.

1. Every document gets its set of word shingles, ``BANDS`` keys of ``ROWS`` MinHash samples
   each, and two odd sketches: bitmaps in which every sample, and every shingle, flips one bit.
   Two sketches differ in few bits if the sets are alike, so the population count of their XOR
   estimates high similarities well. For the sketch of all shingles it never exceeds the number
   of shingles that only one set has, so it rules out pairs for certain.
2. Documents with equal sets form a class at once, however many they are; the rest of the work
   sees one row per class.
3. Classes that share a band key are compared star by star: each class with one pivot of its
   bucket, the one whose sketch is closest. Linked classes form components. Every later round
   looks only at buckets that still hold several components.
4. At last every remaining pair of different components within a bucket whose sketches allow a
   link is compared, so no bucket is capped and no link between components is skipped.

All links are confirmed on whole shingle sets. A pair of similarity 0.8 shares no band, and is
then missed, with a probability of 5 in 100,000; at 0.9 it is below 1 in 10^9.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankmart.llm.graph import connected_components
from bankmart.llm.staging import staged
from bankmart.llm.words import mixed, shingle_set

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: How far below the wanted similarity an estimate may lie before a pair is given up unread;
#: about five standard deviations of the estimate.
SLACK = 0.22
STAR_ROUNDS = 2
LISTS = ("bands", "sampled", "whole")

_SEEDS = mixed(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FACTORS, _SHIFTS = (_SEEDS[:SAMPLES].astype(np.uint32) | np.uint32(1),
                     _SEEDS[SAMPLES:].astype(np.uint32))
_PLACES = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima of the set, each under another hash function."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(x), 2048):
        np.minimum(least, (x[k:k + 2048, None] * _FACTORS + _SHIFTS).min(0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band; equal only if all samples of the band are."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.astype(np.uint64).reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """A bitmap in which every hash flips one bit, as 64-bit integers."""
    bits = hashes % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def most_different_bits(similarity: float) -> int:
    """The expected number of bits in which sketches of this similarity differ."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _features(docs: DataFrame, shingle_words: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(2):
                s = shingle_set(text.as_py(), shingle_words)
                m = min_hashes(s)
                digest = np.array([mixed(s).sum(), mixed(s ^ _SEEDS[0]).sum()], np.uint64)
                out.append((len(s), digest.tobytes(), band_keys(m),
                            odd_sketch(mixed(m.astype(np.uint64) + _PLACES)), odd_sketch(s)))
            n, digest, *lists = zip(*out) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()),
                 pa.array(digest, pa.binary()), *(pa.array(x, pa.list_(pa.int64())) for x in lists)],
                ["doc_id", "text_key", "n", "id", *LISTS])

    return docs.select(F.col("doc_id").cast("long"), F.md5("text").alias("text_key"), "text").mapInArrow(
        rows, "doc_id long, text_key string, n long, id binary, " + ", ".join(f"{x} array<long>" for x in LISTS))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out, last, s = [], None, None
        for x, y in zip(a, b):
            if x is not last:
                last, s = x, shingle_set(x, shingle_words)
            t = shingle_set(y, shingle_words)
            both = len(np.intersect1d(s, t, assume_unique=True))
            out.append(100 * both >= percent * (len(s) + len(t) - both))
        return pd.Series(out, dtype=bool)

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .where(alike("text_b", "text_a")).select("a", "b"))


def _bits(sketch: str) -> Column:
    """In how many bits the sketches of two sides differ."""
    return sum((F.bit_count(F.col(f"{sketch}_a")[k].bitwiseXOR(F.col(f"{sketch}_b")[k]))
                for k in range(SKETCH_BITS // 64)), F.lit(0))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id reachable by
    links, its own included), ``kept`` (whether that is its own) and ``text_key``, the text's md5.

    Texts that are null or have no words get 0 shingles and no links. Rows that repeat a doc_id
    are judged by their own texts, and each is kept if its doc_id is the smallest of its group.
    Rows without a doc_id are kept only if no row of their group has one. An empty table gives an
    empty result.
    """
    found = staged(_features(docs, shingle_words), "shingles")
    # The smallest doc_id leads a class's id, so the smallest id of a component names it: no step has
    # to gather a component's rows, however large it is.
    classes = staged(found.where("n > 0").groupBy(F.col("id").alias("digest")).agg(
        F.min("doc_id").alias("least"), F.min("text_key").alias("text_key"), F.min("n").alias("n"),
        *(F.min(x).alias(x) for x in LISTS)).select(
        F.struct(F.col("least").isNull().alias("unnamed"), F.coalesce("least", F.lit(0)).alias("doc_id"), "digest").alias("id"),
        "text_key", "n", *LISTS), "classes")

    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = staged(members.join(shared.select("bucket"), "bucket"), "buckets")
    wanted = members.select("id").distinct().join(classes.select("id", "text_key"), "id")
    texts = staged(docs.select(F.md5("text").alias("text_key"), "text").join(wanted, "text_key")
                   .groupBy("id").agg(F.any_value("text").alias("text")), "texts")

    most = most_different_bits(percent / 100 - SLACK)
    near = ((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
            & ((100 + percent) * _bits("whole") <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
            & (_bits("sampled") <= most))

    def side(x: str) -> DataFrame:
        return classes.select(F.col("id").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("n", "sampled", "whole")))

    links = classes.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    parts = classes.select("id", F.col("id").alias("part"))
    for turn in range(STAR_ROUNDS):
        mixed_buckets = _several_parts(members.join(parts, "id"))
        pivots = mixed_buckets.groupBy("bucket").agg(
            F.min_by(F.struct("id", "part"), F.xxhash64("id", F.lit(turn))).alias("pivot"))
        stars = (mixed_buckets.join(pivots, "bucket").where("part <> pivot.part")
                 .select(F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct()
                 .join(side("a"), "a").join(side("b"), "b").where(near)
                 .groupBy("a").agg(F.min_by("b", _bits("sampled")).alias("b")))
        new = staged(_confirmed(stars, texts, shingle_words, percent), "links")
        links = links.union(new)
        parts = _parts(classes, links)

    # In each bucket, members outside the component with most members there meet all members of other
    # components. A pair that shares several buckets counts in the one with the smallest key.
    rest = _several_parts(members.join(parts, "id"))
    largest = (rest.groupBy("bucket", "part").agg(F.count("*").alias("size"))
               .groupBy("bucket").agg(F.max_by("part", F.struct("size", "part")).alias("largest")))
    rest = rest.join(classes.select("id", "n", *LISTS), "id").join(largest, "bucket")
    a, b = (rest.select("bucket", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "part", "n", *LISTS, "largest")))
            for x in "ab")
    pairs = a.where("part_a <> largest_a").join(b, "bucket").where(
        (F.col("part_a") != F.col("part_b"))
        & ((F.col("part_b") == F.col("largest_b")) | (F.col("id_a") < F.col("id_b"))) & near
        & (F.col("bucket") == F.array_min(F.array_intersect("bands_a", "bands_b")))
    ).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    links = links.union(staged(_confirmed(pairs, texts, shingle_words, percent), "links"))

    named = _parts(classes, links).select(
        F.col("id.digest").alias("id"), F.when(~F.col("part.unnamed"), F.col("part.doc_id")).alias("component_id"))
    alone = F.col("n") == 0
    return found.join(named, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"), "text_key")


def _parts(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The component ``part`` of every class ``id``; a class without links is its own."""
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("part"))
    return staged(classes.select("id").join(found, "id", "left").select(
        "id", F.coalesce("part", "id").alias("part")), "parts")


def _several_parts(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component."""
    several = members.groupBy("bucket").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y")
    return members.join(several.select("bucket"), "bucket")
