"""Operators that rest on one order of the whole corpus. All rows are made up."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankmart.llm.merkle import folded, merkle_manifest, places, row_digest
from bankmart.llm.queries import document_shards
from bankmart.llm.shards import balanced_shards, write_shards

DOCS = "doc_id long, text string, shard string, place int"


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Levels of a tree, the leaves first."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 2]) for k in range(0, len(levels[-1]), 2)])
    return levels


def steps(levels, k):
    for level in levels[:-1]:
        yield ("RL"[k & 1] + level[k ^ 1]) if k ^ 1 < len(level) else ""
        k >>= 1


@pytest.mark.parametrize("height", [1, 3, 10])
def test_manifest_equals_plain_trees(spark, height):
    sizes = {None: 1, "": 2, "de": 9, "en": 70, "é": 5, "z": 16}
    rows = [(k, lang, f"{lang}{k}") for lang, n in sizes.items() for k in range(n)]
    rows += [(3, "de", "de3"), (3, "de", "other"), (None, "de", None)]
    random.Random(2).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = merkle_manifest(frame.withColumn("leaf", row_digest(["doc_id", "text"])), ["doc_id"], "lang", height)
    found = found.withColumn("again", folded(F.col("leaf"), F.col("path"))).collect()

    text = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = {}
    for k, lang, words in rows:
        leaves.setdefault(lang, []).append((k if k is not None else -1, digest(text(k), text(words))))
    names = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = [tree([leaf for _, leaf in sorted(leaves[x])]) for x in names]
    top = tree([x[-1][0] for x in trees])
    expected = [(name, leaf, own[-1][0], top[-1][0], [*steps(own, k), *steps(top, n)])
                for n, (name, own) in enumerate(zip(names, trees)) for k, leaf in enumerate(own[0])]
    order = lambda x: (str(x[0]), x[1], x[4])
    assert sorted(((r.lang, r.leaf, r.subroot, r.root, r.path) for r in found), key=order) == sorted(expected, key=order)
    assert all(r.again == r.root for r in found)


def test_digests_of_rows(spark):
    row = spark.createDataFrame([(12, None, "é:1")], "a long, b string, c string")
    assert row.select(row_digest(["a", "b", "c"])).first()[0] == digest("2:12", "-", "4:é:1")
    assert merkle_manifest(row.where("a = 0").withColumn("leaf", F.lit("")), ["a"], "b").count() == 0


@pytest.mark.parametrize("levels", range(1, 12))
def test_layout_keeps_subtrees_together(levels):
    found = [places(depth, np.arange(1 << depth), levels) for depth in range(levels)]
    assert sorted(np.concatenate(found)) == list(range((1 << levels) - 1))
    upper = levels // 2
    if upper:
        assert max(x.max() for x in found[:upper]) == (1 << upper) - 2
        below = np.concatenate([found[d][:1 << (d - upper)] for d in range(upper, levels)])  # the first subtree
        assert below.max() - below.min() == len(below) - 1


def test_shards_are_equal_runs_of_documents(spark, store_root):
    numbers = random.Random(4)
    rows = [(k, "é" * int(numbers.expovariate(0.01)), "x", 1) for k in range(3000)]
    rows += [(None, None, "x", 1), (7, "same", "x", 1), (7, "same", "x", 1), (8, "y" * 20_000, "x", 1)]
    numbers.shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS)
    found = balanced_shards(docs).collect()
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in found) == sorted(
        (k or -1, len(b := (text or "").encode()) + 1, zlib.crc32(b)) for k, text, *_ in rows)
    shards = {}
    for r in sorted(found, key=lambda r: (r.shard, r.slot)):
        shards.setdefault(r.shard, []).append(r)
    assert all([r.slot for r in own] == list(range(len(own))) for own in shards.values()) and set(shards) == set(range(16))
    ids = [r.doc_id if r.doc_id is not None else -1 for own in shards.values() for r in own]
    assert ids == sorted(ids)
    sizes = [sum(r["size"] for r in own) for own in shards.values()]
    assert max(sizes) - min(sizes) < 2 * max(r["size"] for r in found)
    assert balanced_shards(docs.where("doc_id = -5")).count() == 0

    own = docs.where("doc_id > 8").drop("shard")
    assigned = write_shards(own, f"{store_root}/shards", 4)
    written = spark.read.parquet(f"{store_root}/shards")
    assert written.join(assigned, ["doc_id", "shard", "slot"]).count() == own.count() == written.count()


def test_sharding_query_names_its_law(spark, data_dir):
    found = document_shards(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert {(r.law, r.grown_shard) for r in found.collect()} == {("bytes", None)}
