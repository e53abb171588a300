"""A Merkle tree over the rows of a dataset: one digest that stands for all of it, and for every
row the digests that tie it to that one.

The rows of a group, in order, are the leaves of a tree, and the groups' roots those of the top
tree. Trees are cut into aligned blocks of ``HEIGHT`` levels; the blocks' roots are the leaves of
the blocks above. A block is kept as one array of nodes in van Emde Boas order: the upper half of
its levels first, then each subtree below that half, all laid out alike. A walk from a leaf to the
root so touches few separate stretches of memory, whatever the size of a cache line or page, and a
node's place follows from its level and number alone.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bankmart.llm.prefix_sums import prefix_sums
from bankmart.llm.staging import staged

#: Levels of edges in a block, which so has up to 1,024 leaves.
HEIGHT = 10
#: A block: its tree, its number there, how many the tree has, its leaves, levels, nodes and root.
_BLOCKS = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("blocks", pa.int64()), ("size", pa.int64()),
                     ("levels", pa.int32()), ("nodes", pa.binary()), ("root", pa.string())])


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Lowercase hex SHA-256 of a row's values, which can't run into each other: each counts as its
    length in UTF-8 bytes, a colon and its text, and null as a hyphen."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def places(depth: int, numbers: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``numbers`` of a level stand in the layout of a tree of ``levels`` levels."""
    place = np.zeros_like(numbers)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        place += (1 << upper) - 1 + (numbers >> depth) * ((1 << levels) - 1)
        numbers = numbers & ((1 << depth) - 1)
    return place


def laid_out(leaves: Sequence[str], levels: int) -> bytes:
    """The nodes of the tree over ``leaves``, 32 bytes each; places without a node are zero."""
    nodes, level = np.zeros(((1 << levels) - 1, 32), np.uint8), bytes.fromhex("".join(leaves))
    for depth in range(levels - 1, -1, -1):
        nodes[places(depth, np.arange(len(level) // 32), levels)] = np.frombuffer(level, np.uint8).reshape(-1, 32)
        children = level.hex().encode()
        level = b"".join(sha256(children[k:k + 128]).digest() for k in range(0, len(children), 128))
    return nodes.tobytes()


def siblings(nodes: bytes, levels: int, size: int, leaves: np.ndarray) -> list[list[str]]:
    """For each of ``leaves``, given by number, its steps to the root of a tree with ``size`` leaves."""
    table, steps = np.frombuffer(nodes, np.uint8).reshape(-1, 32), []
    for depth in range(levels - 1, 0, -1):
        other = leaves ^ 1
        digests = table[places(depth, np.minimum(other, size - 1), levels)].tobytes().hex()
        steps.append([("RL"[left] + digests[k:k + 64]) if there else "" for k, left, there in
                      zip(range(0, len(digests), 64), (leaves & 1).tolist(), (other < size).tolist())])
        leaves, size = leaves >> 1, (size + 1) >> 1
    return [list(x) for x in zip(*steps)] if steps else [[] for _ in leaves]


def _block(leaves: pa.Table, height: int) -> pa.Table:
    """The block of one group of leaves."""
    leaves = leaves.sort_by("place")
    tree, place, tree_size = (leaves[c][0].as_py() for c in ("tree", "place", "place_total"))
    blocks = (tree_size + (1 << height) - 1) >> height
    # Only the one block that holds a whole tree ends below its full height.
    levels = height + 1 if blocks > 1 else (tree_size - 1).bit_length() + 1
    nodes = laid_out(leaves["leaf"].to_pylist(), levels)
    row = {"tree": tree, "block": place >> height, "blocks": blocks, "size": len(leaves), "levels": levels, "nodes": nodes, "root": nodes[:32].hex()}
    return pa.Table.from_pylist([row], _BLOCKS)


def _located(leaves: pa.Table, block: pa.Table, height: int) -> pa.Table:
    """The leaves of a block with their paths through it and on to the top."""
    (block,) = block.to_pylist()
    inside = siblings(block["nodes"], block["levels"], block["size"], leaves["place"].to_numpy() & ((1 << height) - 1))
    leaves = leaves.append_column("path", pa.array([[*x, *block["path"]] for x in inside], pa.list_(pa.string())))
    for name in ("subroot", "top"):
        leaves = leaves.append_column(name, pa.array([block[name]] * len(leaves), pa.string()))
    return leaves


class _Stage(NamedTuple):
    leaves: DataFrame
    blocks: DataFrame


def _built(leaves: DataFrame, height: int) -> list[_Stage]:
    """Blocks over ``leaves`` ``(tree, place, place_total, leaf)``, then over the blocks' roots, until
    every tree has one root."""
    stages, largest = [], leaves.agg(F.max("place_total")).first()[0] or 0
    while largest:
        leaves = leaves.withColumn("block", F.shiftright("place", height))
        blocks = staged(leaves.select("tree", "place", "place_total", "leaf", "block").groupBy("tree", "block")
                        .applyInArrow(lambda x: _block(x, height), from_arrow_schema(_BLOCKS)), "blocks")
        stages.append(_Stage(leaves, blocks))
        leaves = blocks.where("blocks > 1").select(
            "tree", F.col("block").alias("place"), F.col("blocks").alias("place_total"), F.col("root").alias("leaf"))
        largest = (largest + (1 << height) - 1) >> height if largest > 1 << height else 0
    return stages


def _roots(stages: list[_Stage]) -> DataFrame:
    """The root of each tree."""
    return functools.reduce(DataFrame.union, (s.blocks.where("blocks = 1").select("tree", "root") for s in stages))


def _walked(stages: list[_Stage], tops: DataFrame, height: int) -> DataFrame:
    """The lowest leaves with ``path``, ``subroot`` and ``top``, given those of each tree's root."""
    walked = None
    for leaves, blocks in reversed(stages):
        known = blocks.where("blocks = 1").join(tops, "tree")
        if walked is not None:
            above = walked.select("tree", F.col("place").alias("block"), "path", "subroot", "top")
            known = known.unionByName(blocks.where("blocks > 1").join(above, ["tree", "block"]))
        none = F.lit(None).cast("string")
        schema = leaves.withColumns({"path": F.array(none), "subroot": none, "top": none}).schema
        walked = leaves.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(
            lambda x, block: _located(x, block, height), schema)
    return walked


def merkle_manifest(rows: DataFrame, order: Sequence[str], group: str, height: int = HEIGHT) -> DataFrame:
    """Ties every row of a dataset to one digest.

    ``rows`` has the digest of each row as ``leaf``, as ``row_digest`` makes it, the columns ``order``
    and ``group``, and any others, none of them named as one that is added. A group's leaves stand
    in that order, then by digest; two neighbours become the digest of their hex texts in a row, a
    last one without a neighbour that of its own, until one is left. The groups' roots, in the order
    of their names, null first, are joined likewise.

    Returns all rows with ``subroot`` (their group's root), ``root`` (that of the dataset) and
    ``path``: for each level on the way from the leaf to ``root``, the digest of the neighbour behind
    ``L`` or ``R``, the side on which it stands, or an empty text where there is none.

    Null order values come first. Equal rows are leaves of their own. No rows give no rows.
    """
    names = rows.columns
    rows = rows.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    placed = prefix_sums(rows, [*order, "leaf"], {"place": F.lit(1)}, ["tree"])
    trees = _built(placed, height)
    if not trees:
        return rows.select(*names, F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast("array<string>").alias("path"))
    roots = prefix_sums(_roots(trees), ["tree"], {"place": F.lit(1)}).select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), "place", "place_total", F.col("root").alias("leaf"))
    top = _built(roots, height)
    end = _roots(top).select("tree", F.array().cast("array<string>").alias("path"), F.lit(None).cast("string").alias("subroot"),
                             F.col("root").alias("top"))
    tops = staged(_walked(top, end, height).select(F.col("group").alias("tree"), "path", F.col("leaf").alias("subroot"), "top"), "tops")
    return _walked(trees, tops, height).select(*names, "subroot", F.col("top").alias("root"), "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its ``path`` lead to; the dataset's own if neither has changed."""
    return F.aggregate(path, leaf, lambda x, step: F.sha2(
        F.when(F.left(step, F.lit(1)) == "L", F.concat(F.substring(step, 2, 64), x)).otherwise(F.concat(x, F.substring(step, 2, 64))), 256))
