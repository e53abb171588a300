"""Near-duplicate embeddings, by an epsilon grid order join.

Vectors are scaled to length 1, so that a cosine is a distance. They are sorted by the cells of a
grid whose cells are as wide as the largest distance of a link, on the leading principal axes.
The sorted sequence is cut into blocks. Two blocks are joined if their bounding boxes are near
enough; inside a task, both are halved again and again, and halves that are provably too far apart
are skipped. What is left is compared in full, so no link is missed.

Equal vectors are one point from the start. A pair of blocks returns, for each of its points, the
number of links and one other member of its group, never the links themselves.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.llm.graph import connected_components
from bankmart.llm.staging import staged
from bankmart.llm.vectors import matrix, packed

#: Points from which the principal axes are taken, at most. Every point is sorted and joined.
AXES_SAMPLE = 10_000
#: Leading axes whose cells make up the order, and those whose bounds rule out pairs.
ORDER_AXES, BOUND_AXES = 8, 16
BLOCK, LEAF = 8192, 1024


def _axes(points: DataFrame) -> np.ndarray:
    sample = points.orderBy("id").limit(AXES_SAMPLE).select("unit").toPandas()
    x = matrix(sample.unit)
    return np.linalg.eigh((x - x.mean(0)).T @ (x - x.mean(0)))[1][:, ::-1]


def _far(a: np.ndarray, b: np.ndarray, width: float) -> bool:
    """Whether no point of one side can lie within ``width`` of one of the other."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return (gap ** 2).sum() > width ** 2 * (1 + 1e-9)


class _Join:
    """Links within a group of points in grid order: how many each has, and their components."""

    def __init__(self, units: np.ndarray, weights: np.ndarray, least: float, width: float):
        self.units, self.weights, self.least, self.width = units, weights, least, width
        self.links, self.root = np.zeros(len(units), np.int64), np.arange(len(units))

    def join(self, a: slice, b: slice) -> None:
        if a != b and _far(self.units[a, :BOUND_AXES], self.units[b, :BOUND_AXES], self.width):
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            return self._compare(a, b)
        halves = [[slice(x.start, m), slice(m, x.stop)] if (m := (x.start + x.stop) // 2) - x.start >= LEAF // 2 else [x] for x in (a, b)]
        for x in halves[0]:
            for y in halves[1]:
                if a != b or x.start <= y.start:
                    self.join(x, y)

    def _compare(self, a: slice, b: slice) -> None:
        near = self.units[a] @ self.units[b].T >= self.least
        if a == b:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[a] += near @ self.weights[b]
        if a != b:
            self.links[b] += near.T @ self.weights[a]
        x, y = np.nonzero(near)
        x, y = x + a.start, y + b.start
        while len(x):
            p, q = self.root[x], self.root[y]
            apart = p != q
            x, y, p, q = x[apart], y[apart], p[apart], q[apart]
            np.minimum.at(self.root, np.maximum(p, q), np.minimum(p, q))
            while (further := self.root[self.root]).tolist() != self.root.tolist():
                self.root = further


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Groups of ``vectors`` ``(vec_id, embedding)`` linked by a cosine of at least ``least``.

    Returns one row per row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id reachable by links, its own included) and ``kept``
    (whether that is its own). Vectors that are null, empty or all zero, or hold null or non-finite
    components, link with nothing. Shorter vectors count as filled up with zeros.
    """
    width = math.sqrt(2 - 2 * least)

    @F.pandas_udf("binary")
    def unit(rows: pd.Series) -> pd.Series:
        def scaled(row: bytes | None) -> bytes | None:
            x = np.frombuffer(row or b"", float)
            x = x / (np.abs(x).max() if len(x) and x.any() else 1)
            return (x / np.linalg.norm(x)).tobytes() if x.any() else None
        return pd.Series([scaled(row) for row in rows], dtype=object)

    rows = staged(vectors.select(F.col("vec_id").cast("long"), unit(packed(vectors)).alias("unit"))
                  .withColumn("id", F.md5("unit")), "vectors")
    points = rows.where("unit is not null").groupBy("id").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.min("unit").alias("unit"))
    n = points.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = _axes(points)

    def ordered(batches):
        for x in batches:
            turned = matrix(x.unit) @ axes
            cells = np.floor((turned[:, :ORDER_AXES] + 1) / width)
            order = np.zeros(len(x))
            for column in cells.T:
                order = order * (math.ceil(2 / width) + 1) + column
            yield pd.DataFrame({"id": x.id, "weight": x.weight, "unit": [row.tobytes() for row in turned],
                                "place": order + [int(k[:8], 16) / 16 ** 8 for k in x.id]})

    points = staged(points.select("id", "weight", "unit").mapInPandas(ordered, "id string, weight long, unit binary, place double"), "points")
    n_blocks = -(-n // BLOCK)
    cuts = points.agg(F.percentile_approx("place", [k / n_blocks for k in range(1, n_blocks)], 100 * n_blocks)).first()[0] if n_blocks > 1 else []

    def cut(batches):
        for x in batches:
            yield x.assign(block=np.searchsorted(cuts, x.place))

    points = points.mapInPandas(cut, "id string, weight long, unit binary, place double, block long")

    def bounds(x: pd.DataFrame) -> pd.DataFrame:
        corner = matrix(x.unit)[:, :BOUND_AXES]
        return pd.DataFrame({"block": x.block[:1], "low": [corner.min(0)], "high": [corner.max(0)]})

    boxes = staged(points.groupBy("block").applyInPandas(bounds, "block long, low array<double>, high array<double>"), "boxes")
    cell = lambda x: F.floor(F.col(x)[0] / width)
    a = boxes.select(F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"),
                     F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"))
    b = boxes.select(F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
                     F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), F.lit(2)))
    pairs = (a.join(b, "cell").where("a <= b").where(F.aggregate(gaps, F.lit(0.0), lambda x, y: x + y) <= width ** 2 * (1 + 1e-9))
             .select("a", "b").distinct())
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))

    def joined(x: pd.DataFrame) -> pd.DataFrame:
        x = x.sort_values(["block", "place", "id"], ignore_index=True)
        found = _Join(matrix(x.unit), x.weight.to_numpy(), least, width)
        first = int((x.block == x.a).sum())
        found.join(slice(0, first), slice(first, len(x)) if first < len(x) else slice(0, first))
        linked = found.links > 0
        return pd.DataFrame({"a": x.id[linked], "b": x.id.to_numpy()[found.root[linked]], "links": found.links[linked]})

    found = staged(points.join(sides, "block").groupBy("a", "b").applyInPandas(joined, "a string, b string, links long"), "links")
    parts = connected_components(found.select("a", "b"))
    parts = rows.where("unit is not null").select("id", "vec_id").join(parts.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "vec_id", F.coalesce("component", "id").alias("component"))
    least_id = parts.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = parts.select("id", "component").distinct().join(least_id, "component").select("id", "component_id")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    equal = rows.where("unit is not null").groupBy("id").agg((F.count("*") - 1).alias("equal"))
    own = F.when(F.col("id").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("id", "vec_id").join(named.join(equal, "id").join(links, "id", "left"), "id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("equal", F.lit(0))).alias("n_links"),
                    own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept")))
