"""Exact search for the highest inner products, by columnar branch and bound.

Candidates lie dimension by dimension. For each query, the products are summed one block of
dimensions after another, those with the most mass first. After each block, the lengths of what
is left of query and candidate bound the rest of the sum; candidates that can no longer reach the
k-th best leave, and the next block reads only the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bankmart.llm.staging import staged
from bankmart.llm.vectors import matrix, packed

#: Dimensions summed at once; candidates and queries that meet in one task.
STRIDE, CANDIDATES, QUERIES = 8, 32_768, 2048


def best_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, id, score)``, the query by its position, of the ``k`` highest scores of each query, ties to smaller ids.
    A row whose id is the query's is passed over."""
    order = np.argsort(-np.abs(rows).sum(0), kind="stable")
    columns, queries = np.ascontiguousarray(rows[:, order].T), queries[:, order]
    blocks = range(0, len(columns), STRIDE)
    rest = np.sqrt(np.cumsum((columns ** 2)[::-1], 0)[::-1])
    out = []
    for number, (query, own) in enumerate(zip(queries, query_ids)):
        left = np.flatnonzero(ids != own)
        score = np.zeros(len(left))
        for start in blocks:
            stop = start + STRIDE
            score = score + query[start:stop] @ columns[start:stop, left]
            if stop < len(columns) and len(left) > k:
                slack = np.linalg.norm(query[stop:]) * rest[stop, left] * (1 + 1e-9)
                reach = np.partition(score - slack, len(left) - k)[len(left) - k]
                stay = score + slack >= reach
                left, score = left[stay], score[stay]
        best = np.lexsort((ids[left], -score))[:k]
        out += [(number, int(i), int(s)) for i, s in zip(ids[left][best], score[best])]
    return out


def top_products(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each row of ``vectors`` ``(vec_id, embedding)`` whose vec_id is divisible by ``every``,
    the ``k`` other rows with the highest inner product of ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer rows where there are
    fewer candidates. Rows that repeat a vec_id are ranked each on its own. Of equal scores, the smaller vec_id ranks first. Rows without a vec_id, and
    vectors that are null, empty or hold null or non-finite components take no part. Shorter
    vectors count as filled up with zeros.
    """
    rows = staged(vectors.where("vec_id is not null")
                  .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), packed(vectors).alias("x"))
                  .where("x is not null"), "vectors")
    wanted = F.col("vec_id") % every == 0
    counts = rows.agg(F.count("*").alias("n"), F.count_if(wanted).alias("queries")).first()
    row_blocks, query_blocks = -(-counts.n // CANDIDATES) or 1, -(-counts.queries // QUERIES) or 1

    # Every block of queries meets every block of rows once.
    lot = F.xxhash64("vec_id")
    blocks = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("*", F.lit(False).alias("query"), F.pmod(lot, F.lit(row_blocks)).cast("int").alias("a"), blocks(query_blocks).alias("b"))
    queries = rows.where(wanted).select("*", F.lit(True).alias("query"), blocks(row_blocks).alias("a"), F.pmod(lot, F.lit(query_blocks)).cast("int").alias("b"))

    def searched(x: pd.DataFrame) -> pd.DataFrame:
        asks = x["query"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            values = np.floor(matrix(x.x) * scale)
            ids = x.vec_id.to_numpy()
            found = best_products(values[asks], ids[asks], values[~asks], ids[~asks], k)
        found = pd.DataFrame(found, columns=["query", "vec_id", "score"], dtype="int64")
        asking = x[asks].iloc[found["query"]]
        return pd.DataFrame({"row": asking.row.to_numpy(), "query_id": asking.vec_id.to_numpy(), "vec_id": found.vec_id, "score": found.score})

    found = candidates.unionByName(queries).groupBy("a", "b").applyInPandas(searched, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
