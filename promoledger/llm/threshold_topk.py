"""Exact top-k search by inner product with the threshold algorithm.

The rows of a block are sorted once by each dimension. A query walks down all
the lists together, from the end that its component's sign favours, and
scores every row it meets in full. What no list has shown yet cannot score
more than the values the walk has reached, weighted by the query. Once the
k-th best score beats that bound, the rest of the block is never looked at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoledger.llm.vectors import block_number, blocks_of, matrix, usable, with_dimension
from promoledger.session import materialize

#: Rows and queries that meet in a task.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 16_384


class SortedLists:
    """A block's rows, and for each dimension the rows sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def bounds(self, queries: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """For each query and depth, the most that a row can score that no list shows down to there."""
        down, up = self.values[len(self.ids) - depths], self.values[depths - 1]
        return np.maximum(queries, 0) @ down.T + np.minimum(queries, 0) @ up.T

    def top(self, query: np.ndarray, own: int, k: int, depths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best rows other than ``own``; ties go to the smaller id."""
        n = len(self.ids)
        met = np.zeros(n, bool)
        places, scores, before = np.empty(0, np.int64), np.empty(0, query.dtype), 0
        used = np.flatnonzero(query)
        if not len(used):
            used = np.zeros(1, np.int64)  # a zero vector scores 0 with every row; any list leads to them all
        rising = query[used] < 0
        for depth, bound in zip(depths, bounds):
            shown = np.zeros(n, bool)
            shown[self.order[before:depth, used[rising]]] = True
            shown[self.order[n - depth : n - before, used[~rising]]] = True
            new = np.flatnonzero(shown & ~met)
            met[new] = True
            new = new[self.ids[new] != own]
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            best = np.lexsort((places, -scores))[:k] if len(places) < 4 * k else self._best(places, scores, k)
            places, scores = places[best], scores[best]
            if met.all() or len(scores) == k and scores[-1] > bound:
                break
            before = depth
        return places, scores

    @staticmethod
    def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        front = np.flatnonzero(scores >= least)
        return front[np.lexsort((places[front], -scores[front]))[:k]]


def search_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of the block for each query."""
    lists, wanted = SortedLists(rows["id"].to_numpy(), matrix(rows["vector"])), matrix(queries["vector"])
    n = len(rows)
    depths = np.unique(np.minimum(n, 4 ** np.arange(1, 2 + int(np.ceil(np.log(n + 1) / np.log(4))))))
    bounds = lists.bounds(wanted, depths)
    out = []
    for own, query, bound in zip(queries["id"], wanted, bounds):
        places, scores = lists.top(query, own, k, depths, bound)
        out.append(pd.DataFrame({"query_id": own, "vec_id": lists.ids[places], "score": scores.astype(np.int64)}))
    return pd.concat(out)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: each query's ``k`` largest inner products.

    Components x count as floor(``scale`` * x). Queries are the rows for which
    ``is_query`` holds; all other rows, queries too, are their candidates.
    Ties go to the smaller id. Queries with fewer candidates return them all.
    Null or empty vectors, vectors with null or non-finite components and rows
    with a null id take no part. Vectors meet only vectors of their own length. A repeated row
    counts once. Other columns are ignored.

    Queries and rows meet block by block; only each block's best go on.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = vectors.where(usable(vector)).select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * scale).cast("double")).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = materialize(with_dimension(rows.where("id is not null").distinct(), "vector"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks, query_blocks = blocks_of(counts["rows"], BLOCK_ROWS), blocks_of(counts["queries"], BLOCK_QUERIES)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").select("dim", "id", "vector", block_number(F.col("id"), query_blocks).alias("query_block"), every(blocks).alias("block"))
    candidates = rows.select("dim", "id", "vector", block_number(F.col("id"), blocks).alias("block"), every(query_blocks).alias("query_block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(asked, block, k)

    meeting = ["dim", "query_block", "block"]
    found = queries.groupBy(*meeting).cogroup(candidates.groupBy(*meeting)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
