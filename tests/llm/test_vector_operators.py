"""Vector operators against all pairs, on small made-up vectors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from promoledger.llm.components import connected_components
from promoledger.llm.embedding_dedup import embedding_groups, encode, possible_pairs
from promoledger.llm import threshold_topk


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    near = base[np.repeat(np.arange(20), 6)] + rng.normal(size=(120, 8)) * 0.12
    return np.concatenate([base, near, base[:5]]).astype(np.float32)


def table(spark, vectors):
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("links", F.lit(0))


def test_embedding_groups_equal_all_pairs(spark, vectors):
    v = vectors.astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(v))
    for _ in range(len(v)):
        group = np.array([min(group[i], group[linked[i]].min(initial=len(v))) for i in range(len(v))])
    rows = embedding_groups(table(spark, vectors), block_rows=50).orderBy("vec_id").collect()
    assert [r["n_links"] for r in rows] == [*linked.sum(axis=1), *[0] * 6]
    assert [r["component_id"] for r in rows] == [*group, *range(len(v), len(v) + 6)]
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    assert embedding_groups(table(spark, vectors).limit(0)).count() == 0


def test_codes_bound_the_cosine_from_both_sides():
    rng = np.random.default_rng(8)
    base = rng.normal(size=(40, 64))
    near = np.repeat(base, 20, axis=0) + rng.normal(size=(800, 64)) * np.linspace(0.1, 0.4, 800)[:, None]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    cosine = np.triu(unit @ unit.T, 1)
    found = list(possible_pairs(encode(pd.Series(near.tolist())), 800, True, 0.95))
    i, j, sure = (np.concatenate(part) for part in zip(*found))
    assert cosine[i[sure], j[sure]].min() >= 0.95 and 0 < sure.sum() < len(sure)
    assert {*zip(*np.nonzero(cosine >= 0.95))} <= {*zip(i, j)}
    assert cosine[i, j].min() > 0.92  # only pairs close to the threshold stay open


def test_an_id_with_two_vectors_links_both_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.01]), (2, [1.0, 0.01]), (3, [0.31, 0.95]), (None, [1.0, 0.0])]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=1).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in found)[0] == (0, 0, None)
    assert {(r["vec_id"], r["component_id"]) for r in found if r["vec_id"]} == {(1, 1), (2, 1), (3, 1)}


def test_top_products_equal_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(threshold_topk, "BLOCK_ROWS", 60)
    monkeypatch.setattr(threshold_topk, "BLOCK_QUERIES", 4)
    got = {}
    for r in threshold_topk.top_products(table(spark, vectors), F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(vectors.astype(float) * 1024)
    whole = np.concatenate([whole, np.zeros((1, 8))])  # the zero vector takes part
    ids = [*range(len(vectors)), len(vectors) + 2]
    for q in range(0, len(vectors), 10):
        scores = sorted((-int(whole[q] @ x), i) for i, x in zip(ids, whole) if i != q)[:10]
        assert got[q] == [(i, -s) for s, i in scores]


def test_queries_of_zeros_return_the_smallest_other_ids(spark, vectors):
    rows = [*enumerate(vectors[:40].tolist()), (40, [0.0] * 8), (41, [0.0005] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = threshold_topk.top_products(table, F.col("vec_id") >= 40, k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(q, i + 1, i, 0) for q in (40, 41) for i in range(3)]


def test_the_bound_ends_a_walk_before_most_rows_are_scored():
    rng = np.random.default_rng(6)
    rows = np.floor(rng.normal(size=(3000, 64)) * 10)
    rows[:5] = 1000  # far better than all others, and at the end of every list
    scored = []

    class Rows(np.ndarray):
        def __getitem__(self, at):
            scored.append(len(at))
            return np.asarray(self)[at]

    lists, query, depths = threshold_topk.SortedLists(np.arange(3000), rows), np.ones(64), np.array([4, 16, 64, 256, 1024, 3000])
    bounds = lists.bounds(query[None], depths)[0]
    lists.vectors = lists.vectors.view(Rows)
    places, scores = lists.top(query, -1, 5, depths, bounds)
    assert places.tolist() == [0, 1, 2, 3, 4] and set(scores) == {64_000}
    assert sum(scored) < 1500


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(50)]
    star = [(100, i) for i in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (0, 1)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 160)}}
