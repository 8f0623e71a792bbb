"""Near-duplicate embeddings by cosine, through quantised tile products.

Every vector is rounded to 8-bit numbers once, and its rounding error kept.
Blocks of these codes then meet, each with every other one. The product of two
codes and their errors bound the true cosine from both sides: pairs surely below
the threshold are dropped, pairs surely above it are linked. Full vectors travel
only to the meetings that left a pair of theirs open, where they settle it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoledger.llm.components import connected_components, merge_labels
from promoledger.llm.vectors import block_number, blocks_of, matrix, usable, with_dimension
from promoledger.session import materialize

THRESHOLD = 0.95
#: Vectors in a block; a task compares two blocks.
BLOCK_ROWS = 8192
#: Rows of a tile within a task; bounds the task's memory.
TILE = 1024
#: Numbers in the full vectors compared at once.
PORTION = 1 << 22
#: More than the single-precision arithmetic on the products can add to a cosine.
SLACK = 1e-5
#: Codes that one partition takes in, in bytes.
PARTITION_BYTES = 64 << 20

MEETING = ["dim", "low", "high"]


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """The vectors, which have equal lengths, scaled to length one."""
    unit = matrix(vectors)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def encode(vectors: pd.Series) -> pd.DataFrame:
    """Each vector, scaled to length one, as 8-bit numbers times ``scale``; ``error`` is the length of what that loses."""
    parts = []
    for _, part in vectors.groupby(vectors.str.len()):
        unit = unit_vectors(part)
        scale = np.abs(unit).max(axis=1) / 127
        rounded = np.rint(unit / scale[:, None])
        error = np.linalg.norm(unit - rounded * scale[:, None], axis=1)
        parts.append(pd.DataFrame({"code": [c.tobytes() for c in rounded.astype(np.int8)], "scale": scale, "error": error}, index=part.index))
    return pd.concat(parts).sort_index()


def possible_pairs(rows: pd.DataFrame, split: int, alone: bool, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of places whose cosine may be ``threshold`` or more, tile by tile, and whether it surely is.

    Rows before ``split`` meet those from there on; in a block that is ``alone``, all rows meet each other.

    With unit vectors u and v, roundings u' and v' and errors e and f:
    u.v = u'.v' + u'.f + e.v' + e.f, and u' is no longer than 1 + |e|.
    """
    code = np.frombuffer(b"".join(rows["code"]), np.int8).reshape(len(rows), -1)
    # Sums of 8-bit products are whole numbers; up to 2^24 single precision holds them exactly.
    code = code.astype(np.float32 if code.shape[1] * 127 * 127 < 1 << 24 else np.float64)
    scale, error = rows["scale"].to_numpy(), rows["error"].to_numpy()
    for top in range(0, split, TILE):
        upper = slice(top, min(top + TILE, split))
        for left in range(top if alone else split, len(rows), TILE):
            lower = slice(left, left + TILE)
            ea, worst = error[upper], error[lower].max()
            product = code[upper] @ code[lower].T
            product *= scale[lower].astype(product.dtype)
            least = (threshold - (ea + worst + 3 * ea * worst + SLACK)) / scale[upper]
            i, j = np.nonzero(product >= least.astype(product.dtype)[:, None])
            about = product[i, j].astype(np.float64)
            i, j = i + top, j + left
            about *= scale[i]
            bound = error[i] + error[j] + 3 * error[i] * error[j] + SLACK
            possible = about + bound >= threshold
            if alone and left == top:
                possible &= i < j
            yield i[possible], j[possible], (about - bound >= threshold)[possible]


class Links:
    """The links found among a task's rows: their number for each row, copies counted, and the groups they make."""

    def __init__(self, rows: pd.DataFrame):
        self.items, self.copies = rows["item"].to_numpy(), rows["copies"].to_numpy()
        self.label, self.number = np.arange(len(rows)), np.zeros(len(rows), np.int64)

    def add(self, i: np.ndarray, j: np.ndarray) -> None:
        n = len(self.items)
        self.number += np.bincount(i, self.copies[j], n).astype(np.int64) + np.bincount(j, self.copies[i], n).astype(np.int64)
        merge_labels(self.label, i, j)

    def table(self) -> pd.DataFrame:
        return pd.DataFrame({"item": self.items, "links": self.number, "root": self.items[self.label]})


def pairs_of_meeting(key: tuple, rows: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The possible pairs of two blocks, or of one with itself; ``rows`` has the lower block first."""
    return possible_pairs(rows, int((rows["block"] == key[1]).sum()), key[1] == key[2], threshold)


def compare_codes(key: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The sure links of a meeting, and which of its rows are in a pair that the codes leave open."""
    rows = rows.sort_values(["block", "item"], ignore_index=True)
    links, unsettled = Links(rows), np.zeros(len(rows), bool)
    for i, j, sure in pairs_of_meeting(key, rows, threshold):
        links.add(i[sure], j[sure])
        unsettled[i[~sure]] = unsettled[j[~sure]] = True
    found = links.table().assign(dim=key[0], low=key[1], high=key[2], unsettled=unsettled)
    return found[(found["links"] > 0) | unsettled]


def compare_vectors(key: tuple, rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The links of a meeting among the pairs that the codes leave open, by the full vectors."""
    rows = rows.sort_values(["block", "item"], ignore_index=True)
    links, unit = Links(rows), unit_vectors(rows["vector"])
    size = max(1, PORTION // unit.shape[1])
    for i, j, sure in pairs_of_meeting(key, rows, threshold):
        i, j = i[~sure], j[~sure]
        for at in range(0, len(i), size):
            a, b = i[at : at + size], j[at : at + size]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            links.add(a[near], b[near])
    found = links.table()
    return found[found["links"] > 0]


def embedding_groups(
    embeddings: DataFrame, threshold: float = THRESHOLD, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Vectors with a cosine of ``threshold`` or more are linked; ``n_links``
    counts them, ``component_id`` is the smallest id that links reach, and
    ``kept`` marks the row that bears it. Null, empty and zero vectors, those
    with null or non-finite components, and vectors of different lengths link
    with nothing. Equal vectors are compared once, as one item with copies. A
    row repeated under its id counts once, and rows with a null id link with
    nothing. Other columns are ignored.
    """
    rows = embeddings.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    fine = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    members = rows.where(fine).groupBy("vec_id", "vector").agg(F.lit(1).alias("one"))
    items = with_dimension(members.groupBy("vector").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")), "vector")
    items = materialize(items.withColumn("coded", F.pandas_udf(encode, "code binary, scale double, error double")("vector")).select("*", "coded.*").drop("coded"))
    size = items.agg(F.count("*").alias("rows"), F.coalesce(F.sum("dim"), F.lit(0)).alias("bytes")).first()
    # Small tables are cut finer, so that every core has blocks to compare.
    cores = embeddings.sparkSession.sparkContext.defaultParallelism
    blocks = max(blocks_of(size["rows"], block_rows), min(blocks_of(size["rows"], max(1, block_rows // 8)), isqrt(4 * cores)))
    partitions = max(min(blocks * (blocks + 1), 8 * cores), blocks * size["bytes"] // PARTITION_BYTES)
    items = items.withColumn("block", block_number(F.col("item"), blocks))
    # A block meets every block once, in the task named by the smaller and the larger number of the two.
    codes = items.drop("vector").withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    codes = codes.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")
    found = materialize(
        codes.repartition(partitions, *MEETING)
        .groupBy(*MEETING)
        .applyInPandas(lambda key, rows: compare_codes(key, rows, threshold), "item long, links long, root long, dim int, low int, high int, unsettled boolean")
    )
    unsettled = found.where("unsettled").select("low", "high", "item").distinct().join(items, "item")
    settled = unsettled.groupBy(*MEETING).applyInPandas(lambda key, rows: compare_vectors(key, rows, threshold), "item long, links long, root long")
    found = materialize(found.where("links > 0").select("item", "links", "root").unionByName(settled))
    groups = connected_components(found.select("item", "root"))
    links = found.groupBy("item").agg(F.sum("links").alias("links")).join(groups, F.col("item") == F.col("node"), "left")
    items = items.join(links, "item", "left").select(
        F.col("vector").alias("of"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    linked = rows.where(fine).join(items, F.col("vector") == F.col("of")).select("vec_id", "n_links", "component_id")
    # Rows that link with nothing stay out of the join, where they would all share the key null.
    single = rows.where(~fine).select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(single).select("vec_id", F.col("n_links").cast("long").alias("n_links"), "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
