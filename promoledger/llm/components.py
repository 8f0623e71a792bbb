"""Groups of linked items: connected components of an edge table, and of pairs within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoledger.session import materialize


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; ``label[x]`` is the smallest member of x's group."""
    while len(a):
        la, lb = label[a], label[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links``.

    ``links`` has two columns of type long. Repeated links, links to oneself
    and links with nulls are allowed and add nothing; a node with no link to
    another is left out.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then links its smaller neighbours to it.
    The number of rounds grows with the logarithm of the longest chain. All
    edges stay on the cluster, checkpointed after every round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    seen = None
    while True:
        edges = materialize(edges)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        around = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(edges.select("low", "high"))
        smallest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = around.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = small.unionAll(smallest).distinct()
    found = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
