"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A document's 64-bit fingerprint has a bit for each bit position of its
shingles' hashes: 1 if most hashes have it set. Documents whose fingerprints
differ in few bits are linked, and groups are what links connect.

Two fingerprints that differ in at most r bits differ in at most r // 2 bits in
one of their two halves. So there is one tree over each half, and it searches
within r // 2 bits, which prunes far better than r bits over the whole. Each
branch has a vantage point and a distance: halves up to that distance go to
the near side, the others to the far side. By the triangle inequality, only
near halves within r // 2 of the border can have partners beyond it; these go
to both sides. The upper levels deal the fingerprints out to Spark partitions.
Each task goes on branching, then compares all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promoledger.llm.components import connected_components, merge_labels
from promoledger.session import materialize

HASH_SEED = 42
#: The upper levels are fitted to so many fingerprints for each leaf, those with the smallest hash values.
LEAF_SAMPLE = 20
#: At most so many levels deal fingerprints out, which bounds the sample to about a million; tasks add more levels of
#: their own. Up to 2^28 fingerprints, a task's share doesn't grow.
TOP_LEVELS = 16
#: Branching ends at so many fingerprints.
LEAF_SIZE = 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words between ASCII white space.

    With fewer words than a shingle has, the whole sequence is the one
    shingle. Without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, zip(*runs)), repeat(HASH_SEED)), np.dtype("<u8"))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, *more: Column) -> DataFrame:
    """``doc_id``, the signed 64-bit ``bits`` of every document's fingerprint (null text: empty), and the columns ``more``."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), bits(F.coalesce("text", F.lit("")).cast("binary")).alias("bits"), *more)


def branch(halves: np.ndarray, radius: int) -> tuple[int, int] | None:
    """A vantage point and a distance that split ``halves`` with little overlap; None if nothing does."""
    best, cost = None, len(halves)
    for point in halves[:: max(1, len(halves) // 5)][:5]:
        far = np.bitwise_count(halves ^ point)
        border = int(np.median(far))
        for at in {border - 1, border}:
            larger = max(np.count_nonzero(far <= at), np.count_nonzero(far > at - radius))
            if larger < cost:
                best, cost = (int(point), at), larger
    return best if cost < 0.9 * len(halves) else None


def grow(halves: np.ndarray, radius: int, levels: int) -> tuple | None:
    """The upper levels of a tree: (point, border, near tree, far tree), or None for a leaf."""
    if levels == 0 or len(halves) < 8 or (split := branch(halves, radius)) is None:
        return None
    far = np.bitwise_count(halves ^ np.uint32(split[0]))
    return (*split, grow(halves[far <= split[1]], radius, levels - 1), grow(halves[far > split[1]], radius, levels - 1))


def deal(halves: np.ndarray, tree: tuple | None, radius: int, members: np.ndarray, leaf: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The number and the members of each leaf that is not empty."""
    if not len(members):
        return
    if tree is None:
        yield leaf, members
        return
    point, border, near, far = tree
    distance = np.bitwise_count(halves[members] ^ np.uint32(point)).astype(np.int64)
    yield from deal(halves, near, radius, members[distance <= border], 2 * leaf)
    yield from deal(halves, far, radius, members[distance > border - radius], 2 * leaf + 1)


def half(bits: np.ndarray, which: int) -> np.ndarray:
    return (bits >> np.uint64(32 * which)).astype(np.uint32)


def link_close(bits: np.ndarray, which: int, max_bits: int, label: np.ndarray, members: np.ndarray) -> None:
    """Join the labels of all members that differ in at most ``max_bits`` bits."""
    radius = max_bits // 2
    halves = half(bits[members], which)
    if len(members) > LEAF_SIZE and (split := branch(halves, radius)):
        for _, part in deal(halves, (*split, None, None), radius, np.arange(len(members))):
            link_close(bits, which, max_bits, label, members[part])
        return
    # Seen from any point, partners' distances differ by max_bits at most: compare neighbours in that order only.
    distance = np.bitwise_count(bits[members] ^ bits[members[0]]).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    members, distance = members[order], distance[order]
    for at in range(0, len(members), 256):
        rows = members[at : at + 256]
        end = np.searchsorted(distance, distance[min(at + 255, len(members) - 1)] + max_bits, side="right")
        i, j = np.nonzero(np.bitwise_count(bits[rows][:, None] ^ bits[members[at:end]][None, :]) <= max_bits)
        merge_labels(label, rows[i], members[at + j])


def fingerprint_groups(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """``bits`` and ``component_id`` of every fingerprint in ``marks`` (``doc_id``, ``bits``).

    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach. Equal fingerprints are taken together
    first. Each task returns one link per fingerprint to its local group, not
    the pairs.
    """
    distinct = materialize(marks.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"))
    count = distinct.count()
    levels = min(TOP_LEVELS, max(0, int(np.ceil(np.log2(max(count, 1) / LEAF_SIZE)))))
    sample = distinct.select("bits").orderBy(F.xxhash64("bits"), "bits").limit(LEAF_SAMPLE << levels).toPandas()["bits"] if levels else []
    sample = np.array(sample, np.int64).view(np.uint64)
    radius = max_bits // 2
    trees = [grow(half(sample, which), radius, levels) for which in (0, 1)]

    @F.pandas_udf("array<long>")
    def leaves(rows: pd.Series) -> pd.Series:
        bits = rows.to_numpy(np.int64).view(np.uint64)
        found: list[list[int]] = [[] for _ in range(len(bits))]
        for which, tree in enumerate(trees):
            for leaf, members in deal(half(bits, which), tree, radius, np.arange(len(bits))):
                for i in members.tolist():
                    found[i].append(2 * leaf + which)
        return pd.Series(found)

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id", ignore_index=True)
        label = np.arange(len(rows))
        link_close(rows["bits"].to_numpy(np.int64).view(np.uint64), int(key[0]) % 2, max_bits, label, np.arange(len(rows)))
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(rows))]

    dealt = distinct.select(F.explode(leaves("bits")).alias("leaf"), "doc_id", "bits")
    groups = connected_components(dealt.groupBy("leaf").applyInPandas(link, "a long, b long"))
    return distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select("bits", F.coalesce("component", "doc_id").alias("component_id"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows and ids give a row each. A row with a null ``doc_id`` joins
    the group of its fingerprint, but never names one. An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    marks = materialize(with_fingerprints(docs, shingle_words))
    groups = fingerprint_groups(marks, max_bits)
    return marks.join(groups, "bits", "left").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group left, that with the smallest ``doc_id``.

    Null ids come last. Among rows with equal ids, a hash of all columns but
    maps decides.
    """
    columns = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind]
    # Two hashes tell rows apart: ids may be null or repeated.
    row = F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")).alias("row")
    marks = materialize(with_fingerprints(docs, shingle_words, row))
    # Fingerprints stand for themselves here, since one id may have several.
    groups = fingerprint_groups(marks.select(F.col("bits").alias("doc_id"), "bits"), max_bits)
    firsts = marks.groupBy("bits").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first"))
    kept = firsts.join(groups, "bits").groupBy("component_id").agg(F.min("first").alias("first")).select("first.row")
    distinct = docs.select(F.struct("*").alias("doc"), row).dropDuplicates(["row"])
    return distinct.join(kept, "row", "left_semi").select("doc.*")
