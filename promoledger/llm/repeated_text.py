"""Removing long passages that occur more than once, anywhere in a collection.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else. Finding these strings takes three steps:

1. Every string of that length holds shorter ones; the one with the smallest
   hash is its anchor. Equal strings have equal anchors, so only text around
   anchors that occur twice can repeat. Neighbouring strings with the same
   anchor form one segment.
2. Segments that are equal as a whole are taken together. If an anchor has one
   such text only, that text repeats from end to end, or not at all.
3. Where an anchor stands in different texts, these are dealt out by anchor. Each task
   builds the Burrows-Wheeler transform of its texts and extends intervals
   backwards, breadth first. That derives the common prefixes of neighbouring
   suffixes by increasing length. It stops at ``length``: borders not found by
   then separate suffixes that share that many bytes or more.

An anchor with very many different texts would be too much for one task. These
are dealt out again, by what stands before the anchor and, separately, by what
follows it: texts that share a string agree on one of the two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promoledger.session import materialize

LENGTH = 200
#: Length of an anchor in bytes, a power of two.
ANCHOR = 32
#: String starts looked at together, in a text or in several.
PORTION = 250_000
#: Text in a transform, and the most different texts of one anchor that go into one.
SHARD_BYTES, SHARD_TEXTS = 250_000, 4000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on, built from halves."""
    hashes, size = (text.astype(np.uint64) + np.uint64(1)) * _MIX, 1
    while size < ANCHOR:
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))) * _MIX + hashes[size:]
        size *= 2
    return (hashes ^ (hashes >> np.uint64(29))) * _MIX


def segments(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first and last start of each run of strings with one anchor.

    ``starts`` are the places in ``text``, ascending, at which whole strings start.
    """
    hashes = _anchor_hashes(np.frombuffer(text, np.uint8))
    # The place in the lower half of the number makes the leftmost of equal hashes the smallest.
    least, size, span = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), 1, length - ANCHOR + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    anchors = (np.minimum(least[starts], least[starts + span - size]) & _LOW).astype(np.int64)
    new = np.flatnonzero((np.diff(anchors) != 0) | (np.diff(starts) != 1)) + 1
    first, last = np.concatenate([[0], new]), np.concatenate([new - 1, [len(starts) - 1]])
    return hashes[anchors[first]].view(np.int64), starts[first], starts[last]


def find_segments(length: int):
    """The function that lists the segments of a batch of documents."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            part: list[tuple[int, int, bytes]] = []
            size = 0
            for doc, text in zip(rows["doc_id"], rows["text"]):
                for at in range(0, len(text) - length + 1, PORTION):
                    part.append((doc, at, text[at : at + PORTION + length - 1]))
                    size += len(part[-1][2])
                    if size >= PORTION:
                        yield _segments_of(part, length)
                        part, size = [], 0
            if part:
                yield _segments_of(part, length)

    return find


def _segments_of(part: list[tuple[int, int, bytes]], length: int) -> pd.DataFrame:
    text = b"".join(t for _, _, t in part)
    sizes = np.array([len(t) for _, _, t in part])
    begins = np.cumsum(sizes) - sizes
    starts = np.concatenate([np.arange(b, b + n - length + 1) for b, n in zip(begins, sizes)])
    anchor, first, last = segments(text, starts, length)
    owner = np.searchsorted(begins, first, side="right") - 1
    whole = [xxh64_intdigest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
    docs, offsets = np.array([d for d, _, _ in part], np.int64), np.array([a for _, a, _ in part])
    return pd.DataFrame(
        {"anchor": anchor, "whole": np.array(whole, np.uint64).view(np.int64), "doc_id": docs[owner], "start": first - begins[owner] + offsets[owner], "size": (last - first + length).astype(np.int32)}
    )


def sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the text's rotations, sorted by their first ``depth`` bytes at least."""
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | np.roll(text, -i)
    size = 8
    while True:
        order = np.argsort(key)
        if size >= depth:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])]).astype(np.uint64)
        key = (rank << np.uint64(32)) | np.roll(rank, -size)
        size *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``text``: whether the ``length`` bytes from there on also start elsewhere (cyclically).

    Interval expansion on the Burrows-Wheeler transform. An interval holds the
    sorted rotations that start with one string. Extended by a byte before
    that string, it becomes the interval of the longer one, whose end is a
    border between rotations. A border first reached with k bytes separates
    rotations that share k - 1.
    """
    n = len(text)
    order = sorted_rotations(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    back = np.empty(n, np.int64)  # where the rotation that starts one byte earlier is
    back[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    following, preceding = np.full(n, n), np.full(n, -1)  # the next and last place with the same byte before
    following[by_byte[:-1][same]], preceding[by_byte[1:][same]] = by_byte[1:][same], by_byte[:-1][same]
    open_ = np.ones(n + 1, bool)
    open_[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        place = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        # The first and the last rotation for each byte before the string bound the longer string's interval.
        new_low = np.sort(back[place[preceding[place] < np.repeat(low, sizes)]])
        new_high = np.sort(back[place[following[place] >= np.repeat(high, sizes)]]) + 1
        fresh = open_[new_high]
        open_[new_high] = False
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
    repeated = np.empty(n, bool)
    repeated[order] = open_[:-1] | open_[1:]
    return repeated


def runs(marks: np.ndarray, length: int) -> list[int]:
    """Starts and sizes, in turn, of the stretches that strings starting at the marks cover."""
    at = np.flatnonzero(marks)
    if not len(at):
        return []
    cut = np.flatnonzero(np.diff(at) > length)
    first, last = at[np.concatenate([[0], cut + 1])], at[np.concatenate([cut, [len(at) - 1]])]
    return np.stack([first, last - first + length], axis=1).ravel().tolist()


def compare_texts(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """The repeated stretches of each of a task's texts."""
    rows = rows.drop_duplicates(["anchor", "whole"])  # a text dealt out in two ways may meet itself
    texts = rows["text"].to_list()
    ends = np.cumsum([len(t) + 1 for t in texts])
    # No UTF-8 text holds the byte between them, so no string of two texts equals one of a text.
    marks = repeated_starts(np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8), length)
    found = [runs(marks[e - len(t) - 1 : e - length], length) for t, e in zip(texts, ends)]
    return pd.DataFrame({"anchor": rows["anchor"], "whole": rows["whole"], "spans": found})


def deal_out(texts: DataFrame, length: int, most: int) -> tuple[DataFrame, DataFrame]:
    """``texts`` with a column ``part``, such that texts that share a string of ``length`` bytes share a part.

    The texts of a part have a stretch in common, at first the anchor. While a part has more
    than ``most`` texts, each of them goes to two smaller parts, with half of what a string has
    besides the stretch added to its left or its right. After some rounds
    the stretch is a whole string. The second table has the places of these, which repeat for sure.
    """

    @F.pandas_udf("int")
    def anchor_place(rows: pd.Series, anchors: pd.Series) -> pd.Series:
        return pd.Series([int(np.argmax(_anchor_hashes(np.frombuffer(t, np.uint8)).view(np.int64) == a)) for t, a in zip(rows, anchors)], dtype="int32")

    parts, few, stretch = texts.withColumn("part", F.col("anchor")), [], ANCHOR
    while True:
        many = materialize(parts.groupBy("part").count().where(F.col("count") > most).select("part"))
        few.append(parts.join(many, "part", "left_anti").select("part", "anchor", "whole", "text") if not many.isEmpty() else parts.select("part", "anchor", "whole", "text"))
        parts = parts.join(many, "part", "left_semi")
        if many.isEmpty() or stretch == length:
            break
        if stretch == ANCHOR:
            parts = parts.withColumn("left", anchor_place("text", "anchor"))
        more = -(-(length - stretch) // 2)
        piece = lambda begin: F.xxhash64("part", begin < F.col("left"), F.substring("text", begin + 1, F.lit(more)))
        before, after = F.col("left") - more, F.col("left") + stretch
        sides = F.array(
            F.when(before >= 0, F.struct(piece(before).alias("part"), before.alias("left"))),
            F.when(after + more <= F.length("text"), F.struct(piece(after).alias("part"), F.col("left"))),
        )
        parts = materialize(parts.select("anchor", "whole", "text", F.inline(F.filter(sides, lambda side: side.isNotNull()))))
        stretch += more
    whole = parts.withColumn("left", F.lit(0)) if stretch == ANCHOR else parts
    return reduce(DataFrame.unionByName, few), whole.select("anchor", "whole", F.array("left", F.lit(length)).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``start`` and ``size`` of stretches of repeated text in ``docs`` (``doc_id``, binary ``text``).

    Stretches of a document may overlap. ``length`` is ``ANCHOR`` or more.
    """
    if length < ANCHOR:
        raise ValueError(f"repeats must have {ANCHOR} bytes at least")
    found = docs.where("doc_id is not null").mapInPandas(find_segments(length), "anchor long, whole long, doc_id long, start long, size int")
    anchors = found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
    anchors = materialize(anchors.where("n > 1").select("anchor", (F.col("least") != F.col("most")).alias("differ")))
    found = materialize(found.join(anchors, "anchor"))
    equal = found.where("not differ").select("doc_id", "start", "size")

    # One text for each of an anchor's different segments. Those with copies repeat from end to end.
    texts = found.where("differ").groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "size")).alias("at"))
    texts = texts.select("anchor", "whole", "copies", "at.*").join(docs, "doc_id").groupBy("anchor", "whole").agg(
        F.max("copies").alias("copies"), F.max(F.expr("substring(text, cast(start + 1 as int), size)")).alias("text")
    )
    texts = materialize(texts)
    total = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    shard = F.pmod(F.xxhash64("part"), F.lit(max(1, total // SHARD_BYTES)))
    parts, same = deal_out(texts, length, SHARD_TEXTS)
    spans = parts.groupBy(shard.alias("shard")).applyInPandas(lambda rows: compare_texts(rows, length), "anchor long, whole long, spans array<int>")

    copied = texts.where("copies > 1").select("anchor", "whole", F.array(F.lit(0), F.length("text")).alias("spans"))
    spans = spans.unionByName(same).unionByName(copied).where(F.size("spans") > 0)
    pairs = F.transform(F.sequence(F.lit(0), F.size("spans") - 2, F.lit(2)), lambda i: F.struct(F.get("spans", i).alias("from"), F.get("spans", i + 1).alias("bytes")))
    mixed = found.where("differ").join(spans, ["anchor", "whole"]).select("doc_id", "start", F.inline(pairs))
    return equal.unionByName(mixed.select("doc_id", (F.col("start") + F.col("from")).alias("start"), F.col("bytes").alias("size")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without repeated text: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    Texts are compared as UTF-8 bytes; a null text counts as empty. All copies
    of a repeat go, also the first. ``n_spans`` counts the stretches removed. Rows that
    share an id must have the same text, and count as copies of each other.
    A row without an id is returned whole. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(rows: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, size in zip(rows, starts, sizes):
            if start is None or not len(start):
                out.append((0, 0, text))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            out.append((int(gone.sum()), int(gone[0]) + int((np.diff(gone.astype(np.int8)) == 1).sum()), np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    joined = texts.join(spans, "doc_id", "left")
    return joined.select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "spans.start", "spans.size").alias("cut")).select("doc_id", "n_bytes", "cut.*")
