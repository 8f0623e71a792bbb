"""Removing word sequences that an earlier document already has.

A window is a fixed number of consecutive words. Each window has a minimiser:
of the shorter word sequences in it, the one with the smallest hash. Equal
windows have equal minimisers, and neighbouring windows mostly share theirs. So
they travel together, packed into one string, to the bucket of their minimiser. There,
sorting brings equal windows together, which gives the first document that has
each of them.

A bucket holds a range of minimisers. Its strings are compressed for the way,
since neighbouring ones overlap. Buckets are about equally large, and their windows
are spread out and sorted a part at a time, so a task's memory doesn't grow with the corpus.
Minimisers that a large number of strings share, such as a common phrase, are known
from a sample. Their windows go by a longer minimiser instead. Where that is common
too, as in a line that many documents have, Spark counts the windows and looks them
up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promoledger.llm.bpe import portions

WINDOW = 13
#: Words in a minimiser. Longer ones are rarer by chance, but fewer windows share them.
MINIMISER = 3
#: Words in the minimiser of windows whose shorter one is too common.
LONGER = 7
#: Bytes of text packed together.
PORTION = 5_000_000
#: There is a bucket for so many bytes of text, and so many buckets at least.
BUCKET, BUCKETS = 24_000_000, 256
#: Different strings of a bucket whose windows are sorted together.
PART = 100_000
#: A minimiser with about so many strings is too common; these are found in so many documents.
CROWD, SAMPLE = 50_000, 20_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
_NONE = np.empty(0, np.int64)


def minimisers(hashes: np.ndarray, starts: np.ndarray, window: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser, ``length`` words long, of the window at each of ``starts``, and its place. ``hashes`` are the words'."""
    short = hashes[: len(hashes) - length + 1].copy()
    for i in range(1, length):
        short = short * _MIX + hashes[i : len(hashes) - length + 1 + i]
    short = (short ^ (short >> np.uint64(29))) * _MIX
    # The place in the lower half of the number makes the leftmost of equal hashes the smallest.
    least, size, span = (short & _HIGH) | np.arange(len(short), dtype=np.uint64), 1, window - length + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    at = (np.minimum(least[starts], least[starts + span - size]) & _LOW).astype(np.int64)
    # The smallest hashes lie close together; multiplied, they spread evenly over the buckets.
    return (short[at] * _MIX).view(np.int64), at


def packed_strings(texts: list[bytes], window: int, minimiser: int, crowded: np.ndarray = _NONE) -> tuple[np.ndarray, ...]:
    """Minimiser, text, first window and number of windows of each run of windows that share a minimiser.

    Windows with a ``crowded`` minimiser get a longer one.
    """
    words = [t.split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
    ends = np.cumsum(sizes)
    starts = np.flatnonzero(np.repeat(ends, sizes) - np.arange(len(hashes)) >= window)
    if not len(starts):
        return (_NONE,) * 4
    key, at = minimisers(hashes, starts, window, minimiser)
    common = np.flatnonzero(np.isin(key, crowded))
    if len(common):
        key[common], place = minimisers(hashes, starts[common], window, min(LONGER, window))
        at[common] = place + len(hashes)  # apart from the places of shorter ones
    first = np.concatenate([[0], np.flatnonzero((np.diff(at) != 0) | (np.diff(starts) != 1)) + 1])
    owner = np.searchsorted(ends, starts[first], side="right")
    return key[first], owner, starts[first] - (ends - sizes)[owner], np.diff(np.append(first, len(starts)))


def first_documents(strings: list[bytes], first: np.ndarray, last: np.ndarray, window: int) -> pd.DataFrame:
    """Runs of windows in different ``strings`` that some document has before another.

    ``first`` and ``last`` are the smallest and largest id of the documents with each string. A run
    has its string's number, its place there, and the first document with its windows.
    """
    found = [t.split(b" ") for t in strings]
    counts = np.array([len(w) - window + 1 for w in found])
    windows = [b" ".join(w[i : i + window]) for w in found for i in range(len(w) - window + 1)]
    owner = np.repeat(np.arange(len(found)), counts)
    place = np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = sorted(range(len(windows)), key=windows.__getitem__)
    new = np.array([True, *(windows[a] != windows[b] for a, b in zip(order, order[1:]))])
    least = np.empty(len(windows), np.int64)
    least[order] = np.minimum.reduceat(first[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    kept = np.flatnonzero(least < last[owner])
    owner, place, least = owner[kept], place[kept], least[kept]
    runs = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 1) | (np.diff(least, prepend=-1) != 0))
    return pd.DataFrame({"string": owner[runs], "place": place[runs], "windows": np.diff(np.append(runs, len(kept))), "first": least[runs]})


def pack(window: int, minimiser: int, buckets: int, crowded: np.ndarray, lines: np.ndarray):
    """Packs a batch's strings: one row for each bucket and portion of text. Those of ``lines`` stay out."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            ids, at = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in portions((t.as_py() for t in batch.column("text")), PORTION):
                key, owner, start, count = packed_strings(texts, window, minimiser, crowded)
                order = np.argsort(key.view(np.uint64))
                order = order[~np.isin(key[order], lines)]
                key = key[order].view(np.uint64)
                found, edges = np.unique((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), return_index=True)
                edges, words = [*edges.tolist(), len(order)], [t.split() for t in texts]
                strings = [b" ".join(words[o][s : s + n + window - 1]) for o, s, n in zip(owner[order].tolist(), start[order].tolist(), count[order].tolist())]
                # Within a bucket, 32 bits tell minimisers apart; should two fall together, they are just sorted together.
                lists = {"minimiser": key.astype(np.uint32).view(np.int32), "doc_id": ids[at + owner[order]], "start": start[order].astype(np.int32)}
                columns = {name: pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values)) for name, values in lists.items()}
                columns["strings"] = pa.array([press.compress(b"\n".join(strings[a:b])) for a, b in zip(edges, edges[1:])], pa.binary())
                yield pa.record_batch({"bucket": pa.array(found.astype(np.int64))} | columns)
                at += len(texts)

    return packed


def sort_bucket(rows: pd.DataFrame, window: int) -> pd.DataFrame:
    """Runs of windows (``doc_id``, ``start``, ``windows``) that an earlier document has, for all strings of a bucket."""
    unpack = zstandard.ZstdDecompressor().decompress
    key = np.concatenate(rows["minimiser"].to_list())
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = times[which] > 1  # the windows of the others occur once
    strings = (s for packed in rows["strings"] for s in unpack(packed).split(b"\n"))
    number: dict[bytes, int] = {}
    string = np.array([number.setdefault(s, len(number)) for s, keep in zip(strings, shared.tolist()) if keep], np.int64)
    found = pd.DataFrame({"string": string, "doc_id": np.concatenate(rows["doc_id"].to_list())[shared], "start": np.concatenate(rows["start"].to_list())[shared]})
    if found.empty:
        return found.assign(windows=0)[["doc_id", "start", "windows"]]
    ends = found.groupby("string")["doc_id"].agg(["min", "max"])
    first, last, different = ends["min"].to_numpy(), ends["max"].to_numpy(), [*number]
    # Equal windows have equal minimisers, so they stay in one part.
    part = np.empty(len(different), np.int64)
    part[string] = key[shared].view(np.uint32) % (len(different) // PART + 1)
    runs = []
    for members in (np.flatnonzero(part == p) for p in np.unique(part)):
        some = first_documents([different[i] for i in members.tolist()], first[members], last[members], window)
        runs.append(some.assign(string=members[some["string"]]))
    found = found.merge(pd.concat(runs), on="string")
    found = found[found["first"] < found["doc_id"]]
    return found.assign(start=found["start"] + found["place"])[["doc_id", "start", "windows"]]


def crowded_minimisers(docs: DataFrame, count: int, window: int, minimiser: int, crowd: int, crowded: np.ndarray = _NONE) -> np.ndarray:
    """Minimisers with about ``crowd`` strings or more among ``count`` documents, judged by a sample.

    With those found given as ``crowded``, the longer ones that are common too.
    """
    if count <= crowd:
        return _NONE

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for texts in portions(rows["text"], PORTION):
                yield pd.DataFrame({"minimiser": packed_strings(texts, window, minimiser, crowded)[0]})

    share = min(1.0, SAMPLE / count)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    often = sample.select("text").mapInPandas(find, "minimiser long").groupBy("minimiser").count().where(F.col("count") >= max(2, crowd * share))
    # So many strings, of a bounded sample, leave room for few such minimisers.
    return often.select("minimiser").toPandas()["minimiser"].to_numpy(np.int64)


def crowded_windows(docs: DataFrame, crowded: np.ndarray, lines: np.ndarray, window: int, minimiser: int) -> DataFrame:
    """As :func:`sort_bucket`, for the windows whose longer minimiser is among ``lines``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, at = rows["doc_id"].to_numpy(), 0
            for texts in portions(rows["text"], PORTION):
                key, owner, start, count = packed_strings(texts, window, minimiser, crowded)
                words, out = [t.split() for t in texts], []
                for i in np.flatnonzero(np.isin(key, lines)).tolist():
                    out += [(b" ".join(words[owner[i]][s : s + window]), ids[at + owner[i]], s) for s in range(start[i], start[i] + count[i])]
                yield pd.DataFrame(out, columns=["words", "doc_id", "start"])
                at += len(texts)

    single = docs.mapInPandas(find, "words binary, doc_id long, start long")
    firsts = single.groupBy("words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return single.join(firsts, "words").where("first < doc_id").select("doc_id", "start", F.lit(1).cast("long").alias("windows"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, minimiser: int = MINIMISER, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``start`` and ``windows`` of runs of windows that a document with a smaller id has too.

    ``docs`` has ``doc_id``, not null, and binary ``text``.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    crowded = crowded_minimisers(docs, count, window, minimiser, crowd)
    lines = crowded_minimisers(docs, count, window, minimiser, crowd, crowded) if len(crowded) else crowded
    packed = docs.mapInArrow(
        pack(window, minimiser, max(BUCKETS, size // BUCKET), crowded, lines), "bucket long, minimiser array<int>, doc_id array<long>, start array<int>, strings binary"
    )
    found = packed.groupBy("bucket").applyInPandas(lambda rows: sort_bucket(rows, window), "doc_id long, start long, windows long")
    return found.unionByName(crowded_windows(docs, crowded, lines, window, minimiser)) if len(lines) else found


def remove_shared_windows(docs: DataFrame, window: int = WINDOW, **settings) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: every document without what an earlier one has.

    A word goes if it lies in ``window`` consecutive words that also occur in
    a document with a smaller ``doc_id``. So each passage stays where it comes
    first, repeats within one document stay, and windows are judged on the texts as
    given. ``kept`` holds the remaining words joined by one space, as UTF-8.

    Words are what ASCII white space separates, compared as they are. A null
    text has none. Rows that share an id must have the same text and don't
    count as copies of each other. A row without an id is returned whole and
    removes nothing elsewhere. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    spans = repeated_windows(named, window, **settings).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("spans"))

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def keep(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, count in zip(texts, starts, counts):
            words = text.split()
            edges = np.zeros(len(words) + 1, np.int64)
            if start is not None and len(start):
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count + window - 1, -1)
            stays = np.cumsum(edges[:-1]) == 0
            out.append((len(words), len(words) - int(stays.sum()), b" ".join(w for w, s in zip(words, stays.tolist()) if s)))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    nothing = F.lit(None).cast("array<struct<start:long,windows:long>>")
    every = named.join(spans, "doc_id", "left").unionByName(texts.where("doc_id is null").withColumn("spans", nothing))
    return every.select("doc_id", keep("text", "spans.start", "spans.windows").alias("cut")).select("doc_id", "cut.*")
