"""Ranked search for the documents that share the most telling terms with given texts.

The terms of all items form one Aho-Corasick automaton, which is broadcast and
run over every document. It finds all terms in one pass over the text,
however many there are, so no index of the documents is built. Terms and texts have
a space at both ends of every word; a term is never found inside a longer one.

Documents are scanned twice: once to count how many hold each term, and once
to score them. A task keeps only its best documents of each item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoledger.llm.bpe import portions

#: Pairs of an item and a term that one automaton serves; more are searched for in several scans.
PAIRS = 200_000
#: Bytes of text scanned together, and sums (documents times items, or terms) held at once.
PORTION, SUMS = 2_000_000, 2_000_000

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Terms:
    """The automaton of some items' terms, and which items each term belongs to."""

    def __init__(self, pairs: list[tuple[int, str]]):
        self.items = sorted({item for item, _ in pairs})
        self.terms = sorted({term for _, term in pairs})
        number, place = {t: i for i, t in enumerate(self.terms)}, {x: i for i, x in enumerate(self.items)}
        links = np.array(sorted((number[t], place[x]) for x, t in pairs), np.int64).reshape(-1, 2)
        self.item_of = links[:, 1]
        self.begin = np.searchsorted(links[:, 0], np.arange(len(self.terms) + 1))

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found

    def count(self, automaton: ahocorasick.Automaton, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """The texts' numbers of words, then a text, a term and its occurrences for every pair that occurs."""
        plain = [t.translate(_PLAIN) for t in texts]
        sizes = np.array([len(p.split()) for p in plain], np.int64)
        hits = [np.fromiter(map(itemgetter(1), automaton.iter(f" {p.decode('utf-8', 'surrogateescape')} ")), np.int64) for p in plain]
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hits])
        pairs, times = np.unique(owner * len(self.terms) + np.concatenate(hits), return_counts=True)
        return sizes, pairs // len(self.terms), pairs % len(self.terms), times

    def sums(self, texts: int, owner: np.ndarray, term: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Points of every text (row) for every item (column), summed over the item's terms."""
        share = self.begin[term + 1] - self.begin[term]
        at = np.arange(share.sum()) + np.repeat(self.begin[term] - np.cumsum(share) + share, share)
        cell = np.repeat(owner, share) * len(self.items) + self.item_of[at]
        # Whole numbers below 2^53 are exact as doubles.
        return np.bincount(cell, np.repeat(points, share), texts * len(self.items)).reshape(texts, -1).astype(np.int64)


def keep_best(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows (``item``, ``doc_id``, ``score``) of each item."""
    rows = rows.sort_values(["item", "score", "doc_id"], ascending=[True, False, True], ignore_index=True)
    return rows[rows.groupby("item").cumcount() < k]


def _top_of_block(docs: DataFrame, pairs: list[tuple[int, str]], k: int) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(Terms(pairs))
    terms = shipped.value

    def count_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, held = shipped.value, np.zeros(len(shipped.value.terms) + 2, np.int64)
        automaton = known.automaton()
        for rows in batches:
            for texts in portions(rows["text"], PORTION):
                sizes, _, term, _ = known.count(automaton, texts)
                held[:-2] += np.bincount(term, minlength=len(held) - 2)
                held[-2:] += np.count_nonzero(sizes), sizes.sum()
        at = np.flatnonzero(held)
        yield pd.DataFrame({"term": at, "held": held[at]})

    counted = docs.select("text").mapInPandas(count_documents, "term long, held long").groupBy("term").agg(F.sum("held").alias("held"))
    held = np.zeros(len(terms.terms) + 2, np.int64)
    for row in counted.collect():  # one row for each of the automaton's terms at most
        held[row["term"]] = row["held"]
    *holders, documents, words = held.tolist()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders], np.int64)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shipped.value
        automaton, wide = known.automaton(), max(len(known.items), len(known.item_of) // 4)
        best, least = pd.DataFrame({"item": [], "doc_id": [], "score": []}, dtype="int64"), np.ones(len(known.items), np.int64)
        for rows in batches:
            ids, first = rows["doc_id"].to_numpy(), 0
            for texts in portions(rows["text"], PORTION):
                sizes, owner, term, times = known.count(automaton, texts)
                length = 50 + 50 * sizes * documents // max(words, 1)
                points = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[owner]))
                step = max(1, SUMS // wide)
                for low in range(0, len(texts), step):
                    high = min(low + step, len(texts))
                    part = slice(*np.searchsorted(owner, [low, high]))
                    sums = known.sums(high - low, owner[part] - low, term[part], points[part])
                    text, item = np.nonzero(sums >= least)
                    found = pd.DataFrame({"item": item, "doc_id": ids[first + low + text], "score": sums[text, item]})
                    best = keep_best(pd.concat([best, found]), k)
                    full = best.groupby("item")["score"].agg(["size", "min"])
                    full = full[full["size"] == k]
                    least[full.index] = full["min"]
                first += len(texts)
        yield best.assign(item=np.array(known.items, np.int64)[best["item"]])

    return docs.where("doc_id is not null").mapInPandas(score, "item long, doc_id long, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score``: the ``k`` best documents for each row of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms are runs of
    ASCII letters, digits and characters beyond ASCII; A-Z are lower-cased. A
    term adds more to the score the fewer documents hold it, the more often
    the document does, and the shorter the document is. Only scores above 0
    count, and equal ones are ranked by ``doc_id``.

    Null and empty texts have no terms. Items without terms, and with a null
    id, have no result; rows that share an ``item_id`` are one item with the
    terms of all. Repeated documents are ranked each; those with a null id
    are counted, but not ranked. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    blocks = max(1, -(-terms.count() // PAIRS))
    parts = [docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")]
    for block in range(blocks):
        pairs = [tuple(r) for r in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()]
        if pairs:
            parts.append(_top_of_block(docs, pairs, k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select(F.col("item").alias("item_id"), "rank", "doc_id", "score")
