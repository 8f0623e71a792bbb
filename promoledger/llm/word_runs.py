"""Finding stretches of text that repeat with a fixed period, and collapsing them to one period.

A run is a stretch in which words ``period`` apart are the same, at least four
periods long. Every run with a period of more than half of, and at most, b words
holds a block of b words whose start is a multiple of b/2 and which starts
again exactly one period later, not sooner. So it is enough to ask,
for dyadic b, where each block next occurs within the b places after it.

Blocks that occur more than once are intervals of the document's suffix array. A
wavelet tree over that array answers which place in an interval comes next
after a given one. The distance is the period that the progression of the
block's occurrences must have; comparing words that far apart then gives the
run's ends. Many documents are searched together, each within itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoledger.llm.bpe import portions

#: A run has so many periods, and so many words, at least.
PERIODS, WORDS = 4, 6
#: The shortest blocks. Runs of all periods up to it hold one, since they have ``WORDS`` words or more.
SHORTEST = 4
#: Bytes of text searched together.
PORTION = 300_000


class WaveletTree:
    """Numbers below 2^``bits``, split by their bits from the highest on, for queries over intervals."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in reversed(range(self.bits)):
            high = (values >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(high)]))
            self.zeros.append(len(values) - int(high.sum()))
            values = values[np.argsort(high, kind="stable")]

    def successor(self, low: np.ndarray, high: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The smallest value above ``after`` in each interval [low, high); -1 for none."""
        return self._smallest(low, high, self._count(low, high, after + 1))

    def _count(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values of the interval are below the limit."""
        total = np.where(limit >> self.bits > 0, high - low, 0)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            a, b = ones[low], ones[high]
            up = (limit >> bit) & 1 == 1
            total += np.where(up & (limit >> self.bits == 0), high - low - b + a, 0)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return total

    def _smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value with so many smaller ones in the interval."""
        none, value = rank >= high - low, np.zeros(len(low), np.int64)
        rank = np.where(none, 0, rank)
        for bit, ones, zeros in zip(reversed(range(self.bits)), self.ones, self.zeros):
            a, b = ones[low], ones[high]
            up = rank >= high - low - b + a
            value |= up.astype(np.int64) << bit
            rank = np.where(up, rank - (high - low - b + a), rank)
            low, high = np.where(up, zeros + a, low - a), np.where(up, zeros + b, high - b)
        return np.where(none, -1, value)


def _grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts the keys, and where each key's group begins and ends in it."""
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.diff(key[order], prepend=key[order[:1]] - 1))
    ends = np.append(new[1:], len(key))
    begin, end = np.empty(len(key), np.int64), np.empty(len(key), np.int64)
    begin[order], end[order] = np.repeat(new, ends - new), np.repeat(ends, ends - new)
    return order, begin, end


def next_blocks(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of dyadic blocks that start again within their length, with the distance.

    ``words`` has a number per word.
    """
    # Classes of equal blocks, of one word, then two, and so on; only places whose block occurs again stay.
    places, key, size, levels = np.arange(len(words)), words, 1, []
    while len(places):
        _, begin, end = _grouped(key)
        again = end - begin > 1
        places, name = places[again], begin[again]
        if size >= SHORTEST and len(places):
            levels.append((size, places, name))
        # A block of twice the length is two neighbouring ones; if the second is unique, so is the whole.
        class_of = np.full(len(words) + size, -1, np.int64)
        class_of[places] = name
        after = class_of[places + size]
        places, name, after = places[after >= 0], name[after >= 0], after[after >= 0]
        key, size = (name << 32) | after, 2 * size
    if not levels:
        return
    # The suffix array of these places: sorted by their shortest block, then by ever longer ones.
    _, suffixes, _ = levels[0]
    ranks = []
    for _, places, name in levels:
        rank = np.full(len(words), -1, np.int64)
        rank[places] = name
        ranks.append(rank[suffixes])
    suffixes = suffixes[np.lexsort(ranks[::-1])]
    tree = WaveletTree(suffixes)
    where = np.empty(len(words), np.int64)
    where[suffixes] = np.arange(len(suffixes))
    for size, places, name in levels:
        # Blocks of one class stand together in the suffix array.
        at = np.sort(where[places])
        order = np.argsort(where[places])
        new = np.flatnonzero(np.diff(name[order], prepend=-1))
        ends = np.append(new[1:], len(at))
        low, high = np.repeat(at[new], ends - new), np.repeat(at[ends - 1] + 1, ends - new)
        places = places[order]
        asked = places % (size // 2) == 0
        found = tree.successor(low[asked], high[asked], places[asked])
        near = (found >= 0) & (found - places[asked] <= size)
        yield places[asked][near], (found - places[asked])[near]


def find_runs(words: np.ndarray) -> np.ndarray:
    """``start``, ``length`` and ``period`` of all runs, one per row, sorted by start and period."""
    found = [np.stack(x, axis=1) for x in next_blocks(words)]
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.int64)
    out = []
    for period in np.unique(pairs[:, 1]).tolist():
        # Where words differ from those one period on; the last place always does.
        breaks = np.flatnonzero(np.append(words[:-period] != words[period:], True))
        at = np.searchsorted(breaks, np.unique(pairs[pairs[:, 1] == period, 0]))
        at = np.unique(at)
        start = np.where(at > 0, breaks[at - 1] + 1, 0)
        out.append(np.stack([start, breaks[at] - start + period, np.full(len(at), period)], axis=1))
    runs = np.concatenate(out) if out else np.empty((0, 3), np.int64)
    runs = runs[runs[:, 1] >= np.maximum(WORDS, PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[bytes]) -> list[tuple[int, list[tuple[int, int, int]], bytes]]:
    """Each text's number of words, its runs, and the text that is left when runs are cut to one period."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    # Each text numbers its words anew and ends with a number of its own, so no block is found in two texts.
    fresh, parts = count(), []
    for words in split:
        known: defaultdict = defaultdict(fresh.__next__)
        parts += [np.fromiter(map(known.__getitem__, words), np.int64, len(words)), np.array([next(fresh)])]
    ids, ends = np.concatenate(parts), np.cumsum(sizes)
    begins = ends - sizes + np.arange(len(texts))
    runs = find_runs(ids)
    owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(edges) == 0
    runs[:, 0] -= begins[owner]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    out = []
    for i, words in enumerate(split):
        own = [tuple(r) for r in runs[first[i] : first[i + 1]].tolist()]
        if own:
            words = [w for w, s in zip(words, stays[begins[i] : begins[i] + len(words)].tolist()) if s]
        out.append((int(sizes[i]), own, b" ".join(words)))
    return out


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every document.

    ``runs`` lists start, length and smallest period (in words) of every
    stretch of ``WORDS`` or more words that repeats ``PERIODS`` times or more and
    can't be extended, by start and period. ``collapsed`` is the text, as UTF-8, with only
    the first period of each run left, and words joined by one space.

    Words are what ASCII white space separates. Null and empty texts have
    none. Every row is judged by itself, also repeated rows and those with a null id.
    Other columns are ignored.
    """

    @F.pandas_udf("n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [r for texts in portions(rows, PORTION) for r in runs_of_texts(texts)]
            as_rows = [(n, [{"start": s, "length": l, "period": p} for s, l, p in runs], left) for n, runs, left in found]
            yield pd.DataFrame(as_rows, columns=["n_words", "runs", "collapsed"])

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", search(text).alias("found")).select("doc_id", "found.*")
