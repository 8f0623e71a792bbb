"""Document log-probabilities from a subword lattice.

A word can be cut into vocabulary pieces in many ways. The model weights them
all: every piece has a probability, a segmentation has the product of its
pieces', and the word has the sum over its segmentations, which a forward
recursion in log space gives. A word seen in training is one more edge of its
lattice, from end to end, with its discounted frequency. What the discount takes
from seen words is what the pieces share out, so all words' probabilities sum
to one.

The pieces come from a public vocabulary, most frequent first. Their
probabilities start from that order and are then fitted to the corpus.
"""

from __future__ import annotations

import json
import math
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoledger.llm.bpe import byte_letters, portions, read_vocabulary
from promoledger.session import materialize

#: Words with at least this share of the training tokens, 20,000 at most, are scored where they are found.
FREQUENT_SHARE = 1 / 20_000
FIT_ROUNDS = 2
#: Texts tokenised together, in bytes, and lattice cells computed together.
PORTION, CELLS = 30_000_000, 3_000_000
#: Words whose lattices are computed in one go.
WORDS = 100_000
#: Longer words are walked one by one, without a table of their pieces.
LONG_WORD = 500


def text_words(text: bytes) -> list[bytes]:
    """Runs of bytes other than ASCII white space, A-Z lower-cased."""
    return text.lower().split()


class Pieces:
    """The vocabulary's pieces: those inside a word and those that end one, each with a number."""

    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        suffix, letters = model["end_of_word_suffix"], {c: b for b, c in byte_letters().items()}
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for piece, number in model["vocab"].items():
            ends = piece.endswith(suffix)
            piece = piece.removesuffix(suffix)
            if all(c in letters for c in piece):
                (self.final if ends else self.inner)[bytes(letters[c] for c in piece)] = number
        self.size = max(model["vocab"].values()) + 1
        self.longest = max(map(len, (*self.inner, *self.final)))

    @cached_property
    def table(self) -> PieceTable:
        return PieceTable(self)

    @cached_property
    def beginnings(self) -> set[bytes]:
        """All that a piece can begin with."""
        return {piece[:n] for pieces in (self.inner, self.final) for piece in pieces for n in range(1, len(piece) + 1)}

    def first_scores(self) -> np.ndarray:
        """Log-probabilities that fall with the place in the vocabulary."""
        share = np.zeros(self.size)
        for number in (*self.inner.values(), *self.final.values()):
            share[number] = 1 / (number + 10)
        return log_shares(share)


def log_shares(weights: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(weights / weights.sum())


@lru_cache(maxsize=2)
def pieces_of(spec: str) -> Pieces:
    return Pieces(spec)


class PieceTable:
    """Looks many byte strings up at once. They are given by codes, which grow by a byte at a time.

    The codes are 64-bit hashes, so two strings practically never share one.
    """

    BITS, FACTOR, SPREAD = 18, 0x100000001B3, 0x9E3779B97F4A7C15
    #: Added as a last byte to pieces that end a word.
    END = 300

    def __init__(self, pieces: Pieces):
        size = 1 << self.BITS
        self.codes, self.numbers = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        for known, end in ((pieces.inner, []), (pieces.final, [self.END])):
            for piece, number in known.items():
                code = 0
                for byte in [*piece, *end]:
                    code = (code * self.FACTOR + byte + 1) % (1 << 64)
                slot = (code * self.SPREAD % (1 << 64)) >> (64 - self.BITS)
                while self.numbers[slot] >= 0:
                    slot = (slot + 1) % size
                self.codes[slot], self.numbers[slot] = code, number

    def longer(self, codes: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
        return codes * np.uint64(self.FACTOR) + (byte + np.uint64(1))

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of the piece with each code; -1 for none."""
        slots = (codes * np.uint64(self.SPREAD)) >> np.uint64(64 - self.BITS)
        found, other = self.numbers[slots], self.codes[slots] != codes
        taken = np.flatnonzero(other & (found >= 0))
        found[other] = -1
        while len(taken):  # another piece has the slot; the next ones follow
            slots[taken] = (slots[taken] + np.uint64(1)) % np.uint64(len(self.codes))
            there, same = self.numbers[slots[taken]], self.codes[slots[taken]] == codes[taken]
            found[taken[same]] = there[same]
            taken = taken[~same & (there >= 0)]
        return found


class Lattices:
    """The segmentations of words of one length."""

    def __init__(self, words: list[bytes], pieces: Pieces):
        self.n, count = len(words[0]), len(words)
        letters, table = np.frombuffer(b"".join(words), np.uint8).reshape(count, self.n).T.astype(np.uint64), pieces.table
        self.edges = {}  # by end and start: the piece's number for each word, -1 for none
        for start in range(self.n):
            codes = np.zeros(count, np.uint64)
            for end in range(start + 1, min(self.n, start + pieces.longest) + 1):
                codes = table.longer(codes, letters[end - 1])
                at = table.find(table.longer(codes, np.uint64(table.END)) if end == self.n else codes)
                if at.max() >= 0:
                    self.edges[end, start] = at
        self.count = count

    def forward(self, scores: np.ndarray) -> list[np.ndarray]:
        """``scores`` has -inf at its end, for missing pieces. The last item is the words' log-probability."""
        out = [np.zeros(self.count)] + [np.full(self.count, -np.inf) for _ in range(self.n)]
        for (end, start), at in self.edges.items():
            np.logaddexp(out[end], out[start] + scores[at], out=out[end])
        return out

    def expected(self, scores: np.ndarray) -> np.ndarray:
        """How often each piece is used, summed over the words and weighted over segmentations."""
        forward = self.forward(scores)
        backward = [np.full(self.count, -np.inf) for _ in range(self.n)] + [np.zeros(self.count)]
        total = np.zeros(len(scores))
        for (end, start), at in reversed(self.edges.items()):
            through = scores[at] + backward[end]
            total += np.bincount(at % len(scores), np.exp(forward[start] + through - forward[-1]), len(scores))
            np.logaddexp(backward[start], through, out=backward[start])
        return total[:-1]


class LongWord:
    """The segmentations of one long word. Its edges are looked up in each walk, not kept."""

    def __init__(self, word: bytes, pieces: Pieces):
        self.word, self.pieces = word, pieces

    def edges(self, start: int) -> Iterator[tuple[int, int]]:
        """End and number of each piece that begins at ``start``."""
        word, n = self.word, len(self.word)
        inner, final, begins = self.pieces.inner, self.pieces.final, self.pieces.beginnings
        for end in range(start + 1, n + 1):
            part = word[start:end]
            if part not in begins:
                return
            piece = (final if end == n else inner).get(part)
            if piece is not None:
                yield end, piece

    def _forward(self, scores: array) -> array:
        out = array("d", [-math.inf]) * (len(self.word) + 1)
        out[0] = 0.0
        for start in range(len(self.word)):
            so_far = out[start]
            if so_far > -math.inf:
                for end, piece in self.edges(start):
                    out[end] = log_sum(out[end], so_far + scores[piece])
        return out

    def forward(self, scores: np.ndarray) -> list[np.ndarray]:
        """As for :class:`Lattices`, the last item only."""
        return [np.array([self._forward(array("d", scores))[-1]])]

    def expected(self, scores: np.ndarray) -> np.ndarray:
        listed = array("d", scores)
        forward = self._forward(listed)
        backward = array("d", [-math.inf]) * len(forward)
        backward[-1] = 0.0
        total = array("d", bytes(8 * (len(listed) - 1)))
        for start in range(len(self.word) - 1, -1, -1):
            for end, piece in self.edges(start):
                through = listed[piece] + backward[end]
                if through > -math.inf:
                    total[piece] += math.exp(forward[start] + through - forward[-1])
                    backward[start] = log_sum(backward[start], through)
        return np.array(total)


def log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b)), for numbers of which one is finite."""
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


def lattices(words: list[bytes], pieces: Pieces) -> Iterator[tuple[np.ndarray, Lattices | LongWord]]:
    """Lattices of words of equal length, with the words' places in ``words``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(same) and lengths[same[0]] > LONG_WORD:
            yield from ((same[i : i + 1], LongWord(words[same[i]], pieces)) for i in range(len(same)))
        elif len(same):
            cells = max(1, int(lengths[same[0]]) * min(int(lengths[same[0]]), pieces.longest))
            step = max(1, CELLS // cells)
            for at in range(0, len(same), step):
                part = same[at : at + step]
                yield part, Lattices([words[i] for i in part], pieces)


def larger(batches: Iterator[pd.DataFrame], rows: int = WORDS) -> Iterator[pd.DataFrame]:
    """The same rows in batches of ``rows`` or more, which spares array operations on a few words each."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held, ignore_index=True)
            held = []
    if held:
        yield pd.concat(held, ignore_index=True)


def _with_none(scores: np.ndarray) -> np.ndarray:
    return np.append(scores, -np.inf)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count``, its number in the rows with ``trains``, for every word of ``docs`` (``text``, ``trains``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for text, trains in zip(batch.column("text"), batch.column("trains").to_pylist()):
                found = text_words(text.as_py())
                if trains:
                    seen.update(found)
                else:
                    for word in found:
                        seen.setdefault(word, 0)
            yield pa.record_batch({"word": pa.array(seen.keys(), pa.binary()), "count": pa.array(seen.values(), pa.int64())})

    return docs.select("text", "trains").mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit_pieces(words: DataFrame, spec, rounds: int) -> np.ndarray:
    """Log-probabilities of the pieces, fitted to the distinct words of ``words``.

    Each round replaces a piece's probability by its share in the weighted
    segmentations of all words. Words count once, not by frequency: pieces
    are needed for words that training has not seen.
    """
    scores = Pieces(spec.value).first_scores()
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], scores=scores) -> Iterator[pd.DataFrame]:
            known, total = pieces_of(spec.value), np.zeros(len(scores))
            for rows in larger(batches):
                for _, lattice in lattices(rows["word"].to_list(), known):
                    total += lattice.expected(_with_none(scores))
            at = np.flatnonzero(total)
            yield pd.DataFrame({"piece": at, "uses": total[at]})

        # One row per piece of the vocabulary at most. Rounding makes the sum independent of its order.
        uses = words.mapInPandas(expect, "piece long, uses double").groupBy("piece").agg(F.sum(F.col("uses").cast("decimal(28,6)")).cast("double").alias("uses")).toPandas()
        weights = np.where(np.isfinite(scores), 0.01, 0.0)
        weights[uses["piece"]] += uses["uses"]
        scores = log_shares(weights)
    return scores


def score_texts(docs: DataFrame, trains: Column, vocabulary: str) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) with a model of the rows where ``trains`` holds.

    Returns ``doc_id``; ``n_tokens``, words and one end; ``n_known``, those
    seen in training; ``train_tokens``; ``base_score``, the log10 probability
    by words with one added to all counts; and ``score``, that by the lattice.
    ``vocabulary`` is the path of a ``tokenizers`` BPE file with word ends.

    A null text counts as empty: an end only. Rows for which ``trains`` is
    null are not learned from. Ids should be unique; rows that share one get
    the mean over them, which for repeated rows is the right value. Without
    training rows all words are scored by their pieces.

    Frequent words are scored where they are found. For the others, each
    distinct word is scored once, and joined to the documents that hold it.
    Words may be of any length; memory grows with the longest by about 20 bytes for each of its own.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = materialize(count_words(docs))
    ends = docs.where("trains").count()
    seen = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v"), F.count_if(F.col("count") == 1).alias("once"), F.count_if(F.col("count") == 2).alias("twice")
    ).first()
    tokens, types = seen["n"] + ends, seen["v"] + (ends > 0)
    # The usual discount from the numbers of words seen once and twice.
    discount = seen["once"] / (seen["once"] + 2 * seen["twice"]) if seen["once"] else 0.5
    discount = min(0.95, max(0.05, discount))
    spare = discount * seen["v"] / tokens if seen["v"] else 0.5
    end_score = np.log10(ends / tokens) if ends else np.log10(0.5)
    end_base = np.log10((ends + 1) / (tokens + types + 1))
    scores = fit_pieces(counts.where("count > 0").select("word"), spec, FIT_ROUNDS)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(spec.value)
        for rows in larger(batches):
            by_pieces = np.full(len(rows), -np.inf)
            for places, lattice in lattices(rows["word"].to_list(), pieces):
                by_pieces[places] = lattice.forward(_with_none(scores))[-1]
            count = rows["count"].to_numpy(float)
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(count - discount, 0) / max(1, tokens))
            both = np.logaddexp(whole, np.log(spare) + by_pieces) / np.log(10)
            yield rows.assign(known=(count > 0).astype("int64"), base=np.log10((count + 1) / (tokens + types + 1)), score=both)

    scored = materialize(counts.mapInPandas(score, "word binary, count long, known long, base double, score double"))
    # By their share, there can't be more than 1 / FREQUENT_SHARE of them.
    often = scored.where(F.col("count") > max(1, tokens * FREQUENT_SHARE)).toPandas()
    measures = ("known", "base", "score")
    frequent = docs.sparkSession.sparkContext.broadcast(({w: i for i, w in enumerate(often["word"])}, often[[*measures]].to_numpy(float)))
    at_end = (int(ends > 0), end_base, end_score)

    def find_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with what its end and frequent words add up to, and one for each other word with the texts that hold it."""
        known, values = frequent.value
        for batch in batches:
            ids, first = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in portions((t.as_py() for t in batch.column("text")), PORTION):
                number: defaultdict = defaultdict(None, known)
                number.default_factory = number.__len__
                sizes, sums, rare = np.zeros(len(texts), np.int64), np.zeros((len(texts), len(measures))), []
                for i, text in enumerate(texts):
                    found = np.fromiter(map(number.__getitem__, text_words(text)), np.int32)
                    sizes[i], often = len(found), found < len(known)
                    sums[i] = values[found[often]].sum(axis=0) + at_end
                    rare.append(found[~often] - len(known))
                owner = np.repeat(np.arange(len(texts)), [len(r) for r in rare])
                pairs, times = np.unique(np.concatenate(rare) * np.int64(len(texts)) + owner, return_counts=True)
                edges = np.searchsorted(pairs, np.arange(len(number) - len(known) + 1) * len(texts))
                named = pa.array(ids[first : first + len(texts)], pa.int64(), from_pandas=True)
                # No word holds a space, so a text's own row joins none. Different names spread these rows.
                names = [b" %d %d" % (i, n) for i, n in enumerate(sizes.tolist(), first)]
                others = len(number) - len(known)
                columns = {
                    "word": pa.array([*names, *islice(number, len(known), None)], pa.binary()),
                    "docs": pa.ListArray.from_arrays(pa.array(np.append(np.arange(len(texts)), len(texts) + edges), pa.int32()), pa.concat_arrays([named, named.take(pa.array(pairs % len(texts)))])),
                    "times": pa.ListArray.from_arrays(pa.array(np.append(np.arange(len(texts)), len(texts) + edges), pa.int32()), pa.array(np.append(np.ones(len(texts)), times).astype(np.int32))),
                    "n_tokens": pa.concat_arrays([pa.array(sizes + 1, pa.int64()), pa.nulls(others, pa.int64())]),
                }
                columns |= {f"own_{m}": pa.concat_arrays([pa.array(sums[:, i]), pa.nulls(others, pa.float64())]) for i, m in enumerate(measures)}
                yield pa.record_batch(columns)
                first += len(texts)

    found = docs.select("doc_id", "text").mapInArrow(find_words, "word binary, docs array<long>, times array<int>, n_tokens long, own_known double, own_base double, own_score double")
    found = found.join(scored.drop("count"), "word", "left")
    each = found.select("n_tokens", *[F.coalesce(f"own_{m}", m).alias(m) for m in measures], F.inline(F.arrays_zip("docs", "times")))
    sums = each.groupBy(F.col("docs").alias("doc_id")).agg(
        F.count("n_tokens").alias("rows"), F.sum("n_tokens").alias("n_tokens"), *[F.sum(F.col(m) * F.col("times")).alias(m) for m in measures]
    )
    mean = lambda c: F.col(c) / F.col("rows")
    return sums.select(
        "doc_id",
        mean("n_tokens").cast("long").alias("n_tokens"),
        mean("known").cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        mean("base").alias("base_score"),
        mean("score").alias("score"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")
