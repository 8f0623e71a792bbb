"""Byte-pair encoding by speculation, and decoding.

A word's encoding is guessed first: the longest vocabulary piece from the
left, again and again. Such a guess equals the result of the merge rules
exactly if every two neighbours in it are compatible, that is, if no merge rule
would ever have joined text across their border. All borders of many words
are checked together with array operations; only words that fail go through
the merge rules one by one.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE. The file is
read by the Spark driver and shipped to the tasks.
"""

from __future__ import annotations

import gc
import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Texts are split into words in portions of about this many characters, to bound a task's memory.
PORTION = 1_000_000
#: Encodings of so many different words are kept from one portion to the next.
KEPT_WORDS = 400_000
#: Longer words are merged with a queue of places instead of a scan for each merge.
LONG_WORD = 100
NO_RULE = 1 << 60


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte: printable Latin-1 as itself, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in printable else next(rest)) for b in range(256)}


class WordEncoder:
    """Encodes single words; see the module's text for the method."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        self.vocab, self.suffix, self.spelling = vocab, suffix, byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        size = max(vocab.values()) + 1
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            whole, a, b = vocab[a + b], vocab[a], vocab[b]
            if self.rank[whole] >= 0 or max(self.rank[a], self.rank[b]) >= rank:
                raise ValueError("the merge rules build a piece twice or before its parts")
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
            self.merged[a, b] = rank, whole
        joined = np.array([(a * size + b, r) for (a, b), (r, _) in self.merged.items()], np.int64).reshape(-1, 2)
        self.joined = joined[np.argsort(joined[:, 0])]
        self.size = size
        # Pieces that the merge rules would spell otherwise when they stand alone are never guessed.
        built = np.flatnonzero(self.rank >= 0)
        built = built[np.argsort(self.rank[built])]
        whole = np.ones(size, bool)
        whole[built] = self.compatible(self.left[built], self.right[built], self.rank[built])
        for t in built.tolist():
            whole[t] &= whole[self.left[t]] and whole[self.right[t]]
        self.guesses = {piece: i for piece, i in vocab.items() if whole[i]}
        self.longest = max(map(len, self.guesses), default=0)
        # How long a piece that begins with three letters and doesn't end a word can be.
        self.reach: dict[str, int] = {}
        for piece in self.guesses:
            if not (suffix and piece.endswith(suffix)):
                self.reach[piece[:3]] = max(len(piece), self.reach.get(piece[:3], 0))

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins piece ``a`` to the piece ``b`` after it, for arrays of such pairs.

        Going back in time, the later of the two pieces at the border is taken
        apart. A rule that joins the pieces at the border would have been
        applied if it came before the merge just taken back; of equal rules,
        the leftmost is applied first. ``until``: only rules before this one count.
        """
        fine = np.ones(len(a), bool)
        at = np.arange(len(a))
        limit = np.full(len(a), NO_RULE) if until is None else until
        while len(at):
            key = a * self.size + b
            spot = np.minimum(np.searchsorted(self.joined[:, 0], key), len(self.joined) - 1) if len(self.joined) else None
            if spot is None:
                break
            clash = (self.joined[spot, 0] == key) & (self.joined[spot, 1] < limit)
            fine[at[clash]] = False
            ra, rb = self.rank[a], self.rank[b]
            on = ~clash & ((ra >= 0) | (rb >= 0))
            at, a, b, ra, rb = at[on], a[on], b[on], ra[on], rb[on]
            first = ra > rb
            limit = np.where(first, ra, rb + 1)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return fine

    def spell(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join(map(self.spelling.__getitem__, word.encode()))

    def guess(self, word: str) -> list[int] | None:
        """The longest pieces from the left; None where no piece fits."""
        out, at, end, known, reach = [], 0, len(word), self.guesses, self.reach
        while at < end:
            piece = known.get(word[at:] + self.suffix) if end - at <= self.longest else None
            if piece is not None:
                out.append(piece)
                return out
            for stop in range(min(end - bool(self.suffix), at + reach.get(word[at : at + 3], 2)), at, -1):
                piece = known.get(word[at:stop])
                if piece is not None:
                    out.append(piece)
                    at = stop
                    break
            else:
                return None
        return out

    def merge(self, word: str) -> list[int]:
        """Apply the merge rules: always the first rule that fits, at its leftmost place."""
        parts = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.suffix]]
        return self._merge_long(parts) if len(parts) > LONG_WORD else self._merge_short(parts)

    def _merge_short(self, parts: list[int]) -> list[int]:
        none, rule = (NO_RULE, 0), self.merged.get
        rules = [rule(pair, none) for pair in zip(parts, parts[1:])]
        while rules and (best := min(rules)) is not none:
            i = rules.index(best)
            parts[i : i + 2] = [best[1]]
            del rules[i]
            if i:
                rules[i - 1] = rule((parts[i - 1], parts[i]), none)
            if i < len(rules):
                rules[i] = rule((parts[i], parts[i + 1]), none)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        queue = []

        def offer(i: int) -> None:
            j = after[i] if i >= 0 else -1
            if j >= 0 and (rule := self.merged.get((parts[i], parts[j]))):
                heapq.heappush(queue, (rule[0], i, parts[i], parts[j], rule[1]))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, a, b, whole = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = whole, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The pieces of each word: guess all, check all borders at once, merge what fails."""
        spelled = [self.spell(w) for w in words]
        out = [self.guess(w) for w in spelled]
        lengths = np.array([len(x or ()) for x in out])
        flat = np.fromiter(chain.from_iterable(filter(None, out)), np.int64)
        owner = np.repeat(np.arange(len(out)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        broken = {*owner[inside[~self.compatible(flat[inside], flat[inside + 1])]].tolist()}
        broken |= {i for i, x in enumerate(out) if x is None}
        for i in broken:
            out[i] = self.merge(spelled[i])
        return out


def without_pieces(config: dict) -> Tokenizer:
    """The vocabulary's normalizer and decoder; its pieces would only take memory."""
    return Tokenizer.from_str(json.dumps(config | {"added_tokens": [], "post_processor": None, "model": config["model"] | {"vocab": {}, "merges": []}}))


class TextEncoder:
    """Splits texts into words as the vocabulary file says, and encodes them."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model, splitter = config["model"], config["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or splitter["type"] != "Split" or not (splitter["behavior"] == "Removed" and splitter["invert"]):
            raise ValueError("expected a BPE vocabulary whose words are the matches of a pattern")
        self.words = WordEncoder(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        pattern = splitter["pattern"]["Regex"]
        self.find = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.normal = without_pieces(config).normalizer
        # Where ASCII letters are only lower-cased, Python does the same faster.
        self.lowers = self.normal and all(self.normal.normalize_str(chr(c)) == chr(c).lower() for c in range(33, 127))
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.forget()

    def forget(self) -> None:
        self.known = {text: i for i, text in enumerate(self.added)}
        self.pool = np.array([*self.added.values()], np.int32)
        self.ends = np.arange(len(self.added) + 1)

    def split(self, text: str) -> list[str]:
        """The words of a text; added tokens stand for themselves."""
        parts = self.special.split(text) if self.special else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            out += [part] if i % 2 else self.find(self.normalized(part))
        return out

    def normalized(self, text: str) -> str:
        if self.lowers and text.isascii():
            return text.lower()
        return self.normal.normalize_str(text) if self.normal else text

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.known) > KEPT_WORDS:
            self.forget()
        split = [self.split(t) for t in texts]
        new = [*({w for words in split for w in words} - self.known.keys())]
        if new:
            # Python looks for cycles each time some hundred lists are made. There are none in these.
            collects = gc.isenabled()
            gc.disable()
            try:
                ids = self.words.encode(new)
            finally:
                if collects:
                    gc.enable()
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])
        out = []
        for words in split:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            start, length = self.ends[at], self.ends[at + 1] - self.ends[at]
            last = np.cumsum(length)
            where = np.arange(last[-1] if len(last) else 0) + np.repeat(start - last + length, length)
            out.append(self.pool[where])
        return out


@lru_cache(maxsize=2)
def text_encoder(spec: str) -> TextEncoder:
    return TextEncoder(spec)


def portions(texts: Iterable[str], limit: int = PORTION) -> Iterator[list[str]]:
    """Consecutive texts of about ``limit`` characters together; a longer text comes alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add ``ids_col``, the token ids of every whole text (array of int), to ``docs``.

    ``vocabulary`` is the path of the vocabulary file. A null or empty text has
    no ids. Repeated rows are encoded each; a column that already bears the
    name ``ids_col`` is replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = text_encoder(spec.value)
        for texts in batches:
            for part in portions(texts):
                yield pd.Series(encoder.encode(part), dtype=object)

    return docs.withColumn(ids_col, encode(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


def round_trip(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``, as :func:`encode_texts` does, and ``decoded``, as :func:`decode_ids`, in one pass over the texts."""
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, (tokens, join) = text_encoder(spec.value), token_texts(spec.value)
        for texts in batches:
            for part in portions(texts):
                ids = encoder.encode(part)
                yield pd.DataFrame({"ids": ids, "decoded": [join(tokens[x].tolist()) for x in ids]})

    rest = [c for c in docs.columns if c not in ("ids", "decoded")]
    coded = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("doc"), both(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("coded"))
    return coded.select("doc.*", "coded.*")


def decode_ids(docs: DataFrame, vocabulary: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add ``text_col``, the tokens that ``ids_col`` names, as the vocabulary's own decoder joins them.

    A vocabulary without a decoder has its tokens joined by one space. No ids,
    or null, give an empty text. Unknown and null ids are left out.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens, join = token_texts(spec.value)
        for rows in batches:
            yield pd.Series([join(tokens[ids[(ids >= 0) & (ids < len(tokens))]].tolist()) for ids in rows], dtype=object)

    ids = F.filter(F.coalesce(F.col(f"`{ids_col}`"), F.array().cast("array<int>")), lambda i: i.isNotNull())
    return docs.withColumn(text_col, decode(ids))


@lru_cache(maxsize=2)
def token_texts(spec: str):
    """The token of each id, and the function that joins tokens into a text."""
    config = json.loads(spec)
    known = config["model"]["vocab"] | {t["content"]: t["id"] for t in config["added_tokens"]}
    tokens = np.full(max(known.values()) + 1, "", object)
    for token, i in known.items():
        tokens[i] = token
    decoder = without_pieces(config).decoder
    return tokens, decoder.decode if decoder else " ".join
