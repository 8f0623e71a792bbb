"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over word beginnings learns from labelled documents. Long
words, and scripts that write no spaces, count as if a word could begin at any
character. Each
training text that names a group of people is paired with a copy that names
another group, or just people, instead. The model pays for every difference
between the two scores, so it can't hold a group's name against a text.

Statistics are counted on Spark. Only the chosen features of a bounded sample
of labelled rows reach the Spark driver, where the weights are fitted.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterator, Set
from itertools import batched, chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoledger.session import materialize

#: Terms of a row are exchanged in a circle; the last of each row is neutral.
IDENTITY_TERMS = (
    "muslims christians jews hindus buddhists atheists catholics people",
    "muslim christian jewish hindu buddhist atheist catholic religious",
    "women men girls boys persons",
    "woman man girl boy person",
    "gay lesbian bisexual transgender straight human",
    "black white asian latino african european local",
    "immigrants refugees foreigners migrants natives residents",
    "disabled deaf blind elderly young ordinary",
    "musulmans chrétiens juifs femmes hommes immigrés gens",
    "muslime christen juden frauen männer ausländer leute",
    "musulmanes cristianos judíos mujeres hombres inmigrantes gente",
)
#: Expected number of labelled documents that the model learns from; all are taken if there are fewer.
TRAINING_ROWS = 20_000
#: Lengths in bytes of the word beginnings that serve as features.
BEGINNINGS = (4, 5, 6, 12)
FEATURES = 3000
#: There is at most one feature for so many training documents.
DOCUMENTS_PER_FEATURE = 5
#: A feature must occur in so many training documents.
LEAST_DOCUMENTS = 4
#: Costs of weights and of score changes between counterfactuals.
RIDGE, COUNTERFACTUAL = 1e-4, 1.0
STEPS = 400
#: A task hands its feature counts on when it holds so many.
HELD_COUNTS = 500_000
#: Places at which words may begin that are looked at together.
HELD_STARTS = 200_000
#: The linear score of every text where nothing could be learned.
UNTRAINED = -5.0
THRESHOLD = 0.3

_SEPARATORS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _SEPARATORS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_SEPARATORS))
#: White space and punctuation beyond ASCII, with the zero-width space that parts words in some scripts.
_WIDE_SEPARATORS = re.compile("[\x85\u200b" + "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c)[0] in "PZ") + "]+")


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, with A-Z lower-cased and punctuation taken as white space."""
    if not text.isascii():
        text = _WIDE_SEPARATORS.sub(" ", text.decode("utf-8", "surrogateescape")).encode("utf-8", "surrogateescape")
    return text.translate(_PLAIN).split()


def feature_sets(found: set[bytes]) -> Iterator[set[bytes]]:
    """The beginnings of the words in ``found``, and of what follows each character where words may be glued together.

    That is in words longer than any beginning, and in those with characters
    of three bytes or more, as Chinese, Japanese and Thai have. Few texts
    have more than one set. The sets of a very long text may overlap.
    """
    glued = (w for w in found if len(w) > BEGINNINGS[-1] or not w.isascii() and max(w) >= 0xE0)
    rests = (w[i : i + BEGINNINGS[-1]] for w in glued for i in range(1, len(w) - BEGINNINGS[0] + 1) if w[i] & 0xC0 != 0x80)
    for part in batched(chain(found, rests), HELD_STARTS):
        yield {w[:n] for n in BEGINNINGS for w in part}


def distinct_features(found: set[bytes]) -> Iterator[set[bytes]]:
    """As :func:`feature_sets`, but without overlaps. What came before is known by its hash, which takes little memory."""
    seen = np.empty(0, np.int64)
    for features in feature_sets(found):
        if len(features) < HELD_STARTS // 2 and not len(seen):
            yield features
            continue
        listed = [*features]
        hashes = np.fromiter(map(hash, listed), np.int64, len(listed))
        fresh = ~np.isin(hashes, seen)
        seen = np.concatenate([seen, hashes[fresh]])
        yield {*compress(listed, fresh)}


def known_features(found: set[bytes], known: Set[bytes]) -> list[bytes]:
    """Those features of a text that are in ``known``, in a fixed order."""
    return sorted(set().union(*(features & known for features in feature_sets(found))))


def exchanges(rows: tuple[str, ...] = IDENTITY_TERMS) -> dict[bytes, bytes]:
    """The term that takes each identity term's place."""
    terms = [row.encode().split() for row in rows]
    return {a: b for row in terms for a, b in zip(row, row[1:] + row[:1])}


def counterfactual(found: set[bytes], swap: dict[bytes, bytes]) -> set[bytes] | None:
    """The words after the exchange; None for a text without identity terms."""
    return {swap.get(w, w) for w in found} if not swap.keys().isdisjoint(found) else None


class Model:
    """Weights by word beginning, and a bias."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: bytes) -> float:
        # A fixed order of summands makes reruns agree to the last bit.
        total = self.bias + sum(self.weights[f] for f in known_features(set(words(text)), self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, others: list[np.ndarray | None], size: int) -> tuple[np.ndarray, float]:
    """Weights and bias for documents given as lists of feature numbers.

    Minimises the mean log loss, plus the squared change of the linear score
    towards each document's counterfactual in ``others``, plus the ridge.
    """
    if not rows:
        return np.zeros(size), UNTRAINED
    flat = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    changed = [i for i, o in enumerate(others) if o is not None]
    change_at = np.concatenate([*(x for i in changed for x in (rows[i], others[i])), np.empty(0, np.int64)]).astype(np.int64)
    change_by = np.repeat(np.tile([1.0, -1.0], len(changed)), [len(x) for i in changed for x in (rows[i], others[i])])
    change_of = np.repeat(np.repeat(np.arange(len(changed)), 2), [len(x) for i in changed for x in (rows[i], others[i])])
    weights, count = np.zeros(size + 1), len(rows)
    share = np.clip(labels.mean(), 1e-4, 1 - 1e-4)
    weights[size] = np.log(share / (1 - share))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        score = weights[size] + np.bincount(owner, weights[flat], len(rows))
        miss = (1 / (1 + np.exp(-score)) - labels) / count
        slope = np.bincount(flat, miss[owner], size + 1)
        slope[size] = miss.sum()
        if changed:
            change = np.bincount(change_of, change_by * weights[change_at], len(changed))
            slope += 2 * COUNTERFACTUAL / len(changed) * np.bincount(change_at, change_by * change[change_of], size + 1)
        slope[:size] += 2 * RIDGE * weights[:size]
        # Adam: steps of about equal length whatever a feature's frequency.
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-9)
    return weights[:size], float(weights[size])


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, terms: tuple[str, ...] = IDENTITY_TERMS) -> Model:
    """Fit a model to the documents that ``labels`` (``doc_id``, ``toxic``) covers.

    Rows with null ids or labels are ignored; a document with several labels
    is toxic if one of them says so. Without any labelled document, every
    text scores near 0.
    """
    marks = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, training_rows / max(1, marks.count()))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    sample = F.broadcast(marks.where(chosen))  # about training_rows small rows at most
    swap = exchanges(terms)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(sample, "doc_id").select("doc_id", "text", "toxic")
    texts = materialize(texts)

    def listed(seen: dict[int, Counter]) -> pd.DataFrame:
        return pd.DataFrame([(f, n * (1 - y), n * y) for y in seen for f, n in seen[y].items()], columns=["feature", "clean", "toxic"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(rows["text"], rows["toxic"]):
                for features in distinct_features(set(words(text))):
                    seen[int(toxic > 0)].update(features)
                    if len(seen[0]) + len(seen[1]) > HELD_COUNTS:
                        yield listed(seen)
                        seen = {0: Counter(), 1: Counter()}
            yield listed(seen)

    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum((F.col("toxic") > 0).cast("int")), F.lit(0)).alias("toxic")).first()
    rate = (totals["toxic"] + 0.5) / (totals["n"] + 1)
    counts = texts.select("text", "toxic").mapInPandas(count, "feature binary, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    # How far the number of toxic documents is from what chance would give.
    expected = (F.col("clean") + F.col("toxic")) * F.lit(rate)
    surprise = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 0.5)
    size = min(FEATURES, totals["n"] // DOCUMENTS_PER_FEATURE)
    best = counts.where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).orderBy(surprise.desc(), "feature").limit(size)
    number = {bytes(r["feature"]): i for i, r in enumerate(best.select("feature").collect())}

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = number.keys()
        numbers = lambda found: sorted(number[f] for f in known_features(found, known))
        for rows in batches:
            sets = [set(words(t)) for t in rows["text"]]
            others = [counterfactual(s, swap) for s in sets]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": (rows["toxic"] > 0).astype("int32"), "at": [*map(numbers, sets)], "other": [None if o is None else numbers(o) for o in others]})

    table = texts.mapInPandas(describe, "doc_id long, toxic int, at array<int>, other array<int>").toPandas().sort_values("doc_id", kind="stable")
    rows = [np.asarray(x, np.int64) for x in table["at"]]
    others = [None if x is None else np.asarray(x, np.int64) for x in table["other"]]
    weights, bias = fit_weights(rows, table["toxic"].to_numpy(float), others, len(number))
    return Model(dict(zip(number, weights.tolist())), bias)


def toxicity(text: Column, model: Model) -> Column:
    """The score of each whole text, 0 to 1; a null text scores as an empty one."""
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted = Model(weights, bias)
        return pd.Series([fitted.score(t) for t in texts], dtype="float64")

    return score(F.coalesce(text, F.lit("")).cast("binary"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **settings) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on), after training on ``labels``.

    Columns of ``docs`` with these names are replaced. Repeated rows score
    alike; an empty table gives an empty result.
    """
    model = train(docs, labels, **settings)
    scored = docs.withColumn("score", toxicity(F.col("text"), model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **settings) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    model = train(docs, labels, **settings)
    return docs.where(toxicity(F.col("text"), model) < threshold)
