"""Ranked search, shared windows and periodic runs against brute force on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from promoledger.llm import lexical_search, shared_windows, word_runs

ODD = [None, "", " \t\n", "one", "A--b_c ÉÉ é,Ünï ß 日本 a", "x" * 50_000, "a " * 20_000, "\x00 \x1c\x1d a\x85b c"]
CLASHING = ", 1 AS score, 2 AS runs, 3 AS words, 4 AS spans, 5 AS minimiser, 6 AS first, 7 AS item"


def documents(spark, rows):
    spark.createDataFrame(rows, "doc_id long, text string").createOrReplaceTempView("made_up")
    return spark.sql(f"SELECT *{CLASHING} FROM made_up")


def ranked(docs, items, k):
    """The ranking by its definition, one item and document at a time."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counts = [(d, Counter(terms(t))) for d, t in docs]
    holders = Counter(t for _, c in counts for t in c)
    n, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    for item, text in items:
        scores = []
        for doc, c in counts:
            score = 0
            for term in set(terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[term] + 1)))
                length = 50 + 50 * c.total() * n // total
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * length))
            if score and doc is not None:
                scores.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("pairs, sums", [(200_000, 2_000_000), (25, 3)])
def test_ranking_equals_its_definition(spark, monkeypatch, pairs, sums):
    monkeypatch.setattr(lexical_search, "PAIRS", pairs)
    monkeypatch.setattr(lexical_search, "SUMS", sums)
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("a", "E", "ö")] + ["ba-ba", "B"]
    text = lambda n: " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, n)))
    docs = [*enumerate(ODD), *((100 + i, text(40)) for i in range(150)), (None, "rare ba"), (100, "rare ba"), (100, "rare ba")]
    items = [(i, text(6)) for i in range(12)] + [(50, "rare a é"), (51, None), (52, "unheard"), (53, "a a A")]
    found = lexical_search.top_documents(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 7))


def test_search_over_empty_tables(spark):
    none, one = documents(spark, []), documents(spark, [(1, "a")])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.top_documents(none, items).count() == 0 == lexical_search.top_documents(one, items.limit(0)).count()


def without_earlier(docs, window):
    split = {d: (t or "").encode().split() for d, t in docs}
    first = {}
    for d in sorted(split):
        for i in range(len(split[d]) - window + 1):
            first.setdefault(tuple(split[d][i : i + window]), d)
    for d, words in split.items():
        gone = {i + j for i in range(len(words) - window + 1) if first[tuple(words[i : i + window])] < d for j in range(window)}
        yield d, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("crowd", [shared_windows.CROWD, 30])
def test_windows_of_earlier_documents_go(spark, crowd):
    rng = random.Random(7)
    words = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(n)]
    line, passages = words(15), [words(rng.randint(10, 40)) for _ in range(6)]
    docs = list(enumerate(ODD))
    for i in range(120):
        parts = [words(rng.randint(0, 20)), rng.choice(passages), line, words(rng.randint(0, 20)), rng.choice(passages)]
        docs.append((100 + i, " ".join(w for p in parts for w in p)))
    docs += [(500 + i, docs[-1][1]) for i in range(30)]
    found = shared_windows.remove_shared_windows(documents(spark, docs), crowd=crowd).collect()
    assert sorted(map(tuple, found)) == sorted(without_earlier(docs, 13))


def test_window_buckets_are_even_and_sorted_in_parts(monkeypatch):
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(3000)) for _ in range(400)).encode() for _ in range(100)]
    key = shared_windows.packed_strings(texts, 13, 3)[0]
    sizes = np.bincount((key.view(np.uint64) >> np.uint64(60)).astype(int), minlength=16)
    assert sizes.max() < 1.3 * sizes.mean()
    # Windows with a common minimiser are told apart by a longer one.
    phrase = [b" ".join(b"%d" % (rng.randrange(3000) if i % 20 > 2 else i // 20 % 8) for i in range(400)) for _ in range(100)]
    key = shared_windows.packed_strings(phrase, 13, 3)[0]
    crowded = np.array([k for k, n in Counter(key.tolist()).items() if n > 50])
    assert len(crowded) and max(Counter(shared_windows.packed_strings(phrase, 13, 3, crowded)[0].tolist()).values()) < 50

    docs, sorted_at_once = [(i, t) for i, t in enumerate(texts + texts[:50])], []
    first_documents = shared_windows.first_documents
    monkeypatch.setattr(shared_windows, "PART", 500)
    monkeypatch.setattr(shared_windows, "first_documents", lambda strings, *a: sorted_at_once.append(len(strings)) or first_documents(strings, *a))
    packed = shared_windows.pack(13, 3, 1, crowded[:0], crowded[:0])
    batch = pa.record_batch({"doc_id": [d for d, _ in docs], "text": [t for _, t in docs]})
    runs = shared_windows.sort_bucket(pd.concat(b.to_pandas() for b in packed([batch])), 13)
    assert runs.groupby("doc_id")["windows"].sum().to_dict() == {100 + i: 388 for i in range(50)}
    assert max(sorted_at_once) < 1000


def test_shared_windows_with_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(20)))
    found = shared_windows.remove_shared_windows(documents(spark, [(1, text), (1, text), (None, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 20)]
    assert shared_windows.remove_shared_windows(documents(spark, [])).count() == 0


def all_runs(words):
    """Every period is tried from every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            stretch = words[start : at + period]
            if at > start and len(stretch) >= max(6, 4 * period) and not any(stretch[:-q] == stretch[q:] for q in range(1, period)):
                found.append((start, len(stretch), period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    docs = [*enumerate(ODD[:-2]), (90, "a " * 3000), (91, "a " * 3000), (None, "b a b a b a b a")]
    for i in range(1500):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 70))
        start = rng.randrange(len(words))
        period = 1 + (len(words) - start) // rng.randint(3, 10)
        docs.append((100 + i, " ".join(words[:start] + [words[start + j % period] for j in range(len(words) - start)])))
    found = {r["doc_id"]: r for r in word_runs.collapse_runs(documents(spark, docs)).collect()}
    for doc, text in docs:
        words = (text or "").encode().split()
        runs = all_runs(words) if doc not in (90, 91) else [(0, 3000, 1)]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in found[doc]["runs"]] == runs, text
        assert found[doc]["n_words"] == len(words)
        assert found[doc]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert word_runs.collapse_runs(documents(spark, [])).count() == 0


def test_tree_finds_the_next_value_of_an_interval():
    import numpy as np

    rng = np.random.default_rng(1)
    values = rng.permutation(100)
    low = rng.integers(0, 100, 500)
    high, after = low + rng.integers(0, 101 - low), rng.integers(0, 128, 500)
    found = word_runs.WaveletTree(values).successor(low, high, after)
    assert found.tolist() == [min((v for v in values[a:b].tolist() if v > x), default=-1) for a, b, x in zip(low, high, after)]
