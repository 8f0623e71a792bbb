"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promoledger.llm import bpe, lattice_lm, pseudonyms, repeated_text, simhash, source_mixing, toxicity, url_filter

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [
    None, "", " \t\n", "one", "Two words", "the same text as another one", "the same text as another one",
    "İSTANBUL ΑΣ é it's 12345 ...!!! 日本語 \x00\x1c", "<|endoftext|>x<|startoftext|>", "ab" * 4000, "word " * 3000,
]


def documents(spark, texts, **more):
    rows = [(i, t, "de", f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Columns whose names the operators use themselves.
    docs = documents(spark, ODD_TEXTS)
    return docs.withColumns({c: F.lit(1) for c in ("size", "score", "ids", "bits", "component_id", "rule", "place", "spans", "target")})


def test_tokens_equal_the_tokenizers_library(odd_docs):
    out = bpe.decode_ids(bpe.encode_texts(odd_docs, VOCABULARY), VOCABULARY).select("doc_id", "ids", "decoded").collect()
    reference = Tokenizer.from_file(VOCABULARY)
    assert len(out) == len(ODD_TEXTS)
    for r in out:
        ids = reference.encode(ODD_TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == reference.decode(ids, skip_special_tokens=False)


def test_simhash_groups_equal_all_pairs(spark, odd_docs):
    got = {r["doc_id"]: r for r in simhash.simhash_groups(odd_docs).collect()}
    assert got[0]["fingerprint"] == "0" * 16 and {got[i]["component_id"] for i in (0, 1, 2)} == {0}
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    near = [int(b) ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for b in base for _ in range(5)]
    marks = spark.createDataFrame([(i, b) for i, b in enumerate([*map(int, base), *near])], "doc_id long, bits long")
    bits = [*map(int, base), *near]
    want = list(range(len(bits)))
    for _ in range(6):
        for i, a in enumerate(bits):
            want[i] = min(want[j] for j, b in enumerate(bits) if bin(a ^ b).count("1") <= 3)
    found = {r["bits"]: r["component_id"] for r in simhash.fingerprint_groups(marks).collect()}
    assert [found[b] for b in bits] == want


def test_one_row_of_each_near_copy_group_stays(spark, odd_docs):
    copied, other, third = ("the same text as another one", "something else was written here", "no id was ever given to this")
    rows = [(1, copied, "de"), (1, copied, "de"), (1, copied, "fr"), (2, copied, "de"), (None, copied, "de"), (1, other, "de"), (None, other, "de"), (None, third, "de"), (None, third, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = simhash.drop_near_copies(docs).collect()
    assert sorted((r["text"], r["doc_id"]) for r in left) == [(third, None), (other, 1), (copied, 1)]
    assert sorted(left, key=str) == sorted(simhash.drop_near_copies(docs.repartition(5)).collect(), key=str)
    groups = simhash.simhash_groups(odd_docs).where("doc_id = component_id").select("doc_id").collect()
    out = simhash.drop_near_copies(odd_docs)
    assert out.columns == odd_docs.columns and sorted(r["doc_id"] for r in out.collect()) == sorted(r["doc_id"] for r in groups)


def test_upper_tree_levels_lose_no_close_pair():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    bits[1500:] = bits[:1500] ^ np.uint64(1 << 5) ^ np.uint64(1 << 40) ^ np.uint64(1 << 50)
    together = set()
    for which in (0, 1):
        halves = simhash.half(bits, which)
        for _, members in simhash.deal(halves, simhash.grow(halves, 1, 5), 1, np.arange(3000)):
            inside = set(members.tolist())
            together |= {i for i in inside if i < 1500 and i + 1500 in inside}
    assert len(together) == 1500


def test_mix_reaches_targets_and_repeats_exactly(spark, odd_docs):
    docs = documents(spark, [" ".join(["w"] * (i % 40)) for i in range(3000)])
    rows = source_mixing.mix_sizes(docs).collect()
    assert rows and sorted(map(str, rows)) == sorted(map(str, source_mixing.mix_sizes(docs).collect()))
    taken, target, size = Counter(), {}, Counter()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        s = source[r["doc_id"]]
        taken[s] += r["taken"]
        size[s] += r["size"]
        target[s] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) < 200 and target[s] <= 3 * size[s] + 1e-6 for s in target)
    copies = source_mixing.mix_documents(docs).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] for r in copies} == {r["doc_id"]: r["taken"] // r["size"] for r in rows if r["taken"]}
    assert source_mixing.mix_documents(odd_docs).columns == odd_docs.columns


def plain_targets(sizes, weights, most):
    """Shares by weight; whatever a full source can't hold is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left, target = set(), sum(sizes.values()), {}
    while len(full) < len(names):
        open_ = [s for s in names if s not in full]
        target |= {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if target[s] > most * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        full.update(over)
    return target


def test_mix_equals_one_sorted_queue(spark):
    words = [int(n) for n in np.random.default_rng(3).integers(0, 60, 900)]
    rows = [(i, "w " * n, None if i % 10 == 0 else "abc"[min(2, i % 7)]) for i, n in enumerate(words)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    sizes = Counter()
    for i, n in enumerate(words):
        sizes[source[i]] += n
    found = {r["doc_id"]: r for r in source_mixing.mix_sizes(docs, seed=11).collect()}
    target = {source[i]: r["target"] for i, r in found.items()}
    assert target == pytest.approx(plain_targets(sizes, source_mixing.WEIGHTS, 3))

    place = {r[0]: r[1] for r in docs.select("doc_id", F.xxhash64(F.lit(11), "doc_id")).collect()}
    queue, queued = [], Counter()
    for turn in range(3):
        for i in sorted(found, key=place.get):
            if words[i]:
                queued[source[i]] += words[i]
                queue.append((queued[source[i]] / target[source[i]], source[i] is None, source[i] or "", place[i], i))
    taken, left = Counter(), sum(words)
    for *_, i in sorted(queue):
        if words[i] > left:
            break
        left -= words[i]
        taken[i] += words[i]
    assert {i: r["taken"] for i, r in found.items()} == {i: taken[i] for i in found}


def test_pseudonyms_keep_formats_and_links(spark):
    # Made up for the test: no real person's data.
    texts = [
        "Mail a.b42@example.com or +1 (555) 010-2485", "card 4111 1111 1111 1111, 4111111111111111 or 4111111111111112",
        "a.b42@example.com 1985-02-28 28.02.1985 2021-02-30", "1.2.3.4 and 999.1.1.1 123-45-6789", None, "", "version 2.0.1",
    ]
    out = {r["doc_id"]: r for r in pseudonyms.with_pseudonyms(documents(spark, texts), "k", count_col="n").collect()}
    assert [out[i]["n"] for i in range(7)] == [2, 2, 3, 2, 0, 0, 0]
    assert [out[i]["text"] for i in (4, 5, 6)] == texts[4:]
    assert out[0]["text"].split()[1] == out[2]["text"].split()[0] != "a.b42@example.com"
    spaced, plain = out[1]["text"][5:24].replace(" ", ""), out[1]["text"][26:42]
    assert spaced == plain and spaced[0] == "4" and "4111111111111112" in out[1]["text"] and "2021-02-30" in out[2]["text"]
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(pseudonyms.permute_digits(F.col("n"), F.lit("k"), "any")).distinct().count() == 1000


def test_every_date_keeps_a_pseudonym_of_its_own(spark):
    days = spark.sql("SELECT explode(sequence(DATE'1950-01-01', DATE'2049-12-31')) AS day")
    slashes = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("text")).distinct()
    out = pseudonyms.with_pseudonyms(slashes.repartition(8), "k", count_col="_found")
    found = out.agg(F.count("*").alias("all"), F.count_distinct("text").alias("different"), F.sum("_found").alias("changed")).first()
    assert found["all"] == found["different"] and found["changed"] > 0.99 * found["all"]


def test_texts_of_one_long_word(spark):
    # Made up for the test: megabytes without a space, in one case glued words with an insult.
    rng = np.random.default_rng(8)
    long = "".join(rng.choice([*"abcdefgh"], 4_000_000))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)], "doc_id long, toxic int")
    docs = documents(spark, [("friend " if i % 4 else "idiot ") + f"word{i % 7}" for i in range(40)] + [long, long + "idiot" + long])
    model = toxicity.train(docs, labels)
    assert model.score(long.encode()) + 0.05 < model.score((long + "idiot" + long).encode())
    sets = [*toxicity.distinct_features({long.encode()})]
    assert len(sets) > 10 and sum(map(len, sets)) == len(set().union(*sets))
    with open(VOCABULARY, encoding="utf-8") as f:
        pieces = lattice_lm.Pieces(f.read())
    scores = lattice_lm._with_none(pieces.first_scores())
    word = long[:700].encode()
    slow, fast = lattice_lm.LongWord(word, pieces), lattice_lm.Lattices([word], pieces)
    assert slow.forward(scores)[-1][0] == pytest.approx(fast.forward(scores)[-1][0])
    np.testing.assert_allclose(slow.expected(scores), fast.expected(scores), atol=1e-9)
    assert lattice_lm.LongWord(long.encode(), pieces).forward(scores)[-1][0] < -1e6


def test_toxicity_on_held_out_labels_and_group_names(spark):
    # Insults and group names are made up into sentences for the test.
    rng = np.random.default_rng(3)
    texts, labels = [], []
    for i in range(800):
        words = [f"word{x}" for x in rng.integers(0, 300, 30)]
        toxic = i % 4 == 0
        words += ["idiot"] * toxic + (["women"] if toxic and i % 8 == 0 else [])
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = documents(spark, [*texts, "women and men met", None, ""])
    scored = {r["doc_id"]: r for r in toxicity.score_documents(docs, marks.where("doc_id < 600")).collect()}
    assert all(scored[i]["predicted"] == y for i, y in labels[600:])
    assert scored[800]["predicted"] == 0 and scored[801]["score"] == scored[802]["score"] < 0.3
    assert toxicity.drop_toxic(docs, marks).where("doc_id = 0").count() == 0


def test_toxicity_sees_words_behind_typographic_marks_and_inside_long_runs(spark):
    # Insults and sentences are made up for the test.
    rng = np.random.default_rng(4)
    fill = lambda letters, n: "".join(rng.choice(list(letters), n))
    texts, labels = [], []
    for i in range(800):
        insult = i % 4 == 0
        if i % 8 < 4:
            texts.append(" ".join([f"word{x}" for x in rng.integers(0, 300, 30)] + ["idiot"] * insult))
        else:
            han = "今天气很好我们去公园看花吃饭喝茶读书写字"
            texts.append(fill(han, 30) + "白痴" * insult + fill(han, 30))
        labels.append((i, int(insult)))
    held_out = [("an “idiot” word1", 1), ("word2—idiot", 1), ("word1word2idiotword3", 1), ("我们去白痴", 1), ("“word1” word2—word3", 0), ("我们去公园", 0)]
    docs = documents(spark, [*texts, *(t for t, _ in held_out)])
    marks = spark.createDataFrame(labels, "doc_id long, toxic int")
    scored = {r["doc_id"]: r["predicted"] for r in toxicity.score_documents(docs, marks.where("doc_id < 600")).collect()}
    assert [scored[i] for i in range(600, 806)] == [y for _, y in labels[600:]] + [y for _, y in held_out]


def test_url_rules():
    trie = url_filter.rule_trie([("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "org/a"), ("allow", "org/ab/")])
    verdict = lambda host, path: (url_filter.match(trie, host, path) or (None,))[0]
    assert verdict("a.example.com", "/en/1") == "example.com/en/"
    assert verdict("www.example.com", "/en/1") == "www.example.com/en/"
    assert verdict("badexample.com", "/en/") == verdict("example.com", "/en") == "com/"
    assert verdict("x.org", "/abc") == "org/a" and verdict("x.org", "/ab/c") == "org/ab/"
    assert verdict("x.net", "/") is verdict("", "") is verdict("x.com", "") is None


def test_trie_finds_what_a_scan_of_all_rules_finds():
    rng = np.random.default_rng(4)
    host = lambda least: ".".join(rng.choice(["a", "b", "ab", "com"], rng.integers(least, 5)))
    path = lambda: "".join(rng.choice(["/", "x", "xy", "/en"], rng.integers(0, 5)))
    rules = {f"{host(0)}/{path()}": str(rng.choice(["allow", "block"])) for _ in range(150)}
    trie = url_filter.rule_trie([(verdict, rule) for rule, verdict in rules.items()])
    matched = 0
    for _ in range(5000):
        h, p = host(1), "/" + path()
        fitting = []
        for rule in rules:
            of, _, start = rule.partition("/")
            if (not of or f".{h}".endswith(f".{of}")) and p.startswith("/" + start):
                fitting.append((len(of), len(start), rule))
        best = max(fitting)[2] if fitting else None
        assert url_filter.match(trie, h, p) == (best and (best, rules[best]))
        matched += best is not None
    assert 500 < matched


def test_url_parts(spark):
    urls = [None, "", "no scheme", "HTTP://A.Com", "https://B.com?x=/y", "x://h/p/q#f?://z"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, [("block", "com/")]).orderBy("page_id").collect()
    assert [(r["host"], r["path"]) for r in rows] == [("", "")] * 3 + [("a.com", ""), ("b.com", ""), ("h", "/p/q")]
    assert {r["verdict"] for r in rows} == {"allow"}


def test_repeats_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    word = lambda n: "".join(rng.choice(list("abc é"), n))
    passage = word(400)
    texts = [word(300) + passage + word(100), word(50) + passage[50:350], passage[:150], passage, "x" * 900, None, "", word(5000), word(700)]
    texts.append(texts[-1])
    # The halves of a string, at the end and the beginning of some texts, and the whole with a zero byte between them.
    texts += [word(200) + passage[:120] for _ in range(8)] + [passage[120:250] + word(200) for _ in range(8)] + [passage[:120] + "\0" + passage[120:250]]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 200] for t in raw for i in range(len(t) - 199))
    for limit in (4000, 1):  # with transforms only, and with all anchors taken as too frequent for them
        monkeypatch.setattr(repeated_text, "SHARD_TEXTS", limit)
        for r in repeated_text.remove_repeats(documents(spark, texts)).collect():
            text = raw[r["doc_id"]]
            gone = {j for i in range(len(text) - 199) if seen[text[i : i + 200]] > 1 for j in range(i, i + 200)}
            assert bytes(r["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
            assert (r["n_removed"], r["n_spans"]) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_lattice_sums_all_segmentations():
    with open(VOCABULARY, encoding="utf-8") as f:
        pieces = lattice_lm.Pieces(f.read())
    scores = lattice_lm._with_none(pieces.first_scores())
    word = b"thing"

    def total(at):
        ends = math.exp(scores[pieces.final[word[at:]]]) if word[at:] in pieces.final else 0
        return ends + sum(math.exp(scores[pieces.inner[word[at:j]]]) * total(j) for j in range(at + 1, len(word)) if word[at:j] in pieces.inner)

    lattice = lattice_lm.Lattices([word], pieces)
    assert lattice.forward(scores)[-1][0] == pytest.approx(math.log(total(0)))
    assert np.isfinite(lattice_lm.Lattices([b"\xff" * 3000], pieces).forward(scores)[-1][0])


def test_likelihood_counts_equal_plain_counting(odd_docs):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    rows = lattice_lm.score_texts(odd_docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2, VOCABULARY).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(ODD_TEXTS)}
    count = Counter(w for i, ws in tokens.items() if not held(i) for w in ws)
    n = count.total()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(count[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in words))
        assert -math.inf < r["score"] < 0


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (
        bpe.encode_texts(none, VOCABULARY), simhash.simhash_groups(none), simhash.drop_near_copies(none), source_mixing.mix_sizes(none),
        pseudonyms.with_pseudonyms(none, "k"), toxicity.score_documents(none, labels), repeated_text.remove_repeats(none),
        lattice_lm.score_texts(none, F.lit(True), VOCABULARY),
    ):
        assert out.count() == 0
