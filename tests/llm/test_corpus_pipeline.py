import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from oracle_compare import data_dir
from promoledger.session import new_work_dir

# Addresses, insults and sentences are made up for the tests.
ADDRESS = "jo.doe77@example.com"


@pytest.fixture(scope="module")
def corpus(spark):
    """Toxic and clean texts with labels, near copies, and an e-mail address in two of them."""
    rng = random.Random(2)
    words = [a + b for a in "bcdfghklmn" for b in ("ar", "el", "is", "on", "ut")]
    text = lambda: " ".join(rng.choices(words, k=60))
    rows = [(i, text() + (" you stupid idiot" if i % 4 == 0 else ""), "en", "s0") for i in range(400)]
    copied = text()
    rows += [(1000 + i, copied + " end", "en", "s0") for i in range(5)]
    rows += [(2000 + i, f"{text()} {ADDRESS}", "en", "s0") for i in range(2)] + [(3000, None, "en", None), (3001, "", "en", None)]
    folder = new_work_dir(spark, "test-corpus")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    kept = {r["doc_id"]: r for r in out}
    assert not any(i < 400 and i % 4 == 0 for i in kept)
    assert sum(i < 400 for i in kept) == 300  # with one source, the mix takes all of it
    assert {i for i in kept if 1000 <= i < 2000} <= {1000}
    named = [r["text"].split()[-1] for i, r in kept.items() if 2000 <= i < 3000]
    assert len(named) == 2 and len({*named}) == 1 and named[0] != ADDRESS and named[0].endswith("@example.com")
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in out[::10]:
        assert r["ids"] == reference.encode(r["text"], add_special_tokens=False).ids and r["n_tokens"] == len(r["ids"])


def test_a_run_that_broke_off_goes_on_after_its_last_complete_stage(spark, corpus, monkeypatch):
    folder, calls, whole = new_work_dir(spark, "test-resumed"), [], corpus_pipeline.STAGES

    def counted(name, stage, fails=False):
        def run(*args):
            calls.append(name)
            if fails:
                raise OSError("made-up failure")
            return stage(*args)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f, n == "source mix") for n, f in whole])
    with pytest.raises(OSError):
        corpus_pipeline.run(spark, corpus, folder)
    names = [n for n, _ in whole]
    assert calls == names[:4]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(n, f) for n, f in whole])
    resumed = corpus_pipeline.run(spark, corpus, folder)
    assert calls == names[:4] + names[3:]
    monkeypatch.setattr(corpus_pipeline, "STAGES", whole)
    assert sorted(map(str, resumed.collect())) == sorted(map(str, corpus_pipeline.run(spark, corpus).collect()))


def test_pipeline_keeps_columns_and_runs_on_odd_and_empty_tables(spark):
    folder = data_dir("odd")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids", "n_tokens"]
    rows = out.select("doc_id", "n_tokens").collect()
    assert 500 < len(rows) and all(r["n_tokens"] >= 0 for r in rows)
    empty = new_work_dir(spark, "test-empty-corpus")
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
