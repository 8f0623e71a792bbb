"""The text operators applied to a folder of tables, each to its whole table.

Every function takes the session and the folder that holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet, and returns one row per
document, page, vector or search hit. Texts are reported by length and
digest; the operators' own modules return the texts themselves.

Vocabulary files of public tokenizers are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.llm import (
    bpe,
    embedding_dedup,
    lattice_lm,
    lexical_search,
    pseudonyms,
    repeated_text,
    shared_windows,
    simhash,
    source_mixing,
    threshold_topk,
    toxicity,
    url_filter,
)

VOCABULARY = "word_bpe_49k.json"
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Stands in where PSEUDONYM_KEY is unset; anyone can undo pseudonyms made with it.
TRIAL_KEY = "not secret"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY") or TRIAL_KEY


def set_aside(folds: int) -> Column:
    """True for the documents kept out of training: one in ``folds``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 2


def learnable_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labels of the documents that toxicity training may see."""
    return read(spark, sf_dir, "labels").where(~set_aside(4))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read(spark, sf_dir, "documents")
    scored = lattice_lm.score_texts(docs, ~set_aside(7), vocabulary_path())
    return scored.withColumn("held_out", set_aside(7))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text they decode to."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, vocabulary_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.simhash_groups(read(spark, sf_dir, "documents"))


def document_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    return pseudonyms.with_pseudonyms(read(spark, sf_dir, "documents"), pseudonym_key(), count_col="n_pseudonyms")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document; a quarter of the labels stay out of training."""
    scored = toxicity.score_documents(read(spark, sf_dir, "documents").select("doc_id", "text"), learnable_labels(spark, sf_dir))
    return scored.select("doc_id", set_aside(4).alias("held_out"), "score", "predicted")


def embedding_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near copies, and group, of every embedding."""
    return embedding_dedup.embedding_groups(read(spark, sf_dir, "embeddings"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page."""
    judged = url_filter.judge_urls(read(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return source_mixing.mix_sizes(read(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth embedding."""
    return threshold_topk.top_products(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    left = repeated_text.remove_repeats(read(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that share the most telling terms with each benchmark item."""
    return lexical_search.top_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def documents_without_shared_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without word sequences that an earlier one has."""
    left = shared_windows.remove_shared_windows(read(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
