"""Turns a folder of documents into token ids for language-model training.

Each stage reads what the one before has written. A run that broke off can go
on after its last complete stage: pass the folder it logged to :func:`run`.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoledger.llm import bpe, pseudonyms, queries, simhash, source_mixing, toxicity
from promoledger.session import ensure_checkpoint_dir, list_names, new_work_dir, path_exists

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier rejects."""
    return toxicity.drop_toxic(docs, queries.learnable_labels(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.with_pseudonyms(docs, queries.pseudonym_key())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them more than once."""
    return source_mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, and their number."""
    return bpe.encode_texts(docs, queries.vocabulary_path()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's table.

    The stages' tables are written below ``folder``, by default a new one in
    the cluster's shared folder. Stages that an earlier run completed there
    are not run again; the tables of a stage that broke off are left unread.
    """
    ensure_checkpoint_dir(spark)
    folder = folder or new_work_dir(spark, "corpus")
    log.info("the stages' tables are in %s", folder)
    docs = queries.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        begun = [f"{folder}/{name}" for name in list_names(spark, folder) if name.startswith(f"{number}-")]
        complete = [path for path in begun if path_exists(spark, f"{path}/_SUCCESS")]
        path = complete[0] if complete else f"{folder}/{number}-{uuid.uuid4().hex}"
        if not complete:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
