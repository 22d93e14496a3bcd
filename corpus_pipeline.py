"""Turn a table of raw documents into token ids for training, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``docs``. ``run`` writes
each result to shared storage and reads it back for the next stage, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm import bpe, digest_index, language, mixture, simhash
from metrolens.llm.tables import stored
from metrolens.session import fresh_path

TOKENIZER = "word_bpe_49k.json"


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters or between two languages go."""
    found = language.identify_language(docs, language.learn_dictionaries(docs))
    return found.where("accepted").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, the one of smallest id."""
    return digest_index.DigestIndex(spark, fresh_path(spark, "digest-index")).keep_new(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, by fingerprints over three-word shingles."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in mixed order, each source as often as its weight asks for."""
    return mixture.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).drop("text", "n_chars")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixture", mix_by_weight),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
