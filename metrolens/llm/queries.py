"""Corpus reports: each applies one operator to a whole table of a data folder.

Every function takes ``(spark, data_dir)`` and reads all rows and whole texts
of its table. Long texts and lists are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm import (
    bpe,
    digest_index,
    impact_search,
    language,
    minhash,
    mixture,
    personal_data,
    sharding,
    simhash,
    token_attribution,
    warc,
)
from metrolens.session import fresh_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
TRAINING_FOLDS = 4
HELD_OUT_FOLD = 2
SEARCH_STEPS = 64
SEARCH_RESULTS = 20
SEARCH_QUERY_STRIDE = 20
SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, from fingerprints over three-word shingles."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of those with equal texts, decided by a new digest index."""
    index = digest_index.DigestIndex(spark, fresh_path(spark, "digest-index"))
    return index.add(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents takes no part in learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % TRAINING_FOLDS == HELD_OUT_FOLD
    dictionaries = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of largest inner product with every twentieth vector, exactly."""
    vectors = _table(spark, data_dir, "embeddings").select(
        "vec_id", impact_search.quantised(F.col("embedding"), SEARCH_STEPS).alias("impacts")
    )
    index = impact_search.build_index(vectors, "vec_id", "impacts")
    return impact_search.top_k(index, vectors.where(F.col("vec_id") % SEARCH_QUERY_STRIDE == 0), "vec_id", "impacts", SEARCH_RESULTS)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    listed, mix = mixture.mix_sources(_table(spark, data_dir, "documents"))
    taken = mix.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return (
        listed.join(taken, "row", "left")
        .select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record of every page in newly written web archives, equal pages stored once."""
    path = fresh_path(spark, "archives")
    warc.archive_pages(_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, _tokenizer(WORD_TOKENIZER), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return token_attribution.section_tokens(_table(spark, data_dir, "documents"), _tokenizer(BYTE_RANKS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, places, and a digest of what the fixed patterns find."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.trained_tagger())
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document after a shuffle of the whole corpus into equal shards."""
    docs = _table(spark, data_dir, "documents")
    written = sharding.write_shuffled_shards(docs, fresh_path(spark, "shards"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share most of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"))
