"""Columns of the input that bear the names of helper columns pass through every operator."""

from pyspark.sql import functions as F

from metrolens.llm import digest_index, language, mixture, personal_data, sharding, simhash
from metrolens.session import fresh_path

HELPERS = ["_id", "_hash", "_digest", "_text_sha256", "_slot", "_words", "_language", "_found", "_bucket", "_start", "_rows"]


def test_helper_names_do_not_clash(spark):
    texts = ["one river runs past the old mill", "Another text, with 10.0.0.1 in it", "one river runs past the old mill", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"source": F.lit("a"), "lang": F.lit("en")})
    docs = docs.withColumns({name: F.lit(name) for name in HELPERS})
    kept = [
        digest_index.DigestIndex(spark, fresh_path(spark, "test-index"), buckets=2).keep_new(docs),
        simhash.drop_near_duplicates(docs),
        mixture.mixed_documents(docs),
        language.identify_language(docs, language.learn_dictionaries(docs)),
        personal_data.find_personal_data(docs, personal_data.trained_tagger()),
        sharding.write_shuffled_shards(docs, fresh_path(spark, "test-shards"), 2),
    ]
    for found in kept:
        rows = found.collect()
        assert rows and all(row[name] == name for row in rows for name in HELPERS)
        assert set(docs.columns) <= set(found.columns)
