"""Shuffle a corpus of any size into shards with two passes over its rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.llm.tables import unused

#: Text bytes of a bucket; a task holds one bucket in memory.
BUCKET_BYTES = 32 << 20
SHUFFLE_SEED = 17


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = SHUFFLE_SEED,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write all rows in random order to ``shards`` folders under ``path`` and return what was written.

    The first pass scatters rows over buckets by a seeded hash of the id; the
    second shuffles each bucket in memory (Fisher-Yates) and writes it. Buckets
    follow each other, and shards are equal stretches of the whole: their row
    counts differ by one at most. Adds ``shard`` and ``slot``, the row's place
    in its shard, from 0 without gaps; columns of these names are replaced.

    The order depends on the ids, texts and the seed alone, so a task that runs
    again writes the same rows. Null texts are kept; rows without an id share a
    bucket, and rows that repeat an id and a text stay, in either order. An
    empty table gives empty shards.
    """
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in {"shard", "slot"}))
    total, size = rest.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()
    buckets = max(1, math.ceil(size / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(buckets)).cast("int")
    place_of, start_of = unused(rest, "_bucket", "_start")
    counts = rest.groupBy(bucket.alias(place_of)).agg(F.count("*").alias("rows"))
    starts = counts.select(place_of, (F.sum("rows").over(Window.orderBy(place_of)) - F.col("rows")).alias(start_of))
    scattered = rest.withColumn(place_of, bucket).join(starts, place_of)
    schema = T.StructType([*rest.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffle(bucket: pa.Table) -> pa.Table:
        number, start = bucket[place_of][0].as_py(), bucket[start_of][0].as_py()
        ordered = bucket.drop_columns([place_of, start_of]).sort_by([(id_col, "ascending"), (text_col, "ascending")])
        ordered = ordered.take(pa.array(np.random.default_rng((seed, number)).permutation(len(ordered))))
        place = start + np.arange(len(ordered))
        shard = place * shards // total
        return ordered.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place + shard * total // -shards))

    shuffled = scattered.groupBy(place_of).applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)
