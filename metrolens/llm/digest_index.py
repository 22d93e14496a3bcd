"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.tables import SPACES, checkpointed, unused


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text whose runs of ASCII white space are one space each; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


class DigestIndex:
    """Digests of all texts seen so far, bucketed and sorted by digest on shared storage.

    New documents meet the index in a sort-merge join that moves only the new
    digests: the stored buckets are read in place. The bucket count is part of
    the folder's name, as files written for one count can't be read with another.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.location = f"{path.rstrip('/')}/{buckets}-buckets"
        self.table = f"digest_index_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"

    def _open(self, id_type: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.location}'"
        )
        self.spark.catalog.refreshTable(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Deduplicate a batch against itself and the index, then append its new digests.

        Returns one row per row of ``docs``, dropped ones too: the id column,
        ``keep_id`` (the id of the row that stays), ``group_size`` (rows of this
        batch with that text), ``kept`` and ``text_sha256``. Of equal texts the
        smallest id stays; a text that an earlier batch holds keeps that batch's
        row. Rows without an id stay only where no row with an id has their
        text, and then have a null ``keep_id``. Of rows that repeat an id and a
        text one stays. Other columns are ignored.

        A batch that was stopped can be added again under the same ``batch``
        name: digests that it had already appended still count as its own.
        """
        batch = batch or uuid.uuid4().hex
        self._open(docs.schema[id_col].dataType.simpleString())
        rows = checkpointed(
            docs.select(
                F.col(id_col).alias("id"),
                F.unhex(text_digest(F.col(text_col))).alias("digest"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        firsts = rows.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"), F.count("*").alias("group_size")
        )
        known = self.spark.table(self.table)
        unseen = firsts.join(known.hint("merge"), "digest", "left_anti")
        unseen.select("digest", F.col("first.id").alias("keep_id"), F.lit(batch).alias("batch")).repartition(
            self.buckets, "digest"
        ).write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        decided = checkpointed(
            firsts.join(self.spark.table(self.table).hint("merge"), "digest").select(
                "digest",
                "keep_id",
                "group_size",
                F.when(F.col("batch") == batch, F.col("first.row")).alias("kept_row"),
            )
        )
        return rows.join(decided, "digest").select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch: str | None = None) -> DataFrame:
        """Add a batch and return only its rows that stay, with all their columns."""
        own, kept_id, kept_digest = unused(docs, "_text_sha256", "_id", "_digest")
        kept = self.add(docs, id_col, text_col, batch).where("kept").select(F.col(id_col).alias(kept_id), F.col("text_sha256").alias(kept_digest))
        digested = docs.withColumn(own, text_digest(F.col(text_col)))
        same = F.col(id_col).eqNullSafe(F.col(kept_id)) & (F.col(own) == F.col(kept_digest))
        # Rows that repeat both the id and the text of a kept row are all matched; one of them is enough.
        return digested.join(kept, same, "left_semi").dropDuplicates([id_col, own]).drop(own)
