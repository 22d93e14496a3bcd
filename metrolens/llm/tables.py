"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.session import ensure_checkpoint_dir, fresh_path

#: ASCII white space, the only characters that separate words.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs no recomputation of what came before.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, often reused table through the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def word_count(text: F.Column | str) -> F.Column:
    """Number of words of a text; null and blank texts have none."""
    column = F.col(text) if isinstance(text, str) else text
    trimmed = F.regexp_replace(column, rf"^{SPACES}|{SPACES}$", "")
    return F.when(column.isNull() | (trimmed == ""), F.lit(0)).otherwise(F.size(F.split(trimmed, SPACES))).cast("long")


def running_start(df: DataFrame, group: list[str], slice_col: str, order: list[str], size: str, name: str) -> DataFrame:
    """Append ``name``: the sum of ``size`` over all earlier rows of the same group.

    Rows run by slice, then by ``order``. Sums are taken per slice first and
    carried on over the slices, so a task orders one slice and never a whole
    group. Slices must be small; the group columns must not be null.
    """
    per_slice = df.groupBy(*group, slice_col).agg(F.sum(size).alias("_sum"))
    before = Window.partitionBy(*group).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_slice.select(*group, slice_col, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_carried"))
    inside = Window.partitionBy(*group, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = df.join(carried, [*group, slice_col])
    return joined.withColumn(name, F.col("_carried") + F.coalesce(F.sum(size).over(inside), F.lit(0))).drop("_carried")


def unused(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to differ from all columns of ``df``."""
    present = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in present:
            name = f"_{name}"
        present.add(name.lower())
        free.append(name)
    return free


def chosen_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` that ``chosen`` names by ``id`` and ``text_hash``; a null id matches a null id."""
    named_id, named_hash = unused(docs, "_id", "_hash")
    named = chosen.select(F.col("id").alias(named_id), F.col("text_hash").alias(named_hash))
    same = F.col(id_col).eqNullSafe(F.col(named_id)) & (F.xxhash64(text_col) == F.col(named_hash))
    return docs.join(named, same, "left_semi")
