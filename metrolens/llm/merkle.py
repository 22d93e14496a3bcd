"""Merkle manifest of a table: one digest per group and one for all, with a proof for every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import stored

#: Nodes that share a parent.
FANOUT = 16
DIGEST_BYTES = 32
SLOTS = [f"slot{i}" for i in range(FANOUT)]


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields, each written as its length in bytes, a colon and its text; null is ``-``."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written), 256))


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joined_digest(digests: Column) -> Column:
    """Digest of digests that stand one after another, hashed as hexadecimal text."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and the siblings on its path lead to."""
    return F.aggregate(path, digest, lambda node, step: _joined_digest(F.concat(step["before"], node, step["after"])))


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the row up to the root, left to right."""
    texts = F.transform(path, lambda step: hex_text(F.concat(step["before"], step["after"])))
    return F.unhex(F.sha2(F.array_join(texts, ""), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's place in its group, from 0, and the group's size.

    The whole table is sorted once; places follow from the row numbers of its
    partitions, so no task has to hold or order a whole group.
    """
    rows = stored(nodes.orderBy("group", *order).withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("group", "part").agg(F.min("row").alias("begin"), F.count("*").alias("rows"))
    group = Window.partitionBy("group")
    before = F.sum("rows").over(group.orderBy("part")) - F.col("rows")
    starts = parts.select("group", "part", (before - F.col("begin")).alias("shift"), F.sum("rows").over(group).alias("peers"))
    return rows.join(starts, ["group", "part"]).select("group", "item", (F.col("row") + F.col("shift")).alias("place"), "peers")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """Runs of nodes on every level, lowest first, each run a row with its nodes in ``SLOTS``.

    ``digest`` is the run's own; a group of one node takes that node's as it is.
    """
    largest = nodes.agg(F.max("peers")).first()[0] or 1
    levels = []
    while True:
        slot = F.col("place") % FANOUT
        runs = nodes.groupBy("group", F.floor(F.col("place") / FANOUT).alias("place"), "peers").agg(
            *(F.max(F.when(slot == i, F.col("item"))).alias(name) for i, name in enumerate(SLOTS))
        )
        together = F.concat(*(F.coalesce(F.col(name)["digest"], F.lit(b"")) for name in SLOTS))
        runs = runs.withColumn("together", together).withColumn(
            "digest", F.when(F.col("peers") == 1, F.col("together")).otherwise(_joined_digest(F.col("together")))
        )
        levels.append(stored(runs, "manifest-level"))
        largest = -(-largest // FANOUT)
        if largest == 1:
            return levels
        nodes = levels[-1].select(
            "group", F.struct("digest").alias("item"), "place", F.ceil(F.col("peers") / FANOUT).alias("peers")
        )


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``item``, ``path`` and what ``tops`` says of the group, for every node of the lowest level.

    ``tops`` has each group's own ``path`` and ``facts``. A step of a path holds
    the digests before and after a node in its run.
    """
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for runs in reversed(levels):
        slots = F.filter(F.array(*SLOTS), lambda item: item.isNotNull())
        opened = runs.join(above, ["group", "place"]).select(
            "group", "place", "peers", "together", "path", "facts", F.posexplode(slots).alias("slot", "item")
        )
        begin = F.col("slot") * DIGEST_BYTES
        step = F.struct(
            F.substring("together", F.lit(1), begin).alias("before"),
            F.substring("together", begin + DIGEST_BYTES + 1, F.lit(FANOUT * DIGEST_BYTES)).alias("after"),
        )
        path = F.when(F.col("peers") == 1, F.col("path")).otherwise(F.concat(F.array(step), "path"))
        place = F.col("place") * FANOUT + F.col("slot")
        above = opened.select("group", place.alias("place"), path.alias("path"), "facts", "item")
        if runs is not levels[0]:
            above = above.drop("item")
    return above


def manifest(rows: DataFrame, group_col: str, order_col: str, digest_col: str) -> DataFrame:
    """Hash all rows into one root and prove each row's part in it.

    Within a group, rows ascend by ``order_col``; while several nodes remain,
    every ``FANOUT`` consecutive ones become one. The groups' digests, ordered
    by group, are joined likewise. A null group comes first, as does a null
    order; rows equal in both are ordered by digest. ``digest_col`` holds 32
    bytes, never null.

    Returns all columns of ``rows`` with ``subroot`` (of the group), ``root`` and
    ``path``, the siblings to fold the row's digest with; columns of these names
    are replaced. An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c.lower() not in {"subroot", "root", "path"}]
    item = F.struct(F.col(f"`{digest_col}`").alias("digest"), F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    # A null group sorts first as the empty text; all others start with the same letter.
    group = F.coalesce(F.concat(F.lit("g"), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(f"`{order_col}`").alias("order"), item.alias("item"))
    levels = _levels(_numbered(stored(leaves, "manifest-leaves"), "order", "item.digest"))

    subroots = levels[-1].select(F.lit("").alias("group"), F.struct("digest", F.col("group").alias("row")).alias("item"))
    top_levels = _levels(_numbered(subroots, "item.row"))
    no_steps = F.array().cast("array<struct<before:binary,after:binary>>")
    tops = top_levels[-1].select("group", no_steps.alias("path"), F.col("digest").alias("facts"))
    groups = _with_paths(top_levels, tops).select(
        F.col("item.row").alias("group"), "path", F.struct(F.col("item.digest").alias("subroot"), F.col("facts").alias("root")).alias("facts")
    )
    return _with_paths(levels, groups).select("item.row.*", "facts.subroot", "facts.root", "path")
