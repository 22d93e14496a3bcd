"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.components import connected_components
from metrolens.llm.tables import checkpointed, chosen_rows

#: Largest number of differing bits for which the keys below find every pair.
MAX_DISTANCE = 3
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
COUNT_CHUNK = 1 << 16

#: Generator polynomial of the binary Golay code of 23 bits, 12 of them free.
GOLAY_GENERATOR = 0b101011100011
#: First bit and length of the three segments of a fingerprint; each fits a code word.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
PROBE, STORED = 1, 2


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: a bit is set when over half of the shingle hashes set it.

    A text shorter than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, COUNT_CHUNK):
        octets = hashes[start : start + COUNT_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``id``, ``text_hash`` and ``fp`` (the fingerprint's 64 bits as a long) of every document."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"], "fp": values.view(np.int64)})

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = picked.schema["id"].dataType.simpleString()
    return picked.mapInPandas(hashed, f"id {id_type}, text_hash long, fp long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words after division by the generator: 11 bits that tell the error."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@cache
def _corrections() -> tuple[np.ndarray, np.ndarray]:
    """For each remainder, the changes that turn a word, or a word one bit away, into a code word.

    Every word lies within three bits of exactly one code word. The first
    change of a row leads to it; a word three bits off has five more code words
    within reach of its neighbours. The second array marks the changes in use.
    """
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    nearest = np.zeros(2048, np.int64)
    nearest[_remainder(errors)] = errors
    flips = 1 << np.arange(23)
    around = flips ^ nearest[np.arange(2048)[:, None] ^ _remainder(flips)]
    changes, used = np.zeros((2048, 6), np.int64), np.zeros((2048, 6), bool)
    for remainder in range(2048):
        own = list(dict.fromkeys([nearest[remainder], *around[remainder]]))
        changes[remainder, : len(own)], used[remainder, : len(own)] = own, True
    return changes, used


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which fingerprints up to three bits apart meet: row number, key and role.

    Two segments that differ in one bit share a code word: the nearest one of
    either is among the up to six of the other. Three errors over three
    segments leave either one segment equal and another with one error at most,
    or one error in each. The first case is keyed by an equal segment and the
    code word of another, the second by all three code words. One side of a
    pair probes with all code words where the other is stored under its nearest.
    """
    changes, used = _corrections()
    bits = fps.view(np.uint64)
    raw = [(bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    rests = [_remainder(r) for r in raw]
    codes = [(r[:, None] ^ changes[s]) >> 11 for r, s in zip(raw, rests)]
    live = [used[s] for s in rests]
    rows, keys, roles = [], [], []

    def emit(key: np.ndarray, mask: np.ndarray, table: int, role: int) -> None:
        at = np.flatnonzero(mask)
        rows.append(at)
        keys.append(key[at] | table << 40)
        roles.append(np.full(len(at), role, np.int8))

    for table, (same, near) in enumerate(permutations(range(3), 2)):
        for k in range(6):
            emit(raw[same] << 12 | codes[near][:, k], live[near][:, k], table, PROBE | STORED if k == 0 else PROBE)
    for j, k in product(range(6), repeat=2):
        key = codes[0][:, j] << 24 | codes[1][:, k] << 12 | codes[2][:, 0]
        emit(key, live[0][:, j] & live[1][:, k], 6, PROBE | STORED if j == k == 0 else PROBE)
    for k in range(1, 6):
        emit(codes[0][:, 0] << 24 | codes[1][:, 0] << 12 | codes[2][:, k], live[2][:, k], 6, STORED)
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(roles)


def fingerprint_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_distance`` bits of each other.

    ``distinct`` has each fingerprint once, in ``fp``. Within a key, every
    fingerprint close to the key's smallest one is linked to that one, and
    pairs of two such neighbours are left out: they are connected already. A
    dense group so gives as many links as members; all other pairs are verified
    one by one. Components stay exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy(np.int64)
            for start in range(0, len(fps), 5000):
                part = fps[start : start + 5000]
                rows, keys, roles = golay_keys(part)
                yield pd.DataFrame({"key": keys, "fp": part[rows], "role": roles})

    near = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y))) <= max_distance
    # About 70 keys a row: the few bytes of the input must not end up in one task.
    tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = distinct.select("fp").repartition(tasks, "fp").mapInPandas(keyed, "key long, fp long, role byte")
    of_key = Window.partitionBy("key")
    shared = checkpointed(
        groups.withColumns({"pivot": F.min("fp").over(of_key), "last": F.max("fp").over(of_key)})
        .where("pivot != last")
        .withColumn("beside", near("fp", "pivot"))
        .drop("last")
    )
    stars = shared.where("beside and fp != pivot").select(F.col("fp").alias("a"), F.col("pivot").alias("b"))
    left = shared.where(F.col("role").bitwiseAND(PROBE) != 0).select("key", F.col("fp").alias("a"), F.col("beside").alias("a_beside"))
    right = shared.where(F.col("role").bitwiseAND(STORED) != 0).select(F.col("key").alias("k"), F.col("fp").alias("b"), F.col("beside").alias("b_beside"))
    verified = left.join(right, (F.col("key") == F.col("k")) & (F.col("a") < F.col("b")) & ~(F.col("a_beside") & F.col("b_beside")) & near("a", "b"))
    return stars.union(verified.select("a", "b")).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """Every row with its fingerprint, its group's size and the row that stands for the group.

    Texts with the same fingerprint are merged before keys are made, so large
    groups of copies cost one set of keys.
    """
    prints = checkpointed(fingerprints(docs, id_col, text_col, shingle_words))
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    distinct = checkpointed(prints.groupBy("fp").agg(F.min(row).alias("first"), F.count("*").alias("copies")))
    roots = connected_components(fingerprint_links(distinct, max_distance))
    linked = distinct.join(roots, distinct["fp"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fp"))
    groups = linked.groupBy("root").agg(F.min("first").alias("first"), F.sum("copies").alias("group_size"))
    named = checkpointed(linked.select("fp", "root").join(groups, "root").drop("root"))
    return prints.join(named, "fp")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id column, ``fingerprint`` (16 hex
    digits), ``component_id`` (the smallest id of the group) and
    ``group_size``. Null and blank texts have fingerprint zero and are linked
    like any other. Rows with a null id are grouped but never name a group; a
    group without any id has a null ``component_id``. Repeated rows stay
    repeated. Other columns are ignored.
    """
    return _grouped(docs, id_col, text_col, shingle_words, max_distance).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents of ``docs`` that stand for their group, with all their columns.

    That is the one of smallest id; of rows with that id, or without any id in
    the group, the one of smallest text hash. Rows equal in id and text stay
    together.
    """
    groups = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    first = groups.where(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash")))
    return chosen_rows(docs, first, id_col, text_col)
