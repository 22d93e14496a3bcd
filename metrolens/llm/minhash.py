"""Near-duplicate documents by banded MinHash, checked by odd sketches and on whole shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.llm.components import connected_components
from metrolens.llm.tables import checkpointed, stored

SHINGLE_WORDS = 5
#: Documents are linked from this percentage of common shingles on.
SIMILAR_PERCENT = 85
#: A pair at that limit shares no band once in 60,000 times; more similar pairs hardly ever.
BANDS, BAND_ROWS = 50, 10
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 1024
#: Standard deviations by which a sketch may be off before a pair is given up.
SKETCH_SLACK = 5

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, np.uint32)
_SALTS = _RANDOM.integers(0, 2**64, SAMPLES, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the map that tells which texts are compared; it takes a few megabytes.
MARKS = 1 << 24
#: Shingles hashed at once.
CHUNK = 256


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return values ^ values >> np.uint64(32)


def shingle_set(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Ascending 64-bit hashes of the distinct shingles of a text, ASCII letters lower-cased.

    A text with fewer words is one shingle; a text without words has none.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    length = min(words, len(tokens))
    shingles = np.full(len(tokens) - length + 1, length, np.uint64)
    for at in range(length):
        shingles = _mixed(shingles ^ hashes[at : at + len(shingles)])
    return np.unique(shingles)


def samples(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of ``SAMPLES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), CHUNK):
        np.minimum(least, (short[start : start + CHUNK] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key per band; documents that agree in all samples of a band share its key."""
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in rows.T:
        keys = _mixed(keys ^ column)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Bitmap of the samples: each flips one bit, so equal samples leave no trace in the XOR of two sketches."""
    bits = _mixed(least.astype(np.uint64) ^ _SALTS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def largest_difference(percent: int) -> int:
    """Differing sketch bits that a pair of the given similarity practically never exceeds."""
    apart = 1 - percent / 100
    flips = 2 * SAMPLES * apart
    left = math.exp(-2 * flips / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - left)
    variance = 4 * SAMPLES * apart * (1 - apart) * left**2 + SKETCH_BITS / 4 * (1 - left**2)
    return math.ceil(expected + SKETCH_SLACK * math.sqrt(variance))


def _signatures(docs: DataFrame) -> DataFrame:
    """Every row's set size, set digest, band keys and sketch, numbered by ``node``."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                least = samples(shingles)
                digest = xxhash.xxh128_digest(shingles.tobytes())
                rows.append((len(shingles), digest, band_keys(least), odd_sketch(least)) if len(shingles) else (0, None, None, None))
            made = pd.DataFrame(rows, columns=["size", "digest", "keys", "sketch"], dtype=object)
            yield pd.concat([batch[["id", "text_hash"]], made], axis=1)

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_hash long, size long, digest binary, keys array<long>, sketch array<long>"
    return stored(docs.mapInPandas(signed, schema).withColumn("node", F.monotonically_increasing_id()), "minhash")


def _differing(left: Column, right: Column) -> Column:
    """Number of bits in which two sketches differ."""
    return sum(F.bit_count(left["sketch"][i].bitwiseXOR(right["sketch"][i])) for i in range(SKETCH_BITS // 64))


def _may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two sets can be similar enough by their sizes and sketches."""
    sizes = left["size"], right["size"]
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * percent) & (_differing(left, right) <= largest_difference(percent))


def _are_similar(left: Column, right: Column, percent: int) -> Column:
    """Whether two whole shingle sets are similar enough."""
    common = F.size(F.array_intersect(left, right))
    return common * 100 >= (F.size(left) + F.size(right) - common) * percent


def _marked(docs: DataFrame, named: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose text hash may be named, by a bitmap of ``MARKS`` bits that every task holds.

    Most other texts so stay out of the join that follows. The bitmap's size
    doesn't depend on the data.
    """

    def place(text_hash: str) -> tuple[Column, Column]:
        mark = F.pmod(F.col(text_hash), F.lit(MARKS))
        return F.floor(mark / 64), (mark % 64).cast("int")

    word, bit = place("named_hash")
    marks = named.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    marks = marks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    word, bit = place("text_hash")
    return docs.join(F.broadcast(marks), word == F.col("word")).where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _whole_sets(nodes: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Shingles of the texts that ``nodes`` names, read once more."""

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})

    named = sets.join(nodes, "node", "left_semi").select("node", F.col("id").alias("named_id"), F.col("text_hash").alias("named_hash"))
    named = stored(named, "compared-texts")
    same = F.col("id").eqNullSafe(F.col("named_id")) & (F.col("text_hash") == F.col("named_hash"))
    texts = _marked(docs, named).join(named, same).select("node", "text").dropDuplicates(["node"])
    return stored(texts.mapInPandas(shingled, "node long, shingles array<long>"), "shingles")


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are similar enough by their whole shingle sets."""
    of_a = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    of_b = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    near = pairs.join(of_a, "a").join(of_b, "b").where(_are_similar(F.col("a_set"), F.col("b_set"), percent))
    return checkpointed(near.select("a", "b"))


def _star_links(stars: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Confirmed links that join a large group of near copies with about one comparison per member.

    Every row is compared with the most similar row it shares a band with, then
    the groups so found by the most similar pair between any two of them.
    """
    nearest = stars.groupBy("a").agg(F.min(F.struct("differing", "b")).alias("best")).select("a", "best.b")
    links = _confirmed(nearest, shingles, percent)
    roots = checkpointed(connected_components(links))
    for end in "ab":
        stars = stars.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    groups = F.coalesce("a_root", "a"), F.coalesce("b_root", "b")
    apart = stars.select("a", "b", "differing", F.least(*groups).alias("low"), F.greatest(*groups).alias("high")).where("low < high")
    between = apart.groupBy("low", "high").agg(F.min(F.struct("differing", "a", "b")).alias("best")).select("best.a", "best.b")
    return links.union(_confirmed(between, shingles, percent))


def similar_links(docs: DataFrame, sets: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``sets`` with at least ``percent`` of common shingles.

    Rows that share a band are compared with the smallest one of it first. Then
    all rows of a band are compared that these links leave in different
    components. That join carries the whole sets and so gives links only, never
    the pairs of a group; sizes and sketches spare it most comparisons of sets.
    """
    facts = sets.select("node", F.struct("size", "sketch").alias("facts"))
    keyed = sets.select("node", F.explode("keys").alias("key"))
    bands = keyed.groupBy("key").agg(F.min("node").alias("pivot"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    shared = stored(keyed.join(bands, "key"), "shared-bands")
    shingles = _whole_sets(shared.select("node").distinct(), docs, sets)

    left, right = F.col("left"), F.col("right")
    met = shared.where("node != pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    met = met.join(facts.toDF("a", "left"), "a").join(facts.toDF("b", "right"), "b").where(_may_be_similar(left, right, percent))
    links = _star_links(stored(met.select("a", "b", _differing(left, right).alias("differing")), "stars"), shingles, percent)

    roots = connected_components(links)
    placed = shared.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    open_keys = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    rest = stored(placed.join(open_keys, "key").join(facts, "node").join(shingles, "node"), "open-bands")
    across = rest.select("key", *(F.col(c).alias(f"a_{c}") for c in rest.columns if c != "key")).join(rest, "key").where(
        (F.col("a_node") < F.col("node"))
        & (F.col("a_root") != F.col("root"))
        & _may_be_similar(F.col("a_facts"), F.col("facts"), percent)
        & _are_similar(F.col("a_shingles"), F.col("shingles"), percent)
    )
    return links.union(across.select(F.col("a_node").alias("a"), F.col("node").alias("b")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct five-word shingles, directly or through others.

    Returns one row per row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept``, which is true
    for that document. Texts without words, null ones included, are linked with
    nothing, not even each other. Rows with a null id are grouped but never name
    a group or stay; a group without any id has a null ``component_id``.
    Repeated rows stay repeated. Other columns are ignored.

    ``percent`` may not be under ``SIMILAR_PERCENT``, for which the bands are made.
    """
    if not SIMILAR_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be between {SIMILAR_PERCENT} and 100")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    rows = _signatures(texts)
    some = rows.where("size > 0")
    first = some.groupBy("digest").agg(F.min("node").alias("node"), F.min("id").alias("first_id"))
    first = stored(first, "distinct-sets")
    sets = some.join(first.select("node"), "node", "left_semi")
    roots = connected_components(similar_links(texts, sets, percent))
    placed = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    groups = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(placed.join(groups, "root").select("digest", "component_id"), "near-groups")
    component = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id"))
    return rows.join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
