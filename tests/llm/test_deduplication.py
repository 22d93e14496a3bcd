"""Exact and near deduplication against brute force on small tables made for these tests."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from metrolens.llm import simhash
from metrolens.llm.components import connected_components
from metrolens.llm.digest_index import DigestIndex
from metrolens.session import fresh_path

ROWS = [
    (5, "The quick brown fox jumps over the lazy dog today", "x"),
    (3, "the QUICK brown fox jumps over the lazy dog today", "y"),
    (9, "The quick  brown\nfox jumps over the lazy dog today", None),
    (7, None, "x"),
    (8, "", "x"),
    (2, " ", "x"),
    (4, "two words", "x"),
    (6, "two words", "x"),
    (6, "two words", "z"),
    (None, "two words", "x"),
    (None, "only this row has no id", "x"),
    (1, "word " * 30000, "x"),
]
SCHEMA = "doc_id long, text string, keep_id string"


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bitwise_count():
    for _, text, _ in ROWS[:11]:
        assert simhash.fingerprint(text) == brute_fingerprint(text)


def test_keys_of_fingerprints_within_three_bits_meet():
    random = np.random.default_rng(4)
    ones = random.integers(0, 2**63, 3000, np.uint64)
    others = ones.copy()
    for i in range(len(others)):
        for bit in random.choice(64, random.integers(0, 4), replace=False):
            others[i] ^= np.uint64(1) << np.uint64(bit)

    def keys(fps, role):
        found = [set() for _ in fps]
        for row, key, roles in zip(*simhash.golay_keys(fps.view(np.int64))):
            if roles & role:
                found[row].add(key)
        return found

    assert all(a & b for a, b in zip(keys(ones, simhash.PROBE), keys(others, simhash.STORED)))


def test_links_connect_the_same_fingerprints_as_all_pairs(spark):
    random = np.random.default_rng(5)
    dense = int(random.integers(0, 2**62))
    fps = {dense ^ sum(1 << int(b) for b in random.choice(64, random.integers(0, 5), replace=False)) for _ in range(400)}
    fps = [f - (1 << 64) if f >> 63 else f for f in {*fps, *map(int, random.integers(0, 2**62, 200))}]
    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in fps], "fp long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = {f: f for f in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if expected[b] < expected[a] and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3:
                    expected[a], changed = expected[b], True
    assert {f: roots.get(f, f) for f in fps} == expected


def test_near_duplicates_of_odd_rows(docs):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    groups = {(r["doc_id"], r["component_id"]) for r in found}
    assert {(5, 3), (3, 3), (9, 3), (7, 2), (8, 2), (2, 2), (4, 4), (6, 4), (None, 4), (None, None), (1, 1)} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 4]


def test_near_duplicates_of_an_empty_table(docs):
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_exact_duplicates_over_two_batches(spark, docs):
    index = DigestIndex(spark, fresh_path(spark, "test-index"), buckets=4)
    rows = index.add(docs).collect()
    assert len(rows) == len(ROWS)
    digest = lambda text: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
    named = {}
    for number, text, _ in ROWS:
        named.setdefault(digest(text), []).append(number)
    for row in rows:
        ids = named[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == min((i for i in ids if i is not None), default=None)
    assert sum(r["kept"] for r in rows) == len(named)
    later = spark.createDataFrame([(0, "two words", "a"), (10, "new text", "b"), (11, "new  text", "c")], SCHEMA)
    again = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(later, batch="second").collect()}
    assert again == {0: (4, False), 10: (10, True), 11: (10, False)}
    repeated = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in index.add(later, batch="second").collect()}
    assert repeated == again


def test_keep_new_returns_whole_rows_once(spark, docs):
    kept = DigestIndex(spark, fresh_path(spark, "test-index"), buckets=4).keep_new(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 7]
    assert DigestIndex(spark, fresh_path(spark, "test-index"), buckets=4).keep_new(docs.limit(0)).count() == 0
