"""The prefix trie, the Merkle manifest and MinHash near-deduplication against brute force on small tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import merkle, minhash, prefix_trie

TRIE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def made_up_conversations(count, seed=3):
    """Short chats over few turns, so that many share an opening; invented for the test."""
    draw = random.Random(seed)
    turns = [("user", "hi"), ("assistant", "é"), ("user", ""), ("user", "hi there")]
    return {i * 7 - 20: tuple(draw.choices(turns, weights=(6, 2, 1, 1), k=draw.choice((1, 2, 3, 5, 9, 17)))) for i in range(count)}


def brute_trie(conversations):
    members = defaultdict(list)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        ends = ",".join(str(n) for n in sorted(members[node]) if len(conversations[n]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("batch_turns", [1, 40, 10_000])
def test_trie_holds_every_opening_once(monkeypatch, batch_turns):
    """Tries of any batch size add up to the same nodes."""
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch_turns)
    conversations, names = made_up_conversations(300), {(): prefix_trie.ROOT}
    for turns in conversations.values():
        for depth in range(1, len(turns) + 1):
            names[turns[:depth]] = repr(turns[:depth]).encode()
    pandas = prefix_trie.pd.DataFrame(
        [(n, [names[t[:d]] for d in range(len(t) + 1)], [0, *(len(x[1]) for x in t)]) for n, t in conversations.items()],
        columns=["id", "path", "sizes"],
    )
    found = defaultdict(list)
    for batch in prefix_trie._insert_batches(iter([pandas[:100], pandas[100:]])):
        for row in batch.itertuples():
            found[row.node].append((row.members, row.first))
    assert set(found) == set(names.values())
    for opening, name in names.items():
        having = [n for n, t in conversations.items() if t[: len(opening)] == opening]
        assert (sum(m for m, _ in found[name]), min(f for _, f in found[name])) == (len(having), min(having))


def test_shared_openings_equal_brute_force(spark):
    conversations = made_up_conversations(250)
    rows = [(n, place, role, text, "x") for n, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    # A null place comes first, null texts count as empty, and rows without an id belong nowhere.
    rows += [(500, 1, None, "b", "x"), (500, None, "user", None, "x"), (None, 0, "user", "lost", "x")]
    conversations[500] = (("user", ""), ("", "b"))
    random.Random(1).shuffle(rows)
    turns = prefix_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string"))
    silent = spark.createDataFrame([(900, None)], "conv_id long, turns array<struct<digest: binary, bytes: long>>")
    found = prefix_trie.shared_openings(turns.union(silent)).select(*TRIE_COLUMNS).collect()
    assert {tuple(r) for r in found} == brute_trie(conversations | {900: ()}) and len(found) == len(set(found))
    assert prefix_trie.shared_openings(turns.limit(0)).count() == 0


def brute_roots(leaves):
    """Root of each group and of all, from digests in order."""

    def joined(nodes):
        while len(nodes) > 1:
            nodes = [hashlib.sha256("".join(nodes[i : i + 16]).encode()).hexdigest() for i in range(0, len(nodes), 16)]
        return nodes[0]

    roots = {group: joined(digests) for group, digests in leaves.items()}
    return roots, joined([roots[g] for g in sorted(roots, key=lambda g: (g is not None, (g or "").encode()))])


def test_manifest_proves_every_row(spark):
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 300, "Z": 257} | {f"s{i}": 1 for i in range(14)}
    rows = [(n, group, f"text {n % 50}", "x") for group, size in sizes.items() for n in range(size)] + [(None, "a", None, "x"), (4, "b", "text 4", "x")]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "n long, source string, text string, row string")
    digests = docs.withColumn("leaf", merkle.record_digest(F.col("n"), F.col("source"), F.col("text")))
    proven = merkle.manifest(digests, "source", "n", "leaf")
    assert proven.columns == ["n", "source", "text", "row", "leaf", "subroot", "root", "path"]
    changed = merkle.record_digest(F.col("n"), F.col("source"), F.lit("changed"))
    found = proven.select("*", merkle.fold(F.col("leaf"), F.col("path")).alias("folded"), merkle.fold(changed, F.col("path")).alias("forged")).collect()

    def leaf(n, group, text):
        written = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (n, group, text))
        return hashlib.sha256("".join(written).encode()).hexdigest()

    by_group = defaultdict(list)
    for n, group, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3]))):
        by_group[group].append(leaf(n, group, text))
    roots, root = brute_roots(by_group)
    assert len(found) == len(rows)
    for row in found:
        assert row["leaf"].hex() == leaf(row["n"], row["source"], row["text"])
        assert row["subroot"].hex() == roots[row["source"]]
        assert row["folded"].hex() == row["root"].hex() == root != row["forged"].hex()
    assert merkle.manifest(digests.limit(0), "source", "n", "leaf").count() == 0


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_similar_texts_are_found_as_by_comparing_all_pairs(spark):
    """Texts invented for the test: copies of a few with one to six words changed, and odd ones."""
    draw = random.Random(5)
    rows = []
    for base in range(6):
        words = [f"w{draw.randint(0, 400)}" for _ in range(draw.choice((12, 60, 150)))]
        for _ in range(40):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = f"x{draw.randint(0, 5)}"
            rows.append((len(rows) + 10, " ".join(copy)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two  WORDS"), (5, "two words"), (None, "two words"), (None, "alone"), (6, "w " * 30000)]
    draw.shuffle(rows)
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted(((rows[i][0], len(sets[i]), smallest[g], rows[i][0] is not None and rows[i][0] == smallest[g]) for i, g in enumerate(group)), key=repr)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    assert sorted(map(tuple, minhash.near_duplicates(docs).collect()), key=repr) == expected
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_of_similar_sets_stay_within_the_limit():
    draw = np.random.default_rng(9)
    for size in (20, 200, 2000):
        for _ in range(60):
            common = draw.integers(0, 2**63, size, np.uint64)
            apart = int(size * 0.15 / 0.85 / 2)
            sides = [np.concatenate([common, draw.integers(0, 2**63, apart, np.uint64)]) for _ in range(2)]
            least = [minhash.samples(side) for side in sides]
            differing = int(np.bitwise_count(minhash.odd_sketch(least[0]).view(np.uint64) ^ minhash.odd_sketch(least[1]).view(np.uint64)).sum())
            assert differing <= minhash.largest_difference(85)
            assert set(minhash.band_keys(least[0])) & set(minhash.band_keys(least[1]))
