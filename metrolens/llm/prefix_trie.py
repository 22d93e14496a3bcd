"""Prefix trie of conversations: which openings they share, and what encoding each opening once saves.

A node is a distinct sequence of first turns. Tasks insert their conversations
into compacted tries, where a node stands for a stretch of turns without a
branch, and hand on one row per sequence; Spark adds these rows up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import stored

#: Turns that a task holds in one trie before it hands on the trie's nodes.
BATCH_TURNS = 200_000
#: Name of the sequence without turns, at which every trie starts.
ROOT = bytes(16)
#: Conversation ids are joined in stretches of this many, so that no list holds all ids of a node.
ID_STRETCH = 4096


def gather_turns(
    turns: DataFrame, id_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its id and ``turns``, a digest and the text's bytes for each turn in order.

    A null order comes first; turns of one place are ordered by role and text.
    Null roles and texts count as empty. Rows without an id belong to no
    conversation and are left out. Texts are sorted on disk, never gathered.
    """
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.col(order_col).alias("order"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    numbered = rows.select(
        "id",
        F.row_number().over(Window.partitionBy("id").orderBy("order", "role", "text")).alias("place"),
        F.substring(F.unhex(F.sha2(content, 256)), 1, 16).alias("digest"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "digest", "bytes")))
    return numbered.groupBy("id").agg(ordered.alias("turns")).select(
        F.col("id").alias(id_col), F.transform("turns", lambda t: F.struct(t["digest"], t["bytes"])).alias("turns")
    )


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the largest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class Node:
    """Turns ``start + 1`` to ``end`` of a path, with the conversations that end at its last one."""

    __slots__ = ("start", "end", "path", "sizes", "ending", "first")

    def __init__(self, start: int, end: int, path: list[bytes], sizes: list[int]):
        self.start, self.end, self.path, self.sizes = start, end, path, sizes
        self.ending, self.first = 0, None


class PrefixTrie:
    """Compacted trie whose nodes are found by the hash of their path at its fattest depth.

    A path lists the names of all first parts of a conversation, from the empty
    one on. Equal names mean equal parts, so one look-up tells whether a node
    lies on a path, and a search takes as many as the length has binary digits.
    """

    def __init__(self) -> None:
        self.root = Node(0, 0, [ROOT], [0])
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The node inside or at the end of which ``path`` leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(path[depth])
            if found is None:
                high = depth - 1
            elif found.end < len(path) and found.path[found.end] == path[found.end]:
                node, low = found, found.end
            else:
                return found
        return self.edges.get(path[low + 1], node) if low + 1 < len(path) else node

    def insert(self, path: list[bytes], sizes: list[int], name: int) -> None:
        """Add a conversation, splitting the node that it leaves halfway."""
        node = self.exit_node(path)
        longest = min(node.end, len(path) - 1)
        shared = node.start + bisect_left(
            range(node.start + 1, longest + 1), True, key=lambda depth: path[depth] != node.path[depth]
        )
        if shared < node.end:
            del self.handles[node.path[fattest(node.start, node.end)]]
            upper = Node(node.start, shared, node.path, node.sizes)
            node.start = shared
            self._place(upper)
            self._place(node)
            node = upper
        if shared < len(path) - 1:
            node = Node(shared, len(path) - 1, path, sizes)
            self._place(node)
        node.ending += 1
        node.first = name if node.first is None else min(node.first, name)

    def _place(self, node: Node) -> None:
        self.edges[node.path[node.start + 1]] = node
        self.handles[node.path[fattest(node.start, node.end)]] = node

    def sequences(self) -> Iterator[tuple[bytes, bytes | None, int, int, int, int]]:
        """Every sequence on every edge: name, parent's name, depth, bytes of the last turn, members, smallest member."""
        below: dict[bytes, tuple[int, int]] = {}
        for node in [*sorted(self.edges.values(), key=lambda n: -n.end), self.root]:
            members, first = below.get(node.path[node.end], (0, node.first))
            members += node.ending
            first = first if node.first is None else min(first, node.first)
            if node is self.root:
                yield ROOT, None, 0, 0, members, first
                return
            others, smallest = below.get(node.path[node.start], (0, first))
            below[node.path[node.start]] = others + members, min(smallest, first)
            for depth in range(node.start + 1, node.end + 1):
                yield node.path[depth], node.path[depth - 1], depth, node.sizes[depth], members, first


def _name_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name every first part of every conversation by a hash of the part before it and the next turn."""
    for batch in batches:
        paths, sizes = [], []
        for turns in batch["turns"]:
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
            paths.append(path)
            sizes.append([0, *(turn["bytes"] for turn in turns)])
        yield pd.DataFrame({"id": batch["id"], "path": paths, "sizes": sizes})


def _insert_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sequences of all conversations of a task, from one trie per ``BATCH_TURNS`` turns."""
    columns = ["node", "parent", "depth", "bytes", "members", "first"]
    trie, held = PrefixTrie(), 0
    for batch in batches:
        for name, path, sizes in zip(batch["id"], batch["path"], batch["sizes"]):
            trie.insert(list(path), list(sizes), int(name))
            held += len(path)
            if held >= BATCH_TURNS:
                yield pd.DataFrame(trie.sequences(), columns=columns)
                trie, held = PrefixTrie(), 0
    if held:
        yield pd.DataFrame(trie.sequences(), columns=columns)


def _digest_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's comma-joined ids, whose stretches follow each other."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def shared_openings(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """Every distinct sequence of first turns, the empty one included, and what depends on it.

    ``conversations`` comes from ``gather_turns``: one row per whole-numbered
    id. Conversations without turns count at the root; other columns are
    ignored, and an empty table has no nodes. A node is named by ``conv_id``,
    its smallest member, and ``depth``. Further columns: ``parent_conv_id`` (null
    for the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless
    nodes of its subtree, itself included), ``saved_bytes`` (text bytes of the
    subtree that need no second encoding) and ``ends_sha256``, a digest of the
    ascending ids of members that end here.

    Sums over subtrees need no walk through the levels: a node is counted once
    for each first part of its smallest member.
    """
    named = conversations.select(F.col(id_col).cast("long").alias("id"), F.coalesce(turns_col, F.array()).alias("turns"))
    paths = stored(named.mapInPandas(_name_parts, "id long, path array<binary>, sizes array<long>"), "conversation-paths")
    parts = paths.mapInPandas(_insert_batches, "node binary, parent binary, depth long, bytes long, members long, first long")
    merged = parts.groupBy("node", "parent", "depth", "bytes").agg(F.sum("members").alias("members"), F.min("first").alias("first"))
    merged = stored(merged, "trie-nodes")

    children = merged.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "node", "left").select(
        *merged.columns,
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaf"),
        ((F.col("members") - 1) * F.col("bytes")).alias("saved"),
    )
    nodes = stored(nodes, "trie-children")

    # A conversation is the smallest member of its nodes from some depth on; all above it hold these nodes too.
    tails = nodes.groupBy("first").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    above = (
        paths.join(tails, paths["id"] == tails["first"])
        .select(F.explode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("node"), "leaf", "saved")
        .groupBy("node")
        .agg(F.sum("leaf").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    )
    ids = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    ends = (
        paths.select(F.element_at("path", -1).alias("node"), "id")
        .groupBy("node", F.floor(F.col("id") / ID_STRETCH).alias("stretch"))
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "stretch")
        .select("node", "ids")
        .mapInPandas(_digest_lists, "node binary, ends_sha256 string")
    )
    onwards = Window.partitionBy("first").orderBy(F.desc("depth"))
    own = nodes.withColumns({"leaf": F.sum("leaf").over(onwards), "saved": F.sum("saved").over(onwards)})
    parents = merged.select(F.col("node").alias("parent"), F.col("first").alias("parent_conv_id"))
    return (
        own.join(above, "node", "left")
        .join(ends, "node", "left")
        .join(parents, "parent", "left")
        .select(
            F.col("first").alias("conv_id"),
            "depth",
            "parent_conv_id",
            F.col("members").alias("n_convs"),
            "n_children",
            (F.col("leaf") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_bytes"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
