"""Byte-pair encoding of whole texts with an index of pair occurrences."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

#: Words whose ids a worker remembers before it starts afresh.
KNOWN_WORDS = 200_000
#: Bytes of text whose new words are merged together; a longer text is one batch.
BATCH_BYTES = 8 << 20
#: Bytes of a text that are split into words at once.
WINDOW_BYTES = 1 << 20
SPACE = re.compile(rb"[ \t-\r]")
#: Words of these characters are normalised by lower case alone, under every rule listed below.
PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
PLAIN_NORMALIZERS = {"NFC", "Replace", "Lowercase"}


def byte_names() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies, and its byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from code point 256 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class PairEncoder:
    """Encoder and decoder for a byte-level tokenizer file whose words are split at white space.

    The file's own rules normalise and split the words; the merges are applied
    here, to all new words of a batch together.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.rules = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}))
        self.bytes = byte_names()
        if self._by_rules("a \n b") != [b"a", b"b"]:
            raise ValueError(f"{path}: the tokenizer keeps white space, so its words can't be encoded one by one")
        self.plain_split = _plain_split(spec)
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k.encode(): np.array([v], "<u4").tobytes() for k, v in special.items()}
        self.special_split = re.compile(b"(%s)" % b"|".join(map(re.escape, self.special))) if special else None
        names = {i: token for token, i in (vocab | special).items()}
        self.tokens = [names.get(i, "").encode() for i in range(max(names) + 1)]
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for name, byte in self.bytes.items():
            self.inner[byte], self.last[byte] = vocab[name], vocab[name + suffix]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = self.left * len(self.tokens) + self.right
        self.by_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.by_key]
        self.known: dict[bytes, bytes] = {}

    def _by_rules(self, text: str) -> list[bytes]:
        """Pieces of a text, split by the file's own rules."""
        normalised = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [bytes(map(self.bytes.__getitem__, piece)) for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(normalised)]

    def _pieces(self, word: bytes) -> list[bytes]:
        text = word.decode()
        if self.plain_split and PLAIN.fullmatch(text):
            text = text.lower()
            return [text.encode()] if text.isalpha() else [piece.encode() for piece in self.plain_split.findall(text)]
        return self._by_rules(text)

    def encode_batch(self, texts: list[str | None]) -> Iterator[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers; null counts as empty."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new: set[bytes] = set()
        for text in texts:
            for words in _words(text):
                new.update(words)
        new.difference_update(self.known)
        self._learn(new)
        for text in texts:
            yield b"".join([b"".join(map(self.known.__getitem__, words)) for words in _words(text)])

    def decode(self, ids: bytes) -> bytes:
        """Text of the ids in UTF-8, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.rules.decoder:
            return self.rules.decoder.decode([self.tokens[i].decode() for i in numbers]).encode()
        return b" ".join(map(self.tokens.__getitem__, numbers))

    def _learn(self, words: set[bytes]) -> None:
        """Remember the ids of words not met before."""
        numbers: dict[bytes, int] = {}
        single, single_numbers, several, parts = [], [], [], []
        for word in words:
            if self.plain_split and word.isalpha():
                pieces = [word.lower()]
            elif self.plain_split and word[:-1].isalpha() and word[-1:] in b".,;:!?":
                pieces = [word[:-1].lower(), word[-1:]]
            elif self.special_split and b"<" in word and self.special_split.search(word):
                several.append(word)
                parts.append([x for part in self.special_split.split(word) for x in self._numbered(part, numbers)])
                continue
            else:
                pieces = self._pieces(word)
            if len(pieces) == 1:
                single.append(word)
                single_numbers.append(numbers.setdefault(pieces[0], len(numbers)))
            else:
                several.append(word)
                parts.append([numbers.setdefault(piece, len(numbers)) for piece in pieces])
        ids = self._merge(list(numbers))
        self.known.update(zip(single, map(ids.__getitem__, single_numbers)))
        for word, numbered in zip(several, parts):
            self.known[word] = b"".join([ids[x] if isinstance(x, int) else x for x in numbered])

    def _numbered(self, part: bytes, numbers: dict[bytes, int]) -> list[int | bytes]:
        if part in self.special:
            return [self.special[part]]
        return [numbers.setdefault(piece, len(numbers)) for piece in self._pieces(part)] if part else []

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 where no merge joins them."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece after all merges.

        All pieces lie end to end in one array of tokens. An index holds, for
        the rank of each pair present, the places where it occurs. The lowest
        rank is merged at all its places at once, which gives new pairs with
        the neighbours on both sides, and these join the index.
        """
        if not pieces:
            return []
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        tokens = self.inner[data]
        tokens[ends - 1] = self.last[data[ends - 1]]
        after, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
        after[ends - 1] = -1
        before[np.concatenate([[0], ends[:-1]])] = -1
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def add(at: np.ndarray) -> None:
            ranks = self._ranks(tokens[at], tokens[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            for rank, group in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(at, cuts)):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(group)

        add(np.flatnonzero(after >= 0))
        while waiting:
            rank = heapq.heappop(waiting)
            groups = places.pop(rank)
            at = np.unique(np.concatenate(groups)) if len(groups) > 1 else groups[0]
            at = at[(tokens[at] == self.left[rank]) & (after[at] >= 0)]
            at = at[tokens[after[at]] == self.right[rank]]
            if self.left[rank] == self.right[rank]:
                at = _leftmost(at, after)
            if not len(at):
                continue
            gone = after[at]
            tokens[at], tokens[gone] = self.merged[rank], -1
            behind = after[gone]
            after[at] = behind
            inner = behind >= 0
            before[behind[inner]] = at[inner]
            ahead = before[at]
            add(np.concatenate([ahead[ahead >= 0], at[inner]]))
        kept = tokens >= 0
        ids = tokens[kept].astype("<u4").tobytes()
        stops = (np.cumsum(kept)[ends - 1] * 4).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]


def _plain_split(spec: dict) -> regex.Pattern | None:
    """The pattern that splits plain words, where the file's rules are of the kinds known here."""
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"]]) if n]
    splits = spec["pre_tokenizer"].get("pretokenizers", [])
    known = [s["type"] for s in splits] == ["Split", "ByteLevel"] and not splits[1]["use_regex"] and not splits[1]["add_prefix_space"]
    if not known or "Lowercase" not in steps or not PLAIN_NORMALIZERS.issuperset(steps):
        return None
    spaces = all(n["pattern"] == {"Regex": r"\s+"} for n in spec["normalizer"].get("normalizers", []) if n["type"] == "Replace")
    removes = splits[0]["behavior"] == "Removed" and splits[0]["invert"]
    return regex.compile(splits[0]["pattern"]["Regex"]) if spaces and removes and "Regex" in splits[0]["pattern"] else None


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places where a token follows itself, in order, those that merge: every second one of a run."""
    if len(at) < 2:
        return at
    joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
    place = np.arange(len(at))
    return at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]


def _words(text: str | None) -> Iterator[list[bytes]]:
    """Words of a text between ASCII white space, a stretch at a time."""
    data, start = (text or "").encode(), 0
    while start < len(data):
        gap = SPACE.search(data, start + WINDOW_BYTES)
        stop = gap.end() if gap else len(data)
        yield data[start:stop].split()
        start = stop


@lru_cache(maxsize=2)
def encoder(path: str) -> PairEncoder:
    """The encoder of a tokenizer file, kept for the next task of the same worker."""
    return PairEncoder(path)


def _batches(table: pa.RecordBatch, text_col: str) -> Iterator[pa.RecordBatch]:
    """Stretches of rows of about ``BATCH_BYTES`` of text."""
    lengths = pc.fill_null(pc.binary_length(table.column(text_col)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(table)]
    for start, stop in zip(cuts, cuts[1:]):
        yield table.slice(start, stop - start)


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Append ``token_ids`` (ids as little-endian unsigned 32-bit numbers) and ``n_tokens`` to every document.

    ``tokenizer`` is the path of a tokenizer file that all executors can open.
    Texts are encoded whole, without added start or end tokens; the names of
    special tokens in a text give these tokens. Null and empty texts have no
    tokens. With ``decoded``, a column of this name has the text that the ids
    stand for. Columns of these names are replaced, all others pass through.
    """
    added = {"token_ids": T.BinaryType(), "n_tokens": T.LongType()} | ({"decoded": T.StringType()} if decoded else {})
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c.lower() not in added))

    def run(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for table in tables:
            for part in _batches(table, text_col):
                ids = list(coder.encode_batch(part.column(text_col).to_pylist()))
                columns = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
                if decoded:
                    columns.append(pa.array(map(coder.decode, ids), pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *added])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, *(T.StructField(n, t) for n, t in added.items())]))


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "token_ids") -> DataFrame:
    """Append ``decoded``, the text of the ids in ``ids_col``; null ids give an empty text."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([encoder(tokenizer).decode(ids or b"").decode() for ids in batch], dtype=object)

    return encoded.withColumn("decoded", F.pandas_udf(run, "string")(F.col(ids_col)))
