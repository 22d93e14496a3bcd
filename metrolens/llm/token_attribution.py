"""Token counts of the sections of a text, from one encoding of the whole text."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How rank files of byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("start", "largest")
#: White space of this length is taken out before a text is split: the pattern would run out of stack on it.
LONG_SPACE_CHARS = 5000
LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_SPACE_CHARS},}}")


@lru_cache(maxsize=1)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def _encoding(path: str, pattern: str = SPLIT_PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file for texts split by ``pattern``, and the number of bytes of each of its tokens."""
    ranks = _ranks(path)
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}), lengths


def encode(text: str, path: str) -> list[int]:
    """Token ids of a whole text, however long its white space is.

    White space before a word is one piece but for its last character, which
    goes with the word; at the end of the text it is one piece. Long white
    space is merged as such a piece on its own.
    """
    encoding, _ = _encoding(path)
    tokens, done = [], 0
    for space in LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE_CHARS else ():
        end = space.end() - (space.end() < len(text))
        piece = _encoding(path, "(?s:.+)")[0].encode_ordinary(text[space.start() : end])
        tokens += encoding.encode_ordinary(text[done : space.start()]) + piece
        done = end
    return tokens + encoding.encode_ordinary(text[done:])


def attribute_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "start") -> np.ndarray:
    """Number of tokens of each section; both tables of spans cover the text from 0 without gaps.

    Every token counts once. One that crosses a boundary belongs, by rule
    ``start``, to the section of its first byte; by rule ``largest``, to the
    section that holds most of its bytes, the earlier one if two hold as many.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "largest":
        last = np.searchsorted(section_ends, token_ends - 1, side="right")
        for t in np.flatnonzero(last > owner):
            cuts = np.clip(np.concatenate([[starts[t]], section_ends[owner[t] : last[t] + 1]]), starts[t], token_ends[t])
            owner[t] += np.diff(cuts).argmax()
    return np.bincount(owner, minlength=len(section_ends))


def section_tokens(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n", rule: str = "start"
) -> DataFrame:
    """Tokens of every section of every text.

    Sections end with ``separator``, which belongs to them. Returns the id
    column, ``section`` (from 0), ``start`` and ``end`` (code points, end
    exclusive), ``n_tokens`` and ``doc_tokens``, the tokens of the whole text.
    A text is encoded once, whole, so the counts of its sections add up to
    ``doc_tokens`` exactly. ``ranks`` is the path of a rank file that all
    executors can open. Null and empty texts have one empty section; other
    columns are ignored, and repeated rows give repeated sections.
    """
    if not separator:
        raise ValueError("separator must not be empty")

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        _, lengths = _encoding(ranks)
        for batch in batches:
            yield pd.Series([_sections(t or "", lengths) for t in batch], dtype=object)

    def _sections(text: str, lengths: np.ndarray) -> list[dict]:
        parts = text.split(separator)
        parts = [p + separator for p in parts[:-1]] + ([parts[-1]] if parts[-1] or len(parts) == 1 else [])
        token_ends = np.cumsum(lengths[encode(text, ranks)])
        counts = attribute_tokens(token_ends, np.cumsum([len(p.encode()) for p in parts]), rule)
        ends = np.cumsum([len(p) for p in parts]).tolist()
        return [
            {"section": i, "start": end - len(p), "end": end, "n_tokens": n, "doc_tokens": len(token_ends)}
            for i, (p, end, n) in enumerate(zip(parts, ends, counts.tolist()))
        ]

    schema = "array<struct<section int, start long, end long, n_tokens long, doc_tokens long>>"
    counted = docs.select(F.col(id_col), F.pandas_udf(count, schema)(F.col(text_col)).alias("_sections"))
    return counted.select(id_col, F.inline("_sections"))
