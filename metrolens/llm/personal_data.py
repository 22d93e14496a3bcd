"""Find personal data by fixed patterns and a linear-chain conditional random field."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.llm.labelled_texts import labelled_table
from metrolens.llm.tables import unused

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
HINT = re.compile(r"[0-9@]")

#: Tags: outside, then first and further word of each kind.
TAGS = 1 + 2 * len(KINDS)
FEATURES = 6
FEATURE_SLOTS = 1 << 13
TRAINING_STEPS = 150
SHRINKAGE = 1e-3
#: Words of a run that make one example in training; texts are tagged in whole runs.
EXAMPLE_WORDS = 64
#: Words, padding included, that are tagged together.
TAGGED_WORDS = 1 << 16

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [int(d) for d in reversed(digits)]
    return sum(n if i % 2 == 0 else sum(divmod(2 * n, 10)) for i, n in enumerate(numbers)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Start, kind and end of everything the fixed patterns accept, in order.

    Matches of a kind run from left to right without overlap; one that fails
    its kind's check is dropped.
    """
    if not HINT.search(text):
        return []
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            spans.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if len(m[0]) < 12:
            continue
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def shape(word: str) -> str:
    """Letters as ``a`` or ``A``, repeats once; digits as ``0``, each kept up to 20; signs as they are."""
    letters = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0][0].isupper() else "a", word[:60])
    return re.sub(r"\d", "0", letters)[:20]


def _is_long_address(word: str) -> bool:
    """Whether a word is an IP address of version 6."""
    try:
        return 2 <= word.count(":") <= 8 and IPv6Address(word) is not None
    except AddressValueError:
        return False


def _checked(word: str) -> str:
    """Whether a word is an IP address, a card number or has the signs of an e-mail address."""
    digits = "".join(c for c in word if c.isascii() and c.isdigit())
    parts = word.strip(".,;:()").split(".")
    octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) <= 255 for p in parts)
    octets = octets or _is_long_address(word.strip(".,;()"))
    card = 12 <= len(digits) <= 19 and passes_luhn(digits) and not any(map(str.isalpha, word))
    return f"{octets}{card}{'@' in word and '.' in word}"


def candidate_runs(text: str) -> Iterator[list[tuple[int, int, list[int]]]]:
    """Runs of neighbouring words that hold a digit or an at sign: start, end and features of each word.

    Only such words can be personal data here, so all others are outside any
    span and the runs between them are independent of each other.
    """
    run: list[tuple[int, int, list[int]]] = []
    end, match = 0, HINT.search(text)
    while match:
        start = match.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        stop = match.end()
        while stop < len(text) and not text[stop].isspace():
            stop += 1
        if run and text[end:start].strip():
            yield run
            run = []
        before, after = text[max(0, start - 30) : start].split(), text[stop : stop + 30].split()
        word = text[start:stop]
        named = ("w" + shape(word), "c" + _checked(word), f"d{sum(map(str.isdigit, word[:60]))}", "p" + shape(before[-1] if before else ""), "n" + shape(after[0] if after else ""), "f" + word[0])
        run.append((start, stop, [zlib.crc32(f.encode("utf-8", "replace")) % FEATURE_SLOTS for f in named]))
        end, match = stop, HINT.search(text, stop)
    if run:
        yield run


@dataclass
class Tagger:
    """Weights of the random field: per feature and tag, and per pair of neighbouring tags."""

    emit: np.ndarray
    move: np.ndarray

    def best_tags(self, runs: list[list[tuple[int, int, list[int]]]]) -> list[list[int]]:
        """Most probable tags of each run; runs of like length are decoded together."""
        tags: list[list[int]] = [[] for _ in runs]
        group: list[int] = []
        for number in sorted(range(len(runs)), key=lambda n: len(runs[n])):
            if group and (len(group) + 1) * len(runs[number]) > TAGGED_WORDS:
                for at, found in zip(group, self._decode([runs[n] for n in group])):
                    tags[at] = found
                group = []
            group.append(number)
        for at, found in zip(group, self._decode([runs[n] for n in group]) if group else []):
            tags[at] = found
        return tags

    def _decode(self, runs: list[list[tuple[int, int, list[int]]]]) -> list[list[int]]:
        """Most probable tags of each run, all runs at once (Viterbi)."""
        features, lengths = _padded(runs)
        scores = self.emit[features].sum(axis=2)
        best = scores[:, 0] + self.move[0]
        came = np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.move
            live = (t < lengths)[:, None]
            came[:, t] = np.where(live, ways.argmax(axis=1), np.arange(TAGS))
            best = np.where(live, ways.max(axis=1) + scores[:, t], best)
        tags = np.zeros(scores.shape[:2], np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(scores.shape[1] - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(came[:, t], tags[:, t, None], axis=1)[:, 0]
        return [row[:n].tolist() for row, n in zip(tags, lengths)]


def _padded(runs: list) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in runs])
    features = np.zeros((len(runs), lengths.max(), FEATURES), np.int64)
    for row, run in zip(features, runs):
        row[: len(run)] = [f for _, _, f in run]
    return features, lengths


def _legal_moves() -> np.ndarray:
    """A further word of a kind only follows a word of that kind."""
    bars = np.zeros((TAGS, TAGS))
    for kind in range(len(KINDS)):
        further = 2 + 2 * kind
        bars[:, further] = -1e4
        bars[[further - 1, further], further] = 0
    return bars


def train_tagger(labelled: pd.DataFrame) -> Tagger:
    """Fit the random field to a small table of ``text`` and ``spans``.

    ``spans`` has lists of ``(start, kind, end)``. Maximises the likelihood of
    the right tags by gradient steps of adaptive length. Without any labelled
    run the tagger marks nothing.
    """
    runs, answers = [], []
    for text, spans in zip(labelled["text"], labelled["spans"]):
        for whole in candidate_runs(text):
            for run in (whole[i : i + EXAMPLE_WORDS] for i in range(0, len(whole), EXAMPLE_WORDS)):
                runs.append(run)
                answers.append([_tag_of(start, stop, spans) for start, stop, _ in run])
    emit, move = np.zeros((FEATURE_SLOTS, TAGS)), np.zeros((TAGS, TAGS))
    bars = _legal_moves()
    if not runs:
        emit[:, 0] = 1.0
        return Tagger(emit, bars)
    features, lengths = _padded(runs)
    right = np.zeros(features.shape[:2], np.int64)
    for row, tags in zip(right, answers):
        row[: len(tags)] = tags
    live = np.arange(features.shape[1]) < lengths[:, None]
    means = [np.zeros_like(emit), np.zeros_like(move)]
    squares = [np.zeros_like(emit), np.zeros_like(move)]
    for step in range(1, TRAINING_STEPS + 1):
        slopes = _slopes(features, live, right, emit, move + bars)
        for weights, slope, mean, square in zip((emit, move), slopes, means, squares):
            slope = slope / len(runs) - SHRINKAGE * weights
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Tagger(emit, move + bars)


def _tag_of(start: int, stop: int, spans: list[Span]) -> int:
    for at, kind, end in spans:
        if at < stop and end > start:
            return 1 + 2 * kind + (at < start)
    return 0


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _slopes(features: np.ndarray, live: np.ndarray, right: np.ndarray, emit: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the log-likelihood: tags and moves seen, less those expected (forward-backward)."""
    scores = emit[features].sum(axis=2)
    count, longest = right.shape
    ahead, behind = np.zeros(scores.shape), np.zeros(scores.shape)
    ahead[:, 0] = scores[:, 0] + move[0]
    for t in range(1, longest):
        ahead[:, t] = np.where(live[:, t, None], _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t], ahead[:, t - 1])
    total = _log_sum(ahead[:, -1], 1)
    for t in range(longest - 2, -1, -1):
        onward = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
        behind[:, t] = np.where(live[:, t + 1, None], onward, behind[:, t + 1])
    expected = np.exp(ahead + behind - total[:, None, None]) * live[:, :, None]
    seen = np.eye(TAGS)[right] * live[:, :, None]
    emit_slope, move_slope = np.zeros_like(emit), np.zeros_like(move)
    np.add.at(emit_slope, features[live], (seen - expected)[live][:, None, :])
    move_slope[0] += (seen[:, 0] - expected[:, 0]).sum(axis=0)
    for t in range(1, longest):
        on = live[:, t]
        pairs = np.exp(ahead[on, t - 1, :, None] + move + (scores[on, t] + behind[on, t])[:, None, :] - total[on, None, None])
        move_slope -= pairs.sum(axis=0)
        np.add.at(move_slope, (right[on, t - 1], right[on, t]), 1)
    return emit_slope, move_slope


def trained_tagger() -> Tagger:
    """The tagger as learnt from the texts labelled by hand."""
    return train_tagger(labelled_table(KINDS))


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text beside the spans already known."""
    runs, owners = [], []
    for owner, (text, spans) in enumerate(zip(texts, known)):
        for run in candidate_runs(text):
            if not all(any(at < stop and end > start for at, _, end in spans) for start, stop, _ in run):
                runs.append(run)
                owners.append(owner)
    found: list[list[Span]] = [[] for _ in texts]
    for owner, run, tags in zip(owners, runs, tagger.best_tags(runs)):
        text, i = texts[owner], 0
        while i < len(run):
            j = i + 1
            if tags[i]:
                while j < len(run) and tags[j] and tags[j] % 2 == 0:
                    j += 1
                start, end = run[i][0], run[j - 1][1]
                value = text[start:end]
                start += len(value) - len(value.lstrip(".,;:!?\"'"))
                end -= len(value) - len(value.rstrip(".,;:!?\"'"))
                if start < end and not any(at < end and stop > start for at, _, stop in known[owner]):
                    found[owner].append((start, (tags[i] - 1) // 2, end))
            i = j
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger, text_col: str = "text") -> DataFrame:
    """Append ``base_spans``, ``spans`` and the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``.

    ``base_spans`` has what the patterns accept, ``spans`` also what the tagger
    adds where no pattern matched. Both are strings ``kind:start:end``, joined
    by commas and ordered by start, then kind; positions count code points and
    the end is exclusive. The counts are those of ``base_spans``. Null and empty
    texts have none. Columns of these names are replaced, all others pass through.
    """

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch]
            base = [pattern_spans(t) for t in texts]
            added = tagged_spans(texts, base, tagger)
            counts = [[sum(kind == k for _, kind, _ in spans) for k in range(len(KINDS))] for spans in base]
            yield pd.DataFrame(
                [[_written(b), _written(b + more), *n] for b, more, n in zip(base, added, counts)],
                columns=["base_spans", "spans", *(f"n_{kind}" for kind in KINDS)],
            )

    names = ["base_spans", "spans", *(f"n_{kind}" for kind in KINDS)]
    schema = "base_spans string, spans string, " + ", ".join(f"n_{kind} long" for kind in KINDS)
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in names]
    (found,) = unused(docs, "_found")
    marked = docs.select(*rest, F.pandas_udf(find, schema)(F.col(text_col)).alias(found))
    return marked.select(*rest, *(F.col(f"{found}.{name}").alias(name) for name in names))
