"""Language identification by compression with one zstandard dictionary per language."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrolens.llm.tables import unused

UNDETERMINED = "und"
#: Bytes of training text in a language's dictionary.
DICTIONARY_BYTES = 100_000
#: Training texts read per language, picked by hash; of texts longer than this many characters, which come
#: last, as many are read up to there.
TRAINING_TEXTS = 200
TRAINING_TEXT_CHARS = 20_000
COMPRESSION_LEVEL = 6
#: Texts are compressed in pieces of this many bytes. A dictionary saves most near the start of what is
#: compressed, so the lead of a long text in one piece would shrink towards nothing.
PIECE_BYTES = 1 << 15
#: Smallest lead of the best language over the next, as a share of the next one's size.
MIN_MARGIN = 0.002
#: Added to every piece. A block that packing hardly shrinks is stored as it is, which would make all
#: languages equal for short pieces; this run of spaces always packs, at the same cost for each.
FILLER = b" " * 200

NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")
LETTER = regex.compile(r"\p{L}")


def letters_only(text: str | None) -> bytes:
    """The lower-case words of a text without digits and signs; empty if it has no letter."""
    plain = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return plain.encode() if LETTER.search(plain) else b""


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionary of every language in ``lang_col``.

    Reads at most ``TRAINING_TEXTS`` different texts a language, those of
    smallest hash, whatever the size of the table. Where they do not fill the
    dictionary, the beginnings of as many longer texts follow. Rows without a text or a
    language are ignored. Without any labelled text the result is empty.
    """
    key = ["lang", "long", "hash"]
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    texts = texts.select(
        "lang", F.substring("text", 1, TRAINING_TEXT_CHARS).alias("text"), (F.length("text") > TRAINING_TEXT_CHARS).alias("long"), F.xxhash64("text").alias("hash")
    )
    # At most twice TRAINING_TEXTS rows a language: small enough to send to every task.
    first = Window.partitionBy("lang", "long").orderBy("hash")
    picked = (
        texts.select(*key).distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= TRAINING_TEXTS).drop("n")
    )
    content: dict[str, bytes] = {}
    for row in texts.join(F.broadcast(picked), key).dropDuplicates(key).orderBy(*key).toLocalIterator():
        known = content.get(row["lang"], b"")
        if len(known) < DICTIONARY_BYTES:
            content[row["lang"]] = known + letters_only(row["text"]) + b" "
    return {lang: known[:DICTIONARY_BYTES] for lang, known in content.items() if known.strip()}


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text", min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Append ``lang_pred``, ``score`` and ``accepted`` to every document.

    A text goes to the language whose dictionary compresses it best, all its
    pieces taken together; ties go to the first language by name. ``score`` is its lead over the next language, 0
    to 1, and ``accepted`` is false where that lead is under ``min_margin``.
    Null texts and texts without a letter get ``und``, score 0, and are not
    accepted. With a single language every text with letters is accepted.
    Columns of these three names are replaced, all others pass through.
    """

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=COMPRESSION_LEVEL)
            compressors.append((lang, zstandard.ZstdCompressor(level=COMPRESSION_LEVEL, dict_data=known, write_content_size=False)))
        for batch in batches:
            yield pd.DataFrame([_closest(letters_only(t), compressors, min_margin) for t in batch], columns=["lang", "score", "accepted"])

    predict = F.pandas_udf(classify, "lang string, score double, accepted boolean")
    taken = {"lang_pred", "score", "accepted"}
    rest = [c for c in docs.columns if c.lower() not in taken]
    (found,) = unused(docs, "_language")
    marked = docs.select(*(F.col(f"`{c}`") for c in rest), predict(F.col(text_col)).alias(found))
    return marked.select(
        *(F.col(f"`{c}`") for c in rest),
        F.col(f"{found}.lang").alias("lang_pred"),
        F.col(f"{found}.score").alias("score"),
        F.col(f"{found}.accepted").alias("accepted"),
    )


def _closest(letters: bytes, compressors: list, min_margin: float) -> tuple[str, float, bool]:
    if not letters or not compressors:
        return UNDETERMINED, 0.0, False
    pieces = [letters[start : start + PIECE_BYTES] + FILLER for start in range(0, len(letters), PIECE_BYTES)]
    sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors)
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    score = 1 - sizes[0][0] / sizes[1][0]
    return sizes[0][1], score, score >= min_margin
