"""Language, tokens and personal data on texts made up for these tests."""

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from metrolens.llm import bpe, language, personal_data, token_attribution
from metrolens.llm.labelled_texts import LABELLED_TEXTS, labelled_table

ENGLISH = "the house stands near the river and the children walk there with their father every morning"
GERMAN = "das haus steht nahe dem fluss und die kinder gehen dort jeden morgen mit ihrem vater spazieren"


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def mixed_words(text, count, seed):
    return " ".join(random.Random(seed).choices(text.split(), k=count))


def test_language_of_held_out_texts(spark):
    learn = [(mixed_words(t, 200, i), lang) for i in range(10) for lang, t in (("en", ENGLISH), ("de", GERMAN))]
    dictionaries = language.learn_dictionaries(spark.createDataFrame([*learn, (None, "en"), ("text", None)], "text string, lang string"))
    assert sorted(dictionaries) == ["de", "en"]
    texts = [(mixed_words(t, n, 99 + n), lang) for n in (4, 30, 3000) for lang, t in (("en", ENGLISH), ("de", GERMAN))]
    odd = [(None, "und"), ("", "und"), ("123 !?", "und")]
    docs = spark.createDataFrame([(t, lang, 7) for t, lang in texts + odd], "text string, lang string, score int")
    found = language.identify_language(docs, dictionaries)
    assert found.columns == ["text", "lang", "lang_pred", "score", "accepted"]
    for row in found.collect():
        assert row["lang_pred"] == row["lang"]
        assert row["accepted"] == (row["lang"] != "und") and 0 <= row["score"] <= 1
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}


def test_language_of_a_very_long_text(spark):
    draw = random.Random(3)
    # Two made-up languages of 1,000 words each.
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(3, 9))) for _ in range(1000)] for lang, letters in (("xa", "abdeiklnorst"), ("xb", "acefghimnouz"))}
    learn = [(" ".join(draw.choices(w, k=1500)), lang) for lang, w in words.items() for _ in range(12)]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(learn, "text string, lang string"))
    texts = [(" ".join(draw.choices(w, k=500_000)), lang) for lang, w in words.items()]
    found = language.identify_language(spark.createDataFrame(texts, "text string, lang string"), dictionaries)
    assert [(r["lang_pred"], r["accepted"]) for r in found.select("lang_pred", "accepted").collect()] == [("xa", True), ("xb", True)]


def test_learns_from_long_texts_where_short_ones_do_not_suffice(spark):
    book = mixed_words(GERMAN, 6000, 1)
    learn = [(book, "de"), (mixed_words(ENGLISH, 200, 2), "en"), (mixed_words(GERMAN, 6000, 3), "en")]
    dictionaries = language.learn_dictionaries(spark.createDataFrame(learn, "text string, lang string"))
    assert dictionaries["de"] == language.letters_only(book[: language.TRAINING_TEXT_CHARS]) + b" "
    assert dictionaries["en"].startswith(language.letters_only(learn[1][0]) + b" ")


def test_pair_encoding_equals_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    signs = [*"aaaabehnt ÉßİΣς's,.!#01²½º \u0085\x1c\ń漢가😀<|>", "'re", "aaaaaa", "<|endoftext|>", "<|EndOfText|>"]
    draw = random.Random(6)
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 30))) for _ in range(3000)] + [ENGLISH * 5000, "a" * 70000]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate([*texts, None, ""])], "text string, n_tokens int")
    encoded = bpe.encode(docs, path, decoded=True)
    assert encoded.columns == ["text", "token_ids", "n_tokens", "decoded"]
    for row in bpe.decode(encoded.withColumnRenamed("decoded", "first"), path).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids and row["n_tokens"] == len(ids)
        assert row["first"] == row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_section_tokens_add_up(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    texts = ["first line\nsecond é line\n\n", None, "", "\n", "one", "long line " * 20000 + "\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_attribution.section_tokens(docs, path).collect()
    for number, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == number), key=lambda r: r["section"])
        assert "".join((text or "")[r["start"] : r["end"]] for r in own) == (text or "")
        assert sum(r["n_tokens"] for r in own) == own[0]["doc_tokens"]


def test_long_white_space_gives_the_same_tokens():
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = token_attribution._encoding(path)
    for space in (" " * 6000, "\n" * 6000, " \n\t" * 3000, "\u3000" * 5000 + "\x1c"):
        for text in (space, f"a{space}b", f"{space}1{space}", f"a b {space}\n.{space} c"):
            assert token_attribution.encode(text, path) == encoding.encode_ordinary(text)


def test_a_million_spaces_do_not_stop_a_count(spark):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = token_attribution.section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), separator="\n\n").collect()
    assert sum(len(t) for t in texts) == sum(r["end"] - r["start"] for r in rows)


def test_tokens_over_a_boundary_follow_the_rule():
    tokens, sections = np.array([2, 7, 8]), np.array([3, 6, 8])
    assert token_attribution.attribute_tokens(tokens, sections, "start").tolist() == [2, 0, 1]
    assert token_attribution.attribute_tokens(tokens, sections, "largest").tolist() == [1, 1, 1]


# All addresses and numbers below are made up for these tests.
PERSONAL = [
    "write to ann.lee@mail.example.com, or bob@host", "a@b@c.d.e@f.g", "from 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (443) 555-0193 now", "+1 2", None, "", "é +44 20 7946 0958.",
    "x" * 50000 + "@" + "y" * 50000, "1" * 50000, "1.1.1." + "0" * 5000,
]
PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def test_patterns_equal_plain_matching():
    for text in PERSONAL[:9]:
        expected = []
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text or ""):
                digits = re.sub(r"\D", "", m[0])
                checks = (
                    True,
                    kind == 1 and all(int(p) < 256 for p in m[0].split(".")),
                    12 <= len(digits) <= 19 and personal_data.passes_luhn(digits),
                    9 <= len(digits) <= 15,
                )
                if checks[kind]:
                    expected.append((m.start(), kind, m.end()))
        assert personal_data.pattern_spans(text or "") == sorted(expected)


# Texts in the manner of those that the tagger learns from, but not among them.
HELD_OUT = """
Phone <phone (619) 555-0155> for tickets.
Ring the school at <phone 302-555-0139> tomorrow.
His number was <phone 555-0118> back then.
Zahnarzt: <phone 089 5550 4412>, bitte anrufen
Hotel am See, <phone 0761/5550128> oder per Post
Vous pouvez faire le <phone 04 55 50 73 21> demain.
El taller es <phone 934 550 177> desde enero.
The Leeds desk has <phone 0113 496 0777> as its line.
Mail <email søren@ærø.example> about the boat.
Frag <email björn@höhle.example> nach dem Schlüssel.
Demandez à <email anaïs@château.example>, elle sait
Traffic by <ip 2001:db8:77::3> looks odd.
Block <ip 2001:db8:1:2:3:4:5:6> at once.
Bill <card 6011.0000.0000.0004> for the room.
Use <card 5105/1051/0510/5100> next time.
He saved <card 4012_8888_8888_1881> on his disk.
Version 4.1. came out in 2019.
The tower is 324 metres high.
On 2023-11-02 it rained.
Invoice 8830021177345521 is open.
Bus 12 comes at 7:55 or 8:10 today.
Between 1914-1918 the mill stood still.
They paid 1,250 for 40 lamps.
Am 03.10.1990 um 20:00 war Feier.
secret "a94a8fe5ccb19ba61c4c0873d391e987982fbbd3" leaked
""".strip().splitlines()


def test_tagger_finds_what_held_out_texts_hold():
    table = labelled_table(personal_data.KINDS, HELD_OUT)
    assert not set(HELD_OUT) & set(LABELLED_TEXTS)
    texts = table["text"].tolist()
    base = [personal_data.pattern_spans(t) for t in texts]
    added = personal_data.tagged_spans(texts, base, personal_data.trained_tagger())
    found = {(i, *span) for i, spans in enumerate(base) for span in [*spans, *added[i]]}
    wanted = {(i, *span) for i, spans in enumerate(table["spans"]) for span in spans}
    assert len(wanted & found) >= 0.9 * len(wanted) and not found - wanted
    assert sum(map(len, base)) < 0.1 * len(wanted)


def test_tagger_adds_numbers_without_country_code(spark):
    tagger = personal_data.trained_tagger()
    texts = [*PERSONAL, "the river (443) 555-0193 near the house", "the river 1234 near the house"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs, tagger).collect()}
    assert len(found) == len(texts)
    for row in found.values():
        assert set(filter(None, row["base_spans"].split(","))) <= set(row["spans"].split(","))
    assert found[len(PERSONAL)]["spans"] == "phone:10:24" and found[len(PERSONAL)]["n_phone"] == 0
    assert found[len(PERSONAL) + 1]["spans"] == ""


def test_long_lists_of_numbers_are_tagged_whole():
    """A random field of made-up weights, under which each word's tag depends on all before it."""
    draw = np.random.default_rng(3)
    tagger = personal_data.Tagger(draw.normal(size=(personal_data.FEATURE_SLOTS, personal_data.TAGS)), 3 * draw.normal(size=(personal_data.TAGS,) * 2))
    runs = [next(personal_data.candidate_runs(" ".join(str(n * 7919) for n in range(count)))) for count in (200, 3, 70_000, 1)]
    assert [len(r) for r in runs] == [200, 3, 70_000, 1]
    for run, tags in zip(runs, tagger.best_tags(runs)):
        assert tags == tagger.best_tags([run])[0] and len(tags) == len(run)
