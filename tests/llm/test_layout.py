"""Search, mixing, archives and shards against brute force on small tables made for these tests."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrolens.llm import impact_search, mixture, sharding, warc
from metrolens.llm.digest_index import text_digest
from metrolens.session import fresh_path


def test_search_equals_brute_force(spark):
    values = np.random.default_rng(1).normal(0, 0.2, (600, 12)).astype(float)
    values[50:60] = values[0]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", impact_search.quantised(F.col("v"), 64).alias("x"))
    index = impact_search.build_index(vectors, "vec_id", "x")
    found = impact_search.top_k(index, vectors.where("vec_id % 30 = 0"), "vec_id", "x", 15).collect()
    whole = np.floor(values * 64).astype(int)
    expected = set()
    for query in range(0, 600, 30):
        order = sorted((i for i in range(600) if i != query), key=lambda i: (-int(whole[i] @ whole[query]), i))[:15]
        expected |= {(query, rank, i, int(whole[i] @ whole[query])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected
    few = vectors.where("vec_id < 4")
    assert impact_search.top_k(impact_search.build_index(few, "vec_id", "x"), few, "vec_id", "x", 15).count() == 12
    none = vectors.where("vec_id > 900")
    assert impact_search.top_k(impact_search.build_index(none, "vec_id", "x"), none, "vec_id", "x", 15).count() == 0



def test_wide_vectors_take_part_in_the_search(spark):
    random = np.random.default_rng(12)
    vectors = [[float(x) for x in random.integers(-9, 9, 4) * scale] for scale in (1, 1, 1e3, 5e5, 1e6, 2.5e6) for _ in range(12)]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, v array<double>").select("vec_id", impact_search.quantised(F.col("v"), 64).alias("x"))
    found = impact_search.top_k(impact_search.build_index(df, "vec_id", "x"), df, "vec_id", "x", 5).collect()
    whole = [[int(x * 64) for x in v] for v in vectors]
    for q, query in enumerate(whole):
        scores = sorted(((-sum(a * b for a, b in zip(query, v)), n) for n, v in enumerate(whole) if n != q))[:5]
        assert [(-r["score"], r["vec_id"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == scores
    huge = spark.createDataFrame([(1, [1e300]), (2, [1.0])], "vec_id long, v array<double>")
    with pytest.raises(Exception, match="too large"):
        huge.select(impact_search.quantised(F.col("v"), 64)).collect()


def test_mixture_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(draw.randint(0, 60))), draw.choice(["a", "b", "b", "b", "b", "c", None]), 0) for i in range(400)]
    rows += [(400, None, "a", 0), (401, "long " * 5000, "d", 0), (402, " ", "e", 0)]
    rows += [(403, "said twice here", "f", 0), (403, "said twice here", "f", 0), (None, "no id", "f", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    listed, mix = mixture.mix_sources(docs, block_words=64)
    taken = {r[0]: r[1] for r in mix.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word"))).collect()}
    source = {r[0]: r[2] for r in rows}
    goals, sums = {}, {}
    for row in listed.collect():
        own = taken.get(row["row"], 0)
        assert own <= 3 * row["size"]
        goals[source[row["id"]]] = row["target"]
        sums[source[row["id"]]] = sums.get(source[row["id"]], 0) + own
    assert all(abs(goals[s] - sums[s]) <= 1 for s in goals)
    assert abs(sum(goals.values()) - sum(len((r[1] or "").split()) for r in rows)) < 1e-6
    mixed = mixture.mixed_documents(docs, block_words=64)
    copies = mixed.collect()
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in copies} <= set(rows)
    for name, goal in goals.items():
        words = sum(len(r["text"].split()) for r in copies if r["source"] == name)
        assert abs(words - goal) <= max(len((r[1] or "").split()) for r in rows if r[2] == name) / 2 + 1
    assert copies == mixture.mixed_documents(docs, block_words=64).collect()
    assert mixture.mix_sources(docs.limit(0))[1].count() == 0


def test_mixed_documents_stay_whole(spark):
    text = lambda i, words: "\n\n".join(f"w{i}\t x{j}" for j in range(words // 2))
    # The targets are 200 words of a and 400 of b. A last copy stays with 2/3 of its words in the target, not with 1/3 or 4/9.
    for sizes, copies in (((300, 300), {"a": 1, "b": 1}), ((450, 150), {"a": 0, "b": 3})):
        rows = [(i, text(i, size), source) for i, (size, source) in enumerate(zip(sizes, "ab"))]
        mixed = mixture.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64).collect()
        assert {tuple(r) for r in mixed} <= set(rows)
        assert {s: sum(r["source"] == s for r in mixed) for s in "ab"} == copies


def test_schedule_keeps_shares_in_every_stretch(spark):
    slots = mixture.schedule_slots(spark.createDataFrame([(0, 1000), (1, 3000), (2, 0), (3, 6000)], "source_no int, slots long")).orderBy("slot").collect()
    assert len(slots) == 10000
    for start in range(0, 10000, 1000):
        part = [r["source_no"] for r in slots[start : start + 1000]]
        assert abs(part.count(0) - 100) <= 10 and abs(part.count(1) - 300) <= 10


def test_archives_round_trip(spark):
    pages = [(i, f"https://host.example/{i}", f"<html>\r\n\r\npage {i % 7}</html>") for i in range(40)]
    pages += [(40, None, None), (41, "https://host.example/a b", ""), (42, "https://host.example/long", "é" * 300000)]
    path = fresh_path(spark, "test-archives")
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = spark.read.format("warc").load(path)
    rows = {r["record_id"]: r for r in records.collect()}
    assert len(rows) == len(pages)
    for number, _, html in pages:
        first = max(n for n, _, h in pages if (h or "") == (html or ""))
        row, payload = rows[f"<urn:page:{number}>"], (html or "").encode()
        assert row["payload_digest"] == warc.digest_label(hashlib.sha1(payload).digest()) and row["payload_bytes"] == len(payload)
        if first == number:
            assert row["record_type"] == "response" and row["payload"] == payload
        else:
            assert row["record_type"] == "revisit" and row["refers_to"] == f"<urn:page:{first}>" and row["payload"] is None
    revisits = records.where("record_type = 'revisit' and target_uri like 'https://host.example/1%'").select("record_id")
    assert revisits.count() == sum(u.startswith("https://host.example/1") and n < 33 for n, u, _ in pages[:40])
    assert records.where("payload_bytes > 1000").count() == 1


def test_archives_keep_pages_without_or_with_repeated_ids(spark):
    pages = [(None, "u", "same"), (None, "u", "same"), (5, "u", "same"), (4, "u", "same"), (None, "u", "alone"), (None, "u", "twice"), (None, "u", "twice")]
    pages += [(5, "u", "other"), (4, "u", "unlike"), (4, "u", "same")]
    path = fresh_path(spark, "test-archives")
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = spark.read.format("warc").load(path).collect()
    assert len(rows) == len(pages)
    assert {r["refers_to"] for r in rows if r["record_type"] == "revisit"} == {"<urn:page:5>"}
    assert sorted(r["payload"].decode() for r in rows if r["record_type"] == "response") == ["alone", "other", "same", "twice", "twice", "unlike"]
    assert len({r["record_id"] for r in rows}) == 7


def test_plain_paths_lie_in_the_default_file_system():
    class OnCluster(warc.WarcSource):
        default_store = "hdfs://cluster"

    place = lambda source, path: source({"path": path})._place()
    assert place(OnCluster, "/crawl") == "hdfs://cluster/crawl" and place(OnCluster, "s3://b/crawl") == "s3://b/crawl"
    assert place(warc.WarcSource, "/crawl") == "/crawl"


def test_archives_of_an_empty_table(spark):
    path = fresh_path(spark, "test-archives")
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert spark.read.format("warc").load(path).count() == 0


def test_reads_archives_of_other_writers(spark, tmp_path):
    record = lambda n: b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nab\ncd\r\n\r\n" % n
    (tmp_path / "plain.warc").write_bytes(record(1) + record(2))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(record(3)) + gzip.compress(record(4)))
    warc.register(spark)
    records = spark.read.format("warc").load(str(tmp_path))
    assert {(r["record_id"], bytes(r["payload"])) for r in records.collect()} == {(f"<urn:x:{n}>", b"ab\ncd") for n in range(1, 5)}
    assert records.where("record_id in ('<urn:x:2>', '<urn:x:4>')").select("record_id").count() == 2


def test_shards_are_equal_and_whole(spark):
    rows = [(i % 90, f"text {i}" * (i % 5), i) for i in range(101)] + [(None, None, 7), (None, "x" * 100000, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    for bucket_bytes in (500, 1 << 20):
        written = sharding.write_shuffled_shards(docs, fresh_path(spark, "test-shards"), 8, bucket_bytes=bucket_bytes)
        found = written.collect()
        assert sorted((r["doc_id"] or -1, r["text"] or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
        places = {s: sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)}
        assert all(p == list(range(len(p))) and len(p) in (12, 13) for p in places.values())
    assert [r["doc_id"] for r in found] != sorted(r["doc_id"] or -1 for r in found)
    assert sharding.write_shuffled_shards(docs.limit(0), fresh_path(spark, "test-shards"), 8).count() == 0


def test_digest_ignores_the_kind_of_white_space(spark):
    digests = spark.createDataFrame([("a \t b",), ("a b",), ("a b",)], "t string").select(text_digest(F.col("t"))).collect()
    assert digests[0] == digests[1] != digests[2]
