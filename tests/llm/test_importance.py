"""Weighted draws of documents against a plain count of every word and word pair."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from mercata.llm.importance import resample_towards, run_buckets

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10_000


def expected(docs, target, percent=25, min_words=20):
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    total_s, total_t = sum(s.values()), sum(t.values())
    rows = []
    for doc, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (total_s + 10_000) / ((s[b] + 1) * (total_t + 10_000))))
                 for b in map(bucket, found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([n, doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    fit = sorted((r for r in rows if r[0] >= min_words), key=lambda r: (-r[4], r[1] is None, r[1]))
    drawn = {id(r): k + 1 for k, r in enumerate(fit[:percent * len(fit) // 100])}
    return sorted(((*r[1:], drawn.get(id(r))) for r in rows), key=str)


def test_every_document_is_weighed_and_a_share_drawn(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "É", "x1", "日本", "the", "cat's", "[b]", "\x00", "Straße", "é"]
    docs = [(k, " ".join(rng.choices(words, k=rng.randrange(60)))) for k in range(150)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "the " * 30_000), (7, "the cat " * 20), (7, "the cat " * 20), (None, "beta " * 25)]
    target = ["the cat x1 alpha", None, "Beta beta beta", ""]
    found = resample_towards(
        spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, score int, runs int").repartition(3),
        spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    rows = sorted(map(tuple, found.collect()), key=str)
    assert rows == expected(docs, target)
    assert sum(r[4] is not None for r in rows) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    assert resample_towards(docs.limit(0), docs).count() == 0
    assert [tuple(r) for r in resample_towards(docs, docs.limit(0), min_words=1, percent=100).select("doc_id", "n_features", "rank").collect()] \
        == [(1, 3, 1)]


def test_runs_continue_the_checksum():
    n, found = run_buckets("One, TWO", 10_000)
    assert n == 2 and found.tolist() == [bucket("one"), bucket("two"), bucket("one two")]
