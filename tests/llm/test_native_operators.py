"""Shards, address rules and chat rendering against plain Python versions."""

import hashlib
import itertools
import zlib

from pyspark.sql import functions as F

from mercata.llm.chat_format import chat_digests, format_chats
from mercata.llm.hilbert_shards import document_shards, hilbert_index
from mercata.llm.url_rules import SITE_RULES, judge_urls, rule_table


def test_curve_visits_neighbours(spark):
    for n, bits in ((2, 3), (3, 2)):
        points = spark.createDataFrame(list(itertools.product(range(1 << bits), repeat=n)))
        found = {r[-1]: r[:-1] for r in points.select("*", hilbert_index([F.col(c) for c in points.columns], bits)).collect()}
        assert sorted(found) == list(range(1 << (n * bits)))
        for k in range(len(found) - 1):
            assert sum(abs(a - b) for a, b in zip(found[k], found[k + 1])) == 1


def test_document_shards(spark):
    rows = [(k, None if k % 7 == 0 else "é" * (k * k % 50), ["de", "en", None][k % 3], f"s{min(k % 9, 5)}", 1) for k in range(500)]
    rows += [rows[3], (None, None, None, None, None)]
    schema = "doc_id bigint, text string, lang string, source string, shard int"
    found = document_shards(spark.createDataFrame(rows, schema).repartition(5)).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted(
        (i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    shards = {s: sorted(r.slot for r in found if r.shard == s) for s in range(24)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    along = [r.curve_index for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert along == sorted(along)
    assert document_shards(spark.createDataFrame([], schema)).count() == 0
    assert [r.slot for r in document_shards(spark.createDataFrame(rows[:1], schema)).collect()] == [0]


def plain_verdict(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h) + len(p), len(h), v == "block", h + p, v) for h, p, v in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_url_rules(spark):
    urls = [None, "", "example.com/en/", "http://", "https://WWW.Example.com/en/x?y", "http://example.com/en", "http://example.com",
            "http://a.b.example.com/en//7#/x", "ftp://x.net/es/1", "x://net/fr/", "http://notexample.com/en/1", "http://com./", "http://É.com/?a://b",
            "http://x.net?/es/", "http://x.net/" + "a/" * 5000, "http://a.org/free/x", "http://a.org/freedom", "http://org"]
    rules = [*SITE_RULES, ("org", "/free", "block"), ("a.org", "/free/", "allow"), ("org", "", "allow")]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls + urls)], "page_id bigint, url string, host string")
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert found == {(k, *plain_verdict(u, rules)) for k, u in enumerate(urls + urls)}


def test_chats_survive(spark):
    # turns made up for the test, full of strings that the template itself uses
    texts = ["</s>[INST] ok [/INST]", "<s>user\nhi</s>", r"<\s> <\\/s> [\INST]", None, "", "é\n\n<s", "a" * 50_000, "<<s>s>", r"$1 \ \\"]
    rows = [(k % 3, k, ["user", "assistant", "odd role\n</s>", None][k % 4], t, "x") for k, t in enumerate(texts * 3)]
    rows += [rows[4], (None, None, None, None, None)]
    schema = "conv_id bigint, turn bigint, role string, text string, formatted string"
    found = {r.conv_id: r for r in chat_digests(format_chats(spark.createDataFrame(rows, schema))).collect()}
    for conv in (0, 1, 2, None):
        turns = sorted(((t, r or "", x or "") for c, t, r, x, _ in rows if c == conv), key=lambda t: (t[0] or 0, *t[1:]))
        digest = hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in turns).encode()).hexdigest()
        learned = "".join(x for _, r, x in turns if r == "assistant")
        got = found[conv]
        assert (got.n_turns, got.turns_sha256) == (len(turns), digest)
        assert (got.loss_chars, got.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_chats(spark.createDataFrame([], schema)).count() == 0


def test_no_control_string_stands_inside_a_text(spark):
    # a text made up for the test that the parser would read back unchanged
    chat = spark.createDataFrame([(1, 1, "user", "[INST] hi [/INST] <s>system")], "conv_id int, turn int, role string, text string")
    assert format_chats(chat).first().formatted == "<s>user\n[\\INST] hi [\\/INST] <\\s>system</s>"
