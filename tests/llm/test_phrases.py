"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict

import pytest

from mercata.llm import phrases
from mercata.llm.phrases import collocations, phrase_counts


def count_all(docs, longest=5):
    """Occurrences of every phrase, by language."""
    counts = defaultdict(Counter)
    for lang, text in docs:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lowered):
            words = [w for w in re.split(r"[ \t]", piece) if w]
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[a:a + size]) for a in range(len(words) - size + 1))
    return counts


def expected(docs, min_count, top):
    out = []
    for lang, f in count_all(docs).items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in common.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    inside[p[at:at + size]] = max(inside[p[at:at + size]], a)
        rows = []
        for p, a in common.items():
            if inside[p] < a:
                score, _, left, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, r))
        out += [(lang, k + 1, p.decode(), -a, left, r, n, -s) for k, (s, a, p, left, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    stock = ["in spite of all", "New York", "as far as I know", "É ß", "a a a", "the end"]
    words = ["the", "of", "a", "cat", " ", "x", "end"] + [f"w{k}" for k in range(300)]
    out = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(stock if rng.random() < 0.3 else words) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n"])
            for _ in range(rng.randrange(120)))) for _ in range(400)]
    # one language of odd rows, and a phrase that only comes late
    return out + [("en", None), ("en", ""), ("en", "a " * 30_000), ("x\ty", "so be it. " * 40)] + [("de", "late riser here")] * 45


def test_collocations_equal_a_plain_count(spark, docs):
    table = spark.createDataFrame([(lang, text, 1, "z") for lang, text in docs], "lang string, text string, n int, phrase string")
    found = sorted(map(tuple, collocations(table.repartition(3), min_count=20, top=25).collect()))
    assert found == expected(docs, 20, 25)
    assert any(row[2].count(" ") > 2 for row in found)


@pytest.mark.parametrize("shards", [1, 3])
def test_counts_do_not_depend_on_shards(spark, docs, shards):
    rows = phrase_counts(spark.createDataFrame(docs, "lang string, text string"), 30, shards=shards).where("n_words > 0").collect()
    f = {f"{lang}\t{' '.join(p)}": n for lang, counts in count_all(docs).items() for p, n in counts.items() if n >= 30}
    assert {r.phrase: r.n for r in rows} == f


def test_counts_hold_when_checksums_collide(spark, docs, monkeypatch):
    monkeypatch.setattr(phrases, "_FILTER_BITS", 15)
    rows = phrase_counts(spark.createDataFrame(docs, "lang string, text string"), 3, shards=3).where("n_words > 0").collect()
    f = {f"{lang}\t{' '.join(p)}": n for lang, counts in count_all(docs).items() for p, n in counts.items() if n >= 3}
    assert {r.phrase: r.n for r in rows} == f


def test_no_documents(spark, docs):
    assert collocations(spark.createDataFrame(docs[:1], "lang string, text string").limit(0)).count() == 0
