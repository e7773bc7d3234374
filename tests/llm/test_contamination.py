"""Benchmark leaks: planted copies and paraphrases are found, other texts are not. All texts are made up for the test."""

import random

from mercata.llm.contamination import benchmark_leaks, longest_common_subsequence


def test_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert longest_common_subsequence(a, b) == table[-1][-1]


def test_planted_passages(spark):
    rng = random.Random(4)
    common, rare = [f"the{k}" for k in range(40)], [f"rare{k}" for k in range(5000)]

    def words(n):
        return [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(n)]

    items = [words(n) for n in (15, 30, 45, 60, 130) for _ in range(4)]
    docs, planted = [], set()
    for doc in range(400):
        text = words(rng.choice((3, 50, 300, 2000)))
        if doc % 5 == 0:
            item = rng.randrange(len(items))
            passage = list(items[item])
            for _ in range(len(passage) // 8 if doc % 10 else 0):
                passage[rng.randrange(len(passage))] = rng.choice(common)
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage
            planted.add((doc, item))
        docs.append((doc, " ".join(text).capitalize(), "x"))
    docs += [(900, None, "x"), (901, "", "x"), (902, " ".join(items[0]), "x"), (902, " ".join(items[0]), "x"), (None, "a", None)]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string").repartition(3)
    benchmark = spark.createDataFrame([(k, " ".join(w), 1) for k, w in enumerate(items)] + [(90, None, 1), (91, "", 1), (None, "a b", 1)],
                                      "item_id bigint, text string, doc_id int")
    found = [(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()]
    assert found.count((902, 0)) == 2
    assert set(found) - {(902, 0)} == planted
    assert benchmark_leaks(documents.limit(0), benchmark).count() == 0
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0


def test_one_short_document(spark):
    passage = "a quiet harbour town keeps its lanterns lit through the long winter nights for late boats"
    benchmark = spark.createDataFrame([(1, passage), (2, "seven bright kites over an old stone bridge")], "item_id bigint, text string")
    for text in (passage, f"They say {passage.replace('long', 'cold')}, and so it is."):
        docs = spark.createDataFrame([(5, text)], "doc_id bigint, text string")
        assert [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()] == [(5, 1)]


def test_passages_copied_everywhere(spark):
    rng = random.Random(8)
    items = [[f"w{rng.randrange(3000)}" for _ in range(n)] for n in (59, 12, 1, *[40] * 30)]
    docs, planted = [], set()
    for doc in range(600):
        # the words around a copy are rare ones of other passages, which outweigh it
        text = [rng.choice(items[rng.randrange(3, 33)]) for _ in range(rng.choice((0, 30, 80)))]
        if doc % 3 < 2:
            at = rng.randrange(len(text) + 1)
            text[at:at] = items[doc % 3]
            planted.add((doc, doc % 3))
        else:
            text += items[2]
            planted.add((doc, 2))
        docs.append((doc, " ".join(text)))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id bigint, text string")
    found = [(r.doc_id, r.item_id) for r in benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()]
    assert sorted(found) == sorted(planted)
