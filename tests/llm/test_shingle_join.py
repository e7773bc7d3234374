"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

from mercata.llm import shingle_join
from mercata.llm.shingle_join import near_duplicate_groups


def shingles(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets
              if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {(i, len(s), group[i]) for i, s in sets.items()}


def made_up_documents(seed=5):
    """Random word lists made up for the test, with edited copies near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "A b"), (4, "a B"), (5, "b a"), (6, " x y"), (7, "x y")]
    shared = " ".join(rng.choice(vocabulary) for _ in range(40))
    while len(rows) < 160:
        words = [rng.choice(vocabulary) for _ in range(rng.choice((4, 5, 9, 60, 200)))]
        for _ in range(rng.choice((1, 1, 2, 6))):
            copy = list(words)
            for _ in range(rng.choice((0, 1, 1, 2, 4))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy) + (" " + shared if rng.random() < 0.3 else "")))
    rows.append((900, "long " * 30_000))
    return rows


def collected(df):
    return {tuple(r) for r in df.collect()}


def test_equals_brute_force(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    assert collected(near_duplicate_groups(docs)) == brute_force(rows)
    monkeypatch.setattr(shingle_join, "BLOCK_DOCUMENTS", 2)
    monkeypatch.setattr(shingle_join, "FRAGMENT_BYTES", 5_000)
    monkeypatch.setattr(shingle_join, "_CELLS", 50)
    assert collected(near_duplicate_groups(docs)) == brute_force(rows)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, n_shingles string, component_id int, a string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0
    text = "one two three four five six"
    rows = [(2, text, "x", 1, None), (2, text, "x", 1, None), (1, text, None, None, "b"), (None, text, None, None, None)]
    found = sorted(map(tuple, near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert found == [(1, 2, 1), (2, 2, 1), (2, 2, 1), (None, 2, None)]
