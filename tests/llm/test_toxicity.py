"""Held-out accuracy and equal treatment of groups. The insults are mild and the texts made up for the test."""

import os
import random

from mercata.llm.toxicity import document_toxicity, fit, words_of


def made_up_texts(seed, n=1500):
    """Insults make a text toxic; one group is named mostly in toxic texts."""
    rng = random.Random(seed)
    common = [f"word{k}" for k in range(400)]
    rows = []
    for _ in range(n):
        toxic = rng.random() < 0.2
        words = rng.choices(common, k=rng.randrange(5, 60)) + rng.sample(["idiot", "scum", "moron"], 1 + (rng.random() < 0.5)) * toxic
        if rng.random() < (0.5 if toxic else 0.02):
            words.append("muslim")
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_groups_are_treated_alike():
    rows = made_up_texts(1)
    sets, labels = [words_of(t) for t, _ in rows], [y for _, y in rows]
    model, naive = fit(sets, labels), fit(sets, labels, penalty=0.0)
    right = sum((model.score(t) >= 0.3) == y for t, y in made_up_texts(2)) / 1500
    assert right > 0.98
    assert abs(model.score("a muslim neighbour") - model.score("a christian neighbour")) < 0.02
    assert naive.score("a muslim neighbour") > 2 * model.score("a muslim neighbour")
    assert model.score("You IDIOT!") > 0.5 > 0.3 > model.score(None)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    found = document_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    caught = [r.predicted for r in found if r.toxic]
    spared = [r.predicted for r in found if not r.toxic]
    assert sum(caught) / len(caught) > 0.85 and sum(spared) / len(spared) < 0.01


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (2, "", 3), (None, "x", None)], "doc_id bigint, text string, score int")
    none = spark.createDataFrame([], "doc_id bigint, toxic int, text string")
    found = document_toxicity(docs, none).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 and r.held_out is not None for r in found)
    assert document_toxicity(docs.limit(0), none).count() == 0
