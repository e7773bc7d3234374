"""Laws of the text classifiers on the sf0.01 messages: sizes of the split and accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from mercata.operators.naive_bayes import fit_gaussian, predict_gaussian
from mercata.plans import text_models, text_prep


def test_model_tables_equal_a_dense_model(spark):
    """Three members that share one class, and documents without terms or with a shard of no member."""
    rng = np.random.default_rng(4)
    n, n_terms, members = 240, 30, 3
    x = np.where(rng.random((n, n_terms)) < 0.2, rng.random((n, n_terms)), 0)
    x[:5] = 0
    x[:, -1] = 0
    label = rng.integers(0, 2, n)
    x[label == 1, :4] *= 3
    shard = np.where(label == 1, rng.integers(0, members + 1, n), -1)
    docs = spark.createDataFrame([(i, None if s < 0 else int(s), int(y)) for i, (s, y) in enumerate(zip(shard, label))],
                                 "id bigint, shard int, label int")
    weights = spark.createDataFrame([(int(i), f"t{t}", float(x[i, t])) for i, t in np.argwhere(x)], "id bigint, term string, weight double")
    expected = []
    seen = x[:, x.any(axis=0)]
    for m in range(members):
        rows = (label == 0) | (shard == m)
        least, scores = 1e-9 * seen[rows].var(axis=0).max(), []
        for c in (0, 1):
            part = seen[rows & (label == c)]
            variance = part.var(axis=0) + least
            scores.append(np.log(len(part) / rows.sum()) - 0.5 * (np.log(2 * np.pi * variance) + (seen - part.mean(axis=0)) ** 2 / variance).sum(axis=1))
        expected += [(m, i, int(b > a)) for i, (a, b) in enumerate(zip(*scores))]
    found = predict_gaussian(fit_gaussian(docs, weights, members), docs, weights)
    assert sorted(map(tuple, found.collect())) == expected
    # weights are not repeated for every member and class
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Cross" not in plan and "Join Inner" not in plan


def test_sms_vote(spark, sf001, tmp_path):
    out = text_models.sms_spam_vote_ensemble(spark, sf001, out_dir=str(tmp_path)).toPandas()
    sms = spark.read.parquet(f"{sf001}/messages.parquet").where("channel = 'sms' AND category IN ('ham','spam')")
    counts = {r.category: r["count"] for r in sms.groupBy("category").count().collect()}
    assert len(out) == math.ceil(0.2 * counts["ham"]) + math.ceil(0.2 * counts["spam"])
    assert out["msg_id"].is_unique
    assert (out["label"] == out["prediction"]).mean() > 0.8
    report = spark.read.parquet(str(tmp_path / "report")).toPandas()
    assert set(report["model"]) == {f"member{i}" for i in range(1, 6)} | {"vote"} and len(report) == 30
    vote = report[report["model"] == "vote"].set_index("label")
    right = out["label"] == out["prediction"]
    assert vote.loc["accuracy", "f1"] == right.mean() == pytest.approx(vote.loc["weighted avg", "recall"])
    assert vote.loc["spam", "support"] == (out["label"] == 0).sum()
    assert vote.loc["ham", "recall"] == right[out["label"] == 1].mean()


def test_tweet_scoring(spark, sf001, tmp_path):
    out = text_models.tweet_disaster_scoring(spark, sf001, out_dir=str(tmp_path))
    unlabelled = spark.read.parquet(f"{sf001}/messages.parquet").where("channel = 'tweet' AND target IS NULL")
    got = out.toPandas()
    assert sorted(got["msg_id"]) == sorted(r.msg_id for r in unlabelled.select("msg_id").collect())
    assert set(got["target"]) <= {0, 1}
    acc = text_models.holdout_accuracy(spark, str(tmp_path))
    assert acc["forest"] > 0.8


def test_texts_are_split_into_words_once_in_many_tasks(spark, tmp_path, monkeypatch):
    """Messages made up for the test, in a single file."""
    monkeypatch.setattr(text_prep, "MESSAGES_PER_TASK", 10)
    rows = [(n, "sms" if n % 2 else "tweet", None if n == 7 else f"The dogs were barking, No {n}!") for n in range(60)]
    spark.createDataFrame(rows, "msg_id bigint, channel string, text string").coalesce(1).write.parquet(str(tmp_path / "messages.parquet"))
    found = text_prep.prepared_messages(spark, str(tmp_path), channel="sms")
    files = found.inputFiles()
    assert len([f for f in files if "message-words" in f]) > 1 and not [f for f in files if "messages.parquet" in f]
    assert {r.msg_id: r.tokens for r in found.collect()} == {n: None if n == 7 else ["dogs", "barking"] for n in range(1, 60, 2)}
