"""Toxicity scores from a word model that treats mentions of different groups alike.

The model is a logistic regression over the words of whole texts. For every labelled text that
names a group, counterfactual texts name another group of the same kind, or none; the fit penalises the
squared change of the score between them. So a neutral mention of a group earns no score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..session import stored

#: Words that name groups of people, by kind; within a kind they are swapped for each other.
IDENTITY_TERMS = (
    ("women", "men", "woman", "man", "girls", "boys", "transgender"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "christians", "muslims", "jews"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "american", "mexican", "chinese"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual"),
    ("disabled", "blind", "deaf", "old", "young", "elderly", "immigrant", "immigrants", "refugee", "refugees"),
)
_IDENTITY = frozenset(w for kind in IDENTITY_TERMS for w in kind)
#: Labelled texts that the model learns from at most; it needs no more to weigh its words.
TRAINING_TEXTS = 20_000
#: Lengths of word stems.
STEMS = (5, 6, 7)
#: The model weighs words of at least so many texts whose tie to the label is at least so strong.
LEAST_TEXTS, LEAST_CHI2 = 3, 25.0
_WORDS = re.compile(r"\w+")


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a whole text, and their stems: first letters and a hyphen.

    Stems carry a word's meaning over to its other endings. Identity terms have none, so all that the
    model learns of them stands in the weights that are kept alike.
    """
    words = set(_WORDS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words - _IDENTITY if len(w) >= n} for n in STEMS))


@dataclass(frozen=True)
class WordModel:
    """Log-odds of a toxic text: a constant and a weight per word that occurs in it."""

    constant: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        """Probability between 0 and 1 that a text is toxic."""
        odds = self.constant + sum(self.weights[w] for w in words_of(text).intersection(self.weights))
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))


def _telling_words(rows: list[set[str]], toxic: np.ndarray, least_texts: int, least_chi2: float) -> list[str]:
    """Words whose presence depends on the label beyond chance, and all identity terms."""
    counts: dict[str, list[int]] = {}
    for words, label in zip(rows, toxic):
        for w in words:
            counts.setdefault(w, [0, 0])[label] += 1
    n, bad = len(rows), int(toxic.sum())
    found = set(_IDENTITY)
    for w, (a, b) in counts.items():
        if a + b >= least_texts:
            expected = (a + b) * bad / n
            spread = expected * (1 - bad / n) * (1 - (a + b) / n)
            if spread > 0 and (b - expected) ** 2 / spread >= least_chi2:
                found.add(w)
    return sorted(found)


def fit(texts: list[set[str]], labels: list[int], penalty: float = 10.0, ridge: float = 0.1,
        least_texts: int = LEAST_TEXTS, least_chi2: float = LEAST_CHI2, steps: int = 400) -> WordModel:
    """Fit the counterfactually regularised model to the word sets of some labelled texts.

    Without texts of both labels the score is the share of toxic ones, smoothed.
    """
    toxic = np.array(labels, np.int64)
    n, bad = len(toxic), int(toxic.sum())
    constant = float(np.log((bad + 0.5) / (n - bad + 0.5)))
    if not 0 < bad < n:
        return WordModel(constant, {})
    words = _telling_words(texts, toxic, least_texts, least_chi2)
    number = {w: k for k, w in enumerate(words)}
    kinds = [[number[w] for w in kind] for kind in IDENTITY_TERMS]
    found = [sorted(number[w] for w in t.intersection(number)) for t in texts]
    row = np.repeat(np.arange(n), [len(f) for f in found])
    column = np.array([k for f in found for k in f], np.int64)

    # each swap changes the score by the new term's weight less the old one's; -1 stands for no term
    swaps: dict[tuple[int, int], int] = {}
    for f in found:
        for kind in kinds:
            for old in set(f).intersection(kind):
                for new in (-1, *kind):
                    if new not in f:
                        swaps[old, new] = swaps.get((old, new), 0) + 1
    old, new = np.array(list(swaps), np.int64).reshape(-1, 2).T
    share = np.array(list(swaps.values()), float)

    weights = np.zeros(len(words) + 1)  # the last one belongs to "no term" and stays zero
    step_size = np.bincount(column, minlength=len(words) + 1) / 4 * 12 + ridge
    np.add.at(step_size, old, 4 * penalty * share)
    np.add.at(step_size, new, 4 * penalty * share)
    ahead, moved = weights.copy(), 1.0
    base = constant
    for _ in range(steps):
        odds = base + np.bincount(row, ahead[column], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic
        slope = np.bincount(column, error[row], minlength=len(words) + 1) + ridge * ahead
        change = 2 * penalty * share * (ahead[new] - ahead[old])
        np.add.at(slope, new, change)
        np.add.at(slope, old, -change)
        after = ahead - slope / step_size
        after[-1] = 0
        base -= 2 * error.mean()
        following = (1 + np.sqrt(1 + 4 * moved * moved)) / 2
        ahead = after + (moved - 1) / following * (after - weights)
        weights, moved = after, following
    return WordModel(float(base), {w: float(x) for w, x in zip(words, weights) if abs(x) > 1e-6})


def learn_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, most: int = TRAINING_TEXTS) -> WordModel:
    """Fit a model to labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic``. Rows without a label, and those for which the
    condition ``held_out`` on ``doc_id`` holds, are not used. If there are more than ``most``, those
    with the smallest hash of their id are. A text that occurs several times with one label counts once.
    """
    kept = F.lit(True) if held_out is None else ~held_out
    chosen = labels.where(kept & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").distinct(),
                   "labelled-texts")

    def count(batches):
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[label].update(words_of(text))
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "clean": pa.array([counts[0][w] for w in words], pa.int64()),
                                              "toxic": pa.array([counts[1][w] for w in words], pa.int64())})

    n, bad = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < n:
        return fit([set()] * n, [int(bad > 0)] * n)
    # the same choice as in fit(), made before any word reaches the driver
    seen = F.col("clean") + F.col("toxic")
    expected = seen * (bad / n)
    telling = texts.mapInArrow(count, "word string, clean bigint, toxic bigint").groupBy("word") \
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")) \
        .where((seen >= LEAST_TEXTS) & (F.pow(F.col("toxic") - expected, 2) >= 0.99 * LEAST_CHI2 * expected * (1 - bad / n) * (1 - seen / n)))
    kept_words = {r.word for r in telling.select("word").toLocalIterator()}.union(_IDENTITY)

    def pick(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int32()), pa.array(
                [sorted(kept_words & words_of(t)) for t in batch.column(1).to_pylist()], pa.list_(pa.string()))], names=["toxic", "words"])

    rows = texts.mapInArrow(pick, "toxic int, words array<string>").toArrow()
    return fit([set(w) for w in rows["words"].to_pylist()], rows["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """The same table with the column ``score`` added (replaced, if there is one) for the whole ``text``.

    A null or empty text gets the score of a text without words.
    """
    kept = docs.drop("score")
    at = kept.columns.index("text")

    def run(batches):
        for batch in batches:
            scores = [model.score(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model that a quarter of the ids, by checksum, had no part in.

    Returns ``doc_id``, ``held_out`` (belongs to that quarter), ``score`` and ``predicted`` (1 from ``threshold`` on).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_toxicity(docs, labels, held_out)
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
