"""TF-IDF vectors for MLlib models, fitted on training rows only.

Weights follow the smoothed form ``count x (ln((1 + n) / (1 + df)) + 1)`` with rows scaled
to unit length. MLlib's ``IDF`` gives ``ln((1 + n) / (1 + df))``, so its vector is shifted by
one and applied with ``ElementwiseProduct``; vectors stay sparse throughout. Terms unseen
in training are ignored, and a document without known terms becomes a zero vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame


def fit_tfidf(train: DataFrame, tokens: str, out: str = "features") -> PipelineModel:
    """Fit vocabulary and IDF on ``train``; returns a model that maps ``tokens`` to ``out``."""
    counts = CountVectorizer(vocabSize=2**31 - 1, inputCol=tokens, outputCol="_tf", minDF=1.0, minTF=1.0).fit(train)
    tf = counts.transform(train)
    idf = IDF(inputCol="_tf", outputCol="_idf_unused").fit(tf)
    shifted = Vectors.dense([w + 1.0 for w in idf.idf.toArray()])
    scale = ElementwiseProduct(scalingVec=shifted, inputCol="_tf", outputCol="_tfidf")
    norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=out)
    return PipelineModel(stages=[counts, scale, norm])


def transform(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).drop("_tf", "_tfidf")


__all__ = ["fit_tfidf", "transform", "Pipeline"]
