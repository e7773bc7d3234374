"""Top-k selections with a 1-based position column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position.

    ``orderBy().limit()`` is planned as ``TakeOrderedAndProject``: every task keeps only
    its own best ``k`` rows, so no full sort happens. Numbering then runs over ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
