"""Integrity rules as DataFrame checks: duplicate keys, widths, NOT NULL and foreign keys.

``*_keys`` finds the key values that break a rule, each once and if asked with its number of rows,
so that one search serves both for quarantining rows and for counting them: ``count_*_keys`` and
``count_orphans`` add those numbers up in a one-row DataFrame with a ``violations`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: list[str], rows: str | None = None) -> DataFrame:
    """Key values that appear on more than one row (NULL keys never collide).

    With ``rows``, a column of that name has the number of rows of each.
    """
    counted = df.where(_all_present(key)).groupBy(*key).agg(F.count(F.lit(1)).alias(rows or "_n"))
    return counted.where(F.col(rows or "_n") > 1).select(*key, *([rows] if rows else []))


def _all_present(key: list[str]):
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def count_duplicate_keys(keys: DataFrame, rows: str) -> DataFrame:
    """Number of rows whose key value is shared with another row, from ``duplicate_keys`` with ``rows``."""
    return _total(keys, rows)


def _total(keys: DataFrame, rows: str) -> DataFrame:
    return keys.agg(F.coalesce(F.sum(rows), F.lit(0)).alias("violations"))


def count_too_long(col: str, width: int) -> Column:
    """Number of rows whose text in ``col`` is longer than ``width`` characters, to be aggregated with other counts."""
    return F.count_if(F.char_length(col) > width)


def orphan_rows(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull()).distinct()
    return child.where(F.col(child_col).isNotNull()).join(keys, child_col, "left_anti")


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, rows: str | None = None) -> DataFrame:
    """Non-NULL keys of child rows that have no parent row, each once.

    With ``rows``, a column of that name has the number of child rows of each.
    """
    keys = child.groupBy(child_col).agg(F.count(F.lit(1)).alias(rows)) if rows else child.select(child_col).distinct()
    return orphan_rows(keys, child_col, parent, parent_col)


def count_orphans(keys: DataFrame, rows: str) -> DataFrame:
    """Number of child rows whose non-NULL key has no parent row, from ``orphan_keys`` with ``rows``."""
    return _total(keys, rows)


def count_nulls(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("violations"))
