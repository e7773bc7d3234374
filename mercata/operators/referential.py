"""Deletes that keep references whole, and table sets that change as one.

A relational database follows ``ON DELETE CASCADE`` from row to row and refuses a delete that would leave a
reference hanging. Here both are worked out over whole tables: the declared references are followed level by
level until no further row is found, for all deleted rows at once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored


@dataclass(frozen=True)
class Reference:
    """``child.column`` names a key of ``parent``. Deletes cascade along it, or are blocked by it."""

    child: str
    column: str
    parent: str
    cascades: bool = True


def _doomed(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference], start: str, roots: DataFrame) -> dict[str, DataFrame]:
    """Per table, ``root, key`` of every row that goes if ``root`` goes."""
    key = F.col(roots.columns[0])
    found = {start: stored(roots.select(key.alias("root"), key.alias("key")).where(key.isNotNull()).distinct(), "doomed")}
    fresh = dict(found)
    while fresh:
        reached: dict[str, list[DataFrame]] = {}
        for r in references:
            if r.cascades and r.parent in fresh:
                children = tables[r.child].select(F.col(r.column).alias("parent"), F.col(keys[r.child]).alias("key"))
                reached.setdefault(r.child, []).append(
                    children.join(fresh[r.parent].withColumnRenamed("key", "parent"), "parent").select("root", "key"))
        fresh = {}
        for name, parts in reached.items():
            new = reduce(DataFrame.unionByName, parts).where("key IS NOT NULL").distinct()
            if name in found:
                new = new.join(found[name], ["root", "key"], "left_anti")
            new = stored(new, "doomed")
            if not new.isEmpty():
                fresh[name] = new
                found[name] = found[name].unionByName(new) if name in found else new
    return found


def cascade_delete(tables: dict[str, DataFrame], keys: dict[str, str], references: list[Reference],
                   start: str, roots: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete rows of ``start`` with all that depends on them; returns the tables left and the ``root`` keys blocked.

    ``keys`` names each table's key column; rows that share a key go together. ``roots`` holds the keys to delete.
    Each is tried alone: it stays, with everything below it, if a row that would remain refers to a row that would
    go along a reference that does not cascade. Rows whose reference is null or names no row stay. References may
    form a cycle or lead back to their own table.
    """
    found = _doomed(tables, keys, references, start, roots)
    blocked = [found[start].select("root").limit(0)]
    for r in references:
        if not r.cascades and r.parent in found:
            holders = tables[r.child].select(F.col(r.column).alias("parent"), F.col(keys[r.child]).alias("key"))
            holding = holders.join(found[r.parent].withColumnRenamed("key", "parent"), "parent").select("root", "key")
            blocked.append((holding.join(found[r.child], ["root", "key"], "left_anti") if r.child in found else holding).select("root"))
    blocked = stored(reduce(DataFrame.unionByName, blocked).distinct(), "blocked")
    left = dict(tables)
    for name, doomed in found.items():
        gone = doomed.join(blocked, "root", "left_anti").select(F.col("key").alias(keys[name])).distinct()
        left[name] = tables[name].join(gone, keys[name], "left_anti").select(tables[name].columns)
    return left, blocked


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write tables below ``path`` so that readers see all of them or none, and return them as written.

    They go into a new folder. One added row then names it as the current version, and nothing written before
    is touched, so a run that stops halfway leaves the old version in place.
    """
    version = f"v-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{path}/{version}/{name}")
    number = len(_versions(spark, path)) + 1
    spark.createDataFrame([(number, version)], "number int, version string").coalesce(1).write.mode("append").json(f"{path}/versions")
    return {name: spark.read.schema(table.schema).parquet(f"{path}/{version}/{name}") for name, table in tables.items()}


def _versions(spark: SparkSession, path: str) -> list:
    """Numbers and folders of all versions, one small row each."""
    spark.createDataFrame([], "number int, version string").write.mode("append").json(f"{path}/versions")
    return sorted(map(tuple, spark.read.schema("number int, version string").json(f"{path}/versions").collect()))


def published_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A table of the current version below ``path``."""
    return spark.read.parquet(f"{path}/{_versions(spark, path)[-1][1]}/{name}")
