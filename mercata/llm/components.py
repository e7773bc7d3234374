"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Every edge with the smallest neighbour ``m`` of its ``a``."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")


def components(edges: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every end of the edges ``(a, b)``; the id is the smallest reachable.

    Each pass hangs larger neighbours, then smaller ones, on the smallest neighbour of every
    node. Only minima are aggregated, so a node with very many neighbours never meets them in
    one task. Edges with a null end are ignored, and repeated edges and loops are harmless.
    """
    found = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.isnull("a") | F.isnull("b")).alias("open")).where("NOT open").drop("open").distinct()
    found = stored(found, "edges")
    state = _fingerprint(found)
    while True:
        links = found.where("a <> b")
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_smallest(both).where("b > a") \
            .select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        small = _with_smallest(large)
        small = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(small.select("a", F.col("m").alias("b"))).distinct()
        found = stored(small, "edges")
        after = _fingerprint(found)
        if after == state:
            break
        state = after
    ends = edges.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL").distinct()
    return ends.join(found.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")), "id", "left") \
        .select("id", F.least("id", "m").alias("component_id"))
