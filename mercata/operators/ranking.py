"""Exact global ranking without a single-partition window.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into one
task. Here rows are first cut into value ranges (buckets) by approximate quantiles of the
sort value, so that equal values always share a bucket; rows are ranked inside their
bucket in parallel, and each bucket's offset (rows, or distinct values, in earlier
buckets) comes from a tiny per-bucket aggregate that is broadcast back. The result is
exact: only the bucket boundaries are approximate, and they only affect balance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Rows whose surroundings are collected in one task.
_BLOCK_ROWS = 4096
_BUCKET = "_rank_bucket"
_LOCAL = "_rank_local"


def _bucket_expr(df: DataFrame, value: str, descending: bool, buckets: int) -> Column:
    """Bucket number ascending in the output order; NULL values go to the last bucket."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.select(F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull()) \
        .approxQuantile("v", probs, 0.001) if buckets > 1 else []
    cuts = sorted(set(cuts))
    v = F.col(value).cast("double")
    if not cuts:
        idx = F.lit(0)
    else:
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        if descending:
            # number of cuts strictly above v: larger values come first
            idx = F.size(F.filter(arr, lambda c: c > v))
        else:
            idx = F.size(F.filter(arr, lambda c: c < v))
    return F.when(v.isNull(), F.lit(len(cuts) + 1)).otherwise(idx)


def global_rank(df: DataFrame, value: str, tiebreak: list[str] | None = None, *,
                descending: bool = True, kind: str = "row_number", out: str = "rank",
                buckets: int | None = None, total: str | None = None) -> DataFrame:
    """Add an exact global ``row_number``, ``rank`` or ``dense_rank`` over ``value``.

    Order: ``value`` descending (or ascending) with NULLs last, then ``tiebreak`` columns
    ascending (used by ``row_number`` only; ties never change ``rank``/``dense_rank``).
    With ``total``, a column of that name carries the row count (distinct values for
    ``dense_rank``), taken from the per-bucket counts without another pass.
    """
    tiebreak = tiebreak or []
    if buckets is None:
        buckets = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    order = [order_value] + ([F.col(c).asc_nulls_last() for c in tiebreak] if kind == "row_number" else [])
    bucketed = df.withColumn(_BUCKET, _bucket_expr(df, value, descending, buckets))
    w = Window.partitionBy(_BUCKET).orderBy(*order)
    local_fn = {"row_number": F.row_number(), "rank": F.rank(), "dense_rank": F.dense_rank()}[kind]
    ranked = bucketed.withColumn(_LOCAL, local_fn.over(w))
    if kind == "dense_rank":
        per_bucket = ranked.groupBy(_BUCKET).agg(F.max(_LOCAL).alias("_n"))
    else:
        per_bucket = ranked.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # a handful of rows (one per bucket): a window without partition is fine here
    offsets = per_bucket.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy(_BUCKET).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    extra = [F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []
    offsets = offsets.select(_BUCKET, "_offset", *extra)
    return ranked.join(F.broadcast(offsets), _BUCKET) \
        .withColumn(out, (F.col("_offset") + F.col(_LOCAL)).cast("bigint")) \
        .drop(_BUCKET, _LOCAL, "_offset")


def global_ntile(df: DataFrame, value: str, tiebreak: list[str], n: int, *,
                 descending: bool = True, out: str = "tile") -> DataFrame:
    """``ntile(n)`` over the global order: sizes differ by at most one, larger tiles first."""
    ranked = global_rank(df, value, tiebreak, descending=descending, kind="row_number", out="_rn", total="_total")
    r, total = F.col("_rn"), F.col("_total")
    q, rem = F.floor(total / n), total % n
    big = rem * (q + 1)
    tile = F.when(q == 0, r) \
        .when(r <= big, F.floor((r - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((r - big - 1) / q) + 1)
    return ranked.withColumn(out, tile.cast("int")).drop("_rn", "_total")


def sequence_ids(df: DataFrame, order: list[Column], start, out: str = "id") -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in ``order`` without a single-task window.

    The rows are range-partitioned and sorted by ``order``; each row's position inside its
    partition plus the number of rows in earlier partitions (a tiny per-partition count,
    broadcast back) gives its global position. The sorted, numbered rows are checkpointed
    first so both uses see the same partitioning.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = sorted_df.checkpoint()
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = sorted_df.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.lit(start) + F.col("_offset") + local + 1).cast("bigint")) \
        .drop("_mid", "_part", "_offset")


def with_surroundings(df: DataFrame, group: str, order: list[str], value: Column, window: int, out: str) -> DataFrame:
    """Add the list of ``value`` over the ``window`` rows on either side, and the row itself, in each group's order.

    Rows are numbered over all groups and cut into blocks; rows near a block's edge are also read
    by the next one. So the lists do not depend on partitions, and no task holds a whole group.
    """
    at = F.col("_at")
    numbered = sequence_ids(df, [F.col(c) for c in (group, *order)], -1, "_at")
    blocks = F.sequence(F.floor(F.greatest(at - window, F.lit(0)) / _BLOCK_ROWS), F.floor((at + window) / _BLOCK_ROWS))
    w = Window.partitionBy(group, "_block").orderBy("_at").rowsBetween(-window, window)
    return numbered.withColumn("_block", F.explode(blocks)).withColumn(out, F.collect_list(value).over(w)) \
        .where(F.col("_block") == F.floor(at / _BLOCK_ROWS)).drop("_at", "_block")
