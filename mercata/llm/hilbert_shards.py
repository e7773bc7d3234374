"""Shards along a Hilbert curve through several metadata dimensions, so files can be pruned by each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..session import stored


def curve_tables(dimensions: int) -> tuple[list[int], list[int]]:
    """Next state and rank for every (state, cell) of a Hilbert curve, both flattened.

    A state is the corner where the curve enters a cube and the axis along which it leaves.
    """
    cells, mask = 1 << dimensions, (1 << dimensions) - 1

    def turn(x: int, by: int) -> int:
        by %= dimensions
        return ((x << by) | (x >> (dimensions - by))) & mask

    def gray(x: int) -> int:
        return x ^ (x >> 1)

    def trailing_ones(x: int) -> int:
        return ((x + 1) & ~x).bit_length() - 1

    rank_of = {gray(k): k for k in range(cells)}
    following, ranks = [], []
    for corner in range(cells):
        for axis in range(dimensions):
            for cell in range(cells):
                k = rank_of[turn(cell ^ corner, -(axis + 1))]
                entry = gray(2 * ((k - 1) // 2)) if k else 0
                way = 0 if not k else trailing_ones(k if k % 2 else k - 1) % dimensions
                following.append((corner ^ turn(entry, axis + 1)) * dimensions + (axis + way + 1) % dimensions)
                ranks.append(k)
    return following, ranks


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a point with integer coordinates of ``bits`` bits each."""
    n = len(coordinates)
    following, ranks = (F.lit(table) for table in curve_tables(n))
    cells = F.array(*[sum((F.shiftright(c, level).bitwiseAND(F.lit(1)) * F.lit(1 << k)
                           for k, c in enumerate(coordinates)), F.lit(0)).cast("int")
                      for level in reversed(range(bits))])
    start = F.struct(F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("index"))

    def step(at: Column, cell: Column) -> Column:
        here = at["state"] * (1 << n) + cell
        return F.struct(F.get(following, here).alias("state"),
                        (at["index"] * (1 << n) + F.get(ranks, here)).alias("index"))

    return F.aggregate(cells, start, step)["index"]


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column; text counts by its first seven bytes."""
    if isinstance(df.schema[name].dataType, NumericType):
        return F.col(name).cast("double")
    return F.conv(F.rpad(F.substring(F.hex(F.col(name).cast("string")), 1, 14), 14, "0"), 16, 10).cast("double")


def hilbert_shards(df: DataFrame, dimensions: list[str], order: list[str], shards: int, bits: int = 4) -> DataFrame:
    """Put all rows into ``shards`` runs of a Hilbert curve, whose row counts differ by one at most.

    Each of ``dimensions`` is quantised into ``2 ** bits`` ranges of about equal row counts; a
    null belongs to the lowest range. Rows are sorted by their place on the curve, then by the
    ``order`` columns, and cut into runs. Adds ``curve_index``, ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard). Repeated rows keep a slot each; fewer rows than shards leave
    shards empty, and an empty table stays empty. Only one set of cut points per dimension and
    one row count per partition are gathered.
    """
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(_as_number(df, d), steps).alias(f"c{k}")
                    for k, d in enumerate(dimensions)]).first()
    ranges = []
    for d, points in zip(dimensions, cuts):
        value = _as_number(df, d)
        above = F.size(F.filter(F.lit([float(p) for p in points]), lambda p, v=value: p < v)) if points else F.lit(0)
        ranges.append(F.when(value.isNull(), 0).otherwise(above))
    placed = df.withColumn("curve_index", hilbert_index(ranges, bits))
    keys = ["curve_index", *order]
    part, number = F.spark_partition_id(), F.monotonically_increasing_id()
    rows = stored(placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("_part", part).withColumn("_place", number.bitwiseAND(F.lit((1 << 33) - 1))), "curve")
    every = Window.partitionBy()
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.sum("_n").over(every).alias("_total"),
        (F.sum("_n").over(every.orderBy("_part")) - F.col("_n")).alias("_before"))
    return rows.join(counts, "_part") \
        .withColumn("_place", F.col("_before") + F.col("_place")) \
        .withColumn("shard", F.expr(f"CAST(_place * {shards} DIV _total AS INT)")) \
        .withColumn("slot", F.expr(f"_place - (shard * _total + {shards - 1}) DIV {shards}")) \
        .drop("_part", "_place", "_total", "_before")


def document_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Shard documents by source, language and size.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; returns ``doc_id``, ``size`` (UTF-8 bytes
    and 8 for the id), ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard`` (null: this
    law moves rows between shards when their number grows) and ``curve_index``. A null text has
    no bytes.
    """
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", "source", "lang", (F.octet_length(raw) + 8).cast("bigint").alias("size"),
                       F.crc32(raw).alias("text_crc32"))
    return hilbert_shards(rows, ["source", "lang", "size"], ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve_index")
