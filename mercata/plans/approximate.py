"""Approximate monitoring aggregates: sketch-based distinct counts and quantiles.

Both use sketches of fixed size (HyperLogLog++ and a quantile summary) instead of all values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Marketplace, line_total

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
#: Products whose registers one task holds, about 3 KB each.
PRODUCTS_PER_TASK = 20_000


def approx_distinct_buyers_per_product(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate number of distinct buying customers per product (HyperLogLog++).

    ``rsd = 0.02`` keeps about 4k registers per product; small counts are estimated by
    linear counting and come out exact or nearly so. Lines are dealt by product first, to more
    tasks the more products there are, so each product's registers lie in one task only.
    """
    mk = Marketplace.read(spark, tables_dir)
    products = mk.raw("order_items").agg(F.approx_count_distinct("product_id")).first()[0]
    tasks = max(products // PRODUCTS_PER_TASK + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    lines = mk.lines("customer_id").where(F.col("customer_id").isNotNull()).select("product_id", "customer_id")
    return lines.repartition(tasks, "product_id").groupBy("product_id").agg(
        F.greatest(F.approx_count_distinct("customer_id", rsd), F.lit(1)).cast("bigint").alias("approx_buyers"))


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of distinct order-line totals; each value is an actual line total.

    With ``accuracy = 10000`` the rank error is at most ``n / 10000``.
    """
    items = Marketplace.read(spark, tables_dir).order_items.select(line_total().alias("v")) \
        .where(F.col("v").isNotNull())
    q = items.agg(F.percentile_approx("v", QUANTILES, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"),
        F.col("value").cast("decimal(23,2)"))
