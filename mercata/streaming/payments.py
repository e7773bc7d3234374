"""Running payment counts per status from the payments table read as a stream.

Repeated payment rows are dropped by the stream's own state store (``dropDuplicates`` on
``payment_id``), across batches and restarts. Each batch then adds its new payments to the
per-status counts; distinct orders per status are kept as an append-only set of
``(status, order_id)`` pairs, written once per batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import CURRENT_VIEWS_SQL as V
from .order_feed import _locations, _run
from .sources import VersionedTable, path_exists, table_stream

COUNT_SCHEMA = "payment_status string, n bigint, n_orders bigint"


def payment_status_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct payments and distinct orders per payment status."""
    ckpt, tables = _locations(spark, "payment-status", checkpoint)
    counts = VersionedTable(spark, os.path.join(tables, "status_counts"), COUNT_SCHEMA)
    pairs_root = os.path.join(tables, "status_orders")
    stream = table_stream(spark, tables_dir, "payments", max_files_per_trigger).dropDuplicates(["payment_id"])

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("payment_status", "order_id").persist()
        pairs = batch.distinct()
        seen = spark.read.schema("payment_status string, order_id bigint, batch bigint").parquet(pairs_root) \
            .where(F.col("batch") < batch_id).drop("batch") if path_exists(spark, pairs_root) else None
        new_pairs = pairs.join(seen, ["payment_status", "order_id"], "left_anti") if seen is not None else pairs
        new_pairs.write.mode("overwrite").parquet(os.path.join(pairs_root, f"batch={batch_id}"))
        delta = batch.groupBy("payment_status").agg(F.count(F.lit(1)).alias("n"), F.lit(0).alias("n_orders")) \
            .unionByName(spark.read.parquet(os.path.join(pairs_root, f"batch={batch_id}"))
                         .groupBy("payment_status").agg(F.lit(0).alias("n"), F.count(F.lit(1)).alias("n_orders")))
        total = counts.before(batch_id).unionByName(delta).groupBy("payment_status") \
            .agg(F.sum("n").cast("bigint").alias("n"), F.sum("n_orders").cast("bigint").alias("n_orders"))
        counts.write(total, batch_id)
        batch.unpersist()

    _run(stream.writeStream.foreachBatch(update), ckpt)
    return counts.latest()


PAYMENT_STATUS_STREAM_SQL = V + """
SELECT payment_status, count(*) AS n, count(DISTINCT order_id) AS n_orders FROM pays GROUP BY payment_status"""
