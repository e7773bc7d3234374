"""Streaming jobs over the order change feed (and order lines).

``purchase_orders`` is read as a stream in file order. Each micro-batch is merged into a
current-orders table keyed by ``order_id``: a row replaces the stored one only when its
``updated_at`` is newer, so late rows lose to newer versions whatever the batch split.
Tables are versioned by batch id (:class:`~mercata.streaming.sources.VersionedTable`), so a
batch replayed after a restart rewrites its own version and nothing is applied twice.

Each job runs the stream until the input available at start is consumed
(``availableNow``) and returns the resulting table. Passing the same ``checkpoint`` folder
again resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..session import scratch_dir
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import latest_versions, line_total, money_sum
from .sources import VersionedTable, path_exists, table_stream

ORDER_SCHEMA = ("order_id bigint, order_date date, customer_id bigint, seller_id bigint, order_status string, "
                "updated_at timestamp_ntz")
DAILY_SCHEMA = "order_date date, n_orders bigint, n_completed bigint"


def merge_order_versions(current: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch of order rows into the current table.

    Returns ``(new_current, changed, replaced)``: the merged table, the batch rows that won
    (new orders or newer versions), and the stored rows they replaced.
    """
    candidates = latest_versions(batch.select(*current.columns))
    stored = current.select("order_id", F.col("updated_at").alias("_stored_at"))
    changed = candidates.join(stored, "order_id", "left") \
        .where(F.col("_stored_at").isNull() | (F.col("updated_at") > F.col("_stored_at"))).drop("_stored_at")
    keys = changed.select("order_id")
    replaced = current.join(keys, "order_id", "left_semi")
    new_current = current.join(keys, "order_id", "left_anti").unionByName(changed)
    return new_current, changed, replaced


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _locations(spark: SparkSession, name: str, checkpoint: str | None) -> tuple[str, str]:
    root = checkpoint or scratch_dir(spark, name)
    return os.path.join(root, "checkpoint"), os.path.join(root, "tables")


def order_feed_upsert_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a current-orders table (one row per order, latest ``updated_at``) from the feed stream."""
    ckpt, tables = _locations(spark, "order-feed-upsert", checkpoint)
    current = VersionedTable(spark, os.path.join(tables, "current_orders"), ORDER_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merged, _, _ = merge_order_versions(current.before(batch_id), batch)
        current.write(merged, batch_id)

    _run(table_stream(spark, tables_dir, "purchase_orders", max_files_per_trigger).writeStream.foreachBatch(upsert),
         ckpt)
    return current.latest()


ORDER_FEED_UPSERT_STREAM_SQL = V + """
SELECT order_id, order_date, customer_id, seller_id, order_status, updated_at FROM cur_orders"""


def _daily_counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("order_date").agg(
        (F.count(F.lit(1)) * sign).alias("n_orders"),
        (F.count_if(F.col("order_status") == "Completed") * sign).alias("n_completed"))


def orders_per_day_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders (and completed ones) per order date, by each order's latest version.

    Each batch moves a changed order from its old date and status to its new ones: the
    per-day table is updated by +1 / -1 deltas instead of being recounted.
    """
    ckpt, tables = _locations(spark, "orders-per-day", checkpoint)
    current = VersionedTable(spark, os.path.join(tables, "current_orders"), ORDER_SCHEMA)
    daily = VersionedTable(spark, os.path.join(tables, "orders_per_day"), DAILY_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        merged, changed, replaced = merge_order_versions(current.before(batch_id), batch)
        delta = _daily_counts(changed, 1).unionByName(_daily_counts(replaced, -1))
        days = daily.before(batch_id).unionByName(delta).groupBy("order_date") \
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders"),
                 F.sum("n_completed").cast("bigint").alias("n_completed")) \
            .where(F.col("n_orders") > 0)
        current.write(merged, batch_id)
        daily.write(days, batch_id)

    _run(table_stream(spark, tables_dir, "purchase_orders", max_files_per_trigger).writeStream.foreachBatch(update),
         ckpt)
    return daily.latest()


ORDERS_PER_DAY_STREAM_SQL = V + """
SELECT order_date, count(*) AS n_orders, count(*) FILTER (WHERE order_status = 'Completed') AS n_completed
FROM cur_orders GROUP BY order_date"""

LINE_SCHEMA = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit decimal(12,2)"


def seller_daily_revenue_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue and line count per seller and order date, from the order feed and lines as streams.

    Each stream has its own checkpoint. Orders are merged into the current-orders table; lines are
    appended per batch as they come. The result joins the two stores, so a line may arrive before or
    after its order, and an order's seller and date are always those of its latest version. Of lines
    that share their id, one of the earliest batch counts. They are sorted out at the end, so that no
    batch has to hold the ids of all earlier ones.
    """
    ckpt, tables = _locations(spark, "seller-daily-revenue", checkpoint)
    current = VersionedTable(spark, os.path.join(tables, "orders"), ORDER_SCHEMA)
    lines_root = os.path.join(tables, "lines")
    orders = table_stream(spark, tables_dir, "purchase_orders", max_files_per_trigger)
    items = table_stream(spark, tables_dir, "order_items", max_files_per_trigger)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # merging starts from it twice
        merged, _, _ = merge_order_versions(current.before(batch_id), batch)
        current.write(merged, batch_id)
        batch.unpersist()

    _run(orders.writeStream.foreachBatch(upsert), f"{ckpt}-orders")
    _collect(items, lambda batch: batch, f"{ckpt}-lines", lines_root)
    stored_schema = LINE_SCHEMA + ", batch bigint"
    lines = spark.read.schema(stored_schema).parquet(lines_root) \
        if path_exists(spark, lines_root) else spark.createDataFrame([], stored_schema)
    # dealt to tasks first: hardly any line is repeated, so grouping before the shuffle would only fill memory
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = lines.repartition(tasks, "order_item_id").groupBy("order_item_id").agg(
        *[F.min_by(c, "batch").alias(c) for c in ("order_id", "quantity", "price_per_unit")])
    per_order = lines.groupBy("order_id").agg(F.sum(line_total()).alias("_rev"), F.count(F.lit(1)).alias("_n"))
    return per_order.join(current.latest().select("order_id", "seller_id", "order_date"), "order_id") \
        .groupBy("seller_id", "order_date").agg(money_sum("_rev").alias("revenue"),
                                                F.sum("_n").cast("bigint").alias("n_lines"))


SELLER_DAILY_REVENUE_STREAM_SQL = V + """
SELECT seller_id, order_date, CAST(sum(line_total) AS DECIMAL(38,2)) AS revenue, count(*) AS n_lines
FROM lines GROUP BY seller_id, order_date"""


def _collect(stream: DataFrame, prepare, checkpoint: str, path: str) -> None:
    """Write what ``prepare`` makes of each batch to a folder of its own, which a replayed batch overwrites."""
    def keep(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    _run(stream.writeStream.foreachBatch(keep), checkpoint)


def seller_revenue_by_month_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Revenue per seller and calendar month, and the part of it from orders that arrived after their month.

    Orders and lines are two streams with a checkpoint each. A batch writes only its own rows: the latest and
    the earliest version of each order, and its distinct lines. Nothing written before is
    rewritten, and no row is dropped for being late. The stored rows are reduced to one state per
    order and joined at the end, so neither the split into batches nor the order of arrival matters.
    Exact repeated lines count once; a line without quantity or price adds to ``n_lines`` only.
    """
    ckpt, tables = _locations(spark, "seller-revenue-by-month", checkpoint)
    order_path, line_path = os.path.join(tables, "order_changes"), os.path.join(tables, "order_lines")
    order_columns = ["order_id", "seller_id", "order_date", "updated_at"]
    first_seen = F.min("first_seen").over(Window.partitionBy("order_id")).alias("first_seen")

    def reduced(changes: DataFrame) -> DataFrame:
        return latest_versions(changes.select(*order_columns, first_seen))

    orders = table_stream(spark, tables_dir, "purchase_orders", max_files_per_trigger).select(*order_columns)
    lines = table_stream(spark, tables_dir, "order_items", max_files_per_trigger)
    _collect(orders, lambda batch: reduced(batch.withColumn("first_seen", F.col("updated_at"))), f"{ckpt}-orders", order_path)
    _collect(lines, lambda batch: batch.distinct(), f"{ckpt}-lines", line_path)

    def stored_rows(path: str, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(os.path.join(path, "batch=*")) if path_exists(spark, path) \
            else spark.createDataFrame([], schema)

    state = reduced(stored_rows(order_path, StructType([*orders.schema, StructField("first_seen", orders.schema["updated_at"].dataType)])))
    month = F.trunc("order_date", "month")
    state = state.select("order_id", "seller_id", month.alias("month_start"),
                         (F.trunc(F.col("first_seen").cast("date"), "month") > month).alias("late"))
    per_order = stored_rows(line_path, lines.schema).distinct().groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(line_total()).alias("amount"))
    none = F.lit(0).cast("decimal(38,2)")
    return per_order.join(state, "order_id").groupBy("seller_id", "month_start").agg(
        F.sum("n").cast("bigint").alias("n_lines"), F.coalesce(money_sum("amount"), none).alias("revenue"),
        F.coalesce(money_sum(F.when(F.col("late"), F.col("amount"))), none).alias("late_revenue"))


SELLER_REVENUE_BY_MONTH_STREAM_SQL = V + """
, seen AS (SELECT order_id, min(updated_at) AS first_seen FROM purchase_orders GROUP BY order_id)
SELECT seller_id, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n_lines,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(line_total) FILTER (WHERE date_trunc('month', first_seen) > date_trunc('month', order_date)), 0)
            AS DECIMAL(38,2)) AS late_revenue
FROM lines JOIN seen USING (order_id) GROUP BY 1, 2"""
