"""Reading the raw tables and the cleaned views every marketplace report starts from.

Raw tables are Parquet files named ``<table>.parquet`` inside one folder. The marketplace
tables arrive with exact repeated rows, and ``purchase_orders`` is a change feed in which
an order can appear several times; its current state is the row with the greatest
``updated_at``. :class:`Marketplace` exposes those cleaned views lazily, so a report only
pays for the tables it touches and Catalyst still prunes columns and pushes filters into
the scans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MARKETPLACE_TABLES = (
    "categories", "customers", "sellers", "products", "purchase_orders",
    "order_items", "payments", "shippings", "inventory",
)
#: Rows of a large table that one task sorts or groups.
ROWS_PER_TASK = 500_000
OTHER_TABLES = ("listing_pages", "messages", "heart_records")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table as stored (repeated rows included)."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal a large table to tasks by ``keys``, to more tasks the more rows it has; a small one stays as it is.

    Adaptive execution merges shuffle partitions by their compressed size, and sorted keys compress so well
    that one task could be given many millions of rows.
    """
    tasks = df.count() // ROWS_PER_TASK
    if tasks < 2:
        return df
    return df.repartition(max(tasks, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def latest_versions(feed: DataFrame, key: str = "order_id", version: str = "updated_at") -> DataFrame:
    """Current state of a change feed: per key, the row with the greatest version.

    ``row_number() ... = 1`` is planned as a partial ``WindowGroupLimit`` before the
    shuffle, so each map task already drops superseded versions and exact copies.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return feed.withColumn("_version_rank", F.row_number().over(w)) \
        .where(F.col("_version_rank") == 1).drop("_version_rank")


def full_name(first: str = "f_name", last: str = "l_name"):
    """``first || ' ' || last``; NULL when either part is NULL (SQL ``CONCAT``)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def line_total(quantity: str = "quantity", price: str = "price_per_unit"):
    """Exact line amount ``quantity x price_per_unit`` as ``decimal(23,2)``; NULL if either is NULL."""
    return (F.col(quantity).cast("decimal(10,0)") * F.col(price)).cast("decimal(23,2)")


def money_sum(col) -> "F.Column":
    """Exact sum of decimal amounts, typed ``decimal(38,2)``."""
    return F.sum(col).cast("decimal(38,2)")


@dataclass(frozen=True)
class Marketplace:
    """Cleaned marketplace views over one folder of raw tables.

    * ``customers``, ``order_items``, ``payments`` - exact repeated rows removed (rows that
      share the key are copies, so deduplicating on the key is exact and needs only the key
      in the shuffle).
    * ``orders`` - the current version of every order in ``purchase_orders``.
    * ``categories``, ``sellers``, ``products``, ``shippings``, ``inventory`` - keys are
      already unique, read as stored.
    """

    spark: SparkSession
    tables_dir: str

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Marketplace":
        return cls(spark, tables_dir)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def categories(self) -> DataFrame:
        return self.raw("categories")

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw("customers").dropDuplicates(["customer_id"])

    @cached_property
    def sellers(self) -> DataFrame:
        return self.raw("sellers")

    @cached_property
    def products(self) -> DataFrame:
        return self.raw("products")

    @cached_property
    def orders(self) -> DataFrame:
        return latest_versions(spread(self.raw("purchase_orders"), "order_id"))

    @cached_property
    def order_items(self) -> DataFrame:
        return spread(self.raw("order_items"), "order_item_id").dropDuplicates(["order_item_id"])

    @cached_property
    def payments(self) -> DataFrame:
        return self.raw("payments").dropDuplicates(["payment_id"])

    @cached_property
    def shippings(self) -> DataFrame:
        return self.raw("shippings")

    @cached_property
    def inventory(self) -> DataFrame:
        return self.raw("inventory")

    def lines(self, *order_cols: str) -> DataFrame:
        """Order lines of existing orders, with ``line_total`` and the requested order columns.

        Lines whose order is missing drop out (inner join on ``order_id``).
        """
        cols = [c for c in order_cols if c != "order_id"]
        orders = self.orders.select("order_id", *cols)
        return self.order_items.join(orders, "order_id") \
            .withColumn("line_total", line_total())

    def named_customers(self) -> DataFrame:
        """``customer_id`` with ``full_name`` and the profile columns."""
        return self.customers.withColumn("full_name", full_name())


# DuckDB form of the cleaned views above, used as the start of each report's reference
# SQL: the current order versions, repeated rows removed, and order lines with their total.
CURRENT_VIEWS_SQL = """
WITH cur_orders AS (
    SELECT * FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), items AS (
    SELECT DISTINCT * FROM order_items
), custs AS (
    SELECT DISTINCT *, f_name || ' ' || l_name AS full_name FROM customers
), pays AS (
    SELECT DISTINCT * FROM payments
), lines AS (
    SELECT i.order_item_id, i.order_id, i.product_id, i.quantity, i.price_per_unit,
           CAST(i.quantity * i.price_per_unit AS DECIMAL(23,2)) AS line_total,
           o.order_date, o.customer_id, o.seller_id, o.order_status
    FROM items i JOIN cur_orders o ON i.order_id = o.order_id
)"""
