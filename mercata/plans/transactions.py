"""Transaction analytics: each order line is a transaction of a customer and a product.

These reports describe buying behaviour - value per product, category, customer, region
and month, and a portfolio lifetime-value estimate. A transaction's value is its line
total; sums that see only NULL totals report 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.topk import top_k
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import Marketplace, full_name, money_sum


def _value_sum(col: str = "line_total"):
    return F.coalesce(money_sum(col), F.lit(0).cast("decimal(38,2)"))


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per order line: buyer's state, product name, category and list price beside the paid price."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.lines("customer_id", "order_date") \
        .join(mk.customers.select("customer_id", "state"), "customer_id") \
        .join(mk.products.select("product_id", "product_name", "category_id", "price"), "product_id") \
        .select(F.col("order_item_id").alias("transaction_id"), "customer_id", "state", "product_id",
                "product_name", "category_id", F.col("order_date").alias("transaction_date"), "quantity",
                F.col("price_per_unit").alias("txn_price"), F.col("price").alias("list_price"),
                F.col("line_total").alias("total_value"))


ENRICH_TRANSACTIONS_SQL = V + """
SELECT l.order_item_id AS transaction_id, c.customer_id, c.state, p.product_id, p.product_name, p.category_id,
       l.order_date AS transaction_date, l.quantity, l.price_per_unit AS txn_price, p.price AS list_price,
       l.line_total AS total_value
FROM lines l JOIN custs c ON l.customer_id = c.customer_id JOIN products p ON l.product_id = p.product_id"""


def transaction_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose paid unit price equals the list price, and distinct customer names."""
    mk = Marketplace.read(spark, tables_dir)
    lines = mk.order_items.join(mk.products.select("product_id", "price"), "product_id") \
        .agg(F.count(F.lit(1)).alias("n_lines"),
             F.count_if(F.coalesce(F.col("price_per_unit") == F.col("price"), F.lit(False))).alias("n_price_match"))
    names = mk.raw("customers").agg(F.count_distinct(full_name()).alias("n_customer_names"))
    return lines.crossJoin(names)


TRANSACTION_CONSISTENCY_SQL = V + """
SELECT (SELECT count(*) FROM items i JOIN products p ON i.product_id = p.product_id) AS n_lines,
       (SELECT count(*) FROM items i JOIN products p ON i.product_id = p.product_id
        WHERE i.price_per_unit = p.price) AS n_price_match,
       (SELECT count(DISTINCT f_name || ' ' || l_name) FROM customers) AS n_customer_names"""


def top_products_by_value(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest total transaction value."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines().groupBy("product_id").agg(_value_sum().alias("total_value")) \
        .join(mk.products.select("product_id", "product_name"), "product_id")
    return top_k(per, [F.col("total_value").desc(), F.col("product_id")], k) \
        .select("position", "product_id", "product_name", "total_value")


TOP_PRODUCTS_BY_VALUE_SQL = V + """
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, product_id) AS INTEGER) AS position,
       product_id, product_name, total_value
FROM (SELECT p.product_id, p.product_name, CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total_value
      FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_id, p.product_name)
ORDER BY total_value DESC, product_id LIMIT 10"""


def category_value_share(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` top categories by value, each with its share of the kept categories' total."""
    mk = Marketplace.read(spark, tables_dir)
    per_product = mk.lines().groupBy("product_id").agg(F.sum("line_total").alias("_v"))
    per = per_product.join(mk.products.select("product_id", "category_id"), "product_id") \
        .join(mk.categories, "category_id") \
        .groupBy("category_id", "category_name").agg(_value_sum("_v").alias("total_value"))
    kept = top_k(per, [F.col("total_value").desc(), F.col("category_id")], k)
    share = F.lit(100.0) * F.col("total_value").cast("double") \
        / F.sum("total_value").over(Window.partitionBy()).cast("double")
    return kept.select("category_id", "category_name", "total_value", share.alias("share_pct"))


CATEGORY_VALUE_SHARE_SQL = V + """
, kept AS (SELECT k.category_id, k.category_name, CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total_value
           FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
           GROUP BY k.category_id, k.category_name ORDER BY total_value DESC, k.category_id LIMIT 10)
SELECT category_id, category_name, total_value,
       100.0 * CAST(total_value AS DOUBLE) / CAST((SELECT sum(total_value) FROM kept) AS DOUBLE) AS share_pct
FROM kept"""


def _customer_transactions(mk: Marketplace) -> DataFrame:
    return mk.lines("customer_id").groupBy("customer_id").agg(
        _value_sum().alias("total_value"), F.count(F.lit(1)).alias("n_transactions")) \
        .join(mk.customers.select("customer_id", "state"), "customer_id")


def customer_transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: total transaction value, number of transactions and mean value."""
    mk = Marketplace.read(spark, tables_dir)
    return _customer_transactions(mk).select(
        "customer_id", "total_value", "n_transactions",
        (F.col("total_value").cast("double") / F.col("n_transactions").cast("double")).alias("avg_value"))


CUSTOMER_TRANSACTION_SUMMARY_SQL = V + """
SELECT c.customer_id, CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total_value, count(*) AS n_transactions,
       CAST(CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_value
FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.customer_id"""


def least_selling_category_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer state, the one category with the lowest value (ties to the first name).

    The winner per state is a ``min`` over ``(value, name)`` structs, an aggregate with
    map-side partial results, so a state holding many lines still shuffles little.
    """
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines("customer_id").join(mk.customers.select("customer_id", "state"), "customer_id") \
        .where(F.col("state").isNotNull()) \
        .join(mk.products.select("product_id", "category_id"), "product_id") \
        .groupBy("state", "category_id").agg(_value_sum().alias("total_value")) \
        .join(mk.categories, "category_id")
    best = per.groupBy("state").agg(F.min(F.struct("total_value", "category_name")).alias("_m"))
    return best.select("state", F.col("_m.category_name").alias("category_name"),
                       F.col("_m.total_value").alias("total_value"))


LEAST_SELLING_CATEGORY_BY_REGION_SQL = V + """
SELECT state, category_name, total_value FROM (
    SELECT c.state, k.category_name, CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(38,2)) AS total_value,
           row_number() OVER (PARTITION BY c.state ORDER BY coalesce(sum(l.line_total), 0), k.category_name) AS r
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id JOIN products p ON l.product_id = p.product_id
    JOIN categories k ON p.category_id = k.category_id WHERE c.state IS NOT NULL
    GROUP BY c.state, k.category_id, k.category_name)
WHERE r = 1"""


def portfolio_lifetime_value(spark: SparkSession, tables_dir: str, years: int = 5) -> DataFrame:
    """One lifetime-value estimate: value per transaction x transactions per customer name x years."""
    mk = Marketplace.read(spark, tables_dir)
    lines = mk.lines("customer_id")
    value = lines.agg((F.sum("line_total").cast("double") / F.count_distinct("order_item_id").cast("double"))
                      .alias("avg_value"))
    named = lines.join(mk.customers.select("customer_id", full_name().alias("_name")), "customer_id")
    freq = named.agg((F.count_distinct("order_item_id").cast("double")
                      / F.count_distinct("_name").cast("double")).alias("frequency"))
    return value.crossJoin(freq).select(
        "avg_value", "frequency", (F.col("avg_value") * F.col("frequency") * F.lit(float(years))).alias("clv"))


PORTFOLIO_LIFETIME_VALUE_SQL = V + """
, a AS (SELECT CAST(sum(line_total) AS DOUBLE) / CAST(count(DISTINCT order_item_id) AS DOUBLE) AS avg_value FROM lines)
, f AS (SELECT CAST(count(DISTINCT l.order_item_id) AS DOUBLE) / CAST(count(DISTINCT c.full_name) AS DOUBLE)
               AS frequency
        FROM lines l JOIN custs c ON l.customer_id = c.customer_id)
SELECT avg_value, frequency, avg_value * frequency * 5.0 AS clv FROM a, f"""


def top_customers_by_region(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` customers per state with the most transactions (ties to the lower id)."""
    mk = Marketplace.read(spark, tables_dir)
    per = _customer_transactions(mk).where(F.col("state").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("n_transactions").desc(), F.col("customer_id"))
    return per.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k) \
        .select("state", "position", "customer_id", "n_transactions")


TOP_CUSTOMERS_BY_REGION_SQL = V + """
SELECT * FROM (
    SELECT c.state, CAST(row_number() OVER (PARTITION BY c.state ORDER BY count(*) DESC, c.customer_id) AS INTEGER)
               AS position, c.customer_id, count(*) AS n_transactions
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id WHERE c.state IS NOT NULL
    GROUP BY c.state, c.customer_id)
WHERE position <= 5"""


def monthly_transaction_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total transaction value per calendar month over all time."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.lines("order_date").groupBy(F.trunc("order_date", "month").alias("month_start")) \
        .agg(_value_sum().alias("total_value"))


MONTHLY_TRANSACTION_SALES_SQL = V + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,2)) AS total_value
FROM lines GROUP BY 1"""


def spend_features(mk: Marketplace) -> DataFrame:
    """Per customer with lines of known total: ``customer_id, state, total_spend, avg_spend, n_tx``."""
    per = mk.lines("customer_id").where(F.col("line_total").isNotNull()).groupBy("customer_id").agg(
        money_sum("line_total").alias("total_spend"), F.count(F.lit(1)).alias("n_tx"))
    return per.join(mk.customers.select("customer_id", "state"), "customer_id").select(
        "customer_id", "state", "total_spend",
        (F.col("total_spend").cast("double") / F.col("n_tx").cast("double")).alias("avg_spend"), "n_tx")


def customer_spend_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: total spend, mean spend per line and number of lines, with the profile."""
    return spend_features(Marketplace.read(spark, tables_dir))


CUSTOMER_SPEND_FEATURES_SQL = V + """
SELECT c.customer_id, c.state, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spend,
       CAST(CAST(sum(l.line_total) AS DECIMAL(38,2)) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_spend,
       count(*) AS n_tx
FROM lines l JOIN custs c ON l.customer_id = c.customer_id WHERE l.line_total IS NOT NULL
GROUP BY c.customer_id, c.state"""
