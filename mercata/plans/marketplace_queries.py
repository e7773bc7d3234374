"""Fifty everyday questions over the marketplace, as Spark jobs.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a DataFrame. The
marketplace rules apply throughout: exact repeated rows count once, an order is its
latest row by ``updated_at`` (:class:`~mercata.sources.tables.Marketplace`), a line's
total is ``quantity x price_per_unit`` in exact decimals, and a customer's full name is
``f_name || ' ' || l_name`` (NULL when either part is NULL).

Each job has a DuckDB statement of the same result beside it (``<NAME>_SQL``); tests run
both over the same tables and compare them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_ntile, global_rank
from ..operators.topk import top_k
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import Marketplace, full_name, money_sum

AS_OF = "2024-07-31"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def parse_text_date(col: str):
    """Text in ``yyyy-MM-dd`` to a date; any other text, ``''`` or ``0000-00-00`` gives NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product name, one row per product."""
    return Marketplace.read(spark, tables_dir).products.select("product_name")


PRODUCT_NAMES_SQL = "SELECT product_name FROM products"


def customer_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer id, full name and product name for every order line."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.lines("customer_id") \
        .join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .join(mk.products.select("product_id", "product_name"), "product_id") \
        .select("customer_id", "full_name", "product_name")


CUSTOMER_PRODUCT_LINES_SQL = V + """
SELECT c.customer_id, c.full_name, p.product_name
FROM lines l JOIN custs c ON l.customer_id = c.customer_id
JOIN products p ON l.product_id = p.product_id"""


def products_above_price(spark: SparkSession, tables_dir: str, price: float = 100) -> DataFrame:
    """Products whose list price is strictly above ``price``."""
    return Marketplace.read(spark, tables_dir).products \
        .where(F.col("price") > F.lit(price)).select("product_id", "product_name", "price")


PRODUCTS_ABOVE_PRICE_SQL = "SELECT product_id, product_name, price FROM products WHERE price > 100"


def order_customer_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, customer full name and product name for every order line."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.lines("customer_id") \
        .join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .join(mk.products.select("product_id", "product_name"), "product_id") \
        .select("order_id", "full_name", "product_name")


ORDER_CUSTOMER_PRODUCT_LINES_SQL = V + """
SELECT l.order_id, c.full_name, p.product_name
FROM lines l JOIN custs c ON l.customer_id = c.customer_id
JOIN products p ON l.product_id = p.product_id"""


def customers_left_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with each of their orders; customers without orders keep one empty row."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.customers.select("customer_id") \
        .join(mk.orders.select("customer_id", "order_id", "order_date"), "customer_id", "left") \
        .select("customer_id", "order_id", "order_date")


CUSTOMERS_LEFT_ORDERS_SQL = V + """
SELECT c.customer_id, o.order_id, o.order_date
FROM custs c LEFT JOIN cur_orders o ON c.customer_id = o.customer_id"""


def orders_right_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders right-joined to customers: every customer is kept, with or without orders."""
    mk = Marketplace.read(spark, tables_dir)
    o = mk.orders.select("order_id", "order_date", F.col("customer_id").alias("order_customer_id"))
    c = mk.named_customers().select("customer_id", "full_name")
    return o.join(c, o.order_customer_id == c.customer_id, "right") \
        .select("order_id", "order_date", "order_customer_id", "full_name")


ORDERS_RIGHT_CUSTOMERS_SQL = V + """
SELECT o.order_id, o.order_date, o.customer_id AS order_customer_id, c.full_name
FROM cur_orders o RIGHT JOIN custs c ON o.customer_id = c.customer_id"""


def products_by_seller_origin(spark: SparkSession, tables_dir: str, origin: str = "USA") -> DataFrame:
    """Products sold by sellers of one origin (case-insensitive, white space counts), per line."""
    mk = Marketplace.read(spark, tables_dir)
    sellers = mk.sellers.where(F.lower("origin") == F.lower(F.lit(origin))) \
        .select("seller_id", "seller_name", "origin")
    return mk.lines("seller_id").join(sellers, "seller_id") \
        .join(mk.products.select("product_id", "product_name"), "product_id") \
        .select("product_id", "product_name", "seller_name", "origin")


PRODUCTS_BY_SELLER_ORIGIN_SQL = V + """
SELECT p.product_id, p.product_name, s.seller_name, s.origin
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
JOIN products p ON l.product_id = p.product_id
WHERE lower(s.origin) = lower('USA')"""


def order_payment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line beside every payment row of its order, all columns, nothing summed."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.orders.join(mk.order_items, "order_id").join(mk.payments, "order_id").select(
        "order_id", "order_date", "customer_id", "seller_id", "order_status", "updated_at",
        "order_item_id", "product_id", "quantity", "price_per_unit",
        "payment_id", "payment_date", "payment_status")


ORDER_PAYMENT_LINES_SQL = V + """
SELECT o.order_id, o.order_date, o.customer_id, o.seller_id, o.order_status, o.updated_at,
       i.order_item_id, i.product_id, i.quantity, i.price_per_unit,
       p.payment_id, p.payment_date, p.payment_status
FROM cur_orders o JOIN items i ON o.order_id = i.order_id JOIN pays p ON o.order_id = p.order_id"""


def _category_ids(mk: Marketplace, category: str) -> DataFrame:
    return mk.categories.where(F.lower("category_name") == F.lower(F.lit(category))).select("category_id")


def category_buyer_lines(spark: SparkSession, tables_dir: str, category: str = "electronics") -> DataFrame:
    """The buyer's full name once per order line of products in one category."""
    mk = Marketplace.read(spark, tables_dir)
    products = mk.products.join(_category_ids(mk, category), "category_id", "left_semi").select("product_id")
    return mk.lines("customer_id").join(products, "product_id", "left_semi") \
        .join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .select("full_name")


CATEGORY_BUYER_LINES_SQL = V + """
SELECT c.full_name
FROM lines l JOIN custs c ON l.customer_id = c.customer_id
JOIN products p ON l.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id
WHERE lower(k.category_name) = lower('electronics')"""


def category_seller_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category name paired with every seller name (a Cartesian product by definition).

    Spark picks the join by the sizes of both tables, so any number of categories will do.
    """
    mk = Marketplace.read(spark, tables_dir)
    return mk.sellers.select("seller_name").crossJoin(mk.categories.select("category_name")) \
        .select("category_name", "seller_name")


CATEGORY_SELLER_PAIRS_SQL = """
SELECT c.category_name, s.seller_name FROM categories c CROSS JOIN sellers s"""


def unique_customer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct full names; namesakes count once."""
    return Marketplace.read(spark, tables_dir).raw("customers") \
        .agg(F.count_distinct(full_name()).alias("n_names"))


UNIQUE_CUSTOMER_NAMES_SQL = """
SELECT count(DISTINCT f_name || ' ' || l_name) AS n_names FROM customers"""


def seller_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per seller over the lines of its orders."""
    mk = Marketplace.read(spark, tables_dir)
    rev = mk.lines("seller_id").groupBy("seller_id").agg(money_sum("line_total").alias("revenue"))
    return rev.join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .select("seller_id", "seller_name", "revenue")


SELLER_REVENUE_SQL = V + """
SELECT s.seller_id, s.seller_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_name"""


def average_product_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean list price over all products (exact sum, one division)."""
    return Marketplace.read(spark, tables_dir).products.agg(
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"))


AVERAGE_PRODUCT_PRICE_SQL = """
SELECT CAST(sum(price) AS DOUBLE) / count(price) AS avg_price FROM products"""


def high_volume_sellers(spark: SparkSession, tables_dir: str, units: int = 500) -> DataFrame:
    """Sellers whose total units sold are strictly above ``units``."""
    mk = Marketplace.read(spark, tables_dir)
    u = mk.lines("seller_id").groupBy("seller_id").agg(F.sum("quantity").cast("bigint").alias("units")) \
        .where(F.col("units") > units)
    return u.join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .select("seller_id", "seller_name", "units")


HIGH_VOLUME_SELLERS_SQL = V + """
SELECT s.seller_id, s.seller_name, CAST(sum(l.quantity) AS BIGINT) AS units
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_name HAVING sum(l.quantity) > 500"""


def seller_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per seller name and category name (sellers sharing a name merge)."""
    mk = Marketplace.read(spark, tables_dir)
    # pre-aggregate per (seller_id, category_id) before attaching names
    per_ids = mk.lines("seller_id") \
        .join(mk.products.select("product_id", "category_id"), "product_id") \
        .groupBy("seller_id", "category_id").agg(F.sum("line_total").alias("revenue"))
    return per_ids.join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .join(mk.categories, "category_id") \
        .groupBy("seller_name", "category_name").agg(money_sum("revenue").alias("revenue"))


SELLER_CATEGORY_REVENUE_SQL = V + """
SELECT s.seller_name, k.category_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
JOIN products p ON l.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id
GROUP BY s.seller_name, k.category_name"""


def category_product_id_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, the sum of the distinct product ids of its products (sold or not)."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.products.join(mk.categories, "category_id") \
        .groupBy("category_id", "category_name") \
        .agg(F.sum_distinct("product_id").cast("decimal(38,0)").alias("products_sold"))


CATEGORY_PRODUCT_ID_SUM_SQL = """
SELECT k.category_id, k.category_name, CAST(sum(DISTINCT p.product_id) AS DECIMAL(38,0)) AS products_sold
FROM categories k JOIN products p ON p.category_id = k.category_id
GROUP BY k.category_id, k.category_name"""


def _customer_line_totals(mk: Marketplace) -> DataFrame:
    """Per customer in ``customers``: number of lines and revenue."""
    per = mk.lines("customer_id").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("line_total").alias("revenue"))
    return per.join(mk.named_customers().select("customer_id", "full_name", "f_name", "l_name", "state"),
                    "customer_id")


def customer_orders_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the number of order lines and their revenue."""
    mk = Marketplace.read(spark, tables_dir)
    return _customer_line_totals(mk).select(
        "customer_id", "full_name", F.col("n_lines").alias("orders_placed"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"))


CUSTOMER_ORDERS_REVENUE_SQL = V + """
SELECT c.customer_id, c.full_name, count(*) AS orders_placed,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN custs c ON l.customer_id = c.customer_id
GROUP BY c.customer_id, c.full_name"""


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row with the number of orders in each of four statuses (exact, case-sensitive)."""
    s = F.col("order_status")
    return Marketplace.read(spark, tables_dir).orders.agg(
        F.count_if(s == "Completed").alias("completed_orders"),
        F.count_if(s == "Cancelled").alias("cancelled_orders"),
        F.count_if(s == "Inprogress").alias("inprogress_orders"),
        F.count_if(s == "Returned").alias("returned_orders"))


ORDER_STATUS_COUNTS_SQL = V + """
SELECT count(*) FILTER (WHERE order_status = 'Completed') AS completed_orders,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       count(*) FILTER (WHERE order_status = 'Inprogress') AS inprogress_orders,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned_orders
FROM cur_orders"""


def _category_revenue(mk: Marketplace) -> DataFrame:
    per_product = mk.lines().groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    return per_product.join(mk.products.select("product_id", "category_id"), "product_id") \
        .groupBy("category_id").agg(money_sum("revenue").alias("revenue")) \
        .join(mk.categories, "category_id")


def lowest_revenue_categories(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` categories with the lowest revenue, lowest first."""
    mk = Marketplace.read(spark, tables_dir)
    return top_k(_category_revenue(mk), [F.col("revenue").asc_nulls_first(), F.col("category_id")], k) \
        .select("position", "category_id", "category_name", "revenue")


LOWEST_REVENUE_CATEGORIES_SQL = V + """
SELECT CAST(row_number() OVER (ORDER BY revenue ASC NULLS FIRST, category_id) AS INTEGER) AS position,
       category_id, category_name, revenue
FROM (SELECT k.category_id, k.category_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
      FROM lines l JOIN products p ON l.product_id = p.product_id
      JOIN categories k ON p.category_id = k.category_id
      GROUP BY k.category_id, k.category_name)
ORDER BY revenue ASC NULLS FIRST, category_id LIMIT 5"""


def customer_payment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, successful and failed payment rows over their orders."""
    mk = Marketplace.read(spark, tables_dir)
    s = F.col("payment_status")
    per = mk.orders.select("order_id", "customer_id").join(mk.payments.select("order_id", "payment_status"),
                                                            "order_id") \
        .groupBy("customer_id").agg(F.count_if(s == "Payment Successed").alias("payment_successful"),
                                    F.count_if(s == "Payment Failed").alias("payment_failed"))
    return per.join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .select("customer_id", "full_name", "payment_successful", "payment_failed")


CUSTOMER_PAYMENT_OUTCOMES_SQL = V + """
SELECT c.customer_id, c.full_name,
       count(*) FILTER (WHERE p.payment_status = 'Payment Successed') AS payment_successful,
       count(*) FILTER (WHERE p.payment_status = 'Payment Failed') AS payment_failed
FROM custs c JOIN cur_orders o ON o.customer_id = c.customer_id JOIN pays p ON p.order_id = o.order_id
GROUP BY c.customer_id, c.full_name"""


def most_expensive_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product at the maximum list price (ties kept)."""
    p = Marketplace.read(spark, tables_dir).products
    top = p.agg(F.max("price").alias("price"))
    return p.join(F.broadcast(top), "price").select("product_id", "product_name", "price")


MOST_EXPENSIVE_PRODUCTS_SQL = """
SELECT product_id, product_name, price FROM products WHERE price = (SELECT max(price) FROM products)"""


def products_above_category_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products priced strictly above the mean price of their own category.

    Compared exactly as ``price x count > sum`` so that no rounded mean decides a tie.
    """
    mk = Marketplace.read(spark, tables_dir)
    p = mk.products.where(F.col("category_id").isNotNull())
    stats = p.groupBy("category_id").agg(F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    return p.join(stats, "category_id") \
        .where(F.col("price") * F.col("_n") > F.col("_sum")) \
        .join(mk.categories, "category_id", "left") \
        .select("product_id", "product_name", "category_name", "price")


PRODUCTS_ABOVE_CATEGORY_AVERAGE_SQL = """
WITH s AS (SELECT category_id, sum(price) AS s, count(price) AS n FROM products
           WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT p.product_id, p.product_name, k.category_name, p.price
FROM products p JOIN s ON p.category_id = s.category_id
LEFT JOIN categories k ON p.category_id = k.category_id
WHERE p.price * s.n > s.s"""


def category_buyers(spark: SparkSession, tables_dir: str, category: str = "Pet Supplies") -> DataFrame:
    """Customers with at least one order line in the category, once each."""
    mk = Marketplace.read(spark, tables_dir)
    products = mk.products.join(_category_ids(mk, category), "category_id", "left_semi").select("product_id")
    buyers = mk.lines("customer_id").join(products, "product_id", "left_semi").select("customer_id")
    return mk.named_customers().join(buyers, "customer_id", "left_semi").select("customer_id", "full_name")


CATEGORY_BUYERS_SQL = V + """
SELECT c.customer_id, c.full_name FROM custs c
WHERE c.customer_id IN (
    SELECT l.customer_id FROM lines l JOIN products p ON l.product_id = p.product_id
    JOIN categories k ON p.category_id = k.category_id
    WHERE lower(k.category_name) = lower('Pet Supplies'))"""


def product_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of order lines per product name (products sharing a name merge)."""
    mk = Marketplace.read(spark, tables_dir)
    per_id = mk.lines().groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.join(mk.products.select("product_id", "product_name"), "product_id") \
        .groupBy("product_name").agg(F.sum("n").cast("bigint").alias("order_count"))


PRODUCT_ORDER_FREQUENCY_SQL = V + """
SELECT p.product_name, count(*) AS order_count
FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_name"""


def customers_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and order columns, one row per order of a known customer."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.customers.join(mk.orders, "customer_id").select(
        "customer_id", "f_name", "l_name", "state", "address",
        "order_id", "order_date", "seller_id", "order_status")


CUSTOMERS_WITH_ORDERS_SQL = V + """
SELECT c.customer_id, c.f_name, c.l_name, c.state, c.address,
       o.order_id, o.order_date, o.seller_id, o.order_status
FROM custs c JOIN cur_orders o ON c.customer_id = o.customer_id"""


def sellers_of_matching_products(spark: SparkSession, tables_dir: str, pattern: str = "%widget%") -> DataFrame:
    """Seller and product name for every line whose product name matches a LIKE pattern (any case)."""
    mk = Marketplace.read(spark, tables_dir)
    products = mk.products.where(F.col("product_name").ilike(pattern)).select("product_id", "product_name")
    return mk.lines("seller_id").join(products, "product_id") \
        .join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .select("seller_name", "product_name")


SELLERS_OF_MATCHING_PRODUCTS_SQL = V + """
SELECT s.seller_name, p.product_name
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
JOIN products p ON l.product_id = p.product_id
WHERE p.product_name ILIKE '%widget%'"""


def customers_never_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose id is ``NOT IN`` the orders' customer ids, with SQL semantics.

    A single NULL customer id among the orders empties the result. Written as a
    shuffled anti join plus a one-row NULL check, instead of the null-aware anti join
    that would broadcast every ordering customer id.
    """
    mk = Marketplace.read(spark, tables_dir)
    feed = mk.raw("purchase_orders").select("customer_id")
    has_null = feed.agg(F.max(F.col("customer_id").isNull().cast("int")).alias("_has_null"))
    return mk.customers.join(feed.where(F.col("customer_id").isNotNull()), "customer_id", "left_anti") \
        .crossJoin(F.broadcast(has_null)).where(F.coalesce(F.col("_has_null"), F.lit(0)) == 0) \
        .select("customer_id", "f_name", "l_name", "state", "address")


CUSTOMERS_NEVER_ORDERED_SQL = """
SELECT DISTINCT customer_id, f_name, l_name, state, address FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM purchase_orders)"""


def out_of_stock_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with a stock row at exactly zero units."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.inventory.where(F.col("stock") == 0) \
        .join(mk.products.select("product_id", "product_name", "price"), "product_id") \
        .select("product_id", "product_name", "price", "inventory_id", "stock", "warehouse_id", "last_stock_date")


OUT_OF_STOCK_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, i.inventory_id, i.stock, i.warehouse_id, i.last_stock_date
FROM inventory i JOIN products p ON i.product_id = p.product_id WHERE i.stock = 0"""


def premium_sellers(spark: SparkSession, tables_dir: str, price: float = 300) -> DataFrame:
    """Sellers whose mean list price over their sold lines is strictly above ``price``."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines("seller_id").join(mk.products.select("product_id", "price"), "product_id") \
        .groupBy("seller_id").agg(F.sum("price").alias("_sum"), F.count("price").alias("_n")) \
        .where(F.col("_sum") > F.col("_n") * F.lit(price))
    return per.join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .select("seller_id", "seller_name", (F.col("_sum").cast("double") / F.col("_n")).alias("avg_price"))


PREMIUM_SELLERS_SQL = V + """
SELECT s.seller_id, s.seller_name, CAST(sum(p.price) AS DOUBLE) / count(p.price) AS avg_price
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id JOIN products p ON l.product_id = p.product_id
GROUP BY s.seller_id, s.seller_name HAVING sum(p.price) > 300 * count(p.price)"""


def _product_revenue(mk: Marketplace) -> DataFrame:
    per = mk.lines().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum("line_total").alias("revenue"))
    return per.join(mk.products.select("product_id", "product_name", "category_id", "cogs"), "product_id")


def top_revenue_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    mk = Marketplace.read(spark, tables_dir)
    return top_k(_product_revenue(mk), [F.col("revenue").desc_nulls_last(), F.col("product_id")], k) \
        .select("position", "product_id", "product_name", "revenue")


TOP_REVENUE_PRODUCTS_SQL = V + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, product_name, revenue
FROM (SELECT p.product_id, p.product_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
      FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_id, p.product_name)
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10"""


def product_rank_in_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold product's revenue and its rank (with gaps) within its category."""
    mk = Marketplace.read(spark, tables_dir)
    per = _product_revenue(mk).join(mk.categories, "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("revenue").desc_nulls_last())
    return per.select("category_name", "product_id", "product_name", F.col("revenue").alias("total_sales"),
                      F.rank().over(w).cast("int").alias("product_rank"))


PRODUCT_RANK_IN_CATEGORY_SQL = V + """
SELECT k.category_name, p.product_id, p.product_name,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_sales,
       CAST(rank() OVER (PARTITION BY k.category_id ORDER BY sum(l.line_total) DESC NULLS LAST) AS INTEGER)
           AS product_rank
FROM lines l JOIN products p ON l.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id
GROUP BY k.category_id, k.category_name, p.product_id, p.product_name"""


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers who spent most, with their dense rank among those ``k``."""
    mk = Marketplace.read(spark, tables_dir)
    per = _customer_line_totals(mk).withColumn("total_spent", F.col("revenue").cast("decimal(38,2)"))
    best = top_k(per, [F.col("total_spent").desc_nulls_last(), F.col("customer_id")], k)
    return best.select("customer_id", "full_name", "total_spent",
                       F.dense_rank().over(Window.orderBy(F.col("total_spent").desc_nulls_last()))
                       .cast("int").alias("spend_rank"))


TOP_SPENDERS_SQL = V + """
SELECT customer_id, full_name, total_spent,
       CAST(dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (SELECT c.customer_id, c.full_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spent
      FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name
      ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 5)"""


def product_price_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product numbered 1..n by descending price, ties by product id."""
    p = Marketplace.read(spark, tables_dir).products.select("product_id", "product_name", "price")
    return global_rank(p, "price", ["product_id"], descending=True, kind="row_number", out="row_num")


PRODUCT_PRICE_ROW_NUMBER_SQL = """
SELECT product_id, product_name, price,
       row_number() OVER (ORDER BY price DESC, product_id) AS row_num FROM products"""


def customer_spend_quartiles(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """Each buying customer's spend and quartile (1 = highest spenders)."""
    mk = Marketplace.read(spark, tables_dir)
    per = _customer_line_totals(mk).select(
        "customer_id", F.col("revenue").cast("decimal(38,2)").alias("total_spent"))
    return global_ntile(per, "total_spent", ["customer_id"], n, descending=True, out="quartile")


CUSTOMER_SPEND_QUARTILES_SQL = V + """
SELECT c.customer_id, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spent,
       CAST(ntile(4) OVER (ORDER BY sum(l.line_total) DESC NULLS LAST, c.customer_id) AS INTEGER) AS quartile
FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.customer_id"""


def _order_totals(mk: Marketplace, *order_cols: str) -> DataFrame:
    return mk.lines(*order_cols).groupBy("order_id", *order_cols) \
        .agg(money_sum("line_total").alias("order_total"))


def customer_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total beside the customer's running total in order-id order."""
    mk = Marketplace.read(spark, tables_dir)
    totals = _order_totals(mk, "customer_id")
    w = Window.partitionBy("customer_id").orderBy("order_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select("customer_id", "order_id", "order_total",
                         F.sum("order_total").over(w).cast("decimal(38,2)").alias("running_total"))


CUSTOMER_RUNNING_TOTAL_SQL = V + """
SELECT customer_id, order_id, order_total,
       CAST(sum(order_total) OVER (PARTITION BY customer_id ORDER BY order_id) AS DECIMAL(38,2)) AS running_total
FROM (SELECT customer_id, order_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS order_total
      FROM lines GROUP BY customer_id, order_id)"""


def seller_yearly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per seller and calendar year of the order date."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines("seller_id", "order_date").groupBy("seller_id", F.year("order_date").alias("year")) \
        .agg(money_sum("line_total").alias("revenue"))
    return per.join(mk.sellers.select("seller_id", "seller_name"), "seller_id") \
        .select("seller_id", "seller_name", F.col("year").cast("int"), "revenue")


SELLER_YEARLY_REVENUE_SQL = V + """
SELECT s.seller_id, s.seller_name, CAST(year(l.order_date) AS INTEGER) AS year,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_name, year(l.order_date)"""


def _priced_neighbour(spark: SparkSession, tables_dir: str, fn, prefix: str) -> DataFrame:
    mk = Marketplace.read(spark, tables_dir)
    p = mk.products.join(mk.categories, "category_id")
    w = Window.partitionBy("category_id").orderBy("price", "product_id")
    return p.select("category_id", "category_name", "product_id", "product_name",
                    F.col("price").alias("current_price"),
                    fn("product_name", 1).over(w).alias(f"{prefix}_product"),
                    fn("price", 1).over(w).alias(f"{prefix}_price"))


def next_priced_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the next product in its category by ascending price."""
    return _priced_neighbour(spark, tables_dir, F.lead, "next")


NEXT_PRICED_PRODUCT_SQL = """
SELECT k.category_id, k.category_name, p.product_id, p.product_name, p.price AS current_price,
       lead(p.product_name) OVER w AS next_product, lead(p.price) OVER w AS next_price
FROM products p JOIN categories k ON p.category_id = k.category_id
WINDOW w AS (PARTITION BY k.category_id ORDER BY p.price, p.product_id)"""


def previous_priced_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the previous product in its category by ascending price."""
    return _priced_neighbour(spark, tables_dir, F.lag, "previous")


PREVIOUS_PRICED_PRODUCT_SQL = """
SELECT k.category_id, k.category_name, p.product_id, p.product_name, p.price AS current_price,
       lag(p.product_name) OVER w AS previous_product, lag(p.price) OVER w AS previous_price
FROM products p JOIN categories k ON p.category_id = k.category_id
WINDOW w AS (PARTITION BY k.category_id ORDER BY p.price, p.product_id)"""


def seller_cumulative_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total beside its seller's cumulative sales by order date.

    Orders of one seller on one day share the value. The running sum runs over daily
    totals per seller (one row per seller and day), not over orders, so a seller with a
    large share of all orders does not pile its orders into one window task; the daily
    result is joined back to the orders.
    """
    mk = Marketplace.read(spark, tables_dir)
    totals = _order_totals(mk, "seller_id", "order_date")
    daily = totals.groupBy("seller_id", "order_date").agg(F.sum("order_total").alias("_day"))
    w = Window.partitionBy("seller_id").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = daily.select("seller_id", "order_date",
                              F.sum("_day").over(w).cast("decimal(38,2)").alias("cumulative_sales"))
    return totals.join(cumulative, ["seller_id", "order_date"]) \
        .select("seller_id", "order_id", "order_date", "order_total", "cumulative_sales")


SELLER_CUMULATIVE_SALES_SQL = V + """
SELECT seller_id, order_id, order_date, order_total,
       CAST(sum(order_total) OVER (PARTITION BY seller_id ORDER BY order_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_sales
FROM (SELECT seller_id, order_id, order_date, CAST(sum(line_total) AS DECIMAL(38,2)) AS order_total
      FROM lines GROUP BY seller_id, order_id, order_date)"""


def order_vs_customer_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's total beside the mean order total of the same customer.

    The per-customer mean is a grouped aggregate joined back (NULL-safe, so orders without a
    customer form one group), which keeps partial aggregation for frequent customers.
    """
    mk = Marketplace.read(spark, tables_dir)
    totals = _order_totals(mk, "customer_id")
    avg = totals.groupBy("customer_id").agg(
        (F.sum("order_total").cast("double") / F.count("order_total")).alias("customer_avg")) \
        .withColumnRenamed("customer_id", "_cid")
    return totals.join(avg, totals.customer_id.eqNullSafe(avg._cid)) \
        .select("customer_id", "order_id", "order_total", "customer_avg")


ORDER_VS_CUSTOMER_AVERAGE_SQL = V + """
SELECT customer_id, order_id, order_total,
       CAST(sum(order_total) OVER (PARTITION BY customer_id) AS DOUBLE)
           / count(order_total) OVER (PARTITION BY customer_id) AS customer_avg
FROM (SELECT customer_id, order_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS order_total
      FROM lines GROUP BY customer_id, order_id)"""


def orders_this_month(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Orders placed in the calendar month of ``as_of``, with the customer's name.

    Written as a date range so the bounds reach the Parquet scan.
    """
    mk = Marketplace.read(spark, tables_dir)
    d = _as_date(as_of)
    start = d.replace(day=1)
    end = (start + dt.timedelta(days=32)).replace(day=1)
    o = mk.orders.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return o.join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .select("order_id", "order_date", "full_name")


ORDERS_THIS_MONTH_SQL = V + """
SELECT o.order_id, o.order_date, c.full_name
FROM cur_orders o JOIN custs c ON o.customer_id = c.customer_id
WHERE year(o.order_date) = 2024 AND month(o.order_date) = 7"""


def orders_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per calendar year of the order date."""
    return Marketplace.read(spark, tables_dir).orders \
        .groupBy(F.year("order_date").cast("int").alias("year")) \
        .agg(F.count(F.lit(1)).alias("total_orders"))


ORDERS_PER_YEAR_SQL = V + """
SELECT CAST(year(order_date) AS INTEGER) AS year, count(DISTINCT order_id) AS total_orders
FROM cur_orders GROUP BY 1"""


def average_delivery_time(spark: SparkSession, tables_dir: str, status: str = "Delivered") -> DataFrame:
    """Mean days from shipping to the recorded return date for orders in ``status``; 0 if none."""
    mk = Marketplace.read(spark, tables_dir)
    o = mk.orders.where(F.col("order_status") == status).select("order_id")
    days = mk.shippings.join(o, "order_id", "left_semi") \
        .select(F.datediff(parse_text_date("return_date"), F.col("shipping_date")).alias("days"))
    return days.agg(F.coalesce(F.sum("days").cast("double") / F.count("days"), F.lit(0.0))
                    .alias("avg_delivery_days"))


AVERAGE_DELIVERY_TIME_SQL = V + """
SELECT coalesce(CAST(sum(d) AS DOUBLE) / count(d), 0.0) AS avg_delivery_days
FROM (SELECT CAST(try_strptime(s.return_date, '%Y-%m-%d') AS DATE) - s.shipping_date AS d
      FROM shippings s JOIN cur_orders o ON s.order_id = o.order_id WHERE o.order_status = 'Delivered')"""


def monthly_sales_this_year(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Sales per calendar month in the year of ``as_of``."""
    mk = Marketplace.read(spark, tables_dir)
    d = _as_date(as_of)
    start, end = dt.date(d.year, 1, 1), dt.date(d.year + 1, 1, 1)
    lines = mk.lines("order_date").where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return lines.groupBy(F.month("order_date").cast("int").alias("month")) \
        .agg(money_sum("line_total").alias("total_sales"))


MONTHLY_SALES_THIS_YEAR_SQL = V + """
SELECT CAST(month(order_date) AS INTEGER) AS month, CAST(sum(line_total) AS DECIMAL(38,2)) AS total_sales
FROM lines WHERE year(order_date) = 2024 GROUP BY 1"""


def lapsed_customers(spark: SparkSession, tables_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    """Customers with no order on or after ``as_of`` minus ``months`` (never-buyers included)."""
    mk = Marketplace.read(spark, tables_dir)
    cutoff = F.add_months(F.lit(_as_date(as_of)), -months)
    recent = mk.orders.where(F.col("order_date") >= cutoff).select("customer_id")
    return mk.named_customers().join(recent, "customer_id", "left_anti").select("customer_id", "full_name")


LAPSED_CUSTOMERS_SQL = V + """
SELECT c.customer_id, c.full_name FROM custs c
WHERE NOT EXISTS (SELECT 1 FROM cur_orders o WHERE o.customer_id = c.customer_id
                  AND o.order_date >= DATE '2024-01-31')"""


def formatted_order_dates(spark: SparkSession, tables_dir: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Each order's date as text."""
    return Marketplace.read(spark, tables_dir).orders.select(
        "order_id", F.date_format("order_date", fmt).alias("formatted_date"))


FORMATTED_ORDER_DATES_SQL = V + """
SELECT order_id, strftime(order_date, '%Y-%m-%d') AS formatted_date FROM cur_orders"""


def days_to_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days between order and each shipment of it."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.shippings.join(mk.orders.select("order_id", "order_date"), "order_id").select(
        "order_id", "shipping_id", "order_date", "shipping_date",
        F.datediff("shipping_date", "order_date").alias("days_to_ship"))


DAYS_TO_SHIP_SQL = V + """
SELECT s.order_id, s.shipping_id, o.order_date, s.shipping_date,
       CAST(s.shipping_date - o.order_date AS INTEGER) AS days_to_ship
FROM shippings s JOIN cur_orders o ON s.order_id = o.order_id"""


def overdue_payments(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Orders older than ``days`` at ``as_of`` with a payment row not marked successful."""
    mk = Marketplace.read(spark, tables_dir)
    limit = _as_date(as_of) - dt.timedelta(days=days)
    o = mk.orders.where(F.col("order_date") < F.lit(limit)).select("order_id", "order_date")
    p = mk.payments.where(F.col("payment_status") != "Payment Successed")
    return o.join(p, "order_id").select("order_id", "order_date", "payment_id", "payment_status")


OVERDUE_PAYMENTS_SQL = V + """
SELECT o.order_id, o.order_date, p.payment_id, p.payment_status
FROM cur_orders o JOIN pays p ON o.order_id = p.order_id
WHERE DATE '2024-07-31' - o.order_date > 30 AND p.payment_status <> 'Payment Successed'"""


def weekend_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed on a Saturday or Sunday."""
    dow = F.dayofweek("order_date")
    return Marketplace.read(spark, tables_dir).orders.where(dow.isin(1, 7)).select(
        "order_id", "order_date", F.when(dow == 1, "Sunday").otherwise("Saturday").alias("day_name"))


WEEKEND_ORDERS_SQL = V + """
SELECT order_id, order_date, CASE WHEN dayofweek(order_date) = 0 THEN 'Sunday' ELSE 'Saturday' END AS day_name
FROM cur_orders WHERE dayofweek(order_date) IN (0, 6)"""


def next_day_deliveries(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Shipments whose recorded return date is exactly ``days`` after shipping."""
    s = Marketplace.read(spark, tables_dir).shippings
    return s.where(F.datediff(parse_text_date("return_date"), F.col("shipping_date")) == days) \
        .select("shipping_id", "order_id", "shipping_date")


NEXT_DAY_DELIVERIES_SQL = """
SELECT shipping_id, order_id, shipping_date FROM shippings
WHERE CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) - shipping_date = 1"""
