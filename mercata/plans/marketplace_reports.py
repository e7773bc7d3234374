"""Business reports over the marketplace: revenue mix, customer value, stock, shipping,
payments and seller health.

Same conventions as :mod:`mercata.plans.marketplace_queries`: jobs of
``(spark, tables_dir, **parameters)``, cleaned views from
:class:`~mercata.sources.tables.Marketplace`, exact decimal money, and a DuckDB statement
of each result beside the job (``<NAME>_SQL``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..operators.topk import top_k
from ..session import stored
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import Marketplace, line_total, money_sum
from .marketplace_queries import AS_OF, _as_date, _customer_line_totals, _product_revenue, parse_text_date


def top_selling_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue, with their number of order lines."""
    mk = Marketplace.read(spark, tables_dir)
    return top_k(_product_revenue(mk), [F.col("revenue").desc_nulls_last(), F.col("product_id")], k) \
        .select("position", "product_id", "product_name", F.col("n_lines").alias("total_lines"), "revenue")


TOP_SELLING_PRODUCTS_SQL = V + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, product_name, total_lines, revenue
FROM (SELECT p.product_id, p.product_name, count(*) AS total_lines,
             CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue
      FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_id, p.product_name)
ORDER BY revenue DESC NULLS LAST, product_id LIMIT 10"""


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category and its percentage of all order-line revenue, highest first.

    Orders are not consulted. The denominator is the total of every distinct order line,
    including lines of unknown products or categories; it is a one-row aggregate that is
    broadcast to the per-category rows.
    """
    mk = Marketplace.read(spark, tables_dir)
    items = mk.order_items.withColumn("line_total", line_total())
    per_product = items.groupBy("product_id").agg(F.sum("line_total").alias("revenue"))
    total = per_product.agg(F.sum("revenue").alias("_total"))
    per_cat = per_product.join(mk.products.select("product_id", "category_id"), "product_id") \
        .groupBy("category_id").agg(money_sum("revenue").alias("revenue")) \
        .join(mk.categories, "category_id")
    share = F.lit(100.0) * F.col("revenue").cast("double") / F.col("_total").cast("double")
    return per_cat.crossJoin(F.broadcast(total)) \
        .select("category_id", "category_name", "revenue", share.alias("share_pct")) \
        .orderBy(F.col("revenue").desc_nulls_last())


CATEGORY_REVENUE_SHARE_SQL = V + """
, tot AS (SELECT sum(line_total) AS t FROM (SELECT CAST(quantity * price_per_unit AS DECIMAL(23,2)) AS line_total
                                             FROM items))
SELECT k.category_id, k.category_name, CAST(sum(CAST(i.quantity * i.price_per_unit AS DECIMAL(23,2)))
       AS DECIMAL(38,2)) AS revenue,
       100.0 * CAST(sum(CAST(i.quantity * i.price_per_unit AS DECIMAL(23,2))) AS DOUBLE)
           / CAST((SELECT t FROM tot) AS DOUBLE) AS share_pct
FROM items i JOIN products p ON i.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
GROUP BY k.category_id, k.category_name"""


def average_order_value(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """For customers with more than ``min_count`` order lines: count, spend and spend per line."""
    mk = Marketplace.read(spark, tables_dir)
    per = _customer_line_totals(mk).where(F.col("n_lines") > min_count)
    return per.select("customer_id", "full_name", F.col("n_lines").alias("total_orders"),
                      F.col("revenue").cast("decimal(38,2)").alias("total_spent"),
                      (F.col("revenue").cast("double") / F.col("n_lines")).alias("aov"))


AVERAGE_ORDER_VALUE_SQL = V + """
SELECT c.customer_id, c.full_name, count(*) AS total_orders,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spent,
       CAST(sum(l.line_total) AS DOUBLE) / count(*) AS aov
FROM lines l JOIN custs c ON l.customer_id = c.customer_id
GROUP BY c.customer_id, c.full_name HAVING count(*) > 5"""


def monthly_sales_trend(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Monthly sales since one year before ``as_of`` beside the previous month that had sales.

    The month rows are few (one per calendar month), so the final ``lag`` runs over them
    in one small partition.
    """
    mk = Marketplace.read(spark, tables_dir)
    start = F.add_months(F.lit(_as_date(as_of)), -12)
    monthly = mk.lines("order_date").where(F.col("order_date") >= start) \
        .groupBy(F.trunc("order_date", "month").alias("month_start")) \
        .agg(F.round(F.sum("line_total"), 2).cast("decimal(38,2)").alias("total_sale"))
    return monthly.withColumn("last_month_sale", F.lag("total_sale").over(Window.orderBy("month_start")))


MONTHLY_SALES_TREND_SQL = V + """
SELECT month_start, total_sale, lag(total_sale) OVER (ORDER BY month_start) AS last_month_sale
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
             CAST(round(sum(line_total), 2) AS DECIMAL(38,2)) AS total_sale
      FROM lines WHERE order_date >= DATE '2023-07-31' GROUP BY 1)"""


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with no order, by anti join (orders without a customer are ignored)."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.customers.join(mk.raw("purchase_orders").select("customer_id"), "customer_id", "left_anti") \
        .select("customer_id", "f_name", "l_name", "state", "address")


CUSTOMERS_WITHOUT_PURCHASES_SQL = """
SELECT DISTINCT c.* FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.customer_id = c.customer_id)"""


def least_selling_category_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer state, the category with the lowest revenue among those sold there (ties kept)."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines("customer_id").join(mk.customers.select("customer_id", "state"), "customer_id") \
        .join(mk.products.select("product_id", "category_id"), "product_id") \
        .groupBy("state", "category_id").agg(money_sum("line_total").alias("revenue")) \
        .join(mk.categories, "category_id")
    w = Window.partitionBy("state").orderBy(F.col("revenue").asc_nulls_last())
    return per.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1) \
        .select("state", "category_name", "revenue")


LEAST_SELLING_CATEGORY_BY_STATE_SQL = V + """
SELECT state, category_name, revenue FROM (
    SELECT c.state, k.category_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue,
           rank() OVER (PARTITION BY c.state ORDER BY sum(l.line_total) ASC NULLS LAST) AS r
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id
    JOIN products p ON l.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
    GROUP BY c.state, k.category_id, k.category_name)
WHERE r = 1"""


def customer_lifetime_value_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each buying customer's lifetime revenue and its dense rank over all customers."""
    mk = Marketplace.read(spark, tables_dir)
    per = _customer_line_totals(mk).select("customer_id", "full_name",
                                           F.col("revenue").cast("decimal(38,2)").alias("clv"))
    ranked = global_rank(per, "clv", descending=True, kind="dense_rank", out="cx_ranking")
    return ranked.select("customer_id", "full_name", "clv", F.col("cx_ranking").cast("int"))


CUSTOMER_LIFETIME_VALUE_RANK_SQL = V + """
SELECT c.customer_id, c.full_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS clv,
       CAST(dense_rank() OVER (ORDER BY sum(l.line_total) DESC NULLS LAST) AS INTEGER) AS cx_ranking
FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name"""


def low_stock_alerts(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    """Stock rows strictly below ``threshold`` with product name, warehouse and restock date."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.inventory.where(F.col("stock") < threshold) \
        .join(mk.products.select("product_id", "product_name"), "product_id") \
        .select("inventory_id", "product_id", "product_name", "stock", "warehouse_id", "last_stock_date")


LOW_STOCK_ALERTS_SQL = """
SELECT i.inventory_id, i.product_id, p.product_name, i.stock, i.warehouse_id, i.last_stock_date
FROM inventory i JOIN products p ON i.product_id = p.product_id WHERE i.stock < 10"""


def shipping_delays(spark: SparkSession, tables_dir: str, days: int = 3) -> DataFrame:
    """Shipments sent more than ``days`` calendar days after the order."""
    mk = Marketplace.read(spark, tables_dir)
    delayed = mk.shippings.join(mk.orders.select("order_id", "order_date", "customer_id"), "order_id") \
        .withColumn("delay_days", F.datediff("shipping_date", "order_date")) \
        .where(F.col("delay_days") > days)
    return delayed.join(mk.named_customers().select("customer_id", "full_name"), "customer_id").select(
        "customer_id", "full_name", "order_id", "order_date", "shipping_id", "shipping_providers",
        "shipping_date", "delay_days")


SHIPPING_DELAYS_SQL = V + """
SELECT c.customer_id, c.full_name, o.order_id, o.order_date, s.shipping_id, s.shipping_providers,
       s.shipping_date, CAST(s.shipping_date - o.order_date AS INTEGER) AS delay_days
FROM cur_orders o JOIN custs c ON o.customer_id = c.customer_id JOIN shippings s ON s.order_id = o.order_id
WHERE s.shipping_date - o.order_date > 3"""


def payment_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows per status (of existing orders) and their percentage of all payment rows."""
    mk = Marketplace.read(spark, tables_dir)
    pays = mk.payments
    total = pays.agg(F.count(F.lit(1)).alias("_all"))
    per = pays.join(mk.orders.select("order_id"), "order_id", "left_semi") \
        .groupBy("payment_status").agg(F.count(F.lit(1)).alias("total_cnt"))
    return per.crossJoin(F.broadcast(total)).select(
        "payment_status", "total_cnt",
        (F.lit(100.0) * F.col("total_cnt").cast("double") / F.col("_all").cast("double")).alias("success_rate"))


PAYMENT_STATUS_SHARE_SQL = V + """
SELECT payment_status, count(*) AS total_cnt,
       100.0 * CAST(count(*) AS DOUBLE) / CAST((SELECT count(*) FROM pays) AS DOUBLE) AS success_rate
FROM pays WHERE order_id IN (SELECT order_id FROM cur_orders) GROUP BY payment_status"""


def top_seller_success_rate(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For the ``k`` sellers with most revenue: completed, cancelled and counted orders.

    The ranking uses every line whatever the status; the counts skip ``Inprogress`` and
    ``Returned`` orders. The top sellers are at most ``k`` rows and are broadcast.
    """
    mk = Marketplace.read(spark, tables_dir)
    rev = mk.lines("seller_id").groupBy("seller_id").agg(F.sum("line_total").alias("_rev")) \
        .join(mk.sellers.select("seller_id", "seller_name"), "seller_id")
    top = top_k(rev, [F.col("_rev").desc_nulls_last(), F.col("seller_id")], k).select("seller_id", "seller_name")
    s = F.col("order_status")
    counted = mk.orders.where(~s.isin("Inprogress", "Returned")).join(F.broadcast(top.select("seller_id")),
                                                                     "seller_id")
    counts = counted.groupBy("seller_id").agg(
        F.count_if(s == "Completed").alias("completed_orders"),
        F.count_if(s == "Cancelled").alias("cancelled_orders"),
        F.count(F.lit(1)).alias("total_orders"))
    out = top.join(counts, "seller_id", "left").fillna(0, ["completed_orders", "cancelled_orders", "total_orders"])
    return out.select("seller_id", "seller_name", "completed_orders", "cancelled_orders", "total_orders",
                      F.when(F.col("total_orders") > 0, F.lit(100.0) * F.col("completed_orders").cast("double")
                             / F.col("total_orders").cast("double")).alias("successful_pct"))


TOP_SELLER_SUCCESS_RATE_SQL = V + """
, top AS (SELECT s.seller_id, s.seller_name FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
          GROUP BY s.seller_id, s.seller_name ORDER BY sum(l.line_total) DESC NULLS LAST, s.seller_id LIMIT 5)
SELECT t.seller_id, t.seller_name,
       count(o.order_id) FILTER (WHERE o.order_status = 'Completed') AS completed_orders,
       count(o.order_id) FILTER (WHERE o.order_status = 'Cancelled') AS cancelled_orders,
       count(o.order_id) AS total_orders,
       CASE WHEN count(o.order_id) > 0 THEN 100.0 * CAST(count(o.order_id) FILTER (WHERE o.order_status = 'Completed')
            AS DOUBLE) / CAST(count(o.order_id) AS DOUBLE) END AS successful_pct
FROM top t LEFT JOIN cur_orders o ON o.seller_id = t.seller_id AND o.order_status NOT IN ('Inprogress', 'Returned')
GROUP BY t.seller_id, t.seller_name"""


def product_profit_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profit and margin per sold product, with a dense rank by descending margin."""
    mk = Marketplace.read(spark, tables_dir)
    # a line without quantity or price has no total and adds nothing to revenue or cost
    units = F.sum(F.when(F.col("line_total").isNotNull(), F.col("quantity"))).cast("decimal(20,0)")
    sold = mk.lines().groupBy("product_id").agg(F.sum("line_total").alias("amount"), units.alias("units"))
    per = sold.join(mk.products.select("product_id", "product_name", "cogs"), "product_id") \
        .groupBy("product_id", "product_name").agg(
            money_sum("amount").alias("revenue"),
            money_sum(F.col("amount") - F.col("cogs") * F.col("units")).alias("profit"))
    margin = F.when(F.col("revenue") != 0, F.lit(100.0) * F.col("profit").cast("double")
                    / F.col("revenue").cast("double"))
    # ranking reads its input several times: written first, the lines are summed up only once
    per = stored(per.withColumn("margin_pct", margin), "product-margins")
    ranked = global_rank(per, "margin_pct", descending=True, kind="dense_rank", out="margin_rank")
    return ranked.select("product_id", "product_name", "revenue", "profit", "margin_pct",
                         F.col("margin_rank").cast("int"))


PRODUCT_PROFIT_MARGIN_SQL = V + """
SELECT *, CAST(dense_rank() OVER (ORDER BY margin_pct DESC NULLS LAST) AS INTEGER) AS margin_rank FROM (
    SELECT p.product_id, p.product_name, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(l.line_total - CAST(p.cogs * l.quantity AS DECIMAL(23,2))) AS DECIMAL(38,2)) AS profit,
           CASE WHEN sum(l.line_total) <> 0 THEN
               100.0 * CAST(CAST(sum(l.line_total - CAST(p.cogs * l.quantity AS DECIMAL(23,2))) AS DECIMAL(38,2))
               AS DOUBLE) / CAST(CAST(sum(l.line_total) AS DECIMAL(38,2)) AS DOUBLE) END AS margin_pct
    FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_id, p.product_name)"""


def product_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sold product: lines, lines of returned orders, and their ratio."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.lines("order_status").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sold"),
        F.count_if(F.col("order_status") == "Returned").alias("total_returned"))
    return per.join(mk.products.select("product_id", "product_name"), "product_id").select(
        "product_id", "product_name", "total_sold", "total_returned",
        (F.col("total_returned").cast("double") / F.col("total_sold").cast("double")).alias("return_rate")) \
        .orderBy(F.col("return_rate").desc())


PRODUCT_RETURN_RATE_SQL = V + """
SELECT p.product_id, p.product_name, count(*) AS total_sold,
       count(*) FILTER (WHERE l.order_status = 'Returned') AS total_returned,
       CAST(count(*) FILTER (WHERE l.order_status = 'Returned') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS return_rate
FROM lines l JOIN products p ON l.product_id = p.product_id GROUP BY p.product_id, p.product_name"""


def paid_orders_in_transit(spark: SparkSession, tables_dir: str, delivery: str = "Shipped") -> DataFrame:
    """Orders with a successful payment whose shipment is still in the ``delivery`` status."""
    mk = Marketplace.read(spark, tables_dir)
    pays = mk.payments.where(F.col("payment_status") == "Payment Successed") \
        .select("order_id", "payment_id", "payment_date")
    ships = mk.shippings.where(F.col("delivery_status") == delivery).select("order_id", "shipping_id")
    o = mk.orders.select("order_id", "order_date", "customer_id") \
        .join(ships, "order_id").join(pays, "order_id")
    return o.join(mk.named_customers().select("customer_id", "full_name", "state"), "customer_id").select(
        "customer_id", "full_name", "state", "order_id", "order_date", "payment_id", "payment_date", "shipping_id")


PAID_ORDERS_IN_TRANSIT_SQL = V + """
SELECT c.customer_id, c.full_name, c.state, o.order_id, o.order_date, p.payment_id, p.payment_date, s.shipping_id
FROM cur_orders o JOIN custs c ON o.customer_id = c.customer_id
JOIN pays p ON p.order_id = o.order_id JOIN shippings s ON s.order_id = o.order_id
WHERE p.payment_status = 'Payment Successed' AND s.delivery_status = 'Shipped'"""


def inactive_sellers(spark: SparkSession, tables_dir: str, as_of=AS_OF, months: int = 6) -> DataFrame:
    """For sellers without an order since ``as_of`` minus ``months``: each order's date and largest line."""
    mk = Marketplace.read(spark, tables_dir)
    cutoff = F.add_months(F.lit(_as_date(as_of)), -months)
    active = mk.orders.where(F.col("order_date") >= cutoff).select("seller_id")
    inactive = mk.sellers.join(active, "seller_id", "left_anti").select("seller_id", "seller_name")
    per_order = mk.lines("seller_id", "order_date").join(inactive.select("seller_id"), "seller_id", "left_semi") \
        .groupBy("order_id", "seller_id", "order_date").agg(F.max("line_total").alias("max_line_total"))
    return per_order.join(inactive, "seller_id").select(
        "seller_id", "seller_name", "order_id", F.col("order_date").alias("last_sale_date"), "max_line_total")


INACTIVE_SELLERS_SQL = V + """
SELECT s.seller_id, s.seller_name, l.order_id, l.order_date AS last_sale_date, max(l.line_total) AS max_line_total
FROM lines l JOIN sellers s ON l.seller_id = s.seller_id
WHERE s.seller_id NOT IN (SELECT seller_id FROM cur_orders WHERE order_date >= DATE '2024-01-31')
GROUP BY s.seller_id, s.seller_name, l.order_id, l.order_date"""


def customer_return_segments(spark: SparkSession, tables_dir: str, returns: int = 5) -> DataFrame:
    """Orders and returned orders per customer; more than ``returns`` returns marks a returning customer."""
    mk = Marketplace.read(spark, tables_dir)
    per = mk.orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_status") == "Returned").alias("total_returned"))
    return mk.customers.join(per, "customer_id").select(
        "customer_id", "f_name", "l_name", "total_orders", "total_returned",
        F.when(F.col("total_returned") > returns, "Returning customers").otherwise("New").alias("segment"))


CUSTOMER_RETURN_SEGMENTS_SQL = V + """
SELECT c.customer_id, c.f_name, c.l_name, count(*) AS total_orders,
       count(*) FILTER (WHERE o.order_status = 'Returned') AS total_returned,
       CASE WHEN count(*) FILTER (WHERE o.order_status = 'Returned') > 5 THEN 'Returning customers' ELSE 'New' END
           AS segment
FROM custs c JOIN cur_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.f_name, c.l_name"""


def cross_sell(spark: SparkSession, tables_dir: str, a: str = "red plate", b: str = "small widget") -> DataFrame:
    """For buyers of product A who never bought B: their other lines in A's categories.

    A product is "named a" when its name contains ``a`` ignoring case.
    """
    mk = Marketplace.read(spark, tables_dir)
    name = F.lower(F.col("product_name"))
    prods = mk.products.select("product_id", "product_name", "category_id",
                               name.contains(F.lower(F.lit(a))).alias("_is_a"),
                               name.contains(F.lower(F.lit(b))).alias("_is_b"))
    lines = mk.lines("customer_id").select("order_item_id", "customer_id", "product_id") \
        .join(prods, "product_id")
    flags = lines.groupBy("customer_id").agg(F.max(F.col("_is_a").cast("int")).alias("_a"),
                                             F.max(F.col("_is_b").cast("int")).alias("_b"))
    buyers = flags.where((F.col("_a") == 1) & (F.col("_b") == 0)).select("customer_id")
    a_cats = prods.where(F.col("_is_a") & F.col("category_id").isNotNull()).select("category_id").distinct()
    picked = lines.where(~F.col("_is_a")).join(a_cats, "category_id", "left_semi") \
        .join(buyers, "customer_id", "left_semi")
    return picked.join(mk.named_customers().select("customer_id", "full_name"), "customer_id") \
        .select("customer_id", "full_name", "order_item_id", "product_name")


CROSS_SELL_SQL = V + """
, pl AS (SELECT l.customer_id, l.order_item_id, p.product_name, p.category_id,
                contains(lower(p.product_name), 'red plate') AS is_a,
                contains(lower(p.product_name), 'small widget') AS is_b
         FROM lines l JOIN products p ON l.product_id = p.product_id)
SELECT c.customer_id, c.full_name, pl.order_item_id, pl.product_name
FROM pl JOIN custs c ON pl.customer_id = c.customer_id
WHERE NOT pl.is_a
  AND pl.category_id IN (SELECT category_id FROM products
                         WHERE contains(lower(product_name), 'red plate') AND category_id IS NOT NULL)
  AND pl.customer_id IN (SELECT customer_id FROM pl GROUP BY customer_id
                         HAVING bool_or(is_a) AND NOT bool_or(is_b))"""


def customers_by_state_rank(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per state, customer names with the fewest order lines, dense-ranked up to ``k``."""
    mk = Marketplace.read(spark, tables_dir)
    per_customer = _customer_line_totals(mk)
    per = per_customer.groupBy("state", "full_name").agg(
        F.sum("n_lines").cast("bigint").alias("total_orders"), money_sum("revenue").alias("total_sale"))
    w = Window.partitionBy("state").orderBy("total_orders")
    return per.withColumn("name_rank", F.dense_rank().over(w).cast("int")).where(F.col("name_rank") <= k)


CUSTOMERS_BY_STATE_RANK_SQL = V + """
SELECT * FROM (
    SELECT c.state, c.full_name, count(*) AS total_orders, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_sale,
           CAST(dense_rank() OVER (PARTITION BY c.state ORDER BY count(*)) AS INTEGER) AS name_rank
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.state, c.full_name)
WHERE name_rank <= 5"""


def shipping_provider_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: lines handled, their revenue and the line-weighted mean days to return date.

    Lines are pre-aggregated per order before meeting the shipments, so the join carries
    one row per order instead of one per line.
    """
    mk = Marketplace.read(spark, tables_dir)
    per_order = mk.lines().groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"),
                                                   F.sum("line_total").alias("_rev"))
    ships = mk.shippings.select("order_id", "shipping_providers",
                                F.datediff(parse_text_date("return_date"), F.col("shipping_date")).alias("_d"))
    j = per_order.join(ships, "order_id")
    return j.groupBy("shipping_providers").agg(
        F.sum("_n").cast("bigint").alias("total_lines"),
        money_sum("_rev").alias("revenue"),
        F.coalesce(F.sum(F.col("_d") * F.col("_n")).cast("double")
                   / F.sum(F.when(F.col("_d").isNotNull(), F.col("_n"))).cast("double"),
                   F.lit(0.0)).alias("avg_delivery_days"))


SHIPPING_PROVIDER_REVENUE_SQL = V + """
SELECT s.shipping_providers, count(*) AS total_lines, CAST(sum(l.line_total) AS DECIMAL(38,2)) AS revenue,
       coalesce(CAST(sum(d) AS DOUBLE) / CAST(count(d) AS DOUBLE), 0.0) AS avg_delivery_days
FROM lines l JOIN (SELECT *, CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) - shipping_date AS d
                   FROM shippings) s ON s.order_id = l.order_id
GROUP BY s.shipping_providers"""


def revenue_decline(spark: SparkSession, tables_dir: str, prev: int = 2023, curr: int = 2024,
                    k: int = 10) -> DataFrame:
    """Products whose revenue fell from ``prev`` to ``curr``, keeping the ``k`` mildest falls.

    Both years come from one scan with conditional sums; the two-year date range reaches
    the Parquet scan. The percentage is rounded half away from zero in exact integer
    arithmetic on cents, then shown as a double.
    """
    mk = Marketplace.read(spark, tables_dir)
    lo, hi = dt.date(prev, 1, 1), dt.date(curr + 1, 1, 1)
    y = F.year("order_date")
    lines = mk.lines("order_date").where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))
    per = lines.groupBy("product_id").agg(
        money_sum(F.when(y == prev, F.col("line_total"))).alias("rev_prev"),
        money_sum(F.when(y == curr, F.col("line_total"))).alias("rev_curr"),
        F.count_if(y == prev).alias("_np"), F.count_if(y == curr).alias("_nc"))
    per = per.where((F.col("_np") > 0) & (F.col("_nc") > 0) & (F.col("rev_curr") < F.col("rev_prev")))
    cents_p = (F.col("rev_prev") * 100).cast("decimal(38,0)")
    cents_drop = ((F.col("rev_prev") - F.col("rev_curr")) * 100).cast("decimal(38,0)")
    num = cents_drop * 10000
    # round(100 * drop / prev, 2) half away from zero, for a positive drop: floor((2n + d) / 2d)
    rounded = F.call_function("div", num * 2 + cents_p, cents_p * 2)
    per = per.select("product_id", "rev_prev", "rev_curr",
                     (F.col("rev_prev") - F.col("rev_curr")).cast("decimal(38,2)").alias("rev_drop"),
                     (-rounded.cast("double") / F.lit(100.0)).alias("pct_change"))
    return per.orderBy(F.col("pct_change").desc(), F.col("product_id")).limit(k)


REVENUE_DECLINE_SQL = V + """
, per AS (SELECT product_id,
                 CAST(sum(line_total) FILTER (WHERE year(order_date) = 2023) AS DECIMAL(38,2)) AS rev_prev,
                 CAST(sum(line_total) FILTER (WHERE year(order_date) = 2024) AS DECIMAL(38,2)) AS rev_curr,
                 count(*) FILTER (WHERE year(order_date) = 2023) AS np,
                 count(*) FILTER (WHERE year(order_date) = 2024) AS nc
          FROM lines GROUP BY product_id)
SELECT product_id, rev_prev, rev_curr, CAST(rev_prev - rev_curr AS DECIMAL(38,2)) AS rev_drop,
       -CAST((2 * CAST((rev_prev - rev_curr) * 100 AS HUGEINT) * 10000 + CAST(rev_prev * 100 AS HUGEINT))
             // (2 * CAST(rev_prev * 100 AS HUGEINT)) AS DOUBLE) / 100.0 AS pct_change
FROM per WHERE np > 0 AND nc > 0 AND rev_curr < rev_prev
ORDER BY pct_change DESC, product_id LIMIT 10"""
