"""Marketplace figures over time and across categories: the dashboard table, order audit,
category comparison, yearly product movement, baskets, customer retention and delivery times.

Jobs that write a table take ``out_dir``; a rerun there replaces the table's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import Marketplace, line_total
from ..streaming.sources import VersionedTable
from .marketplace_queries import parse_text_date


def _month(col: str):
    return F.trunc(col, "month")


def _or_zero(col):
    return F.coalesce(col, F.lit(0)).cast("decimal(38,2)")


def _write(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    return VersionedTable(spark, out_dir or scratch_dir(spark, name), df.schema).replace(df)


def kpi_dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue, profit, orders, buyers and returns per customer state, written for the dashboard.

    Every month of the order history has a row for every state. Lines are summed per order before
    they meet the orders, and buyers are counted from one row per month, state and customer.
    """
    mk = Marketplace.read(spark, tables_dir)
    profit = (F.col("quantity").cast("decimal(10,0)") * (F.col("price_per_unit") - F.col("cogs"))).cast("decimal(23,2)")
    money = mk.order_items.join(mk.products.select("product_id", "cogs"), "product_id", "left") \
        .groupBy("order_id").agg(F.sum(line_total()).alias("revenue"), F.sum(profit).alias("profit"))
    found = mk.orders.join(mk.customers.select("customer_id", "state"), "customer_id", "left").join(money, "order_id", "left") \
        .groupBy(_month("order_date").alias("month_start"), "state", "customer_id") \
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_status") == "Returned").alias("returned"),
             F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")) \
        .groupBy("month_start", "state") \
        .agg(F.sum("n").alias("n_orders"), F.sum("returned").alias("n_returned"), F.count("customer_id").alias("n_buyers"),
             _or_zero(F.sum("revenue")).alias("revenue"), _or_zero(F.sum("profit")).alias("profit"))
    # an array of a state's months stays as short as the calendar
    row = F.struct("n_orders", "n_returned", "n_buyers", "revenue", "profit")
    by_state = found.groupBy("state").agg(F.map_from_entries(F.collect_list(F.struct("month_start", row))).alias("months"))
    span = found.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    whole = by_state.crossJoin(F.broadcast(span)) \
        .withColumn("month_start", F.explode(F.expr("sequence(first, last, interval 1 month)"))) \
        .withColumn("m", F.try_element_at("months", "month_start"))
    count = {c: F.coalesce(f"m.{c}", F.lit(0).cast("bigint")).alias(c) for c in ("n_orders", "n_returned", "n_buyers")}
    filled = whole.select("month_start", "state", *count.values(), _or_zero(F.col("m.revenue")).alias("revenue"),
                          _or_zero(F.col("m.profit")).alias("profit"))
    before = F.lag("revenue").over(Window.partitionBy("state").orderBy("month_start")).cast("double")
    return _write(spark, filled.select(
        "*", F.when(F.col("n_orders") > 0, F.col("n_returned") / F.col("n_orders")).alias("return_rate"),
        F.when(before != 0, 100 * (F.col("revenue").cast("double") - before) / before).alias("revenue_change_pct")),
        out_dir, "kpi-dashboard")


KPI_DASHBOARD_REFRESH_SQL = V + """, money AS (
    SELECT order_id, sum(CAST(quantity * price_per_unit AS DECIMAL(23,2))) AS revenue,
           sum(CAST(quantity * (price_per_unit - cogs) AS DECIMAL(23,2))) AS profit
    FROM items LEFT JOIN products USING (product_id) GROUP BY order_id
), o AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, c.state, o.*, m.revenue, m.profit
    FROM cur_orders o LEFT JOIN custs c ON c.customer_id = o.customer_id LEFT JOIN money m ON m.order_id = o.order_id
), months AS (
    SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM o
), filled AS (
    SELECT g.month_start, g.state, count(o.order_id) AS n_orders,
           count(*) FILTER (o.order_status = 'Returned') AS n_returned, count(DISTINCT o.customer_id) AS n_buyers,
           CAST(coalesce(sum(o.revenue), 0) AS DECIMAL(38,2)) AS revenue,
           CAST(coalesce(sum(o.profit), 0) AS DECIMAL(38,2)) AS profit
    FROM (SELECT * FROM months, (SELECT DISTINCT state FROM o)) g
    LEFT JOIN o ON o.month_start = g.month_start AND o.state IS NOT DISTINCT FROM g.state GROUP BY ALL
)
SELECT * EXCLUDE (before), CASE WHEN n_orders > 0 THEN n_returned / n_orders END AS return_rate,
       100 * (CAST(revenue AS DOUBLE) - before) / nullif(before, 0) AS revenue_change_pct
FROM (SELECT *, CAST(lag(revenue) OVER (PARTITION BY state ORDER BY month_start) AS DOUBLE) AS before FROM filled)"""


def order_fulfilment_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders whose lines, payments or shipments do not fit, one row per issue, with the order's value."""
    mk = Marketplace.read(spark, tables_dir)
    lines = mk.order_items.groupBy("order_id").agg(F.sum(line_total()).alias("value"), F.lit(True).alias("has_lines"))
    paid = mk.payments.groupBy("order_id").agg(
        F.max(F.col("payment_status") == "Payment Successed").alias("paid"), F.min("payment_date").alias("first_payment"))
    sent = mk.shippings.groupBy("order_id").agg(F.count(F.lit(1)).alias("shipments"), F.min("shipping_date").alias("first_shipping"))
    settled = F.col("order_status").isin("Completed", "Delivered")
    issues = {
        "no_lines": F.col("has_lines").isNull(),
        "unpaid": settled & ~F.coalesce("paid", F.lit(False)),
        "unshipped": settled & F.col("shipments").isNull(),
        "paid_early": F.col("first_payment") < F.col("order_date"),
        "shipped_early": F.col("first_shipping") < F.col("order_date"),
        "shipped_twice": F.col("shipments") > 1,
    }
    found = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in issues.items()]))
    return _write(spark, mk.orders.join(lines, "order_id", "left").join(paid, "order_id", "left").join(sent, "order_id", "left")
                  .select("order_id", F.explode(found).alias("issue"), "order_status", _or_zero(F.col("value")).alias("order_value")),
                  out_dir, "fulfilment-audit")


ORDER_FULFILMENT_AUDIT_SQL = V + """, o AS (
    SELECT order_id, order_date, order_status, order_status IN ('Completed', 'Delivered') AS settled FROM cur_orders
), found AS (
    SELECT order_id, 'no_lines' AS issue FROM o WHERE order_id NOT IN (SELECT order_id FROM items)
    UNION ALL SELECT order_id, 'unpaid' FROM o
    WHERE settled AND order_id NOT IN (SELECT order_id FROM pays WHERE payment_status = 'Payment Successed')
    UNION ALL SELECT order_id, 'unshipped' FROM o WHERE settled AND order_id NOT IN (SELECT order_id FROM shippings)
    UNION ALL SELECT DISTINCT order_id, 'paid_early' FROM o JOIN pays USING (order_id) WHERE payment_date < order_date
    UNION ALL SELECT DISTINCT order_id, 'shipped_early' FROM o JOIN shippings USING (order_id) WHERE shipping_date < order_date
    UNION ALL SELECT order_id, 'shipped_twice' FROM o JOIN shippings USING (order_id) GROUP BY order_id HAVING count(*) > 1
)
SELECT order_id, issue, order_status, CAST(coalesce(value, 0) AS DECIMAL(38,2)) AS order_value
FROM found JOIN o USING (order_id) LEFT JOIN (
    SELECT order_id, sum(CAST(quantity * price_per_unit AS DECIMAL(23,2))) AS value FROM items GROUP BY order_id) USING (order_id)"""


def category_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, orders, units and revenue of every category, ranked by revenue.

    Lines are summed per product before the join, so a best-selling product is one row there.
    """
    mk = Marketplace.read(spark, tables_dir)
    products = mk.products.select("product_id", "category_id")
    sold = mk.order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue"), F.lit(1).alias("sold"))
    sums = products.join(sold, "product_id", "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n_products"), F.count("sold").alias("n_products_sold"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    orders = mk.order_items.select("product_id", "order_id").join(products, "product_id") \
        .select("category_id", "order_id").distinct().groupBy("category_id").agg(F.count("order_id").alias("n_orders"))
    number = {c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_products", "n_products_sold", "n_orders", "units")}
    # this window has no partition: it ranks one row per category
    return mk.categories.join(sums, "category_id", "left").join(orders, "category_id", "left") \
        .select("category_id", "category_name", *number.values(), _or_zero(F.col("revenue")).alias("revenue")) \
        .withColumn("revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue"))))


CATEGORY_SCORECARD_SQL = V + """
SELECT c.category_id, c.category_name, count(DISTINCT p.product_id) AS n_products,
       count(DISTINCT i.product_id) AS n_products_sold, count(DISTINCT i.order_id) AS n_orders,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(i.quantity * i.price_per_unit AS DECIMAL(23,2))), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(rank() OVER (ORDER BY coalesce(sum(i.quantity * i.price_per_unit), 0) DESC) AS INTEGER) AS revenue_rank
FROM categories c LEFT JOIN products p USING (category_id) LEFT JOIN items i USING (product_id) GROUP BY ALL"""


def product_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's revenue in a year and the year before, its movement, and the steepest falls' rank.

    Ranks come from the number of products per rounded change, of which a year has few.
    """
    mk = Marketplace.read(spark, tables_dir)
    yearly = mk.lines("order_date").groupBy("product_id", F.year("order_date").alias("year")) \
        .agg(F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    span = mk.orders.agg(F.year(F.min("order_date")).alias("first"), F.year(F.max("order_date")).alias("last"))
    sides = F.explode(F.array(F.struct(F.col("year"), F.col("revenue").alias("curr"), F.lit(None).cast("decimal(22,2)").alias("prev")),
                              F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("decimal(22,2)").alias("curr"),
                                       F.col("revenue").alias("prev"))))
    prev, curr = F.coalesce("prev", F.lit(0).cast("decimal(22,2)")), F.coalesce("curr", F.lit(0).cast("decimal(22,2)"))
    movement = F.when(F.col("prev").isNull(), "new").when(F.col("curr").isNull(), "lost") \
        .when(curr < prev, "fell").when(curr > prev, "rose").otherwise("same")
    change = F.when(prev > 0, F.round(100 * (curr - prev) / F.nullif(prev, F.lit(0)), 2)).cast("decimal(38,2)")
    moved = yearly.select("product_id", sides.alias("s")).select("product_id", "s.*") \
        .groupBy("product_id", "year").agg(F.max("prev").alias("prev"), F.max("curr").alias("curr")) \
        .join(F.broadcast(span), F.col("year").between(F.col("first") + 1, F.col("last"))) \
        .select("product_id", "year", prev.cast("decimal(38,2)").alias("rev_prev"), curr.cast("decimal(38,2)").alias("rev_curr"),
                movement.alias("movement"), change.alias("pct_change"))
    lower = Window.partitionBy("year").orderBy("pct_change").rowsBetween(Window.unboundedPreceding, -1)
    ranks = moved.where("movement = 'fell' AND pct_change IS NOT NULL").groupBy("year", "movement", "pct_change") \
        .agg(F.count(F.lit(1)).alias("n")) \
        .select("year", "movement", "pct_change", (F.coalesce(F.sum("n").over(lower), F.lit(0)) + 1).cast("int").alias("fall_rank"))
    return moved.join(ranks, ["year", "movement", "pct_change"], "left") \
        .select("product_id", "year", "rev_prev", "rev_curr", "movement", "pct_change", "fall_rank")


PRODUCT_YEAR_OVER_YEAR_SQL = V + """, y AS (
    SELECT product_id, CAST(year(order_date) AS INTEGER) AS year, coalesce(sum(line_total), 0) AS r FROM lines GROUP BY ALL
), moved AS (
    SELECT coalesce(c.product_id, p.product_id) AS product_id, CAST(coalesce(c.year, p.year + 1) AS INTEGER) AS year,
           CAST(coalesce(p.r, 0) AS DECIMAL(38,2)) AS rev_prev, CAST(coalesce(c.r, 0) AS DECIMAL(38,2)) AS rev_curr,
           CASE WHEN p.r IS NULL THEN 'new' WHEN c.r IS NULL THEN 'lost' WHEN c.r < p.r THEN 'fell'
                WHEN c.r > p.r THEN 'rose' ELSE 'same' END AS movement
    FROM y c FULL JOIN y p ON c.product_id = p.product_id AND c.year = p.year + 1
), cents AS (
    SELECT *, CAST(rev_prev * 100 AS HUGEINT) AS p, CAST((rev_curr - rev_prev) * 100 AS HUGEINT) AS d FROM moved
    WHERE year > (SELECT min(year(order_date)) FROM cur_orders) AND year <= (SELECT max(year(order_date)) FROM cur_orders)
), changed AS (
    SELECT product_id, year, rev_prev, rev_curr, movement,
           CASE WHEN p > 0 THEN CAST(sign(d) * ((20000 * abs(d) + p) // (2 * p)) AS DECIMAL(36,0)) * 0.01 END AS pct FROM cents
)
SELECT product_id, year, rev_prev, rev_curr, movement, CAST(pct AS DECIMAL(38,2)) AS pct_change,
       CASE WHEN movement = 'fell' AND pct IS NOT NULL THEN CAST(rank() OVER (
           PARTITION BY year, movement = 'fell' AND pct IS NOT NULL ORDER BY pct) AS INTEGER) END AS fall_rank
FROM changed"""


def category_basket_lift(spark: SparkSession, tables_dir: str, min_support: float = 0.001) -> DataFrame:
    """How much more often two categories share an order than chance would have it.

    Orders are first counted per combination of categories; all other counts follow from those.
    """
    mk = Marketplace.read(spark, tables_dir)
    known = mk.products.join(mk.categories.select("category_id"), "category_id").select("product_id", "category_id")
    baskets = mk.raw("order_items").select("order_id", "product_id").join(known, "product_id") \
        .groupBy("order_id").agg(F.array_sort(F.collect_set("category_id")).alias("held")) \
        .groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    pairs = baskets.select("n", "held", F.explode("held").alias("category_a")) \
        .select("n", "category_a", F.explode(F.filter("held", lambda c: c >= F.col("category_a"))).alias("category_b")) \
        .groupBy("category_a", "category_b").agg(F.sum("n").alias("n_both"))
    own = pairs.where("category_a = category_b")
    n = baskets.agg(F.sum("n").alias("n"))
    both = F.col("n_both")
    return pairs.where("category_a < category_b") \
        .join(own.select("category_a", F.col("n_both").alias("n_a")), "category_a") \
        .join(own.select("category_b", F.col("n_both").alias("n_b")), "category_b") \
        .crossJoin(F.broadcast(n)).where(both / F.col("n") >= min_support) \
        .select("category_a", "category_b", "n_both", (both / F.col("n")).alias("support"), (both / F.col("n_a")).alias("confidence_ab"),
                (both / F.col("n_b")).alias("confidence_ba"),
                (both.cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


CATEGORY_BASKET_LIFT_SQL = """
WITH b AS (
    SELECT DISTINCT order_id, category_id FROM order_items JOIN products USING (product_id) JOIN categories USING (category_id)
), own AS (SELECT category_id, count(*) AS n FROM b GROUP BY ALL), t AS (SELECT count(DISTINCT order_id) AS n FROM b)
SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS n_both, count(*) / t.n AS support,
       count(*) / a.n AS confidence_ab, count(*) / c.n AS confidence_ba,
       CAST(count(*) AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.category_id < y.category_id
JOIN own a ON a.category_id = x.category_id JOIN own c ON c.category_id = y.category_id, t
GROUP BY x.category_id, y.category_id, t.n, a.n, c.n HAVING count(*) / t.n >= 0.001"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the customers who first ordered in one month that ordered again in each later month."""
    mk = Marketplace.read(spark, tables_dir)
    active = mk.orders.where("customer_id IS NOT NULL").groupBy("customer_id") \
        .agg(F.collect_set(_month("order_date")).alias("months")) \
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("order_month")) \
        .groupBy("cohort_month", "order_month").agg(F.count(F.lit(1)).alias("n_active"))
    last = active.agg(F.max("order_month").alias("last"))
    cohorts = active.where("cohort_month = order_month").select("cohort_month", F.col("n_active").alias("cohort_size")) \
        .join(F.broadcast(last), F.col("cohort_month") < F.col("last")) \
        .select("cohort_month", "cohort_size",
                F.explode(F.expr("sequence(add_months(cohort_month, 1), last, interval 1 month)")).alias("order_month"))
    n_active = F.coalesce("n_active", F.lit(0).cast("bigint"))
    return cohorts.join(active, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = V + """, a AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM cur_orders WHERE customer_id IS NOT NULL
), f AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY customer_id
), months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS order_month FROM a)
SELECT c.cohort_month, order_month, cohort_size, count(a.customer_id) AS n_active, count(a.customer_id) / cohort_size AS retention
FROM (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY ALL) c JOIN months ON order_month > c.cohort_month
LEFT JOIN (a JOIN f ON a.customer_id = f.customer_id) ON f.cohort_month = c.cohort_month AND a.m = order_month
GROUP BY c.cohort_month, order_month, cohort_size"""


def shipping_delay_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of days from order to delivery, per provider and order month.

    The exact percentiles keep a count per number of days, so their state stays small.
    """
    mk = Marketplace.read(spark, tables_dir)
    arrived = mk.shippings.where("delivery_status = 'Delivered'") \
        .select("order_id", "shipping_providers", parse_text_date("return_date").alias("arrived")).where("arrived IS NOT NULL")
    days = F.datediff("arrived", "order_date")
    return arrived.join(mk.orders.select("order_id", "order_date"), "order_id") \
        .groupBy("shipping_providers", _month("order_date").alias("month_start")) \
        .agg(F.count(F.lit(1)).alias("n_deliveries"), F.percentile(days, F.array(F.lit(0.5), F.lit(0.9))).alias("p")) \
        .select("shipping_providers", "month_start", "n_deliveries", F.col("p")[0].alias("median_days"), F.col("p")[1].alias("p90_days"))


SHIPPING_DELAY_BY_PROVIDER_SQL = V + """, d AS (
    SELECT shipping_providers, order_date, TRY_CAST(return_date AS DATE) - order_date AS days FROM shippings JOIN cur_orders USING (order_id)
    WHERE delivery_status = 'Delivered' AND regexp_full_match(return_date, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(return_date AS DATE) IS NOT NULL
)
SELECT shipping_providers, CAST(date_trunc('month', order_date) AS DATE) AS month_start, count(*) AS n_deliveries,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days, CAST(quantile_cont(days, 0.9) AS DOUBLE) AS p90_days
FROM d GROUP BY ALL"""
