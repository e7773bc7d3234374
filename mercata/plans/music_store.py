"""Music-store reports, run on a stand-in built from the marketplace tables.

The music store's tables are mapped onto the marketplace: sellers are employees, orders
at their latest version are invoices (billed to the customer's state as country), order
lines are invoice lines, products are tracks, a track's genre is its category name,
``album_id = product_id div 4`` and ``artist_id = album_id div 5``. The mapping is plain
column arithmetic, so every report is still a Spark job over the whole tables.

Per-group winners use ``row_number() ... = 1``; Spark plans that as a partial
``WindowGroupLimit`` on the map side, so a country holding many customers sends only its
local winners through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.topk import top_k
from ..sources.tables import CURRENT_VIEWS_SQL as V
from ..sources.tables import Marketplace, money_sum


def _artist_id(product_id: str = "product_id"):
    return F.floor(F.floor(F.col(product_id) / 4) / 5).cast("bigint")


def _invoice_totals(mk: Marketplace) -> DataFrame:
    """One row per invoice (order with lines): ``order_id, customer_id, total``."""
    return mk.lines("customer_id").groupBy("order_id", "customer_id").agg(money_sum("line_total").alias("total"))


def _first_per_group(df: DataFrame, group: str, order: list) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def music_senior_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The employee with the greatest level text (ties to the lower id)."""
    emp = Marketplace.read(spark, tables_dir).sellers.select(
        F.col("seller_id").alias("employee_id"), F.col("seller_name").alias("name"),
        F.concat(F.lit("L"), (F.col("seller_id") % 7).cast("string")).alias("levels"))
    return top_k(emp, [F.col("levels").desc(), F.col("employee_id")], 1).drop("position")


MUSIC_SENIOR_EMPLOYEE_SQL = """
SELECT seller_id AS employee_id, seller_name AS name, 'L' || CAST(seller_id % 7 AS VARCHAR) AS levels
FROM sellers ORDER BY levels DESC, employee_id LIMIT 1"""


def music_invoices_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice count per billing country (customer state; NULL is a country), highest first."""
    mk = Marketplace.read(spark, tables_dir)
    return mk.orders.select("customer_id").join(mk.customers.select("customer_id", "state"), "customer_id") \
        .groupBy(F.col("state").alias("billing_country")).agg(F.count(F.lit(1)).alias("invoice_count")) \
        .orderBy(F.col("invoice_count").desc())


MUSIC_INVOICES_BY_COUNTRY_SQL = V + """
SELECT c.state AS billing_country, count(*) AS invoice_count
FROM cur_orders o JOIN custs c ON o.customer_id = c.customer_id GROUP BY c.state"""


def music_top_invoice_totals(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest invoice totals in numeric order, repeats kept."""
    mk = Marketplace.read(spark, tables_dir)
    inv = _invoice_totals(mk).withColumnRenamed("order_id", "invoice_id")
    return top_k(inv, [F.col("total").desc_nulls_last(), F.col("invoice_id")], k) \
        .select("position", "invoice_id", "total")


MUSIC_TOP_INVOICE_TOTALS_SQL = V + """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, invoice_id) AS INTEGER) AS position, invoice_id, total
FROM (SELECT order_id AS invoice_id, CAST(sum(line_total) AS DECIMAL(38,2)) AS total FROM lines GROUP BY order_id)
ORDER BY total DESC NULLS LAST, invoice_id LIMIT 3"""


def music_city_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of invoice totals per billing city (state, a space, customer_id mod 4), highest first."""
    mk = Marketplace.read(spark, tables_dir)
    city = F.concat(F.col("state"), F.lit(" "), (F.col("customer_id") % 4).cast("string"))
    return _invoice_totals(mk).join(mk.customers.select("customer_id", "state"), "customer_id") \
        .groupBy(city.alias("billing_city")).agg(money_sum("total").alias("invoice_total")) \
        .orderBy(F.col("invoice_total").desc_nulls_last())


MUSIC_CITY_REVENUE_SQL = V + """
SELECT c.state || ' ' || CAST(c.customer_id % 4 AS VARCHAR) AS billing_city,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS invoice_total
FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY 1"""


def _customer_spend(mk: Marketplace) -> DataFrame:
    spend = mk.lines("customer_id").groupBy("customer_id").agg(money_sum("line_total").alias("spend"))
    return spend.join(mk.customers.select("customer_id", "f_name", "l_name", "state"), "customer_id")


def music_best_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single customer with the highest spend (ties to the lower id)."""
    mk = Marketplace.read(spark, tables_dir)
    best = top_k(_customer_spend(mk), [F.col("spend").desc_nulls_last(), F.col("customer_id")], 1)
    return best.select("customer_id", F.col("f_name").alias("first_name"), F.col("l_name").alias("last_name"),
                       F.col("spend").alias("total_spend"))


MUSIC_BEST_CUSTOMER_SQL = V + """
SELECT c.customer_id, c.f_name AS first_name, c.l_name AS last_name,
       CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spend
FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.customer_id, c.f_name, c.l_name
ORDER BY total_spend DESC NULLS LAST, c.customer_id LIMIT 1"""


def music_genre_listeners(spark: SparkSession, tables_dir: str, genre: str = "music") -> DataFrame:
    """Customers who bought tracks of one genre, once per purchased line, ordered by customer."""
    mk = Marketplace.read(spark, tables_dir)
    cats = mk.categories.where(F.lower("category_name") == F.lower(F.lit(genre))).select("category_id")
    tracks = mk.products.join(cats, "category_id", "left_semi").select("product_id")
    return mk.lines("customer_id").join(tracks, "product_id", "left_semi") \
        .join(mk.customers.select("customer_id", "f_name", "l_name"), "customer_id") \
        .select("customer_id", F.col("f_name").alias("first_name"), F.col("l_name").alias("last_name")) \
        .orderBy("customer_id")


MUSIC_GENRE_LISTENERS_SQL = V + """
SELECT c.customer_id, c.f_name AS first_name, c.l_name AS last_name
FROM lines l JOIN custs c ON l.customer_id = c.customer_id JOIN products p ON l.product_id = p.product_id
JOIN categories k ON p.category_id = k.category_id WHERE lower(k.category_name) = lower('music')"""


def music_top_genre_artists(spark: SparkSession, tables_dir: str, genre: str = "electronics",
                            k: int = 10) -> DataFrame:
    """The ``k`` artists with the most tracks in one genre."""
    mk = Marketplace.read(spark, tables_dir)
    cats = mk.categories.where(F.lower("category_name") == F.lower(F.lit(genre))).select("category_id")
    per = mk.products.join(cats, "category_id", "left_semi") \
        .groupBy(_artist_id().alias("artist_id")).agg(F.count(F.lit(1)).alias("track_count"))
    return top_k(per, [F.col("track_count").desc(), F.col("artist_id")], k) \
        .select("position", "artist_id", "track_count")


MUSIC_TOP_GENRE_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY track_count DESC, artist_id) AS INTEGER) AS position, artist_id, track_count
FROM (SELECT (p.product_id // 4) // 5 AS artist_id, count(*) AS track_count
      FROM products p JOIN categories k ON p.category_id = k.category_id
      WHERE lower(k.category_name) = lower('electronics') GROUP BY 1)
ORDER BY track_count DESC, artist_id LIMIT 10"""


def music_longer_than_average_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks longer than the mean track length, longest first (compared exactly)."""
    tracks = Marketplace.read(spark, tables_dir).products.select(
        F.col("product_id").alias("track_id"), F.col("product_name").alias("track_name"),
        (F.lit(9000) * ((F.col("product_id") % 50) + 1)).cast("bigint").alias("milliseconds"))
    stats = tracks.agg(F.sum("milliseconds").alias("_s"), F.count("milliseconds").alias("_n"))
    return tracks.crossJoin(F.broadcast(stats)) \
        .where(F.col("milliseconds") * F.col("_n") > F.col("_s")) \
        .select("track_id", "track_name", "milliseconds").orderBy(F.col("milliseconds").desc())


MUSIC_LONGER_THAN_AVERAGE_TRACKS_SQL = """
WITH t AS (SELECT product_id AS track_id, product_name AS track_name,
                  CAST(9000 * ((product_id % 50) + 1) AS BIGINT) AS milliseconds FROM products)
SELECT * FROM t WHERE milliseconds * (SELECT count(*) FROM t) > (SELECT sum(milliseconds) FROM t)"""


def music_spend_on_top_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the best-selling artist, then each customer's spend on that artist."""
    mk = Marketplace.read(spark, tables_dir)
    lines = mk.lines("customer_id").withColumn("artist_id", _artist_id())
    per_artist = lines.groupBy("artist_id").agg(F.sum("line_total").alias("_amount"))
    top = top_k(per_artist, [F.col("_amount").desc_nulls_last(), F.col("artist_id")], 1).select("artist_id")
    spent = lines.join(F.broadcast(top), "artist_id").groupBy("customer_id", "artist_id") \
        .agg(money_sum("line_total").alias("amount_spent"))
    return spent.join(mk.customers.select("customer_id", "f_name"), "customer_id") \
        .select("customer_id", F.col("f_name").alias("first_name"), "artist_id", "amount_spent")


MUSIC_SPEND_ON_TOP_ARTIST_SQL = V + """
, la AS (SELECT *, (product_id // 4) // 5 AS artist_id FROM lines)
, top AS (SELECT artist_id FROM la GROUP BY artist_id ORDER BY sum(line_total) DESC NULLS LAST, artist_id LIMIT 1)
SELECT c.customer_id, c.f_name AS first_name, la.artist_id, CAST(sum(la.line_total) AS DECIMAL(38,2)) AS amount_spent
FROM la JOIN top ON la.artist_id = top.artist_id JOIN custs c ON la.customer_id = c.customer_id
GROUP BY c.customer_id, c.f_name, la.artist_id"""


def music_top_genre_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer country, the genre with the most purchased lines (ties to the first genre name)."""
    mk = Marketplace.read(spark, tables_dir)
    per_product = mk.lines("customer_id").join(mk.customers.select("customer_id", "state"), "customer_id") \
        .groupBy("state", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    per = per_product.join(mk.products.select("product_id", "category_id"), "product_id") \
        .join(mk.categories, "category_id") \
        .groupBy(F.col("state").alias("country"), F.col("category_name").alias("genre")) \
        .agg(F.sum("_n").cast("bigint").alias("purchases"))
    return _first_per_group(per, "country", [F.col("purchases").desc(), F.col("genre")])


MUSIC_TOP_GENRE_BY_COUNTRY_SQL = V + """
SELECT country, genre, purchases FROM (
    SELECT c.state AS country, k.category_name AS genre, count(*) AS purchases,
           row_number() OVER (PARTITION BY c.state ORDER BY count(*) DESC, k.category_name) AS r
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id JOIN products p ON l.product_id = p.product_id
    JOIN categories k ON p.category_id = k.category_id GROUP BY c.state, k.category_name)
WHERE r = 1"""


def music_top_customer_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per billing country, the one customer who spent most (ties to the lower id)."""
    mk = Marketplace.read(spark, tables_dir)
    spend = _customer_spend(mk).withColumnRenamed("state", "billing_country")
    best = _first_per_group(spend, "billing_country", [F.col("spend").desc_nulls_last(), F.col("customer_id")])
    return best.select("billing_country", "customer_id", F.col("f_name").alias("first_name"),
                       F.col("l_name").alias("last_name"), F.col("spend").alias("total_spending"))


MUSIC_TOP_CUSTOMER_BY_COUNTRY_SQL = V + """
SELECT billing_country, customer_id, first_name, last_name, total_spending FROM (
    SELECT c.state AS billing_country, c.customer_id, c.f_name AS first_name, c.l_name AS last_name,
           CAST(sum(l.line_total) AS DECIMAL(38,2)) AS total_spending,
           row_number() OVER (PARTITION BY c.state ORDER BY sum(l.line_total) DESC NULLS LAST, c.customer_id) AS r
    FROM lines l JOIN custs c ON l.customer_id = c.customer_id GROUP BY c.state, c.customer_id, c.f_name, c.l_name)
WHERE r = 1"""
