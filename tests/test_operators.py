"""Operator tests against brute-force results on small rows built here (odd rows included)."""

import math
import os

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercata.functions.text import clean_text, remove_stop_words, tokenize
from mercata.operators.ranking import global_ntile, global_rank, sequence_ids
from mercata.plans import approximate, text_prep


def _values(spark, n=257):
    # ties, NULLs and a hot value holding a third of the rows
    rows = [(i, None if i % 17 == 0 else (5.0 if i % 3 == 0 else float(i % 41))) for i in range(n)]
    return spark.createDataFrame(rows, "k bigint, v double")


def test_global_rank_equals_plain_window(spark):
    df = _values(spark)
    for kind, fn in [("row_number", F.row_number()), ("rank", F.rank()), ("dense_rank", F.dense_rank())]:
        for desc in (True, False):
            order = F.col("v").desc_nulls_last() if desc else F.col("v").asc_nulls_last()
            w = Window.orderBy(order, F.col("k")) if kind == "row_number" else Window.orderBy(order)
            expect = {r.k: r.r for r in df.select("k", fn.over(w).alias("r")).collect()}
            got = {r.k: r.r for r in global_rank(df, "v", ["k"], descending=desc, kind=kind, out="r",
                                                 buckets=5).collect()}
            assert got == expect, (kind, desc)


def test_global_ntile_sizes(spark):
    df = spark.createDataFrame([(i, float(i % 4)) for i in range(10)], "k bigint, v double")
    tiles = global_ntile(df, "v", ["k"], 4).groupBy("tile").count().orderBy("tile").collect()
    assert [r["count"] for r in tiles] == [3, 3, 2, 2]
    expect = {r.k: r.t for r in df.select("k", F.ntile(4).over(Window.orderBy(F.col("v").desc(), "k"))
                                          .alias("t")).collect()}
    got = {r.k: r.tile for r in global_ntile(df, "v", ["k"], 4).collect()}
    assert got == expect


def test_global_ntile_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, None)], "k int, v double")
    got = {r.k: r.tile for r in global_ntile(df, "v", ["k"], 4).collect()}
    assert got == {2: 1, 1: 2, 3: 3}


def test_sequence_ids_follow_order(spark):
    df = spark.createDataFrame([(f"n{i % 7}", i) for i in range(50)], "name string, x int").repartition(5)
    out = sequence_ids(df, [F.col("name"), F.col("x")], 100, out="id").orderBy("id").collect()
    assert [r.id for r in out] == list(range(101, 151))
    assert [(r.name, r.x) for r in out] == sorted((r.name, r.x) for r in df.collect())


def test_text_cleaning_rules(spark):
    # made-up messages for the test: apostrophes, digits, accents, no-break spaces, empty text
    rows = [(1, "Don't STOP now 123"), (2, ""), (3, "the and of"), (4, "Café  ünïcode\ttabs")]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r.id: (r.c, r.t) for r in df.select("id", clean_text("text").alias("c"),
                                                 tokenize(clean_text("text")).alias("t")).collect()}
    assert out[1] == ("dont stop now ", ["dont", "stop", "now"])
    assert out[2] == ("", [])
    assert out[4][1] == ["caf", "ncode", "tabs"]
    no_stop = df.select("id", remove_stop_words(tokenize(clean_text("text"))).alias("t")).collect()
    assert {r.id: r.t for r in no_stop}[3] == []


def test_more_products_are_counted_in_more_tasks(spark, sf001, monkeypatch):
    whole = approximate.approx_distinct_buyers_per_product(spark, sf001).collect()
    monkeypatch.setattr(approximate, "PRODUCTS_PER_TASK", 20)
    parted = approximate.approx_distinct_buyers_per_product(spark, sf001)
    assert parted.rdd.getNumPartitions() >= len(whole) // 25 > 4
    assert sorted(parted.collect()) == sorted(whole)


def test_approx_distinct_buyers_close_to_exact(spark, sf001):
    from mercata.sources.tables import Marketplace
    approx = approximate.approx_distinct_buyers_per_product(spark, sf001)
    lines = Marketplace.read(spark, sf001).lines("customer_id").where(F.col("customer_id").isNotNull())
    exact = lines.groupBy("product_id").agg(F.count_distinct("customer_id").alias("exact"))
    j = approx.join(exact, "product_id", "full").toPandas()
    assert j["approx_buyers"].notna().all() and j["exact"].notna().all()
    rel = (j["approx_buyers"] - j["exact"]).abs() / j["exact"]
    assert (rel <= 0.10).mean() >= 0.95
    assert (rel[j["exact"] <= 20] <= 0.10).all()
    assert (j["approx_buyers"] >= 1).all()


def test_approx_quantiles_rank_bound(spark, sf001):
    from mercata.sources.tables import Marketplace, line_total
    got = approximate.approx_line_total_quantiles(spark, sf001).toPandas()
    vals = Marketplace.read(spark, sf001).order_items.select(line_total().alias("v")).where("v is not null") \
        .toPandas()["v"].astype(float).sort_values().reset_index(drop=True)
    n = len(vals)
    for _, row in got.iterrows():
        v = float(row["value"])
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        target = math.ceil(row["p"] * n)
        assert ranks, "the value must be one of the line totals"
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_preprocess_full_keeps_every_message(spark, sf001):
    out = text_prep.message_preprocess_full(spark, sf001)
    n = spark.read.parquet(os.path.join(sf001, "messages.parquet")).count()
    assert out.count() == n
