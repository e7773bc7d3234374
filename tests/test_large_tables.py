"""Large tables are dealt to many tasks, and sums that several steps need are worked out once."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from mercata.plans import maintenance, marketplace_reports
from mercata.sources import tables


@pytest.fixture
def shop(spark, tmp_path, monkeypatch):
    """A small shop made up for the tests, whose tables count as large; every third order is old and cancelled."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    orders = [(n, "2022-05-01" if n % 3 == 0 else "2023-05-01", n % 7, 1, "Cancelled" if n % 3 == 0 else "Completed", "2023-06-01 00:00:00") for n in range(90)]
    rows = {
        "customers": ([(n, "A", "B", f"S{n % 2}", "x") for n in range(7)], "customer_id bigint, f_name string, l_name string, state string, address string"),
        "purchase_orders": (orders, "order_id bigint, order_date string, customer_id bigint, seller_id bigint, order_status string, updated_at string"),
        "order_items": ([(n, n // 2, n % 5, n % 4, 2.5) for n in range(180)], "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit double"),
        "payments": ([(n, n, "2023-05-02", "ok") for n in range(90)], "payment_id bigint, order_id bigint, payment_date string, payment_status string"),
        "shippings": ([(n, n, "2023-05-02", "") for n in range(90)], "shipping_id bigint, order_id bigint, shipping_date string, return_date string"),
    }
    types = {"order_date": "date", "updated_at": "timestamp_ntz", "price_per_unit": "decimal(12,2)"}
    for name, (values, schema) in rows.items():
        df = spark.createDataFrame(values, schema)
        df.selectExpr(*[f"cast({c} as {types[c]}) as {c}" if c in types else c for c in df.columns]) \
            .unionByName(df.selectExpr(*[f"cast({c} as {types[c]}) as {c}" if c in types else c for c in df.columns]).limit(3)) \
            .coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_orders_and_lines_are_dealt_to_tasks_by_their_number(spark, shop):
    market = tables.Marketplace.read(spark, shop)
    assert market.orders.rdd.getNumPartitions() >= 9 and market.order_items.rdd.getNumPartitions() >= 18
    assert market.orders.count() == 90 and market.order_items.count() == 180


def test_cascade_delete_takes_repeated_rows_out_in_many_tasks(spark, shop, tmp_path):
    report = maintenance.cascade_delete_orders(spark, shop, out_dir=str(tmp_path / "left"))
    assert len([f for f in report.inputFiles() if "distinct-order_items" in f]) > 1
    assert {tuple(r) for r in report.collect()} == {("purchase_orders", 90, 60), ("order_items", 180, 120), ("payments", 90, 60), ("shippings", 90, 60)}


@pytest.fixture
def margin_shop(spark, tmp_path):
    """Lines made up for the tests: parts without a value, a repeated line, a line without an order, and a repeated product."""
    orders = "order_id bigint, order_date date, customer_id bigint, seller_id bigint, order_status string, updated_at timestamp_ntz"
    at = datetime.datetime(2024, 1, 2)
    spark.createDataFrame([(1, at.date(), 1, 1, "Completed", at), (1, at.date(), 1, 1, "Returned", at + datetime.timedelta(1))], orders) \
        .write.parquet(str(tmp_path / "purchase_orders.parquet"))
    lines = [(1, 1, 1, 2, "5.00"), (1, 1, 1, 2, "5.00"), (2, 1, 1, None, "5.00"), (3, 1, 1, 3, None), (4, 9, 1, 1, "5.00"),
             (5, 1, 2, 1, "4.00"), (6, 1, 3, 2, "3.00"), (7, 1, 4, None, "1.00"), (8, 1, None, 1, "1.00"), (9, 1, 5, 0, "1.00")]
    for name, rows, schema, money in (
            ("order_items", lines, "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit string", ["price_per_unit"]),
            ("products", [(1, "a", "1.50"), (2, "b", None), (3, "c", "1.00"), (3, "c", "2.00"), (4, "d", "1.00"), (5, "e", "1.00")],
             "product_id bigint, product_name string, cogs string", ["cogs"])):
        spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("decimal(12,2)") for c in money}) \
            .write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_profit_margin_leaves_out_terms_without_a_value(spark, margin_shop):
    rows = marketplace_reports.product_profit_margin(spark, margin_shop).collect()
    money = [None if x is None else Decimal(x) for x in ("10.00", "7.00", "4.00", None, "12.00", "6.00", None, None, "0.00", "0.00")]
    assert {tuple(r) for r in rows} == {
        (1, "a", *money[:2], 70.0, 1), (3, "c", *money[4:6], 50.0, 2), (2, "b", *money[2:4], None, 3),
        (4, "d", *money[6:8], None, 3), (5, "e", *money[8:], None, 3)}


def test_profit_margin_sums_up_lines_once_before_ranking(spark, margin_shop):
    files = marketplace_reports.product_profit_margin(spark, margin_shop).inputFiles()
    assert files and all("/product-margins-" in f for f in files)
