"""Streaming jobs give the same final table for any batch split and across restarts.

Each source table is cut into several files in its stored row order. The job first sees
only some files, one per micro-batch, and stops; the rest of the files are added and the
job resumes from the same checkpoint. The result must equal a one-shot run.
"""

import datetime
import os
from decimal import Decimal

import pyarrow.parquet as pq

from mercata.streaming import order_feed, pages, payments

PIECES = 4


def _stage(src_dir, out_dir, name, upto):
    """Write the first ``upto`` of PIECES row-ordered chunks of a table as separate files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(out_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // PIECES)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _check_resume(spark, sf001, tmp_path, job, names):
    staged = str(tmp_path / "src")
    ckpt = str(tmp_path / "ckpt")
    for n in names:
        _stage(sf001, staged, n, PIECES // 2)
    job(spark, staged, checkpoint=ckpt, max_files_per_trigger=1)
    for n in names:
        _stage(sf001, staged, n, PIECES)
    resumed = job(spark, staged, checkpoint=ckpt, max_files_per_trigger=1)
    one_shot = job(spark, sf001, checkpoint=str(tmp_path / "one-shot"))
    assert _rows(resumed) == _rows(one_shot)


def test_order_feed_upsert_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, order_feed.order_feed_upsert_stream, ["purchase_orders"])


def test_orders_per_day_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, order_feed.orders_per_day_stream, ["purchase_orders"])


def test_payment_status_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, payments.payment_status_stream, ["payments"])


def test_seller_daily_revenue_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, order_feed.seller_daily_revenue_stream, ["purchase_orders", "order_items"])


def test_seller_revenue_by_month_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, order_feed.seller_revenue_by_month_stream, ["purchase_orders", "order_items"])


def test_page_crawl_resumes(spark, sf001, tmp_path):
    _check_resume(spark, sf001, tmp_path, pages.page_crawl_stream_ingest, ["listing_pages"])


def test_seller_daily_revenue_counts_the_earliest_line_of_an_id_and_keeps_no_state(spark, tmp_path):
    # made-up orders and lines; the second file repeats lines, one of them with another price
    orders = "order_id bigint, order_date date, customer_id bigint, seller_id bigint, order_status string, updated_at timestamp_ntz"
    day = datetime.datetime(2024, 1, 2)
    files = {"purchase_orders": (orders, [[(1, day.date(), None, 5, "Completed", day), (2, day.date(), 3, None, "Completed", day)]]),
             "order_items": ("order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit decimal(12,2)",
                             [[(10, 1, 7, 2, Decimal("1.50")), (11, 2, 7, None, Decimal("4.00")), (12, 9, 7, 1, Decimal("8.00"))],
                              [(10, 1, 7, 2, Decimal("9.00")), (11, 2, 7, None, Decimal("4.00")), (None, 1, 7, 1, Decimal("0.25"))]])}
    for name, (schema, parts) in files.items():
        for i, rows in enumerate(parts):
            path = tmp_path / "made" / f"{name}-{i}"
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(path))
            target = tmp_path / "src" / f"{name}.parquet" / f"part-{i}.parquet"
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(next(path.glob("*.parquet")).read_bytes())
            os.utime(target, (1_000_000 + i, 1_000_000 + i))
    result = order_feed.seller_daily_revenue_stream(spark, str(tmp_path / "src"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert {tuple(r) for r in result.collect()} == {(5, day.date(), Decimal("3.25"), 2), (None, day.date(), None, 1)}
    assert not [p for p in (tmp_path / "ckpt").rglob("state") if any(p.iterdir())]
