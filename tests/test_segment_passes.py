"""The passes of the segmentation jobs stay few and small. All rows are made up for the test."""

import datetime as dt
import threading
from decimal import Decimal

import pytest

from mercata.operators import clustering
from mercata.plans import segments


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Sixty customers with one to five lines each."""
    path = str(tmp_path_factory.mktemp("shop"))
    ids = range(60)
    day = dt.datetime(2024, 1, 1)
    tables = {
        "customers": ([(i, "Ann", "Lee", "Ohio", "xxxx") for i in ids], "customer_id bigint, f_name string, l_name string, state string, address string"),
        "purchase_orders": ([(i, day.date(), i, 1, "Completed", day) for i in ids],
                            "order_id bigint, order_date date, customer_id bigint, seller_id bigint, order_status string, updated_at timestamp_ntz"),
        "order_items": ([(10 * i + j, i, j, 1 + i % 3, Decimal(5 + i * i % 47)) for i in ids for j in range(1 + i % 5)],
                        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price_per_unit decimal(12,2)")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_points_lie_in_partitions_by_their_size(spark, shop):
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        points = segments._kept_points(spark, shop)
        assert points.count() == 60 and points.rdd.getNumPartitions() < 10
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_every_k_is_tried_at_the_same_time(spark, shop, tmp_path, monkeypatch):
    met = threading.Barrier(3, timeout=60)
    score = clustering.silhouette

    def silhouette(*args):
        met.wait()
        return score(*args)

    monkeypatch.setattr(clustering, "silhouette", silhouette)
    found = segments.customer_segmentation(spark, shop, ks=(2, 3, 4), out_dir=str(tmp_path))
    assert found.count() == 60
    assert sorted(r.k for r in spark.read.parquet(str(tmp_path / "scores")).collect()) == [2, 3, 4]
