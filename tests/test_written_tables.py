"""Files and tables that jobs write, read back. The rows are made up for the test."""

import os
import shutil

from pyspark.sql import functions as F

from mercata.plans.maintenance import FOREIGN_KEYS, PRIMARY_KEYS, marketplace_ingest_validate
from mercata.sources.tables import MARKETPLACE_TABLES


def test_quarantined_rows_with_nulls_leave_the_clean_table(spark, odd_dir, tmp_path):
    tables = tmp_path / "in"
    tables.mkdir()
    for name in os.listdir(odd_dir):
        if name != "order_items.parquet":
            source = os.path.join(odd_dir, name)
            (shutil.copytree if os.path.isdir(source) else shutil.copyfile)(source, tables / name)
    lines = spark.read.parquet(os.path.join(odd_dir, "order_items.parquet"))
    orphan = lines.limit(1).withColumns({"order_item_id": F.lit(-5).cast("bigint"), "order_id": F.lit(-5).cast("bigint"),
                                         "quantity": F.lit(None).cast("int")})
    lines.unionByName(orphan).write.parquet(str(tables / "order_items.parquet"))
    marketplace_ingest_validate(spark, str(tables), str(tmp_path / "out")).collect()
    assert spark.read.parquet(str(tmp_path / "out/tables/order_items")).where("order_item_id = -5").count() == 0
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert quarantine.where("table_name = 'order_items' AND record LIKE '%:-5%'").count() == 1


def test_ingest_report_reads_each_table_once(spark, odd_dir, tmp_path):
    report = marketplace_ingest_validate(spark, odd_dir, str(tmp_path / "out"))
    scans = report._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
    # one of each table's distinct rows, and one of the few keys that break a key rule
    assert scans == len(MARKETPLACE_TABLES) + len(PRIMARY_KEYS) + len(FOREIGN_KEYS)
    assert report.count() == report.select("table_name", "rule", "column_name").distinct().count() == 41
