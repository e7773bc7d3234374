"""Ingest crawled listing pages as a stream into a deduplicated film catalogue.

Pages are parsed as they arrive with the same JVM-side extraction as the batch catalogue
build; incomplete records are dropped and repeated records are removed by the stream's
state store, so a page fetched twice or a relisted film adds nothing. The catalogue is an
append-only Parquet sink, which Spark commits exactly once per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import listing_pages as lp
from .order_feed import _locations, _run
from .sources import table_stream


def page_crawl_stream_ingest(spark: SparkSession, tables_dir: str, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct complete film records over every page streamed so far."""
    ckpt, tables = _locations(spark, "page-crawl", checkpoint)
    out = os.path.join(tables, "catalogue")
    pages = table_stream(spark, tables_dir, "listing_pages", max_files_per_trigger)
    records = lp.listing_blocks(pages.select("html")).select(*lp.parse_block(F.col("block"))) \
        .na.drop("any").dropDuplicates(lp.CATALOGUE_COLUMNS)
    _run(records.writeStream.format("parquet").outputMode("append").option("path", out), ckpt)
    return spark.read.schema(lp.CATALOGUE_SCHEMA).parquet(out)


PAGE_CRAWL_STREAM_INGEST_SQL = lp.CATALOGUE_SQL + "\nSELECT * FROM catalogue"
