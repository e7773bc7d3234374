"""Table maintenance jobs for the marketplace: typed ingest with rule checks, cascading
deletes, and appending rows with declared defaults and new ids.

These replace the guarantees a relational database enforces on write (keys, NOT NULL,
column widths, foreign keys, ON DELETE CASCADE, DEFAULT and AUTO_INCREMENT) with jobs that
check or apply them over whole tables. Every job writes complete new outputs under a
folder (overwrite, never append), so a rerun after a stop leaves no partial state behind.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import count_duplicate_keys, count_orphans, count_too_long, duplicate_keys, orphan_keys
from ..operators.ranking import sequence_ids
from ..operators.referential import Reference, cascade_delete, publish_tables
from ..session import scratch_dir, stored
from ..sources.tables import MARKETPLACE_TABLES, latest_versions, line_total, read_table, spread
from .marketplace_queries import parse_text_date

# Declared text widths of the marketplace schema (VARCHAR(n)).
TEXT_WIDTHS = {
    "categories": {"category_name": 25},
    "customers": {"f_name": 25, "l_name": 25, "state": 25, "address": 25},
    "sellers": {"seller_name": 25, "origin": 10},
    "products": {"product_name": 50},
    "purchase_orders": {"order_status": 20},
    "payments": {"payment_status": 20},
    "shippings": {"return_date": 20, "shipping_providers": 25, "delivery_status": 25},
}

# Primary key of each table; the order feed is keyed by order and version.
PRIMARY_KEYS = {
    "categories": ["category_id"], "customers": ["customer_id"], "sellers": ["seller_id"],
    "products": ["product_id"], "purchase_orders": ["order_id", "updated_at"],
    "order_items": ["order_item_id"], "payments": ["payment_id"], "shippings": ["shipping_id"],
    "inventory": ["inventory_id"],
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("products", "category_id", "categories", "category_id"),
    ("purchase_orders", "customer_id", "customers", "customer_id"),
    ("purchase_orders", "seller_id", "sellers", "seller_id"),
    ("order_items", "order_id", "purchase_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "purchase_orders", "order_id"),
    ("shippings", "order_id", "purchase_orders", "order_id"),
    ("inventory", "product_id", "products", "product_id"),
]

# Rule order of the report; text widths follow the declared column order.
_TOO_LONG_ORDER = ["category_name", "f_name", "l_name", "state", "address", "seller_name", "shipping_providers",
                   "delivery_status", "product_name", "origin", "order_status", "payment_status", "return_date"]


def _row(table: str, rule: str, column: str, count_df: DataFrame) -> DataFrame:
    return count_df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                           F.lit(column).alias("column_name"), F.col("violations").cast("bigint"))


def _typed(name: str, df: DataFrame) -> DataFrame:
    if name == "shippings":
        df = df.withColumn("return_date", parse_text_date("return_date"))
    if name == "order_items":
        df = df.withColumn("total_sale", line_total())
    return df


def _row_counts(name: str, raw: DataFrame, distinct: DataFrame) -> DataFrame:
    """Violations of every rule that one row can break by itself, and repeated rows, in one pass over the table."""
    counts = {("repeated_row", "*"): F.lit(raw.count()) - F.count(F.lit(1))}
    counts |= {("too_long", col): count_too_long(col, width) for col, width in TEXT_WIDTHS.get(name, {}).items()}
    if name == "purchase_orders":
        counts["null_key", "customer_id"] = F.count_if(F.col("customer_id").isNull())
    if name == "shippings":
        counts["bad_date", "return_date"] = F.count_if(
            F.col("return_date").isNotNull() & parse_text_date("return_date").isNull())
    found = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                               count.alias("violations")) for (rule, col), count in counts.items()])
    return distinct.agg(found.alias("found")).select(F.inline("found"))


def validation_report(raw: dict[str, DataFrame], distinct: dict[str, DataFrame],
                      bad_keys: dict[tuple[str, str, str], DataFrame]) -> DataFrame:
    """Violations per (table, rule, column), zeros included, over the raw tables and their distinct rows.

    ``repeated_row`` counts rows minus distinct rows; every other rule counts distinct rows.
    ``bad_keys`` has the duplicate and orphan keys by table, rule and column, with their rows counted in ``_rows``.
    """
    count = {"duplicate_key": count_duplicate_keys, "orphan": count_orphans}
    return reduce(DataFrame.unionByName, [
        *[_row_counts(n, raw[n], distinct[n]) for n in MARKETPLACE_TABLES],
        *[_row(n, rule, col, count[rule](keys, "_rows")) for (n, rule, col), keys in bad_keys.items()]])


def _validation_sql() -> str:
    parts = []
    for n in MARKETPLACE_TABLES:
        parts.append(f"SELECT '{n}' AS table_name, 'repeated_row' AS rule, '*' AS column_name, "
                     f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS violations")
    for n in MARKETPLACE_TABLES:
        key = ", ".join(PRIMARY_KEYS[n])
        present = " AND ".join(f"{k} IS NOT NULL" for k in PRIMARY_KEYS[n])
        parts.append(f"SELECT '{n}', 'duplicate_key', '{PRIMARY_KEYS[n][0]}', coalesce((SELECT sum(c) FROM "
                     f"(SELECT count(*) AS c FROM (SELECT DISTINCT * FROM {n}) WHERE {present} GROUP BY {key}) "
                     f"WHERE c > 1), 0)")
    for col in _TOO_LONG_ORDER:
        t = next(t for t, cols in TEXT_WIDTHS.items() if col in cols)
        parts.append(f"SELECT '{t}', 'too_long', '{col}', (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) "
                     f"WHERE length({col}) > {TEXT_WIDTHS[t][col]})")
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}', 'orphan', '{ccol}', (SELECT count(*) FROM (SELECT DISTINCT * FROM {child}) c "
                     f"WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol}))")
    parts.append("SELECT 'purchase_orders', 'null_key', 'customer_id', (SELECT count(*) FROM "
                 "(SELECT DISTINCT * FROM purchase_orders) WHERE customer_id IS NULL)")
    parts.append("SELECT 'shippings', 'bad_date', 'return_date', (SELECT count(*) FROM (SELECT DISTINCT * FROM "
                 "shippings) WHERE return_date IS NOT NULL AND (NOT regexp_matches(return_date, "
                 "'^\\d{4}-\\d{2}-\\d{2}$') OR try_strptime(return_date, '%Y-%m-%d') IS NULL))")
    return "SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (" + \
        " UNION ALL ".join(parts) + ")"


def marketplace_ingest_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the nine raw tables into typed tables, quarantine rule breakers, report violations.

    Writes under ``out_dir`` (default: a new folder under the checkpoint root):
    ``tables/<name>`` - each table typed, exact repeats removed, ``return_date`` as a date,
    ``total_sale`` on order items, and quarantined rows left out; ``quarantine`` - the
    orphan and duplicate-key rows as JSON text with their table and rule. Every output is
    overwritten on rerun. Returns the violation report.
    """
    out = out_dir or scratch_dir(spark, "marketplace-ingest")
    raw = {n: read_table(spark, tables_dir, n) for n in MARKETPLACE_TABLES}
    distinct = {n: stored(df.distinct(), f"distinct-{n}") for n, df in raw.items()}
    quarantined, bad_keys = [], {}
    for n, rows in distinct.items():
        bad = {("duplicate_key", PRIMARY_KEYS[n][0]): duplicate_keys(rows, PRIMARY_KEYS[n], "_rows")}
        bad |= {("orphan", ccol): orphan_keys(rows, ccol, distinct[parent], pcol, "_rows")
                for child, ccol, parent, pcol in FOREIGN_KEYS if child == n}
        clean = rows
        for (rule, column), found in bad.items():
            # written first, so that the planner knows how few they are and need not shuffle the table
            bad_keys[n, rule, column] = stored(found, "bad-keys")
            keys = bad_keys[n, rule, column].drop("_rows")
            quarantined.append(rows.join(keys, keys.columns, "left_semi").select(
                F.lit(n).alias("table_name"), F.lit(rule).alias("rule"), F.to_json(F.struct(*rows.columns)).alias("record")))
            clean = clean.join(keys, keys.columns, "left_anti")
        _typed(n, clean.select(*rows.columns)).write.mode("overwrite").parquet(os.path.join(out, "tables", n))
    reduce(DataFrame.unionByName, quarantined).write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return validation_report(raw, distinct, bad_keys)


MARKETPLACE_INGEST_VALIDATE_SQL = _validation_sql()


def cascade_delete_orders(spark: SparkSession, tables_dir: str, status: str = "Cancelled",
                          before="2023-01-01", out_dir: str | None = None) -> DataFrame:
    """Delete old orders in ``status`` with their lines, payments and shipments; report counts.

    Deleted orders are those whose latest version has ``status`` and an order date before
    ``before``; every version of them goes, and so do child rows naming them (orphans with
    no order stay). The four surviving tables are published below ``out_dir`` as one version.
    """
    out = out_dir or scratch_dir(spark, "cascade-delete")
    cutoff = before if isinstance(before, dt.date) else dt.date.fromisoformat(str(before))
    keys = {"purchase_orders": "order_id", "order_items": "order_item_id", "payments": "payment_id", "shippings": "shipping_id"}
    tables = {n: stored(spread(read_table(spark, tables_dir, n), keys[n]).distinct(), f"distinct-{n}") for n in keys}
    doomed = latest_versions(spread(tables["purchase_orders"], "order_id")) \
        .where((F.col("order_status") == status) & (F.col("order_date") < F.lit(cutoff))).select("order_id")
    references = [Reference(child, column, parent) for child, column, parent, _ in FOREIGN_KEYS if child in keys and parent in keys]
    left, _ = cascade_delete(tables, keys, references, "purchase_orders", doomed)
    written = publish_tables(spark, left, out)
    return reduce(DataFrame.unionByName, [
        tables[n].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(written[n].agg(F.count(F.lit(1)).alias("rows_after")))
        .select(F.lit(n).alias("table_name"), "rows_before", "rows_after") for n in keys])


CASCADE_DELETE_ORDERS_SQL = """
WITH po AS (SELECT DISTINCT * FROM purchase_orders),
doomed AS (SELECT order_id FROM po QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
           AND order_status = 'Cancelled' AND order_date < DATE '2023-01-01'),
oi AS (SELECT DISTINCT * FROM order_items), pa AS (SELECT DISTINCT * FROM payments),
sh AS (SELECT DISTINCT * FROM shippings)
SELECT 'purchase_orders' AS table_name, (SELECT count(*) FROM po) AS rows_before,
       (SELECT count(*) FROM po WHERE order_id NOT IN (SELECT order_id FROM doomed)) AS rows_after
UNION ALL SELECT 'order_items', (SELECT count(*) FROM oi),
       (SELECT count(*) FROM oi WHERE order_id NOT IN (SELECT order_id FROM doomed))
UNION ALL SELECT 'payments', (SELECT count(*) FROM pa),
       (SELECT count(*) FROM pa WHERE order_id NOT IN (SELECT order_id FROM doomed))
UNION ALL SELECT 'shippings', (SELECT count(*) FROM sh),
       (SELECT count(*) FROM sh WHERE order_id NOT IN (SELECT order_id FROM doomed))"""


def fill_defaults_and_ids(existing: DataFrame, new_rows: DataFrame, id_col: str, defaults: dict,
                          order: list[str]) -> DataFrame:
    """Append ``new_rows`` to ``existing`` like an INSERT with DEFAULT and AUTO_INCREMENT.

    Columns that ``new_rows`` omits take their declared default (a column that is present
    keeps its values, explicit NULLs included); new ids continue after the current largest
    id in ``order``. Columns without a default that are omitted become NULL.
    """
    start = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    filled = new_rows
    for f in existing.schema.fields:
        if f.name == id_col or f.name in new_rows.columns:
            continue
        value = F.lit(defaults[f.name]) if f.name in defaults else F.lit(None)
        filled = filled.withColumn(f.name, value.cast(f.dataType))
    numbered = sequence_ids(filled, [F.col(c).asc_nulls_first() for c in order], start, out=id_col)
    return existing.unionByName(numbered.select(*existing.columns))
