"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

_SPARK_TO_DUCK = {
    "string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE",
    "date": "DATE", "timestamp_ntz": "TIMESTAMP", "boolean": "BOOLEAN", "float": "FLOAT",
    "smallint": "SMALLINT", "array<double>": "DOUBLE[]", "array<string>": "VARCHAR[]",
}


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_types(df) -> list[str]:
    return [f.dataType.simpleString() for f in df.schema.fields]


def compare(spark_df, sql: str, con) -> None:
    """Assert that both sides have the same columns, types and multiset of rows."""
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_types = [str(t) for t in rel.types]
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    stypes = spark_types(spark_df)
    for c, st, dtp in zip(duck_cols, stypes, duck_types):
        expect = _SPARK_TO_DUCK.get(st, st.upper())
        assert expect == dtp, f"column {c}: spark {st} vs duck {dtp}"
    srows = sorted((tuple(_norm(x) for x in r) for r in spark_df.collect()), key=_key)
    drows = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_key)
    assert len(srows) == len(drows), f"row count spark {len(srows)} vs duck {len(drows)}"
    for a, b in zip(srows, drows):
        assert a == b, f"first difference: spark {a} vs duck {b}"
