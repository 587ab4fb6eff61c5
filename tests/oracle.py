"""Run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from usage_segments.plans.sql import reference_sql

TABLES = [
    "subscriber_usage",
    "intl_usage",
    "segment_labels",
    "stored_vectors",
    "search_requests",
    "clustering_requests",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(name: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def compare(df, name: str, tables_dir: str, digits: int = 9) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(name, tables_dir)
    assert scols == dcols, f"{name}: columns differ\nspark {scols}\nduck  {dcols}"
    a, b = normalise(srows, digits), normalise(drows, digits)
    assert len(a) == len(b), f"{name}: {len(a)} rows in Spark, {len(b)} in DuckDB"
    for x, y in zip(a, b):
        assert x == y, f"{name}: first differing row\nspark {x}\nduck  {y}"
