"""Compare a Spark result with DuckDB SQL over the same tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("text_files", "text_lines", "word_lists", "elements", "service_replies", "element_feed")


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(norm(v) for v in r) for r in rel.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(v) for v in r) for r in df.collect())


def assert_same(df, tables_dir: str, sql: str, limit: int = 5) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(tables_dir, sql)
    assert list(scols) == list(dcols), f"columns: spark {scols}, duckdb {dcols}"
    if srows != drows:
        extra = list((srows - drows).items())[:limit]
        missing = list((drows - srows).items())[:limit]
        raise AssertionError(
            f"spark {sum(srows.values())} rows, duckdb {sum(drows.values())}; "
            f"only in spark {extra}; only in duckdb {missing}"
        )
