"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def as_bag(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols))
                   for r in rows)


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    cols, drows = duckdb_rows(tables_dir, sql)
    scols = spark_df.columns
    srows = [r.asDict() for r in spark_df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return False, f"columns differ: spark {scols} duckdb {cols}"
    a = as_bag(srows, scols)
    b = as_bag(drows, list(range(len(cols))))
    b = Counter({tuple(k): v for k, v in b.items()})
    if a == b:
        return True, f"{sum(a.values())} rows match"
    only_s = list((a - b).items())[:5]
    only_d = list((b - a).items())[:5]
    return False, f"spark-only {only_s} duckdb-only {only_d} (spark {sum(a.values())}, duckdb {sum(b.values())})"
