"""Run a reference SQL file in DuckDB over the same Parquet tables and compare
its rows with a Spark DataFrame as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "pub_author", "pub_book", "pub_author_book", "pub_release",
    "fleet_department", "fleet_employee", "fleet_vehicle", "fleet_assignment",
    "lib_reader", "lib_book", "lib_rental", "lib_rental_line",
    "lib_rental_next", "lib_rental_line_next", "lib_delete",
    "customer", "supplier", "part", "orders", "lineitem",
]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {cols} vs {df.columns}"
    e, g = normalized(expected), normalized(got)
    if e == g:
        return True, f"{len(got)} rows"
    missing = list((e - g).elements())[:5]
    extra = list((g - e).elements())[:5]
    return False, f"spark {len(got)} rows vs sql {len(expected)}; missing {missing}; extra {extra}"
