"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

MONEY_PLACES = decimal.Decimal("0.000001")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(MONEY_PLACES)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    """Same columns, and the same rows as a multiset."""
    cols, expected = duck_rows(sql, data_dir)
    assert list(df.columns) == cols, (df.columns, cols)
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
