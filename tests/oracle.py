"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["reviews", "businesses", "sentiment_lexicon", "lemma_dictionary"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in (r if isinstance(r, tuple) else tuple(r))) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of column names and rows (doubles to 6 places)."""
    names, expected = duckdb_rows(data_dir, sql)
    if [n.lower() for n in names] != [n.lower() for n in spark_df.columns]:
        return False, f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = normalise(spark_df.collect())
    want = normalise(expected)
    if got == want:
        return True, f"{sum(want.values())} rows match"
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"missing {missing}; extra {extra}"
    )
