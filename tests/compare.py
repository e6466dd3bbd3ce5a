"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["members", "subscription_events", "menu_boxes", "box_recipes", "track_events",
          "reviews", "credit_events", "service_logs", "issue_groups", "zip_census",
          "referral_invites", "member_discounts"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def sql_rows(root: str, sql: str, columns=None):
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
        names = list(columns)
    return names, rows


def assert_same(df, root: str, sql: str, digits: int = 6):
    """The DataFrame equals the SQL result as a bag of rows (columns matched by name)."""
    names, expected = sql_rows(root, sql)
    got_cols = df.columns
    assert sorted(got_cols) == sorted(names), (got_cols, names)
    got = [tuple(r[c] for c in names) for r in df.collect()]
    g, e = normalise(got, digits), normalise(expected, digits)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"missing {missing}; unexpected {extra}; columns {names}")
