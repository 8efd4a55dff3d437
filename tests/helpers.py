import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ["stream_snapshots", "stream_pages", "landing_files", "user_profiles", "user_lookups",
          "api_requests", "events", "customer", "documents"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def duck(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_bag(df, sf_dir, sql):
    got, exp = bag(df.collect()), bag(duck(sf_dir, sql))
    assert got == exp, (list((got - exp).items())[:3], list((exp - got).items())[:3])
    return sum(got.values())
