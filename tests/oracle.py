"""Run the plain-SQL statement of a job in DuckDB over the same Parquet tables and compare."""

import collections
import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(norm(x) for x in r) for r in res.fetchall()]


def assert_same(df, con, sql, ordered=False):
    cols, expected = sql_rows(con, sql)
    got = spark_rows(df)
    assert df.columns == cols
    if ordered:
        assert got == expected
    else:
        diff_a = collections.Counter(got) - collections.Counter(expected)
        diff_b = collections.Counter(expected) - collections.Counter(got)
        assert not diff_a and not diff_b, (list(diff_a.items())[:3], list(diff_b.items())[:3])
