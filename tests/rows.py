"""Small hand-built access logs for edge-case tests."""

import datetime as dt

from logwarden.schema import LAKE_SCHEMA

T0 = dt.datetime(2026, 3, 19, 10, 5, 22)

# (ip, url, status, copies): thresholds sit exactly on and just past each rule.
BOUNDARY = [
    ("a", "/login", 401, 10),
    ("b", "/login", 401, 11),
    ("b", "/admin", 404, 2),
    ("b", "/home", 200, 3),
    ("c", "/admin", 404, 10),
    ("d", "/admin", 404, 11),
    ("e", "/products", 200, 30),
    ("f", "/products", 200, 31),
    ("g", "/login", 401, 11),
    ("g", "/.env", 404, 20),
    ("h", "/home", 200, 20),
    ("h", "/checkout", 200, 1),
    ("i", "/home", 302, 1),
    (None, "/home", 200, 12),
    (None, "/login", 401, 11),
    (None, None, None, 1),
]


def lake_rows(spec, time=T0):
    out = []
    for ip, url, status, n in spec:
        for _ in range(n):
            method = "GET" if status is not None else None
            t = time if status is not None else None
            out.append((ip, url, method, status, t, 1, time))
    return out


def lake_df(spark, rows):
    return spark.createDataFrame(rows, LAKE_SCHEMA)


def boundary_log(spark):
    return lake_df(spark, lake_rows(BOUNDARY))
