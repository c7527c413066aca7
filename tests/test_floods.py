"""The flood watch over made-up traffic that arrives in several batches, with a restart."""

import datetime as dt
import random

from logwarden.streaming import floods
from tests.rows import lake_df

T = dt.datetime(2026, 3, 19, 22, 30)


def expected(rows, lateness=60):
    minutes = {}
    for ip, _, _, _, time, _, arrived in rows:
        if time is not None:
            start = min(time, arrived).replace(second=0, microsecond=0)
            if arrived <= start + dt.timedelta(seconds=60 + lateness):
                minutes.setdefault(start, []).append(ip)
    out = []
    for start, ips in minutes.items():
        usual = sum(len(minutes.get(start - dt.timedelta(minutes=m), ())) for m in range(1, 61)) / 60
        out.append((start, len(ips), len({ip for ip in ips if ip}), usual, len(ips) / usual if usual else None))
    return sorted(out)


def test_without_anything_published_all_minutes_are_open(spark, workdir):
    rows = [("a", "/", "GET", 200, T, 1, T)]
    assert list(map(tuple, floods.read_floods(spark, workdir + "/none", lake_df(spark, rows)).collect())) == [
        (T, 1, 1, 0.0, None)]
    assert floods.read_floods(spark, workdir + "/none").isEmpty()
