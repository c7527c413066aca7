"""Properties checked on generated logs against brute-force Python answers."""

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logwarden.operators import business, detect, windows
from logwarden.rules import DEFAULT_RULES
from tests.rows import lake_df

T0 = dt.datetime(2026, 3, 19, 0, 0, 0)
IPS = ["a", "b", "c", " a", None]
URLS = ["/home", "/products", "/cart", "/checkout", "/Home", "/login", None]
STATUSES = [200, 401, 404, 500, 302, None]

row = st.tuples(st.sampled_from(IPS), st.sampled_from(URLS), st.sampled_from(STATUSES),
                st.integers(min_value=0, max_value=400), st.integers(min_value=1, max_value=14))
logs_strategy = st.lists(row, min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def expand(spec):
    rows = []
    for ip, url, status, second, copies in spec:
        t = T0 + dt.timedelta(seconds=second)
        rows.extend([(ip, url, "GET", status, t, 1, t)] * copies)
    return rows


def python_blocklist(rows):
    counts = collections.Counter((r[0], r[3]) for r in rows if r[0] is not None)
    return {ip for (ip, status), n in counts.items()
            for rule in DEFAULT_RULES if status == rule.status and n > rule.threshold}


@SETTINGS
@given(logs_strategy)
def test_blocklist_matches_python_and_ignores_partitioning(spark, spec):
    rows = expand(spec)
    df = lake_df(spark, rows)
    want = python_blocklist(rows)
    assert {r["ip"] for r in detect.blocklist(df).collect()} == want
    shuffled = lake_df(spark, list(reversed(rows))).repartition(3)
    assert {r["ip"] for r in detect.blocklist(shuffled).collect()} == want


@SETTINGS
@given(logs_strategy, logs_strategy)
def test_appending_never_shrinks_the_blocklist(spark, spec, more):
    before = {r["ip"] for r in detect.blocklist(lake_df(spark, expand(spec))).collect()}
    after = {r["ip"] for r in detect.blocklist(lake_df(spark, expand(spec) + expand(more))).collect()}
    assert before <= after


@SETTINGS
@given(logs_strategy)
def test_clean_plus_blocked_successes_is_all_successes(spark, spec):
    rows = expand(spec)
    df = lake_df(spark, rows)
    blocked = python_blocklist(rows)
    ok = [r for r in rows if r[3] == 200]
    assert business.clean_traffic(df).count() + sum(r[0] in blocked for r in ok) == len(ok)
    kpis = business.business_kpis(df).collect()[0]
    for name, url in business.SHOP_PAGES:
        assert kpis[name] == sum(1 for r in ok if r[1] == url and r[0] not in blocked)


@SETTINGS
@given(logs_strategy)
def test_windows_match_python(spark, spec):
    rows = expand(spec)
    df = lake_df(spark, rows)
    by_rule = {r.status: r for r in DEFAULT_RULES}

    def brute(size, slide):
        counts = collections.Counter()
        for ip, _, _, status, t, _, _ in rows:
            if ip is None or status not in by_rule:
                continue
            s = int((t - dt.datetime(1970, 1, 1)).total_seconds())
            k_hi = s // slide
            k = k_hi
            while k * slide > s - size:
                counts[(k * slide, ip, by_rule[status].name)] += 1
                k -= 1
        return {key: n for key, n in counts.items()
                if n > {r.name: r.threshold for r in DEFAULT_RULES}[key[2]]}

    def as_dict(result):
        epoch = dt.datetime(1970, 1, 1)
        return {(int((r["window_start"] - epoch).total_seconds()), r["ip"], r["rule"]): r["count"]
                for r in result.collect()}

    assert as_dict(windows.tumbling_offenders(df)) == brute(60, 60)
    assert as_dict(windows.sliding_offenders(df, size=60, slide=3)) == brute(60, 3)
    assert as_dict(windows.sliding_offenders(df, size=20, slide=8)) == brute(20, 8)


def test_results_do_not_depend_on_row_order(spark):
    spec = [("a", "/home", 200, i, 3) for i in range(12)] + [("b", "/login", 401, 5, 11)]
    rows = expand(spec)
    one = sorted(detect.blocklist_detail(lake_df(spark, rows)).collect())
    two = sorted(detect.blocklist_detail(lake_df(spark, rows[::-1]).repartition(5, F.rand())).collect())
    assert one == two
