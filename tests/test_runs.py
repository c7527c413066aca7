"""Incidents and visits on generated logs, against plain Python over rows in order."""

import collections
import datetime as dt
import random

import pytest

from logwarden.operators import runs
from logwarden.rules import Rule
from tests.rows import lake_df

T0 = dt.datetime(2026, 3, 19)
STAGES = [(1, "Home", "/home"), (2, "Products", "/products"), (3, "Cart", "/cart")]
AGAIN = [*STAGES, (4, "Back home", "/home"), (5, "More products", "/products")]
RULES = (Rule("brute_force", 401, 3, 1), Rule("guesser", 401, 1, 2), Rule("scanner", 404, 2, 3))


def log_rows(seed, gap):
    """Times lie on and around multiples of the gap, so that runs break or just hold."""
    draw = random.Random(seed)
    rows = []
    for ip in ("a", "b", " a", None):
        second = 0
        for _ in range(40):
            second += draw.choice([0, 0, 1, gap - 1, gap, gap + 1])
            rows.append((ip, draw.choice(["/home", "/products", "/cart", "/x", None]), "GET",
                         draw.choice([200, 200, 200, 401, 404]), T0 + dt.timedelta(seconds=second), 1, T0))
    rows.append(("a", "/home", "GET", 401, None, 1, T0))
    draw.shuffle(rows)
    return rows


def in_runs(rows, gap):
    """Rows of one client and kind, in order of time, cut where the next comes later than the gap."""
    out = []
    for row in sorted(rows, key=lambda r: (r[4], r[1] or "")):
        if out and (row[4] - out[-1][-1][4]).total_seconds() <= gap:
            out[-1].append(row)
        else:
            out.append([row])
    return out


@pytest.mark.parametrize("seed, gap", [(1, 7), (2, 60), (3, 300)])
def test_runs_match_python(spark, seed, gap):
    rows = log_rows(seed, gap)
    logs = lake_df(spark, rows)
    timed = [r for r in rows if r[0] is not None and r[4] is not None]
    incidents = collections.Counter()
    for rule in RULES:
        for ip in {r[0] for r in timed}:
            for run in in_runs([r for r in timed if r[0] == ip and r[3] == rule.status], gap):
                if len(run) > rule.threshold:
                    urls = {r[1] for r in run} - {None}
                    incidents[ip, rule.name, run[0][4], run[-1][4], len(run), len(urls)] += 1
    assert collections.Counter(map(tuple, runs.attack_incidents(logs, RULES, gap).collect())) == incidents

    never = (Rule("never", 404, 1000, 1),)
    visits = [run for ip in {r[0] for r in timed} for run in in_runs([r for r in timed if r[0] == ip and r[3] == 200], gap)]
    for stages in (STAGES, AGAIN):
        reached = collections.Counter()
        for visit in visits:
            since = dt.datetime.min
            for step, _, url in stages:
                later = [r[4] for r in visit if r[1] == url and r[4] >= since]
                if not later:
                    break
                since = min(later)
                reached[step] += 1
        found = runs.visit_funnel(logs, stages, never, gap).collect()
        assert {r["step"]: r["visits"] for r in found} == {step: reached[step] for step, _, _ in stages}

    moves = collections.Counter()
    paged = [r for r in timed if r[1] is not None and r[3] == 200]
    for ip in {r[0] for r in paged}:
        for visit in in_runs([r for r in paged if r[0] == ip], gap):
            pages = [None, *(r[1] for r in visit), None]
            moves.update(zip(pages, pages[1:]))
    assert {(r["from_url"], r["to_url"]): r["moves"] for r in runs.page_flow(logs, never, gap).collect()} == moves


def test_a_visit_funnel_shuffles_clean_rows_once_by_slot_and_once_by_client(spark):
    plan = runs.visit_funnel(lake_df(spark, log_rows(1, 60)), STAGES)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
