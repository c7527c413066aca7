"""Groups of intruders and quiet attackers, on made-up logs and against a comparison of all pairs."""

import datetime as dt
import random

from logwarden.operators import campaigns, detect
from logwarden.operators.campaigns import coordinated_attackers, hidden_attackers
from tests.rows import lake_df, lake_rows

T = dt.datetime(2026, 3, 19, 10)


def attacks(ip, *targets):
    """Made-up failed requests: one for each target, and enough without a time to count as an intruder."""
    return [(ip, f"/{t}", "GET", 404, T, 1, T) for t in targets] + [(ip, "/", "GET", 404, None, 1, T)] * 11


def brute_force(owned):
    ips = sorted(owned)
    group = {ip: ip for ip in ips}
    for a in ips:
        for b in ips:
            if a < b and owned[a] & owned[b] and 2 * len(owned[a] & owned[b]) >= len(owned[a] | owned[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {ip: new if g == old else g for ip, g in group.items()}
    return {(ip, g, sum(o == g for o in group.values()), len(owned[ip])) for ip, g in group.items()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    # Everybody attacks target 0, many have the same targets, and some have none.
    owned = {f"ip{i}": set(random.sample(range(1, 25), random.choice((0, 1, 1, 2, 3, 4, 6, 9)))) | {0} for i in range(120)}
    owned |= {"none": set(), "nothing": set(), "half": {101, 102}, "half of it": {101}, "copy": {101}}
    rows = [row for ip, targets in owned.items() for row in attacks(ip, *targets)]
    found = coordinated_attackers(lake_df(spark, rows)).collect()
    assert len(found) == len(owned) and set(map(tuple, found)) == brute_force(owned)


def test_the_hour_is_part_of_a_target(spark):
    later = [(ip, url, m, s, t and t + dt.timedelta(hours=1), b, i) for ip, url, m, s, t, b, i in attacks("b", 1)]
    found = coordinated_attackers(lake_df(spark, attacks("a", 1) + later)).collect()
    assert sorted(map(tuple, found)) == [("a", "a", 1, 1), ("b", "b", 1, 1)]


def test_quiet_clients_are_scored_by_what_intruders_request(spark):
    rows = lake_rows([("loud", "/.env", 404, 11), ("quiet", "/.env", 404, 3), ("quiet", "/home", 200, 1),
                      ("visitor", "/home", 200, 2), ("visitor", None, 200, 5), ("scraper", "/home", 200, 31),
                      ("unread", None, 404, 1), (None, "/.env", 404, 20)])
    found = {r["ip"]: tuple(r)[1:] for r in hidden_attackers(lake_df(spark, rows)).collect()}
    assert found == {"quiet": (4, 0.375, 0.5), "visitor": (2, 0.0, 0.0)}


def test_clients_of_a_popular_page_do_not_meet_in_one_task(spark, monkeypatch):
    logs = lake_df(spark, lake_rows([("loud", "/home", 200, 1), ("loud", "/.env", 404, 11), ("v0", "/.env", 404, 1)]
                                    + [(f"v{i}", page, 200, 1) for i in range(400) for page in ("/home", "/news", f"/{i}")]))
    expected = sorted(map(tuple, hidden_attackers(logs).collect()))
    assert len(expected) == 400 and expected[0] == ("v0", 4, (1 / 401 + 1 / 2) / 4, 1 / 2)
    # No list counts as short now, so that requests are shuffled to the shares of their kind, save for common kinds.
    monkeypatch.setattr(detect, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(campaigns, "COMMON_CLIENTS", 100, raising=False)
    met = []
    monkeypatch.setattr(campaigns, "to_join", lambda rows, key="ip": met.append(rows) or detect.to_join(rows, key))
    assert sorted(map(tuple, hidden_attackers(logs).collect())) == expected
    assert {r["url"] for r in met[-1].collect()} == {"/.env"}
