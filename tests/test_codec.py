"""Decoding awkward messages, validation reasons, encoding and the map hash."""

import datetime as dt

import pytest

from logwarden.functions.geo import pseudo_geo
from logwarden.operators.ingest import encode_logs, parse_messages, quarantine_summary, validate_messages
from logwarden.schema import LOG_SCHEMA, TOPIC_SCHEMA

T = dt.datetime(2026, 3, 19, 10, 5, 22)
GOOD = '{"ip": "a", "url": "/x", "method": "GET", "status": 401, "time": "2026-03-19 10:05:22"}'

# Made-up payloads, including deliberately broken ones, for the decoder.
PAYLOADS = {
    0: GOOD,
    1: "not json",
    2: '[{"ip":"a"}]',
    3: GOOD.replace("401", '"401"'),
    4: GOOD.replace("2026-03-19 10:05:22", "soon"),
    5: '{"ip":"a","z":1}',
    6: GOOD.replace("2026-03-19 10:05:22", "2026-03-19T17:05:22+07:00"),
    7: "{}",
    8: "",
    9: None,
    10: GOOD[:40],
    11: '{"time": "2026-03-19 10:05:22", "status": 200, "method": "GET", "url": "/y", "ip": "b", "ua": "x"}',
    12: GOOD.replace('"a"', "null"),
    13: GOOD.replace('"a"', "7"),
    14: GOOD.replace("2026-03-19 10:05:22", "19/03/2026 10:05:22"),
}


@pytest.fixture
def raw(spark):
    rows = [(0, k, T, None if v is None else v.encode("utf-8")) for k, v in PAYLOADS.items()]
    rows.append((1, 0, T, b"\xff\xfe\x00garbage"))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_parse(raw):
    got = {(r["partition"], r["offset"]): (r["ip"], r["url"], r["method"], r["status"], r["time"])
           for r in parse_messages(raw).collect()}
    nulls = (None,) * 5
    assert got[(0, 0)] == ("a", "/x", "GET", 401, T)
    for k in (1, 2, 7, 8, 9, 10):
        assert got[(0, k)] == nulls
    assert got[(1, 0)] == nulls
    assert got[(0, 3)] == ("a", "/x", "GET", None, T)
    assert got[(0, 4)] == ("a", "/x", "GET", 401, None)
    assert got[(0, 5)] == ("a", None, None, None, None)
    assert got[(0, 6)] == ("a", "/x", "GET", 401, T)
    assert got[(0, 11)] == ("b", "/y", "GET", 200, T)
    assert got[(0, 12)] == (None, "/x", "GET", 401, T)
    assert got[(0, 13)] == (None, "/x", "GET", 401, T)
    assert got[(0, 14)] == ("a", "/x", "GET", 401, None)


def test_validate(raw):
    got = {r["offset"]: r["reason"] for r in validate_messages(raw).collect() if r["partition"] == 0}
    assert got[0] is None and got[11] is None and got[6] is None
    assert {got[k] for k in (1, 2, 7, 8, 9, 10)} == {"not_json", "missing_field"}
    assert got[7] == "missing_field"
    assert all(got[k] == "not_json" for k in (1, 2, 8, 9, 10))
    assert got[3] == "bad_type" and got[4] == "bad_type" and got[13] == "bad_type"
    assert got[14] == "bad_type"
    assert got[5] == "missing_field" and got[12] == "missing_field"
    summary = {r["reason"]: r["messages"] for r in quarantine_summary(raw).collect()}
    assert sum(summary.values()) == len(PAYLOADS) + 1 and summary["valid"] == 3


def test_encode_round_trip(spark):
    rows = [("1.2.3.4", "/a,\"b\"", "GET", 200, T), (None, None, None, None, None),
            ("é", " /x ", "get", 302, T + dt.timedelta(seconds=1))]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    encoded = encode_logs(logs)
    texts = sorted(bytes(r["value"]).decode("utf-8") for r in encoded.collect())
    assert "{}" in texts
    assert '{"ip":"1.2.3.4","url":"/a,\\"b\\"","method":"GET","status":200,"time":"2026-03-19 10:05:22"}' in texts
    raw = encoded.selectExpr("0 AS partition", "CAST(0 AS BIGINT) AS offset",
                             "CAST(NULL AS TIMESTAMP) AS broker_time", "value")
    back = parse_messages(raw, keep=()).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_encode_drops_fractions_of_a_second(spark):
    logs = spark.createDataFrame([("a", "/", "GET", 200, T + dt.timedelta(microseconds=999999))],
                                 LOG_SCHEMA)
    text = bytes(encode_logs(logs).collect()[0]["value"]).decode()
    assert text.endswith('"time":"2026-03-19 10:05:22"}')


def test_pseudo_geo_published_samples(spark):
    df = spark.createDataFrame([("192.168.1.45",), ("10.0.0.99",)], "ip string")
    got = {r["ip"]: (r["g"]["lat"], r["g"]["lon"]) for r in df.select("ip", pseudo_geo("ip").alias("g")).collect()}
    assert got == {"192.168.1.45": (36, 86), "10.0.0.99": (-29, -72)}


def test_pseudo_geo_matches_big_integer_arithmetic(spark):
    import hashlib
    ips = [f"10.{i}.{i * 7 % 256}.{i * 13 % 256}" for i in range(200)] + [" 10.0.0.1", "unknown"]
    df = spark.createDataFrame([(ip,) for ip in ips], "ip string")
    got = {r["ip"]: (r["g"]["lat"], r["g"]["lon"]) for r in df.select("ip", pseudo_geo("ip").alias("g")).collect()}
    for ip in ips:
        h = int(hashlib.md5(ip.encode()).hexdigest(), 16)
        assert got[ip] == ((h % 160) - 80, ((h // 160) % 360) - 180)


def test_repeated_keys_and_further_text_fields(spark):
    # Made-up messages.
    payloads = {
        '{"ip":"a","z":1,"z":2,"status":200,"ua":"x"}': ("a", 200, "x"),
        '{"ip":"a","ip":"b","status":"200","ua":5}': ("b", None, None),
        '{"ip":"a","z":1,"z":2} {}': (None, None, None), '{"ip":"a","z":1,"z":2': (None, None, None),
        "{'ip':'a','z':1,'z':2}": (None, None, None), '{"ua":"x "}': (None, None, "x "), "[]": (None, None, None)}
    raw = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    rows = parse_messages(raw, keep=("value",), extra=("ua",)).collect()
    assert {bytes(r["value"]).decode(): (r["ip"], r["status"], r["ua"]) for r in rows} == payloads
