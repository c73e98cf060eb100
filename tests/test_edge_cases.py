"""Edge cases of parsing, numbers, times, signatures, folds and splits, on rows the tests build."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from netvigil.functions.hashing import hmac_sha256_hex
from netvigil.functions.numbers import finite_number_columns, to_port
from netvigil.functions.times import iso_utc, parse_free_time
from netvigil.operators import auth, blocklist, flows
from netvigil.operators.metrics import roc_auc, round_half_up_4

UTC = dt.timezone.utc


def test_numbers_are_finite(spark):
    vals = [None, "", "  ", "NaN", "-Infinity", "1e999", "1d", "0x1p3", "junk", " 1.5 ", "-1", "1_000", "true", "false", "5.", ".5", "1__0"]
    want = [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.5, -1.0, 1000.0, 1.0, 0.0, 5.0, 0.5, 0.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = [r["v"] for r in finite_number_columns(df, ["v"], ["i"], booleans=True).orderBy("i").collect()]
    assert got == want
    in_csv = [r["v"] for r in finite_number_columns(df, ["v"], ["i"]).orderBy("i").collect()]
    assert in_csv == [0.0 if v == "true" else w for v, w in zip(vals, want)]


def test_ports_truncate(spark):
    df = spark.createDataFrame([("443.9",), ("-2.5",), ("junk",), (None,), ("inf",)], "v string")
    assert [r[0] for r in df.select(to_port(F.col("v"))).collect()] == [443, -2, None, None, None]


def test_free_time_forms(spark):
    vals = [
        "2026-01-18 07:00:00",
        "2026-03-02T06:30:41.311833Z",
        "2026-03-02T06:30:41+07:00",
        "03/02/2026 07:35",
        "13/02/2026 07:35:01",
        "07:00",
        "junk",
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(F.unix_micros(parse_free_time(F.col("v")))).collect()]

    def us(*a):
        return int(dt.datetime(*a, tzinfo=UTC).timestamp() * 1_000_000)

    assert got[0] == us(2026, 1, 18, 7, 0, 0)
    assert got[1] == us(2026, 3, 2, 6, 30, 41) + 311833
    assert got[2] == us(2026, 3, 1, 23, 30, 41)
    assert got[3] == us(2026, 3, 2, 7, 35)
    assert got[4] == us(2026, 2, 13, 7, 35, 1)
    assert got[5] is None and got[6] is None


def test_iso_text_is_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 7, 5, 9, 120, tzinfo=UTC),)], "t timestamp")
    assert df.select(iso_utc(F.col("t"))).first()[0] == "2026-03-02T07:05:09.000120+00:00"


def test_hmac_equals_python(spark):
    # made-up key, time, nonce and body for the test
    msg = "1768719600.n1." + '{"a":1}'
    want = hmac.new(b"test-key", msg.encode(), hashlib.sha256).hexdigest()
    assert want == "8f0553484f228ac8611d56453fe9f8bfe3464166719c8c922385364fd6e938c8"
    df = spark.createDataFrame([(msg,)], "m string")
    assert df.select(hmac_sha256_hex("test-key", F.col("m"))).first()[0] == want


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, received_at timestamp, scope string, nonce string")


def test_replay_chain_expires_from_last_stored_use(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    rows = [(i + 1, base + dt.timedelta(seconds=s), "ingest", "n1") for i, s in enumerate([0, 144, 288, 432])]
    stored = spark.createDataFrame([], "scope string, nonce string, expires_at timestamp")
    got = dict(auth.replay_flags(_requests(spark, rows), stored).collect())
    assert got == {1: False, 2: True, 3: True, 4: False}


def test_replay_uses_stored_nonces_ignoring_case_and_padding(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    stored = spark.createDataFrame(
        [("ingest", "ABC", base + dt.timedelta(seconds=10))], "scope string, nonce string, expires_at timestamp"
    )
    rows = [(1, base + dt.timedelta(seconds=5), "ingest", " abc "), (2, base + dt.timedelta(seconds=11), "ingest", "abc")]
    assert dict(auth.replay_flags(_requests(spark, rows), stored).collect()) == {1: True, 2: False}


def test_freshness_boundaries(spark):
    now = dt.datetime(2026, 1, 18, 7, 0, tzinfo=UTC)
    t = int(now.timestamp())
    rows = [
        (1, now, str(t - 120), "n", "s"),
        (2, now, str(t - 121), "n", "s"),
        (3, now, str(t + 121), "n", "s"),
        (4, now, "12x", "n", "s"),
        (5, now, str(t), "", "s"),
    ]
    df = spark.createDataFrame(rows, "request_id long, received_at timestamp, ts_header string, nonce string, signature string")
    got = dict(df.select("request_id", auth.freshness_status()).collect())
    assert got == {1: "ok", 2: "stale", 3: "stale", 4: "bad_timestamp", 5: "missing_headers"}


def test_blocklist_changes_and_state(spark):
    acts = spark.createDataFrame(
        [(1, "a", "UNBLOCK"), (2, "a", "BLOCK"), (3, "a", "block"), (4, "a", "UNBLOCK"), (5, "b", "BLOCK"),
         (6, "b", "unblock"), (7, "b", "block"), (8, "b", "NOTE"), (9, "c", " BLOCK")],
        "id long, src_ip string, action_type string",
    )
    ch = sorted(tuple(r) for r in blocklist.changes(acts, id_range=2).collect())
    assert ch == [(2, "a", "add"), (4, "a", "delete"), (5, "b", "add"), (6, "b", "delete"), (7, "b", "add")]
    assert sorted(tuple(r) for r in blocklist.blocklist(acts).collect()) == [("b", 7)]
    assert blocklist.log_cursor(acts).first()[0] == 9


def test_flow_timeouts(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    pk = [
        (1, t0, "10.0.0.1", 1000, "10.0.0.2", 80, 6, 60),
        (2, t0 + dt.timedelta(milliseconds=9999), "10.0.0.2", 80, "10.0.0.1", 1000, 6, 100),
        (2, t0 + dt.timedelta(milliseconds=9999), "10.0.0.2", 80, "10.0.0.1", 1000, 6, 100),
        (3, t0 + dt.timedelta(milliseconds=19999), "10.0.0.1", 1000, "10.0.0.2", 80, 6, 60),
        (4, t0, "10.0.0.9", None, "10.0.0.8", None, 1, 40),
    ]
    df = spark.createDataFrame(pk, "packet_id long, ts timestamp, src_ip string, src_port int, dst_ip string, dst_port int, protocol int, size int")
    out = {(r["src_ip"], r["first_seen_ms"] % 100000): r for r in flows.assemble(df).collect()}
    first = out[("10.0.0.1", int(t0.timestamp() * 1000) % 100000)]
    assert first["bidirectional_packets"] == 2 and first["src2dst_bytes"] == 60 and first["dst2src_bytes"] == 100
    assert ("10.0.0.1", (int(t0.timestamp() * 1000) + 19999) % 100000) in out
    icmp = out[("10.0.0.9", int(t0.timestamp() * 1000) % 100000)]
    assert icmp["src_port"] == 0 and icmp["bidirectional_stddev_ps"] == 0.0


def test_active_timeout_is_a_fold(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    times = [0, 5000, 10000 - 1, 15000, 20000, 24000]  # no idle gap; active 10 s
    pk = [(i, t0 + dt.timedelta(milliseconds=m), "a", 1, "b", 2, 6, 10) for i, m in enumerate(times)]
    df = spark.createDataFrame(pk, "packet_id long, ts timestamp, src_ip string, src_port int, dst_ip string, dst_port int, protocol int, size int")
    base = int(t0.timestamp() * 1000)
    got = sorted((r["first_seen_ms"] - base, r["bidirectional_packets"]) for r in flows.assemble(df, 10000, 10000).collect())
    assert got == [(0, 3), (15000, 3)]


def test_round_half_up(spark):
    df = spark.createDataFrame([(453430, 454620), (1, 8), (0, 3)], "c long, n long")
    assert [r[0] for r in df.select(round_half_up_4(F.col("c"), F.col("n"))).collect()] == [0.9974, 0.125, 0.0]


def test_auc_matches_pair_count(spark):
    rows = [("x", 1, 0.9), ("x", 0, 0.9), ("x", 1, 0.5), ("x", 0, 0.1), ("x", 0, 0.5), ("x", 1, 0.2)]
    pred = spark.createDataFrame(rows, "label string, y int, score double")
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert roc_auc(pred).first()[0] == pytest.approx(want)
