"""Signed event submissions: body validation, freshness, replay and signature checks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.contract import FEATURES
from netvigil.functions.hashing import hmac_sha256_hex
from netvigil.functions.numbers import INTEGER_PATTERN
from netvigil.functions.text import WS_CHARS
from netvigil.functions.times import parse_free_time
from netvigil.operators.stretches import folded, with_stretch
from netvigil.sources.event_json import EVENT_FIELDS, EVENT_TYPE, read_events

DEFAULT_SECRET = "demo-ingest-secret"
MAX_SKEW_SECONDS = 120
NONCE_TTL_SECONDS = 300
NEVER = -(1 << 62)  # an expiry before all times
RANGE_US = 3_600_000_000  # uses of a nonce are dealt to tasks by the hour


def parse_event_bodies(requests: DataFrame) -> DataFrame:
    """Add ``event`` (the typed fields of the body), ``is_object`` and ``reject_reason`` (null when valid).

    Checks, first failing wins: not_object, unknown_field, missing_field,
    bad_type, too_long.  Each body is read once.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in requests.schema)
    read = requests.mapInArrow(read_events, f"{fields}, event {EVENT_TYPE}")
    reason, no_time = F.col("event.reason"), parse_free_time(F.col("event.event_time")).isNull()
    return read.select(
        "*",
        (F.coalesce(reason, F.lit("")) != "not_object").alias("is_object"),
        # a date that no calendar has is of the wrong type, which comes before a text that is too long
        F.when((reason.isNull() | (reason == "too_long")) & no_time, F.lit("bad_type")).otherwise(reason).alias("reject_reason"),
    )


def typed_event_columns() -> list[Column]:
    """The fields of ``event``, typed as the event store holds them."""
    renamed = {"mlp_anom": "mlp_anom_in", "is_anomaly": "is_anomaly_in", "verdict": "verdict_in"}
    typed = {"event_time": parse_free_time(F.col("event.event_time"))}
    typed |= {port: F.col(f"event.{port}").try_cast("int") for port in ("src_port", "dst_port")}
    return [typed.get(name, F.col(f"event.{name}")).alias(renamed.get(name, name)) for name in EVENT_FIELDS if name != "features_json"]


def verdict_columns() -> list[Column]:
    """Flags with null read as false, and the stored verdict: a non-empty supplied one wins."""
    is_anom = F.coalesce(F.col("is_anomaly_in"), F.lit(False))
    verdict = F.when(F.length(F.col("verdict_in")) > 0, F.col("verdict_in")).otherwise(
        F.when(is_anom, F.lit("anomaly")).otherwise(F.lit("normal"))
    )
    return [
        F.coalesce(F.col("mlp_anom_in"), F.lit(False)).alias("mlp_anom"),
        is_anom.alias("is_anomaly"),
        verdict.alias("verdict"),
    ]


def conformed_features() -> Column:
    """Exactly the 34 contract keys with the finite numbers of the body's feature map; others are 0.0."""
    sent = F.coalesce("event.features_json", F.array_repeat(F.lit(0.0), len(FEATURES)))
    return F.map_from_arrays(F.array(*[F.lit(name) for name in FEATURES]), sent)


# ---------------------------------------------------------------- request checks


def freshness_status(max_skew: int = MAX_SKEW_SECONDS) -> Column:
    """'missing_headers', 'bad_timestamp', 'stale' or 'ok' for a request row."""
    ts, nonce, sig = F.col("ts_header"), F.col("nonce"), F.col("signature")
    missing = F.lit(False)
    for c in (ts, nonce, sig):
        missing = missing | c.isNull() | (c == "")
    trimmed = F.btrim(ts, F.lit(WS_CHARS))
    ts_int = F.regexp_replace(trimmed, "_", "").try_cast("decimal(38,0)")
    now = F.unix_seconds(F.col("received_at"))
    stale = ts_int.isNull() | (F.abs(now - ts_int) > F.lit(max_skew))
    return (
        F.when(missing, F.lit("missing_headers"))
        .when(~trimmed.rlike(INTEGER_PATTERN), F.lit("bad_timestamp"))
        .when(stale, F.lit("stale"))
        .otherwise(F.lit("ok"))
    )


def expected_signature(secret: str = DEFAULT_SECRET) -> Column:
    msg = F.concat(F.col("ts_header"), F.lit("."), F.col("nonce"), F.lit("."), F.col("body"))
    return hmac_sha256_hex(secret, msg)


def signature_ok(expected: Column) -> Column:
    return F.coalesce(expected == F.btrim(F.col("signature"), F.lit(WS_CHARS)), F.lit(False))


def nonce_key(scope: Column, nonce: Column) -> Column:
    """Nonce identity: the scope and the trimmed nonce, compared ignoring case."""
    return F.concat_ws("\u0000", scope, F.lower(F.btrim(nonce, F.lit(WS_CHARS))))


def fold_uses(times: np.ndarray, expires: int, ttl: int) -> tuple[np.ndarray, int]:
    """Which uses of one nonce, in ascending ``times``, are replays, and when its last accepted use expires.

    ``expires`` is the expiry stored before.  Only accepted uses are stepped through.
    """
    replay = np.ones(len(times), dtype=bool)
    while (at := int(np.searchsorted(times, expires, side="right"))) < len(times):
        replay[at] = False
        expires = int(times[at]) + ttl
    return replay, expires


def replay_flags(requests: DataFrame, stored: DataFrame, ttl_seconds: int = NONCE_TTL_SECONDS) -> DataFrame:
    """``request_id, replay`` for requests, folding each nonce key in receive order.

    ``requests`` needs ``request_id, received_at, scope, nonce``; ``stored``
    the stored nonces ``scope, nonce, expires_at``.  A request is a replay when
    its key has an unexpired stored copy at its whole-second receive time;
    otherwise it is stored with expiry now + ttl.  After a pause longer than that,
    only a copy stored before all requests can still count.  So the uses of a
    nonce are cut at such pauses, and only repeated uses between two are folded.
    """
    ttl = ttl_seconds * 1_000_000
    key = nonce_key(F.col("scope"), F.col("nonce")).alias("k")
    known = stored.groupBy(key).agg(F.max(F.unix_micros("expires_at")).alias("stored_until"))
    uses = requests.select(
        key,
        (F.unix_seconds("received_at") * 1_000_000).alias("t"),
        F.unix_micros("received_at").alias("received"),
        F.col("request_id").cast("long").alias("request_id"),
    )
    uses = with_stretch(uses, "k", "t", ttl + 1, RANGE_US, "request_id").join(known, "k", "left").na.fill(NEVER, ["stored_until"])

    def step(rows: pa.RecordBatch, times: np.ndarray, expires: int | None) -> tuple[np.ndarray, int]:
        return fold_uses(times, rows.column("stored_until")[0].as_py() if expires is None else expires, ttl)

    order = ["t", "received", "request_id"]
    judged = folded(uses, "k", F.count("*") > 1, F.col("stored_until") >= F.col("t"), order, step, "replay")
    return judged.select("request_id", "replay")
