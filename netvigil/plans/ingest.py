"""Signed event ingest as batch jobs over received requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.times import iso_utc
from netvigil.operators import auth
from netvigil.sources.tables import read_table

EXPIRY_AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
SIGN_TS = 1773014400


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_requests")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's body checked against the event schema, with the first failing reason."""
    v = auth.parse_event_bodies(_requests(spark, data_dir))
    return v.select("request_id", F.col("reject_reason").isNull().alias("valid"), "reject_reason")


def conform_feature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34-key feature map of every valid request."""
    v = auth.parse_event_bodies(_requests(spark, data_dir)).where(F.col("reject_reason").isNull())
    return v.select("request_id", auth.conformed_features().alias("features"))


def derive_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags and stored verdict of every request whose body is a JSON object."""
    v = auth.parse_event_bodies(_requests(spark, data_dir)).where("is_object")
    typed = v.select("request_id", *auth.typed_event_columns())
    return typed.select("request_id", *auth.verdict_columns())


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header presence, timestamp form and clock skew of every request."""
    return _requests(spark, data_dir).select("request_id", auth.freshness_status().alias("status"))


def detect_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay flag of every fresh request, folding nonce state in receive order."""
    req = _requests(spark, data_dir).where(auth.freshness_status() == "ok")
    stored = read_table(spark, data_dir, "request_nonces")
    return auth.replay_flags(req, stored)


def verify_signatures(spark: SparkSession, data_dir: str, secret: str = auth.DEFAULT_SECRET) -> DataFrame:
    """Recomputed signature of every request carrying all three headers, and whether it matches."""
    req = _requests(spark, data_dir)
    has = (F.length("ts_header") > 0) & (F.length("nonce") > 0) & (F.length("signature") > 0)
    exp = auth.expected_signature(secret)
    return req.where(has).select("request_id", exp.alias("expected"), auth.signature_ok(exp).alias("signature_ok"))


def request_status(secret: str = auth.DEFAULT_SECRET) -> Column:
    """The first failing check of a request with ``reject_reason``, ``fresh`` and ``replay``, or ``ok``."""
    return (
        F.when(F.col("reject_reason").isNotNull(), F.lit("invalid_body"))
        .when(F.col("fresh") != "ok", F.col("fresh"))
        .when(F.col("replay"), F.lit("replay"))
        .when(~auth.signature_ok(auth.expected_signature(secret)), F.lit("bad_signature"))
        .otherwise(F.lit("ok"))
    )


def authentication_status(requests: DataFrame, stored: DataFrame, secret: str = auth.DEFAULT_SECRET) -> DataFrame:
    """``request_id, status`` (plus the validated columns): first failing check wins."""
    v = auth.parse_event_bodies(requests).withColumn("fresh", auth.freshness_status())
    eligible = v.where(F.col("reject_reason").isNull() & (F.col("fresh") == "ok"))
    replays = auth.replay_flags(eligible, stored)
    return v.join(replays, "request_id", "left").withColumn("status", request_status(secret))


def authenticate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One authentication status per request."""
    st = authentication_status(_requests(spark, data_dir), read_table(spark, data_dir, "request_nonces"))
    return st.select("request_id", "status")


def expire_nonces(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXPIRY_AS_OF) -> DataFrame:
    """Stored nonces still valid at ``as_of`` (expiring exactly then stays)."""
    return read_table(spark, data_dir, "request_nonces").where(F.col("expires_at") >= F.lit(as_of))


INGEST_COLUMNS = [
    "request_id",
    "event_time",
    "sensor_name",
    "flow_id",
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "proto",
    "features_json",
    "mlp_score",
    "mlp_anom",
    "iso_score",
    "iso_anom",
    "is_anomaly",
    "verdict",
]


def consumed_nonces(checked: DataFrame, ttl_seconds: int = auth.NONCE_TTL_SECONDS) -> DataFrame:
    """Nonces stored by checked requests (valid body, fresh, not a replay), with their expiry."""
    used = checked.where(
        F.col("reject_reason").isNull() & (F.col("fresh") == "ok") & ~F.coalesce(F.col("replay"), F.lit(False))
    )
    return used.select(
        "scope",
        F.lower(F.btrim("nonce", F.lit(auth.WS_CHARS))).alias("nonce"),
        F.timestamp_seconds(F.unix_seconds("received_at") + F.lit(ttl_seconds)).alias("expires_at"),
    )


def accepted_events(
    requests: DataFrame,
    stored: DataFrame,
    require_signature: bool = False,
    secret: str = auth.DEFAULT_SECRET,
    checked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(events, rejects)``: typed event rows of accepted requests, and rejected
    requests with their reason."""
    if require_signature:
        checked = checked if checked is not None else authentication_status(requests, stored, secret)
        ok = F.col("status") == "ok"
        reason = F.when(F.col("status") == "invalid_body", F.col("reject_reason")).otherwise(F.col("status"))
    else:
        checked = auth.parse_event_bodies(requests)
        ok = F.col("reject_reason").isNull()
        reason = F.col("reject_reason")
    good = checked.where(ok)
    rejects = checked.where(~ok).select("request_id", "received_at", reason.alias("reason"))
    typed = good.select("request_id", "received_at", auth.conformed_features().alias("features_json"), *auth.typed_event_columns())
    return typed.select("*", *auth.verdict_columns()).select(*INGEST_COLUMNS, "received_at"), rejects


def submitted_events(spark: SparkSession, data_dir: str, require_signature: bool = False) -> DataFrame:
    """Accepted submitted events with conformed features and derived verdicts."""
    events, _ = accepted_events(
        _requests(spark, data_dir), read_table(spark, data_dir, "request_nonces"), require_signature
    )
    return events.select(*INGEST_COLUMNS)


def sign_events(spark: SparkSession, data_dir: str, secret: str = auth.DEFAULT_SECRET, ts: int = SIGN_TS) -> DataFrame:
    """Each stored event as a compact key-sorted JSON body with signing headers."""
    ev = read_table(spark, data_dir, "flow_events")
    fmap = F.from_json(F.col("features_json"), "map<string,double>")
    fmap = F.map_from_entries(F.array_sort(F.map_entries(fmap)))
    fields = {
        "dst_ip": F.col("dst_ip"),
        "dst_port": F.col("dst_port"),
        "event_time": iso_utc(F.col("event_time")),
        "features_json": fmap,
        "flow_id": F.col("flow_id"),
        "is_anomaly": F.col("is_anomaly"),
        "iso_anom": F.col("iso_anom"),
        "iso_score": F.col("iso_score"),
        "mlp_anom": F.col("mlp_anom"),
        "mlp_score": F.col("mlp_score"),
        "proto": F.col("proto"),
        "sensor_name": F.col("sensor_name"),
        "src_ip": F.col("src_ip"),
        "src_port": F.col("src_port"),
        "verdict": F.col("verdict"),
    }
    body = F.to_json(F.struct(*[c.alias(k) for k, c in sorted(fields.items())]), {"ignoreNullFields": "false"})
    signed = ev.select(
        "id",
        F.lit(str(ts)).alias("ts_header"),
        F.concat(F.lit("n"), F.col("id").cast("string"), F.lit("-"), F.substring(F.sha2(F.concat_ws(":", F.lit(ts), F.col("id"), F.col("created_at").cast("string")), 256), 1, 16)).alias("nonce"),
        body.alias("body"),
    )
    return signed.select("id", "ts_header", "nonce", auth.expected_signature(secret).alias("signature"), "body")


# Reference SQL (DuckDB dialect, tables as views under their names).
EXPIRE_NONCES_SQL = """
SELECT id, scope, nonce, created_at, expires_at FROM request_nonces
WHERE expires_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

CHECK_FRESHNESS_SQL = """
SELECT request_id,
  CASE
    WHEN ts_header IS NULL OR ts_header = '' OR nonce IS NULL OR nonce = ''
         OR signature IS NULL OR signature = '' THEN 'missing_headers'
    WHEN NOT regexp_matches(trim(ts_header, E' \\t\\n\\r\\x0b\\x0c'), '^[+-]?[0-9](_?[0-9])*$') THEN 'bad_timestamp'
    WHEN abs(epoch(received_at)::BIGINT
             - TRY_CAST(replace(trim(ts_header, E' \\t\\n\\r\\x0b\\x0c'), '_', '') AS HUGEINT)) > 120 THEN 'stale'
    ELSE 'ok'
  END AS status
FROM ingest_requests
"""
