"""Streaming replay guard and signed ingest.

The expiry of every used nonce is keyed state of the query, kept in its
checkpoint.  A timer drops it once event time has passed the expiry.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netvigil.operators import auth
from netvigil.plans.ingest import accepted_events, request_status
from netvigil.sources.tables import read_table, work_dir
from netvigil.streaming.common import lane_of, run_available, table_stream, write_batch

ORDER_SLACK = "1 hour"


def _use_nonces(columns: list[str], ttl_us: int):
    def use(_: Any, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentWatermarkMs()
        expiry = {key: until for key, until in zip(*state.get) if until // 1000 >= now} if state.exists else {}
        if not state.hasTimedOut:
            rows = pd.concat(list(parts)).sort_values(["key", "received_us", "request_id"])
            replay = np.full(len(rows), None, dtype=object)
            using = np.flatnonzero(rows["uses_nonce"].to_numpy(dtype=bool))
            keys, stored = rows["key"].to_numpy()[using], rows["stored_until"].to_numpy()[using]
            seconds = rows["received_us"].to_numpy()[using] // 1_000_000 * 1_000_000
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)] if len(keys) else []
            for a, b in zip(edges[:-1], edges[1:]):
                before = max(expiry.get(keys[a], auth.NEVER), int(stored[a]))
                replay[using[a:b]], expiry[keys[a]] = auth.fold_uses(seconds[a:b], before, ttl_us)
            rows["replay"] = replay
            yield rows[columns]
        if expiry:
            state.update((list(expiry), [int(until) for until in expiry.values()]))
            state.setTimeoutTimestamp(max(min(expiry.values()) // 1000, now) + 1)
        elif state.exists:
            state.remove()

    return use


def with_replays(requests: DataFrame, stored: DataFrame, ttl_seconds: int = auth.NONCE_TTL_SECONDS) -> DataFrame:
    """Add ``replay`` to a stream of requests, and drop ``received_at`` for ``received_us``.

    Rows with ``uses_nonce`` false pass with a null flag.  ``stored`` holds the
    nonces known before the stream began.  Requests come in receive order;
    ``ORDER_SLACK`` is how far one may lag behind and still be judged.  A task
    holds the requests of one lane within one micro-batch.
    """
    known = stored.groupBy(auth.nonce_key(F.col("scope"), F.col("nonce")).alias("key")).agg(
        F.max(F.unix_micros("expires_at")).alias("stored_until")
    )
    own = F.concat(F.lit("\u0001"), F.col("request_id").cast("string"))
    rows = (
        requests.withWatermark("received_at", ORDER_SLACK)
        .withColumn("received_us", F.unix_micros("received_at"))
        .withColumn("key", F.when(F.col("uses_nonce"), auth.nonce_key(F.col("scope"), F.col("nonce"))).otherwise(own))
        .join(known, "key", "left")
        .na.fill(auth.NEVER, ["stored_until"])
    )
    fields = {f.name: f.dataType.simpleString() for f in requests.schema if f.name not in ("received_at", "uses_nonce")}
    fields |= {"received_us": "long", "replay": "boolean"}
    return rows.withColumn("lane", lane_of("key")).groupBy("lane").applyInPandasWithState(
        _use_nonces(list(fields), ttl_seconds * 1_000_000),
        ", ".join(f"`{name}` {kind}" for name, kind in fields.items()),
        "nonces array<string>, expires array<long>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def replay_guard_stream(requests: DataFrame, stored: DataFrame, base: str) -> str:
    """Write request_id and replay of every fresh request to the returned folder, once each."""
    out = os.path.join(base, "flags")
    fresh = requests.where(auth.freshness_status() == "ok").select("request_id", "received_at", "scope", "nonce")
    flags = with_replays(fresh.withColumn("uses_nonce", F.lit(True)), stored).select("request_id", "replay")
    run_available(flags.writeStream.format("parquet").option("path", out), os.path.join(base, "checkpoint"))
    return out


def stream_replay_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay flags of fresh requests read as a stream, with nonce state across batches."""
    base = work_dir(spark, "stream-replay-guard")
    return spark.read.parquet(
        replay_guard_stream(table_stream(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "request_nonces"), base)
    )


def ingest_stream(requests: DataFrame, stored: DataFrame, base: str, secret: str = auth.DEFAULT_SECRET) -> str:
    """Write accepted events to the returned folder and rejected requests, with their reason, beside it."""
    events_out, rejects_out = os.path.join(base, "events"), os.path.join(base, "rejects")
    uses_nonce = F.col("reject_reason").isNull() & (auth.freshness_status() == "ok")
    sent = auth.parse_event_bodies(requests).withColumn("uses_nonce", uses_nonce).drop("event", "is_object", "reject_reason")

    def sink(df: DataFrame, batch_id: int) -> None:
        batch = auth.parse_event_bodies(df.withColumn("received_at", F.timestamp_micros("received_us")))
        batch = batch.withColumn("fresh", auth.freshness_status()).withColumn("status", request_status(secret)).persist()
        events, rejects = accepted_events(batch, stored, True, secret, checked=batch)
        write_batch(events, events_out, batch_id)
        write_batch(rejects, rejects_out, batch_id)
        batch.unpersist()

    run_available(with_replays(sent, stored).writeStream.foreachBatch(sink), os.path.join(base, "checkpoint"))
    return events_out


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed submissions validated, authenticated and stored as they arrive."""
    base = work_dir(spark, "stream-ingest")
    out = ingest_stream(table_stream(spark, data_dir, "ingest_requests"), read_table(spark, data_dir, "request_nonces"), base)
    return spark.read.parquet(out).select("request_id", "event_time", "src_ip", "dst_ip", "is_anomaly", "verdict", "features_json")
