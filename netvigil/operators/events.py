"""Queries over the stored event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netvigil.functions.numbers import finite_or_zero
from netvigil.functions.times import hour_start, utc_day

MAX_LIMIT = 2000


def recent(events: DataFrame, only_anomaly: bool = False, limit: int = 100) -> DataFrame:
    """Newest events first (ties by larger id), filtered before the limit; a top-k sort."""
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit}")
    src = events.where(F.col("is_anomaly")) if only_anomaly else events
    return src.orderBy(F.desc("event_time"), F.desc("id")).limit(limit)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events, anomalies, distinct sources and mean score per UTC hour and sensor."""
    return events.groupBy(hour_start(F.col("event_time")).alias("hour"), "sensor_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.countDistinct("src_ip").alias("distinct_sources"),
        F.avg("mlp_score").alias("mean_score"),
    )


def source_activity(blocked: DataFrame, events: DataFrame) -> DataFrame:
    """Per blocked address: stored events, anomalies, first and last event time, top score.

    Events are aggregated per address first (map-side combine), then joined.
    """
    per = events.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max("mlp_score").alias("max_score"),
    )
    j = blocked.select("src_ip").join(per, "src_ip", "left")
    return j.select(
        "src_ip",
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies"),
        "first_seen",
        "last_seen",
        "max_score",
    )


def incidents(events: DataFrame, quiet_minutes: int = 30) -> DataFrame:
    """Anomalous events of each source, grouped into incidents parted by ``quiet_minutes`` or more without any.

    Events of one time slot as long as the quiet gap always belong together, so
    only the slots of a source are put in order, not its events.
    """
    gap = quiet_minutes * 60_000_000
    anomalies = events.where("is_anomaly").withColumn("slot", F.floor(F.unix_micros("event_time") / F.lit(gap)))
    slots = anomalies.groupBy("src_ip", "slot").agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    in_order = Window.partitionBy("src_ip").orderBy("slot")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    slots = slots.withColumn("start", F.when(F.coalesce(quiet >= gap, F.lit(True)), F.col("first")))
    slots = slots.select("src_ip", "slot", F.max("start").over(in_order).alias("started_at"))
    score = F.when(~F.isnan("mlp_score"), F.col("mlp_score"))
    return anomalies.join(slots, ["src_ip", "slot"]).groupBy("src_ip", "started_at").agg(
        F.max("event_time").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("dst_ip").alias("targets"),
        F.countDistinct("dst_port").alias("target_ports"),
        F.max(score).alias("max_score"),
    )


def incident_packets(events: DataFrame, packets: DataFrame, flow_seconds: int = 300, slot_seconds: int = 3600) -> DataFrame:
    """Packets that the source of an incident sent or received from its start until ``flow_seconds`` after its end.

    An event's time is the start of its flow, so the last flow's packets come after
    it.  Incidents and packets meet by address and time slot; a busy address is
    spread over its slots.  Copies of a packet count once.
    """
    slot = lambda micros: F.floor(micros / F.lit(slot_seconds * 1_000_000))
    until = F.unix_micros("ended_at") + F.lit(flow_seconds * 1_000_000)
    spans = incidents(events).select(F.col("src_ip").alias("incident_ip"), "started_at", until.alias("until"))
    spans = spans.withColumn("slot", F.explode(F.sequence(slot(F.unix_micros("started_at")), slot(F.col("until")))))
    side = lambda own, peer, sent: F.struct(F.col(own).alias("incident_ip"), F.col(peer).alias("peer_ip"), F.lit(sent).alias("sent"))
    ends = packets.select("packet_id", "ts", "size", F.inline(F.array(side("src_ip", "dst_ip", True), side("dst_ip", "src_ip", False))))
    ends = ends.where("sent or incident_ip <> peer_ip").withColumn("slot", slot(F.unix_micros("ts")))
    within = ends.join(spans, ["incident_ip", "slot"]).where((F.col("ts") >= F.col("started_at")) & (F.unix_micros("ts") <= F.col("until")))
    columns = ["incident_ip", "started_at", "packet_id", "ts", "sent", "peer_ip", "size"]
    return within.select(columns).dropDuplicates(["incident_ip", "packet_id"])


def saved_values(names: list[str]) -> list[Column]:
    """The features of a stored event: only a finite JSON number under the exact name counts, all else is 0.0."""
    saved = F.from_json("features_json", T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    return [finite_or_zero(saved[n]) for n in names]


def drift(events: DataFrame, scaler: DataFrame) -> DataFrame:
    """Mean, spread and share of zeros of every feature per UTC day and sensor, against the scaler's figures.

    Only a finite JSON number under the feature's exact name counts as its value; all else is 0.0.
    """
    names = [r["feature"] for r in scaler.select("feature").collect()]  # one row per model input
    saved = F.from_json("features_json", T.StructType([T.StructField(n, T.DoubleType()) for n in names]))
    values = events.select(utc_day(F.col("event_time")).alias("day"), "sensor_name", saved.alias("saved"))
    entries = F.array(*[F.struct(F.lit(n).alias("feature"), finite_or_zero(F.col("saved")[n]).alias("value")) for n in names])
    figures = values.select("day", "sensor_name", F.inline(entries)).groupBy("day", "sensor_name", "feature").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("value").alias("live_mean"),
        F.stddev_pop("value").alias("live_stddev"),
        F.avg((F.col("value") == 0).cast("double")).alias("zero_share"),
    )
    scale = F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    return figures.join(F.broadcast(scaler.select("feature", "mean", scale.alias("scale"))), "feature").select(
        "day",
        "sensor_name",
        "feature",
        "events",
        "live_mean",
        "live_stddev",
        "zero_share",
        ((F.col("live_mean") - F.col("mean")) / F.col("scale")).alias("shift"),
        (F.col("live_stddev") / F.col("scale")).alias("spread"),
    )
