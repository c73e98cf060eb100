"""From posted or exported flow records to flow metadata and the 34 features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.functions.contract import DEFAULT_IP, FEATURE_COLUMNS, FEATURES, META_FIELDS
from netvigil.functions.numbers import finite_number_columns, to_port
from netvigil.functions.times import parse_free_time
from netvigil.sources.flow_json import parse_json_body, reject_reason

# ---------------------------------------------------------------- posted JSON


def posted_flows(posts: DataFrame, *parts: str) -> DataFrame:
    """One row per flow object of each accepted body, with the ``parts`` asked for.

    Columns: ``post_id, flow_index, received_at, sensor_host`` and of ``sent,
    record, picked`` those in ``parts`` (see :func:`netvigil.sources.flow_json.parse_json_body`).
    """
    parsed = posts.select("post_id", "received_at", "sensor_host", parse_json_body(F.col("body"), *parts).alias("parsed"))
    return parsed.where(F.col("parsed.reason").isNull()).select(
        "post_id",
        "received_at",
        "sensor_host",
        F.posexplode("parsed.flows").alias("flow_index", "flow"),
    ).select(
        "post_id",
        F.col("flow_index").cast("int").alias("flow_index"),
        "received_at",
        "sensor_host",
        *[F.col(f"flow.{part}").alias(part) for part in parts],
    )


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Bodies that are not one JSON object or an array of objects, with a reason."""
    return posts.select("post_id", "received_at", reject_reason(F.col("body")).alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- resolution

META = ["src_ip", "src_port", "dst_ip", "dst_port", "proto", "flow_id"]
_N = len(FEATURES)


def _picked(i: int) -> Column:
    return F.col("picked")[i]


def _meta(name: str) -> Column:
    return _picked(_N + META_FIELDS.index(name))


def resolve_records(flows: DataFrame, ids: list[str], fallback_time: Column) -> DataFrame:
    """Metadata, event time and the 34 unrounded features from each row's ``picked`` texts.

    Features read as finite numbers (absent or junk gives 0.0); addresses
    default to 0.0.0.0; ports truncate toward zero; the event time falls back
    to ``fallback_time``.
    """
    picked = flows.select(
        *ids,
        F.coalesce(parse_free_time(_meta("event_time")), fallback_time).alias("event_time"),
        F.coalesce(_meta("src_ip"), F.lit(DEFAULT_IP)).alias("src_ip"),
        to_port(_meta("src_port")).alias("src_port"),
        F.coalesce(_meta("dst_ip"), F.lit(DEFAULT_IP)).alias("dst_ip"),
        to_port(_meta("dst_port")).alias("dst_port"),
        _meta("proto").alias("proto"),
        F.lit(None).cast("long").alias("flow_id"),
        *[_picked(i).alias(c) for i, c in enumerate(FEATURE_COLUMNS)],
    )
    return finite_number_columns(picked, list(FEATURE_COLUMNS), [*ids, "event_time", *META], booleans=True)


def resolved_flows(posts: DataFrame) -> DataFrame:
    """Posted flows with metadata, event time and the 34 unrounded features."""
    flows = posted_flows(posts, "picked")
    return resolve_records(flows, ["post_id", "flow_index", "received_at", "sensor_host"], F.col("received_at"))


def features_map(cols: tuple[str, ...] = FEATURE_COLUMNS) -> Column:
    """Map from contract feature name to the value of its column."""
    return F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), F.array(*[F.col(c) for c in cols]))


def feature_vector(cols: tuple[str, ...] = FEATURE_COLUMNS) -> Column:
    """The 34 features in contract order as single-precision floats."""
    return F.array(*[F.col(c).cast("float") for c in cols])


def vector_is_finite(vec: Column) -> Column:
    return F.forall(vec, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


# ---------------------------------------------------------------- exported flow summaries


def live_features() -> dict[str, Column]:
    """The ten features that a live sensor computes from a flow-meter summary.

    A zero-length flow divides by 1e-9 s, as the sensor does.
    """
    d = F.coalesce(F.col("bidirectional_duration_ms"), F.lit(0)).cast("double")
    secs = F.greatest(d / F.lit(1000.0), F.lit(1e-9))

    def n(c: str) -> Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return {
        "packet_length_std": n("bidirectional_stddev_ps"),
        "total_length_of_bwd_packets": n("dst2src_bytes"),
        "subflow_bwd_bytes": n("dst2src_bytes"),
        "destination_port": n("dst_port"),
        "total_length_of_fwd_packets": n("src2dst_bytes"),
        "subflow_fwd_bytes": n("src2dst_bytes"),
        "packet_length_mean": n("bidirectional_mean_ps"),
        "flow_duration": d * F.lit(1000.0),
        "flow_bytes_per_s": n("bidirectional_bytes") / secs,
        "flow_packets_per_s": n("bidirectional_packets") / secs,
    }


def map_flow_summary(df: DataFrame, first_seen_col: str = "bidirectional_first_seen_ms") -> list[Column]:
    """Metadata and the 34 features of a flow-meter summary: ten computed, 24 zero."""
    computed = live_features()
    feats = [computed.get(c, F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS]
    proto = F.col("protocol")
    meta = [
        F.timestamp_millis(F.col(first_seen_col).cast("long")).alias("event_time"),
        F.coalesce(F.col("src_ip"), F.lit(DEFAULT_IP)).alias("src_ip"),
        F.when(F.col("src_port") != 0, F.col("src_port")).cast("int").alias("src_port"),
        F.coalesce(F.col("dst_ip"), F.lit(DEFAULT_IP)).alias("dst_ip"),
        F.coalesce(F.col("dst_port"), F.lit(0)).cast("int").alias("dst_port"),
        F.when(proto != 0, proto.cast("string")).alias("proto"),
    ]
    return meta + feats
