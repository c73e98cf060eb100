"""Sensor work as batch jobs over captured packets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.contract import FEATURE_COLUMNS
from netvigil.functions.times import utc_day
from netvigil.operators import features as fx
from netvigil.operators import arrivals, flows
from netvigil.operators.models import mlp_from_table, scaler_from_table
from netvigil.operators.scoring import score_feature_rows
from netvigil.sources.tables import read_table

FLOW_META = ["event_time", "src_ip", "src_port", "dst_ip", "dst_port", "proto", "first_seen_ms"]


def assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way flows of the packet capture, closed by 10 s idle and 300 s active timeouts."""
    return flows.assemble(read_table(spark, data_dir, "packets"))


def flow_features(flow_rows: DataFrame) -> DataFrame:
    """Flow metadata and the 34 contract features, as the sensor maps a finished flow."""
    f = flow_rows.withColumnRenamed("first_seen_ms", "bidirectional_first_seen_ms")
    mapped = f.select("bidirectional_first_seen_ms", *fx.map_flow_summary(f))
    return mapped.withColumnRenamed("bidirectional_first_seen_ms", "first_seen_ms").select(
        *FLOW_META, *FEATURE_COLUMNS
    )


def packets_to_flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured packets to flows to flow metadata plus the 34 features."""
    return flow_features(assemble_flows(spark, data_dir))


def scored_packet_flows(spark: SparkSession, data_dir: str):
    """``(events, set_aside)`` of the live sensor path in batch: packets, flows, features, scores and verdicts."""
    model = mlp_from_table(read_table(spark, data_dir, "mlp_weights"))
    scaler = scaler_from_table(read_table(spark, data_dir, "scaler_params"))
    return score_feature_rows(packets_to_flow_features(spark, data_dir), model, scaler, FLOW_META)


def distinct_sources_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct source addresses per UTC day and sensor (HyperLogLog++)."""
    packets = read_table(spark, data_dir, "packets")
    return packets.groupBy(utc_day(F.col("ts")).alias("day"), "sensor_name").agg(
        F.approx_count_distinct("src_ip", rsd).alias("sources")
    )


def late_packets_per_sensor(spark: SparkSession, data_dir: str, allowed_seconds: int = 7200) -> DataFrame:
    """Packets per sensor and hour that arrive more than ``allowed_seconds`` behind newer ones."""
    return arrivals.late_per_sensor(
        read_table(spark, data_dir, "packets"), read_table(spark, data_dir, "packet_arrivals"), allowed_seconds
    )


# Reference SQL (DuckDB dialect, tables as views under their names).
LATE_PACKETS_PER_SENSOR_SQL = """
WITH known AS (SELECT DISTINCT ON (packet_id) packet_id, sensor_name, ts FROM packets),
came AS (
  SELECT packet_id, greatest(0, coalesce(epoch_us(max(ts) OVER (
           ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts), 0)) AS late_us
  FROM known JOIN packet_arrivals USING (packet_id)
)
SELECT sensor_name, date_trunc('hour', ts) AS hour, count(*) AS packets,
       count(*) FILTER (WHERE late_us > 7200000000) AS late_packets, max(late_us) / 1e6 AS max_lateness_s
FROM known LEFT JOIN came USING (packet_id) GROUP BY ALL
"""
