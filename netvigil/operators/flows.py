"""Packets grouped into two-way flows closed by idle and active timeouts.

Every conversation (the unordered endpoint pair plus protocol) is cut at its idle
pauses, with its packets dealt to tasks by time range.  The active rule depends
on where the current flow began, so it is a fold; only the few stretches that
last that long go through it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.operators.stretches import folded, with_stretch

IDLE_MS = 10_000
ACTIVE_MS = 300_000

FLOW_COLUMNS = [
    "src_ip",
    "src_port",
    "dst_ip",
    "dst_port",
    "protocol",
    "first_seen_ms",
    "last_seen_ms",
    "bidirectional_duration_ms",
    "bidirectional_packets",
    "bidirectional_bytes",
    "src2dst_packets",
    "src2dst_bytes",
    "dst2src_packets",
    "dst2src_bytes",
    "bidirectional_mean_ps",
    "bidirectional_stddev_ps",
]

RANGE_MS = 3_600_000  # packets of a conversation are dealt to tasks by the hour


def endpoints(src_ip: Column, src_port: Column, dst_ip: Column, dst_port: Column) -> tuple[Column, Column]:
    """The sender and the receiver as (ip, port), the lower one first."""
    a = F.struct(src_ip.alias("ip"), src_port.alias("port"))
    b = F.struct(dst_ip.alias("ip"), dst_port.alias("port"))
    return F.when(a <= b, a).otherwise(b), F.when(a <= b, b).otherwise(a)


def conversation_key(src_ip: Column, src_port: Column, dst_ip: Column, dst_port: Column, proto: Column) -> Column:
    """The unordered pair of (address, port) endpoints plus protocol, as one text key."""
    lo, hi = endpoints(src_ip, src_port, dst_ip, dst_port)
    return F.concat_ws("|", lo["ip"], lo["port"].cast("string"), hi["ip"], hi["port"].cast("string"), proto.cast("string"))


def flow_starts(t: np.ndarray, idle_ms: int, active_ms: int) -> np.ndarray:
    """Where flows begin among the ascending packet times of one conversation."""
    idle = np.flatnonzero(np.diff(t, prepend=t[:1] - idle_ms) >= idle_ms)
    starts = []
    for start, end in zip(idle, [*idle[1:], len(t)]):
        while start < end:
            starts.append(start)
            start += int(np.searchsorted(t[start:end], t[start] + active_ms))
    return np.array(starts, dtype=np.int64)


def _active_flows(active_ms: int):
    """Cut a stretch where a flow reaches the active limit; the state is the first time of the open flow."""

    def step(_: pa.RecordBatch, t: np.ndarray, first: int | None) -> tuple[np.ndarray, int]:
        firsts, at, first = np.empty(len(t), dtype=np.int64), 0, int(t[0]) if first is None else first
        while at < len(t):
            end = at + int(np.searchsorted(t[at:], first + active_ms))
            firsts[at:end] = first
            at = end
            if at < len(t):
                first = int(t[at])
        return firsts, first

    return step


def assign(packets: DataFrame, idle_ms: int = IDLE_MS, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Each distinct packet with its conversation ``conv``, time ``t`` (ms) and its flow's first time ``flow_first``.

    A pause of ``idle_ms`` always ends a flow, so a stretch between two pauses
    that is shorter than ``active_ms`` is one flow.  Only longer ones are folded.
    """
    sport = F.coalesce(F.col("src_port"), F.lit(0)).cast("int")
    dport = F.coalesce(F.col("dst_port"), F.lit(0)).cast("int")
    rows = packets.select(
        conversation_key(F.col("src_ip"), sport, F.col("dst_ip"), dport, F.col("protocol")).alias("conv"),
        F.expr("floor(unix_micros(ts) / 1000)").cast("long").alias("t"),
        F.col("packet_id").cast("long").alias("packet_id"),
        "src_ip",
        sport.alias("src_port"),
        "dst_ip",
        dport.alias("dst_port"),
        F.col("protocol").cast("int").alias("protocol"),
        F.col("size").cast("int").alias("size"),
    )
    rows = with_stretch(rows, "conv", "t", idle_ms, RANGE_MS, "packet_id")
    reaches_limit = F.max("t") - F.min("t") >= active_ms
    return folded(rows, "conv", reaches_limit, F.col("stretch"), ["t", "packet_id"], _active_flows(active_ms), "flow_first")


def assemble(packets: DataFrame, idle_ms: int = IDLE_MS, active_ms: int = ACTIVE_MS) -> DataFrame:
    """Two-way flows of ``packets`` (repeated packet ids count once)."""
    return flow_stats(assign(packets, idle_ms, active_ms))


def flow_stats(assigned: DataFrame) -> DataFrame:
    """Per-flow statistics of :func:`assign` output; the sender of a flow's first packet is its source."""
    size, forward = F.col("size").cast("long"), F.struct("src_ip", "src_port") <= F.struct("dst_ip", "dst_port")
    agg = assigned.groupBy("conv", "flow_first").agg(
        F.min_by(F.struct("src_ip", "src_port", "dst_ip", "dst_port", "protocol", forward.alias("up")), F.struct("t", "packet_id")).alias("e"),
        F.max("t").alias("last_seen_ms"),
        F.count(F.lit(1)).alias("bidirectional_packets"),
        F.sum(size).alias("bidirectional_bytes"),
        F.count_if(forward).alias("up_packets"),
        F.coalesce(F.sum(F.when(forward, size)), F.lit(0)).alias("up_bytes"),
        F.avg(size).alias("bidirectional_mean_ps"),
        F.coalesce(F.stddev_samp(size), F.lit(0.0)).alias("bidirectional_stddev_ps"),
    )
    both = {"packets": F.col("bidirectional_packets"), "bytes": F.col("bidirectional_bytes")}
    sent = {f"src2dst_{what}": F.when(F.col("e.up"), F.col(f"up_{what}")).otherwise(total - F.col(f"up_{what}")) for what, total in both.items()}
    agg = agg.withColumns(sent).withColumns({f"dst2src_{what}": total - F.col(f"src2dst_{what}") for what, total in both.items()})
    return agg.select("e.*", F.col("flow_first").alias("first_seen_ms"), "*").withColumn(
        "bidirectional_duration_ms", F.col("last_seen_ms") - F.col("first_seen_ms")
    ).select(*FLOW_COLUMNS)
