"""Streaming flow assembly.

The packets of open flows are keyed state of the query, kept in its checkpoint.
Conversations are dealt to a fixed number of lanes, and each lane is one entry, so
that the many short ones are handled together.  The watermark trails the newest packet by
the allowed lateness.  No packet before it is accepted any more, so once it
passes a flow's idle or active timeout, a timer emits the flow.  What is emitted
are exactly the flows that the batch assembly gives over all accepted packets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from netvigil.operators import flows
from netvigil.sources.tables import work_dir
from netvigil.streaming.common import folder_stream, lane_of, read_batches, run_available, table_stream, write_batch

LATENESS_MS = 2 * 3600 * 1000
PACKETS = "packet_id long, ts timestamp, src_ip string, src_port int, dst_ip string, dst_port int, protocol int, size int"
CONVERSATION = ("low_ip", "low_port", "high_ip", "high_port", "protocol")
HELD = np.dtype([("conversation", "i8"), ("t", "i8"), ("packet_id", "i8"), ("size", "i8"), ("from_low", "?")])
FLOW_SCHEMA = (
    "src_ip string, src_port int, dst_ip string, dst_port int, protocol int, first_seen_ms long, last_seen_ms long, "
    "bidirectional_duration_ms long, bidirectional_packets long, bidirectional_bytes long, src2dst_packets long, "
    "src2dst_bytes long, dst2src_packets long, dst2src_bytes long, bidirectional_mean_ps double, "
    "bidirectional_stddev_ps double"
)


def _with_starts(packets: np.ndarray, idle_ms: int, active_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """Packets in order of conversation and time, copies left out, and where flows start among them."""
    packets = packets[np.lexsort((packets["packet_id"], packets["t"], packets["conversation"]))]
    other = np.diff(packets["conversation"], prepend=-1) != 0
    distinct = other | (np.diff(packets["packet_id"], prepend=0) != 0)  # copies follow each other
    packets, other = packets[distinct], other[distinct]
    t = packets["t"]
    starts = np.flatnonzero(other | (np.diff(t, prepend=0) >= idle_ms))
    ends = np.append(starts[1:], len(t))
    long = np.flatnonzero(t[ends - 1] - t[starts] >= active_ms)
    cuts = [starts[i] + flows.flow_starts(t[starts[i] : ends[i]], idle_ms, active_ms)[1:] for i in long]
    return packets, np.sort(np.concatenate([starts, *cuts]))


def _flow_rows(conversations: pd.DataFrame, packets: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """One row for each flow; its first packet names the source."""
    n = np.diff(np.append(starts, len(packets)))
    sizes, first_up = packets["size"], packets["from_low"][starts]
    sent = packets["from_low"] == np.repeat(first_up, n)
    total, n_sent, sent_bytes = (np.add.reduceat(x, starts) for x in (sizes, sent.astype(np.int64), sizes * sent))
    mean = total / n
    squares = np.add.reduceat((sizes - np.repeat(mean, n)) ** 2, starts)
    ends = conversations.take(packets["conversation"][starts])
    low, high = ([ends[f"{end}_{part}"].to_numpy() for part in ("ip", "port")] for end in ("low", "high"))
    source, target = ([np.where(first_up == up, a, b) for a, b in zip(low, high)] for up in (True, False))
    first, last = packets["t"][starts], packets["t"][starts + n - 1]
    counts = (n, total, n_sent, sent_bytes, n - n_sent, total - sent_bytes)
    spread = np.sqrt(squares / np.maximum(n - 1, 1))
    return pd.DataFrame(dict(zip(flows.FLOW_COLUMNS, (*source, *target, ends["protocol"].to_numpy(), first, last, last - first, *counts, mean, spread))))


def _close_flows(idle_ms: int, active_ms: int):
    def close(_: Any, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, held = [], np.zeros(0, HELD)
        if state.exists:
            names, packets = state.get
            known, held = [pa.ipc.open_stream(names).read_pandas()], np.frombuffer(packets, HELD)
        arrived = [] if state.hasTimedOut else [part[part["low_ip"].notna()] for part in parts]  # without ticks of the clock
        rows = pd.concat([*known, *(part[list(CONVERSATION)] for part in arrived)], ignore_index=True)
        if rows.empty:
            return
        number = rows.groupby(list(CONVERSATION), sort=False, dropna=False).ngroup().to_numpy()
        conversations = rows[~pd.Series(number).duplicated().to_numpy()]
        added = len(known[0]) if known else 0  # those known keep their numbers
        new = np.zeros(len(rows) - added, HELD)
        new["conversation"] = number[added:]
        for name in HELD.names[1:]:
            new[name] = np.concatenate([part[name].to_numpy() for part in arrived]) if len(new) else 0
        packets, starts = _with_starts(np.concatenate([held, new]), idle_ms, active_ms)
        n = np.diff(np.append(starts, len(packets)))
        due = np.minimum(packets["t"][starts + n - 1] + idle_ms, packets["t"][starts] + active_ms)
        closed = due <= state.getCurrentWatermarkMs()
        gone = np.repeat(closed, n)
        if closed.all():
            if state.exists:
                state.remove()
        else:
            left = packets[~gone]
            still, left["conversation"] = np.unique(left["conversation"], return_inverse=True)
            table = pa.Table.from_pandas(conversations.take(still), preserve_index=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as writer:
                writer.write_table(table)
            state.update((sink.getvalue().to_pybytes(), left.tobytes()))
            state.setTimeoutTimestamp(int(due[~closed].min()))
        if closed.any():
            yield _flow_rows(conversations, packets[gone], np.cumsum(n[closed]) - n[closed])

    return close


def assemble_stream(
    spark: SparkSession,
    packets: DataFrame,
    base: str,
    lateness_ms: int = LATENESS_MS,
    idle_ms: int = flows.IDLE_MS,
    active_ms: int = flows.ACTIVE_MS,
) -> None:
    """Read all packets available now and write every flow that has timed out, once, under ``base``.

    A packet is dropped if an earlier micro-batch held one more than
    ``lateness_ms`` newer; drops are counted.  The state holds the
    packets of about the allowed lateness.
    """
    ticks = os.path.join(base, "ticks")
    spark.createDataFrame([], PACKETS).write.mode("ignore").parquet(ticks)
    names = [field.name for field in spark.createDataFrame([], PACKETS).schema]
    clocked = packets.select(*names).union(folder_stream(spark, ticks, PACKETS)).withWatermark("ts", f"{lateness_ms + 1} milliseconds")
    src_port, dst_port = (F.coalesce(name, F.lit(0)) for name in ("src_port", "dst_port"))
    low, high = flows.endpoints(F.col("src_ip"), src_port, F.col("dst_ip"), dst_port)
    rows = clocked.select(
        "ts",
        *[end[part].alias(f"{name}_{part}") for name, end in (("low", low), ("high", high)) for part in ("ip", "port")],
        "protocol",
        F.expr("unix_micros(ts) div 1000").alias("t"),
        "packet_id",
        "size",
        (F.struct("src_ip", src_port) == F.struct(low["ip"], low["port"])).alias("from_low"),
    )
    dealt = rows.withColumn("lane", lane_of(*CONVERSATION))
    closed = dealt.groupBy("lane").applyInPandasWithState(
        _close_flows(idle_ms, active_ms), FLOW_SCHEMA, "conversations binary, packets binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = closed.writeStream.format("parquet").option("path", os.path.join(base, "flows"))
    for batch_id, dropped in run_available(writer, os.path.join(base, "checkpoint")).items():
        write_batch(spark.createDataFrame([(dropped,)], "dropped long"), os.path.join(base, "dropped"), batch_id)


def end_capture(spark: SparkSession, base: str) -> None:
    """Move the clock past every timeout: the next run emits all open flows and accepts no packet any more."""
    tick = spark.range(1).selectExpr("timestamp'2260-01-01' AS ts")
    columns = [F.lit(None).cast(f.dataType).alias(f.name) if f.name != "ts" else F.col("ts") for f in spark.createDataFrame([], PACKETS).schema]
    tick.select(*columns).write.mode("append").parquet(os.path.join(base, "ticks"))


def assembled_flows(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(FLOW_SCHEMA).parquet(os.path.join(base, "flows"))


def dropped_late(spark: SparkSession, base: str) -> DataFrame:
    """Late packets dropped per micro-batch."""
    return read_batches(spark, os.path.join(base, "dropped"), "dropped long")


def stream_assemble_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flows assembled from the packet capture read as a stream, emitted once each."""
    base, packets = work_dir(spark, "stream-flows"), table_stream(spark, data_dir, "packets")
    assemble_stream(spark, packets, base)
    end_capture(spark, base)
    assemble_stream(spark, packets, base)
    return assembled_flows(spark, base)
