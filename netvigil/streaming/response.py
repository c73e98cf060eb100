"""Streaming blocklist and auto-block."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.operators import blocklist as bl
from netvigil.sources.tables import work_dir
from netvigil.streaming.common import read_batches, run_available, table_stream, write_batch


def blocklist_stream(actions: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the per-address last counting action as checkpointed aggregation state.

    Each micro-batch emits the addresses whose state changed (update mode);
    they are written to that batch's folder, so a replayed batch replaces its
    own output.  The cursor (largest id seen) is emitted with every batch.
    """
    acts = actions.select("src_ip", "id", bl.counting_action(F.col("action_type")).alias("act"))
    state = acts.groupBy("src_ip").agg(
        F.max_by(F.when(F.col("act").isNotNull(), F.struct("act", "id")), F.when(F.col("act").isNotNull(), F.col("id"))).alias("last"),
        F.max("id").alias("cursor"),
    )

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(
            df.select("src_ip", F.col("last.act").alias("act"), F.col("last.id").alias("id"), "cursor"), out, batch_id
        )

    run_available(state.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def blocklist_from_updates(spark: SparkSession, out: str) -> DataFrame:
    """The current blocklist from the emitted state changes: each address's newest update."""
    rows = read_batches(spark, out, "src_ip string, act string, id long, cursor long")
    last = rows.groupBy("src_ip").agg(F.max_by(F.struct("act", "id"), "batch_id").alias("s"))
    return last.where(F.col("s.act") == "BLOCK").select("src_ip", F.col("s.id").alias("deciding_id"))


def stream_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blocklist kept current from the action log read as a stream."""
    base = work_dir(spark, "stream-blocklist")
    out = os.path.join(base, "updates")
    blocklist_stream(table_stream(spark, data_dir, "firewall_actions"), out, os.path.join(base, "checkpoint"))
    return blocklist_from_updates(spark, out)


def auto_block_stream(events: DataFrame, out: str, checkpoint: str, action: str = "BLOCK") -> None:
    """Append one block command per anomalous stored event to ``out`` exactly once
    (file sink with a commit log)."""
    run_available(bl.auto_block(events, action).writeStream.format("parquet").option("path", out), checkpoint)


def stream_auto_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block commands issued as anomalous events are stored, each appended once."""
    base = work_dir(spark, "stream-auto-block")
    out = os.path.join(base, "actions")
    auto_block_stream(table_stream(spark, data_dir, "flow_events"), out, os.path.join(base, "checkpoint"))
    return spark.read.parquet(out)
