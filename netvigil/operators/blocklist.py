"""The firewall action log folded into a blocklist and its change list.

An address is blocked when its last counting action (by id) is a block.
Counting actions are 'BLOCK' and 'UNBLOCK' after upper-casing, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.operators.ranking import running_totals

AUTO_BLOCK_TARGET = "iptables"
AUTO_BLOCK_DESCRIPTION = "Auto-block triggered by anomaly verdict"
# Ids per range when looking up the previous action of an address.
ID_RANGE = 1 << 20


def counting_action(action_type: Column) -> Column:
    a = F.upper(action_type)
    return F.when(a.isin("BLOCK", "UNBLOCK"), a)


def blocklist(actions: DataFrame, order: Column | None = None) -> DataFrame:
    """``src_ip, deciding_id`` of addresses whose last counting action is a block.

    A grouped ``max_by`` with map-side partial aggregation: an address with a
    huge share of the log is combined before the shuffle.
    """
    order = order if order is not None else F.col("id")
    acts = actions.select("src_ip", "id", order.alias("__ord"), counting_action(F.col("action_type")).alias("act"))
    last = acts.where(F.col("act").isNotNull()).groupBy("src_ip").agg(
        F.max_by(F.struct("act", "id"), "__ord").alias("last")
    )
    return last.where(F.col("last.act") == "BLOCK").select("src_ip", F.col("last.id").alias("deciding_id"))


def log_cursor(actions: DataFrame) -> DataFrame:
    """The largest id of the whole log, ignored actions included."""
    return actions.agg(F.max("id").alias("cursor"))


def changes(actions: DataFrame, id_range: int = ID_RANGE) -> DataFrame:
    """Counting actions that change their address's state ('add' or 'delete').

    The previous counting action of each address is found inside id ranges of
    the address, and the first row of a range looks back to the last action
    of the address's previous non-empty range (a small per-range summary), so
    an address with most of the log is still spread over many tasks.
    """
    acts = actions.select("id", "src_ip", counting_action(F.col("action_type")).alias("act")).where(
        F.col("act").isNotNull()
    )
    acts = acts.withColumn("__r", F.floor(F.col("id") / F.lit(id_range)))
    summary = acts.groupBy("src_ip", "__r").agg(F.max_by("act", "id").alias("__last"))
    summary = summary.withColumn(
        "__before", F.lag("__last").over(Window.partitionBy("src_ip").orderBy("__r"))
    ).select("src_ip", "__r", "__before")
    w = Window.partitionBy("src_ip", "__r").orderBy("id")
    local = acts.withColumn("__prev", F.lag("act").over(w))
    j = local.join(summary, ["src_ip", "__r"])
    prev = F.coalesce(F.col("__prev"), F.col("__before"), F.lit("UNBLOCK"))
    changed = j.where(F.col("act") != prev)
    return changed.select(
        "id", "src_ip", F.when(F.col("act") == "BLOCK", F.lit("add")).otherwise(F.lit("delete")).alias("change")
    )


def history(actions: DataFrame) -> DataFrame:
    """The number of blocked addresses right after every action, ignored ones included."""
    step = F.when(F.col("change") == "add", 1).when(F.col("change") == "delete", -1).otherwise(0).cast("long")
    steps = actions.select("id", "created_at").join(changes(actions).select("id", "change"), "id", "left")
    steps = steps.select("id", "created_at", step.alias("blocked"), F.col("id").cast("double").alias("__key"))
    return running_totals(steps, "__key", ["blocked"], order_cols=["id"]).select("id", "created_at", F.col("cum_blocked").alias("blocked"))


def passed_while_blocked(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Events whose source was blocked at their event time, with the deciding block.

    The deciding action is the one with the largest id among those made by then.
    It is sought within the hour of the event and among the summaries of the
    address's earlier hours, so a busy address is spread over many tasks.
    """
    act = F.struct("id", "created_at", (counting_action(F.col("action_type")) == "BLOCK").alias("block"))
    counting = actions.where(counting_action(F.col("action_type")).isNotNull())
    counting = counting.select("src_ip", F.col("created_at").alias("at"), act.alias("act"), F.lit(None).cast("long").alias("event_id"), F.lit(None).cast("boolean").alias("is_anomaly"))
    seen = events.join(counting.select("src_ip").distinct(), "src_ip", "left_semi")
    seen = seen.select("src_ip", F.col("event_time").alias("at"), F.lit(None).cast(counting.schema["act"].dataType).alias("act"), F.col("id").alias("event_id"), "is_anomaly")
    marks = counting.unionByName(seen).withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    earlier = Window.partitionBy("src_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marks.groupBy("src_ip", "hour").agg(F.max("act").alias("top")).select("src_ip", "hour", F.max("top").over(earlier).alias("before"))
    by_then = Window.partitionBy("src_ip", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    decided = marks.withColumn("act", F.max("act").over(by_then)).where("event_id is not null").join(hours, ["src_ip", "hour"])
    decided = decided.withColumn("act", F.greatest("act", "before")).where("act.block")
    return decided.select(
        "event_id", "src_ip", F.col("at").alias("event_time"), "is_anomaly", F.col("act.id").alias("block_id"),
        ((F.unix_micros("at") - F.unix_micros("act.created_at")) / F.lit(1e6)).alias("seconds_since_block"),
    )


def missing_rules(blocked: DataFrame, installed: DataFrame) -> DataFrame:
    """Blocked addresses with no installed rule on any host (one direction only)."""
    return blocked.select("src_ip").join(installed.select("src_ip").distinct(), "src_ip", "left_anti")


def auto_block(events: DataFrame, action: str = "BLOCK") -> DataFrame:
    """One block command per anomalous event with a non-empty source, no de-duplication."""
    return events.where(F.col("is_anomaly") & (F.length("src_ip") > 0)).select(
        F.col("id").alias("event_id"),
        "src_ip",
        F.lit(action).alias("action_type"),
        F.lit(AUTO_BLOCK_TARGET).alias("target"),
        F.lit(AUTO_BLOCK_DESCRIPTION).alias("description"),
    )


def after_cursor(actions: DataFrame, last_id: int) -> DataFrame:
    return actions.where(F.col("id") > F.lit(last_id)).orderBy("id")
