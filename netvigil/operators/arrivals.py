"""How late packets reach the collector, measured against the newest packet that came before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netvigil.functions.times import hour_start
from netvigil.sources.tables import materialize

HOUR = 3600


def lateness(packets: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each distinct packet with ``late_us``: how far its time lies behind the newest one that arrived earlier.

    The newest earlier time is sought within the packet's second of arrival, among
    the earlier seconds of that hour and among the earlier hours, so no task holds
    more packets than one second brings.  Packets without an arrival have null.
    """
    when = F.unix_micros("arrived_at")
    # packets that never arrived are dealt over many keys of their own
    second = F.coalesce(F.floor(when / F.lit(1_000_000)), -1 - F.pmod("packet_id", F.lit(4096)))
    known = packets.dropDuplicates(["packet_id"]).join(arrivals, "packet_id", "left")
    known = materialize(known.select("sensor_name", "ts", when.alias("arrived_us"), second.alias("second")), "arrivals")
    seconds = known.where("second >= 0").groupBy("second").agg(F.max("ts").alias("newest"))
    seconds = seconds.withColumn("hour", F.floor(F.col("second") / HOUR))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # one row per hour of capture
    hours = seconds.groupBy("hour").agg(F.max("newest").alias("newest")).select("hour", F.max("newest").over(earlier).alias("by_hour"))
    in_hour = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.withColumn("by_second", F.max("newest").over(in_hour)).join(hours, "hour")
    before = before.select("second", F.greatest("by_second", "by_hour").alias("before"))
    in_second = Window.partitionBy("second").orderBy("arrived_us").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.max("ts").over(in_second), "before")
    behind = F.greatest(F.coalesce(F.unix_micros(newest) - F.unix_micros("ts"), F.lit(0)), F.lit(0))
    return known.join(before, "second", "left").select("sensor_name", "ts", F.when(F.col("second") >= 0, behind).alias("late_us"))


def late_per_sensor(packets: DataFrame, arrivals: DataFrame, allowed_seconds: int) -> DataFrame:
    """Packets, late packets and the greatest lateness per sensor and UTC hour of packet time."""
    late = F.col("late_us") > F.lit(allowed_seconds * 1_000_000)
    return lateness(packets, arrivals).groupBy("sensor_name", hour_start(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("packets"),
        F.count_if(late).alias("late_packets"),
        (F.max("late_us") / F.lit(1e6)).alias("max_lateness_s"),
    )
