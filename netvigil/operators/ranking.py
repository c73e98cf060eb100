"""Ordered running totals without a single-partition window.

Rows are cut into ranges of the order key at approximate quantiles (a bounded
list of cut points read once), each range is summed, the range totals are
turned into offsets over a table of at most ``buckets`` rows, and the running
total inside each range is added to its offset.  Every step is partitioned, so
the work spreads over the cluster however large the input is.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def with_range_bucket(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS, out: str = "__b") -> DataFrame:
    """Add an order-preserving range id of ``key`` (approximately equal-count ranges)."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(c) for c in df.approxQuantile(key, probs, 1.0 / (4 * buckets))})
    splits = [float("-inf"), *cuts, float("inf")]
    if len(splits) < 3:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=key, outputCol=out, handleInvalid="keep").transform(df)


def running_totals(
    df: DataFrame,
    key: str,
    sums: list[str],
    prefix: str = "cum_",
    buckets: int = DEFAULT_BUCKETS,
    with_next: list[str] | None = None,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``prefix + c``: the sum of ``c`` over rows with key <= this row's key.

    Rows are ordered by ``order_cols`` (default ``[key]``), which must be
    unique per row and consistent with ``key``.  With ``with_next``,
    also add ``next_ + c``: the value of ``c`` on the following row in key
    order (null for the last row).
    """
    b = with_range_bucket(df, key, buckets)
    aggs = [F.sum(c).alias(f"__t_{c}") for c in sums]
    if with_next:
        aggs.append(
            F.min_by(F.struct(*[F.col(c) for c in with_next]), F.struct(*[F.col(c) for c in (order_cols or [key])])).alias(
                "__firstvals"
            )
        )
    totals = b.groupBy("__b").agg(*aggs)
    before = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    off_cols = ["__b", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}") for c in sums]]
    if with_next:
        off_cols.append(F.lead("__firstvals").over(Window.orderBy("__b")).alias("__nextvals"))
    # one row per range: at most `buckets` rows, a proven bound for broadcasting
    offsets = totals.select(*off_cols)
    out = b.join(F.broadcast(offsets), "__b")
    order = order_cols or [key]
    inside = Window.partitionBy("__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(c) for c in b.columns if c != "__b"]
    cols += [(F.col(f"__o_{c}") + F.sum(c).over(inside)).alias(prefix + c) for c in sums]
    if with_next:
        lead_w = Window.partitionBy("__b").orderBy(*order)
        for c in with_next:
            ln = F.lead(F.struct(F.col(c).alias("v"))).over(lead_w)
            cols.append(F.when(ln.isNotNull(), ln["v"]).otherwise(F.col("__nextvals")[c]).alias(f"next_{c}"))
    return out.select(*cols)


def row_numbers(df: DataFrame, key: str, order_cols: list[str], out: str = "row_number") -> DataFrame:
    """Add a 1-based position in ``order_cols`` order (``key``: a numeric column
    non-decreasing in that order, used to cut ranges)."""
    counted = df.withColumn("__one", F.lit(1).cast("long"))
    ranked = running_totals(counted, key, ["__one"], prefix="__cum", order_cols=order_cols)
    return ranked.withColumnRenamed("__cum__one", out).drop("__one")
