"""Mixing sources to target weights, with built-in functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netvigil.llm.frames import running_total, spread_key, text_or_empty
from netvigil.sources.tables import materialize

WORD = "[^\\x20\\x09-\\x0D]+"


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, max_epochs: int) -> DataFrame:
    """Share out ``share`` times the total size over the sources by weight.

    ``totals`` has source, source_size and n_rows.  Sources take the weights in
    turn, in code-point order with null last.  A target stops at ``max_epochs``
    times the size of its source, and what is cut off goes to the others by
    weight.  That level is found in one pass: ordered by how soon they are full,
    a source is full if an equal level over all later ones would exceed it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    order = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_fill", F.col("_cap") / F.col("weight"))
        .withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_fill"), F.struct("_fill", "_level"))).over(everything)["_level"])
        .withColumn("target", F.coalesce(F.least("_cap", F.col("_level") * F.col("weight")), F.col("_cap")))
        .drop("_cap", "_fill", "_level", "weight")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2, seed: int = 0
) -> DataFrame:
    """Decide how many words of each document a weighted mix of the sources takes.

    Documents get a hash-random key from doc_id and ``seed``.  A source whose
    target exceeds its size is taken whole as often as it fits; the remainder is
    filled in key order up to the exact budget, so the last document may be
    taken in part.  Reruns agree, whatever the partitioning.

    Returns one row per input row: doc_id, size (words), source_size, target,
    taken (words, repeats counted) and copies (``taken / size`` to the nearest
    whole number, for mixes of whole documents).  A document without words takes
    part with size 0 and is neither taken nor copied.  Null is a source of its
    own.  Repeated rows take their turns one after the other.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long").alias("size"),
            spread_key("doc_id", seed=seed).alias("key"),
        ),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    targets = source_targets(totals, weights, share, max_epochs)
    placed = running_total(sized, targets, "source", "key", "size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    extra = F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size")
    return (
        placed.withColumn("epochs", epochs)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), extra - F.col("before"))))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.col("taken").cast("long").alias("taken"),
            F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("copies"),
        )
    )
