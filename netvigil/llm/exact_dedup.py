"""Exact duplicates by a tree merge of digest runs, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import text_or_empty, to_members
from netvigil.sources.tables import materialize

KEY = ("digest", "n_bytes")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", fan_in: int = 32, levels: int = 2) -> DataFrame:
    """Find documents of identical text; one of each group is to stay.

    Each input partition is a run of (digest, length) entries with the
    identifier to keep and a count.  Runs are merged ``fan_in`` at a time, level
    by level; every merge holds one entry per distinct text, so a text repeated
    in a third of all rows shrinks at each level and never meets in one task.
    An entry only joins another when the SHA-256 digest and the length agree.

    ``keep`` is ``smallest`` or ``largest`` and names the identifier that stays.
    Returns one row per input row: doc_id, keep_id, group_size, kept,
    text_sha256.  A null text counts as empty, and empty texts are equal.  Rows
    that repeat both identifier and text count in group_size and share one
    ``kept`` value, since the identifier stands for the document.  A row without
    identifier stays only when its whole group has none.
    """
    text = text_or_empty()
    rows = materialize(
        docs.select(
            F.col("doc_id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("n_bytes"),
            F.spark_partition_id().alias("run"),
        ),
        "digests",
    )
    best = {"smallest": F.min, "largest": F.max}[keep]
    merged = rows.groupBy(*KEY, "run").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    for _ in range(levels):
        merged = merged.groupBy(*KEY, F.floor(F.col("run") / fan_in).alias("run")).agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    merged = merged.groupBy(*KEY).agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    repeated = merged.where("group_size > 1")
    return to_members(rows, repeated, KEY).select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
