"""Sharding by a k-d tree over document metadata."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netvigil.llm.frames import running_total, spread_key, text_or_empty, to_members
from netvigil.sources.tables import materialize

ROW_BYTES = 16
LEVELS = 1024
BIN_BITS = 12
KEY_BITS = 58
DIMENSIONS = ("lang_level", "source_level", "length_level")


@dataclass
class Node:
    """A box of the tree that is to become ``shards`` leaves, numbered from ``first``."""

    first: int
    shards: int
    axis: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def number(self) -> Column:
        """The first shard of the innermost box that holds a row."""
        if self.below is None or self.above is None:
            return F.lit(self.first)
        return F.when(_key(self.axis) < F.lit(self.cut), self.below.number()).otherwise(self.above.number())


def _key(dimension: str) -> Column:
    """Position along a dimension; equal positions are told apart by the text's digest."""
    return F.shiftleft(F.col(dimension).cast("long"), KEY_BITS - 10) + F.shiftrightunsigned(F.col("tie"), 64 - KEY_BITS + 10)


def _lookup(values: dict[int, int]) -> Column:
    """The value of a row's ``node``; null for a node that has none."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("node"))


def _find_cuts(groups: DataFrame, nodes: list[Node]) -> None:
    """Give each node the key that splits its bytes in proportion to the leaves on either side.

    The weighted median is narrowed in two passes over sums of bytes per key
    range; a pass returns at most 2^12 ranges for each of the nodes, however
    many rows there are.
    """
    axis = {d: [n.first for n in nodes if n.axis == d] for d in DIMENSIONS}
    key = F.coalesce(*[F.when(F.col("node").isin(firsts), _key(d)) for d, firsts in axis.items() if firsts])
    left: dict[int, float] = {}
    for step in (1, 2):
        shift = KEY_BITS - BIN_BITS * step
        bins = (
            groups.withColumn("bin", F.shiftright(key - _lookup({n.first: n.cut for n in nodes}), shift))
            .where(F.col("bin").between(0, (1 << BIN_BITS) - 1))
            .groupBy("node", "bin").agg(F.sum("bytes").alias("bytes")).collect()
        )
        for n in nodes:
            own = sorted((r["bin"], r["bytes"]) for r in bins if r["node"] == n.first)
            wanted = left.get(n.first, sum(size for _, size in own) * (n.shards // 2) / n.shards)
            position = size = 0
            for position, size in own:
                if size > wanted:
                    break
                wanted -= size
            # at the end, the nearer edge of the range that holds the median
            n.cut += (position + (step == 2 and wanted > size / 2)) << shift
            left[n.first] = wanted


def shard_tree(groups: DataFrame, shards: int) -> Column:
    """Split the groups into ``shards`` boxes of near equal bytes; returns the shard of a row of ``groups``.

    Level by level, every box is cut across its widest dimension.  The driver
    holds only the cuts, one less than there are shards.
    """
    root = Node(0, shards)
    nodes = [root]
    while nodes := [n for n in nodes if n.shards > 1]:
        split = groups.withColumn("node", root.number()).where(F.col("node").isin([n.first for n in nodes]))
        widths = {r["node"]: r for r in split.groupBy("node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in DIMENSIONS]).collect()}
        for n in nodes:
            n.axis = max(DIMENSIONS, key=lambda d: widths[n.first][d]) if n.first in widths else DIMENSIONS[0]
        _find_cuts(split, nodes)
        for n in nodes:
            half = n.shards // 2
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.shards - half)
        nodes = [child for n in nodes for child in (n.below, n.above)]
    return root.number()


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Deal documents into shards of near equal bytes that hold similar documents.

    A document weighs its UTF-8 bytes plus 16.  Documents of equal text form one
    group and share a shard; a group larger than a shard fills it alone.  Groups
    are placed by language, source and length (1,024 steps each).  Give either
    the number of ``shards`` or the ``target_bytes`` of one.

    Returns one row per input row: doc_id, size, text_crc32, shard (from 0) and
    slot (gapless from 0 within the shard, in hash-random order).  Null text
    counts as empty; null language and source are values like others.
    """
    text = text_or_empty()
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            spread_key("doc_id").alias("key"),
            F.spark_partition_id().alias("run"),
        ),
        "shard-rows",
    )
    letter = lambda k: F.pmod(F.coalesce(F.ascii(F.substring("lang", k, 1)), F.lit(0)), F.lit(32))
    groups = materialize(
        rows.groupBy("digest")
        .agg(F.sum("size").alias("bytes"), F.min("lang").alias("lang"), F.min("source").alias("source"), F.max("size").alias("length"))
        .select(
            "digest",
            "bytes",
            (letter(1) * 32 + letter(2)).cast("int").alias("lang_level"),
            F.pmod(F.xxhash64("source"), F.lit(LEVELS)).cast("int").alias("source_level"),
            F.least(F.lit(LEVELS - 1), F.floor(F.log2("length") * (LEVELS / 40))).cast("int").alias("length_level"),
            F.xxhash64("digest").alias("tie"),
        ),
        "shard-groups",
    )
    if shards is None:
        total = groups.agg(F.sum("bytes")).first()[0] or 0
        shards = max(1, math.ceil(total / target_bytes))
    placed = to_members(rows, groups.select("digest", shard_tree(groups, shards).alias("shard")), ["digest"])
    placed = placed.select("doc_id", "size", "text_crc32", "shard", "key", F.lit(1).alias("one"))
    counts = placed.groupBy("shard").agg(F.count("*").alias("n_rows"))
    return running_total(placed, counts, "shard", "key", "one").select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot")
    )
