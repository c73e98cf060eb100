"""A z-fast trie of conversations, kept as a table of compacted nodes.

A compacted node stands for the whole run of turns since the last place where
conversations part or end.  It is filed under its handle: the beginning of a
conversation up to that depth of the run which is divisible by the highest power
of two.  A conversation finds the node at which it leaves the trie by a binary
search over such depths, so a long or very common beginning costs a few look-ups
and is never compared turn by turn.  Each run is also filed under its first turn,
for conversations that leave it before its handle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netvigil.llm.frames import spread_key
from netvigil.sources.tables import materialize

PIECE = 4096
SHARES = (1 / 16, 1 / 4, 1.0)  # of the conversations that are in the trie after each batch
KEY = "struct<a:long,b:long>"
NODE = f"key {KEY}, depth long, parent_depth long, conv long, handle {KEY}, first {KEY}"


def empty_key() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def fattest(low: str, high: str) -> Column:
    """The number above ``low``, up to ``high``, that is divisible by the highest power of two."""
    return F.expr(f"shiftleft(shiftright({high}, length(bin({low} ^ {high})) - 1), length(bin({low} ^ {high})) - 1)")


def earlier_pieces(rows: DataFrame, **totals: Column) -> DataFrame:
    """Add to each row the ``totals`` of all earlier pieces of its conversation."""
    before = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv", "piece").agg(*[total.alias(name) for name, total in totals.items()])
    starts = {name: F.coalesce((F.bit_xor if name in "ab" else F.sum)(name).over(before), F.lit(0)) for name in totals}
    return rows.join(sums.select("conv", "piece", *[start.alias(f"{name}_before") for name, start in starts.items()]), ["conv", "piece"])


def beginnings(turns: DataFrame) -> DataFrame:
    """Name every beginning of every conversation: conv, depth, key, parent_key and size.

    ``key`` combines 128 bits of each turn and its position, so equal beginnings
    have equal keys; ``size`` counts the characters of their texts.  Conversations
    are cut into pieces by turn number, so a very long one is spread over tasks.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 62))).alias("turn"),
        *[F.xxhash64(F.lit(seed), role, text).alias(name) for seed, name in enumerate("ab")],
        F.length(text).cast("long").alias("size"),
    )
    rows = earlier_pieces(rows.withColumn("piece", F.expr(f"turn div {PIECE}")), count=F.count("*"))
    order = Window.partitionBy("conv", "piece").orderBy("turn", "a", "b")
    rows = rows.withColumn("depth", F.col("count_before") + F.row_number().over(order)).withColumns(
        {name: F.xxhash64("depth", name) for name in "ab"}
    )
    rows = earlier_pieces(rows, a=F.bit_xor("a"), b=F.bit_xor("b"), size=F.sum("size"))
    so_far = Window.partitionBy("conv", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.struct(*[F.col(f"{name}_before").bitwiseXOR(F.bit_xor(name).over(so_far)).alias(name) for name in "ab"])
    rows = rows.withColumns({"key": key, "total": F.col("size_before") + F.sum("size").over(so_far)})
    parent = F.struct(*[F.col(f"key.{name}").bitwiseXOR(F.col(name)).alias(name) for name in "ab"])
    return rows.select("conv", "depth", "key", parent.alias("parent_key"), F.col("total").alias("size"))


def at(rows: DataFrame, begun: DataFrame, depth: Column, **values: str) -> DataFrame:
    """Add ``values`` of the beginning of ``conv`` at ``depth``; null at depth 0."""
    found = begun.select("conv", F.col("depth").alias("_at"), *[F.col(column).alias(name) for name, column in values.items()])
    return rows.withColumn("_at", depth).join(found, ["conv", "_at"], "left").drop("_at")


def exits(convs: DataFrame, nodes: DataFrame, begun: DataFrame) -> DataFrame:
    """Where each conversation leaves the trie: conv, depth, and the last node found (or the root) as ``node``."""
    filed = nodes.select(F.struct("key", "depth", "parent_depth", "conv").alias("found"), F.col("handle").alias("probe"))
    root = F.struct(empty_key().alias("key"), *[F.lit(0).cast("long").alias(name) for name in ("depth", "parent_depth", "conv")])
    open_, done = convs.select("conv", "depth", root.alias("node"), F.lit(0).cast("long").alias("low"), F.col("depth").alias("high")), []
    while not open_.isEmpty():
        probes = at(open_.withColumn("probed", fattest("low", "high")), begun, F.col("probed"), probe="key")
        searched = probes.join(filed, "probe", "left").select(
            "conv", "depth", F.coalesce("found", "node").alias("node"),
            F.coalesce("found.depth", "low").alias("low"),
            F.when(F.col("found").isNull(), F.col("probed") - 1).otherwise(F.col("high")).alias("high"),
        )
        searched = materialize(searched, "search")
        done.append(searched.where("low >= high").select("conv", "depth", "node"))
        open_ = searched.where("low < high")
    result = convs.where("false").select("conv", "depth", root.alias("node"))
    for part in done:
        result = result.unionByName(part)
    return result


def insert(nodes: DataFrame, convs: DataFrame, begun: DataFrame) -> DataFrame:
    """Add a batch of different conversations (conv, depth) to the trie.

    Only the turns after a conversation's exit are looked at, and the runs that
    it leaves half way; these are cut where conversations part or end.
    """
    left = at(exits(convs, nodes, begun), begun, F.col("node.depth"), own="key")
    whole = (F.col("node.depth") == 0) | F.coalesce(F.col("own") == F.col("node.key"), F.lit(False))
    new = left.select("conv", F.when(whole, F.col("node.depth")).otherwise(F.col("node.parent_depth")).alias("start"), "depth")
    runs_by_turn = nodes.select(F.col("first").alias("next"), F.struct("conv", F.col("parent_depth").alias("start"), "depth").alias("run"))
    cut = at(new, begun, F.col("start") + 1, next="key").join(runs_by_turn, "next").select("run.*").distinct()
    runs = new.where("start < depth").union(cut).withColumnRenamed("depth", "end")

    steps = at(runs.withColumn("depth", F.explode(F.expr("sequence(start + 1, end)"))), begun, F.col("depth"), key="key", parent_key="parent_key")
    steps = materialize(steps, "steps")
    trie = steps.groupBy("key", "parent_key").agg(F.max(F.col("depth") == F.col("end")).alias("ends"))
    forks = trie.groupBy("parent_key").agg(F.count("*").alias("ways")).where("ways > 1").select(F.col("parent_key").alias("key"))
    stops = trie.where("ends").select("key").union(forks).distinct()
    run = Window.partitionBy("conv", "start").orderBy("depth")
    added = steps.join(stops, "key").withColumn("parent_depth", F.coalesce(F.lag("depth").over(run), "start"))
    added = added.groupBy("key", "depth", "parent_depth").agg(F.min("conv").alias("conv"))
    added = at(at(added, begun, fattest("parent_depth", "depth"), handle="key"), begun, F.col("parent_depth") + 1, first="key")
    return materialize(nodes.join(added, "key", "left_anti").unionByName(added), "trie")


def over_subtrees(nodes: DataFrame, least: str, sums: list[str]) -> DataFrame:
    """Replace ``least`` and ``sums`` of each node (key, parent_key) by the minimum and totals of its subtree.

    The reach of the totals doubles each time: what a node has gathered goes to
    the ancestor just beyond the nodes that already have it.
    """
    rows = materialize(nodes.withColumn("above", F.col("parent_key")), "subtrees")
    while not (rising := rows.where("above is not null")).isEmpty():
        gathered = rising.groupBy(F.col("above").alias("key")).agg(F.min(least).alias("_least"), *[F.sum(name).alias(f"_{name}") for name in sums])
        higher = rows.select(F.col("key").alias("above"), F.col("above").alias("next"))
        rows = rows.join(higher, "above", "left").join(gathered, "key", "left").withColumns(
            {least: F.least(least, "_least"), **{name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}, "above": F.col("next")}
        )
        rows = materialize(rows.select(*nodes.columns, "above"), "subtrees")
    return rows.drop("above")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv`` of each ``key``; long lists pass by piece by piece."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy("key", F.expr(f"conv div {PIECE}").alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, state.hexdigest())], ["a", "b", "ends_sha256"])

        current = state = None
        for batch in batches:
            for a, b, text in zip(*[column.to_pylist() for column in batch.columns]):
                if (a, b) == current:
                    state.update(b"," + text.encode())
                    continue
                if current:
                    yield result()
                current, state = (a, b), hashlib.sha256(text.encode())
        if current:
            yield result()

    dealt = pieces.repartition("key").sortWithinPartitions("key", "piece").select("key.a", "key.b", "ids")
    return dealt.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """List every shared or own beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, then by content; null roles and texts
    count as empty.  Rows without conv_id belong to no conversation.
    ``conversations`` (conv_id) may name conversations without turns.

    Returns one row per beginning, the empty one included: conv_id (smallest
    conversation that starts so), depth (turns), parent_conv_id, n_convs,
    n_children, n_leaves (beginnings below that no longer one continues),
    saved_tokens (characters saved below by storing each beginning once) and
    ends_sha256 (digest of the conversations that end here).
    """
    begun = materialize(beginnings(turns), "beginnings")
    ends = begun.groupBy("conv").agg(F.max(F.struct("depth", "key", "size")).alias("last")).select("conv", "last.*")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv")).distinct()
        ends = named.join(ends, "conv", "full").select(
            "conv", F.coalesce("depth", F.lit(0)).alias("depth"), F.coalesce("key", empty_key()).alias("key"), F.coalesce("size", F.lit(0)).alias("size")
        )
    ends = materialize(ends, "ends")
    alike = ends.groupBy("key", "depth", "size").agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"))
    alike = materialize(alike.withColumn("draw", spread_key("key", seed=17) / float(1 << 62)), "distinct")

    nodes, done = turns.sparkSession.createDataFrame([], NODE), 0.0
    for share in SHARES:
        nodes = insert(nodes, alike.where((F.col("depth") > 0) & (F.col("draw") >= done) & (F.col("draw") < share)).select("conv", "depth"), begun)
        done = share
    edges = at(at(nodes, begun, F.col("depth"), end_size="size"), begun, F.col("parent_depth"), parent_key="key", start_size="size")
    edges = edges.withColumns({"parent_key": F.coalesce("parent_key", empty_key()), "start_size": F.coalesce("start_size", F.lit(0))})
    edges = edges.select("key", "parent_key", "depth", "parent_depth", F.col("conv").alias("path"), "end_size", "start_size")
    zero, none = F.lit(0).cast("long"), F.lit(None)
    root = ends.limit(1).select(
        empty_key().alias("key"), none.cast(KEY).alias("parent_key"), zero.alias("depth"), zero.alias("parent_depth"),
        none.cast("long").alias("path"), zero.alias("end_size"), zero.alias("start_size"),
    )
    children = edges.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_children"))
    figures = edges.unionByName(root).join(children, "key", "left").join(alike.select("key", "conv", "n_convs", "size"), "key", "left").select(
        *edges.columns,
        F.coalesce("n_children", zero).alias("n_children"),
        F.col("conv").alias("conv_id"),
        F.coalesce("n_convs", zero).alias("n_convs"),
        F.col("n_children").isNull().cast("long").alias("n_leaves"),
        F.coalesce(F.col("n_convs") * F.col("size"), zero).alias("told"),
        (F.col("end_size") - F.col("start_size")).alias("stored"),
    )
    figures = over_subtrees(figures, "conv_id", ["n_convs", "n_leaves", "told", "stored"])

    parents = figures.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above_id"))
    runs = figures.join(parents, "parent_key", "left").join(id_digests(ends.select("conv", "key")), "key", "left")
    runs = runs.withColumn("at", F.explode(F.expr("sequence(least(parent_depth + 1, depth), depth)")))
    sizes = begun.select(F.col("conv").alias("path"), (F.col("depth") + 1).alias("at"), F.col("size").alias("size_before"))
    nothing = hashlib.sha256(b"").hexdigest()
    last, size_before = F.col("at") == F.col("depth"), F.coalesce("size_before", zero)
    return runs.join(sizes, ["path", "at"], "left").select(
        "conv_id",
        F.col("at").alias("depth"),
        F.when(F.col("at") == F.col("parent_depth") + 1, F.col("above_id")).when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, F.col("n_children")).otherwise(1).alias("n_children"),
        "n_leaves",
        # each member tells its later turns, of which every beginning is stored once
        (F.col("told") - F.col("n_convs") * size_before - (F.col("stored") + F.col("start_size") - size_before)).alias("saved_tokens"),
        F.when(last, F.coalesce("ends_sha256", F.lit(nothing))).otherwise(nothing).alias("ends_sha256"),
    )
