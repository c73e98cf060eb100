"""Finding the known attack nearest to each anomaly.

The search is exact and compares no anomaly with all attacks.  A bounded number
of attacks serve as pivots, and every attack belongs to the group of its nearest
pivot.  By the triangle inequality only groups that reach closer to an anomaly
than its nearest pivot can hold a nearer attack.  Groups are compared in
blocks of bounded size, so a kind of attack or anomaly that makes up most of the
data is shared among many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.sources.tables import materialize

PIVOTS = 256
BLOCK_ROWS = 4_096


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return pa.array(vectors).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed feature by feature, so equal vectors have distance 0 and the result does not depend on the batch."""
    total = np.zeros((len(a), len(b)))
    with np.errstate(over="ignore"):
        for i in range(a.shape[1]):
            total += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return total


def _blocks(rows: DataFrame, out: str, key: str, size: int) -> DataFrame:
    """Cut the rows of each group into blocks of about ``size`` by hash; adds ``out`` and its number in the group, ``out + 's'``."""
    counts = rows.groupBy("group").agg(F.ceil(F.count("*") / size).cast("int").alias(out + "s"))
    # at most one row per pivot
    return rows.join(F.broadcast(counts), "group").withColumn(out, F.pmod(F.xxhash64(key), F.col(out + "s")).cast("int"))


def nearest_attacks(anomalies: DataFrame, attacks: DataFrame, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``event_id, attack_kind, distance`` for ``anomalies`` (event_id, x), by Euclidean distance to ``attacks`` (label, x).

    Of equally near attacks the first label in code-point order counts.  Without
    attacks both results are null.
    """
    attacks = materialize(attacks.groupBy("x").agg(F.min("label").alias("label")), "known-attacks")
    chosen = attacks.orderBy(F.xxhash64("x"), "x").limit(pivots).collect()
    if not chosen:
        return anomalies.select("event_id", F.lit(None).cast("string").alias("attack_kind"), F.lit(None).cast("double").alias("distance"))
    centres = np.array([r["x"] for r in chosen])
    width = centres.shape[1]

    def own_group(batches):
        for b in batches:
            if b.num_rows:
                apart = squared_distances(_matrix(b.column("x"), width), centres)
                columns = [*b.columns, pa.array(apart.argmin(axis=1).astype(np.int32)), pa.array(np.sqrt(apart.min(axis=1)))]
                yield pa.RecordBatch.from_arrays(columns, [*b.schema.names, "group", "radius"])

    grouped = materialize(attacks.select("x", "label").mapInArrow(own_group, "x array<double>, label string, group int, radius double"), "attack-groups")
    radii = np.full(len(centres), -np.inf)
    for r in grouped.groupBy("group").agg(F.max("radius").alias("radius")).collect():
        radii[r["group"]] = r["radius"]

    def groups_in_reach(batches):
        for b in batches:
            if b.num_rows:
                apart = np.sqrt(squared_distances(_matrix(b.column("x"), width), centres))
                nearest = apart.min(axis=1, keepdims=True)
                with np.errstate(invalid="ignore"):
                    # a little wider than needed, for rounding; distances too large for a double rule nothing out
                    beyond = apart * (1 - 1e-9) - radii * (1 + 1e-9) > nearest * (1 + 1e-9)
                row, group = np.nonzero(~beyond & (radii >= 0))
                rows = b.select(["event_id", "x"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(group.astype(np.int32))], ["event_id", "x", "group"])

    def compare(some: pa.Table, known: pa.Table) -> pa.Table:
        ids, labels, squares = some.column("event_id").to_pylist(), [], []
        if not (ids and known.num_rows):
            return pa.table({"event_id": pa.array([], pa.int64()), "square": pa.array([], pa.float64()), "label": pa.array([], pa.string())})
        known = known.sort_by("label")  # the first of equal distances has the first label
        a, b = (_matrix(t.column("x").combine_chunks(), width) for t in (some, known))
        names = known.column("label").to_pylist()
        for i in range(0, len(a), 256):
            apart = squared_distances(a[i : i + 256], b)
            squares.append(apart.min(axis=1))
            labels += [names[j] for j in apart.argmin(axis=1)]
        return pa.table({"event_id": ids, "square": np.concatenate(squares), "label": labels})

    reach = materialize(anomalies.select("event_id", "x").mapInArrow(groups_in_reach, "event_id long, x array<double>, group int"), "groups-in-reach")
    some, known = _blocks(reach, "part", "event_id", block_rows), _blocks(grouped, "block", "x", block_rows)
    # every part of a group's anomalies meets every block of its attacks
    sizes = some.select("group", "parts").distinct().join(known.select("group", "blocks").distinct(), "group")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    some = some.join(F.broadcast(sizes.select("group", "blocks")), "group").select("event_id", "x", "group", "part", each("blocks").alias("block"))
    known = known.join(F.broadcast(sizes.select("group", "parts")), "group").select("x", "label", "group", "block", each("parts").alias("part"))
    keys = ["group", "part", "block"]
    met = some.groupBy(*keys).cogroup(known.groupBy(*keys)).applyInArrow(compare, "event_id long, square double, label string")
    best = met.groupBy("event_id").agg(F.min(F.struct("square", "label")).alias("best"))
    return best.select("event_id", F.col("best.label").alias("attack_kind"), F.sqrt("best.square").alias("distance"))
