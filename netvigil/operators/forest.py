"""Isolation forest: fitted on bounded per-tree samples, scored in Arrow batches.

Fitting never gathers the data: each tree draws its own seeded sample of at
most ``sample_size`` rows (a hash test plus a per-tree rank, so a tree's group
is bounded), and trees are grown in parallel with ``applyInPandas``.  The node
table is bounded by ``trees * (2 * sample_size - 1)`` rows; it is read once and
shipped in the scoring closure.  Score is ``0.5 - 2^(-E[h] / c(n))`` (Liu, Ting
and Zhou, ICDM 2008): lower means more anomalous.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

N_TREES = 100
SAMPLE_SIZE = 256
NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size long"


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree lookup among n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        thr = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < thr]
        right = idx[sub[:, f] >= thr]
        nodes[me][0], nodes[me][1] = f, thr
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return nodes


def fit(rows: DataFrame, vector: str, id_cols: list[str], n_trees: int = N_TREES, sample_size: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Grow ``n_trees`` isolation trees; returns the node table."""
    n = rows.count()
    rate = min(1.0, 2.0 * sample_size / max(n, 1))
    cut = min(int((rate * 2.0 - 1.0) * 2.0**63), 2**63 - 1)  # hash values are uniform over the signed 64-bit range
    trees = F.filter(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: F.xxhash64(F.lit(seed), t, *[F.col(c) for c in id_cols]) < F.lit(cut),
    )
    cand = rows.select(F.explode(trees).alias("tree"), F.col(vector).alias("v"), *[F.col(c) for c in id_cols])
    cand = cand.withColumn("__h", F.xxhash64(F.lit(seed + 1), F.col("tree"), *[F.col(c) for c in id_cols]))
    from pyspark.sql import Window

    ranked = cand.withColumn("__r", F.row_number().over(Window.partitionBy("tree").orderBy("__h", *id_cols)))
    sample = ranked.where(F.col("__r") <= sample_size).select("tree", "v")
    max_depth = int(math.ceil(math.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = np.array(pdf["v"].tolist(), dtype=np.float64)
        nodes = _grow(x, np.random.default_rng(seed * 100003 + tree), max_depth)
        return pd.DataFrame(
            {
                "tree": tree,
                "node": np.arange(len(nodes), dtype=np.int32),
                "feature": [r[0] for r in nodes],
                "threshold": [r[1] for r in nodes],
                "left": [r[2] for r in nodes],
                "right": [r[3] for r in nodes],
                "size": [r[4] for r in nodes],
            }
        )

    return sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA)


def score_column(nodes: DataFrame, vector: Column, sample_size: int = SAMPLE_SIZE) -> Column:
    """Forest score of a feature vector column from a node table (bounded, read once)."""
    table = nodes.orderBy("tree", "node").toPandas()
    forest = []
    for _, g in table.groupby("tree"):
        forest.append(
            (
                g["feature"].to_numpy(),
                g["threshold"].to_numpy(),
                g["left"].to_numpy(),
                g["right"].to_numpy(),
                np.array([c_factor(s) for s in g["size"].to_numpy()]),
            )
        )
    # a small table gives each tree fewer rows than asked for
    grown = table[table["feature"] < 0].groupby("tree")["size"].sum()
    norm = c_factor(min(sample_size, int(grown.max()))) if len(grown) else 1.0

    def score(vectors: pa.Array) -> pa.Array:
        if len(vectors) == 0:
            return pa.array([], type=pa.float64())
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        x = flat.reshape(len(vectors), -1)
        total = np.zeros(len(x))
        for feat, thr, left, right, leaf_c in forest:
            node = np.zeros(len(x), dtype=np.int64)
            depth = np.zeros(len(x))
            active = feat[node] >= 0
            while active.any():
                i = np.nonzero(active)[0]
                go_left = x[i, feat[node[i]]] < thr[node[i]]
                node[i] = np.where(go_left, left[node[i]], right[node[i]])
                depth[i] += 1
                active = feat[node] >= 0
            total += depth + leaf_c[node]
        mean = total / max(len(forest), 1)
        return pa.array(0.5 - np.power(2.0, -mean / norm), type=pa.float64())

    return F.arrow_udf(score, T.DoubleType())(vector)
