"""Data-parallel training of the 34-100-50-1 classifier.

Rows are dealt to shards of a fixed size.  Each epoch sends the current
parameters with the tasks, runs one pass of mini-batch Adam over every shard on
the executors, and averages the parameters weighted by row count (federated
averaging, McMahan et al., AISTATS 2017).  Shards and the order of all sums
follow from the rows alone, so the weights do not depend on the cluster.  Rows
are packed once, thousands to a cell, since an epoch would otherwise spend most
of its time on handing single rows to Python.  The driver receives at most
``FAN_IN`` rows an epoch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netvigil.operators.models import LAYER_SIZES, Mlp
from netvigil.sources.tables import materialize

LEARNING_RATE = 0.001
BATCH_SIZE = 256
EPOCHS = 100
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7
ROWS_PER_SHARD = 16_384
# Results of shards that are added up at once.
FAN_IN = 64
# An epoch starts this many tasks for each core, or more where a task would get over SHARDS_PER_TASK shards.
TASKS_PER_CORE, SHARDS_PER_TASK = 2, 64


def glorot_init(seed: int = 42) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, flattened as [W1, b1, W2, b2, W3, b3]."""
    rng = np.random.default_rng(seed)
    params = []
    for n_in, n_out in zip(LAYER_SIZES[:-1], LAYER_SIZES[1:]):
        limit = np.sqrt(6.0 / (n_in + n_out))
        params.append(rng.uniform(-limit, limit, size=(n_in, n_out)))
        params.append(np.zeros(n_out))
    return params


def _forward(params, x):
    w1, b1, w2, b2, w3, b3 = params
    z1 = x @ w1
    z1 += b1
    a1 = np.maximum(z1, 0.0)
    z2 = a1 @ w2
    z2 += b2
    a2 = np.maximum(z2, 0.0)
    z3 = (a2 @ w3 + b3)[:, 0]
    p = 1.0 / (1.0 + np.exp(-np.clip(z3, -700, 700)))
    return z1, a1, z2, a2, p


def bce(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-7, 1 - 1e-7)
    return -(y * np.log(p) + (1 - y) * np.log(1 - p))


def _gradients(params, x, y):
    w1, b1, w2, b2, w3, b3 = params
    z1, a1, z2, a2, p = _forward(params, x)
    m = len(y)
    dz3 = ((p - y) / m)[:, None]
    g_w3 = a2.T @ dz3
    g_b3 = dz3.sum(axis=0)
    dz2 = dz3 @ w3.T
    dz2 *= z2 > 0
    g_w2 = a1.T @ dz2
    g_b2 = dz2.sum(axis=0)
    dz1 = dz2 @ w2.T
    dz1 *= z1 > 0
    g_w1 = x.T @ dz1
    g_b1 = dz1.sum(axis=0)
    return [g_w1, g_b1, g_w2, g_b2, g_w3, g_b3], p


SUMS = ("n_fit", "loss_fit", "correct_fit", "n_val", "loss_val", "correct_val")
SHARD_RESULT = pa.schema(
    [("shard", pa.int64()), *[(name, pa.float64() if name.startswith("loss") else pa.int64()) for name in SUMS], ("params", pa.binary())]
)
SHARD_RESULT_SQL = "shard long, n_fit long, loss_fit double, correct_fit long, n_val long, loss_val double, correct_val long, params binary"
PIECE = pa.schema([("shard", pa.int64()), ("x", pa.binary()), ("y", pa.binary()), ("fit", pa.binary())])
PIECE_SQL = "shard long, x binary, y binary, fit binary"


class ShardFit:
    """One epoch over the rows of a shard, fed piece by piece; less than a mini-batch waits for the next piece."""

    def __init__(self, shard: int, start: list[np.ndarray]):
        self.shard, self.start = shard, start
        # all parameters in one array, so that a step updates them at once; ``params`` are views of it
        self.flat = np.concatenate([p.ravel() for p in start])
        self.params = _unflatten(self.flat, start)
        self.first, self.second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        self.steps = 0
        self.x, self.y = np.empty((0, start[0].shape[0])), np.empty(0)
        self.sums = dict.fromkeys(SUMS, 0)

    def _count(self, kind: str, p: np.ndarray, y: np.ndarray) -> None:
        self.sums[f"n_{kind}"] += len(y)
        self.sums[f"loss_{kind}"] += float(bce(p, y).sum())
        self.sums[f"correct_{kind}"] += int(((p >= 0.5) == (y == 1)).sum())

    def _step(self, x: np.ndarray, y: np.ndarray) -> None:
        grads, p = _gradients(self.params, x, y)
        self._count("fit", p, y)
        self.steps += 1
        g, m, v = np.concatenate([g.ravel() for g in grads]), self.first, self.second
        m += (1 - BETA1) * (g - m)
        v += (1 - BETA2) * (g * g - v)
        self.flat -= LEARNING_RATE * m / (1 - BETA1**self.steps) / (np.sqrt(v / (1 - BETA2**self.steps)) + EPSILON)

    def add(self, x: np.ndarray, y: np.ndarray, fit: np.ndarray) -> None:
        """Fit the rows marked ``fit``; score the others with the parameters the epoch started from."""
        if not fit.all():
            self._count("val", _forward(self.start, x[~fit])[-1], y[~fit])
        x, y = np.concatenate([self.x, x[fit]]), np.concatenate([self.y, y[fit]])
        full = len(y) - len(y) % BATCH_SIZE
        for i in range(0, full, BATCH_SIZE):
            self._step(x[i : i + BATCH_SIZE], y[i : i + BATCH_SIZE])
        self.x, self.y = x[full:], y[full:]

    def result(self) -> pa.RecordBatch:
        """Sums over the shard; parameters are multiplied by its number of fitted rows."""
        if len(self.y):
            self._step(self.x, self.y)
        row = {"shard": self.shard, **self.sums, "params": (self.flat * self.sums["n_fit"]).tobytes()}
        return pa.RecordBatch.from_pylist([row], SHARD_RESULT)


def _unflatten(flat: np.ndarray, like) -> list[np.ndarray]:
    out, pos = [], 0
    for p in like:
        out.append(flat[pos : pos + p.size].reshape(p.shape))
        pos += p.size
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a shard as the bytes of three arrays."""
    for b in batches:
        if not b.num_rows:
            continue
        shards = b.column("shard").to_numpy()
        x = b.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(shards), -1)
        y = b.column("y").to_numpy(zero_copy_only=False).astype(np.float64)
        fit = b.column("fit").to_numpy(zero_copy_only=False).astype(bool)
        edges = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for i, j in zip(edges[:-1], edges[1:]):
            piece = {"shard": int(shards[i]), "x": x[i:j].tobytes(), "y": y[i:j].tobytes(), "fit": fit[i:j].tobytes()}
            yield pa.RecordBatch.from_pylist([piece], PIECE)


def _epoch(params: list[np.ndarray]):
    """A pass over partitions of whole shards, each in order of position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for b in batches:
            for shard, *cells in zip(*(b.column(name) for name in PIECE.names)):
                shard = shard.as_py()
                x, y, fit = (np.frombuffer(cell.as_buffer(), dtype) for cell, dtype in zip(cells, (np.float64, np.float64, bool)))
                if current is None or current.shard != shard:
                    if current is not None:
                        yield current.result()
                    current = ShardFit(shard, params)
                current.add(x.reshape(len(y), -1), y, fit)
        if current is not None:
            yield current.result()

    return run


def _added(results: list[dict]) -> dict:
    """The sums of several results, always added in order of shard."""
    results = sorted(results, key=lambda r: r["shard"])
    total = {name: sum(r[name] for r in results) for name in SUMS}
    return {**total, "params": sum(np.frombuffer(r["params"], dtype=np.float64) for r in results)}


def _add_group(table: pa.Table) -> pa.Table:
    rows = table.select(SHARD_RESULT.names).to_pylist()
    total = _added(rows)
    return pa.Table.from_pylist([{**total, "shard": rows[0]["shard"] // FAN_IN, "params": total["params"].tobytes()}], SHARD_RESULT)


def task_count(shards: int, cores: int, most: int) -> int:
    """Tasks of an epoch, at most ``most``; few of them, since starting one costs about as much as fitting a shard."""
    return min(shards, most, max(TASKS_PER_CORE * cores, -(-shards // SHARDS_PER_TASK)))


def train(rows: DataFrame, epochs: int = EPOCHS, seed: int = 42, rows_per_shard: int = ROWS_PER_SHARD):
    """Train on ``rows`` (``x array<double>`` standardized, ``y int``, ``fit boolean``, ``position long`` from 1 without gaps).

    Rows with ``fit`` false are validation rows: scored every epoch, never fitted.
    Returns ``(model, history)`` where history holds per-epoch loss and accuracy.
    """
    # written once: after a lost executor only its shards are read and sorted again
    rows = materialize(rows.select("x", "y", "fit", "position"), "training-rows")
    shards = max(1, -(-rows.count() // rows_per_shard))
    spark = rows.sparkSession
    partitions = task_count(shards, spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    data = (
        rows.withColumn("shard", F.col("position") % shards)
        .repartitionById(partitions, (F.col("shard") % partitions).cast("int"))
        .sortWithinPartitions("shard", "position")
        .select("shard", "x", "y", "fit")
        .mapInArrow(_packed, PIECE_SQL)
        .persist()
    )
    params = glorot_init(seed)
    history = []
    for epoch in range(1, epochs + 1):
        results, groups = data.mapInArrow(_epoch(params), SHARD_RESULT_SQL), shards
        while groups > FAN_IN:
            results = results.groupBy(F.floor(F.col("shard") / FAN_IN).alias("node")).applyInArrow(_add_group, SHARD_RESULT_SQL)
            groups = -(-groups // FAN_IN)
        total = _added([r.asDict() for r in results.collect()])
        if not total["n_fit"]:
            raise ValueError("no training rows")
        share = lambda name, kind: total[f"{name}_{kind}"] / total[f"n_{kind}"] if total[f"n_{kind}"] else None
        history.append(
            {
                "epoch": epoch,
                "loss": share("loss", "fit"),
                "accuracy": share("correct", "fit"),
                "val_loss": share("loss", "val"),
                "val_accuracy": share("correct", "val"),
            }
        )
        params = _unflatten(total["params"] / total["n_fit"], params)
    data.unpersist()
    model = Mlp(tuple(params[0::2]), tuple(params[1::2]))
    return model, history
