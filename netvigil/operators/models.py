"""The deployed scaler and classifier: loading, standardizing and scoring.

Both models are bounded parameter tables (34 scaler rows, 151 classifier
units), so they are checked for size and shape, read once on the driver and
shipped to executors inside the scoring function's closure.  Scoring runs as an
Arrow-batched NumPy matrix product, one batch of rows at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netvigil.functions.contract import FEATURE_COLUMNS, FEATURES

LAYER_SIZES = (34, 100, 50, 1)


@dataclass(frozen=True)
class Scaler:
    features: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]

    def safe_scale(self) -> tuple[float, ...]:
        """Scale with 0 read as 1, so a constant feature is only centred."""
        return tuple(1.0 if s == 0 else s for s in self.scale)

    def to_json(self) -> str:
        return json.dumps(
            {"feature_names": list(self.features), "mean_": list(self.mean), "scale_": list(self.scale)}
        )

    @staticmethod
    def from_json(text: str) -> "Scaler":
        doc = json.loads(text)
        sc = Scaler(tuple(doc["feature_names"]), tuple(map(float, doc["mean_"])), tuple(map(float, doc["scale_"])))
        sc.check()
        return sc

    def check(self) -> None:
        if tuple(self.features) != FEATURES:
            raise ValueError("scaler features differ from the 34-feature contract in names or order")
        if len(self.mean) != len(FEATURES) or len(self.scale) != len(FEATURES):
            raise ValueError("scaler must hold 34 means and 34 scales")


def scaler_from_table(params: DataFrame) -> Scaler:
    """Read a ``(position, feature, mean, scale)`` table of exactly 34 rows."""
    rows = params.select("position", "feature", "mean", "scale").limit(len(FEATURES) + 1).collect()
    if len(rows) != len(FEATURES):
        raise ValueError(f"scaler table must have {len(FEATURES)} rows, found {len(rows)}")
    rows = sorted(rows, key=lambda r: r["position"])
    if [r["position"] for r in rows] != list(range(1, len(FEATURES) + 1)):
        raise ValueError("scaler positions must be 1 to 34")
    sc = Scaler(
        tuple(r["feature"] for r in rows),
        tuple(float(r["mean"]) for r in rows),
        tuple(float(r["scale"]) for r in rows),
    )
    sc.check()
    return sc


def scaler_table(spark, scaler: Scaler) -> DataFrame:
    return spark.createDataFrame(
        [(i + 1, f, m, s) for i, (f, m, s) in enumerate(zip(scaler.features, scaler.mean, scaler.scale))],
        "position int, feature string, mean double, scale double",
    )


def standardized_columns(scaler: Scaler, cols: tuple[str, ...] = FEATURE_COLUMNS) -> list[Column]:
    """``(x - mean) / scale`` per feature, as literal-parameter expressions."""
    return [
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(c)
        for c, m, s in zip(cols, scaler.mean, scaler.safe_scale())
    ]


@dataclass(frozen=True)
class Mlp:
    """Dense 34-100-50-1 network: ReLU, ReLU, sigmoid."""

    weights: tuple[np.ndarray, ...]  # (in, out) matrices
    biases: tuple[np.ndarray, ...]

    def log_odds(self, z: np.ndarray) -> np.ndarray:
        """The output before the sigmoid."""
        h = z
        last = len(self.weights) - 1
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            h = h @ w + b
            if i < last:
                np.maximum(h, 0.0, out=h)
        return h[:, 0]

    def score(self, z: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.log_odds(z), -700.0, 700.0)))

    def rows(self) -> list[tuple[int, int, list[float], float]]:
        out = []
        for layer, (w, b) in enumerate(zip(self.weights, self.biases), start=1):
            for unit in range(w.shape[1]):
                out.append((layer, unit + 1, [float(x) for x in w[:, unit]], float(b[unit])))
        return out


MLP_TABLE_SCHEMA = "layer int, unit int, weights array<double>, bias double"


def mlp_from_table(table: DataFrame) -> Mlp:
    """Read a ``(layer, unit, weights, bias)`` table of exactly 151 units."""
    n_units = sum(LAYER_SIZES[1:])
    rows = table.select("layer", "unit", "weights", "bias").dropDuplicates(["layer", "unit"]).limit(n_units + 1).collect()
    if len(rows) != n_units:
        raise ValueError(f"classifier table must have {n_units} units, found {len(rows)}")
    weights, biases = [], []
    for layer in range(1, len(LAYER_SIZES)):
        n_in, n_out = LAYER_SIZES[layer - 1], LAYER_SIZES[layer]
        units = sorted((r for r in rows if r["layer"] == layer), key=lambda r: r["unit"])
        if [r["unit"] for r in units] != list(range(1, n_out + 1)):
            raise ValueError(f"layer {layer} must have units 1 to {n_out}")
        w = np.array([r["weights"] for r in units], dtype=np.float64).T
        if w.shape != (n_in, n_out):
            raise ValueError(f"layer {layer} weights must be {n_in} per unit")
        weights.append(w)
        biases.append(np.array([r["bias"] for r in units], dtype=np.float64))
    return Mlp(tuple(weights), tuple(biases))


def _vector_batch(vectors: pa.Array, width: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(-1, width)


def mlp_score_column(model: Mlp, scaler: Scaler, vector: Column) -> Column:
    """Classifier probability of a 34-entry feature vector (scaled inside the batch)."""
    mean = np.array(scaler.mean, dtype=np.float64)
    scale = np.array(scaler.safe_scale(), dtype=np.float64)
    width = len(FEATURES)

    def score(vectors: pa.Array) -> pa.Array:
        if len(vectors) == 0:
            return pa.array([], type=pa.float64())
        x = _vector_batch(vectors, width)
        return pa.array(model.score((x - mean) / scale), type=pa.float64())

    # Marked non-deterministic so that no filter on the score is moved below it, which would score every row twice.
    return F.arrow_udf(score, T.DoubleType()).asNondeterministic()(vector)


def log_odds_column(model: Mlp, scaler: Scaler, vector: Column) -> Column:
    """The classifier's output before the sigmoid, then the same with each feature in turn at its training mean."""
    mean, scale = np.array(scaler.mean, dtype=np.float64), np.array(scaler.safe_scale(), dtype=np.float64)
    width = len(FEATURES)

    def explain(vectors: pa.Array) -> pa.Array:
        z = (_vector_batch(vectors, width) - mean) / scale
        out = np.repeat(model.log_odds(z)[:, None], width + 1, axis=1)
        for i in range(width):
            moved = np.flatnonzero(z[:, i])  # at the mean already: nothing changes
            without = z[moved]
            without[:, i] = 0.0
            out[moved, i + 1] = model.log_odds(without)
        return pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * (width + 1), out.ravel())

    return F.arrow_udf(explain, T.ArrayType(T.DoubleType()))(vector)


def double_vector(cols: tuple[str, ...] = FEATURE_COLUMNS) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])
