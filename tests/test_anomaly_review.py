"""Explaining anomalies and naming their attack kinds, against plain NumPy."""

import json
import math

import numpy as np
import pytest

from netvigil.functions.contract import FEATURE_COLUMNS, FEATURES
from netvigil.operators.attacks import nearest_attacks
from netvigil.operators.datasets import clean_rows
from netvigil.operators.models import mlp_from_table, scaler_from_table
from netvigil.plans import store


def saved(event, boolean):
    """The 34 values of a stored event; ``boolean`` reads JSON true as 1."""
    values = json.loads(event.features_json)
    number = lambda v: isinstance(v, (int, float)) and (boolean or not isinstance(v, bool)) and math.isfinite(v)
    return [float(values[f]) if number(values.get(f)) else 0.0 for f in FEATURES]


def test_explanations(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    model, scaler = mlp_from_table(table("mlp_weights")), scaler_from_table(table("scaler_params"))
    events = {e.id: np.array(saved(e, True), dtype=np.float32).astype(float) for e in table("flow_events").where("mlp_anom").collect()}
    found = {(r.event_id, r.feature): r for r in store.explain_anomalies(spark, sf001).collect()}
    events = {i: x for i, x in events.items() if np.isfinite(x).all()}
    assert events and len(found) == 34 * len(events)
    scores = {r.id: r.new_score for r in store.rescore_stored_events(spark, sf001).collect()}

    def odds(z):
        for w, b in zip(model.weights[:-1], model.biases[:-1]):
            z = np.maximum(z @ w + b, 0)
        return (z @ model.weights[-1] + model.biases[-1])[0]

    for i, x in events.items():
        z = (x - np.array(scaler.mean)) / np.array(scaler.safe_scale())
        for k, feature in enumerate(FEATURES):
            row = found[i, feature]
            assert row.value == x[k] and row.log_odds == pytest.approx(odds(z), rel=1e-9, abs=1e-9)
            assert row.log_odds_without == pytest.approx(odds(np.where(np.arange(34) == k, 0, z)), rel=1e-9, abs=1e-9)
            assert row.decisive == (row.log_odds >= 0 > row.log_odds_without)
        assert 1 / (1 + math.exp(-max(row.log_odds, -700))) == pytest.approx(scores[i], rel=1e-9)


def test_attack_kinds(spark, sf001):
    scaler = scaler_from_table(spark.read.parquet(f"{sf001}/scaler_params.parquet"))
    mean, scale = np.array(scaler.mean), np.array(scaler.safe_scale())
    rows = clean_rows(spark.read.parquet(f"{sf001}/labeled_csv_lines.parquet")).where("subset = 'attack' and label <> 'nan'").collect()
    known = (np.array([[r[c] for c in FEATURE_COLUMNS] for r in rows]) - mean) / scale
    events = spark.read.parquet(f"{sf001}/flow_events.parquet").where("is_anomaly").collect()
    found = {r.event_id: r for r in store.name_attack_kinds(spark, sf001).collect()}
    assert len(found) == len(events)
    for e in events:
        apart = np.sqrt((((np.array(saved(e, False)) - mean) / scale - known) ** 2).sum(axis=1))
        assert found[e.id].distance == pytest.approx(apart.min(), rel=1e-9)
        near = {rows[i].label for i in np.flatnonzero(apart <= apart.min() * (1 + 1e-9))}
        assert found[e.id].attack_kind in near


def test_nearest_attacks_in_small_blocks(spark):
    """Few pivots and blocks of seven rows; equal vectors, ties between labels and a value too large to square."""
    rng = np.random.default_rng(5)
    known = [(f"kind {i % 4}", rng.integers(0, 6, 3).astype(float).tolist()) for i in range(300)]
    some = [(i, rng.integers(-2, 9, 3).astype(float).tolist()) for i in range(200)] + [(200, [1e200, 0.0, 0.0])]
    attacks = spark.createDataFrame(known, "label string, x array<double>")
    anomalies = spark.createDataFrame(some, "event_id long, x array<double>")
    found = {r.event_id: (r.distance, r.attack_kind) for r in nearest_attacks(anomalies, attacks, pivots=5, block_rows=7).collect()}
    square = lambda a, b: sum((p - q) * (p - q) for p, q in zip(a, b))
    expected = {i: min((square(x, y), label) for label, y in known) for i, x in some}
    assert found == {i: (math.sqrt(d), label) for i, (d, label) in expected.items()}
    assert {tuple(r)[1:] for r in nearest_attacks(anomalies, attacks.limit(0)).collect()} == {(None, None)}
