"""Taking in flows and signed events, storing them and ordering blocks."""

import os

from netvigil.operators import events as ev


def test_drift_takes_only_finite_numbers_under_the_exact_name(spark):
    # made-up feature maps, some of them deliberately malformed
    maps = ['{"a": 2, "b": 1}', '{"a": "7", "b": true}', '{"A": 5, "b": null}', '{"a": 1e999, "b": {"c": 3}}', "broken", None]
    events = spark.createDataFrame([(m,) for m in maps], "features_json string").selectExpr(
        "features_json", "timestamp'2026-03-02 10:00:00' AS event_time", "cast(null AS string) AS sensor_name"
    )
    scaler = spark.createDataFrame([("a", 1.0, 0.0), ("b", 0.0, 2.0)], "feature string, mean double, scale double")
    got = {r.feature: r for r in ev.drift(events, scaler).collect()}
    assert got["a"].events == 6 and abs(got["a"].live_mean - 2 / 6) < 1e-12 and abs(got["a"].shift - (2 / 6 - 1)) < 1e-12
    assert abs(got["b"].live_mean - 1 / 6) < 1e-12 and abs(got["b"].zero_share - 5 / 6) < 1e-12
