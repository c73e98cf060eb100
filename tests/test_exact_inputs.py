"""Inputs at the edge of what is accepted: JSON tokens, large integers, missing columns, huge counts."""

import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netvigil.functions.contract import FEATURES
from netvigil.operators import auth, datasets, flows, forest
from netvigil.sources.tables import folder_names


def event(**fields):
    body = {"event_time": "2026-03-02T10:00:00Z", "src_ip": "10.0.0.1", "dst_ip": "10.0.0.2", "is_anomaly": True, "mlp_anom": True, "mlp_score": 0.5}
    return json.dumps(body | fields)


CASES = [
    (event(), None),
    (event(features_json={"Flow Duration": float("inf")}, mlp_score=float("inf"), sensor_name="a: NaN, Infinity"), None),
    (event(mlp_score=1)[:-1] + ', "mlp_score": 0.25}', None),
    (event(x=1)[:-1] + ', "x": 2}', "unknown_field"),
    (event(is_anomaly="TRUE", mlp_anom=0, iso_anom=1.0, flow_id=" 12 ", src_port=80.0, mlp_score=" 1e-2", verdict=None), None),
    (event(event_time="2026-03-02 10:00:00+0530", src_ip="a" * 45), None),
    (event()[:-1], "not_object"),
    ("[1]", "not_object"),
    ("", "not_object"),
    (None, "not_object"),
    (event(extra=1, src_ip=None), "unknown_field"),
    (event(src_ip=None, dst_ip=5), "missing_field"),
    (event(event_time="2026-02-30T10:00:00Z", src_ip="a" * 46), "bad_type"),
    (event(event_time="03/02/2026 10:00"), "bad_type"),
    (event(flow_id=1.5), "bad_type"),
    (event(flow_id=True), "bad_type"),
    (event(mlp_anom=2), "bad_type"),
    (event(mlp_score="NaN"), "bad_type"),
    (event(features_json=[1]), "bad_type"),
    (event(sensor_name=7), "bad_type"),
    (event(src_ip="a" * 46), "too_long"),
    (event(verdict="é" * 16), None),
    (event(verdict="é" * 17), "too_long"),
]


def test_every_reason_to_reject_a_body(spark):
    """Made-up bodies: of a repeated key the last value counts, and bare Infinity is a number."""
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(CASES)], "request_id long, body string")
    found = {r["request_id"]: r for r in auth.parse_event_bodies(rows).select("*", *auth.typed_event_columns()).collect()}
    assert [found[i]["reject_reason"] for i in range(len(CASES))] == [reason for _, reason in CASES]
    assert [found[i]["is_object"] for i in range(len(CASES))] == [reason != "not_object" for _, reason in CASES]
    assert found[2]["mlp_score"] == 0.25
    lenient = found[4]
    assert (lenient["is_anomaly_in"], lenient["mlp_anom_in"], lenient["iso_anom"]) == (True, False, True)
    assert (lenient["flow_id"], lenient["src_port"], lenient["mlp_score"], lenient["verdict_in"]) == (12, 80, 0.01, None)


def test_feature_maps_have_the_contract_keys(spark):
    # made-up feature values
    sent = {"Flow Duration": float("inf"), "Bwd Packet Length Max": "1_0.5 ", "Flow IAT Max": 7, "Dst Port": 3, "Packet Length Std": True, "Idle Mean": {"a": 1}}
    rows = spark.createDataFrame([(event(features_json=sent),), (event(features_json=None),)], "body string")
    first, second = (r["f"] for r in auth.parse_event_bodies(rows).select(auth.conformed_features().alias("f")).collect())
    assert set(first) == set(second) == set(FEATURES) and set(second.values()) == {0.0}
    assert {k: v for k, v in first.items() if v} == {"Bwd Packet Length Max": 10.5, "Flow IAT Max": 7.0, "Packet Length Std": 1.0}


def test_integers_are_exact_and_never_stop_the_job(spark):
    bodies = [event(flow_id=9007199254740993, src_port=3_000_000_000, dst_port="443"), event(flow_id=10**30, src_port=-1)]
    rows = auth.parse_event_bodies(spark.createDataFrame([(b,) for b in bodies], "body string")).select("reject_reason", *auth.typed_event_columns())
    found = [(r["reject_reason"], r["flow_id"], r["src_port"], r["dst_port"]) for r in rows.collect()]
    assert found == [(None, 9007199254740993, None, 443), (None, None, -1, None)]


def test_quotas_are_exact_for_huge_counts(spark):
    sizes = {"DDoS": 7 * 10**10 + 1, "PortScan": 3 * 10**10 + 2, "FTP-Patator": 5}
    labels = spark.createDataFrame(list(sizes.items()), "label string, n_l long")

    class Counted:
        """Stands in for rows of which only the counts per label are known."""

        def groupBy(self, *_):
            return self

        def agg(self, *_):
            return labels

    total = sum(sizes.values())
    test = -(-total // 5)
    base = {k: test * n // total for k, n in sizes.items()}
    for k in sorted(sizes, key=lambda k: (-(test * sizes[k] % total), k))[: test - sum(base.values())]:
        base[k] += 1
    assert {r["label"]: r["quota"] for r in datasets.split_quotas(Counted()).collect()} == base


def test_cleaning_fills_absent_features_and_reads_words_as_zero(spark):
    lines = [("a.csv", 1, "Flow Duration, Label"), ("a.csv", 2, "true,BENIGN"), ("a.csv", 3, "12,DDoS")]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in datasets.clean_rows(frame).collect()}
    assert (rows[2]["flow_duration"], rows[3]["flow_duration"], rows[3]["flow_iat_max"]) == (0.0, 12.0, 0.0)
    with pytest.raises(datasets.MissingFeaturesError):
        datasets.clean_rows(frame, require_features=True).collect()


def test_forest_sample_is_bounded(spark):
    rows = spark.range(50_000).select("id", F.array(F.rand(1), F.rand(2)).alias("v"))
    nodes = forest.fit(rows, "v", ["id"], n_trees=3, sample_size=16)
    sizes = nodes.where("feature < 0").groupBy("tree").agg(F.sum("size")).collect()
    assert [r[1] for r in sizes] == [16] * 3


def test_folder_names_by_uri(spark, tmp_path):
    (tmp_path / "v=1").mkdir()
    assert folder_names(spark, f"file://{tmp_path}") == ["v=1"] == folder_names(spark, str(tmp_path))
    assert folder_names(spark, f"file://{os.path.join(tmp_path, 'none')}") == []


def test_a_batch_of_copies_only_is_skipped(spark):
    packet = (1, 1_000, "s", "10.0.0.1", 5, "10.0.0.2", 80, 6, 100)
    schema = "packet_id long, ms long, sensor_name string, src_ip string, src_port int, dst_ip string, dst_port int, protocol int, size int"
    rows = spark.createDataFrame([packet] * 4 + [(2, 2_000, *packet[2:])], schema).withColumn("ts", F.timestamp_millis("ms"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        found = flows.assemble(rows).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r["bidirectional_packets"] for r in found] == [2]


@pytest.mark.parametrize("span", [1_000, 3_600_000])
def test_flows_of_a_busy_conversation(spark, monkeypatch, span):
    """Made-up packets: one conversation in bursts of all lengths, cut at ranges of any size."""
    monkeypatch.setattr(flows, "RANGE_MS", span)
    gaps = np.random.default_rng(3).choice([0, 1, 400, 9_999, 10_000, 70_000], 6_000, p=[0.2, 0.2, 0.4, 0.15, 0.03, 0.02])
    times = np.cumsum(gaps)
    rows = [(i, int(t), "a" if i % 3 else "b", "b" if i % 3 else "a", i % 100) for i, t in enumerate(times)]
    packets = spark.createDataFrame(rows + rows[::50], "packet_id long, t long, src_ip string, dst_ip string, size int").selectExpr(
        "*", "timestamp_millis(t) AS ts", "1 AS src_port", "1 AS dst_port", "6 AS protocol"
    )
    expected, first, last = Counter(), None, None
    for t in times.tolist():
        if first is None or t - last >= flows.IDLE_MS or t - first >= flows.ACTIVE_MS:
            first = t
        expected[first] += 1
        last = t
    assert {r["first_seen_ms"]: r["bidirectional_packets"] for r in flows.assemble(packets).collect()} == expected
    assert flows.flow_starts(times, flows.IDLE_MS, flows.ACTIVE_MS).size == len(expected)
