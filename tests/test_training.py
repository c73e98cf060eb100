"""Training, figures that compare detectors, and the saved scaler."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from netvigil.functions.contract import BENIGN, FEATURE_COLUMNS, FEATURES, HELD_OUT_LABELS
from netvigil.functions.numbers import finite_numbers
from netvigil.operators import metrics, training
from netvigil.operators import datasets as ds
from netvigil.plans.training import detector_figures, retrain_and_compare, retrain_for_live_features, train_ensemble


def area(rows):
    """The share of attack and benign pairs in which the attack scores higher, ties as half."""
    pairs = [(a, b) for _, y, a in rows if y for _, z, b in rows if not z]
    return sum((a > b) + (a == b) / 2 for a, b in pairs) / len(pairs)


def test_detector_figures_match_pair_counts(spark):
    unseen = sorted(HELD_OUT_LABELS)[0]
    rows = [(BENIGN, 0, 0.1), (BENIGN, 0, 0.5), (BENIGN, 0, 0.7), ("DDoS", 1, 0.7), ("DDoS", 1, 0.9), (unseen, 1, 0.2), (unseen, 1, 0.5)]
    pred = spark.createDataFrame(rows, "label string, y int, score double")
    got = detector_figures(pred).first()
    assert (got.tn, got.fp, got.fn, got.tp) == (1, 2, 1, 3)
    assert abs(got.roc_auc - area(rows)) < 1e-12
    assert abs(got.known_roc_auc - area([r for r in rows if r[0] != unseen])) < 1e-12
    assert got.unseen_recall == 0.5
    assert detector_figures(pred.where(pred.label != unseen)).first().unseen_recall is None


def test_binned_area_and_histogram(spark):
    rows = [("", 0, 0.0), ("", 0, 0.25), ("", 0, 0.5), ("", 1, 0.5), ("", 1, 0.75), ("", 1, 0.125), ("", 1, 1.0)]
    pred = spark.createDataFrame(rows, "label string, y int, score double")
    # every score lies in a bin of its own, so the binned area is exact
    assert abs(metrics.roc_auc_binned(pred, bins=8).first().roc_auc - area(rows)) < 1e-12
    assert metrics.roc_auc_binned(pred.where("y = 1")).first().roc_auc is None
    assert metrics.roc_auc_binned(pred.where("y > 1")).first().roc_auc is None
    assert metrics.roc_auc(pred.where("y > 1")).first().roc_auc is None
    bins = metrics.score_histogram(pred, bins=2).orderBy("y", "bin").collect()
    assert [(r.y, r.lower, r.upper, r["count"]) for r in bins] == [(0, 0.0, 0.25, 1), (0, 0.25, 0.5, 2), (1, 0.125, 0.5625, 2), (1, 0.5625, 1.0, 2)]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(40, 34)), (rng.random(40) < 0.5).astype(float)
    params = training.glorot_init(3)
    gradients, _ = training._gradients(params, x, y)
    loss = lambda: training.bce(training._forward(params, x)[-1], y).mean()
    for param, gradient in zip(params, gradients):
        for at in [tuple(rng.integers(0, n) for n in param.shape) for _ in range(5)]:
            kept, step = param[at], 1e-6
            param[at] = kept + step
            above = loss()
            param[at] = kept - step
            below = loss()
            param[at] = kept
            assert abs((above - below) / (2 * step) - gradient[at]) < 1e-6


def two_clouds(spark, n):
    """Made-up rows of two classes that differ in every feature."""
    rows = spark.range(1, n + 1).withColumnRenamed("id", "position").withColumn("y", (F.col("position") % 3 == 0).cast("int"))
    noise = [F.pmod(F.xxhash64("position", F.lit(i)), F.lit(1000)) / 500.0 - 1 + F.col("y") for i in range(34)]
    return rows.select(F.array(*noise).alias("x"), "y", (F.col("position") % 5 > 0).alias("fit"), "position")


def test_weights_do_not_depend_on_the_cluster(spark, monkeypatch):
    monkeypatch.setattr(training, "FAN_IN", 3)  # ten shards are then added up in three levels
    rows, found = two_clouds(spark, 4000), []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (2, 8):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append(training.train(rows.repartition(partitions), epochs=3, rows_per_shard=400))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    (one, _), (other, _) = found
    assert all(np.array_equal(a, b) for a, b in zip(one.weights + one.biases, other.weights + other.biases))


def test_rows_held_for_validation_are_told_apart(spark):
    _, history = training.train(two_clouds(spark, 4000), epochs=20)
    assert history[-1]["loss"] < history[0]["loss"] and history[-1]["val_accuracy"] > 0.95


def test_a_shard_is_fitted_alike_in_pieces():
    rng = np.random.default_rng(2)
    x, y, fit = rng.normal(size=(700, 34)), (rng.random(700) < 0.5).astype(float), rng.random(700) < 0.8
    results = []
    for pieces in (1, 9):
        shard = training.ShardFit(0, training.glorot_init())
        for part in np.array_split(np.arange(700), pieces):
            shard.add(x[part], y[part], fit[part])
        results.append(shard.result().to_pylist()[0])
    assert results[0]["params"] == results[1]["params"] and results[0]["n_fit"] == results[1]["n_fit"] == fit.sum()


def test_rows_are_packed_before_the_epochs():
    """An epoch gets a cell for many rows, not a row each, and fits what it would have fitted from the rows."""
    rng = np.random.default_rng(4)
    shards, x, y, fit = np.repeat([3, 5], [600, 400]), rng.normal(size=(1000, 34)), rng.integers(0, 2, 1000), rng.random(1000) < 0.8
    rows = pa.RecordBatch.from_pydict({"shard": shards, "x": list(x), "y": y, "fit": fit})
    cells = list(training._packed(iter([rows, rows.slice(0, 0)])))
    assert [c.num_rows for c in cells] == [1, 1]
    for found in training._epoch(training.glorot_init())(iter(cells)):
        shard = training.ShardFit(found["shard"][0].as_py(), training.glorot_init())
        part = shards == shard.shard
        shard.add(x[part], y[part].astype(float), fit[part])
        assert found.equals(shard.result())


def test_an_epoch_starts_few_tasks():
    """Tasks follow the cores while each gets a bounded number of shards, and never exceed what the session allows."""
    assert training.task_count(440, cores=12, most=200) == 24
    assert training.task_count(5, cores=12, most=200) == 5
    assert training.task_count(10_000, cores=12, most=200) == 157
    assert training.task_count(440, cores=12, most=8) == 8


def test_all_numbers_of_a_row_are_read_by_one_expression(spark):
    """A long expression for each column would not be compiled by the JVM."""
    texts = [" 1_0.5 ", "true", "inf", "1e999", None, "-3"]
    rows = spark.createDataFrame([(texts,)], "texts array<string>")
    assert rows.select(finite_numbers("texts")).first()[0] == [10.5, 0.0, 0.0, 0.0, 0.0, -3.0]
    lines = [("a", 1, ",".join([*FEATURES, "Label"])), ("a", 2, ",".join(["1_0"] * len(FEATURES) + [BENIGN]))]
    clean = ds.clean_rows(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    assert clean.select(*FEATURE_COLUMNS).first()[:] == (10.0,) * len(FEATURES)
    assert clean._jdf.queryExecution().optimizedPlan().toString().lower().count("rlike") == 1


def test_ranks_follow_the_hash_at_any_range_size(spark):
    rows = spark.range(1000).select(F.lit("a").alias("file_name"), F.col("id").alias("line_no"), F.xxhash64("id").alias("h"))
    expected = sorted((r.h, r.line_no) for r in rows.collect())
    for size in (7, 10_000):
        found = ds.ranked(rows, "h", rows_per_range=size).orderBy("rank").collect()
        assert [(r.h, r.line_no) for r in found] == expected and [r["rank"] for r in found] == list(range(1, 1001))


def test_detectors_are_trained_and_compared(spark, sf001, tmp_path):
    compared = {r.model: r for r in retrain_and_compare(spark, sf001, str(tmp_path / "all"), epochs=40).collect()}
    old, new = compared["deployed"], compared["retrained"]
    assert new.known_roc_auc > 0.9 and (new.tn + new.fp, new.fn + new.tp) == (old.tn + old.fp, old.fn + old.tp)
    assert spark.read.parquet(str(tmp_path / "all" / "mlp_weights")).count() == 151

    live = {(r.model, r.features): r for r in retrain_for_live_features(spark, sf001, str(tmp_path / "live"), epochs=40).collect()}
    assert set(live) == {("deployed", "all"), ("deployed", "live"), ("retrained", "live")}
    assert live["retrained", "live"].known_roc_auc > 0.8
    assert {(r.tn + r.fp, r.fn + r.tp) for r in live.values()} == {(old.tn + old.fp, old.fn + old.tp)}
    assert (live["deployed", "all"].tn, live["deployed", "all"].tp) == (old.tn, old.tp)

    parts = {r.detector: r for r in train_ensemble(spark, sf001, str(tmp_path / "ensemble"), epochs=40).collect()}
    classifier, isolation, both = parts["classifier"], parts["forest"], parts["combined"]
    assert classifier.roc_auc > 0.8 and isolation.roc_auc > 0.6 and both.roc_auc is None
    for figure in ("tp", "fp"):
        assert max(classifier[figure], isolation[figure]) <= both[figure] <= classifier[figure] + isolation[figure]
    assert spark.read.parquet(str(tmp_path / "ensemble" / "forest")).select("tree").distinct().count() == 100
