"""Split sizes are exact and membership does not depend on partitioning."""

import math
import os

from pyspark.sql import functions as F

from netvigil.functions.contract import BENIGN, HELD_OUT_LABELS
from netvigil.operators import datasets as ds


def _clean(spark, data_dir, parts=None):
    lines = spark.read.parquet(os.path.join(data_dir, "labeled_csv_lines.parquet"))
    if parts:
        lines = lines.repartition(parts)
    return ds.clean_rows(lines)


def test_sizes_and_holdout(spark, sf001):
    tt = ds.train_test(_clean(spark, sf001)).cache()
    per = {r["label"]: (r["n"], r["test"]) for r in tt.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("test")).collect()}
    n_b, t_b = per[BENIGN]
    assert t_b == math.ceil(0.2 * n_b)
    for lab in HELD_OUT_LABELS:
        if lab in per:
            assert per[lab][0] == per[lab][1]
    known = {k: v for k, v in per.items() if k != BENIGN and k not in HELD_OUT_LABELS}
    m = sum(n for n, _ in known.values())
    t = math.ceil(0.2 * m)
    assert sum(x for _, x in known.values()) == t
    for n_l, t_l in known.values():
        assert math.floor(t * n_l / m) <= t_l <= math.floor(t * n_l / m) + 1
    tt.unpersist()


def test_partition_independent(spark, sf001):
    a = ds.train_test(_clean(spark, sf001)).select("file_name", "line_no", "split")
    b = ds.train_test(_clean(spark, sf001, parts=7)).select("file_name", "line_no", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_the_lowest_hashes_of_each_label_are_tested_without_a_shuffle(spark, sf001):
    tt = ds.train_test(_clean(spark, sf001))
    assert "hashpartitioning" not in tt._jdf.queryExecution().executedPlan().toString()
    rows = tt.select("label", ds.seeded_hash("split").alias("h"), "file_name", "line_no", "split").collect()
    for label in {r["label"] for r in rows}:
        own = sorted((r["h"], r["file_name"], r["line_no"], r["split"]) for r in rows if r["label"] == label)
        tested = sum(r[3] == "test" for r in own)
        assert [r[3] for r in own] == ["test"] * tested + ["train"] * (len(own) - tested)


def test_shuffle_positions_are_a_permutation(spark, sf001):
    tt = ds.train_test(_clean(spark, sf001)).where(F.col("split") == "train")
    pos = ds.validation_roles(ds.shuffled_positions(tt.select("file_name", "line_no")))
    n = pos.count()
    row = pos.agg(F.min("position"), F.max("position"), F.countDistinct("position"), F.count_if(F.col("role") == "validation")).first()
    assert tuple(row) == (1, n, n, n - math.floor(0.8 * n))


def test_evaluation_is_returned_and_written(spark, sf001, tmp_path):
    from netvigil.plans import evaluation

    found = evaluation.evaluate_detector(spark, sf001, str(tmp_path)).first()
    pred = evaluation.test_predictions(spark, sf001).collect()
    assert found.tp == sum(r.y == 1 and r.score >= 0.5 for r in pred) and found.tn + found.fp == sum(r.y == 0 for r in pred)
    wins = [(a.score > b.score) + (a.score == b.score) / 2 for a in pred if a.y for b in pred if not b.y]
    assert abs(found.roc_auc - sum(wins) / len(wins)) < 1e-9
    assert sum(v.total_samples for v in found.per_label.values()) == len(pred)
    assert spark.read.parquet(str(tmp_path / "score_histogram")).agg(F.sum("count")).first()[0] == len(pred)
    assert not spark.read.parquet(str(tmp_path / "roc_curve")).isEmpty()
