"""Training the classifier from labelled capture files."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.contract import BENIGN, FEATURE_COLUMNS, HELD_OUT_LABELS
from netvigil.operators import datasets as ds
from netvigil.operators import forest
from netvigil.operators import metrics as mx
from netvigil.operators.features import live_features
from netvigil.operators.models import (
    MLP_TABLE_SCHEMA,
    Scaler,
    double_vector,
    mlp_from_table,
    mlp_score_column,
    scaler_from_table,
    standardized_columns,
)
from netvigil.operators.scoring import ensemble_flags
from netvigil.operators.training import EPOCHS, train
from netvigil.plans.datasets_io import load_or_fit_scaler, write_train_test_sets
from netvigil.plans.evaluation import predictions
from netvigil.sources.store import read_dataset_csv
from netvigil.sources.tables import materialize, read_table, work_dir


def training_rows(train_rows: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardized feature vectors with target, shuffled position and fit/validation role."""
    positioned = ds.validation_roles(ds.shuffled_positions(train_rows))
    std = positioned.select("position", "role", "y", *standardized_columns(scaler))
    return std.select(
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("x"),
        F.col("y").cast("int").alias("y"),
        (F.col("role") == "fit").alias("fit"),
        "position",
    )


def train_on(spark: SparkSession, train_rows: DataFrame, out_dir: str, epochs: int = EPOCHS):
    """Fit or reuse the scaler, train, and write weights and the epoch history under ``out_dir``."""
    scaler = load_or_fit_scaler(spark, train_rows, os.path.join(out_dir, "scaler.json"))
    model, history = train(training_rows(train_rows, scaler), epochs=epochs)
    weights = spark.createDataFrame(model.rows(), MLP_TABLE_SCHEMA)
    weights.write.mode("overwrite").parquet(os.path.join(out_dir, "mlp_weights"))
    spark.createDataFrame([(json.dumps(h),) for h in history], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(os.path.join(out_dir, "history"))
    return model, scaler, history


def split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The training and the test rows; fails naming any missing contract feature."""
    clean = ds.clean_rows(read_table(spark, data_dir, "labeled_csv_lines"), require_features=True)
    both = materialize(ds.train_test(clean), "train-test")
    return both.where("split = 'train'"), both.where("split = 'test'")


def train_detector(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Weights of the classifier trained on the training split, one row per unit."""
    out_dir = out_dir or work_dir(spark, "train-detector")
    train_on(spark, split_rows(spark, data_dir)[0], out_dir, epochs)
    return spark.read.parquet(os.path.join(out_dir, "mlp_weights"))


def detector_figures(pred: DataFrame) -> DataFrame:
    """One row for a predictions table: confusion counts, rates, ROC area with and without the attack
    kinds held out of training, and the share of those kinds that is detected."""
    held_out = F.col("label").isin(*HELD_OUT_LABELS)
    known = mx.roc_auc(pred.where(~held_out)).withColumnRenamed("roc_auc", "known_roc_auc")
    unseen = pred.where(held_out).agg(F.avg(mx.predicted(F.col("score"))).alias("unseen_recall"))
    return mx.confusion(pred).crossJoin(mx.roc_auc(pred)).crossJoin(known).crossJoin(unseen)


def retrain_and_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """The deployed and a newly trained detector, each measured on the same test rows.

    Writes the training and test sets, the scaler, the new weights, the loss and
    accuracy of every epoch and both models' figures under ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "retrain")
    write_train_test_sets(spark, data_dir, out_dir)
    train_rows = read_dataset_csv(spark, os.path.join(out_dir, "train")).withColumn("y", (F.col("label") != BENIGN).cast("int"))
    retrained, fitted, _ = train_on(spark, train_rows, out_dir, epochs)
    test = read_dataset_csv(spark, os.path.join(out_dir, "test"))
    for name, model, scale in (("deployed", *_deployed(spark, data_dir)), ("retrained", retrained, fitted)):
        figures = detector_figures(materialize(predictions(test, model, scale), name))
        figures.select(F.lit(name).alias("model"), "*").write.mode("overwrite").json(os.path.join(out_dir, "metrics", name))
    return spark.read.schema(
        "model string, tn long, fp long, fn long, tp long, tpr double, fpr double, roc_auc double, known_roc_auc double, unseen_recall double"
    ).json([os.path.join(out_dir, "metrics", name) for name in ("deployed", "retrained")])


def _deployed(spark: SparkSession, data_dir: str):
    return mlp_from_table(read_table(spark, data_dir, "mlp_weights")), scaler_from_table(read_table(spark, data_dir, "scaler_params"))


def retrain_for_live_features(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """How well the detector works on the ten features that live sensors send, and whether retraining on them helps.

    A live row has 0.0 in the other features.  The deployed detector is measured on
    whole and on live test rows, one trained on live rows only on the latter.  The new
    scaler and weights go to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "live-features")
    sent = live_features()
    live = {c: F.lit(0.0) for c in FEATURE_COLUMNS if c not in sent}
    train_rows, test = split_rows(spark, data_dir)
    retrained, fitted, _ = train_on(spark, train_rows.withColumns(live), out_dir, epochs)
    deployed = _deployed(spark, data_dir)
    cases = [("deployed", "all", test, deployed), ("deployed", "live", test.withColumns(live), deployed)]
    cases.append(("retrained", "live", test.withColumns(live), (retrained, fitted)))
    found = [
        detector_figures(materialize(predictions(rows, *model), "predictions")).select(F.lit(name).alias("model"), F.lit(features).alias("features"), "*")
        for name, features, rows, model in cases
    ]
    return reduce(DataFrame.unionByName, found)


def train_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = EPOCHS) -> DataFrame:
    """Train the classifier and an isolation forest of benign traffic, and measure each alone and both together.

    Scaler, weights and forest (a table of tree nodes) go to ``out_dir``, so that they can score further flows.
    """
    out_dir = out_dir or work_dir(spark, "ensemble")
    train_rows, test = split_rows(spark, data_dir)
    model, scaler, _ = train_on(spark, train_rows, out_dir, epochs)
    vector = F.array(*standardized_columns(scaler))
    trees = os.path.join(out_dir, "forest")
    keys = ["file_name", "line_no"]
    forest.fit(train_rows.where("y = 0").select(*keys, vector.alias("x")), "x", keys).write.mode("overwrite").parquet(trees)
    isolation = forest.score_column(spark.read.parquet(trees), vector)
    score = mlp_score_column(model, scaler, double_vector())
    scored = materialize(test.select("label", "y", score.alias("score"), isolation.alias("isolation")), "ensemble-scores")
    flags = dict(zip(("classifier", "forest", "combined"), ensemble_flags(F.col("score"), F.col("isolation"))))
    # the forest gives anomalies the lower scores
    ranks = {"classifier": F.col("score"), "forest": -F.col("isolation")}
    found = []
    for name, flag in flags.items():
        flagged = scored.select("label", "y", flag.cast("double").alias("score"))
        unseen = flagged.where(F.col("label").isin(*HELD_OUT_LABELS)).agg(F.avg("score").alias("unseen_recall"))
        area = mx.roc_auc(scored.select("y", ranks[name].alias("score"))) if name in ranks else spark.range(1).select(F.lit(None).cast("double").alias("roc_auc"))
        found.append(mx.confusion(flagged).crossJoin(area).crossJoin(unseen).select(F.lit(name).alias("detector"), "*"))
    return reduce(DataFrame.unionByName, found)
