"""Scoring labelled rows with the deployed models and measuring the classifier."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.functions.contract import BENIGN
from netvigil.operators import datasets as ds
from netvigil.operators import metrics as mx
from netvigil.operators.models import (
    double_vector,
    mlp_from_table,
    mlp_score_column,
    scaler_from_table,
    standardized_columns,
)
from netvigil.sources.tables import materialize, read_table, work_dir


def _models(spark: SparkSession, data_dir: str):
    return (
        mlp_from_table(read_table(spark, data_dir, "mlp_weights")),
        scaler_from_table(read_table(spark, data_dir, "scaler_params")),
    )


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.clean_rows(read_table(spark, data_dir, "labeled_csv_lines"))


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned labelled row standardized with the deployed scaler."""
    scaler = scaler_from_table(read_table(spark, data_dir, "scaler_params"))
    return _clean(spark, data_dir).select("file_name", "line_no", *standardized_columns(scaler))


def predictions(rows: DataFrame, model, scaler) -> DataFrame:
    """``file_name, line_no, label, y, score`` for rows holding the 34 double features."""
    return rows.select(
        "file_name",
        "line_no",
        "label",
        (F.col("label") != BENIGN).cast("int").alias("y"),
        mlp_score_column(model, scaler, double_vector()).alias("score"),
    )


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier probability of every cleaned labelled row, as a predictions table."""
    model, scaler = _models(spark, data_dir)
    return predictions(_clean(spark, data_dir), model, scaler)


def per_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.per_label_accuracy(score_mlp(spark, data_dir))


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.confusion(score_mlp(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.roc_curve(score_mlp(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.roc_auc(score_mlp(spark, data_dir))


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.roc_auc_binned(score_mlp(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.score_histogram(score_mlp(spark, data_dir))


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.score_quantiles(score_mlp(spark, data_dir))


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model, scaler = _models(spark, data_dir)
    clean = ds.clean_rows(read_table(spark, data_dir, "labeled_csv_lines"), require_features=True)
    test = ds.train_test(clean).where(F.col("split") == "test")
    return predictions(test, model, scaler)


def evaluate_detector(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One metrics document for the test split: confusion counts, rates, exact ROC area and per-label accuracy.

    The document (JSON), the ROC curve and the score histograms of both classes go to ``out_dir``.
    """
    out_dir = out_dir or work_dir(spark, "evaluation")
    pred = materialize(test_predictions(spark, data_dir), "test-predictions")
    document = mx.metrics_document(pred)
    document.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "metrics"))
    mx.roc_curve(pred).write.mode("overwrite").parquet(os.path.join(out_dir, "roc_curve"))
    mx.score_histogram(pred).write.mode("overwrite").parquet(os.path.join(out_dir, "score_histogram"))
    return spark.read.schema(document.schema).json(os.path.join(out_dir, "metrics"))
