"""Offline jobs over labelled capture files: cleaning, splitting, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.operators import datasets as ds
from netvigil.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labeled_csv_lines")


def scan_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled data line as a record keyed by its own file's header names."""
    return ds.scan_records(_lines(spark, data_dir))


def select_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 feature fields as text and the label text; fails naming missing features."""
    return ds.contract_text(_lines(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and tidied label of every labelled data line."""
    text = ds.contract_text(_lines(spark, data_dir), require_features=False)
    return text.select("file_name", "line_no", F.col("label").alias("raw_label"), ds.normalize_label(F.col("label")).alias("label"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label per file and per label overall (file_name null), with benign/attack counts."""
    clean = ds.clean_rows(_lines(spark, data_dir))
    agg = clean.rollup("label", "file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("subset") == "benign").alias("benign_rows"),
        F.count_if(F.col("subset") == "attack").alias("attack_rows"),
        F.grouping("label").alias("__gl"),
    )
    return agg.where(F.col("__gl") == 0).select("file_name", "label", "rows", "benign_rows", "attack_rows")


def holdout_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out attack kinds go to the test side only; everything else is left to split."""
    return ds.holdout_side(ds.clean_rows(_lines(spark, data_dir))).select("file_name", "line_no", "label", "side")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign rows split 80/20 by an exact seeded choice."""
    return ds.benign_split(ds.clean_rows(_lines(spark, data_dir))).select("file_name", "line_no", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known attack rows split 80/20 with exact seeded per-label quotas."""
    return ds.attack_split(ds.clean_rows(_lines(spark, data_dir))).select("file_name", "line_no", "label", "split")


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a seeded position 1..n."""
    train = ds.train_test(ds.clean_rows(_lines(spark, data_dir), require_features=True)).where(F.col("split") == "train")
    return ds.shuffled_positions(train.select("file_name", "line_no")).select("file_name", "line_no", "position")


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last fifth of the shuffled training rows is held for validation."""
    return ds.validation_roles(seeded_shuffle(spark, data_dir)).select("file_name", "line_no", "position", "role")
