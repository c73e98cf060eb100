"""Reading the project tables and finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "packets",
    "flow_summaries",
    "flow_posts",
    "flow_csv_lines",
    "labeled_csv_lines",
    "ingest_requests",
    "flow_events",
    "firewall_actions",
    "request_nonces",
    "installed_rules",
    "scaler_params",
    "mlp_weights",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (Parquet, schema from the file footer)."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; streaming and store jobs need a shared folder")
    return os.path.join(base, "netvigil", f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several passes: the upstream
    work runs once, and the lineage is cut so a lost executor re-reads the
    written table instead of recomputing it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder of any store that Spark can reach, sorted; none if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in store.listStatus(path)) if store.exists(path) else []
