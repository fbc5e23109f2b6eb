"""Loading the project's Parquet tables from a folder that holds one file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicmix.config import job_folder


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows doesn't compute it again, even after executors were lost.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
