"""A keyed table kept current from a stream, as an append-only change log.

Each micro-batch adds the rows of the keys it changed to its own folder ``batch_id=<n>``.  A batch
replayed after a restart adds the same rows again; nothing that was written before is removed.  The
current table is, per key, a row of the highest batch that touched it, so repeated rows don't matter.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Most new files that one micro-batch takes.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A table as a file stream: one file, several files ``name*.parquet``, or a folder of part files."""
    path = os.path.join(tables_dir, f"{name}*.parquet")
    schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def write_batch(rows: DataFrame, log_dir: str, batch_id: int) -> None:
    """Record one micro-batch's changed rows; readers drop what a replayed batch repeats."""
    rows.write.mode("append").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))


def current(spark: SparkSession, log_dir: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the columns of its latest change."""
    log = spark.read.parquet(log_dir)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns if c not in keys]), F.col("batch_id"))
    per_key = log.groupBy(*keys).agg(latest.alias("_v"))
    return per_key.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in columns])
