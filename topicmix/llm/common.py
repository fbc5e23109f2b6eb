"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicmix.config import job_folder

# Rows of text handled at once inside a task, so that a batch of long documents stays small in memory.
ROWS_AT_ONCE = 256


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives lost executors without repeating the work so far.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def hashed_sample(df: DataFrame, hashed: Column, rows: int) -> DataFrame:
    """The ``rows`` rows with the smallest ``hashed``, all of them if there are fewer.

    Only hashes are sorted, so wide rows stay where they are.  Rows with equal hashes stay or go together,
    which may give a few rows more.
    """
    name = "_hashed"
    last = df.select(hashed.alias(name)).orderBy(name).limit(rows).agg(F.max(name)).first()[0]
    return df.where(hashed <= F.lit(last)) if last is not None else df.limit(0)
