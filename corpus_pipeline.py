"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps, with the same columns; the
last one returns training sequences.  ``tables`` is the folder with the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.llm.common import settle
from topicmix.llm.contamination import find_benchmark_items
from topicmix.llm.lines import remove_repeated_chunks
from topicmix.llm.packing import pack, read_tokenizer
from topicmix.llm.quality import fit_grades, grade, is_good, rated_documents
from topicmix.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose most likely grade is the highest; all of them if none has a usable label."""
    model = fit_grades(rated_documents(docs, spark.read.parquet(f"{tables}/labels.parquet")))
    return grade(docs, model).where(is_good(model)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without any text go."""
    left = remove_repeated_chunks(docs).where("removed_lines = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The first document of every group of near copies."""
    copies = near_duplicates(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, none of which crosses documents."""
    return pack(docs, read_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents; what each one returns is written before the next one reads it."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
