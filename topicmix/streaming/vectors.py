"""Structured Streaming over word-vector export lines: score new lines with a fixed model.

Valid lines get their densest component and density; malformed lines go to a quarantine with their
reason.  Both sinks are change logs; their readers drop what a batch replayed after a restart repeats,
so a restart from the checkpoint neither loses nor doubles rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import job_folder
from topicmix.operators.gaussian import Mixture
from topicmix.plans import inputs
from topicmix.plans.prediction import predict_hard
from topicmix.sources.lines import judged_lines
from topicmix.streaming import changelog


def line_stream(
    spark: SparkSession, tables_dir: str, name: str = "vector_lines", files_per_batch: int = changelog.FILES_PER_BATCH
) -> DataFrame:
    return changelog.table_stream(spark, tables_dir, name, files_per_batch)


def run_scoring(stream: DataFrame, mix: Mixture, out_dir: str) -> None:
    scores_dir = os.path.join(out_dir, "scores")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def score(batch: DataFrame, batch_id: int) -> None:
        judged = judged_lines(batch, mix.d).persist()
        try:
            valid = judged.where(F.col("reason").isNull()).select("source", "line_no", "word", "vector")
            changelog.write_batch(predict_hard(valid, mix, "density"), scores_dir, batch_id)
            bad = judged.where(F.col("reason").isNotNull()).select("source", "line_no", "line", "reason")
            changelog.write_batch(bad, quarantine_dir, batch_id)
        finally:
            judged.unpersist()

    query = (
        stream.writeStream.foreachBatch(score)
        .option("checkpointLocation", os.path.join(out_dir, "checkpoints", "scores"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out_dir, "scores"))
    return rows.drop("batch_id").dropDuplicates(["source", "line_no"])


def rejected_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    return rows.drop("batch_id").dropDuplicates(["source", "line_no"])


def stream_score_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Densest of the 8 saved components for every valid word-vector line, scored as files arrive."""
    out_dir = out_dir or job_folder(spark, "stream_score_words")
    mix = inputs.saved_mixture(spark, tables_dir, "w2v100_k8", 0)
    run_scoring(line_stream(spark, tables_dir), mix, out_dir)
    return scored_lines(spark, out_dir).select("source", "line_no", "word", "topic", "score")
