"""Whole clustering jobs: read export lines, fit a mixture from given means, assign every word, write.

Outputs under ``out_dir``:

* ``rejected_lines`` — count of malformed lines dropped (text);
* ``snapshots/iteration=i`` — parameters before the first and after every iteration (JSON lines);
* ``log_likelihoods`` — ``Iteration i log_likelihood:value`` lines;
* ``model`` — final model, one JSON line per component with id and weight;
* ``assignments`` — per point: topic, score, and the k raw densities (Parquet);
* ``predictions_soft`` — ``word,p0,…`` lines; ``predictions_by_topic/topic=j`` — word and score.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import PROJECT_FLOOR, PROJECT_START_VARIANCE, job_folder
from topicmix.functions.arrays import exp_all, first_argmax
from topicmix.operators.gaussian import Mixture
from topicmix.operators.scoring import score_models
from topicmix.plans import inputs
from topicmix.plans.fitting import fit_in_folder, write_trace
from topicmix.sources.lines import judged_lines
from topicmix.sources.models import mixture_frame, write_model

KEYS = ["source", "line_no", "word"]


def cluster_lines(
    lines: DataFrame,
    start: Mixture,
    out_dir: str,
    floor: float,
    reg: float,
    max_iter: int = 50,
    tol: float = 0.5,
    write_soft: bool = True,
    on_bad: str = "drop",
) -> DataFrame:
    """Fit and assign; returns the assignments table ``source, line_no, word, topic, log_score, score``.

    Malformed lines are left out and counted; with ``on_bad="fail"``, the fit is refused if there are any.
    """
    spark = lines.sparkSession
    judged = judged_lines(lines, start.d).select("source", "line_no", "word", "vector", "reason")
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = judged.where(F.col("reason").isNotNull()).count()
        if rejected and on_bad == "fail":
            raise ValueError(f"{rejected} lines don't hold a word and {start.d} numbers")
        spark.createDataFrame([(int(rejected),)], "rejected bigint").coalesce(1).write.mode("error").csv(
            os.path.join(out_dir, "rejected_lines")
        )
        points = judged.where(F.col("reason").isNull()).select(*KEYS, "vector")
        fit = fit_in_folder(points, start, out_dir, max_iter=max_iter, tol=tol, covariance="full", floor=floor, reg=reg)
        write_trace(spark, fit, os.path.join(out_dir, "log_likelihoods"))
        write_model(mixture_frame(spark, fit.model), os.path.join(out_dir, "model"))
        scored = score_models(points, [((), fit.model)], KEYS)
        assigned = scored.select(
            *KEYS,
            first_argmax(F.col("log_pdf")).alias("topic"),
            F.array_max("log_pdf").alias("log_score"),
            F.exp(F.array_max("log_pdf")).alias("score"),
            exp_all(F.col("log_pdf")).alias("scores"),
        )
        table = os.path.join(out_dir, "assignments")
        assigned.write.mode("error").parquet(table)
    finally:
        judged.unpersist()
    result = spark.read.parquet(table)
    if write_soft:
        soft = F.concat_ws(",", F.col("word"), F.array_join(F.transform("scores", lambda x: x.cast("string")), ","))
        result.select(soft.alias("value")).write.mode("error").text(os.path.join(out_dir, "predictions_soft"))
        result.select("topic", "word", "score").write.mode("error").partitionBy("topic").csv(
            os.path.join(out_dir, "predictions_by_topic")
        )
    return result


def cluster_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The project's clustering job on the 2-D points: 41 components from the k-means seeds,
    covariance 10·I, floor 2^-23, no regularisation, at most 50 iterations."""
    start = inputs.seed_mixture(spark, tables_dir, "kmeans41_2d", PROJECT_START_VARIANCE)
    out_dir = out_dir or job_folder(spark, "cluster_words")
    result = cluster_lines(inputs.projection_lines(spark, tables_dir), start, out_dir, PROJECT_FLOOR, 0.0)
    return result.select(*KEYS, "topic", "score")


def cluster_word_vectors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clustering job on 100-D word vectors: 8 components from the k-means seeds, covariance
    0.05·I, no floor, 1e-6·I regularisation, at most 50 iterations; scores kept as logs."""
    start = inputs.seed_mixture(spark, tables_dir, "kmeans8_100d", 0.05)
    out_dir = out_dir or job_folder(spark, "cluster_word_vectors")
    result = cluster_lines(inputs.vector_lines(spark, tables_dir), start, out_dir, 0.0, 1e-6, write_soft=False)
    return result.select(*KEYS, "topic", "log_score")
