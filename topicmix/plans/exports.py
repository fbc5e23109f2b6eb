"""Jobs over the raw exports: parsing, quarantine, profiling, writing, seed means and model files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import job_folder
from topicmix.plans import inputs
from topicmix.sources.lines import export_profile, format_vector_lines, line_errors, parse_vector_lines
from topicmix.sources.models import model_json_lines, read_model
from topicmix.sources.tables import load_table


def read_word_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 100-D word-vector lines; malformed lines are dropped (see ``vector_line_errors_job``).

    Their count is reported to query listeners as the observed metric ``read_word_vectors``.
    """
    lines = inputs.vector_lines(spark, tables_dir)
    return parse_vector_lines(lines, inputs.VECTOR_DIM, on_bad="drop", report="read_word_vectors")


def read_projection_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2-D projection lines; malformed lines are dropped."""
    return inputs.projection_points(spark, tables_dir)


def vector_line_errors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Malformed word-vector lines with their reason; also written as a quarantine table."""
    errors = line_errors(inputs.vector_lines(spark, tables_dir), inputs.VECTOR_DIM)
    path = os.path.join(out_dir or job_folder(spark, "vector_line_errors"), "quarantine")
    errors.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def vector_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, valid, invalid, value-count range and distinct words."""
    return export_profile(inputs.vector_lines(spark, tables_dir), inputs.VECTOR_DIM)


def write_word_vectors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """2-D points written back as ``word,x,y`` lines (a text folder); returns each row's line."""
    pts = inputs.projection_points(spark, tables_dir)
    out = pts.select("source", "line_no", format_vector_lines(pts).alias("line"))
    base = out_dir or job_folder(spark, "write_word_vectors")
    table = os.path.join(base, "lines_table")
    out.write.mode("error").parquet(table)
    written = spark.read.parquet(table)
    written.select(F.col("line").alias("value")).write.mode("error").text(os.path.join(base, "word_vectors"))
    return written


def read_initial_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of every valid seed set; invalid sets give no rows."""
    return inputs.seed_means(spark, tables_dir)


def read_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved snapshot, ids and weights filled in."""
    return read_model(load_table(spark, tables_dir, "model_files"))


def write_model_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot 5 of the 41-component run as JSON lines with ids and weights (also written)."""
    model = inputs.saved_models(spark, tables_dir).where((F.col("run") == "proj2d_k41") & (F.col("iteration") == 5))
    lines = model_json_lines(model)
    base = out_dir or job_folder(spark, "write_model")
    table = os.path.join(base, "model_lines")
    lines.write.mode("error").parquet(table)
    written = spark.read.parquet(table)
    written.orderBy("component").select(F.col("line").alias("value")).coalesce(1).write.mode("error").text(
        os.path.join(base, "model")
    )
    return written


def export_word_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words whose number of valid lines differs between the vector and the projection export."""
    v = inputs.word_vectors(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("vector_lines"))
    p = inputs.projection_points(spark, tables_dir).groupBy("word").agg(F.count(F.lit(1)).alias("projection_lines"))
    both = v.join(p, "word", "full_outer").select(
        "word",
        F.coalesce("vector_lines", F.lit(0)).alias("vector_lines"),
        F.coalesce("projection_lines", F.lit(0)).alias("projection_lines"),
    )
    return both.where(F.col("vector_lines") != F.col("projection_lines"))
