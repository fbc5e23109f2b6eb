"""Inputs shared by the jobs: parsed exports, saved models and seed means from the project tables.

Word vectors are 100-dimensional and projections 2-dimensional.  Every reader drops malformed
lines; their quarantine is ``vector_line_errors``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.operators.gaussian import Mixture
from topicmix.sources.lines import parse_vector_lines
from topicmix.sources.means import read_initial_means
from topicmix.sources.models import collect_mixtures, read_model
from topicmix.sources.tables import load_table

VECTOR_DIM = 100
PROJECTION_DIM = 2


def vector_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "vector_lines")


def projection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "projection_lines")


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid word-vector lines: ``source, line_no, word, vector`` (d = 100)."""
    return parse_vector_lines(vector_lines(spark, tables_dir), VECTOR_DIM, on_bad="drop")


def projection_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid 2-D projection lines: ``source, line_no, word, vector`` (d = 2)."""
    return parse_vector_lines(projection_lines(spark, tables_dir), PROJECTION_DIM, on_bad="drop")


def first_line_per_word(points: DataFrame) -> DataFrame:
    """Each distinct word with the vector of its line with the smallest (source, line_no).

    A grouped ``min_by`` combines map-side, so a word repeated on many lines never gathers in one task.
    """
    return points.groupBy("word").agg(F.min_by("vector", F.struct("source", "line_no")).alias("vector"))


def saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved snapshot: ``run, iteration, component, k, d, weight, mean, covariance``."""
    return read_model(load_table(spark, tables_dir, "model_files"))


def saved_mixture(spark: SparkSession, tables_dir: str, run: str, iteration: int) -> Mixture:
    model = saved_models(spark, tables_dir).where((F.col("run") == run) & (F.col("iteration") == iteration))
    found = collect_mixtures(model)
    if not found:
        raise ValueError(f"no saved snapshot {run}/{iteration}")
    return found[()]


def saved_mixtures(spark: SparkSession, tables_dir: str, runs: list[str]) -> dict[tuple, Mixture]:
    """All snapshots of the given runs, keyed by ``(run, iteration)``."""
    model = saved_models(spark, tables_dir).where(F.col("run").isin(runs))
    return collect_mixtures(model, ["run", "iteration"])


def seed_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_initial_means(load_table(spark, tables_dir, "seed_means"))


def seed_mixture(spark: SparkSession, tables_dir: str, seed_set: str, variance: float) -> Mixture:
    """A start model from a seed set: weights 1/k and covariance variance·I."""
    rows = (
        seed_means(spark, tables_dir).where(F.col("seed_set") == seed_set).select("component", "mean").collect()
    )
    if not rows:
        raise ValueError(f"seed set {seed_set} is missing or invalid")
    rows.sort(key=lambda r: r["component"])
    return Mixture.spherical([r["mean"] for r in rows], variance)
