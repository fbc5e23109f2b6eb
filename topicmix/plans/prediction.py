"""Scoring word points against saved models: densities, predictions, likelihoods and topic summaries.

One Arrow pass computes each point's k log densities; everything else is Spark expressions over that
array.  Two prediction modes exist:

* ``density`` — the project's own rule: raw, unweighted component densities; the hard topic is the
  largest log density (lowest id on ties), so a point whose densities all underflow still gets its
  closest component;
* ``posterior`` — weighted, normalised membership probabilities, exact in log space.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import PROJECT_FLOOR, job_folder
from topicmix.functions.arrays import entropy, exp_all, first_argmax, literal_array
from topicmix.operators.gaussian import Mixture
from topicmix.operators.scoring import mixture_measures, score_models
from topicmix.operators.topk import top_per_group
from topicmix.plans import inputs
from topicmix.plans.fitting import bic

KEYS = ["source", "line_no", "word"]


def log_weights(mix: Mixture) -> Column:
    return literal_array([math.log(w) if w > 0 else float("-inf") for w in mix.weights])


def scored(points: DataFrame, mix: Mixture, keep=KEYS, outputs=("log_pdf",), floor: float = PROJECT_FLOOR) -> DataFrame:
    return score_models(points, [((), mix)], keep, outputs=outputs, floor=floor)


def long_form(df: DataFrame, keep, array_col: str, name: str) -> DataFrame:
    """One row per array element: ``keep…, component, name``."""
    return df.select(*keep, F.posexplode(array_col).alias("component", name))


def predict_soft(points: DataFrame, mix: Mixture, mode: str = "density", keep=KEYS) -> DataFrame:
    """``keep…, scores``: k raw densities (``density``) or k posteriors (``posterior``)."""
    if mode == "density":
        return scored(points, mix, keep).select(*keep, exp_all(F.col("log_pdf")).alias("scores"))
    return scored(points, mix, keep, ("posterior",)).select(*keep, F.col("posterior").alias("scores"))


def predict_hard(points: DataFrame, mix: Mixture, mode: str = "density", keep=KEYS) -> DataFrame:
    """``keep…, topic, score``: densest component and its density, or most probable and its probability."""
    if mode == "density":
        s = scored(points, mix, keep)
        return s.select(*keep, first_argmax(F.col("log_pdf")).alias("topic"), F.exp(F.array_max("log_pdf")).alias("score"))
    s = scored(points, mix, keep, ("log_weighted", "posterior"))
    topic = first_argmax(F.col("log_weighted"))
    return s.select(*keep, topic.alias("topic"), F.element_at("posterior", topic + 1).alias("prob"))


def _proj(spark, tables_dir, iteration=5):
    return inputs.projection_points(spark, tables_dir), inputs.saved_mixture(spark, tables_dir, "proj2d_k41", iteration)


def _vec(spark, tables_dir):
    return inputs.word_vectors(spark, tables_dir), inputs.saved_mixture(spark, tables_dir, "w2v100_k8", 0)


def log_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log density of every 2-D point under each of the 41 components of snapshot 5."""
    pts, mix = _proj(spark, tables_dir)
    return long_form(scored(pts, mix), KEYS, "log_pdf", "log_pdf")


def density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of every 2-D point under each component (0.0 where it underflows)."""
    pts, mix = _proj(spark, tables_dir)
    return long_form(scored(pts, mix).select(*KEYS, exp_all(F.col("log_pdf")).alias("pdf")), KEYS, "pdf", "pdf")


def mahalanobis_sq_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Squared Mahalanobis distance of every word vector to each of the 8 components."""
    pts, mix = _vec(spark, tables_dir)
    return long_form(scored(pts, mix, outputs=("maha2",)), KEYS, "maha2", "maha2")


def predict_soft_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw densities of every word vector under the 8 components."""
    pts, mix = _vec(spark, tables_dir)
    return predict_soft(pts, mix, "density")


def predict_hard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Densest of the 8 components for every word vector."""
    pts, mix = _vec(spark, tables_dir)
    return predict_hard(pts, mix, "density")


def predict_soft_posterior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior topic probabilities of every 2-D point (41 values)."""
    pts, mix = _proj(spark, tables_dir)
    return predict_soft(pts, mix, "posterior").withColumnRenamed("scores", "probs")


def predict_hard_posterior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable topic of every 2-D point, counting the weights."""
    pts, mix = _proj(spark, tables_dir)
    return predict_hard(pts, mix, "posterior")


def predict_hard_vectors_posterior_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable of the 8 components for every word vector, counting the weights."""
    pts, mix = _vec(spark, tables_dir)
    return predict_hard(pts, mix, "posterior")


def responsibilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-step shares with the project's floor for every 2-D point and component."""
    pts, mix = _proj(spark, tables_dir)
    s = scored(pts, mix, ["source", "line_no"], ("responsibility",), PROJECT_FLOOR)
    return long_form(s, ["source", "line_no"], "responsibility", "r")


def _snapshots(spark, tables_dir, runs):
    return [(key, m) for key, m in inputs.saved_mixtures(spark, tables_dir, runs).items()]


RUN_TAGS = [("run", "string"), ("iteration", "int")]


def log_likelihood_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total log-likelihood, with and without the floor, of the 2-D points under every snapshot."""
    pts = inputs.projection_points(spark, tables_dir)
    m = mixture_measures(pts, _snapshots(spark, tables_dir, ["proj2d_k41", "proj2d_k10"]), RUN_TAGS)
    return m.select("run", "iteration", "n", "loglik_floor", "loglik")


def model_bic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BIC of every saved 2-D snapshot on the 2-D points."""
    pts = inputs.projection_points(spark, tables_dir)
    snaps = _snapshots(spark, tables_dir, ["proj2d_k41", "proj2d_k10"])
    ks = spark.createDataFrame([(r, i, m.k, m.d) for (r, i), m in snaps], "run string, iteration int, k int, d int")
    m = mixture_measures(pts, snaps, RUN_TAGS).join(F.broadcast(ks), ["run", "iteration"])
    n_params = (F.col("k") - 1) + F.col("k") * F.col("d") + F.col("k") * F.col("d") * (F.col("d") + 1) / 2
    return m.select(
        "run",
        "iteration",
        "k",
        "loglik",
        n_params.cast("bigint").alias("n_params"),
        (-2.0 * F.col("loglik") + n_params.cast("bigint") * F.log(F.col("n"))).alias("bic"),
    )


def floor_dominance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of points where the floor 2^-23 exceeds every weighted density, per snapshot."""
    proj = mixture_measures(
        inputs.projection_points(spark, tables_dir), _snapshots(spark, tables_dir, ["proj2d_k41", "proj2d_k10"]), RUN_TAGS
    )
    vec = mixture_measures(inputs.word_vectors(spark, tables_dir), _snapshots(spark, tables_dir, ["w2v100_k8"]), RUN_TAGS)
    both = proj.unionByName(vec)
    return both.select("run", "iteration", "n", "floored", (F.col("floored") / F.col("n")).alias("share"))


def filter_topic(assigned: DataFrame, topic: int) -> DataFrame:
    return assigned.where(F.col("topic") == topic)


def filter_topic_job(spark: SparkSession, tables_dir: str, topic: int = 7) -> DataFrame:
    """Points whose densest component is topic 7, with that density."""
    pts, mix = _proj(spark, tables_dir)
    return filter_topic(predict_hard(pts, mix, "density"), topic).select(*KEYS, "score")


def write_soft_predictions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every point with its 41 raw densities, also written as ``word,p0,…,p40`` text lines."""
    pts, mix = _proj(spark, tables_dir)
    soft = predict_soft(pts, mix, "density")
    line = F.concat_ws(",", F.col("word"), F.array_join(F.transform("scores", lambda x: x.cast("string")), ","))
    base = out_dir or job_folder(spark, "soft_predictions")
    table = os.path.join(base, "predictions_soft_table")
    soft.withColumn("line", line).write.mode("error").parquet(table)
    written = spark.read.parquet(table)
    written.select(F.col("line").alias("value")).write.mode("error").text(os.path.join(base, "predictions_soft"))
    return written


def write_topic_partitions_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every point's densest topic and density, written with one folder per topic and read back."""
    pts, mix = _proj(spark, tables_dir)
    hard = predict_hard(pts, mix, "density").select("topic", *KEYS, "score")
    path = os.path.join(out_dir or job_folder(spark, "topic_partitions"), "predictions_by_topic")
    hard.write.mode("error").partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("topic", *KEYS, "score")


def topic_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: points won by density, posterior mass held, and the model weight."""
    pts, mix = _proj(spark, tables_dir)
    s = scored(pts, mix, [], ("log_pdf", "posterior")).select(
        first_argmax(F.col("log_pdf")).alias("hard"), F.col("posterior").alias("p")
    )
    per_topic = s.select("hard", F.posexplode("p").alias("topic", "p")).groupBy("topic").agg(
        F.sum("p").alias("posterior_mass"), F.count_if(F.col("hard") == F.col("topic")).alias("hard_count")
    )
    topics = spark.createDataFrame([(j, float(w)) for j, w in enumerate(mix.weights)], "topic int, weight double")
    return (
        topics.join(per_topic, "topic", "left")
        .select(
            "topic",
            F.coalesce("hard_count", F.lit(0)).cast("bigint").alias("hard_count"),
            F.coalesce("posterior_mass", F.lit(0.0)).alias("posterior_mass"),
            "weight",
        )
    )


def topic_top_words(assigned: DataFrame, n: int = 10) -> DataFrame:
    """Per topic its ``n`` best words by score (word's best point there), ties by word."""
    best = assigned.groupBy("topic", "word").agg(F.max("score").alias("score"))
    return top_per_group(best, ["topic"], [F.desc("score"), F.asc("word")], n).select("topic", "rank", "word", "score")


def topic_top_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most typical words of each of the 41 topics."""
    pts, mix = _proj(spark, tables_dir)
    return topic_top_words(predict_hard(pts, mix, "density"))


def word_posteriors(spark: SparkSession, tables_dir: str, iteration: int = 5) -> DataFrame:
    """``word, probs``: each distinct word's posterior (first line per word) under a saved snapshot."""
    pts, mix = _proj(spark, tables_dir, iteration)
    words = inputs.first_line_per_word(pts)
    return scored(words, mix, ["word"], ("posterior",)).select("word", F.col("posterior").alias("probs"))


def word_topic_entropy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of every word's topic posterior, with its main topic."""
    p = word_posteriors(spark, tables_dir)
    top = first_argmax(F.col("probs"))
    return p.select("word", entropy(F.col("probs")).alias("entropy"), top.alias("top_topic"), F.element_at("probs", top + 1).alias("top_prob"))


def ambiguous_words_job(spark: SparkSession, tables_dir: str, threshold: float = 0.2) -> DataFrame:
    """Words with posterior ≥ 0.2 in at least two topics."""
    p = word_posteriors(spark, tables_dir)
    ids = F.sequence(F.lit(0), F.size("probs") - 1)
    topics = F.filter(ids, lambda i: F.element_at("probs", i + 1) >= threshold)
    out = p.select(
        "word",
        topics.alias("topics"),
        F.element_at(F.sort_array("probs", asc=False), 2).alias("second_prob"),
    ).withColumn("n_topics", F.size("topics").cast("int"))
    return out.where(F.col("n_topics") >= 2).select("word", "n_topics", "topics", "second_prob")
