"""Structured Streaming over scraped stories: the clean table, tags and hourly topic counts.

Stories arrive as files in any order and batching; a url's versions may come late and rows may be
delivered twice.  State lives in Spark's checkpointed state store:

* ``dropDuplicates("story_id")`` keeps each story version once (rows with one id are copies);
* a keyed aggregation per url keeps the newest good version (latest ``fetched_at``, ties to the
  larger story_id) and the number of distinct good versions, so an older version arriving later
  never replaces a newer one;
* sinks are change logs written with ``foreachBatch`` (see ``changelog``), safe to replay.

A job started again with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import job_folder
from topicmix.functions.text import tokens, utc_hour
from topicmix.operators.bags import bag_average
from topicmix.plans.prediction import word_posteriors
from topicmix.plans.stories import STORY_ATTRIBUTES, ranked_topics
from topicmix.sources.stories import STORY_COLUMNS, rejection_reason
from topicmix.streaming import changelog

CLEAN_COLUMNS = STORY_COLUMNS + ["versions"]


def story_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = changelog.FILES_PER_BATCH) -> DataFrame:
    """The stories table read as a file stream (new files are picked up as they land)."""
    return changelog.table_stream(spark, tables_dir, "stories", files_per_batch)


def good_versions(stream: DataFrame) -> DataFrame:
    """Good rows, each story version once."""
    return stream.where(rejection_reason().isNull()).select(*STORY_COLUMNS).dropDuplicates(["story_id"])


def newest_per_url(good: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct(*[c for c in STORY_COLUMNS if c != "url"]), F.struct("fetched_at", "story_id"))
    per_url = good.groupBy("url").agg(newest.alias("v"), F.count(F.lit(1)).alias("versions"))
    return per_url.select(
        F.col("v.story_id").alias("story_id"),
        F.col("v.site").alias("site"),
        "url",
        *[F.col(f"v.{c}").alias(c) for c in STORY_COLUMNS[3:]],
        "versions",
    )


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest(stream: DataFrame, out_dir: str) -> None:
    """Keep ``out_dir/clean_log`` (keyed by url) and ``out_dir/quarantine`` current from the stream."""
    clean_log = os.path.join(out_dir, "clean_log")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, clean_log, batch_id)

    clean = newest_per_url(good_versions(stream))
    _run(clean.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(out_dir, "checkpoints", "clean"))
    bad = (
        stream.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("story_id", "url", "fetched_at", "reason")
        .dropDuplicates(["story_id"])
    )
    _run(
        bad.writeStream.format("parquet").outputMode("append").option("path", os.path.join(out_dir, "quarantine")),
        os.path.join(out_dir, "checkpoints", "quarantine"),
    )


def clean_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, os.path.join(out_dir, "clean_log"), ["url"], CLEAN_COLUMNS)


def stream_ingest_stories_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean story table kept current from the story stream; equals the batch ingestion."""
    out_dir = out_dir or job_folder(spark, "stream_ingest_stories")
    run_ingest(story_stream(spark, tables_dir), out_dir)
    return clean_table(spark, out_dir)


TAG_COLUMNS = ["url", "story_id", "tags"]


def run_tagging(stream: DataFrame, word_probs: DataFrame, out_dir: str) -> None:
    """Tags of each url's newest good version; a newer version replaces the url's tags."""
    tag_log = os.path.join(out_dir, "tag_log")
    vocab = word_probs.persist()
    vocab.count()

    def upsert(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(*STORY_ATTRIBUTES, tokens(F.col("body")).alias("tokens"))
        scored = bag_average(docs, vocab, STORY_ATTRIBUTES)
        top = F.when(F.col("known") > 0, ranked_topics(F.col("scores"), 3)).otherwise(F.array())
        changelog.write_batch(scored.select("url", "story_id", top.alias("tags")), tag_log, batch_id)

    try:
        clean = newest_per_url(good_versions(stream))
        _run(clean.writeStream.outputMode("update").foreachBatch(upsert), os.path.join(out_dir, "checkpoints", "tags"))
    finally:
        vocab.unpersist()


def current_tags(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = changelog.current(spark, os.path.join(out_dir, "tag_log"), ["url"], TAG_COLUMNS)
    exploded = latest.select("story_id", "url", F.posexplode("tags").alias("pos", "t"))
    return exploded.select(
        "story_id", "url", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.topic").cast("int").alias("topic"), F.col("t.score").alias("score")
    )


def stream_tag_stories_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three topics per url's newest story version, kept current from the story stream."""
    out_dir = out_dir or job_folder(spark, "stream_tag_stories")
    run_tagging(story_stream(spark, tables_dir), word_posteriors(spark, tables_dir), out_dir)
    return current_tags(spark, out_dir)


def run_topic_counts(stream: DataFrame, word_probs: DataFrame, out_dir: str) -> None:
    """Count distinct good story versions by hour and leading topic, late rows included.

    Each batch logs the counts of its own new versions; ``topic_counts`` adds them up.
    """
    count_log = os.path.join(out_dir, "count_log")
    vocab = word_probs.persist()
    vocab.count()

    def count(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select("story_id", "fetched_at", tokens(F.col("body")).alias("tokens"))
        lead = bag_average(docs, vocab, ["story_id", "fetched_at"]).where(F.col("known") > 0).select(
            utc_hour(F.col("fetched_at")).alias("hour"), ranked_topics(F.col("scores"), 1)[0]["topic"].cast("int").alias("topic")
        )
        changelog.write_batch(lead.groupBy("hour", "topic").agg(F.count(F.lit(1)).alias("versions")), count_log, batch_id)

    try:
        versions = good_versions(stream).select("story_id", "fetched_at", "body")
        _run(versions.writeStream.outputMode("append").foreachBatch(count), os.path.join(out_dir, "checkpoints", "counts"))
    finally:
        vocab.unpersist()


def topic_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``hour, topic, versions`` over all batches; a batch that was replayed counts once."""
    log = spark.read.parquet(os.path.join(out_dir, "count_log"))
    once = log.groupBy("batch_id", "hour", "topic").agg(F.max("versions").alias("versions"))
    return once.groupBy("hour", "topic").agg(F.sum("versions").alias("versions"))


def stream_topic_counts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly version counts by leading topic, kept current from the story stream."""
    out_dir = out_dir or job_folder(spark, "stream_topic_counts")
    run_topic_counts(story_stream(spark, tables_dir), word_posteriors(spark, tables_dir), out_dir)
    return topic_counts(spark, out_dir)
