"""Stories: ingestion, tokens, vocabulary, and tagging with topic mixtures.

A story's score for topic j is the average topic posterior of its known tokens::

    score(s, j) = Σ_w count(s, w)·p(w, j) / Σ_w count(s, w)      over tokens w that have a word point

where p(w, ·) is the word's posterior under the 41-topic model (no floor).  Each story becomes one
row with its token count, known-token count and 41 scores (``operators.bags``); tags, mixtures,
trends and co-occurrences are then read off that row, so most jobs shuffle only small aggregates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmix.config import job_folder
from topicmix.functions.text import host_of, tokens, utc_day
from topicmix.operators.bags import bag_average
from topicmix.operators.neighbours import nearest_by_index
from topicmix.operators.joins import broadcast_if_small
from topicmix.operators.topk import top_per_group
from topicmix.plans import inputs
from topicmix.plans.prediction import word_posteriors
from topicmix.sources.stories import ingest_stories, story_quarantine
from topicmix.sources.tables import load_table


def stories_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stories")


def clean_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_stories(stories_table(spark, tables_dir))


def ingest_stories_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean story table (one current version per url) and quarantine, both written as tables."""
    stories = stories_table(spark, tables_dir)
    base = out_dir or job_folder(spark, "ingest_stories")
    story_quarantine(stories).write.mode("error").parquet(os.path.join(base, "quarantine"))
    ingest_stories(stories).write.mode("error").parquet(os.path.join(base, "clean"))
    return spark.read.parquet(os.path.join(base, "clean"))


def story_quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable story rows with their reason, written as a table."""
    path = os.path.join(out_dir or job_folder(spark, "story_quarantine"), "quarantine")
    story_quarantine(stories_table(spark, tables_dir)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def story_tokens(clean: DataFrame, keep=("story_id",)) -> DataFrame:
    """One row per token occurrence: ``keep…, position, token``."""
    return clean.select(*keep, F.posexplode(tokens(F.col("body"))).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def tokenize_stories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences of every clean story body."""
    return story_tokens(clean_stories(spark, tables_dir))


def token_counts(clean: DataFrame, keep=("story_id", "url")) -> DataFrame:
    """``keep…, token, c``: occurrences of each token per story (combined before any shuffle)."""
    toks = clean.select(*keep, F.explode(tokens(F.col("body"))).alias("token"))
    return toks.groupBy(*keep, "token").agg(F.count(F.lit(1)).alias("c"))


def story_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with its occurrences, its number of stories and whether it has a word vector."""
    counts = token_counts(clean_stories(spark, tables_dir), keep=("story_id",))
    vocab = counts.groupBy("token").agg(F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("stories"))
    words = inputs.word_vectors(spark, tables_dir).select(F.col("word").alias("token")).distinct()
    flagged = vocab.join(words.withColumn("has_vector", F.lit(True)), "token", "left")
    return flagged.select(
        "token",
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("stories").cast("bigint").alias("stories"),
        F.coalesce("has_vector", F.lit(False)).alias("has_vector"),
    )


STORY_ATTRIBUTES = ["story_id", "url", "site", "title", "published_at"]


def story_scores(clean: DataFrame, word_probs: DataFrame) -> DataFrame:
    """Per clean story: its attributes, ``tokens``, ``known`` and the 41 ``scores`` (null when no
    token is known), one row per story and no shuffle of tokens."""
    docs = clean.select(*STORY_ATTRIBUTES, tokens(F.col("body")).alias("tokens"))
    return bag_average(docs, word_probs, STORY_ATTRIBUTES)


def scored_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return story_scores(clean_stories(spark, tables_dir), word_posteriors(spark, tables_dir))


def known_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean story its attributes, ``tokens`` and ``known``: how many have a word point."""
    words = inputs.projection_points(spark, tables_dir).select("word").distinct()
    return story_scores(clean_stories(spark, tables_dir), words.withColumn("probs", F.array(F.lit(1.0)))).drop("scores")


def vocabulary_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clean story: its tokens, how many the topic model knows, and the share."""
    cov = known_words(spark, tables_dir)
    share = F.when(F.col("tokens") > 0, F.col("known") / F.col("tokens"))
    return cov.select("story_id", "tokens", "known", share.alias("share"))


def untagged_stories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean stories none of whose tokens has a word point."""
    cov = known_words(spark, tables_dir)
    return cov.where(F.col("known") == 0).select("story_id", "url", "tokens")


def topic_mix(scores: DataFrame, keep=("story_id", "url")) -> DataFrame:
    """Long form ``keep…, topic, score`` of every story with a known token, all topics included."""
    mix = scores.where(F.col("known") > 0).select(*keep, F.posexplode("scores").alias("topic", "score"))
    return mix.withColumn("topic", F.col("topic").cast("int"))


def ranked_topics(scores: F.Column, n: int) -> F.Column:
    """The ``n`` best (score, topic) entries of a score array: score descending, then topic."""
    entries = F.transform(scores, lambda s, i: F.named_struct(F.lit("score"), s, F.lit("topic"), i))
    order = F.array_sort(
        entries,
        lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1).otherwise(a["topic"] - b["topic"]),
    )
    return F.slice(order, 1, n)


def tags(scores: DataFrame, n: int = 3, keep=("story_id", "url")) -> DataFrame:
    """Each story's ``n`` best topics: ``keep…, rank, topic, score`` (within the row, no shuffle)."""
    top = scores.where(F.col("known") > 0).select(*keep, F.posexplode(ranked_topics(F.col("scores"), n)).alias("pos", "t"))
    return top.select(
        *keep, (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.topic").cast("int").alias("topic"), F.col("t.score").alias("score")
    )


def story_topic_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every tagged clean story for each of the 41 topics."""
    return topic_mix(scored_stories(spark, tables_dir)).select("story_id", "topic", "score")


def related_stories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tagged story, about the ten others most alike in topics, as further reading."""
    scored = scored_stories(spark, tables_dir).where(F.col("known") > 0)
    near = nearest_by_index(scored, 10, "story_id", "scores")
    return near.withColumnRenamed("neighbour", "related_id")


def tag_stories_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three best topics of every clean story with a known token; written as a table keyed by story."""
    path = os.path.join(out_dir or job_folder(spark, "tag_stories"), "tags")
    tags(scored_stories(spark, tables_dir)).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def topic_mix_by_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average topic mixture of each news site's scored stories."""
    mix = topic_mix(scored_stories(spark, tables_dir), keep=("story_id", "site"))
    sites = broadcast_if_small(load_table(spark, tables_dir, "sites").select("site", "outlet"), 100_000)
    per = mix.withColumn("site", host_of(F.col("site"))).groupBy("site", "topic").agg(
        F.count(F.lit(1)).alias("stories"), F.avg("score").alias("mean_score")
    )
    return per.join(sites, "site", "left").select("site", "outlet", "topic", "stories", "mean_score")


def topic_drift(scores: DataFrame) -> DataFrame:
    """``site, week, stories, drift``: half the absolute change of a host's mean mixture since the week before.

    Reads ``scores(site, published_at, known, scores)``.  Drift is null without a scored story seven days
    earlier.  Stories that have no date or no known word are left out.
    """
    day = utc_day(F.col("published_at"))
    dated = scores.where("known > 0 and published_at is not null").select(
        host_of(F.col("site")).alias("site"), F.date_sub(day, F.weekday(day)).alias("week"), F.posexplode("scores").alias("topic", "score")
    )
    means = dated.groupBy("site", "week", "topic").agg(F.count(F.lit(1)).alias("stories"), F.avg("score").alias("m"))
    mixes = means.groupBy("site", "week").agg(
        F.max("stories").alias("stories"),
        F.transform(F.sort_array(F.collect_list(F.struct("topic", "m"))), lambda e: e["m"]).alias("mix"),
    )
    weeks = Window.partitionBy("site").orderBy("week")
    before = F.when(F.lag("week").over(weeks) == F.date_sub("week", 7), F.lag("mix").over(weeks))
    moved = F.aggregate(F.zip_with("mix", "before", lambda a, b: F.abs(a - b)), F.lit(0.0), lambda total, x: total + x)
    return mixes.withColumn("before", before).select("site", "week", "stories", (moved / 2).alias("drift"))


def site_topic_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each news site's topic mixture moved from one publication week to the next."""
    return topic_drift(scored_stories(spark, tables_dir))


def tag_changes(scores: DataFrame, n: int = 3) -> DataFrame:
    """Topics whose rank among a story's ``n`` tags differs between ``old_scores`` and ``new_scores``.

    ``story_id, topic, old_rank, new_rank, new_score``; ranks are null where the topic isn't a tag.  Both
    lists stand in the story's row, so nothing is joined.
    """
    old, new = (ranked_topics(F.col(name), n) for name in ("old_scores", "new_scores"))
    ranked = scores.where("known > 0").select("story_id", old.alias("old"), new.alias("new"))
    topics = ranked.select("story_id", "new", F.col("old.topic").alias("o"), F.col("new.topic").alias("n"))
    rank = lambda held: F.nullif(F.array_position(held, F.col("topic")), F.lit(0)).cast("int")
    listed = topics.withColumn("topic", F.explode(F.array_union("o", "n"))).select(
        "story_id", "topic", "new", rank("o").alias("old_rank"), rank("n").alias("new_rank")
    )
    return listed.where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))).select(
        "story_id", F.col("topic").cast("int").alias("topic"), "old_rank", "new_rank", F.get("new", F.col("new_rank") - 1)["score"].alias("new_score")
    )


def retag_stories_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, old_iteration: int = 1, new_iteration: int = 5
) -> DataFrame:
    """Tags that appear, disappear or change rank between two snapshots; the new tags are written as a table.

    Both models score the stories in one pass, over each word's two posteriors end to end.
    """
    old = word_posteriors(spark, tables_dir, old_iteration).withColumnRenamed("probs", "old")
    new = word_posteriors(spark, tables_dir, new_iteration).withColumnRenamed("probs", "new")
    both = old.join(new, "word").select("word", F.concat("old", "new").alias("probs"))
    half = (F.size("scores") / 2).cast("int")
    scored = story_scores(clean_stories(spark, tables_dir), both).select(
        "story_id", "url", "known", F.slice("scores", F.lit(1), half).alias("old_scores"), F.slice("scores", half + 1, half).alias("new_scores")
    )
    base = out_dir or job_folder(spark, "retag_stories")
    scored.write.mode("error").parquet(os.path.join(base, "scores"))
    scored = spark.read.parquet(os.path.join(base, "scores"))
    tags(scored.withColumnRenamed("new_scores", "scores")).write.mode("error").parquet(os.path.join(base, "tags"))
    return tag_changes(scored)


def topic_trend_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publication day (UTC) and topic: stories, mean score, and stories leading with the topic."""
    scores = scored_stories(spark, tables_dir).where(F.col("published_at").isNotNull())
    dated = scores.where(F.col("known") > 0).select(
        utc_day(F.col("published_at")).alias("day"),
        ranked_topics(F.col("scores"), 1)[0]["topic"].alias("lead"),
        F.posexplode("scores").alias("topic", "score"),
    )
    return dated.groupBy("day", F.col("topic").cast("int").alias("topic")).agg(
        F.count(F.lit(1)).alias("stories"),
        F.avg("score").alias("mean_score"),
        F.count_if(F.col("lead") == F.col("topic")).alias("leading"),
    )


def topic_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of topics tagged on the same story, counted from each story's three tags in its row."""
    scores = scored_stories(spark, tables_dir).where(F.col("known") > 0)
    top = scores.select(F.array_sort(F.transform(ranked_topics(F.col("scores"), 3), lambda t: t["topic"])).alias("t"))
    top = top.persist()
    try:
        tagged = top.count()
        pairs = top.select(
            F.explode(
                F.filter(
                    F.flatten(F.transform("t", lambda a: F.transform("t", lambda b: F.named_struct(F.lit("topic_a"), a, F.lit("topic_b"), b)))),
                    lambda p: p["topic_a"] < p["topic_b"],
                )
            ).alias("p")
        )
        counted = pairs.groupBy(F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")).agg(
            F.count(F.lit(1)).alias("stories")
        )
        return _materialise(counted.select("topic_a", "topic_b", "stories", (F.col("stories") / F.lit(tagged)).alias("share")))
    finally:
        top.unpersist()


def _materialise(df: DataFrame) -> DataFrame:
    """A small aggregate (bounded by topic pairs) brought back as a driver-built DataFrame."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def top_stories_per_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stories with the highest score for each topic."""
    mix = topic_mix(scored_stories(spark, tables_dir), keep=("story_id", "url", "title"))
    top = top_per_group(mix, ["topic"], [F.desc("score"), F.asc("story_id")], 5)
    return top.select("topic", F.col("rank").cast("int").alias("rank"), "story_id", "url", "title", "score")


def approx_vocabulary_size_job(spark: SparkSession, tables_dir: str, rsd: float = 0.005) -> DataFrame:
    """Token occurrences and an estimate of distinct tokens per story language (HyperLogLog++)."""
    clean = clean_stories(spark, tables_dir)
    toks = clean.select("lang", F.explode(tokens(F.col("body"))).alias("token"))
    return toks.groupBy("lang").agg(
        F.count(F.lit(1)).alias("tokens"), F.approx_count_distinct("token", rsd).alias("distinct_est")
    )


def approx_topic_score_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of story scores per topic."""
    mix = topic_mix(scored_stories(spark, tables_dir))
    q = F.percentile_approx("score", [0.5, 0.9], 10000)
    per = mix.groupBy("topic").agg(F.count(F.lit(1)).alias("stories"), q.alias("q"))
    return per.select("topic", "stories", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
