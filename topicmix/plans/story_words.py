"""What single words do in the stories: they earn tags, hold topics together, and show what unknown words mean."""

from __future__ import annotations

import os

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmix.config import job_folder
from topicmix.functions.text import tokens
from topicmix.operators.joins import broadcast_if_small
from topicmix.operators.topk import top_per_group
from topicmix.plans.prediction import topic_top_words_job, word_posteriors
from topicmix.plans.stories import clean_stories, ranked_topics, story_scores, token_counts
from topicmix.sources.tables import store


def explain_tags(clean: DataFrame, word_probs: DataFrame, n_tags: int = 3, n_words: int = 5) -> DataFrame:
    """``story_id, topic, word_rank, word, count, contribution``: the words that earned each story's tags.

    A word's contribution is its share of the tag's score, so those of all words add up to the score.  Words that
    add nothing are left out.
    """
    topics = F.transform(ranked_topics(F.col("scores"), n_tags), lambda t: t["topic"])
    tagged = story_scores(clean, word_probs).where("known > 0").select("story_id", "known", topics.alias("topics"))
    counts = token_counts(clean, ("story_id",)).withColumnRenamed("token", "word").join(tagged, "story_id")
    # Words get their topics last: a row that goes on from here holds a single share, not all of a word's topics.
    earned = counts.join(broadcast_if_small(word_probs), "word").select(
        "story_id", "word", F.col("c").alias("count"), "known", "probs", F.explode("topics").alias("topic")
    )
    contribution = F.round(F.col("count") * F.get("probs", F.col("topic")) / F.col("known"), 9)
    earned = earned.select("story_id", "topic", "word", "count", contribution.alias("contribution")).where("contribution > 0")
    best = top_per_group(earned, ["story_id", "topic"], [F.desc("contribution"), F.asc("word")], n_words, "word_rank")
    return best.select(
        "story_id", F.col("topic").cast("int").alias("topic"), F.col("word_rank").cast("int").alias("word_rank"), "word", "count", "contribution"
    )


def explain_story_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words that did most for every tag of every clean story."""
    return explain_tags(clean_stories(spark, tables_dir), store(word_posteriors(spark, tables_dir), "word-posteriors"))


def topic_coherence(clean: DataFrame, top_words: DataFrame) -> DataFrame:
    """``topic, words, coherence``: how much the top words of each topic occur together in the stories.

    Reads ``top_words(topic, word)``, a few words per topic.  ``coherence`` is the mean normalised pointwise mutual
    information of all pairs of words, from -1 (never together) to 1 (always together).  Words that no story has
    are left out; with fewer than two left it is null.
    """
    spark = clean.sparkSession
    lists = {row.topic: sorted(row.words) for row in top_words.groupBy("topic").agg(F.collect_set("word").alias("words")).collect()}
    topics = spark.createDataFrame([(topic,) for topic in lists], "topic int")
    every = F.lit(sorted({word for words in lists.values() for word in words})) if lists else F.array().cast("array<string>")
    found = store(clean.select(F.array_intersect(tokens(F.col("body")), every).alias("found")), "top-words-in-stories")
    stories = found.count()
    held = F.array(*[F.struct(F.lit(topic).alias("topic"), F.array_intersect(F.lit(words), "found").alias("words")) for topic, words in lists.items()])
    if not lists or not stories:
        return topics.select("topic", F.lit(0).alias("words"), F.lit(None).cast("double").alias("coherence"))
    # A word paired with itself counts the stories that have it.
    per_story = found.where(F.size("found") > 0).select(F.inline(held)).where(F.size("words") > 0)
    pairs = per_story.select("topic", "words", F.explode("words").alias("a")).select("topic", "a", F.explode("words").alias("b"))
    counts = pairs.where("a <= b").groupBy("topic", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    counts = store(counts, "top-word-pairs")
    single = counts.where("a = b").select("topic", "a", F.col("n").alias("n_a"))
    both = counts.where("a < b").join(single, ["topic", "a"]).join(single.toDF("topic", "b", "n_b"), ["topic", "b"])
    n, total = F.col("n"), F.lit(float(stories))
    score = F.when(n == stories, 1.0).otherwise(F.ln(n * total / (F.col("n_a") * F.col("n_b"))) / -F.ln(n / total))
    scored = both.groupBy("topic").agg(F.sum(score).alias("score"), F.count(F.lit(1)).alias("together"))
    per_topic = topics.join(single.groupBy("topic").agg(F.count(F.lit(1)).alias("words")), "topic", "left").join(scored, "topic", "left")
    words, met = F.coalesce("words", F.lit(0)), F.coalesce("together", F.lit(0))
    all_pairs = words * (words - 1) / 2
    mean = (F.coalesce("score", F.lit(0.0)) - (all_pairs - met)) / all_pairs  # pairs that never meet score -1
    return per_topic.select("topic", words.cast("int").alias("words"), F.when(words > 1, mean).alias("coherence"))


def topic_coherence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the ten top words of each of the 41 topics really occur together."""
    return topic_coherence(clean_stories(spark, tables_dir), topic_top_words_job(spark, tables_dir))


def learn_words(clean: DataFrame, word_probs: DataFrame) -> DataFrame:
    """``word, occurrences, stories, probs`` of every word without topics, learnt from the stories that have it.

    ``probs`` is the mean topic mixture of those stories, weighted by how often each has the word.  Stories without
    any known word teach nothing.
    """
    scored = story_scores(clean, word_probs).where("known > 0").select("story_id", "scores")
    counts = token_counts(clean, ("story_id",)).withColumnRenamed("token", "word")
    unknown = counts.join(broadcast_if_small(word_probs.select("word")), "word", "left_anti").join(scored, "story_id")
    mean = Summarizer.mean(array_to_vector("scores"), F.col("c").cast("double"))
    return unknown.groupBy("word").agg(
        F.sum("c").alias("occurrences"), F.count(F.lit(1)).alias("stories"), vector_to_array(mean).alias("probs")
    )


def learn_unknown_words_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Topics for story words that the model doesn't know, written as a table apart from the model's own."""
    path = os.path.join(out_dir or job_folder(spark, "learn_unknown_words"), "learnt_words")
    known = store(word_posteriors(spark, tables_dir), "word-posteriors")
    learn_words(clean_stories(spark, tables_dir), known).write.mode("error").parquet(path)
    return spark.read.parquet(path)
