"""Scraped stories: quarantine of unusable rows and the clean table of current versions.

Exact repeated rows count once (rows with the same ``story_id`` are copies).  A row is bad when its
body is null or holds only white space.  Among the good rows of one url the newest fetch wins, ties
to the larger story_id; ``versions`` counts the distinct good story ids of the url.

The clean table is one grouped aggregate keyed by url: ``max_by`` and the distinct count both
combine map-side, so a url delivered many times never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmix.functions.text import is_blank

STORY_COLUMNS = ["story_id", "site", "url", "section", "title", "body", "lang", "published_at", "fetched_at"]


def rejection_reason(body=None):
    body = F.col("body") if body is None else body
    return F.when(body.isNull(), F.lit("null_body")).when(is_blank(body), F.lit("blank_body"))


def story_quarantine(stories: DataFrame) -> DataFrame:
    """Distinct bad rows: ``story_id, url, fetched_at, reason``."""
    bad = stories.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return bad.select("story_id", "url", "fetched_at", "reason").dropDuplicates(["story_id"])


def good_stories(stories: DataFrame) -> DataFrame:
    return stories.where(rejection_reason().isNull()).select(*STORY_COLUMNS)


def current_versions(good: DataFrame) -> DataFrame:
    """One row per url: the newest good version and the number of distinct good story ids."""
    newest = F.max_by(F.struct(*[c for c in STORY_COLUMNS if c != "url"]), F.struct("fetched_at", "story_id"))
    per_url = good.groupBy("url").agg(newest.alias("v"), F.count_distinct("story_id").alias("versions"))
    return per_url.select(
        F.col("v.story_id").alias("story_id"),
        F.col("v.site").alias("site"),
        "url",
        *[F.col(f"v.{c}").alias(c) for c in STORY_COLUMNS[3:]],
        "versions",
    )


def ingest_stories(stories: DataFrame) -> DataFrame:
    """The clean story table: one current version per url, with its version count."""
    return current_versions(good_stories(stories))
